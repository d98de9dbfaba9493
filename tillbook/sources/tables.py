"""Explicit schemas for the shop's tables. Schema inference is never used."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillbook.functions.amounts import AMOUNT_TYPE
from tillbook.functions.clock import EPOCH, utc_date
from tillbook.functions.totals import MONEY_TYPE, TOTAL_TYPES

# Commit groups: sets of tables that are committed atomically, named after the jobs that write them.
INGEST = "ingest"
LANDING = "landing"
DETECTOR = "detector"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and schema.

    In a store, ``day`` returns the partition date expression, ``key`` is the lookup key column, and tables in
    the same ``group`` are committed atomically.
    """

    name: str
    fields: Mapping[str, str]
    day: Callable[[], Column] | None = None
    key: str | None = None
    group: str | None = None

    @property
    def commit_group(self) -> str:
        return self.group or self.name

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.fields.items()
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {data_type}) AS `{name}`"
            for name, data_type in self.fields.items()
        )
        return spark.range(1).selectExpr(*null_exprs).limit(0)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to the declared types."""
        cast_exprs = (
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.fields.items()
        )
        return df.selectExpr(*cast_exprs)


def window_day() -> Column:
    return utc_date("window_start")


def received_day() -> Column:
    return utc_date("received_at")


def _event_date() -> Column:
    return utc_date("event_timestamp")


def _wall_clock_date() -> Column:
    """Return the partition date for raw orders, using 1970-01-01 for null timestamps."""
    return coalesce(col("event_timestamp").cast("date"), lit(EPOCH.date()))


# Order fields except the event timestamp, which each ingestion path parses differently.
ORDER_FIELDS = {
    "event_id": "string",
    "order_id": "string",
    "customer_id": "string",
    "customer_name": "string",
    "city": "string",
    "product": "string",
    "category": "string",
    "quantity": "int",
    "unit_price": AMOUNT_TYPE,
    "total_amount": AMOUNT_TYPE,
    "payment_method": "string",
    "status": "string",
}

MESSAGES = Table(
    "order_messages",
    {
        "message_id": "bigint",
        "partition_id": "bigint",
        "log_offset": "bigint",
        "received_at": "timestamp",
        "message_key": "string",
        "payload": "string",
    },
)

LEDGER = Table(
    "ledger_events",
    {
        "event_id": "string",
        "event_timestamp": "timestamp",
        "product": "string",
        "category": "string",
        "status": "string",
        "total_amount": AMOUNT_TYPE,
    },
    day=_event_date,
    key="event_id",
    group=INGEST,
)

ARCHIVE = Table("archived_events", LEDGER.fields, day=_event_date, group=INGEST)

# Manual conflict resolutions. ``message_id`` identifies the chosen event version; null selects the original.
DECISIONS = Table(
    "conflict_decisions",
    {
        "decision_id": "bigint",
        "event_id": "string",
        "message_id": "bigint",
        "decided_at": "timestamp",
    },
)

# The effective decision for each resolved event id, with the original and chosen versions.
_VERSION_SCHEMA = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in LEDGER.fields.items() if name != LEDGER.key)}>"
APPLIED_DECISIONS = Table(
    "applied_decisions",
    {**DECISIONS.fields, "original": _VERSION_SCHEMA, "chosen": _VERSION_SCHEMA},
    group=INGEST,
)

MINUTE_DELTAS = Table(
    "minute_deltas",
    {
        "batch_id": "bigint",
        "window_start": "timestamp",
        "dimension": "string",
        "dimension_value": "string",
        **TOTAL_TYPES,
        "updated_at": "timestamp",
    },
    day=window_day,
    group=INGEST,
)

RAW_ORDERS = Table(
    "landed_orders",
    {**ORDER_FIELDS, "event_timestamp": "timestamp_ntz"},
    day=_wall_clock_date,
    key="event_id",
    group=LANDING,
)

QUARANTINE = Table(
    "quarantined_messages",
    {
        "message_id": "bigint",
        "reason": "string",
        "partition_id": "bigint",
        "log_offset": "bigint",
        "received_at": "timestamp",
        "payload": "string",
    },
    day=received_day,
    group=INGEST,
)

# Dead-letter table for messages that do not fit the raw order schema. ``reason`` is the first invalid column.
UNSTORABLE = Table(
    "unstorable_messages", QUARANTINE.fields, day=received_day, group=LANDING
)

CHECKS = Table(
    "anomaly_checks",
    {
        "window_start": "timestamp",
        "detector": "string",
        "detector_version": "string",
        "status": "string",
        "unit": "string",
        "observed_value": "double",
        "baseline_value": "double",
        "threshold": "double",
        "baseline_windows": "int",
        "baseline_orders": "bigint",
        "current_orders": "bigint",
        "explanation": "string",
        "first_flagged_at": "timestamp",
        "evaluated_at": "timestamp",
    },
    day=window_day,
    group=DETECTOR,
)

HEARTBEAT = Table(
    "detector_status",
    {
        "singleton": "boolean",
        "last_successful_run": "timestamp",
        "detector_version": "string",
    },
    group=DETECTOR,
)

PROBE_SENDS = Table(
    "probe_sends",
    {
        "run_id": "bigint",
        "event_id": "string",
        "sent_at": "timestamp",
        "acked_at": "timestamp",
        "status": "string",
        "total_amount": AMOUNT_TYPE,
    },
)

PROBE_SIGHTINGS = Table(
    "probe_sightings",
    {"run_id": "bigint", "event_id": "string", "observed_at": "timestamp"},
)

SCENARIO_HISTORY = Table(
    "scenario_history",
    {
        "scenario_id": "bigint",
        "window_start": "timestamp",
        "order_count": "bigint",
        "failed_order_count": "bigint",
        "completed_revenue": MONEY_TYPE,
    },
)

SCENARIO_CASES = Table(
    "scenario_cases",
    {**SCENARIO_HISTORY.fields, "failure_label": "boolean", "revenue_label": "boolean"},
)

READ_REQUESTS = Table(
    "read_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "start_text": "string",
        "end_text": "string",
        "dimension": "string",
        "dimension_value": "string",
        "page_limit": "int",
        "page_offset": "int",
    },
)

# Input tables for the predefined queries.
INPUT_TABLES = (
    MESSAGES,
    LEDGER,
    ARCHIVE,
    MINUTE_DELTAS,
    RAW_ORDERS,
    CHECKS,
    HEARTBEAT,
    PROBE_SENDS,
    PROBE_SIGHTINGS,
    SCENARIO_CASES,
    SCENARIO_HISTORY,
    READ_REQUESTS,
    DECISIONS,
)
