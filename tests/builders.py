"""Builders for small test tables. All orders, names and ids are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.store import Store
from tillbook.sources.tables import Table

ONE_SECOND = timedelta(seconds=1)
ONE_MINUTE = timedelta(minutes=1)
ONE_HOUR = timedelta(hours=1)
ONE_DAY = timedelta(days=1)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(24,2)": pa.decimal128(24, 2),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


NOON = utc("2026-03-15 12:00")


def event_id(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012x}"


def order(number: int, **changes) -> dict:
    """Build a valid completed order (2 x 100, at 12:00:30 UTC). ``changes`` overrides the default fields."""
    return {
        "event_id": event_id(number),
        "timestamp": "2026-03-15T12:00:30Z",
        "product": "Kettle",
        "category": "Kitchen",
        "quantity": 2,
        "unit_price": 100,
        "total_amount": 200,
        "status": "completed",
        **changes,
    }


def message(message_id: int, payload: dict | str | None, received_at: datetime) -> dict:
    return {
        "message_id": message_id,
        "partition_id": message_id % 3,
        "log_offset": message_id * 2,
        "received_at": received_at,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def messages(
    *payloads,
    first_id: int = 0,
    start: datetime = NOON + ONE_MINUTE,
    step: timedelta = ONE_SECOND,
) -> list[dict]:
    return [
        message(first_id + index, payload, start + index * step)
        for index, payload in enumerate(payloads)
    ]


def event(
    number: int, event_time: datetime = NOON + 30 * ONE_SECOND, **changes
) -> dict:
    """Build the ledger row for ``order(number)``. ``changes`` overrides the default fields."""
    return {**order(number), "event_timestamp": event_time, **changes}


def make_delta(
    window_start: datetime, orders: int, completed: int, revenue, failed: int, **changes
) -> dict:
    return {
        "batch_id": 1,
        "window_start": window_start,
        "dimension": "all",
        "dimension_value": "",
        "order_count": orders,
        "completed_order_count": completed,
        "completed_revenue": revenue,
        "failed_order_count": failed,
        "updated_at": window_start + ONE_MINUTE,
        **changes,
    }


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table. Missing fields become null, extra keys are ignored, and decimals accept numbers or strings."""

    def coerce_field(row: Mapping, name: str):
        value = row.get(name)
        return (
            Decimal(str(value))
            if value is not None and table.fields[name].startswith("decimal")
            else value
        )

    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.fields.items()}
    )
    return pa.Table.from_pylist(
        [{name: coerce_field(row, name) for name in table.fields} for row in rows],
        schema,
    )


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(folder: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def append_parquet_file(folder: Path, table: Table, rows: Iterable[Mapping]) -> None:
    """Append the rows as a new Parquet file in the table's directory."""
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def append(store: Store, table: Table, rows: Iterable[Mapping]) -> None:
    with store.transaction() as txn:
        txn.append(table, make_dataframe(store.spark, table, rows))


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts. Unlike ``collect``, this returns timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as sorted values, or several columns as sorted tuples."""
    rows = records(df.select(*columns))
    return sorted(
        row[columns[0]] if len(columns) == 1 else tuple(row.values()) for row in rows
    )
