"""A small shop dataset of edge cases: boundary values, duplicates, ties, nulls, oversized and malformed values.

All data, including the corrupted payloads, is synthetic.
"""

import json
from datetime import timedelta, timezone
from decimal import Decimal
from random import Random

from tests.builders import (
    ONE_DAY,
    ONE_HOUR,
    ONE_MINUTE,
    NOON,
    ONE_SECOND,
    make_delta,
    event,
    event_id,
    message,
    order,
    utc,
)
from tillbook.sources import tables

ONE_MICROSECOND = timedelta(microseconds=1)
PRODUCT_NAMES = [
    "Tulvane Tea Flask",
    "tulvane tea flask",
    "Tulvane Tea Flask ",
    "",
    "all",
    "Café",
    "Café",
]
PRODUCT_NAMES += [
    '"Quoted", name',
    "Two\nlines",
    "Ａ wide",
    "\U0001f9ed dial",
    "a:b",
    "x" * 151,
]
STATUSES = ["completed", "completed", "pending", "failed"]
AMOUNTS = ["0", "0.01", "100", "100", "749.50", "9999999999.99"]
BOUNDARIES = [
    NOON + minutes * ONE_MINUTE for minutes in (-1440, -1439, -359, -59, -5, -3, 0, 1)
]
BOUNDARIES += map(
    utc,
    ["2026-03-08 12:00", "2026-03-12 12:00", "2026-03-13 18:30", "2026-03-14 00:00"],
)
BOUNDARIES += map(
    utc,
    ["2026-03-08 02:30", "2026-03-08 05:30", "2026-03-05 00:00", "1970-01-01 00:00"],
)
BOUNDARY_OFFSETS = [
    timedelta(0),
    timedelta(0),
    -ONE_MICROSECOND,
    ONE_MICROSECOND,
    30 * ONE_SECOND,
]


def _random_boundary_timestamp(rng: Random):
    return rng.choice(BOUNDARIES) + rng.choice(BOUNDARY_OFFSETS)


def _generate_event(rng: Random, number: int, event_time=None) -> dict:
    fields = {
        "product": rng.choice(PRODUCT_NAMES),
        "category": rng.choice(PRODUCT_NAMES[:5]),
        "status": rng.choice(STATUSES),
    }
    amount = rng.choice(AMOUNTS)
    return event(
        number,
        event_time or _random_boundary_timestamp(rng),
        quantity=1,
        unit_price=amount,
        total_amount=amount,
        **fields,
    )


def _generate_payload(rng: Random, source_event: dict) -> dict:
    """Build a payload for the event with randomized id casing, UTC offset and optional fields."""
    tz = timezone(timedelta(minutes=rng.choice([0, 330, -240])))
    return {
        **{
            name: value
            for name, value in source_event.items()
            if name != "event_timestamp"
        },
        "event_id": rng.choice([str.lower, str.upper])(source_event["event_id"]),
        "timestamp": source_event["event_timestamp"]
        .astimezone(tz)
        .isoformat()
        .removesuffix("+00:00"),
        "city": rng.choice([None, "", "Lumik", "lumik", "y" * 100, "y" * 101]),
        "payment_method": rng.choice([None, "card", " card"]),
    }


def _generate_messages(rng: Random, ledger: list[dict]) -> list[dict]:
    recent_start = utc("2026-03-27 11:45")
    new_events = [_generate_event(rng, number) for number in range(1000, 1040)]
    deliveries = [
        (
            _generate_payload(rng, rng.choice(ledger + new_events)),
            NOON + rng.randrange(11) * ONE_DAY,
        )
        for _ in range(90)
    ]
    deliveries += [
        (
            _generate_payload(rng, new_events[0]),
            utc("2026-03-21 00:00") + rng.choice(BOUNDARY_OFFSETS),
        )
        for _ in range(160)
    ]
    for number in range(2000, 2220):
        minute = recent_start + rng.randrange(14) * ONE_MINUTE
        delay = rng.choice(
            [
                -ONE_MICROSECOND,
                ONE_SECOND,
                3 * ONE_MINUTE,
                3 * ONE_MINUTE + ONE_MICROSECOND,
                ONE_DAY,
                ONE_DAY + ONE_MICROSECOND,
            ]
        )
        deliveries.append(
            (
                _generate_payload(rng, _generate_event(rng, number, minute)),
                minute + delay,
            )
        )
    invalid_payloads = [
        None,
        "",
        "null",
        "[]",
        "oops",
        json.dumps(order(1))[:-1],
        json.dumps(order(1)) + "}",
        "{}",
    ]
    invalid_payloads += [
        order(1000, status="Completed"),
        order(3000, quantity="2"),
        order(3000, total_amount=201),
    ]
    invalid_payloads += [
        order(3001, timestamp="12:00:30"),
        order(3002, product=None),
        order(3, event_id=event_id(3) + "\n"),
    ]
    deliveries += [
        (payload, NOON + rng.randrange(2) * ONE_DAY) for payload in invalid_payloads * 2
    ]
    cutoff = recent_start + ONE_DAY + 12 * ONE_MINUTE
    deliveries += [
        (order(4000), cutoff - ONE_MICROSECOND),
        (order(4001), cutoff),
        (order(4001, status="failed"), cutoff + 9 * ONE_SECOND),
    ]
    deliveries += [
        (order(0), cutoff + ONE_MINUTE),
        (order(1000), cutoff + ONE_MINUTE),
        (order(1000, product="?"), cutoff + ONE_HOUR),
    ]
    rng.shuffle(deliveries)
    return [
        message(number, payload, received_at)
        for number, (payload, received_at) in enumerate(deliveries)
    ]


def _generate_deltas(rng: Random, ledger: list[dict]) -> list[dict]:
    rows = []
    for ledger_row in ledger:
        minute = ledger_row["event_timestamp"].replace(second=0, microsecond=0)
        is_completed = ledger_row["status"] == "completed"
        totals = (
            1,
            int(is_completed),
            ledger_row["total_amount"] if is_completed else 0,
            int(ledger_row["status"] == "failed"),
        )
        for dimension in ("all", "category", "product"):
            row = make_delta(
                minute,
                *totals,
                dimension=dimension,
                dimension_value=ledger_row.get(dimension, ""),
            )
            rows += [row] * rng.choice([1, 1, 1, 1, 1, 0, 2])
    busy_minutes = [
        utc("2026-03-11 00:00") + step * ONE_MINUTE
        for step in range(-70, 30)
        if step not in (-20, 9)
    ]
    busy_minutes += [NOON + step * ONE_MINUTE for step in range(-15, 2)] + [
        NOON - days * ONE_DAY + 2 * ONE_HOUR for days in range(1, 10)
    ]
    for minute in busy_minutes:
        is_spike = minute.minute in (58, 59, 0, 1, 8, 10, 55) and minute.hour != 14
        for _ in range(2):
            delay = rng.choice(
                [
                    ONE_MINUTE,
                    ONE_MINUTE,
                    3 * ONE_MINUTE,
                    3 * ONE_MINUTE + ONE_MICROSECOND,
                    20 * ONE_MINUTE,
                    2 * ONE_DAY,
                ]
            )
            totals = (
                (12, 3, 9000, 9)
                if is_spike
                else (12, 11, rng.choice(["500.10", "500.10", "480"]), 1)
            )
            series = [
                ("all", ""),
                ("category", "all"),
                ("product", "all"),
                ("product", rng.choice(PRODUCT_NAMES)),
            ]
            for dimension, value in series:
                key = {"dimension": dimension, "dimension_value": value}
                rows.append(
                    make_delta(minute, *totals, **key, updated_at=minute + delay)
                )
    rows.append(make_delta(utc("2026-03-06 10:00"), 0, 0, 0, 0))
    rows.append(
        make_delta(
            utc("2026-03-09 10:00"),
            2,
            2,
            5,
            2,
            dimension="category",
            dimension_value="both at once",
        )
    )
    return rows


def _generate_raw_orders(rng: Random, ledger: list[dict]) -> list[dict]:
    rows = []
    for source_event in ledger[10:] + [
        _generate_event(rng, number) for number in range(1030, 1080)
    ]:
        row = {
            **source_event,
            "event_timestamp": source_event["event_timestamp"].replace(tzinfo=None),
        }
        row.update(
            order_id=rng.choice([None, "", "A", "A", "a"]),
            customer_id=rng.choice([None, "", "guest", "B"]),
        )
        null_column = rng.choice(
            [None] * 6
            + [
                "product",
                "category",
                "status",
                "quantity",
                "total_amount",
                "event_timestamp",
            ]
        )
        row.update(
            rng.choice(
                [
                    {},
                    {},
                    {},
                    {"total_amount": -5},
                    {"status": "Failed"},
                    {"quantity": 2**31 - 1},
                ]
            )
        )
        rows.append({**row, null_column: None})
    return rows


def _generate_checks(rng: Random) -> list[dict]:
    minutes = sorted({*BOUNDARIES, *(NOON - step * ONE_MINUTE for step in range(30))})
    return [
        {
            "window_start": minute,
            "detector": detector,
            "detector_version": version,
            "status": rng.choice(["flagged", "flagged", "normal", "insufficient_data"]),
            "unit": "",
            "observed_value": 0.0,
            "baseline_windows": 0,
            "baseline_orders": 0,
            "current_orders": 0,
            "explanation": "stored",
            "first_flagged_at": rng.choice(
                [
                    None,
                    minute,
                    minute + rng.randrange(10**9) * ONE_MICROSECOND,
                    NOON + ONE_DAY,
                ]
            ),
            "evaluated_at": rng.choice([minute, NOON + ONE_DAY]),
        }
        for minute in minutes
        for detector in ("failure_rate_spike", "revenue_spike")
        for version in ("statistical-v1", "Statistical-v1", "")
        if rng.random() < 0.8
    ]


def _generate_probes(rng: Random) -> tuple[list[dict], list[dict]]:
    def generate_probe_key() -> dict:
        raw_event_id = rng.choice([str.lower, str.lower, str.upper, " {}".format])(
            event_id(rng.randrange(0, 80, 3))
        )
        return {"run_id": rng.choice([1, 1, 1, 1, 2, 3]), "event_id": raw_event_id}

    latencies = [
        -ONE_SECOND,
        timedelta(0),
        180 * ONE_SECOND,
        180 * ONE_SECOND + ONE_MICROSECOND,
        ONE_SECOND,
        400 * ONE_DAY,
    ]
    sends = [
        {
            **generate_probe_key(),
            "sent_at": NOON,
            "acked_at": rng.choice([None, NOON]),
            "status": rng.choice(STATUSES),
        }
        for _ in range(90)
    ]
    sends += [
        {
            **generate_probe_key(),
            "run_id": 4,
            "sent_at": NOON - ONE_DAY,
            "status": "Completed",
        }
    ]
    observations = [
        {**generate_probe_key(), "observed_at": NOON + rng.choice(latencies)}
        for _ in range(90)
    ]
    return [
        {**send, "total_amount": rng.choice(AMOUNTS)} for send in sends
    ], observations * 2


def _generate_scenarios(rng: Random) -> tuple[list[dict], list[dict]]:
    cases, history = [], []
    for scenario_id in range(40):
        minute = rng.choice(BOUNDARIES)
        baseline_revenue = Decimal(rng.choice(["0", "1000.10", "333.34"]))
        for lag_minutes in rng.sample(
            [-1, 0, 1, 2, 3, 4, 30, 59, 60, 61], rng.choice([0, 8, 9, 10])
        ):
            history.append(
                {
                    **make_delta(
                        minute - lag_minutes * ONE_MINUTE, 20, 0, baseline_revenue, 1
                    ),
                    "scenario_id": scenario_id,
                }
            )
        order_count = rng.choice([0, 9, 10, 40])
        revenue = baseline_revenue * 3 / 2 + Decimal(rng.choice(["0", "0.01"]))
        labels = {
            name: rng.choice([None, True, False])
            for name in ("failure_label", "revenue_label")
        }
        cases.append(
            {
                **make_delta(
                    minute, order_count, 0, revenue, rng.randint(0, order_count)
                ),
                "scenario_id": scenario_id,
                **labels,
            }
        )
    return cases, history


def _generate_requests(rng: Random) -> list[dict]:
    timestamps = [None] * 4 + [
        boundary.astimezone(timezone(ONE_HOUR * 5.5)).isoformat()
        for boundary in BOUNDARIES
    ]
    timestamps += [
        "2026-02-12T12:00:00.000Z",
        "2026-02-12T11:59:00Z",
        "2026-03-10T23:07:00Z",
        "2026-03-11 00:13:00Z",
    ]
    timestamps += [
        "2026-03-15T12:00:00",
        "2026-03-15T12:00:01Z",
        "2026-02-30T12:00:00Z",
        "",
        "2026-03-15",
    ]
    timestamps += ["2026-03-08T12:00Z", "2026-03-15T17:30+05:30"]
    series = [
        (None, None),
        ("all", None),
        ("category", None),
        ("product", None),
        ("category", "all"),
    ] * 3
    series += [("product", name) for name in PRODUCT_NAMES] + [
        ("product", "\U0001f9ed" * size) for size in (200, 201)
    ]
    series += [(None, ""), ("Product", None), ("", "x")]
    pages = [(None, None)] * 12 + [
        (1, 0),
        (500, 100_000),
        (0, None),
        (501, 0),
        (None, -1),
        (1, 100_001),
    ]
    return [
        {
            "request_id": request_id,
            "requested_at": _random_boundary_timestamp(rng),
            "start_text": rng.choice(timestamps),
            "end_text": rng.choice(timestamps),
            **dict(zip(("dimension", "dimension_value"), rng.choice(series))),
            **dict(zip(("page_limit", "page_offset"), rng.choice(pages))),
        }
        for request_id in range(600)
    ]


def _generate_decisions(messages: list[dict]) -> list[dict]:
    """Generate decisions that resolve the first two conflicts, in several attempts each, and leave the last unresolved."""

    def find_message_id(payload: dict) -> int:
        return next(
            row["message_id"]
            for row in messages
            if row["payload"] == json.dumps(payload)
        )

    decisions = [
        (event_id(4001), None, NOON),
        (event_id(4001).upper(), find_message_id(order(4001, status="failed")), NOON),
        (event_id(4001), find_message_id(order(4000)), NOON + ONE_DAY),
        (event_id(0), find_message_id(order(0)), NOON + ONE_SECOND),
        (event_id(0), None, NOON),
        (f" {event_id(1000)}", None, NOON),
        (event_id(1000), find_message_id(order(1000, status="Completed")), NOON),
        (event_id(5), None, NOON),
        (event_id(6), -1, NOON),
        (event_id(9999), None, NOON),
    ]
    columns = ("decision_id", "event_id", "message_id", "decided_at")
    return [
        dict(zip(columns, (decision_id, *decision)))
        for decision_id, decision in enumerate(decisions)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[tables.Table, list[dict]]:
    rng = Random(seed)
    ledger = [_generate_event(rng, number) for number in range(60)]
    sends, observations = _generate_probes(rng)
    cases, history = _generate_scenarios(rng)
    heartbeat = {
        "singleton": True,
        "last_successful_run": NOON - 90 * ONE_SECOND,
        "detector_version": "statistical-v1",
    }
    messages = _generate_messages(rng, ledger)
    return {
        tables.MESSAGES: messages,
        tables.DECISIONS: _generate_decisions(messages),
        tables.LEDGER: ledger,
        tables.MINUTE_DELTAS: _generate_deltas(rng, ledger),
        tables.RAW_ORDERS: _generate_raw_orders(rng, ledger),
        tables.CHECKS: _generate_checks(rng),
        tables.HEARTBEAT: [heartbeat],
        tables.PROBE_SENDS: sends,
        tables.PROBE_SIGHTINGS: observations,
        tables.SCENARIO_CASES: cases,
        tables.SCENARIO_HISTORY: history,
        tables.READ_REQUESTS: _generate_requests(rng),
    }
