"""Tests for decoding and validation. All payloads, including the corrupted ones, are synthetic."""

import json
import re
import time
from datetime import datetime
from decimal import Decimal
from random import Random

from pyspark.sql.functions import col

from tests.builders import (
    event_id,
    make_dataframe,
    messages,
    order,
    records,
    utc,
    values,
)
from tillbook.functions.iso_time import wall_time
from tillbook.operators.decode import (
    checked_orders,
    decode_orders,
    parsed_objects,
    valid_orders,
)
from tillbook.plans.orders.metrics import compute_order_metrics
from tillbook.sources.tables import MESSAGES, ORDER_FIELDS


def decode_payloads(spark, payloads, column, decode=decode_orders):
    decoded_df = decode(make_dataframe(spark, MESSAGES, messages(*payloads))).orderBy(
        "message_id"
    )
    return [row[column] for row in records(decoded_df)]


def test_metrics_count_only_valid_orders_and_completed_revenue(spark):
    payloads = [order(1), order(2, status="failed"), order(3, status="pending")]
    payloads += [
        order(4, total_amount=201),
        order(5, timestamp="bad"),
        order(6, status="unknown"),
        "not-json",
    ]
    assert records(
        compute_order_metrics(
            valid_orders(make_dataframe(spark, MESSAGES, messages(*payloads)))
        )
    ) == [
        {
            "order_count": 3,
            "completed_order_count": 1,
            "completed_revenue": 200,
            "failed_order_count": 1,
            "average_order_value": 200.0,
            "failed_order_rate": 1 / 3,
        }
    ]


def test_malformed_or_non_object_json_decodes_to_nulls(spark):
    valid_json = json.dumps(order(1))
    payloads = [
        None,
        "",
        "null",
        "7",
        '"text"',
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        valid_json[:-1],
        valid_json[:60],
    ]
    payloads += [
        valid_json + " x",
        valid_json + "}",
        valid_json + valid_json,
        f"{valid_json},{valid_json}",
        valid_json[:-1] + ",}",
    ]
    payloads += [
        valid_json + "]",
        valid_json + ",null",
        valid_json + ",7",
        valid_json + ',"note":7',
        valid_json[:-1] + ',"note":[',
    ]
    payloads += [
        valid_json.replace("Kettle", "Ket\ntle"),
        valid_json.replace("100", "NaN"),
    ]
    payloads += [
        valid_json + ",null] garbage",
        valid_json + ',{"timestamp":"#"}] x',
        valid_json[:-1] + ",1.5:2}",
    ]
    payloads += [
        valid_json.replace("100", number)
        for number in ("0100", "1.", ".5", "+1", "1e", "1.5.2", "- 1")
    ]
    rows = records(decode_orders(make_dataframe(spark, MESSAGES, messages(*payloads))))
    assert len(rows) == len(payloads)
    assert {
        row[name] for row in rows for name in [*ORDER_FIELDS, "event_timestamp"]
    } == {None}


def corrupt_text(rng: Random, text: str) -> str:
    """Randomly delete, insert or replace one character in ``text``, or truncate it."""
    position = rng.randrange(len(text) + 1)
    character = rng.choice("{}[]\",:\\ \n\t0-.ex'/")
    head, tail = text[:position], text[position:]
    return rng.choice(
        [head + tail[1:], head + character + tail, head + character + tail[1:], head]
    )


def test_decoding_corrupted_payloads_matches_strict_json_parser(spark):
    rng = Random(4)
    valid_json = json.dumps(
        order(1, quantity="two", note={"tags": ["a", 1.5]}, city="Lumik")
    )
    payloads = [corrupt_text(rng, valid_json) for _ in range(4000)] + [
        corrupt_text(rng, corrupt_text(rng, valid_json)) for _ in range(4000)
    ]

    def parse_string_field(payload: str, name: str) -> str | None:
        try:
            return json.loads(payload).get(name)
        except (ValueError, AttributeError):
            return None

    for name in ("event_id", "status", "city"):
        expected = [parse_string_field(payload, name) for payload in payloads]
        assert list(zip(payloads, decode_payloads(spark, payloads, name))) == list(
            zip(payloads, expected)
        )
        assert 1000 < expected.count(None) < 7000


def test_unparseable_field_does_not_nullify_other_fields(spark):
    payloads = [
        order(1, quantity=invalid, note={"a": [1]})
        for invalid in ("2", 2.0, 2**31, [2], {"n": 2}, True, "")
    ]
    assert decode_payloads(spark, payloads, "quantity") == [None] * len(payloads)
    assert decode_payloads(spark, payloads, "status") == ["completed"] * len(payloads)


def test_string_fields_preserve_strings_and_serialize_other_types_as_json(spark):
    cases = [
        (" Padded ", " Padded "),
        ("", ""),
        (12, "12"),
        (True, "true"),
        ([1, "a"], '[1,"a"]'),
        (None, None),
    ]
    assert decode_payloads(
        spark, [order(1, city=value) for value, _ in cases], "city"
    ) == [expected for _, expected in cases]


def test_amounts_are_rounded_half_up_and_never_overflow(spark):
    cases = {"1": "1", '"1.5"': "1.5", "1.005": "1.01", "-1.005": "-1.01", "1e2": "100"}
    cases |= {"1.00499999999999999999": "1", "9999999999.994": "9999999999.99"}
    cases |= {"9999999999.995": None, "1e400": None, '"free"': None, '""': None}
    actual = decode_payloads(
        spark, [f'{{"unit_price": {text}}}' for text in cases], "unit_price"
    )
    assert actual == [amount and Decimal(amount) for amount in cases.values()]


def test_amount_parsing_is_strict_and_fast_for_extreme_exponents(spark):
    cases = {
        '"12,50"': None,
        '",1,,0,"': None,
        '" 1"': None,
        '"."': None,
        '"1e"': None,
        '"NaN"': None,
        "[1]": None,
    }
    cases |= {'"+.5"': "0.5", '"007."': "7", "5e-3": "0.01", "4.9E-3": "0", "-0": "0"}
    cases |= {f"0.{'0' * 5000}125e5002": "12.5"}
    extreme_cases = {
        "1e20000000": None,
        "1e-20000000": "0",
        "0e20000000": "0",
        f"1e{'9' * 400}": None,
        "9" * 10**6: None,
    }
    cases |= extreme_cases | {
        f'"{text}"': expected for text, expected in extreme_cases.items()
    }
    start_time = time.monotonic()
    decoded_df = decode_orders(
        make_dataframe(
            spark,
            MESSAGES,
            messages(*(f'{{"unit_price":{text},"city":"x"}}' for text in cases)),
        )
    )
    actual = [
        (row["unit_price"], row["city"])
        for row in records(decoded_df.orderBy("message_id"))
    ]
    assert actual == [(amount and Decimal(amount), "x") for amount in cases.values()]
    assert time.monotonic() - start_time < 20


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    texts = [
        "12345678901234567890.123",
        "1.50",
        "-0",
        "1E+2",
        "1e20000000",
        '[1.50,{"a":2e0,"b":"3.0"}]',
    ]
    assert (
        decode_payloads(
            spark,
            [f'{{"note": "\\" 1.0,", "product": {text}}}' for text in texts],
            "product",
        )
        == texts
    )


def test_iso_timestamps_use_offset_or_default_to_utc(spark):
    cases = {
        "2026-03-15T12:00:30Z": "2026-03-15 12:00:30",
        "2026-03-15T17:30:30.123456789+05:30": "2026-03-15 12:00:30.123456",
        "2026-03-15T17:30:30+0530": "2026-03-15 12:00:30",
        "2026-03-14T22:00-04:00": "2026-03-15 02:00",
        "2026-03-08 02:30:00": "2026-03-08 02:30",
        "2026-03-15": "2026-03-15 00:00",
    }
    actual = decode_payloads(
        spark, [order(1, timestamp=text) for text in cases], "event_timestamp"
    )
    assert actual == [utc(instant) for instant in cases.values()]


def test_invalid_timestamps_decode_to_null(spark):
    timestamps = [
        "",
        "now",
        "epoch",
        "2026",
        "12:00:30",
        "T12:00",
        "19/03/2026 10:15",
        1773625813,
        "177362",
    ]
    timestamps += [
        "2026-02-30T08:00:00Z",
        "2026-03-19T25:10:00Z",
        "2026-03-15T12:00:30+25:00",
        "2026-03-15T12:00:30Z\n",
    ]
    assert decode_payloads(
        spark, [order(1, timestamp=ts) for ts in timestamps], "event_timestamp"
    ) == [None] * len(timestamps)


def test_wall_time_drops_timezone(spark):
    payloads = [order(1, timestamp="2026-03-08T02:30:30+05:30")]
    actual = decode_payloads(
        spark, payloads, "event_timestamp", lambda df: decode_orders(df, wall_time)
    )
    assert actual == [datetime(2026, 3, 8, 2, 30, 30)]


def test_rejection_reports_first_failed_rule(spark):
    cases = [
        (
            order(
                1,
                event_id=event_id(1).upper(),
                product="",
                unit_price=0,
                total_amount=0,
            ),
            None,
        ),
        (order(1, unit_price=99.995, total_amount="200.004"), None),
        (order(1, event_id=event_id(1) + "\n", status="lost"), "event_id"),
        (order(1, event_id="１" + event_id(1)[1:]), "event_id"),
        (order(1, timestamp=None), "timestamp"),
        (order(1, product=None), "product"),
        (order(1, category=None), "category"),
        (order(1, status="completed "), "status"),
        (order(1, quantity=0, total_amount=0), "quantity"),
        (order(1, unit_price=-100, total_amount=-200), "unit_price"),
        (order(1, quantity=2**31 - 1, unit_price="9999999999.99"), "total_amount"),
    ]
    actual = decode_payloads(
        spark, [payload for payload, _ in cases], "rejection", checked_orders
    )
    assert actual == [rule for _, rule in cases]


def test_numbers_are_exact_under_any_key_and_strings_are_not_parsed_as_numbers(spark):
    cases = {
        '{"city" : 1.50}': "1.50",
        '{"city":{"a b ":1.50}}': '{"a b ":1.50}',
        '{"city":\f1.50}': None,
    }
    cases |= {
        '{"city":": 1.50, x"}': ": 1.50, x",
        r'{"city":"a\": 1.50, x"}': 'a": 1.50, x',
    }
    cases |= {'{"city":"`7`"}': "`7`", r'{"city":"\u00607\u0060"}': "`7`"}
    cases |= {'{"city":"x"},{"timestamp":"`"}]': None}
    assert decode_payloads(spark, cases, "city") == list(cases.values())


def test_codegen_methods_stay_below_jit_size_limit(spark, capsys):
    decode_orders(make_dataframe(spark, MESSAGES, messages(order(1)))).explain(
        "codegen"
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_only_complex_payloads_fall_back_to_json_parser(spark, monkeypatch):
    parsed_ids = []

    def spy_parsed_objects(df, *args):
        parsed_ids.extend(values(df.filter("payload IS NOT NULL"), "message_id"))
        return parsed_objects(df, *args)

    monkeypatch.setattr("tillbook.operators.decode.parsed_objects", spy_parsed_objects)
    reordered = json.dumps(
        order(1, city="東京", note=None, tip=1.5),
        sort_keys=True,
        indent=1,
        ensure_ascii=False,
    )
    payloads = [
        order(1),
        reordered,
        order(1, note={"status": "lost"}),
        order(1, product='a "b"'),
    ]
    assert (
        decode_payloads(spark, payloads, "rejection", checked_orders),
        parsed_ids,
    ) == ([None] * 4, [2, 3])


def test_flat_payload_fast_path_matches_json_parser(spark, monkeypatch):
    rng = Random(5)
    valid_json = json.dumps(
        order(1, unit_price=99.995, city="Lumik", note=None, tip=-1e-7)
    )
    duplicate_key_payloads = [
        f'{valid_json[:-1]}, "{key}": {value}}}'
        for key in order(1)
        for value in ("null", '""', '"3"', "3", "true")
    ]
    payloads = [
        *duplicate_key_payloads,
        "\x1f".join("12345678"),
        *(corrupt_text(rng, valid_json) for _ in range(4000)),
    ]
    messages_df = make_dataframe(spark, MESSAGES, messages(*payloads))
    fast_path_rows = records(checked_orders(messages_df).orderBy("message_id"))
    monkeypatch.setattr(
        "tillbook.operators.decode._flat_values", lambda *_: col("payload")
    )
    assert fast_path_rows == records(checked_orders(messages_df).orderBy("message_id"))
