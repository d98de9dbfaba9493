"""Tests for the sender reports. All payloads, including the invalid ones, are synthetic."""

from tests.builders import event, event_id, make_dataframe, messages, order, values
from tillbook.plans.messages.senders import profile_fields, summarize_rejected_events
from tillbook.sources.tables import LEDGER, MESSAGES


def test_profile_reports_new_fields_and_type_changes(spark):
    payloads = [
        {"quantity": 1},
        {"quantity": -1.5e300},
        {"quantity": "1"},
        {"quantity": None, "Quantity": [1]},
    ]
    payloads += [
        {"gift": True, "": {"gift": 1}},
        {"gift": False},
        '{"gift": true',
        "[1]",
        None,
    ]
    profile_df = profile_fields(make_dataframe(spark, MESSAGES, messages(*payloads)))
    assert values(profile_df, "field", "kind", "message_count", "in_schema") == [
        ("", "object", 1, False),
        ("Quantity", "array", 1, False),
        ("gift", "boolean", 2, False),
        ("quantity", "null", 1, True),
        ("quantity", "number", 2, True),
        ("quantity", "text", 1, True),
    ]


def test_payload_with_duplicate_keys_counts_once_per_field_and_type(spark):
    payloads = [
        '{"a":1,"a":2}',
        '{"b":1e20000000,"n":{"x":1,"x":2}}',
        '{"c":"{","c":"true","c":true}',
    ]
    assert values(
        profile_fields(make_dataframe(spark, MESSAGES, messages(*payloads))),
        "field",
        "kind",
        "message_count",
    ) == [
        ("a", "number", 1),
        ("b", "number", 1),
        ("c", "boolean", 1),
        ("c", "text", 1),
        ("n", "object", 1),
    ]


def test_rejected_events_are_classified_as_known_corrected_or_lost(spark):
    payloads = [
        order(1, quantity=0),
        order(2),
        order(2, status="?"),
        order(3, product=None),
        order(3, quantity=0),
    ]
    payloads += [
        order(3),
        order(4, timestamp=""),
        order(5),
        order(6, event_id="unreadable"),
    ]
    rejected_df = summarize_rejected_events(
        make_dataframe(spark, MESSAGES, messages(*payloads)),
        make_dataframe(spark, LEDGER, [event(1)]),
    )
    assert values(
        rejected_df,
        "event_id",
        "reason",
        "rejected_messages",
        "outcome",
        "corrected_after_seconds",
    ) == [
        (event_id(1), "quantity", 1, "known", None),
        (event_id(2), "status", 1, "known", None),
        (event_id(3), "product", 2, "corrected", 2.0),
        (event_id(4), "timestamp", 1, "lost", None),
    ]
