import json
import shlex

import pytest

from tests.builders import (
    ONE_HOUR,
    NOON,
    make_delta,
    event,
    messages,
    order,
    values,
    write_tables,
)
from tillbook.cli import main
from tillbook.sources.datasets import read_table
from tillbook.sources.tables import LEDGER, MESSAGES, MINUTE_DELTAS, QUARANTINE

NOW_ARG = "--now 2026-03-15T12:05Z"
STREAM_ARGS = "--topic {0}/topic --store {0}/store"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that replaces {0} with ``tmp_path`` and returns the exit code and output."""

    def run_command(command: str) -> tuple[int, str]:
        exit_code = main(shlex.split(command.format(tmp_path)), spark)
        captured = capsys.readouterr()
        return exit_code, captured.out or captured.err

    return run_command


def test_end_to_end_ingest_reads_and_conflict_recovery(spark, run, tmp_path):
    write_tables(
        tmp_path, {MESSAGES: messages(order(1), order(2, status="failed"), "junk")}
    )
    assert run("publish --tables {0} --topic {0}/topic")[0] == 0
    assert run(f"ingest {STREAM_ARGS} --checkpoint {{0}}/ingest")[0] == 0

    totals = json.loads(run(f"summary --tables {{0}}/store {NOW_ARG}")[1])
    assert (totals["completed_revenue"], totals["period_end"]) == (
        "200.00",
        "2026-03-15T12:06:00.000000Z",
    )
    assert (
        json.loads(run(f"windows --tables {{0}}/store {NOW_ARG}")[1])["dimension"]
        == "all"
    )
    assert (
        json.loads(run(f"breakdown --tables {{0}}/store {NOW_ARG}")[1])[
            "dimension_value"
        ]
        == "Kitchen"
    )

    exit_code, output = run(f"anomalies --tables {{0}}/store {NOW_ARG}")
    assert (exit_code, json.loads(output)["detector_state"]) == (1, "unavailable")
    assert json.loads(run(f"detect --store {{0}}/store {NOW_ARG}")[1]) == {
        "checks": 2,
        "flagged": 0,
    }
    exit_code, output = run(f"anomalies --tables {{0}}/store --status all {NOW_ARG}")
    assert (exit_code, len(output.splitlines())) == (0, 3)

    write_tables(
        tmp_path, {MESSAGES: messages(order(2), first_id=9, start=NOON + ONE_HOUR)}
    )
    run("publish --tables {0} --topic {0}/topic")
    exit_code, output = run(f"ingest {STREAM_ARGS} --checkpoint {{0}}/ingest")
    assert exit_code == 1
    assert "message 9 reuses event id" in output

    assert run(f"capture {STREAM_ARGS}")[0] == 0
    assert (
        run("query --name payload_conflicts --tables {0}/store --output {0}/conflicts")[
            0
        ]
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/conflicts"), "differing_fields") == [
        ["status"]
    ]

    assert run(f"quarantine {STREAM_ARGS} --checkpoint {{0}}/ingest")[0] == 0
    assert run(f"ingest {STREAM_ARGS} --checkpoint {{0}}/ingest")[0] == 0
    assert values(
        read_table(spark, f"{tmp_path}/store", QUARANTINE), "message_id", "reason"
    ) == [(9, "conflict")]


def test_remaining_commands_return_expected_exit_codes(run, awkward_dir):
    tables_arg = f"--tables {awkward_dir}"
    reports_arg = "--reports {0}/reports"
    expected_exit_codes = {
        f"publish {tables_arg} --topic {{0}}/topic": 0,
        f"run {STREAM_ARGS} --checkpoint {{0}}/run {reports_arg} {NOW_ARG}": 0,
        f"land {STREAM_ARGS} --checkpoint {{0}}/run/landing": 0,
        f"resolve {STREAM_ARGS} {tables_arg} --checkpoint {{0}}/run/ingest {reports_arg}": 1,
        f"finalize {STREAM_ARGS} --checkpoint {{0}}/final": 0,
        f"trailing-hours {tables_arg} --store {{0}}/store --checkpoint {{0}}/hours": 0,
        f"match-probes {tables_arg} --store {{0}}/store --checkpoint {{0}}/probes": 0,
        f"catch-up {STREAM_ARGS} {reports_arg}": 0,
        f"backfill --store {{0}}/store {reports_arg}": 0,
        f"archive {STREAM_ARGS} --cutoff 2026-03-12T12:00Z": 0,
        "merge --store {0}/store": 0,
        f"compact --store {{0}}/store {reports_arg}": 0,
        f"reconcile --tables {{0}}/store {reports_arg}": 0,
        f"dashboard --tables {{0}}/store {NOW_ARG}": 0,
        f"chart --tables {{0}}/store {NOW_ARG}": 0,
        "export --tables {0}/store --output {0}/export --date 2026-03-15": 0,
        f"rebuild {STREAM_ARGS}": 0,
        f"verify {tables_arg} --store {{0}}/store {reports_arg}": 1,
        f"latency {tables_arg} {reports_arg}": 1,
        "trailing-hours --tables {0}/nowhere --store {0}/store --checkpoint {0}/none": 2,
    }
    assert {
        command: run(command)[0] for command in expected_exit_codes
    } == expected_exit_codes
    stored_tables = json.loads(run("folders --store {0}/store")[1])
    assert {
        "archived_events",
        "final_minutes",
        "probe_updates",
        "trailing_hours",
    } <= set(stored_tables)


def test_reconcile_fails_until_store_is_repaired(run, tmp_path):
    write_tables(
        tmp_path, {LEDGER: [event(1)], MINUTE_DELTAS: [make_delta(NOON, 1, 1, 200, 0)]}
    )
    assert json.loads(run("adopt --tables {0} --store {0}/store")[1]) == [
        "ledger_events",
        "minute_deltas",
    ]
    exit_code, output = run("reconcile --tables {0}/store --reports {0}/reports")
    assert (exit_code, json.loads(output)["mismatching_keys"]) == (1, 2)
    assert run("repair --store {0}/store")[0] == 0
    assert run("refresh-hours --store {0}/store")[0] == 0
    assert run("reconcile --tables {0}/store --reports {0}/reports")[0] == 0


@pytest.mark.parametrize("command", ["merge", "repair", "refresh-hours", "folders"])
def test_maintenance_commands_reject_invalid_store_path(run, tmp_path, command):
    assert run(f"{command} --store {{0}}/stroe")[0] == 2
    assert list(tmp_path.iterdir()) == []


def test_evaluation_report_includes_version_and_scenario_count(run, awkward_dir):
    report = json.loads(
        run(f"evaluate --tables {awkward_dir} --reports {{0}}/reports")[1]
    )
    assert (
        report["detector_version"],
        report["scenarios"],
        len(report["detectors"]),
    ) == ("statistical-v1", 40, 2)


@pytest.mark.parametrize(
    "arguments",
    [
        "windows --limit 0",
        "windows --value x",
        "breakdown --dimension all",
        "summary --end 2026-03-15T12:00:01Z",
    ],
)
def test_invalid_arguments_exit_with_code_2(run, awkward_dir, arguments):
    assert run(f"{arguments} --tables {awkward_dir}")[0] == 2
