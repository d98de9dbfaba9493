"""Validation commands that write a report and set the exit code from its result."""

from tillbook.cli.common import CommandGroup, print_report
from tillbook.plans.audit.arrival import verify_runs
from tillbook.plans.audit.latency import report_latency
from tillbook.plans.detection.evaluation import evaluate_rules
from tillbook.plans.minutes import reconciliation
from tillbook.sources.datasets import (
    open_tables,
    read_probes,
    read_scenarios,
    read_table,
)
from tillbook.sources.tables import (
    ARCHIVE,
    LEDGER,
    MINUTE_DELTAS,
    PROBE_SENDS,
    RAW_ORDERS,
)

command = CommandGroup()


@command("tables", "reports")
def reconcile(spark, args):
    """reconcile the minute table against the ledger; fails on any mismatch"""
    snapshot = open_tables(
        spark, args.tables, LEDGER, MINUTE_DELTAS, optional=[ARCHIVE]
    )
    return print_report(reconciliation.reconcile(snapshot, args.reports))


@command("tables", "store", "reports")
def verify(spark, args):
    """verify published runs against a store; fails if an event is missing or a run's revenue differs"""
    snapshot = open_tables(spark, args.store, LEDGER, RAW_ORDERS, optional=[ARCHIVE])
    return print_report(
        verify_runs(read_table(spark, args.tables, PROBE_SENDS), snapshot, args.reports)
    )


@command("tables", "reports")
def latency(spark, args):
    """report the latency of benchmark runs; fails if any run is incomplete"""
    return print_report(report_latency(*read_probes(spark, args.tables), args.reports))


@command("tables", "reports")
def evaluate(spark, args):
    """evaluate the spike rules on labelled scenarios"""
    return print_report(
        evaluate_rules(*read_scenarios(spark, args.tables), args.reports)
    )
