"""Commands that query the stored tables."""

from argparse import Namespace

from tillbook.catalog import discover_queries
from tillbook.cli.common import CommandGroup, resolve_now, print_rows
from tillbook.operators.minutes import CATEGORY, OVERALL
from tillbook.plans.reads.anomalies import (
    DEFAULT_CHECKS_PAGE,
    UNAVAILABLE,
    read_anomaly_page,
    read_detector_health,
)
from tillbook.plans.reads.dashboard import dashboard_snapshot, revenue_chart_bins
from tillbook.plans.reads.metrics import (
    paginate_breakdown,
    read_period_summary,
    paginate_minute_series,
)
from tillbook.plans.reads.parameters import Page, Period
from tillbook.sources.datasets import read_table
from tillbook.sources.tables import MINUTE_DELTAS

command = CommandGroup()

_PERIOD_OPTIONS = ("tables", "start", "end", "now")
_PAGE_OPTIONS = (*_PERIOD_OPTIONS, "limit", "offset")


def _resolve_period(args: Namespace) -> Period:
    return Period.resolve(args.start, args.end, now=resolve_now(args))


@command(*_PERIOD_OPTIONS)
def summary(spark, args):
    """show summary metrics for a period"""
    print_rows(read_period_summary(spark, args.tables, period=_resolve_period(args)))


@command(*_PAGE_OPTIONS, "dimension", "value", dimension=OVERALL)
def windows(spark, args):
    """show a page of per-minute metrics, newest first"""
    period = _resolve_period(args)
    page = Page(args.limit, args.offset)
    deltas_df = read_table(spark, args.tables, MINUTE_DELTAS, period.days)
    print_rows(
        paginate_minute_series(deltas_df, period, args.dimension, args.value, page)
    )


@command(*_PAGE_OPTIONS, "dimension", dimension=CATEGORY)
def breakdown(spark, args):
    """show a page of categories or products, ranked by revenue"""
    period = _resolve_period(args)
    page = Page(args.limit, args.offset)
    deltas_df = read_table(spark, args.tables, MINUTE_DELTAS, period.days)
    print_rows(paginate_breakdown(deltas_df, period, args.dimension, page))


@command(*_PAGE_OPTIONS, "status", limit=DEFAULT_CHECKS_PAGE.limit)
def anomalies(spark, args):
    """show detector health and a page of anomaly checks; fails if the detector has never run"""
    period = _resolve_period(args)
    page = Page(args.limit, args.offset)
    checks_df = read_anomaly_page(
        spark, args.tables, period=period, status=args.status, page=page
    )
    health_df = read_detector_health(
        spark, args.tables, period=period, now=resolve_now(args)
    )
    print_rows(health_df)
    print_rows(checks_df)
    return 1 if health_df.first().detector_state == UNAVAILABLE else 0


@command("tables", "now")
def dashboard(spark, args):
    """show the metrics for the 1, 6 and 24 hour views"""
    print_rows(
        dashboard_snapshot(spark, args.tables, now=resolve_now(args)).orderBy("hours")
    )


@command("tables", "now")
def chart(spark, args):
    """show the revenue bins for the 1, 6 and 24 hour views"""
    print_rows(
        revenue_chart_bins(spark, args.tables, now=resolve_now(args)).orderBy(
            "hours", "bin_index"
        )
    )


@command("name", "tables", "output")
def query(spark, args):
    """run a built-in query with its default parameters and write the result as Parquet"""
    discover_queries()[args.name](spark, args.tables).write.parquet(args.output)
