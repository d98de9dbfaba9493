"""Shared CLI options and output helpers."""

from argparse import ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.catalog import discover_queries
from tillbook.sources.broker import BrokerTopic
from tillbook.sources.reports import Report, row_to_json
from tillbook.sources.topic import BATCH_INTERVAL, FileTopic, Topic

Command = Callable[[SparkSession, Namespace], int | None]


def zoned_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    if parsed.utcoffset() is None:
        raise ArgumentTypeError(f"{text} has no time zone")
    return parsed


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_OPTIONS = {
    "store": dict(required=True, help="location of the store"),
    "tables": dict(required=True, help="a store, or a folder of NAME.parquet tables"),
    "topic": dict(
        required=True,
        help="folder of a file topic or, with --broker, name of a Kafka topic",
    ),
    "broker": dict(help="Kafka bootstrap servers"),
    "broker-setting": dict(
        type=setting, action="append", default=[], help="Kafka property as NAME=VALUE"
    ),
    "follow": dict(
        type=seconds,
        nargs="?",
        const=BATCH_INTERVAL,
        metavar="SECONDS",
        help="trigger without end, by default every ten seconds, instead of draining",
    ),
    "checkpoint": dict(required=True, help="location of the stream's checkpoint"),
    "reports": dict(required=True, help="location under which the report is written"),
    "batch-rows": dict(
        type=int,
        help="messages per micro-batch of a Kafka topic, or per published slice",
    ),
    "now": dict(type=zoned_time, help="ISO time to use instead of the clock"),
    "cutoff": dict(
        type=zoned_time, required=True, help="ISO time before which events count as old"
    ),
    "output": dict(required=True, help="location to write to"),
    "date": dict(
        type=date.fromisoformat,
        action="append",
        default=[],
        help="business date; may be repeated",
    ),
    "start": dict(
        type=zoned_time,
        help="first minute of the period; by default 24 hours before its end",
    ),
    "end": dict(
        type=zoned_time, help="minute after the period; by default the next one"
    ),
    "dimension": dict(help="all, category or product (default: %(default)s)"),
    "value": dict(help="a single category or product"),
    "status": dict(
        default="flagged",
        help="flagged, normal, insufficient_data or all (default: %(default)s)",
    ),
    "limit": dict(type=int, default=100, help="rows per page (default: %(default)s)"),
    "offset": dict(type=int, default=0, help="rows to skip"),
    "name": dict(
        required=True,
        choices=discover_queries(),
        metavar="NAME",
        help="one of %(choices)s",
    ),
}
TOPIC_OPTIONS = ("topic", "broker", "broker-setting", "batch-rows")


class CommandGroup:
    """Decorator that registers subcommands, using the function name as the command and its docstring as help text."""

    def __init__(self):
        self._commands: list[tuple[Command, Sequence[str], dict]] = []

    def __call__(self, *options: str, **defaults) -> Callable[[Command], Command]:
        def register(handler: Command) -> Command:
            self._commands.append((handler, options, defaults))
            return handler

        return register

    def add_to(self, subparsers) -> None:
        for handler, options, defaults in self._commands:
            parser = subparsers.add_parser(
                handler.__name__.replace("_", "-"),
                help=handler.__doc__,
                description=handler.__doc__,
            )
            for option in options:
                parser.add_argument(f"--{option}", **_OPTIONS[option])
            parser.set_defaults(run=handler, **defaults)


def resolve_now(args: Namespace) -> datetime:
    return args.now or datetime.now(timezone.utc)


def build_topic(spark: SparkSession, args: Namespace) -> Topic:
    if args.broker:
        return BrokerTopic(
            spark, args.broker, args.topic, args.batch_rows, dict(args.broker_setting)
        )
    return FileTopic(spark, args.topic)


def print_rows(df: DataFrame) -> None:
    """Print a page or summary as JSON lines. Decimal columns are cast to strings to preserve precision."""
    decimal_casts = {
        name: col(name).cast("string")
        for name, dtype in df.dtypes
        if dtype.startswith("decimal")
    }
    for row in df.withColumns(decimal_casts).select(row_to_json()).collect():
        print(row[0])


def print_report(report: Report) -> int:
    """Print the report summary and return the exit code: 0 if it passed, otherwise 1."""
    print(report.to_json())
    return 0 if report.passed else 1
