"""Commands that stream orders from a topic, compute metrics and detect anomalies."""

import json
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from tillbook.cli.common import (
    TOPIC_OPTIONS,
    CommandGroup,
    resolve_now,
    print_report,
    build_topic,
)
from tillbook.plans.detection.passes import run_detector_pass
from tillbook.sources.datasets import read_table, stream_table
from tillbook.sources.store import Store
from tillbook.sources.tables import (
    DECISIONS,
    LEDGER,
    MESSAGES,
    PROBE_SENDS,
    PROBE_SIGHTINGS,
)
from tillbook.sources.topic import FileTopic, Source
from tillbook.streaming.detector import start_live_detector
from tillbook.streaming.end_to_end import run_pipeline
from tillbook.streaming.finalization import start_finalization
from tillbook.streaming.ingest import start_ingest
from tillbook.streaming.landing import start_landing
from tillbook.streaming.probe_latency import start_probe_matching
from tillbook.streaming.quarantine import start_quarantining_ingest
from tillbook.streaming.resolution import resolve_and_resume
from tillbook.streaming.runner import RunningStream
from tillbook.streaming.trailing_hour import start_trailing_hours

command = CommandGroup()

_SINK_OPTIONS = ("store", "checkpoint", "follow")


def _stream(
    spark: SparkSession,
    start: Callable[..., RunningStream],
    args: Namespace,
    *sources: Source
) -> None:
    start(*sources, Store(spark, args.store), args.checkpoint, args.follow).wait()


@command(*TOPIC_OPTIONS, "store", "checkpoint", "reports", "now")
def run(spark, args):
    """run the end-to-end pipeline: landing, ingestion, anomaly detection and validation"""
    store = Store(spark, args.store)
    return print_report(
        run_pipeline(
            build_topic(spark, args),
            store,
            args.checkpoint,
            args.reports,
            resolve_now(args),
        )
    )


@command("tables", "topic", "batch-rows")
def publish(spark, args):
    """publish a table of order messages to a file topic"""
    FileTopic(spark, args.topic).publish(
        read_table(spark, args.tables, MESSAGES), args.batch_rows
    )


@command(*TOPIC_OPTIONS, *_SINK_OPTIONS)
def ingest(spark, args):
    """stream messages into the ledger and minute table; fails on a payload conflict"""
    _stream(spark, start_ingest, args, build_topic(spark, args).read_stream())


@command(*TOPIC_OPTIONS, "tables", "store", "checkpoint", "reports")
def resolve(spark, args):
    """apply the conflict_decisions table and resume the stopped ingestion from its checkpoint"""
    decisions_df = read_table(spark, args.tables, DECISIONS)
    store = Store(spark, args.store)
    return print_report(
        resolve_and_resume(
            decisions_df, build_topic(spark, args), store, args.checkpoint, args.reports
        )
    )


@command(*TOPIC_OPTIONS, *_SINK_OPTIONS)
def quarantine(spark, args):
    """ingest messages, quarantining invalid and conflicting ones without failing the stream"""
    _stream(
        spark, start_quarantining_ingest, args, build_topic(spark, args).read_stream()
    )


@command(*TOPIC_OPTIONS, *_SINK_OPTIONS)
def land(spark, args):
    """stream messages into the raw order table"""
    _stream(spark, start_landing, args, build_topic(spark, args).read_stream())


@command(*TOPIC_OPTIONS, *_SINK_OPTIONS)
def finalize(spark, args):
    """stream messages into immutable per-minute totals, storing late events separately"""
    _stream(spark, start_finalization, args, build_topic(spark, args).read_stream())


@command("tables", *_SINK_OPTIONS)
def trailing_hours(spark, args):
    """stream accepted events into one-hour sliding windows per category"""
    _stream(spark, start_trailing_hours, args, stream_table(spark, args.tables, LEDGER))


@command("tables", *_SINK_OPTIONS)
def match_probes(spark, args):
    """match the probe send and sighting streams to compute per-event latency"""
    sources = (
        stream_table(spark, args.tables, table)
        for table in (PROBE_SENDS, PROBE_SIGHTINGS)
    )
    _stream(spark, start_probe_matching, args, *sources)


@command("store", "now")
def detect(spark, args):
    """run one detector pass"""
    print(json.dumps(run_detector_pass(Store(spark, args.store), resolve_now(args))))


@command("store", "checkpoint")
def watch(spark, args):
    """run a detector pass every 30 seconds, concurrently with ingestion"""
    start_live_detector(Store(spark, args.store), args.checkpoint).wait()
