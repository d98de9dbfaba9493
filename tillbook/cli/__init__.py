"""Order-event analytics on Spark.

The exit code is 0 on success, 1 if a check failed or a job aborted, and 2 for an invalid request.
"""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.cli import checks, maintenance, reads, streams
from tillbook.plans.reads.parameters import BadRequest
from tillbook.session import session_builder
from tillbook.sources.store import ConcurrentWriteError
from tillbook.streaming.ingest import PayloadConflictError


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (streams, reads, checks, maintenance):
        module.command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    try:
        return args.run(spark or session_builder().getOrCreate(), args) or 0
    except (BadRequest, FileNotFoundError) as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 2
    except (PayloadConflictError, ConcurrentWriteError) as error:
        print(f"tillbook: {error}", file=sys.stderr)
        return 1
