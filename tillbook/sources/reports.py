"""Job reports: a small JSON summary plus detail rows that Spark writes as Parquet."""

import json
import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tillbook.sources.files import SharedPath

log = logging.getLogger(__name__)


def row_to_json() -> Column:
    """Serialize the whole row as a JSON object, keeping null fields and formatting timestamps in UTC."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "ignoreNullFields": "false",
    }
    return F.to_json(struct("*"), options)


def collect_scalars(*dfs: DataFrame) -> Row:
    """Collect several single-row, single-column DataFrames as scalar subqueries of one query."""
    single_row_df = dfs[0].sparkSession.range(1, numPartitions=1)
    return single_row_df.select(*(df.scalar() for df in dfs)).first()


class Report:
    """A report written to a new directory under ``location``. Earlier reports are preserved."""

    def __init__(self, spark: SparkSession, location: str, name: str):
        started_at = datetime.now(timezone.utc)
        self.folder = SharedPath(
            spark,
            f"{location}/{name}/{started_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}",
        )
        self.summary = {"report": name, "started_at": started_at.isoformat()}
        self.rows: DataFrame | None = None

    @property
    def passed(self) -> bool:
        return self.summary["result"] == "passed"

    def save_rows(self, df: DataFrame) -> DataFrame:
        """Write the report's rows and return a DataFrame backed by the written files."""
        output_dir = f"{self.folder}/rows"
        df.write.parquet(output_dir)
        self.rows = df.sparkSession.read.schema(df.schema).parquet(output_dir)
        return self.rows

    def finish(self, passed: bool = True, **metrics) -> "Report":
        """Write ``summary.json``, which marks the report as complete. Amounts become exact strings."""
        self.summary.update(result="passed" if passed else "failed", **metrics)
        (self.folder / "summary.json").create(self.to_json())
        log.log(
            logging.INFO if passed else logging.WARNING,
            "%s: %s",
            self.folder,
            self.summary["result"],
        )
        return self

    def to_json(self) -> str:
        return json.dumps(self.summary, indent=2, default=str)
