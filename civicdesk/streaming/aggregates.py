"""Headline reports kept up to date over a stream of requests.

State is a small table per group (month x borough, or borough), kept in the
query's checkpoint, so a restart continues the counts. There is no
watermark: rows for old months still count whenever they arrive, and the
state stays bounded by the number of groups, not by the rows.

Each micro-batch writes the full current result as a new snapshot folder
under its batch id; :func:`latest_snapshot` reads the newest one. Nothing
is overwritten or deleted.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from civicdesk.functions.expressions import is_known_borough, month_of


class _Snapshot:
    def __init__(self, out_dir: str, finish=None):
        self.out_dir = out_dir
        self.finish = finish

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        result = self.finish(batch) if self.finish else batch
        attempt = "a" + uuid.uuid4().hex[:12]
        result.write.mode("errorifexists").parquet(
            posixpath.join(self.out_dir, f"batch_id={batch_id}", f"attempt={attempt}")
        )


def _start(agg: DataFrame, out_dir: str, checkpoint: str, finish=None, available_now: bool = True) -> StreamingQuery:
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_Snapshot(out_dir, finish))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_monthly_volume(requests: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Request counts per (creation month, borough), as monthly_volume."""
    b = F.col("borough")
    rows = requests.where(F.col("created_date").isNotNull() & b.isNotNull() & (b != ""))
    agg = rows.groupBy(month_of("created_date").alias("month"), "borough").agg(
        F.count(F.lit(1)).alias("complaint_count")
    )
    return _start(agg, out_dir, checkpoint, available_now=available_now)


def _summary_of_boroughs(per_borough: DataFrame) -> DataFrame:
    return per_borough.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_requests"),
        F.count_if(is_known_borough("borough")).cast("bigint").alias("borough_count"),
        F.min("_first").alias("min_date"),
        F.max("_last").alias("max_date"),
    )


def stream_summary(requests: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Total rows, distinct known boroughs, first and last creation time.

    Distinct counts are not incremental, so the state is one row per borough
    value (with its count and time range) and each snapshot folds those rows
    into the one-row summary.
    """
    per_borough = requests.groupBy("borough").agg(
        F.count(F.lit(1)).alias("_n"), F.min("created_date").alias("_first"), F.max("created_date").alias("_last")
    )
    return _start(per_borough, out_dir, checkpoint, finish=_summary_of_boroughs, available_now=available_now)


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest snapshot written by a streaming report.

    A batch redone after a stop writes its snapshot again as a new attempt
    (both attempts hold the same state); one attempt is taken.
    """
    snaps = spark.read.parquet(out_dir)
    newest = snaps.groupBy("batch_id").agg(F.min("attempt").alias("attempt")).orderBy(F.desc("batch_id")).limit(1)
    return snaps.join(newest, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")
