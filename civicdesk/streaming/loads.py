"""Continuous loads into the request table, safe to stop and restart.

Each micro-batch runs the batch load on its own records, with first write
wins against everything already in the table, and appends one segment
named after the batch id. Progress lives in the query's checkpoint: a batch
whose output committed is never run again, and a batch interrupted half-way
is re-run by Spark with the same input. If its segment never committed,
readers never saw it and the re-run writes a new attempt; if it did, the
re-run finds it and writes nothing. A restart therefore never writes a key
twice, and nothing is deleted.

Records are loaded in stream order; within a micro-batch, by arrival
(fetched_at, page_id, position for pages; downloaded_at, file_name, line_no
for extracts). Nothing is dropped for lateness.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from civicdesk.plans import loads
from civicdesk.plans.table import RequestTable
from civicdesk.plans.workspace import path_exists

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("scan_id", T.LongType()),
        T.StructField("slice_start", T.DateType()),
        T.StructField("slice_end", T.DateType()),
        T.StructField("page_offset", T.LongType()),
        T.StructField("page_limit", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

EXTRACT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("downloaded_at", T.TimestampNTZType()),
        T.StructField("header", T.ArrayType(T.StringType())),
    ]
)


def read_landing(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A Parquet landing folder as a stream; files are taken oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _has_success(spark: SparkSession, counts: str) -> bool:
    """Whether an attempt of a batch has finished writing its load counts."""
    jvm = spark.sparkContext._jvm
    found = jvm.org.apache.hadoop.fs.Path(posixpath.join(counts, "attempt=*", "_SUCCESS"))
    matches = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(found)
    return matches is not None and len(matches) > 0


def _batch_segment(source: str, batch_id: int) -> str:
    return f"{source}-batch-{batch_id:010d}"


class _BatchLoad:
    """The foreachBatch body: one load per micro-batch, metrics kept per batch."""

    def __init__(self, table: RequestTable, work_dir: str, source: str, lines: DataFrame | None = None):
        self.table = table
        self.work_dir = work_dir
        self.source = source
        self.lines = lines

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        segment = _batch_segment(self.source, batch_id)
        counts = posixpath.join(self.work_dir, "metrics", f"batch_id={batch_id}")
        if self.table.committed_segment(segment) is not None and _has_success(spark, counts):
            return
        run = "a" + uuid.uuid4().hex[:12]
        attempt = posixpath.join(self.work_dir, "batches", f"{segment}-{run}")
        metrics = posixpath.join(counts, f"attempt={run}")
        if self.source == "api":
            loads.load_api_pages(spark, self.table, batch, attempt, segment=segment, metrics_path=metrics)
        else:
            # The batch names few files (bounded by the trigger size): push their
            # names into the scan of the records instead of joining every record.
            names = [r["file_name"] for r in batch.select("file_name").distinct().collect()]
            lines = self.lines.where(F.col("file_name").isin(names)) if names else self.lines.limit(0)
            loads.load_csv_extract(spark, self.table, batch, lines, attempt, segment=segment, metrics_path=metrics)


def stream_load_api(pages: DataFrame, table: RequestTable, work_dir: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Load a stream of API pages into the table (first write wins)."""
    writer = pages.writeStream.foreachBatch(_BatchLoad(table, work_dir, "api")).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_load_csv(files: DataFrame, lines: DataFrame, table: RequestTable, work_dir: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Load extract files as their metadata rows land; ``lines`` holds the records.

    Files missing a header name are refused (recorded per batch) and the
    stream goes on.
    """
    writer = files.writeStream.foreachBatch(_BatchLoad(table, work_dir, "csv", lines)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def running_metrics(spark: SparkSession, work_dir: str) -> DataFrame:
    """Counts per (source, outcome) summed over all finished batches.

    A batch redone after a stop may have counts from more than one attempt;
    they are equal (the same staged input against the same committed
    segment), so one attempt per batch is taken.
    """
    path = posixpath.join(work_dir, "metrics")
    if not path_exists(spark, path):
        return spark.createDataFrame([], "source string, outcome string, records bigint")
    rows = spark.read.parquet(path)
    first = rows.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return (
        rows.join(first, ["batch_id", "attempt"], "left_semi")
        .groupBy("source", "outcome")
        .agg(F.sum("records").cast("bigint").alias("records"))
    )
