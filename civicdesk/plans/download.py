"""A download of API windows into a CSV extract that goes on where it was stopped.

The windows are read in steps: each step asks every unfinished window for its
next pages, all windows at once, and writes what it got with the requests that it made. Only a step
whose write has committed counts. So a run that starts after a stop sees
from the steps which page comes next in each window, and requests nothing before it again.

Once every window has given an empty page, the extract and the request log are made from the
steps and replace those of the last run. Then the run is marked as finished, and the next one starts afresh.
"""

from __future__ import annotations

import json
import posixpath
import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window, functions as F

from civicdesk.plans.workspace import finished_folders
from civicdesk.schema import REQUEST_COLUMNS
from civicdesk.sources.csv_files import write_csv
from civicdesk.sources.paged_source import request_log


def _open_windows(spark: SparkSession, windows, steps: list[str], page_limit: int) -> list[tuple[str, str, int]]:
    """Windows without an empty page so far, each with the offset to go on at; one row per window is collected."""
    left = {(str(start), str(end)): 0 for start, end in windows}
    if steps:
        seen = request_log(spark.read.parquet(*steps)).groupBy("slice_start", "slice_end").agg(
            F.max("page_offset").alias("last"), F.min("records").alias("least"))
        for r in seen.collect():
            window = str(r.slice_start), str(r.slice_end)
            if r.least == 0:
                left.pop(window, None)
            elif window in left:
                left[window] = r["last"] + page_limit
    return [(*window, offset) for window, offset in sorted(left.items())]


def download_windows(spark: SparkSession, reader: DataFrameReader, windows, path: str, *, page_limit: int = 50_000,
                     pages_per_step: int = 20, mode: str = "errorifexists") -> DataFrame:
    """Download ``windows``, pairs of first and last day, to ``path``; returns the request log.

    ``reader`` is a reader of the paged request source. The extract goes to the folder
    ``extract`` below ``path`` and the log to ``log``. ``mode`` is Spark's save mode for both: "overwrite"
    replaces the last run's. A run that goes on after a stop needs the same windows and page limit.

    The log has one row per request: slice_start, slice_end, page_offset, record_count, and
    total_records, the window's records up to and including this request.
    """
    progress = posixpath.join(path, "progress")
    run = posixpath.join(progress, f"run-{len(finished_folders(spark, posixpath.join(progress, 'finished'))):06d}")
    while todo := _open_windows(spark, windows, steps := finished_folders(spark, run), page_limit):
        slices = json.dumps([[start, end, page_limit, offset, pages_per_step] for start, end, offset in todo])
        pages = reader.option("slices", slices).option("mark_requests", "true").load()
        pages.write.parquet(posixpath.join(run, f"step-{uuid.uuid4().hex}"))

    columns = "slice_start date, slice_end date, page_offset bigint, record_count bigint, total_records bigint"
    rows = spark.read.parquet(*steps) if steps else None
    if rows is None:
        log, records = spark.createDataFrame([], columns), spark.createDataFrame([], ", ".join(f"{c} string" for c in REQUEST_COLUMNS))
    else:
        so_far = Window.partitionBy("slice_start", "slice_end").orderBy("page_offset")
        log = request_log(rows).withColumnRenamed("records", "record_count").withColumn("total_records", F.sum("record_count").over(so_far))
        records = rows.where("position >= 0").orderBy("slice_start", "slice_end", "page_offset", "position").select(*REQUEST_COLUMNS)
    write_csv(records, posixpath.join(path, "extract"), mode)
    log.write.mode(mode).parquet(posixpath.join(path, "log"))
    spark.range(1).write.parquet(posixpath.join(progress, "finished", posixpath.basename(run)))
    return spark.read.schema(columns).parquet(posixpath.join(path, "log"))
