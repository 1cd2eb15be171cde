"""API pages to a CSV extract folder, with no typing."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from civicdesk.schema import REQUEST_COLUMNS
from civicdesk.sources.api_pages import page_records
from civicdesk.sources.csv_files import read_csv_text, write_csv


def extract_api_to_csv(spark: SparkSession, pages: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write every record of status-200 array pages as CSV text, in arrival order.

    Absent fields are empty, extra fields dropped, repeats kept. ``path``
    must be a new folder unless the caller passes ``mode="overwrite"``. A global
    sort on (fetched_at, page_id, position) range-partitions the records, so
    part files follow arrival order. Returns the folder read back as text.
    """
    recs = page_records(pages, keep=("fetched_at", "page_id"))
    ordered = recs.orderBy("fetched_at", "page_id", "position").select(*REQUEST_COLUMNS)
    write_csv(ordered, path, mode)
    return read_csv_text(spark, path).select(*REQUEST_COLUMNS)


def extract_source_to_csv(spark: SparkSession, records: DataFrame, path: str, work_dir: str,
                          mode: str = "errorifexists") -> DataFrame:
    """Write what the paged request source returns as CSV text to the folder ``path``.

    ``mode`` is Spark's save mode: pass "overwrite" to replace an earlier extract.
    Rows are in order of window, offset and position. They are staged below
    ``work_dir`` before they are sorted, so each page is requested once.
    """
    staged = posixpath.join(work_dir, "requested")
    records.write.parquet(staged)
    ordered = spark.read.schema(records.schema).parquet(staged).where("position >= 0").orderBy("slice_start", "page_offset", "position")
    write_csv(ordered.select(*REQUEST_COLUMNS), path, mode)
    return read_csv_text(spark, path).select(*REQUEST_COLUMNS)
