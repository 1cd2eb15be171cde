"""CSV folders in the dialect of the original extracts.

Quotes are doubled, embedded commas and newlines are quoted, nothing is
trimmed, times carry six fraction digits and missing values are empty
fields. Reading binds columns by header name, not by position.

Embedded newlines need ``multiLine``, which reads each file in one task; a
folder written by Spark has one file per task, so reads stay parallel.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from civicdesk.schema import REQUEST_COLUMNS, REQUEST_READ_SCHEMA, project_strict
from civicdesk.sources.csv_records import read_records, split_fields

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV folder with a header line. ``mode`` is Spark's save mode."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A CSV folder as all-text columns named by its header; empty fields are NULL."""
    return spark.read.options(**READ_OPTIONS).csv(path)


def read_requests_csv(spark: SparkSession, path: str) -> DataFrame:
    """A request CSV folder, bound by header name and cast to the table types."""
    text = project_strict(read_csv_text(spark, path), REQUEST_COLUMNS)
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REQUEST_READ_SCHEMA])


def read_extract_folder(spark: SparkSession, path: str, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """A folder of raw CSV extract files as the (files, lines) pair the CSV load takes.

    Each file has its own header line, so files with different column orders
    or extra columns bind correctly later. A large file is read by many tasks
    (:mod:`civicdesk.sources.csv_records`). The fields, however many, are split
    from each record with quotes undoubled, and an empty field is ''.
    Records are staged as Parquet under ``work_dir``.

    files: file_name (the file's full path, unique even where sub-folders
    reuse a name), window_start and window_end (NULL: unknown for raw
    files), downloaded_at (the file's modification time), header.
    lines: line_id (increasing with position), file_name, line_no (1-based,
    header not counted), fields (the record's fields in file order).
    """
    staged = posixpath.join(work_dir, "raw_records")
    records = read_records(spark, path, work_dir).withColumn("fields", split_fields(F.col("record"))).drop("record")
    records.write.mode("errorifexists").parquet(staged)
    records = spark.read.schema(records.schema).parquet(staged)
    files = records.where("number = 1").select(
        "file_name",
        F.lit(None).cast("date").alias("window_start"),
        F.lit(None).cast("date").alias("window_end"),
        "downloaded_at",
        F.col("fields").alias("header"),
    )
    # Ids leave room for the records of all earlier files: one row per file.
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    starts = records.groupBy("file_name").agg(F.max("number").alias("records")).select(
        "file_name", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("start"))
    lines = records.where("number > 1").join(starts, "file_name").select(
        (F.col("start") + F.col("number")).alias("line_id"), "file_name", (F.col("number") - 1).alias("line_no"), "fields")
    return files, lines
