"""The scheduled daily run: load what is new, then publish the dashboard's reports."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicdesk.plans.loads import load_all_sources
from civicdesk.plans.report_set import report_set_long
from civicdesk.plans.table import RequestTable


def daily_refresh(spark: SparkSession, table: RequestTable, files: DataFrame, lines: DataFrame, pages: DataFrame,
                  work_dir: str, published: str, mode: str = "errorifexists") -> DataFrame:
    """Load all sources into ``table``, then write the six reports over it to ``published``.

    ``mode="overwrite"`` replaces the reports of the last run. ``work_dir``
    gets the rejected records (``rejects``: source, record id, reason) and the
    counts per source and outcome (``metrics``). Loads keep stored rows, so a
    second run on the same sources adds none and publishes the same reports.
    """
    csv, api = load_all_sources(spark, table, files, lines, pages, work_dir)
    rejects = csv.rejects.select(F.lit("csv").alias("source"), F.col("line_id").alias("record_id"), "reason").unionByName(
        api.rejects.select(F.lit("api").alias("source"), "record_id", "reason"))
    rejects.write.parquet(posixpath.join(work_dir, "rejects"))
    csv.metrics.unionByName(api.metrics).write.parquet(posixpath.join(work_dir, "metrics"))
    reports = report_set_long(spark, table.read(), work_dir)
    reports.write.mode(mode).parquet(published)
    return spark.read.schema(reports.schema).parquet(published)
