"""All six dashboard reports from one pass over the table.

One aggregation over grouping sets reads the table once and shuffles once.
It yields both the counts per (month, borough, category), with first and
last creation times, and the counts per (agency, valid duration in µs) that
the exact median needs. That small table is written to the job's folder,
and the summary, monthly volume, top categories, category share,
over-representation and median response time are all derived from it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicdesk.functions.expressions import duration_micros, is_valid_duration, month_of, wall_clock_micros
from civicdesk.operators import reports
from civicdesk.operators.durations import median_of_counts

LONG_COLUMNS = ("report", "month", "borough", "complaint_type", "agency", "metric", "value")


def shared_counts(df: DataFrame) -> DataFrame:
    """Counts per (month, borough, complaint_type) and per (agency, valid duration), tagged by ``_set``.

    ``_set`` is 0 for the category cells and 1 for the duration counts.
    Invalid durations go to a NULL duration, which the median skips.
    """
    micros = F.when(is_valid_duration(), duration_micros())
    rows = df.select(
        month_of("created_date").alias("month"), "borough", "complaint_type", "created_date", "agency",
        micros.alias("_micros"),
    )
    grouped = rows.groupingSets(
        [["month", "borough", "complaint_type"], ["agency", "_micros"]],
        "month", "borough", "complaint_type", "agency", "_micros",
    )
    out = grouped.agg(
        F.count(F.lit(1)).alias("_n"), F.min("created_date").alias("first_created"),
        F.max("created_date").alias("last_created"), F.grouping_id().alias("_gid"),
    )
    cells_gid = 0b00011  # agency and _micros rolled up
    return out.select("*", F.when(F.col("_gid") == cells_gid, 0).otherwise(1).alias("_set")).drop("_gid")


SHARED_COUNTS = "shared_counts"
# Stated, not inferred: an empty request table writes no Parquet file to infer from.
SHARED_COUNTS_SCHEMA = (
    "month date, borough string, complaint_type string, agency string, _micros bigint, _n bigint, "
    "first_created timestamp_ntz, last_created timestamp_ntz, _set int"
)


def _read_shared(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.schema(SHARED_COUNTS_SCHEMA).parquet(posixpath.join(work_dir, SHARED_COUNTS))


def read_cells(spark: SparkSession, work_dir: str) -> DataFrame:
    """The written category cells: the columns of :func:`reports.monthly_type_counts`."""
    shared = _read_shared(spark, work_dir)
    return shared.where(F.col("_set") == 0).select(
        "month", "borough", "complaint_type", F.col("_n").alias("request_count"), "first_created", "last_created"
    )


def read_duration_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The written counts per (agency, valid duration in µs): columns agency, _micros, _n."""
    shared = _read_shared(spark, work_dir)
    return shared.where((F.col("_set") == 1) & F.col("_micros").isNotNull()).select("agency", "_micros", "_n")


def report_set(spark: SparkSession, df: DataFrame, work_dir: str) -> dict[str, DataFrame]:
    shared_counts(df).write.mode("errorifexists").partitionBy("_set").parquet(posixpath.join(work_dir, SHARED_COUNTS))
    cells = read_cells(spark, work_dir)
    durations = read_duration_counts(spark, work_dir)
    w = "request_count"
    return {
        "summary": reports.summary(cells, weight=w),
        "monthly_volume": reports.monthly_volume(cells, weight=w),
        "top_categories": reports.top_categories(cells, weight=w),
        "category_share": reports.category_share(cells, weight=w),
        "median_response_days": median_of_counts(durations, "agency", "days"),
        "overrepresentation": reports.overrepresentation(cells, weight=w),
    }


def _long(name: str, df: DataFrame, metrics, values=None) -> DataFrame:
    values = values or {}
    keys = [
        (F.col(k) if k in df.columns else F.lit(None)).cast("date" if k == "month" else "string").alias(k)
        for k in ("month", "borough", "complaint_type", "agency")
    ]
    pairs = F.array(
        *[F.struct(F.lit(m).alias("metric"), values.get(m, F.col(m)).cast("double").alias("value")) for m in metrics]
    )
    return df.select(F.lit(name).alias("report"), *keys, F.inline(pairs)).select(*LONG_COLUMNS)


def report_set_long(spark: SparkSession, df: DataFrame, work_dir: str) -> DataFrame:
    """The six reports stacked: one row per numeric value of each report row."""
    r = report_set(spark, df, work_dir)
    parts = [
        _long("summary", r["summary"], ["total_requests", "borough_count", "min_date", "max_date"],
              {"min_date": wall_clock_micros("min_date"), "max_date": wall_clock_micros("max_date")}),
        _long("monthly_volume", r["monthly_volume"], ["complaint_count"]),
        _long("top_categories", r["top_categories"], ["complaint_count"]),
        _long("category_share", r["category_share"], ["heat_cnt", "total", "pct_heat"]),
        _long("median_response_days", r["median_response_days"], ["median_response_days"]),
        _long("overrepresentation", r["overrepresentation"], ["borough_pct", "city_pct", "overrepresentation_ratio"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
