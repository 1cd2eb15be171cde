"""Approximate aggregates for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from civicdesk.functions.expressions import is_known_borough

# Months whose sketch estimate is under this are counted exactly; the
# sketch error there is far below the margin, so every month with fewer
# than 1,000 keys is exact.
EXACT_BELOW = 2_000


def approx_distinct_keys(keyed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct keys per month: a HyperLogLog++ sketch per month, exact for small months.

    ``keyed`` has columns month and unique_key. The sketch pass shuffles one
    small sketch per month and task; its result, one row per month, comes to
    Spark's driver. Months the sketch puts under ``EXACT_BELOW`` are then counted
    exactly in a second pass that keeps only those months' rows, so only
    they shuffle their keys. The input is read twice in all.
    """
    spark = keyed.sparkSession
    sketch = [
        (r["month"], int(r["_approx"]))
        for r in keyed.groupBy("month").agg(F.approx_count_distinct("unique_key", rsd).alias("_approx")).collect()
    ]
    schema = "month date, distinct_keys bigint"
    large = spark.createDataFrame([(m, n) for m, n in sketch if n >= EXACT_BELOW], schema)
    small = [m for m, n in sketch if n < EXACT_BELOW]
    if not small:
        return large
    month = F.col("month")
    dated = [m for m in small if m is not None]
    in_small = month.isin(dated) if dated else F.lit(False)
    if None in small:
        in_small = in_small | month.isNull()
    exact = keyed.where(in_small).groupBy("month").agg(F.count_distinct("unique_key").cast("bigint").alias("distinct_keys"))
    return large.unionByName(exact)


def approx_top_categories(df: DataFrame, k: int = 10, group: str = "borough", category: str = "complaint_type") -> DataFrame:
    """Top k categories per known borough with bounded count error.

    The per-(borough, category) counts combine map-side, so only distinct
    cells cross the shuffle; that makes exact counts as cheap as a sketch
    here, and an exact count meets any error bound. Ties go to the category
    in binary order.
    """
    c = F.col(category)
    rows = df.where(is_known_borough(group) & c.isNotNull() & (c != ""))
    counts = rows.groupBy(group, category).agg(F.count(F.lit(1)).alias("approx_count"))
    order = Window.partitionBy(group).orderBy(F.desc("approx_count"), F.asc(category))
    return (
        counts.withColumn("_r", F.row_number().over(order))
        .where(F.col("_r") <= k)
        .select(group, category, "approx_count")
    )
