"""Exact median of a BIGINT column per group, without holding a group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one task's
memory and sorts them there; with few, large groups that task becomes the
bottleneck. Here the work is split in three aggregations that all combine
map-side first:

1. count rows per (group, value): repeated values collapse before any shuffle;
2. count per (group, coarse bucket of the value) and take running totals per
   group over the buckets only (tens of thousands of rows per group at most);
3. keep the one or two buckets that hold the middle ranks, and rank the
   distinct values inside just those buckets.

The result is exact: the two middle values of the sorted group (equal for
an odd count). Group keys may be NULL; NULL is a group of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

# Bucket width as a power of two of the value unit. For microsecond
# durations under 30 days, 2^26 us (about 67 s) gives at most ~38,600
# buckets per group.
DEFAULT_BUCKET_BITS = 26


def _null_safe_on(left: DataFrame, right: DataFrame, keys):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _within(start: str, rank: str, end: str):
    return (F.col(start) <= F.col(rank)) & (F.col(rank) < F.col(end))


def median_bounds(df: DataFrame, keys, value: str, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Per group: ``n`` (row count), ``lo_value`` and ``hi_value``.

    lo_value and hi_value are the values at 0-based ranks (n-1) div 2 and
    n div 2 of the group's sorted values, so the median is their mean.
    Rows whose value is NULL are ignored.
    """
    keys = list(keys)
    base = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("bigint").alias("_v"))
    counts = base.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    return median_bounds_of_counts(counts, keys, "_v", "_c", bucket_bits)


def median_bounds_of_counts(counts: DataFrame, keys, value: str, count: str,
                            bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """As :func:`median_bounds`, from a table of (group keys, value, row count)
    holding each (group, value) at most once and no NULL value."""
    keys = list(keys)
    counts = counts.select(*keys, F.col(value).cast("bigint").alias("_v"), F.col(count).cast("bigint").alias("_c"))
    counts = counts.withColumn("_b", F.shiftright("_v", bucket_bits))

    buckets = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    by_group = Window.partitionBy(*keys)
    running = by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = (
        buckets.withColumn("_end", F.sum("_bc").over(running))
        .withColumn("_n", F.sum("_bc").over(by_group))
        .withColumn("_start", F.col("_end") - F.col("_bc"))
        .withColumn("_lo", F.expr("(_n - 1) div 2"))
        .withColumn("_hi", F.expr("_n div 2"))
    )
    targets = buckets.where(_within("_start", "_lo", "_end") | _within("_start", "_hi", "_end")).select(*keys, "_b", "_start", "_n", "_lo", "_hi")

    t = targets.alias("t")
    c = counts.alias("c")
    # Null-safe on every key, so no inferred filter sets the two readers of
    # ``counts`` apart and both reuse one exchange (one scan of the input).
    on = _null_safe_on(c, t, [*keys, "_b"])
    picked = c.join(t, on, "inner").select(
        *[c[k].alias(k) for k in keys], c["_b"], c["_v"], c["_c"], t["_start"], t["_n"], t["_lo"], t["_hi"]
    )
    in_bucket = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    picked = picked.withColumn("_vend", F.col("_start") + F.sum("_c").over(in_bucket)).withColumn(
        "_vstart", F.col("_vend") - F.col("_c")
    )
    return picked.groupBy(*keys).agg(
        F.max("_n").alias("n"),
        F.max(F.when(_within("_vstart", "_lo", "_vend"), F.col("_v"))).alias("lo_value"),
        F.max(F.when(_within("_vstart", "_hi", "_vend"), F.col("_v"))).alias("hi_value"),
    )
