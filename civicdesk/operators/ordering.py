"""Ordered pages of the request table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from civicdesk.functions.expressions import wall_clock_micros

#: Ranges that one count cuts a span of values into; that many numbers reach the driver.
RANGES = 2_000
#: A range with this many rows or fewer, or with no more than a page, is not cut further.
FEW_ROWS = 10_000


def _order():
    return (F.asc_nulls_last("created_date"), F.asc("unique_key"))


def _range_of(rows: DataFrame, value: Column, rank: int, enough: int) -> tuple[int, int, int, int]:
    """The range of ``value`` that holds the row with this 0-based rank: first, last, rows before it, rows in it.

    Each round counts the rows of equally wide ranges and goes on in the one that holds the
    rank, until it has few rows or is a single value.
    """
    first, last, n = rows.agg(F.min(value), F.max(value), F.count(F.lit(1))).first()
    before = 0
    while n > enough and first < last:
        width = -(-(last - first + 1) // RANGES)
        # In whole decimals, as the difference of two 64-bit keys may need 65 bits.
        wide = lambda v: v.cast("decimal(20,0)")
        place = F.call_function("div", wide(value) - wide(F.lit(first)), wide(F.lit(width)))
        counts = rows.where(value.between(first, last)).groupBy(place.alias("place")).count().collect()
        for found, n in sorted(map(tuple, counts)):
            if before + n > rank:
                break
            before += n
        first += found * width
        last = min(last, first + width - 1)
    return first, last, before, n


def _edge(df: DataFrame, rank: int, dated: int, enough: int):
    """The range of (undated, time, key) around the row with this rank: its first and last place, and the rows before it."""
    undated, time, key = F.col("created_date").isNull(), wall_clock_micros("created_date"), F.col("unique_key")
    if rank < dated:
        first, last, before, n = _range_of(df.where(~undated), time, rank, enough)
        if n <= enough:
            return (False, first, -(2**63)), (False, last, 2**63 - 1), before
        rows = df.where(time == first)
    else:
        first, before, rows = 0, dated, df.where(undated)
    low, high, earlier, _ = _range_of(rows, key, rank - before, enough)
    return (rank >= dated, first, low), (rank >= dated, first, high), before + earlier


def table_page(df: DataFrame, offset: int = 0, limit: int = 50_000) -> DataFrame:
    """Rows at 0-based positions offset .. offset+limit-1 by (created_date NULLs
    last, unique_key), with their position ``seq``.

    Spark keeps at most offset + limit rows per task for an ordered limit. For
    a deep page, counts of ever finer ranges first find where it begins and
    ends, be it within one day, one instant or the rows without a date, so
    that only about a page of rows is sorted.
    """
    offset, limit = int(offset), int(limit)
    rows, before = df, 0
    if offset > 0:
        total, dated = df.agg(F.count(F.lit(1)), F.count("created_date")).first()
        if offset >= total or limit <= 0:
            return df.limit(0).select(F.lit(0).cast("bigint").alias("seq"), *df.columns)
        enough = max(limit, FEW_ROWS)
        low, _, before = _edge(df, offset, dated, enough)
        _, high, _ = _edge(df, min(offset + limit, total) - 1, dated, enough)
        place = F.struct(F.col("created_date").isNull(), F.coalesce(wall_clock_micros("created_date"), F.lit(0)), "unique_key")
        at = lambda edge: F.struct(F.lit(edge[0]), F.lit(edge[1]).cast("bigint"), F.lit(edge[2]).cast("bigint"))
        rows = df.where((place >= at(low)) & (place <= at(high)))
    page = rows.orderBy(*_order()).offset(offset - before).limit(limit)
    seq = F.row_number().over(Window.orderBy(*_order())) - 1 + F.lit(offset)
    return page.select(seq.cast("bigint").alias("seq"), *df.columns)
