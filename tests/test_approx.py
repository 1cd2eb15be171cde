"""Approximate reports against brute-force exact answers over the same tables."""

import bisect

import pytest
from pyspark.sql import functions as F

from civicdesk import jobs
from civicdesk.functions.expressions import month_of
from civicdesk.plans.cleaning import ACCEPTED, classify_api, classify_csv
from civicdesk.sources.tables import read_requests, read_table
from oracle import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_keys_within_bounds_and_exact_when_small(spark, scale):
    tables = data_dir(scale)
    keyed = read_requests(spark, tables).select("created_date", "unique_key")
    for recs in (classify_csv(read_table(spark, tables, "extract_files"), read_table(spark, tables, "extract_lines")),
                 classify_api(read_table(spark, tables, "api_pages"))):
        keyed = keyed.unionByName(recs.where(F.col("outcome") == ACCEPTED).select("created_date", "unique_key"))
    exact = {r.month: r.n for r in keyed.groupBy(month_of("created_date").alias("month"))
             .agg(F.count_distinct("unique_key").alias("n")).collect()}
    got = {r.month: r.distinct_keys for r in jobs.approx_distinct_keys(spark, tables).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n < 1000:
            assert got[month] == n, month
        else:
            assert abs(got[month] - n) <= 0.05 * n, month


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_median_rank_is_near_the_middle(spark, scale):
    tables = data_dir(scale)
    df = read_requests(spark, tables)
    micros = ((F.col("closed_date") - F.col("created_date")).cast("decimal(24,6)") * 1_000_000).cast("bigint")
    valid = df.where(F.col("closed_date").isNotNull() & F.col("created_date").isNotNull()).select(
        "agency", micros.alias("us")).where((F.col("us") >= 0) & (F.col("us") < 30 * 86_400 * 1_000_000))
    groups = {}
    for r in valid.collect():
        groups.setdefault(r.agency, []).append(r.us / 3_600_000_000)
    got = {r.agency: r for r in jobs.approx_median_response(spark, tables).collect()}
    assert set(got) == set(groups)
    for agency, values in groups.items():
        values.sort()
        n = len(values)
        row = got[agency]
        assert row.valid_count == n
        v = row.approx_median_hours
        lo = bisect.bisect_left(values, v - 1e-9)
        hi = bisect.bisect_right(values, v + 1e-9) - 1
        assert lo <= hi, (agency, v)
        middle = (n - 1) / 2
        nearest = min(max(middle, lo), hi)
        assert abs(nearest - middle) <= 0.01 * n, (agency, v)
