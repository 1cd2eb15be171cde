"""Properties: idempotent loads, balanced counts, partition-independent results."""

import decimal
import json
import os

from hypothesis import given, settings, strategies as st

from civicdesk import jobs
from civicdesk.functions.expressions import ratio_half_up
from oracle import data_dir


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**12)), min_size=1, max_size=40))
def test_half_up_matches_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_up("n", "d")).collect()]
    want = [float((decimal.Decimal(n) / decimal.Decimal(d)).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP))
            for n, d in pairs]
    assert got == want


def test_results_do_not_depend_on_partitioning(spark):
    tables = data_dir("sf0.01")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([sorted(map(tuple, f(spark, tables).collect()), key=repr)
                            for f in (jobs.median_response_days, jobs.overrepresentation, jobs.top_categories,
                                      jobs.paged_scan)])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_results_do_not_depend_on_session_zone(spark):
    tables = data_dir("sf0.01")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = []
        for tz in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            out.append([sorted(map(tuple, f(spark, tables).collect()), key=repr)
                        for f in (jobs.monthly_volume, jobs.monthly_median_response, jobs.coerce_timestamps)])
        assert out[0] == out[1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_paged_source_reads_each_row_once(spark, scratch):
    from civicdesk.sources.paged_source import PagedRequestSource

    # Made-up records: five share one creation time, one is in a later slice.
    recs = [{"unique_key": str(k), "created_date": "2024-01-03T10:00:00.000"} for k in (5, 3, 1, 4, 2)]
    recs.append({"unique_key": "9", "created_date": "2024-01-09T00:00:00.000", "extra": "dropped"})
    records_file, log_file = os.path.join(scratch, "records.json"), os.path.join(scratch, "log.txt")
    with open(records_file, "w") as fh:
        json.dump(recs, fh)
    spark.dataSource.register(PagedRequestSource)
    df = (spark.read.format("paged_requests").option("fetch", "fake_api:fetch").option("records_file", records_file)
          .option("log_file", log_file).option("start", "2024-01-01").option("end", "2024-01-14")
          .option("slice_days", "7").option("page_limit", "2").load())
    got = sorted((r.unique_key, r.page_offset, r.position) for r in df.collect())
    assert [g[0] for g in got] == ["1", "2", "3", "4", "5", "9"]
    with open(log_file) as fh:
        fetches = [line.split() for line in fh]
    assert sum(1 for s, _ in fetches if s == "2024-01-01") == 4


def test_paged_source_with_a_bound_fetch_pages_until_empty(spark):
    from civicdesk.sources.paged_source import source_with_fetch

    # Made-up records: seven in one slice, served three per page.
    records = [{"unique_key": str(k), "created_date": "2024-01-02T00:00:00"} for k in range(7)]

    def fetch(slice_start, slice_end, offset, limit, options):
        return records[offset:offset + limit] if slice_start == "2024-01-01" else []

    spark.dataSource.register(source_with_fetch(fetch))
    df = (spark.read.format("paged_requests").option("start", "2024-01-01").option("end", "2024-01-14")
          .option("slice_days", "7").option("page_limit", "3").load())
    got = sorted((int(r.unique_key), r.page_offset, r.position) for r in df.collect())
    assert got == [(k, (k // 3) * 3, k % 3) for k in range(7)]
