"""The layout for several filters, and downloads that are stopped. All rows and records are made up."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from civicdesk.plans.download import download_windows
from civicdesk.plans.layout import look_up, store_for_lookups
from civicdesk.sources.csv_files import read_csv_text
from civicdesk.sources.paged_source import source_with_fetch
from helpers import T0, request, requests_df


def rows_read(df):
    """Rows that the Parquet scan of ``df``, not run before, hands on after skipping row groups."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan()
        df._jdf.queryExecution().toRdd().count()
        return plan.collectLeaves().apply(0).metrics().apply("numOutputRows").value()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_each_filter_alone_reads_part_of_the_rows(spark, scratch):
    rng = random.Random(3)
    rows = [request(i, created=None if i % 50 == 0 else T0 + dt.timedelta(minutes=rng.randrange(130_000)), agency=rng.choice("ABCDEFGH") * 2,
                    ctype=rng.choice(["heat", "heat", "heat", *map(str, range(20))]), borough=rng.choice(["x", "y", "z", "", None]))
            for i in range(12_000)]
    df = requests_df(spark, rows)
    store_for_lookups(df, scratch + "/t", rows_per_file=100)
    lookups = {"created_date": "2024-02-01", "borough": "y", "complaint_type": "7", "agency": "CC"}
    for column, value in lookups.items():
        found = look_up(spark, scratch + "/t", column, value)
        matches = F.col(column).cast("date").cast("string") if column == "created_date" else F.col(column)
        expected = sorted(r.unique_key for r in df.where(matches == value).collect())
        assert len(expected) <= rows_read(found) < 12_000 * 0.6
        assert sorted(r.unique_key for r in found.collect()) == expected != []
    assert spark.read.parquet(scratch + "/t").count() == 12_000


def test_an_empty_table_is_stored(spark, scratch):
    store_for_lookups(requests_df(spark, []), scratch + "/t")
    assert look_up(spark, scratch + "/t", "agency", "A").count() == 0


def test_a_stopped_download_goes_on_at_the_next_page(spark, scratch):
    log, stop = scratch + "/log", scratch + "/stop"

    def fetch(start, end, offset, limit, options):
        with open(log, "a") as f:
            f.write(json.dumps([start, offset]) + "\n")
        if os.path.exists(stop) and start == "2024-01-01" and offset >= 12:
            raise RuntimeError("made-up outage")
        served = {"2024-01-01": 17, "2024-01-08": 4, "2024-01-15": 0}[start]
        return [{"unique_key": f"{start} {i}"} for i in range(offset, min(served, offset + limit))]

    def requests():
        with open(log) as f:
            return [tuple(json.loads(line)) for line in f]

    spark.dataSource.register(source_with_fetch(fetch))
    windows = [("2024-01-01", "2024-01-07"), ("2024-01-08", "2024-01-14"), ("2024-01-15", "2024-01-21")]
    run = lambda: download_windows(spark, spark.read.format("paged_requests"), windows, scratch + "/out", page_limit=3, pages_per_step=2, mode="overwrite")
    open(stop, "w").close()
    with pytest.raises(Exception, match="made-up outage"):
        run()
    before = requests()
    os.remove(stop)
    got = {(str(r.slice_start), r.page_offset): (r.record_count, r.total_records) for r in run().collect()}
    assert got == {("2024-01-01", o): (min(3, 17 - o), min(17, o + 3)) for o in range(0, 17, 3)} | {
        ("2024-01-01", 18): (0, 17), ("2024-01-08", 0): (3, 3), ("2024-01-08", 3): (1, 4), ("2024-01-08", 6): (0, 4), ("2024-01-15", 0): (0, 0)}
    after = requests()[len(before):]
    assert min(o for s, o in after if s == "2024-01-01") == 12 and len(after) == len(set(after))
    keys = lambda: [r.unique_key for r in read_csv_text(spark, scratch + "/out/extract").collect()]
    expected = [f"2024-01-01 {i}" for i in range(17)] + [f"2024-01-08 {i}" for i in range(4)]
    assert sorted(keys()) == sorted(expected)
    # The next run starts afresh and replaces the extract.
    assert run().count() == 11 and sorted(keys()) == sorted(expected)
    assert len(requests()) == len(before) + len(after) + 11
