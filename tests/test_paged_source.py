"""Pushed-down dates, record batches and the request log of the paged source. All records are made up."""

import datetime as dt
import json

import pytest
from civicdesk.sources.paged_source import source_with_fetch

DAYS = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(28)]


@pytest.fixture
def service(spark, scratch):
    """One record at noon each day, served two per page; every request is logged."""
    log = scratch + "/log"
    open(log, "w").close()

    def fetch(start, end, offset, limit, options):
        with open(log, "a") as f:
            f.write(json.dumps([start, end, offset]) + "\n")
        inside = [d for d in map(str, DAYS) if start <= d <= end]
        return [{"unique_key": int(d[-2:]), "created_date": d + "T12:00:00", "agency": None} for d in inside[offset:offset + limit]]

    spark.dataSource.register(source_with_fetch(fetch))
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    reader = spark.read.format("paged_requests").option("page_limit", "2").option("start", "2024-01-01").option("end", "2024-01-28")

    def requests():
        with open(log) as f:
            return [json.loads(line) for line in f]

    yield reader, requests
    spark.conf.unset("spark.sql.python.filterPushdown.enabled")


@pytest.mark.parametrize("condition, first, last", [
    ("created_date >= '2024-01-10T13:00:00' AND created_date < '2024-01-17'", 11, 16),
    ("created_date = '2024-01-05T12:00:00'", 5, 5),
    ("created_date IN ('2024-01-03T12:00:00', '2024-01-09T12:00:00')", 3, 9),
    ("created_date > '2024-03'", 1, 0),
    ("created_date > '2025-01-01'", 1, 0),
    ("created_date IS NOT NULL AND agency IS NULL", 1, 28),
])
def test_a_date_filter_becomes_the_requested_window(service, condition, first, last):
    reader, requests = service
    got = reader.option("push_dates", "true").load().where(condition)
    keys = sorted(int(r.unique_key) for r in got.collect())
    every = sorted(int(d.day) for d in DAYS if first <= d.day <= last)
    assert keys == ([3, 9] if " IN " in condition else every)
    if "2024-03'" not in condition:
        # A day's edge may hold a time that the condition excludes.
        assert all(first - 1 <= int(start[-2:]) and int(end[-2:]) <= last + 1 for start, end, _ in requests())
    if "2025" in condition:
        assert requests() == []


def test_without_the_option_every_window_is_requested(service):
    reader, requests = service
    assert reader.load().where("created_date < '2024-01-02'").count() == 1
    assert {start for start, _, _ in requests()} == {"2024-01-01", "2024-01-08", "2024-01-15", "2024-01-22"}
