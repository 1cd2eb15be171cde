"""Daily activity, hot spots, request history and monthly refreshes against plain Python. All rows are made up."""

import datetime as dt
import math
import os
import statistics
from collections import Counter

import pytest

from civicdesk import jobs
from civicdesk.operators import activity
from civicdesk.plans.cleaning import classify_api, classify_csv
from civicdesk.plans.history import request_history
from helpers import page, request, requests_df
from oracle import data_dir

DAY = dt.timedelta(days=1)
START = dt.datetime(2024, 1, 30)
PAGE_SCHEMA = ("page_id long, scan_id long, slice_start date, slice_end date, page_offset long, page_limit int, "
               "fetched_at timestamp_ntz, http_status int, body string")


def test_backlog_counts_every_day_and_keeps_unknown_agencies(spark):
    df = requests_df(spark, [
        request(1, START, START + 2 * DAY, agency="A"), request(2, START + DAY, None, agency="A"),
        request(3, START + 2 * DAY, START + 9 * DAY, agency=None), request(4, START, START, agency=""),
        request(5, START, START - DAY, agency="left out"), request(6, None, START, agency="left out"),
    ])
    got = {(r.agency, (r.day - START.date()).days): (r.opened, r.closed, r.open_at_end)
           for r in activity.daily_backlog(activity.daily_moves(df)).collect()}
    assert got == {
        ("A", 0): (1, 0, 1), ("A", 1): (1, 0, 2), ("A", 2): (0, 1, 1),
        (None, 0): (0, 0, 0), (None, 1): (0, 0, 0), (None, 2): (1, 0, 1),
        ("", 0): (1, 1, 0), ("", 1): (0, 0, 0), ("", 2): (0, 0, 0),
    }


@pytest.mark.parametrize("length", [1, 12, 13, 24])
def test_volume_trend_against_plain_python(spark, length):
    volume = [(i * i * 7 + 3) % 5 for i in range(length)]
    volume[0], volume[-1] = 1, 2
    made = [request(100 * i + j, START + i * DAY) for i, n in enumerate(volume) for j in range(n)]
    got = sorted(activity.volume_trend(activity.daily_requests(requests_df(spark, made))).collect(), key=lambda r: r.day)
    assert [r.requests for r in got] == volume
    trend = {i: sum(volume[i - 3:i + 4]) / 7 for i in range(3, length - 3)}
    assert [r.trend for r in got] == [None if i not in trend else pytest.approx(trend[i], abs=1e-6) for i in range(length)]
    if length < 13:
        assert all(r.seasonal is None and r.residual is None for r in got)
        return
    means = [statistics.mean(volume[i] - trend[i] for i in trend if i % 7 == w) for w in range(7)]
    for i, r in enumerate(got):
        season = means[i % 7] - statistics.mean(means)
        assert r.seasonal == pytest.approx(season, abs=2e-6)
        assert r.residual == (None if i not in trend else pytest.approx(volume[i] - trend[i] - season, abs=2e-6))


def test_hot_spots_against_plain_python(spark):
    places = [(x * 5 % 7, x * x % 6, "ab"[x % 3 == 0]) for x in range(60)] + [(40, 40, "b")]
    made = [request(i, ctype=t, lat=(a + 0.5) / 64, lon=-(b + 0.5) / 64) for i, (a, b, t) in enumerate(places)]
    made += [request(900, lat=0.0, lon=0.0), request(901, lat=math.inf), request(902, ctype=""), request(903, lon=None)]
    cells = Counter((t, a, -b - 1) for a, b, t in places)
    grid = {c[1:] for c in cells}
    n = len(grid)
    want = {}
    for (t, a, b), x in cells.items():
        counts = {g: cells.get((t, *g), 0) for g in grid}
        near = [g for g in grid if abs(g[0] - a) <= 1 and abs(g[1] - b) <= 1]
        w, m, s = len(near), statistics.mean(counts.values()), statistics.pstdev(counts.values())
        score = (sum(counts[g] for g in near) - m * w) / (s * math.sqrt((n * w - w * w) / (n - 1)))
        want[t, a, b] = (x, pytest.approx(score, abs=1e-4))
    got = activity.hot_spots(activity.cell_counts(requests_df(spark, made))).collect()
    assert {(r.complaint_type, r.lat_cell, r.lon_cell): (r.requests, r.score) for r in got} == want


def test_hot_spot_score_is_null_in_a_one_cell_grid(spark):
    got = activity.hot_spots(activity.cell_counts(requests_df(spark, [request(1), request(2)]))).collect()
    assert [(r.requests, r.score) for r in got] == [(2, None)]


def test_activity_of_an_empty_table(spark):
    df = requests_df(spark, [])
    assert activity.daily_backlog(activity.daily_moves(df)).count() == 0
    assert activity.volume_trend(activity.daily_requests(df)).count() == 0
    assert activity.hot_spots(activity.cell_counts(df)).count() == 0


def test_history_keeps_returning_states_and_skips_repeated_ones(spark):
    def seen(page_id, *states):
        return page(page_id, [{"unique_key": "1", "agency": "A", "status": s} for s in states])

    pages = spark.createDataFrame([seen(1, "Open", "Open"), seen(2, "Closed"), seen(3, "Closed", "Open")], PAGE_SCHEMA)
    files = spark.createDataFrame([], "file_name string, downloaded_at timestamp_ntz, header array<string>")
    lines = spark.createDataFrame([], "line_id long, file_name string, line_no long, fields array<string>")
    stored = requests_df(spark, [request(1, agency="A", status="Open"), request(2, agency="", status=None)])
    got = request_history(stored, classify_csv(files, lines), classify_api(pages)).collect()
    t = {n: dt.datetime(2024, 2, 1) + dt.timedelta(seconds=n) for n in (2, 3)}
    assert sorted((r.unique_key, r.version, r.seen_from, r.seen_to, r.agency, r.status) for r in got) == [
        (1, 1, None, t[2], "A", "Open"), (1, 2, t[2], t[3], "A", "Closed"), (1, 3, t[3], None, "A", "Open"),
        (2, 1, None, None, None, None),
    ]


def test_monthly_refresh_equals_the_full_one(spark):
    tables = data_dir("sf0.001")
    monthly, full = jobs.upsert_by_month(spark, tables), jobs.upsert_from_pages(spark, tables)
    assert monthly.count() == full.count()
    assert monthly.exceptAll(full).count() == 0


def test_daily_refresh_reports_on_the_loaded_table(spark, scratch):
    tables = data_dir("sf0.001")
    path = os.path.join(scratch, "reports")
    first = jobs.daily_refresh(spark, tables, path).collect()
    again = jobs.daily_refresh(spark, tables, path, mode="overwrite").collect()
    assert sorted(map(str, first)) == sorted(map(str, again))
    total = [r.value for r in first if r.metric == "total_requests"]
    assert total == [jobs.load_all_sources(spark, tables).count()]
