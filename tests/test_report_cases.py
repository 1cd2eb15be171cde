"""Report rules on hand-built tables with hand-computed answers. All rows are made up."""

import datetime as dt

from civicdesk.operators import durations
from helpers import T0, request, requests_df

D = dt.timedelta(days=1)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_median_interpolates_and_units_are_separate(spark):
    df = requests_df(spark, [request(i, closed=T0 + d * D) for i, d in enumerate([1, 2, 3, 10])])
    assert rows(durations.median_response_days(df)) == [("AG", 2.5)]
    assert rows(durations.median_response_hours(df)) == [("AG", 60.0)]


def test_median_keeps_zero_and_drops_invalid(spark):
    closes = [T0 - dt.timedelta(seconds=1), T0, T0 + 2 * D, T0 + 30 * D, None]
    df = requests_df(spark, [request(i, closed=c) for i, c in enumerate(closes)])
    assert rows(durations.median_response_days(df)) == [("AG", 1.0)]
    ex = durations.duration_exclusions(df).first()
    assert (ex.total, ex.no_dates, ex.negative, ex.too_long, ex.valid) == (5, 1, 1, 1, 2)


def test_null_agency_is_its_own_group(spark):
    df = requests_df(spark, [request(1, closed=T0 + D, agency=None), request(2, closed=T0 + 3 * D, agency="")])
    assert sorted(rows(durations.median_response_days(df)), key=repr) == sorted([(None, 1.0), ("", 3.0)], key=repr)


def test_report_set_of_an_empty_table(spark, scratch):
    from civicdesk.plans.report_set import report_set

    derived = report_set(spark, requests_df(spark, []), scratch + "/empty")
    assert rows(derived["summary"]) == [(0, 0, None, None)]
    assert all(derived[k].count() == 0 for k in derived if k != "summary")
