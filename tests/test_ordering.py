"""Pages deep inside the table against a sort in Python. All rows are made up."""

import datetime as dt
import random

from civicdesk.operators import ordering
from civicdesk.operators.ordering import table_page
from helpers import T0, request, requests_df


def test_deep_pages_match_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(ordering, "RANGES", 7)
    monkeypatch.setattr(ordering, "FEW_ROWS", 10)
    rng = random.Random(9)
    keys = [-(2**63), 2**63 - 1, *rng.sample(range(-10**12, 10**12), 498)]
    # Many rows share one instant, and many have no date.
    times = [T0] * 3 + [None] * 2 + [T0 + dt.timedelta(microseconds=1), T0 + dt.timedelta(days=40)]
    rows = [request(k, created=rng.choice([*times, T0 + dt.timedelta(seconds=rng.randrange(10**6))])) for k in keys]
    df = requests_df(spark, rows).repartition(3).cache()
    ordered = [r[0] for r in sorted(rows, key=lambda r: (r[1] is None, r[1] or T0, r[0]))]
    for offset, limit in [(0, 5), (1, 1), (150, 20), (230, 1), (333, 40), (495, 20), (499, 1), (500, 3), (7, 0), (10, 480)]:
        got = [(r.seq, r.unique_key) for r in table_page(df, offset, limit).orderBy("seq").collect()]
        assert got == list(enumerate(ordered))[offset:offset + limit], (offset, limit)
    assert table_page(df.limit(0), 5, 5).count() == 0


def test_a_deep_page_sorts_about_one_page(spark, monkeypatch):
    monkeypatch.setattr(ordering, "FEW_ROWS", 10)
    df = requests_df(spark, [request(k) for k in range(4000)])
    low, high, before = ordering._edge(df, 3000, 4000, 50)
    assert before <= 3000 and high[2] - low[2] < 50
