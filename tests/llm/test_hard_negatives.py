"""Hard negatives against a search that scores every pair. All vectors are made up."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from civicdesk.llm import hard_negatives
from civicdesk.llm.hard_negatives import mine_hard_negatives, summarise

DDL = "vec_id bigint, label int, vector array<double>, row_group string"


def brute_force(rows, every, positives=5, negatives=10):
    usable = {}
    for i, label, vector, _ in rows:
        if i is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[i] = min(usable.get(i, (label, vector)), (label, vector))
    usable = {i: (label, [math.floor(256 * x) for x in vector]) for i, (label, vector) in usable.items()}
    found = set()
    for a, (label, vector) in usable.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in usable.items() if i != a)
        same = [(s, i) for s, i in scores if usable[i][0] == label][:positives]
        for p, positive in same:
            fits = [(s, i) for s, i in scores if usable[i][0] != label and -30 * p <= -100 * s <= -90 * p][:negatives]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits, 1)}
    return found


def mined(spark, rows, every):
    got = mine_hard_negatives(spark.createDataFrame(rows, DDL), F.col("vec_id") % every == 0).collect()
    assert len(got) == len(set(map(tuple, got)))
    return set(map(tuple, got))


def collection(count, width, seed=5):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = []
    for i in range(count):
        centre = rng.choice(centres)
        rows.append((i, rng.randrange(3), [(c + rng.gauss(0, 0.4)) / width**0.5 for c in centre], "x"))
    return rows


def test_mined_rows_match_a_search_of_every_pair(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_GROUP", 60)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_GROUP", 20)
    monkeypatch.setattr(hard_negatives, "FIRST_ROWS", 8)
    rows = collection(900, 40)
    # A third of the rows are one vector, so many scores tie.
    rows += [(1000 + i, i % 3, rows[0][2], "x") for i in range(450)]
    expected = brute_force(rows, 20)
    assert len(expected) > 1000
    assert mined(spark, rows, 20) == expected


def test_odd_rows(spark):
    rows = collection(40, 5) + [
        (None, 1, [1.0] * 5, None), (100, None, [1.0] * 5, None), (101, 1, None, None), (102, 1, [1.0, None, 1.0, 1.0, 1.0], None),
        (103, 1, [1.0, float("nan")], None), (104, 1, [float("-inf")], None), (105, 1, [], None), (106, 2, [3.0, 1.0], None),
        (3, 9, [1.0], None), (3, 1, [2.0], None), (3, 1, [2.0], None), (107, 1, [-1.0] * 5, None), (108, 0, [2.0**24] * 5, None),
        (109, 1, [2.0**21] * 5, None), (110, 1, [2.0**20] * 5, None)]
    assert mined(spark, rows, 1) == brute_force(rows, 1)
    assert mined(spark, [], 1) == set()
    assert mined(spark, [(1, 1, [1e300], None), (2, 1, [1e300], None), (3, 2, [1.0], None)], 1) == set()


def test_summaries_enclose_the_inner_product():
    rng = np.random.default_rng(2)
    x, y = rng.normal(1, 3, (50, 37)), rng.normal(-1, 3, (50, 37))
    for length in (32, 8, 1):
        (mean_x, spread_x), (mean_y, spread_y) = summarise(x, length), summarise(y, length)
        middle, spread = mean_x @ mean_y.T, spread_x @ spread_y.T + 1e-9
        assert (np.abs(x @ y.T - middle) <= spread).all()
