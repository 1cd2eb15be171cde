"""Near-duplicate groups against all pairs compared by brute force. All texts are made up."""

import random

import pytest

from civicdesk.llm import near_duplicates
from civicdesk.llm.near_duplicates import drop_near_duplicates, least_matches, near_duplicate_groups


def shingles(text):
    ws = (text or "").encode().lower().split()
    return {tuple(ws[i:i + 5]) for i in range(len(ws) - 4)} if len(ws) >= 5 else {tuple(ws)} - {()}


def brute_force(rows):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in ids}


def collection(seed=11):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = [rng.choice(words) for _ in range(60)]
    rows = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([6, 30, 120, 400]))]
        for _ in range(rng.choice([1, 2, 5, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 12)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            if rng.random() < 0.4:
                copy += passage
            rows.append(" ".join(copy))
    rows += [None, "", " \n", "one two", "ONE\ttwo", "one two three", rows[0], rows[0].upper()]
    ids = rng.sample(range(10_000), len(rows))
    return list(zip(ids, rows))


@pytest.mark.parametrize("small_bucket", [64, 2])
def test_groups_match_brute_force(spark, monkeypatch, small_bucket):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    rows = collection()
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(df).collect()}
    assert got == brute_force(rows)


def test_one_of_each_group_stays_and_odd_rows_do(spark):
    text = "a b c d e f g"
    rows = [(5, text, "x"), (3, text, "y"), (None, text, "z"), (9, None, None), (10, "", "q"), (3, text, "y")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, node string")
    left = drop_near_duplicates(df)
    assert left.columns == df.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in left.collect()) == [(False, 3), (False, 3), (False, 9), (False, 10), (True, 0)]
    assert drop_near_duplicates(df.limit(0)).count() == 0


def test_posterior_bound_keeps_pairs_at_the_threshold():
    assert 20 < least_matches(50, 0.75, 1e-6) < 38
    assert least_matches(300, 0.75, 1e-6) < 225
