"""Exact copies against groups made in Python, and the lasting index. All texts are made up."""

import hashlib
import random

from civicdesk.llm.exact_copies import DigestIndex, drop_known_texts, find_copies

ODD = [None, "", "", "A b", "a B", "a b ", "É", "é", "É", "İ", "i", "x" * 300_000, "X" * 300_000]


def expected(rows):
    groups = {}
    for i, text in rows:
        digest = hashlib.sha256((text or "").encode().lower()).hexdigest()
        groups.setdefault(digest, []).append(i)
    keep = {d: max((i for i in ids if i is not None), default=None) for d, ids in groups.items()}
    return sorted(((i, keep[d], len(ids), keep[d] is None or i == keep[d], d) for d, ids in groups.items() for i in ids), key=repr)


def test_groups_match_python(spark, tmp_path):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choice("aAbB") for _ in range(rng.randrange(1, 4))) for _ in range(300)]
    rows = list(zip(rng.sample(range(-500, 5000), len(texts)), texts)) + [(None, "a b"), (None, "only without an id"), (9000, "twice"), (9000, "twice")]
    df = spark.createDataFrame([(*r, "z") for r in rows], "doc_id bigint, text string, digest string")
    got = find_copies(df, DigestIndex(spark, str(tmp_path / "index"), buckets=4))
    assert sorted(map(tuple, got.collect()), key=repr) == expected(rows)
    assert find_copies(df.limit(0), DigestIndex(spark, str(tmp_path / "empty"), buckets=4)).count() == 0


def test_later_batches_lose_what_the_index_knows(spark, tmp_path):
    docs = lambda *rows: spark.createDataFrame(rows, "doc_id bigint, text string, digest int")
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    first = drop_known_texts(docs((1, "a", 0), (2, "A", 0), (3, "b", 5)), index)
    assert sorted(map(tuple, first.collect())) == [(2, "A", 0), (3, "b", 5)]
    # Opened again, with another number of buckets asked for, the index still knows them.
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=7)
    assert index.buckets == 4
    later = drop_known_texts(docs((7, "B", 0), (8, "c", 0)), index)
    assert later.columns == ["doc_id", "text", "digest"] and [r.doc_id for r in later.collect()] == [8]
    assert sorted(r.keep_id for r in index.read().collect()) == [2, 3, 8]


def test_the_index_is_joined_without_a_shuffle(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "index"), buckets=4)
    batch = spark.createDataFrame([(1, b"x")], "doc_id bigint, digest binary")
    plan = index.missing(batch)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
