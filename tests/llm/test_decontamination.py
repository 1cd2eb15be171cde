"""Benchmark passages against a brute-force search. All texts are made up."""

import random
import re

import pytest

from civicdesk.llm.decontamination import Benchmark, find_passages, remove_passages, words_of

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window=10):
    ws, hit, found = fold(text), set(), []
    for i, item in items:
        item = fold(item)
        n = min(window, len(item))
        runs = {tuple(item[k:k + n]) for k in range(len(item) - n + 1)} if n else set()
        places = [k for k in range(len(ws) - n + 1) if n and tuple(ws[k:k + n]) in runs]
        hit |= {k + j for k in places for j in range(n)}
        found += [str(i)] * bool(places)
    return len(ws), len(hit), sorted(found)


def cases(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "B", "é", "7", "c"])
    items = [(i, " ".join(word() for _ in range(rng.choice([0, 1, 6, 9, 10, 12, 25])))) for i in range(12)]
    items = [(i, t) for i, t in items if len(t.split()) != 1] + [(50, items[-1][1]), (51, None), (52, "a! a? a b-c a")]
    docs = [" ".join(rng.choice([word(), word() + ",\n", rng.choice(items)[1] or ""]) for _ in range(rng.choice([0, 3, 20, 60]))) for _ in range(60)]
    return items, docs + [None, "", "!!"]


@pytest.mark.parametrize("seed", range(5))
def test_hits_match_brute_force(seed):
    items, docs = cases(seed)
    known = Benchmark(items, 10)
    for text in docs:
        words = words_of(text)
        hit, found = known.search(words)
        assert (len(words), int(hit.sum()), found) == brute_force(text, items), repr(text)


def test_tables(spark):
    item = "one two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([(1, item), (None, "x y"), (3, "")], "item_id bigint, text string")
    rows = [(1, f"before, {item.upper()} after " + "and on " * 10, 5), (2, item, 6), (3, None, 7), (4, "clean text", 8), (4, "clean text", 8)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_hit int")
    assert {r.doc_id: (r.n_hit, r["items"]) for r in find_passages(docs, bench).collect()} == {1: (11, ["1"]), 2: (11, ["1"]), 3: (0, []), 4: (0, [])}
    left = sorted((tuple(r) for r in remove_passages(docs, bench).collect()), key=repr)
    assert left == [(1, "before,  after " + "and on " * 10, 5), (3, None, 7), (4, "clean text", 8), (4, "clean text", 8)]
    assert find_passages(docs, bench.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("most_words", [500_000, 20])
def test_items_without_an_id_are_found_and_cut(spark, most_words):
    items = [(None, "x y"), (None, "p q r s"), (7, "q r s"), (8, " ".join(f"w{i}" for i in range(18)))]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "a x y b"), (2, "p q r s t u v w a"), (3, "a b")], "doc_id bigint, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in find_passages(docs, bench, most_words=most_words).collect()}
    assert found == {1: (2, []), 2: (4, ["7"]), 3: (0, [])}
    assert sorted(r.text for r in remove_passages(docs, bench, most_words=most_words).collect()) == [" t u v w a", "a  b", "a b"]


def test_a_benchmark_in_parts_gives_the_same_result(spark):
    items, texts = cases(1)
    long = " ".join(f"w{i}" for i in range(150))
    items += [(60, long)]
    # Cutting the first passage joins the two halves of another one.
    texts += [long, "x " + long[80:200] + " y" * 30, " ".join([*long.split()[:5], items[0][1] or "", *long.split()[5:10], "z " * 40])]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    docs = spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id bigint, text string, _row int")
    parts = find_passages(docs, bench, most_words=100)
    assert parts.columns == ["doc_id", "n_words", "n_hit", "items"]
    want = sorted((*brute_force(t, items), i // 2) for i, t in enumerate(texts))
    assert sorted((r.n_words, r.n_hit, r["items"], r.doc_id) for r in parts.collect()) == want
    whole, cut = (sorted(map(tuple, remove_passages(docs, bench, most_words=n).collect()), key=repr) for n in (500_000, 100))
    assert cut == whole and 0 < len(cut) < len(texts)
