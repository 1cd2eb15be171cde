"""Benchmark passages in training documents, found with a suffix automaton of the benchmark.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case, so punctuation and line breaks don't hide a passage. A run of ``window``
words that also stands in a benchmark item is a hit; an item with fewer words
must occur whole. Each document's words stream through the automaton once,
which tracks the longest match that ends at each word. Stretches of
words that no item has are skipped beforehand, as no match can cross them.

A task holds at most ``most_words`` words of the benchmark. A larger benchmark is
split into parts; every document is searched for each of them, and what they find is
put together, so the result doesn't depend on the parts. NULL texts have no words.
Items without an id are searched like all others, but no list of items names them.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from civicdesk.llm.shared import Stage, free_name
from civicdesk.llm.suffix_automaton import SuffixAutomaton

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = re.compile(_WORD_PATTERN)


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_FOLD).split() if text else []


def without(text: str, hit: np.ndarray) -> str:
    """``text`` without the words that ``hit`` marks and what stands between them."""
    places = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])))).reshape(-1, 2)
    kept, at = [], 0
    for start, end in edges:
        kept.append(text[at:places[start][0]])
        at = places[end - 1][1]
    return "".join([*kept, text[at:]])


class _Vocabulary(dict):
    def __missing__(self, word):
        return -1


class Benchmark:
    """The items as an automaton; built once per worker from their texts."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.ids = [None if i is None else str(i) for i, _ in items]
        texts = [words_of(t) for _, t in items]
        self.vocabulary = _Vocabulary()
        for words in texts:
            for w in words:
                self.vocabulary.setdefault(w, len(self.vocabulary))
        self.shortest = min([window, *(len(t) for t in texts if t)])
        self.automaton = SuffixAutomaton([[self.vocabulary[w] for w in t] for t in texts], window)

    def search(self, words: list[bytes]) -> tuple[np.ndarray, list[str]]:
        """Which words lie in a match, and the ids of the items matched, sorted as text."""
        hit = np.zeros(len(words), bool)
        numbers = np.fromiter(map(self.vocabulary.__getitem__, words), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], numbers >= 0, [False]))))
        found: set[int] = set()
        for start, end in edges.reshape(-1, 2):
            if end - start >= self.shortest:
                found |= self.automaton.matches(numbers[start:end].tolist(), hit, int(start))
        return hit, sorted({self.ids[i] for i in found} - {None})

    def cut(self, text: str) -> tuple[str, int, int]:
        """The text without its hits, and how many of its words they had; what a cut joins is searched again."""
        total = removed = 0
        while True:
            words = words_of(text)
            total = total or len(words)
            hit, _ = self.search(words)
            if not hit.any():
                return text, removed, total
            removed += int(hit.sum())
            text = without(text, hit)


def split_benchmark(benchmark: DataFrame, stage: Stage, window: int, most_words: int) -> list[DataFrame]:
    """The items as tables ``(item_id, text)`` of at most ``most_words`` words (or two windows, if that is more).

    An item too long for one table is cut into pieces that overlap by a word
    less than the window, so that each of its runs is whole in one of them.
    """
    most = max(most_words, 2 * window)

    def pieces(frames):
        part, size = TaskContext.get().partitionId() << 32, 0
        for frame in frames:
            rows = []
            for item, text in zip(frame["item_id"], frame["text"]):
                words = words_of(text)
                for start in range(0, max(len(words) - window + 1, 1), most - window + 1):
                    piece = words[start:start + most]
                    if size + len(piece) > most:
                        part, size = part + 1, 0
                    size += len(piece)
                    rows.append((part, len(piece), item, b" ".join(piece).decode()))
            yield pd.DataFrame(rows, columns=["part", "n", "item_id", "text"])

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    kept = stage.keep(items.mapInPandas(pieces, "part bigint, n bigint, item_id string, text string").where("n > 0"), "benchmark")
    ranges: list[list[int]] = []
    for part, n in sorted(tuple(r) for r in kept.groupBy("part").agg(F.sum("n")).collect()):
        if ranges and ranges[-1][2] + n <= most:
            ranges[-1][1:] = part, ranges[-1][2] + n
        else:
            ranges.append([part, part, n])
    return [kept.where(F.col("part").between(a, b)).select("item_id", "text") for a, b, _ in ranges or [[0, 0, 0]]]


def _search_parts(docs: DataFrame, parts: list[DataFrame], window: int, stage: Stage, name: str) -> DataFrame:
    """``(row, places, items)`` of each row of ``docs(row, text)`` with a hit in any part; the driver holds one part at a time."""
    found = []
    for number, part in enumerate(parts):
        items = [tuple(r) for r in part.collect()]

        def search(frames, items=items):
            known = Benchmark(items, window)
            for frame in frames:
                rows = []
                for row, text in zip(frame["row"], frame["text"]):
                    hit, ids = known.search(words_of(text))
                    if hit.any():
                        rows.append((row, np.flatnonzero(hit), ids))
                yield pd.DataFrame(rows, columns=["row", "places", "items"])

        found.append(stage.keep(docs.select("row", "text").mapInPandas(search, "row bigint, places array<bigint>, items array<string>"), f"{name}-{number}"))
    together = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return reduce(DataFrame.unionByName, found).groupBy("row").agg(together("places"), together("items"))


def _n_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast("bigint")


def find_passages(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, most_words: int = 500_000) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: n_words, n_hit and the ids of the items found."""
    stage = Stage(docs.sparkSession, "find-passages")
    parts = split_benchmark(benchmark, stage, window, most_words)
    if len(parts) > 1:
        docs = stage.keep(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "documents")
        return docs.join(_search_parts(docs, parts, window, stage, "found"), "row", "left").select(
            "doc_id", _n_words("text").alias("n_words"), F.coalesce(F.size("places"), F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    items = [tuple(r) for r in parts[0].collect()]

    def search(frames):
        known = Benchmark(items, window)
        for frame in frames:
            rows = []
            for text in frame["text"]:
                words = words_of(text)
                hit, found = known.search(words)
                rows.append((len(words), int(hit.sum()), found))
            yield pd.DataFrame(rows, columns=["n_words", "n_hit", "items"]).assign(doc_id=frame["doc_id"])

    return docs.select("doc_id", "text").mapInPandas(search, "doc_id bigint, n_words bigint, n_hit bigint, items array<string>")


def remove_passages(docs: DataFrame, benchmark: DataFrame, *, window: int = 10, coverage: float = 0.5,
                    most_words: int = 500_000) -> DataFrame:
    """``docs`` with benchmark passages cut out; documents made up of them to more than ``coverage`` go."""
    stage = Stage(docs.sparkSession, "remove-passages")
    parts = split_benchmark(benchmark, stage, window, most_words)
    if len(parts) > 1:
        return _remove_parts(docs, parts, window, coverage, stage)
    items = [tuple(r) for r in parts[0].collect()]
    columns = docs.columns

    def cut(frames):
        known = Benchmark(items, window)
        for frame in frames:
            found = [known.cut(t) if t else (t, 0, 0) for t in frame["text"]]
            frame["text"] = pd.Series([t for t, _, _ in found], index=frame.index, dtype=object)
            yield frame[np.array([n <= coverage * of for _, n, of in found], bool)]

    return docs.mapInPandas(cut, docs.schema).select(*columns)


def _remove_parts(docs: DataFrame, parts: list[DataFrame], window: int, coverage: float, stage: Stage) -> DataFrame:
    """As :meth:`Benchmark.cut`: the hits of all parts are cut at once, then the texts that changed are searched again."""
    columns, row, result = docs.columns, free_name(docs, "_row"), free_name(docs, "_cut")
    docs = stage.keep(docs.withColumn(row, F.monotonically_increasing_id()), "documents")

    def cut(frames):
        for frame in frames:
            texts = []
            for text, places in zip(frame["text"], frame["places"]):
                hit = np.zeros(len(words_of(text)), bool)
                hit[places] = True
                texts.append(without(text, hit))
            yield frame[["row", "turn"]].assign(text=texts, removed=frame["places"].map(len))

    texts, turns = docs.select(F.col(row).alias("row"), "text"), []
    while not turns or not texts.isEmpty():
        found = _search_parts(texts, parts, window, stage, f"found-{len(turns)}")
        hits = texts.select("row", "text").join(found, "row").withColumn("turn", F.lit(len(turns)))
        texts = stage.keep(hits.mapInPandas(cut, "row bigint, turn int, text string, removed bigint"), f"cut-{len(turns)}")
        turns.append(texts)
    last = reduce(DataFrame.unionByName, turns).groupBy(F.col("row").alias(row)).agg(
        F.struct(F.max_by("text", "turn").alias("text"), F.sum("removed").alias("removed")).alias(result))
    done = F.col(result)
    return (docs.join(last, row, "left").where(done.isNull() | (done["removed"] <= coverage * _n_words("text")))
            .withColumn("text", F.when(done.isNull(), F.col("text")).otherwise(done["text"])).select(*columns))


def benchmark_passages(spark, tables: str) -> DataFrame:
    """Benchmark hits of every document."""
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    found = find_passages(read("documents"), read("benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
