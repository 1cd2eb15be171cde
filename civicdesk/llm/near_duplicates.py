"""Near-duplicate documents: banded MinHash, sequential Bayesian verification, exact confirmation.

A document's set holds its distinct shingles of five lower-cased words. Two
documents are linked when their sets have a similarity (intersection over
union) of at least ``similarity``; groups are the connected components.

How it finds them:

1. Documents with equal sets become one node, named by their smallest id.
2. Each node's MinHash signature is cut into bands; nodes with an equal band
   share a bucket. At the threshold a pair meets in no bucket with a
   probability of (1 - 0.75^6)^50, about 0.00005.
3. In each bucket every node is paired with the smallest node only. Their
   signatures are compared batch by batch, and a pair is dropped as soon as the
   posterior probability of a sufficient similarity falls below ``miss``.
4. Survivors are confirmed on their full sets, the likeliest partner of each node
   first; then only pairs that would join two components.
5. Buckets that still hold several components have the nodes outside their main
   component compared with all others, so no link is lost. In a small bucket they are
   paired. In a large one they become a query set, an inverted index in blocks of
   bounded size, that every document of such buckets is held against exactly,
   so a bucket of thousands of copies never gives its pairs as rows.

NULL or empty texts have no set and are linked with nothing. Rows with one id
are one document. Rows without an id stay apart.
"""

from __future__ import annotations

from functools import cache
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

from civicdesk.llm.components import connected_components
from civicdesk.llm.shared import BROADCAST_IDS, Stage, hash_words, with_ids, words_of

SHINGLE = 5
BANDS, ROWS = 50, 6
HASHES = BANDS * ROWS
BATCH = 50
#: Buckets up to this size may give pairs; larger ones are searched with an index.
SMALL_BUCKET = 64
#: Bytes of shingle sets in one block of the index.
BLOCK_BYTES = 12_000_000

_random = np.random.default_rng(20_240_117)
_SCALE = _random.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_MIX = _random.integers(0, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX[15]
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; a shorter text is one shingle."""
    words = hash_words(words_of(text))
    if not len(words):
        return words
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(words.tobytes())], np.uint64)
    n = len(words) - SHINGLE + 1
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE):
        total = _spread(total + words[k:k + n] * _MIX[k])
    return np.unique(total)


def minhashes(shingles: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 1024):
        part = low[None, i:i + 1024] * _SCALE[:, None]
        part += _SHIFT[:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least


def _describe(frames):
    # A few hundred documents at a time, as their shingles take more room than their texts.
    for frame in (f.iloc[i:i + 500] for f in frames for i in range(0, max(len(f), 1), 500)):
        sets = [shingle_set(t) for t in frame["text"]]
        hashes = np.array([minhashes(s) for s in sets], np.uint32).reshape(-1, BANDS, ROWS)
        keys = np.zeros(hashes.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            keys = _spread(keys + hashes[:, :, k].astype(np.uint64) * _MIX[k])
        short = (hashes.reshape(-1, HASHES) * np.uint32(2_654_435_761) >> np.uint32(24)).astype(np.uint8)
        yield pd.DataFrame({
            "doc_id": frame["doc_id"],
            "n_shingles": [len(s) for s in sets],
            "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            "bands": list(keys.view(np.int64)),
            "signature": [s.tobytes() for s in short],
        })


@cache
def least_matches(compared: int, similarity: float, miss: float) -> int:
    """Fewest equal hashes among ``compared`` at which a similar pair is still likelier than ``miss``.

    With a uniform prior, the posterior probability of at least ``similarity``
    after m matches of n is that of at most m successes in n + 1 trials.
    """
    p = similarity + (1 - similarity) / 256  # one-byte hashes also agree by chance
    below = 0.0
    for m in range(compared + 1):
        below += comb(compared + 1, m) * p**m * (1 - p) ** (compared + 1 - m)
        if below >= miss:
            return m
    return compared


def _compare(similarity: float, miss: float):
    def compare(frames):
        for frame in frames:
            left = np.frombuffer(b"".join(frame["signature_a"]), np.uint8).reshape(-1, HASHES)
            right = np.frombuffer(b"".join(frame["signature_b"]), np.uint8).reshape(-1, HASHES)
            alive, matches = np.arange(len(frame)), np.zeros(len(frame), np.int64)
            for end in range(BATCH, HASHES + 1, BATCH):
                matches[alive] += (left[alive, end - BATCH:end] == right[alive, end - BATCH:end]).sum(1)
                alive = alive[matches[alive] >= least_matches(end, similarity, miss)]
            yield pd.DataFrame({"a": frame["a"].to_numpy()[alive], "b": frame["b"].to_numpy()[alive], "matches": matches[alive]})

    return compare


def _sets(frames):
    for frame in frames:
        yield pd.DataFrame({"node": frame["doc_id"], "shingles": [shingle_set(t).tobytes() for t in frame["text"]]})


def _confirm(similarity: float):
    def confirm(frames):
        for frame in frames:
            linked = []
            for left, right in zip(frame["shingles_a"], frame["shingles_b"]):
                x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                common = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum()) if len(x) and len(y) else 0
                linked.append(common > 0 and common >= similarity * (len(x) + len(y) - common) - 1e-9)
            yield frame.loc[np.array(linked, bool), ["a", "b"]]

    return confirm


class _Index:
    """Which of some sets share shingles with another set, and how many."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles)
        self.owner = np.repeat(np.arange(len(sets), dtype=np.int32), self.sizes)[order]
        shingles = shingles[order]
        del order
        self.start = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
        self.end = np.append(self.start[1:], len(shingles))
        self.shingles = shingles[self.start]

    def similar(self, other: np.ndarray, similarity: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.shingles, other), len(self.shingles) - 1)
        at = at[self.shingles[at] == other]
        length = self.end[at] - self.start[at]
        places = np.arange(length.sum()) + np.repeat(self.start[at] - (np.cumsum(length) - length), length)
        common = np.bincount(self.owner[places], minlength=len(self.sizes))
        return np.flatnonzero((common > 0) & (common >= similarity * (self.sizes + len(other) - common) - 1e-9))


def _hold_against(queries: list[tuple[int, int, bytes]], similarity: float):
    """Links from each row to the queries, one for each component that isn't the row's own."""

    def search(frames):
        index = _Index([np.frombuffer(s, np.uint64) for _, _, s in queries])
        components = np.array([c for _, c, _ in queries])
        for frame in frames:
            links = []
            for node, own, text in zip(frame["node"], frame["component"], frame["text"]):
                found = index.similar(shingle_set(text), similarity)
                _, first = np.unique(components[found], return_index=True)
                links += [(queries[i][0], node) for i in found[first] if components[i] != own]
            yield pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    return search


class _Search:
    def __init__(self, docs: DataFrame, similarity: float, miss: float):
        self.docs, self.similarity, self.miss = docs, similarity, miss
        self.stage = Stage(docs.sparkSession, "near-duplicates")
        self.turn = 0

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        self.turn += 1
        return self.stage.keep(df, f"{self.turn:02d}_{name}")

    def both_sides(self, pairs: DataFrame, table: DataFrame, value: str) -> DataFrame:
        side = lambda s: table.select(F.col("node").alias(s), F.col(value).alias(f"{value}_{s}"))
        return pairs.join(side("b"), "b").join(side("a"), "a")

    def likely(self, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        found = self.both_sides(pairs, nodes, "signature")
        return self.keep(found.mapInPandas(_compare(self.similarity, self.miss), "a bigint, b bigint, matches bigint"), "likely")

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        pairs = self.keep(pairs.select("a", "b"), "to_confirm")
        ids = self.keep(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "needed")
        sets = with_ids(self.docs.select("doc_id", "text"), "doc_id", ids).mapInPandas(_sets, "node bigint, shingles binary")
        found = self.both_sides(pairs, sets, "shingles")
        return self.keep(found.mapInPandas(_confirm(self.similarity), "a bigint, b bigint"), "links")

    def held_against_queries(self, split: DataFrame) -> DataFrame:
        """Links between components in the large buckets of ``split``, found without pairing rows."""
        members = self.keep(split.select("node", "component").distinct(), "members")
        outside = self.keep(split.where("component <> main").select("node", "component").distinct(), "queries")
        texts = lambda nodes: self.docs.select("doc_id", "text").join(
            F.broadcast(nodes) if nodes.count() <= BROADCAST_IDS else nodes, F.col("doc_id") == F.col("node")).drop("doc_id")
        make = lambda frames: (f.assign(text=[shingle_set(t).tobytes() for t in f["text"]]) for f in frames)
        sets = self.keep(texts(outside).mapInPandas(make, "node bigint, component bigint, text binary"), "query_sets")
        blocks = -(-(sets.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES)
        links = self.docs.sparkSession.createDataFrame([], "a bigint, b bigint")
        for block in range(blocks):
            queries = [tuple(r) for r in sets.where(F.pmod(F.hash("node"), F.lit(blocks)) == block).collect()]
            if queries:
                found = texts(members).mapInPandas(_hold_against(queries, self.similarity), "a bigint, b bigint")
                links = links.unionByName(self.keep(found, "held_links"))
        return links

    def across(self, pairs: DataFrame, components: DataFrame | None) -> DataFrame:
        """Pairs whose ends lie in different components, with both components."""
        if components is None:
            return pairs.withColumns({"ca": F.col("a"), "cb": F.col("b")})
        side = lambda s: components.select(F.col("node").alias(s), F.col("component").alias(f"c{s}"))
        found = pairs.join(side("a"), "a", "left").join(side("b"), "b", "left")
        found = found.withColumns({"ca": F.coalesce("ca", "a"), "cb": F.coalesce("cb", "b")})
        return found.where("ca <> cb")

    def connect(self, likely: DataFrame, links: DataFrame | None, components: DataFrame | None):
        """Confirm what may join components: the best partner of each first, then what is left."""
        best = self.across(likely, components).groupBy("cb").agg(F.max_by(F.struct("a", "b"), F.struct("matches", "a", "b")).alias("pair"))
        for pairs in (lambda: best.select("pair.*"), lambda: self.across(likely, components)):
            found = self.confirmed(pairs())
            links = found if links is None else links.unionByName(found)
            self.turn += 1
            components = self.keep(connected_components(links, self.stage, f"{self.turn:02d}_rounds"), "components")
        return links, components


def near_duplicate_groups(docs: DataFrame, *, similarity: float = 0.75, miss: float = 1e-6) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` per row of ``docs(doc_id, text)``.

    component_id is the smallest id of the group, and ``kept`` marks that document.
    """
    search = _Search(docs, similarity, miss)
    described = search.keep(docs.select("doc_id", "text").mapInPandas(
        _describe, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>, signature binary"), "described")
    with_set = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = search.keep(with_set.groupBy("digest").agg(F.min("doc_id").alias("node")), "classes")
    first = classes.select(F.col("digest").alias("digest"), F.col("node").alias("doc_id"))
    nodes = search.keep(with_set.join(first, ["digest", "doc_id"], "left_semi").select(
        F.col("doc_id").alias("node"), "n_shingles", "bands", "signature").dropDuplicates(["node", "signature"]), "nodes")

    buckets = nodes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a < last").drop("last")
    stars = buckets.join(hubs, "bucket").where("node <> a").select("a", F.col("node").alias("b")).distinct()
    links, components = search.connect(search.likely(stars, nodes), None, None)

    split = buckets.join(components, "node", "left").select(
        "bucket", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    sizes = split.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("size"))
    mixed = sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("size", "component")).alias("main"), F.sum("size").alias("size"),
        F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts")
    split = search.keep(split.join(mixed, "bucket"), "mixed_buckets")
    links = links.unionByName(search.held_against_queries(split.where(F.col("size") > SMALL_BUCKET)))
    small = split.where(F.col("size") <= SMALL_BUCKET)
    outside = small.where("component <> main").select(
        "bucket", F.col("node").alias("x"), F.col("component").alias("cx"), F.col("n_shingles").alias("nx"))
    pairs = outside.join(small, "bucket").where(
        (F.col("cx") != F.col("component")) & ((F.col("component") == F.col("main")) | (F.col("x") < F.col("node")))
        & (F.least("nx", "n_shingles") >= similarity * F.greatest("nx", "n_shingles")))
    pairs = pairs.select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).distinct()
    links, components = search.connect(search.likely(pairs, nodes), links, components)

    named = described.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").join(components, "node", "left")
    group = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component", "node"))
    return named.select("doc_id", "n_shingles", F.coalesce(group, "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each group: that with the smallest id."""
    stage = Stage(docs.sparkSession, "near-duplicates-dropped")
    surplus = stage.keep(near_duplicate_groups(docs, **options).where("NOT kept").select("doc_id").distinct(), "surplus")
    return with_ids(docs, "doc_id", surplus, "left_anti")


def near_duplicates(spark, tables: str) -> DataFrame:
    """The group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
