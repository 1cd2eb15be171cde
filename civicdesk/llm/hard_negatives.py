"""Hard negatives for contrastive training: rows of another label that an anchor scores nearly as high as a positive.

A score is the inner product of two integer vectors. An anchor's positives are
the rows of its own label that score highest. For each of them, the hardest
negatives are the rows of other labels that score highest within
``low``..``high`` percent of the positive's score; ties go to the smaller id.

Every row is searched, exactly, but few are scored: each vector is stored with the
mean and the deviation of its segments. For two segments of length n, the product of the
means plus or minus the product of the deviations, times n, encloses their inner
product. Summed over few long segments, then over many short ones, these bounds rule
out rows that cannot beat what an anchor has found so far; only the others are scored.

Anchors and rows are dealt into groups of bounded size, and each task
searches one group of rows for one group of anchors. Its best finds are merged by Spark.

NULL labels, vectors or components and components that are not finite exclude a row,
and so does a NULL id. Rows that share an id count as one, that with the smallest label and vector.
A shorter vector counts as filled up with zeros. Scores beyond 64 bits become the nearest 64-bit number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from civicdesk.llm.shared import Stage

#: Lengths of the segments, from the coarsest summary to the finest.
SEGMENTS = (32, 8)
ROWS_PER_GROUP = 100_000
ANCHORS_PER_GROUP = 10_000
#: Least number of row groups, so that a small table keeps many tasks busy.
LEAST_GROUPS = 12
#: Rows scored at once: few at first, while every row still counts as a find.
FIRST_ROWS, MOST_ROWS = 256, 4096
#: Numbers per score matrix.
MOST_SCORES = 4_000_000
LARGEST = 2**63 - 1
_SEARCHED = "anchor_id bigint, slot int, score bigint, vec_id bigint"


def summarise(vectors: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, scaled so that their inner products enclose that of the vectors."""
    short = -vectors.shape[1] % length
    parts = np.pad(vectors, ((0, 0), (0, short))).reshape(len(vectors), -1, length)
    return parts.mean(2) * length**0.5, parts.std(2) * length**0.5


def _store(scale: int):
    def store(frames):
        for frame in frames:
            rows = []
            for vec_id, label, vector in zip(frame["vec_id"], frame["label"], frame["vector"]):
                values = np.floor(np.asarray(vector, np.float64) * scale)
                whole = np.where(np.abs(values) < 2.0**63, values, 0).astype(np.int64)
                whole[values >= 2.0**63], whole[values < -(2.0**63)] = LARGEST, -LARGEST - 1
                levels = [np.concatenate(summarise(whole[None].astype(np.float64), n), 1)[0] for n in SEGMENTS]
                rows.append((vec_id, label, whole.tobytes(), np.concatenate(levels).tobytes()))
            yield pd.DataFrame(rows, columns=["vec_id", "label", "vector", "summary"])

    return store


def _matrix(cells, dtype) -> np.ndarray:
    """Equally or differently long binary cells as one matrix, filled up with zeros."""
    parts = [np.frombuffer(c, dtype) for c in cells]
    width = max(map(len, parts), default=0)
    if all(len(p) == width for p in parts):
        return np.concatenate(parts).reshape(len(parts), width) if parts else np.zeros((0, 0), dtype)
    out = np.zeros((len(parts), width), dtype)
    for row, part in zip(out, parts):
        row[:len(part)] = part
    return out


class _Vectors:
    """Integer vectors of some rows, with the summaries stored beside them."""

    def __init__(self, frame: pd.DataFrame):
        self.ids, self.labels = frame["vec_id"].to_numpy(np.int64), frame["label"].to_numpy(np.int64)
        self.whole = _matrix(frame["vector"], np.int64)
        self.floats = self.whole.astype(np.float64)
        self.levels = []
        lengths = [len(v) // 8 for v in frame["vector"]]
        summaries = [np.frombuffer(s, np.float64) for s in frame["summary"]]
        for n in SEGMENTS:
            counts = [-(-size // n) for size in lengths]
            means = _matrix([s[:c].tobytes() for s, c in zip(summaries, counts)], np.float64)
            spreads = _matrix([s[c:2 * c].tobytes() for s, c in zip(summaries, counts)], np.float64)
            summaries = [s[2 * c:] for s, c in zip(summaries, counts)]
            self.levels.append((means, spreads))
        self.norms = np.sqrt((self.floats**2).sum(1))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    width = min(a.shape[1], b.shape[1])
    return a[:, :width] @ b[:, :width].T


def _scores(anchors: _Vectors, some: np.ndarray, rows: _Vectors, alive: np.ndarray) -> np.ndarray:
    if anchors.norms[some].max() * rows.norms[alive].max() < 2.0**52:
        return _products(anchors.floats[some], rows.floats[alive]).astype(np.int64)
    exact = _products(anchors.whole[some].astype(object), rows.whole[alive].astype(object))
    return np.clip(exact, -LARGEST - 1, LARGEST).astype(np.int64)


def _in_reach(anchors: _Vectors, some, rows: _Vectors, alive, least, most):
    """Anchors and rows left once the bounds have ruled out pairs that score less than ``least`` or over ``most``."""
    for (means, spreads), (row_means, row_spreads) in zip(anchors.levels, rows.levels):
        if not len(some) or not len(alive):
            break
        middle, spread = _products(means[some], row_means[alive]), _products(spreads[some], row_spreads[alive])
        # Rounding moves a bound by far less than this part of the vectors' norms.
        spread += 1e-9 * np.outer(anchors.norms[some], rows.norms[alive])
        possible = (middle + spread >= least[some, None]) & (middle - spread <= most[some, None])
        some, alive = some[possible.any(1)], alive[possible.any(0)]
    return some, alive


class _Best:
    """The ``keep`` best finds of each anchor and slot; a slot takes scores from ``low`` to ``high``."""

    def __init__(self, keep: int, low: np.ndarray, high: np.ndarray):
        self.keep, self.low, self.high = keep, low.copy(), high
        self.finds = np.zeros((0, 4), np.int64)

    def reach(self):
        """Least and greatest score that any slot of an anchor still takes."""
        return self.low.min(1).astype(np.float64), self.high.max(1).astype(np.float64)

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray):
        new = [self.finds]
        for slot in range(self.low.shape[1]):
            fits = np.flatnonzero((scores >= self.low[anchors, slot]) & (scores <= self.high[anchors, slot]))
            new.append(np.stack([anchors[fits], np.full(len(fits), slot), scores[fits], ids[fits]], 1))
        if sum(map(len, new[1:])) == 0:
            return
        finds = np.concatenate(new)
        finds = finds[np.lexsort((finds[:, 3], ~finds[:, 2], finds[:, 1], finds[:, 0]))]
        group = finds[:, 0] * self.low.shape[1] + finds[:, 1]
        first = np.flatnonzero(np.diff(group, prepend=-1))
        rank = np.arange(len(finds)) - np.repeat(first, np.diff(first, append=len(finds)))
        self.finds = finds[rank < self.keep]
        # Rows come in order of their ids, so a later row must beat the last find, not only equal it.
        last = finds[rank == self.keep - 1]
        self.low[last[:, 0], last[:, 1]] = np.minimum(last[:, 2], LARGEST - 1) + 1


def _search(anchors: _Vectors, rows: _Vectors, best: _Best, same_label: bool):
    """Hold the rows, in order of their ids, against the anchors."""
    at, size = 0, FIRST_ROWS
    while at < len(rows.ids):
        least, most = best.reach()
        some, alive = _in_reach(anchors, np.flatnonzero(least <= most), rows, np.arange(at, min(at + size, len(rows.ids))), least, most)
        at, size = at + size, min(2 * size, MOST_ROWS)
        step = max(1, MOST_SCORES // max(1, len(alive)))
        for part in (some[i:i + step] for i in range(0, len(some), step) if len(alive)):
            scores = _scores(anchors, part, rows, alive)
            wanted = (scores >= least[part, None]) & (scores <= most[part, None])
            wanted &= (anchors.labels[part, None] == rows.labels[None, alive]) == same_label
            wanted &= anchors.ids[part, None] != rows.ids[None, alive]
            a, r = np.nonzero(wanted)
            best.add(part[a], scores[a, r], rows.ids[alive[r]])


def _found(anchors: _Vectors, best: _Best) -> pd.DataFrame:
    finds = best.finds
    return pd.DataFrame({"anchor_id": anchors.ids[finds[:, 0]], "slot": finds[:, 1], "score": finds[:, 2], "vec_id": finds[:, 3]})


def _find_positives(keep: int):
    def find(anchor_frame: pd.DataFrame, row_frame: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for label, some in anchor_frame.groupby("label"):
            rows = row_frame[row_frame["label"] == label]
            anchors = _Vectors(some)
            best = _Best(keep, np.full((len(some), 1), -LARGEST - 1), np.full((len(some), 1), LARGEST))
            _search(anchors, _Vectors(rows.sort_values("vec_id")), best, True)
            parts.append(_found(anchors, best))
        return pd.concat(parts) if parts else _found(_Vectors(anchor_frame), _Best(1, np.zeros((0, 1)), np.zeros((0, 1))))

    return find


def percent_range(positives: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest whole score between ``low`` and ``high`` percent of each positive's."""
    exact = positives.astype(object)
    clip = lambda x: np.clip(x, -LARGEST - 1, LARGEST).astype(np.int64)
    return clip(-(-exact * low // 100)), clip(exact * high // 100)


def _find_negatives(keep: int, low: int, high: int, slots: int):
    def find(anchor_frame: pd.DataFrame, row_frame: pd.DataFrame) -> pd.DataFrame:
        anchors = _Vectors(anchor_frame)
        # A slot without a positive takes nothing: its range is empty.
        least = np.full((len(anchor_frame), slots), LARGEST)
        most = np.full((len(anchor_frame), slots), -LARGEST - 1)
        for i, scores in enumerate(anchor_frame["positive_scores"]):
            least[i, :len(scores)], most[i, :len(scores)] = percent_range(np.asarray(scores), low, high)
        best = _Best(keep, least, most)
        _search(anchors, _Vectors(row_frame.sort_values("vec_id")), best, False)
        return _found(anchors, best)

    return find


def _top(found: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` of ``vectors(vec_id, label, vector)``.

    ``is_anchor`` tells, from ``vec_id`` and ``label``, which rows are anchors. Components
    are multiplied by ``scale`` and rounded down to integers.
    """
    stage = Stage(vectors.sparkSession, "hard-negatives")
    x = F.col("vector")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(usable).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("row.label").cast("bigint").alias("label"), "row.vector")
    stored = rows.mapInPandas(_store(scale), "vec_id bigint, label bigint, vector binary, summary binary")
    stored = stage.keep(stored.withColumn("anchor", F.coalesce(is_anchor, F.lit(False))), "vectors")

    size = stored.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    row_groups, anchor_groups = max(LEAST_GROUPS, -(-size[0] // ROWS_PER_GROUP)), max(1, -(-size[1] // ANCHORS_PER_GROUP))
    dealt = lambda groups, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(groups))
    every = lambda groups: F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>"))
    all_rows = stored.select("vec_id", "label", "vector", "summary", dealt(row_groups, 1).alias("row_group"),
                             every(anchor_groups).alias("anchor_group"))

    def search(anchors: DataFrame, find) -> DataFrame:
        asked = anchors.select("*", dealt(anchor_groups, 2).alias("anchor_group"), every(row_groups).alias("row_group"))
        cell = ["anchor_group", "row_group"]
        return asked.groupBy(*cell).cogroup(all_rows.groupBy(*cell)).applyInPandas(find, _SEARCHED)

    # toDF() gives the columns an identity of their own, which the search of a table against itself needs.
    anchors = stored.where("anchor").select("vec_id", "label", "vector", "summary").toDF("vec_id", "label", "vector", "summary")
    best = _top(search(anchors, _find_positives(positives)), positives)
    # At most ``positives`` rows per anchor, in order of their rank.
    best = stage.keep(best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found")), "positives")
    asked = anchors.join(best.select(F.col("anchor_id").alias("vec_id"), F.col("found.score").alias("positive_scores")), "vec_id")
    found = stage.keep(_top(search(asked, _find_negatives(negatives, low, high, positives)), negatives), "negatives")
    return found.join(best, "anchor_id").select(
        "anchor_id", F.get("found", F.col("slot"))["vec_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        F.get("found", F.col("slot"))["score"].alias("positive_score"), F.col("score").alias("negative_score"))


def hard_negatives(spark, tables: str) -> DataFrame:
    """Hard negatives of every hundredth vector.

    A seventh of the labels are moved on by one first, so that near copies with another label occur.
    """
    rows = spark.read.parquet(f"{tables}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select("vec_id", moved.alias("label"), F.col("embedding").alias("vector"))
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)
