"""Text quality by a regularised quadratic discriminant over document statistics.

Each class has a mean and covariance of the transformed statistics, summed over
all its labelled documents. The covariance is shrunk towards its own diagonal,
with a floor, so its Cholesky factor always exists; the factor is made once and
reused for every document. A score is the probability of label 1 from the two
Gaussian log densities.

Only text statistics enter a score. NULL and empty texts are scored like
others, from statistics of zero. Where a class has no labelled document, every
score is the other class's share. Repeated labels of one id count by their mean, rounded.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from civicdesk.llm.outliers import LEAST_SPREAD, transformed
from civicdesk.llm.shared import Stage
from civicdesk.llm.statistics import with_statistics

NAMES = [f"x_{i}" for i in range(len(LEAST_SPREAD))]


class Discriminant:
    """Two Gaussian classes. ``sums[label]`` is ``(count, mean, covariance)``."""

    def __init__(self, sums: dict[int, tuple[int, np.ndarray, np.ndarray]], shrinkage: float = 0.1, sharpness: float = 0.5):
        total = sum(n for n, _, _ in sums.values())
        self.share = (sums.get(1, (0,))[0] + 1) / (total + 2)
        self.sharpness = sharpness
        floor = np.diag([s**2 for s in LEAST_SPREAD.values()])
        self.classes = {}
        for label, (n, mean, covariance) in sums.items():
            shrunk = (1 - shrinkage) * covariance + shrinkage * np.diag(np.diag(covariance)) + floor
            factor = np.linalg.cholesky(shrunk)
            self.classes[label] = (mean, np.linalg.inv(factor).T, 2 * np.log(np.diag(factor)).sum())

    def scores(self, rows: np.ndarray) -> np.ndarray:
        if set(self.classes) != {0, 1}:
            return np.full(len(rows), self.share)
        density = {}
        for label, (mean, whitening, log_size) in self.classes.items():
            density[label] = -0.5 * ((((rows - mean) @ whitening) ** 2).sum(1) + log_size)
        odds = self.sharpness * (density[1] - density[0]) + np.log(self.share / (1 - self.share))
        return 1 / (1 + np.exp(-np.clip(odds, -40, 40)))


def fit_discriminant(labelled: DataFrame, **options) -> Discriminant:
    """Fit on all rows of ``labelled(label, x_0, ...)``; only sums by class leave Spark."""
    pairs = [(i, j) for i in range(len(NAMES)) for j in range(i + 1)]
    sums = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(x).alias(x) for x in NAMES],
        *[F.covar_pop(NAMES[i], NAMES[j]).alias(f"c_{i}_{j}") for i, j in pairs]).collect()
    classes = {}
    for row in sums:
        covariance = np.zeros((len(NAMES),) * 2)
        for i, j in pairs:
            covariance[i, j] = covariance[j, i] = row[f"c_{i}_{j}"]
        classes[row.label] = (row.n, np.array([row[x] for x in NAMES]), covariance)
    return Discriminant(classes, **options)


def score_quality(docs: DataFrame, labels: DataFrame, *, learn_from=None, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` per row of ``docs(doc_id, text)``, learning from ``labels(doc_id, quality)``.

    ``learn_from`` is a condition on doc_id that a label must meet to be learnt from.
    """
    stage = Stage(docs.sparkSession, "quality-classifier")
    stats = with_statistics(docs.select("doc_id", "text"))
    staged = stage.keep(stats.select("doc_id", *[x.alias(n) for n, x in zip(NAMES, transformed(F.col("stats")).values())]), "statistics")
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
    if learn_from is not None:
        known = known.where(learn_from)
    known = known.groupBy("doc_id").agg(F.round(F.avg("quality")).cast("int").alias("label"))
    model = fit_discriminant(staged.join(known, "doc_id"))

    def score(frames):
        for frame in frames:
            scores = model.scores(frame[NAMES].to_numpy(float))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": scores, "predicted": (scores >= threshold).astype(np.int32)})

    return staged.mapInPandas(score, "doc_id bigint, score double, predicted int")


def held_out_quality(spark, tables: str) -> DataFrame:
    """Quality score of every document; a quarter of the ids is held out from learning."""
    read = lambda name: spark.read.parquet(f"{tables}/{name}.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_quality(read("documents"), read("labels"), learn_from=~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
