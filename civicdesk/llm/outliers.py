"""Quality rules: robust multivariate outliers per language and source.

Two plain rules come first: a text needs ``min_words`` words, and at most half
of them may lie in repeated three-word windows. Among the texts that pass, a
minimum-covariance-determinant estimate says what is usual for a language and
source: the mean and covariance of the ``share`` of documents that lie closest
to it. Concentration steps lead there from two starts, medians and plain
moments, and the one with the smaller determinant goes on. A text is rejected
when its squared Mahalanobis distance from that estimate exceeds ``cutoff``.

Everything is aggregation and arithmetic in SQL expressions. One row per group
(language and source) is all that is joined back, so a group may hold any
share of the documents. Each group's estimate is drawn towards that of all texts, as if
``prior`` of these were among its own, so a group of any size is judged in the same way.

NULL language or source is a group of its own. NULL and empty texts fail the
first rule. Repeated rows and repeated ids are judged row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from civicdesk.llm.shared import Stage, free_name, join_small
from civicdesk.llm.statistics import with_statistics

#: The least spread of each transformed statistic: a difference of this size is never remarkable,
#: even where most texts of a group agree to the digit (no symbols at all, for one).
LEAST_SPREAD = {"word_length": 0.06, "symbols": 0.2, "repeated_lines": 0.18, "repeated_words": 0.14, "capitals": 0.25}
NAMES = tuple(LEAST_SPREAD)
#: Scales the covariance of the closest three quarters up to that of all texts, for five normal statistics.
CONSISTENCY = 1.57

#: The group that holds every text once more.
ALL = "all"


def transformed(stats: Column) -> dict[str, Column]:
    """The statistics that the estimate compares, on scales where texts of any length agree."""
    words, chars = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["word_chars"], F.lit(1))
    return {
        "word_length": F.log(chars / words),
        "symbols": F.log1p(10 * stats["n_symbols"] / words),
        "repeated_lines": F.sqrt(stats["n_dup_lines"] / (stats["n_lines"] + 3)),
        "repeated_words": F.sqrt(stats["n_repeat_words"] / (words + 20)),
        "capitals": F.log(0.02 + stats["n_capitals"] / chars),
    }


def fails_plain_rules(stats: Column, min_words: int = 50) -> Column:
    return (stats["n_words"] < min_words) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def _moments() -> list[Column]:
    """Aggregates ``n``, ``sums`` and ``products`` of a group's measures, from which :func:`_covariance` follows."""
    x = [F.col(f"x_{i}") for i in range(len(NAMES))]
    # Plain sums: Spark generates much less code for them than for as many covariances.
    return [F.count(F.lit(1)).alias("n"), F.array(*[F.sum(v) for v in x]).alias("sums"),
            F.array(*[F.sum(x[i] * x[j]) for i in range(len(x)) for j in range(i + 1)]).alias("products")]


def _covariance(scale: float = 1.0) -> Column:
    """The covariance matrix of a group, row by row, times ``scale`` and with the least spreads on its diagonal."""
    d = len(NAMES)
    least = F.array(*[F.lit(_least(i) if i == j else 0.0) for i in range(d) for j in range(d)])
    places = F.array(*[F.lit(max(i, j) * (max(i, j) + 1) // 2 + min(i, j)) for i in range(d) for j in range(d)])
    mean = lambda i: F.get("sums", i.cast("int")) / F.col("n")
    return F.zip_with(F.transform(places, lambda p, e: F.get("products", p) / F.col("n") - mean(F.floor(e / d)) * mean(e % d)),
                      least, lambda c, small: c * scale + small)


def _drawn_to_all(estimate: DataFrame, prior: int) -> DataFrame:
    """Weighted means of each group's ``(n, mean, cov)`` and those of all texts, which have ``prior`` as their weight."""
    every = estimate.where(F.col("group") == ALL).select(F.col("start").alias("_start"), F.col("mean").alias("all_mean"), F.col("cov").alias("all_cov"))
    own = F.col("n") / (F.col("n") + prior)
    drawn = lambda c: F.zip_with(c, f"all_{c}", lambda a, b: own * a + (1 - own) * b).alias(c)
    return estimate.join(F.broadcast(every), F.col("start") == F.col("_start")).select("group", "start", drawn("mean"), drawn("cov"))  # a row per start


def _whitening(estimate: DataFrame, prior: int) -> DataFrame:
    """Per group and start, the mean, the inverse Cholesky factor of the covariance and half the logarithm of its
    determinant, as columns ``mean_i``, ``w_i_j`` and ``volume``."""
    d = len(NAMES)

    def eliminate(state: Column, k: Column) -> Column:
        """Elimination of variable k; both matrices are arrays of their rows' elements."""
        at = lambda matrix, i, j: F.get(state[matrix], (i * d + j).cast("int"))
        root = F.sqrt(at("cov", k, k))
        factor = lambda i: at("cov", i, k) / root
        row = lambda j: at("w", k, j) / root
        each = lambda matrix, use: F.transform(state[matrix], lambda v, e: use(v, F.floor(e / d), e % d))
        return F.struct(
            each("cov", lambda v, i, j: F.when((i > k) & (j > k), v - factor(i) * factor(j)).otherwise(v)).alias("cov"),
            each("w", lambda v, i, j: F.when(i < k, v).when(i == k, row(j)).otherwise(v - factor(i) * row(j))).alias("w"),
            (state["volume"] + F.log(root)).alias("volume"))

    # One loop over arrays keeps the plan short: Spark's driver makes and keeps several plans in every step.
    unit = F.array(*[F.lit(float(i == j)) for i in range(d) for j in range(d)])
    begin = F.struct("cov", unit.alias("w"), F.lit(0.0).alias("volume"))
    found = _drawn_to_all(estimate, prior).select(
        "group", "start", "mean", F.aggregate(F.array(*[F.lit(k) for k in range(d)]), begin, eliminate).alias("found"))
    return found.select(
        "group", "start", *[F.get("mean", F.lit(i)).alias(f"mean_{i}") for i in range(d)],
        *[F.get("found.w", F.lit(i * d + j)).alias(f"w_{i}_{j}") for i in range(d) for j in range(i + 1)], "found.volume")


def _smallest(model: DataFrame) -> DataFrame:
    """The start that led to the smallest determinant in each group."""
    best = F.min(F.struct("volume", "start", *[c for c in model.columns if c not in ("group", "start", "volume")]))
    return model.groupBy("group").agg(best.alias("best")).select("group", "best.*")


def _distance() -> Column:
    total = F.lit(0.0)
    for i in range(len(NAMES)):
        z = F.lit(0.0)
        for j in range(i + 1):
            z = z + F.col(f"w_{i}_{j}") * (F.col(f"x_{j}") - F.col(f"mean_{j}"))
        total = total + z * z
    return total


def _least(i: int) -> float:
    return LEAST_SPREAD[NAMES[i]] ** 2


def _starts(rows: DataFrame) -> DataFrame:
    """Two first estimates per group: medians with spreads from the quartiles and no correlations, and plain moments."""
    d = len(NAMES)
    found = rows.groupBy("group").agg(*_moments(), F.array(*[F.percentile_approx(f"x_{i}", [0.25, 0.5, 0.75], 1000) for i in range(d)]).alias("quartiles"))
    least = F.array(*[F.lit(_least(i)) for i in range(d)])
    spreads = F.zip_with("quartiles", least, lambda q, small: F.pow((F.get(q, F.lit(2)) - F.get(q, F.lit(0))) / 1.35, F.lit(2.0)) + small)
    diagonal = F.transform(F.sequence(F.lit(0), F.lit(d * d - 1)), lambda e: F.when(e % (d + 1) == 0, F.get(spreads, (e / (d + 1)).cast("int"))).otherwise(0.0))
    medians = F.struct(F.lit(0).alias("start"), F.transform("quartiles", lambda q: F.get(q, F.lit(1))).alias("mean"), diagonal.alias("cov"))
    moments = F.struct(F.lit(1).alias("start"), F.transform("sums", lambda v: v / F.col("n")).alias("mean"), _covariance().alias("cov"))
    return found.select("group", "n", F.inline(F.array(medians, moments)))


def _concentrate(rows: DataFrame, model: DataFrame, share: float) -> DataFrame:
    """Mean and covariance of the ``share`` of each group that is closest to its present estimate."""
    d = range(len(NAMES))
    far = join_small(rows, model, ["group"], "inner").select("group", "start", *[f"x_{i}" for i in d], _distance().alias("distance"))
    limits = far.groupBy("group", "start").agg(F.percentile_approx("distance", share, 10_000).alias("limit"))
    near = far.join(F.broadcast(limits) if model.count() <= 20_000 else limits, ["group", "start"]).where("distance <= limit")
    return near.groupBy("group", "start").agg(*_moments()).select(
        "group", "start", "n", F.transform("sums", lambda v: v / F.col("n")).alias("mean"), _covariance(CONSISTENCY).alias("cov"))


def with_outlier_distance(docs: DataFrame, *, carry: list[str] | None = None, min_words: int = 50, prior: int = 100,
                          share: float = 0.75, steps: int = 3, lang: str = "lang", source: str = "source") -> DataFrame:
    """The columns ``carry`` of ``docs`` (default: all) with ``stats``, ``plain_failed`` and ``distance``.

    The rows are staged once, with their statistics, and read for each
    concentration step without their texts.
    """
    stage = Stage(docs.sparkSession, "outliers")
    carry = docs.columns if carry is None else carry
    group = free_name(docs, "group")
    found = with_statistics(docs.withColumn(group, F.struct(F.col(lang).alias("lang"), F.col(source).alias("source"))))
    staged = stage.keep(found.select(F.struct(*carry).alias("doc"), F.col(group).alias("group"), "stats"), "statistics")
    judged = staged.select(
        "doc", "stats", F.to_json("group").alias("group"),  # as text, a group with a NULL in it equals itself in a plain join
        fails_plain_rules(F.col("stats"), min_words).alias("plain_failed"),
        *[x.alias(f"x_{i}") for i, x in enumerate(transformed(F.col("stats")).values())],
    )
    measures = [f"x_{i}" for i in range(len(NAMES))]
    rows = judged.where(~F.col("plain_failed")).select(F.explode(F.array("group", F.lit(ALL))).alias("group"), *measures)
    model = stage.keep(_whitening(_starts(rows), prior), "model_0")
    for step in range(1, steps + 1):
        found = _whitening(_concentrate(rows, model, share), prior)
        model = stage.keep(_smallest(found) if step == 1 else found, f"model_{step}")
    return join_small(judged, model, ["group"]).select("doc.*", "stats", "plain_failed", _distance().alias("distance"))


def judge_quality(docs: DataFrame, *, cutoff: float = 35.0, **options) -> DataFrame:
    """As :func:`with_outlier_distance`, with ``kept``: no plain rule failed and the distance is at most ``cutoff``."""
    found = with_outlier_distance(docs, **options)
    return found.withColumn("kept", ~F.col("plain_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= cutoff))


def document_quality(spark, tables: str) -> DataFrame:
    """Counts and verdict of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return judge_quality(docs, carry=["doc_id"]).select(
        "doc_id", *[F.col("stats")[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        F.col("plain_failed").alias("base_failed"), "kept", "distance",
    )
