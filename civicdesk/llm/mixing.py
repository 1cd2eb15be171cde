"""Mix sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of all characters
over its present share. A document is repeated as often as a Poisson
distribution with that mean says, inverted at a number between 0 and 1 that is
hashed from the document and the seed. So the mix is repeatable, needs no
counting within a source, and treats each document on its own, whatever its
source's size. The copies are then shuffled globally by another hash.

NULL is a source like any other. Rows that agree in id and text get the same
count each. Empty texts are repeated like others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from civicdesk.llm.shared import Stage, free_name, join_small


def poisson_steps(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... up to where nothing is left in double precision."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log_p"), F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("steps"))

    def step(a, k):
        log_p = F.when(k == 0, -mean).otherwise(a["log_p"] + F.log(mean) - F.log(k.cast("double")))
        total = a["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.array_append(a["steps"], total).alias("steps"))

    return F.when(mean > 0, F.aggregate(F.sequence(F.lit(0), last), start, step, lambda a: a["steps"]))


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, temper: float, source: str = "source") -> DataFrame:
    """``(source, rate, steps)``: mean repetitions and their distribution for each source.

    ``weights`` are target shares by source, on any scale; a source without one
    is left out. Without ``weights``, a source's target is its present share to the
    power ``temper``. The mix has as many characters as the input.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + 1).alias("size"))
    if weights is None:
        aimed = sizes.withColumn("weight", F.pow(F.col("size").cast("double"), F.lit(temper)))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in (pair[0], float(pair[1]))])
        aimed = sizes.withColumn("weight", F.coalesce(F.try_element_at(given, F.coalesce("source", F.lit(""))), F.lit(0.0)))
    totals = aimed.agg(F.sum("size").alias("all"), F.sum("weight").alias("weights"))
    rated = aimed.join(F.broadcast(totals)).withColumn("rate", F.col("weight") / F.col("weights") * F.col("all") / F.col("size"))
    return rated.select("source", "rate", poisson_steps(F.col("rate")).alias("steps"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, *, temper: float = 0.5, seed: int = 17,
                source: str = "source") -> DataFrame:
    """``docs`` repeated to the target weights in global random order, with ``copy`` (0, 1, ...) as last column."""
    stage = Stage(docs.sparkSession, "mixing")
    rates = stage.keep(repetition_rates(docs, weights, temper, source), "rates")
    key, order, steps, copy = (free_name(docs, n) for n in ("key", "order", "steps", "copy"))
    keyed = docs.withColumn(key, F.xxhash64(F.lit(seed), "doc_id", "text"))
    rated = join_small(keyed, rates.select(F.col("source").alias(source), F.col("steps").alias(steps)), [source])
    at = F.shiftrightunsigned(F.col(key), 11) / F.lit(float(1 << 53))
    times = F.size(F.filter(steps, lambda step: step <= at))
    copies = F.when(times > 0, F.sequence(F.lit(0), times - 1))
    repeated = rated.select(*docs.columns, key, F.explode(copies).alias(copy))
    shuffled = repeated.withColumn(order, F.xxhash64(F.lit(seed + 1), key, copy)).repartition(F.col(order))
    return shuffled.sortWithinPartitions(order).select(*docs.columns, copy)


def mixed_documents(spark, tables: str) -> DataFrame:
    """All documents, repeated so that large sources weigh less and small ones more."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
