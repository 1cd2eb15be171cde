"""Connected components of a graph that is a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civicdesk.llm.shared import Stage


def connected_components(links: DataFrame, stage: Stage, name: str, most_rounds: int = 50) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Each round links the larger neighbours of a node, then its smaller ones,
    to the smallest among them, until nothing changes; the number of rounds
    grows with the logarithm of the longest path. Only minima are gathered by node,
    so a node may have any number of links. Self-links are left out.
    """
    down = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    down = stage.keep(down, f"{name}_0")
    state = _state(down)
    for turn in range(1, most_rounds + 1):
        both = down.unionByName(down.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("link"))
        down = stage.keep(small.select("link.*").where("u <> v").distinct(), f"{name}_{turn}")
        before, state = state, _state(down)
        if state == before:
            roots = down.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return down.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")


def _state(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
