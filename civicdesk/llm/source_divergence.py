"""How sources of one language differ in their words: smoothed term shares, compared exactly.

A language keeps the terms that occur in at least ``least_docs`` of its documents. Each of its
sources, and the language as a whole, gives a kept term the share
1 + floor(10^9 (count + 5) / (N + 5 V)), where N is its number of kept terms in text and V the
number of kept terms. The divergence of two sources is the sum of the differences of their shares.

Sources are dealt into blocks, and terms too. Each task owns a cell of the
cube (source block, source block, term block): it gets the two slices of shares it needs, and
sums the differences within its terms. Spark adds up the cells along the terms.
So no task holds a whole vocabulary or all sources. A slice only holds terms that occur: the difference
of two sources in a term that neither has is known beforehand.

A term is a run of letters A-Z in either case and characters beyond ASCII; only A-Z are lower-cased.
NULL texts, languages and sources count as empty ones. Repeated rows count each time.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from civicdesk.llm.shared import Stage

SOURCES_PER_BLOCK = 32
TERMS_PER_BLOCK = 4096
#: Counts that a task holds before it hands them on.
MOST_COUNTS = 300_000

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123))
#: Everything but letters and characters beyond ASCII parts terms; A-Z become a-z.
_TO_TERMS = bytes(b | 32 if b in _LETTERS else b if b > 127 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_TO_TERMS).split() if text else []


def _count_terms(frames):
    """Occurrences and documents of each term, per language and source, added up within the task."""
    counts, docs, held = {}, {}, 0
    for frame in frames:
        for lang, source, text in zip(frame["lang"], frame["source"], frame["text"]):
            if held > MOST_COUNTS:
                yield from _counted(counts, docs)
                counts, docs, held = {}, {}, 0
            terms = terms_of(text)
            group = counts.setdefault((lang, source), Counter())
            held -= len(group)
            group.update(terms)
            held += len(group)
            docs.setdefault((lang, source), Counter()).update(set(terms))
    yield from _counted(counts, docs)


def _counted(counts, docs):
    for (lang, source), terms in counts.items():
        if not terms:
            continue
        held = docs[lang, source]
        yield pd.DataFrame({"lang": lang, "source": source, "term": [t.decode() for t in terms],
                            "n": list(terms.values()), "docs": [held[t] for t in terms]})


def _share(count: Column) -> Column:
    """The smoothed share, in whole numbers of up to 38 digits."""
    whole = lambda c: c.cast("decimal(18,0)")
    return (F.lit(1) + F.call_function("div", whole(F.lit(1_000_000_000)) * whole(count + 5), whole(F.col("total") + 5 * F.col("v")))).cast("bigint")


def _cell(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
    """Sum over the terms of one cell, for each two of its sources, of what their difference exceeds that in a missing term."""
    row_block, column_block = key[1], key[2]
    sources = frame.drop_duplicates("source").reset_index(drop=True)
    names, missing = sources["source"].to_numpy(), sources["missing_share"].to_numpy(np.int64)
    known = frame[frame["term"].notna()]
    numbers, terms = pd.factorize(known["term"])
    shares = np.repeat(missing[:, None], len(terms), axis=1)
    shares[known["source"].map({name: i for i, name in enumerate(names)}).to_numpy(np.int64), numbers] = known["share"].to_numpy(np.int64)
    rows, columns = (np.flatnonzero(sources["block"] == block) for block in (row_block, column_block))
    parts = []
    for i in rows:
        gap = np.abs(missing[columns] - missing[i])
        part = pd.DataFrame({"lang": key[0], "a": names[i], "b": names[columns],
                             "excess": np.abs(shares[columns] - shares[i]).sum(1) - gap * len(terms), "missing_gap": gap})
        parts.append(part[part["b"] != names[i]])
        if row_block != column_block:
            parts.append(part.rename(columns={"a": "b", "b": "a"}))
    return pd.concat(parts)


def audit_sources(docs: DataFrame, *, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for the sources in ``docs(text, lang, source)``.

    Part ``pair`` ranks all other sources of the language by their divergence. Part ``term``
    ranks the ``top_terms`` terms that the source uses more than its language does.
    """
    stage = Stage(docs.sparkSession, "source-divergence")
    text = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = text.mapInPandas(_count_terms, "lang string, source string, term string, n bigint, docs bigint")
    counts = stage.keep(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    kept = stage.keep(kept.drop("docs"), "kept_terms")
    used = stage.keep(counts.drop("docs").join(kept, ["lang", "term"]), "used_terms")

    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = text.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["total", "v", "lang_total"]).withColumn("missing_share", F.when(F.col("v") > 0, _share(F.lit(0))).otherwise(0))
    groups = stage.keep(groups, "groups")
    blocks = groups.groupBy("lang").agg(F.ceil(F.count(F.lit(1)) / SOURCES_PER_BLOCK).alias("blocks"))
    groups = groups.join(blocks, "lang").withColumn("block", F.pmod(F.xxhash64("source"), F.col("blocks")))

    shares = used.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n")))
    term_blocks = F.greatest(F.lit(1), F.ceil(F.col("v") / TERMS_PER_BLOCK))
    slices = shares.select("lang", "source", "block", "blocks", "missing_share", "term", "share",
                           F.pmod(F.xxhash64("term"), term_blocks).alias("term_block"))
    # A row without a term brings each source into every cell, even where it has no terms.
    present = groups.select("lang", "source", "block", "blocks", "missing_share", F.lit(None).cast("string").alias("term"),
                            F.lit(None).cast("bigint").alias("share"), F.explode(F.sequence(F.lit(0).cast("bigint"), term_blocks - 1)).alias("term_block"))
    copies = slices.unionByName(present).withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    copies = copies.withColumns({"row_block": F.least("block", "other"), "column_block": F.greatest("block", "other")})
    cells = copies.groupBy("lang", "row_block", "column_block", "term_block").applyInPandas(
        _cell, "lang string, a string, b string, excess bigint, missing_gap bigint")
    pairs = cells.groupBy("lang", "a", "b").agg(F.sum("excess").alias("excess"), F.first("missing_gap").alias("missing_gap"))
    pairs = pairs.join(groups.select("lang", "v").distinct(), "lang").withColumn("value", F.col("excess") + F.col("missing_gap") * F.col("v"))

    lang_share = _share(F.col("lang_n"))
    more = shares.withColumn("total", F.col("lang_total")).withColumn("value", F.col("share") - lang_share).where("value > 0")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    columns = lambda part, item: ("lang", F.lit(part).alias("part"), F.col(item).alias("item"), "value")
    by_pair = ranked(pairs.select(F.col("a").alias("source"), *columns("pair", "b")))
    by_term = ranked(more.select("source", *columns("term", "term"))).where(F.col("rank") <= top_terms)
    return by_pair.unionByName(by_term).select("lang", "source", "part", "item", "value", "rank")


def source_divergence(spark, tables: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(spark.read.parquet(f"{tables}/documents.parquet"))
