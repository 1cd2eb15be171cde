"""Whole-text document statistics as SQL expressions.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. A NULL text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from civicdesk.llm.shared import free_name

WHITE_SPACE = " \t\n\u000b\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Further counts that the outlier and quality models read.
DETAILS = ("n_lines", "n_capitals")


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, "[ \\t-\\r]+"), "")


def with_statistics(docs: DataFrame, text: str = "text", window: int = 3) -> DataFrame:
    """``docs`` with one struct column ``stats`` of the counts above, all BIGINT.

    n_dup_lines counts lines with a word that equal an earlier line;
    n_repeat_words the words in windows of ``window`` words found twice or
    more in the text. A window is its 64-bit hash and its position. Sorted,
    equal windows stand side by side, so no text is compared with itself
    pair by pair. Each step is its own projection, which keeps the arrays
    from being computed twice.
    """
    t, w, h, p, ls = (free_name(docs, f"_stat_{k}") for k in ("text", "words", "windows", "places", "lines"))
    n = F.size(w)
    hashed = F.transform(
        w,
        lambda word, i: F.struct(F.xxhash64(word, *[F.get(w, i + k) for k in range(1, window)]).alias("hash"), i.cast("bigint").alias("at")),
    )
    # The last words begin no window.
    windows = F.when(n >= window, F.sort_array(F.slice(hashed, 1, F.greatest(n - window + 1, F.lit(0)))))
    repeated = F.filter(h, lambda x, i: (x["hash"] == F.get(h, i - 1)["hash"]) | (x["hash"] == F.get(h, i + 1)["hash"]))
    covered = F.aggregate(
        p,
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-window).cast("bigint").alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(window).cast("bigint"), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    steps = (
        docs.withColumn(t, F.coalesce(F.col(text), F.lit("")))
        .withColumn(w, words(F.col(t)))
        .withColumn(ls, F.filter(F.split(t, "\n"), lambda line: F.ltrim(line, F.lit(WHITE_SPACE)) != ""))
        .withColumn(h, windows)
        .withColumn(p, F.sort_array(F.transform(repeated, lambda x: x["at"])))
    )
    values = {
        "n_words": n,
        "word_chars": F.length(F.array_join(w, "")),
        "n_symbols": F.regexp_count(t, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(ls) - F.size(F.array_distinct(ls)),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_lines": F.size(ls),
        "n_capitals": F.regexp_count(t, F.lit("[A-Z]")),
    }
    return steps.withColumn("stats", F.struct(*[v.cast("bigint").alias(k) for k, v in values.items()])).drop(t, w, h, p, ls)
