"""CSV records from raw text, with one large file read by many tasks.

A quoted field may hold line breaks, so a line break ends a record only
outside quotes. Whether a line starts inside quotes depends on everything
before it in the file, which no task reads alone. So each line is described by
what it does to either state, and these descriptions are chained:

1. within each byte range that Spark reads, for both states that the range may start in;
2. from range to range of a file, over one row per range.

That settles where each range starts and how many records come before it. Nearly
all records are one line; only the lines of the others are brought together.

A quote only opens a field at its start. Elsewhere in an unquoted field it is
text, and such a line leaves no open quotes behind.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

# Possessive repetitions (*+) never step back, so a field's length doesn't matter to the regex engine's stack.
_QUOTED_REST = r'[^"]*+(?:""[^"]*+)*+"[^,]*+'
_WHOLE_FIELD = rf'(?:"{_QUOTED_REST}|(?!")[^,]*+)'
_CLOSED_LINE = rf'^{_WHOLE_FIELD}(?:,{_WHOLE_FIELD})*+\z'
_CLOSING_LINE = rf'^{_QUOTED_REST}(?:,{_WHOLE_FIELD})*+\z'
_FIELD = rf',(?:"{_QUOTED_REST}|[^,]*+)'


def split_fields(record: Column) -> Column:
    """The fields of one CSV record's text, quotes undoubled; a closing line break is no part of it."""
    text = F.concat(F.lit(","), F.regexp_replace(record, r"\r?\n?\z", ""))

    def value(field: Column) -> Column:
        bare = F.substring(field, F.lit(2), F.length(field) - 1)
        quoted = F.substring(bare, F.lit(2), F.length(bare) - 2)
        return F.when(bare.rlike(r'(?s)^".*"\z'), F.replace(quoted, F.lit('""'), F.lit('"'))).otherwise(bare)

    return F.transform(F.regexp_extract_all(text, F.lit(_FIELD), F.lit(0)), value)


def _chained(rows: DataFrame, parts: list[str], order: str) -> DataFrame:
    """Whether quotes are open after each row, if they are closed (``open_0``) or open (``open_1``) before its part.

    Columns ``from_0`` and ``from_1`` say what a row makes of closed and of open
    quotes. Where they agree, the state is known whatever came before; from there on, only
    the rows that turn it count.
    """
    so_far = Window.partitionBy(*parts).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    turns = F.sum(F.when(F.col("from_0") & ~F.col("from_1"), 1).otherwise(0)).over(so_far)
    rows = rows.withColumn("_turns", turns)
    known = F.when(F.col("from_0") == F.col("from_1"), F.struct(F.col("from_0").alias("open"), F.col("_turns").alias("at")))
    rows = rows.withColumn("_known", F.last(known, ignorenulls=True).over(so_far))
    turned = (F.col("_turns") - F.coalesce("_known.at", F.lit(0))) % 2 == 1
    after = lambda start: F.coalesce("_known.open", F.lit(start)) != turned
    return rows.withColumns({"open_0": after(False), "open_1": after(True)}).drop("_turns", "_known")


def read_records(spark: SparkSession, path: str, work_dir: str) -> DataFrame:
    """``(file_name, downloaded_at, number, record)`` for every record in the CSV files below ``path``.

    ``number`` counts a file's records from 1 in file order, header included; empty lines are
    no records. Lines are staged as Parquet under ``work_dir``. Lines end with
    ``\\n`` or ``\\r\\n``; one left open at the end of a file ends there.
    """
    line, part = F.col("line"), ["file_name", "range_start"]
    lines = spark.read.options(lineSep="\n", recursiveFileLookup="true", encoding="UTF-8").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("downloaded_at"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )
    quotes = line.contains('"')
    lines = lines.withColumns({"from_0": quotes & ~line.rlike(_CLOSED_LINE), "from_1": ~quotes | ~line.rlike(_CLOSING_LINE)})
    lines = _chained(lines, part, "line_id")
    order = Window.partitionBy(*part).orderBy("line_id")
    blank = line.isin("", "\r")
    for start in (0, 1):
        before = F.coalesce(F.lag(f"open_{start}").over(order), F.lit(bool(start)))
        lines = lines.withColumn(f"before_{start}", before)
        begins = F.when(~F.col(f"before_{start}") & ~blank, 1).otherwise(0)
        lines = lines.withColumn(f"number_{start}", F.sum(begins).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    staged = posixpath.join(work_dir, "raw_lines")
    lines.drop("from_0", "from_1").write.mode("errorifexists").parquet(staged)
    lines = spark.read.parquet(staged)

    last = lambda c: F.max_by(c, "line_id")
    ranges = lines.groupBy(*part).agg(*[last(f"open_{s}").alias(f"from_{s}") for s in (0, 1)],
                                      *[F.max(f"number_{s}").alias(f"records_{s}") for s in (0, 1)])
    by_file = Window.partitionBy("file_name").orderBy("range_start")
    ranges = _chained(ranges, ["file_name"], "range_start")
    ranges = ranges.withColumn("starts_open", F.coalesce(F.lag("open_0").over(by_file), F.lit(False)))
    records = F.when(F.col("starts_open"), F.col("records_1")).otherwise(F.col("records_0"))
    earlier = F.coalesce(F.sum(records).over(by_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = ranges.select(*part, "starts_open", earlier.alias("earlier"))

    pick = lambda name: F.when(F.col("starts_open"), F.col(f"{name}_1")).otherwise(F.col(f"{name}_0"))
    placed = lines.join(ranges, part).select(
        "file_name", "downloaded_at", "range_start", "line_id", "line", (pick("number") + F.col("earlier")).alias("number"),
        pick("before").alias("goes_on"), pick("open").alias("open"))
    whole = placed.where(~F.col("goes_on") & ~F.col("open") & ~blank)
    pieces = placed.where(F.col("goes_on") | F.col("open")).groupBy("file_name", "downloaded_at", "number").agg(
        F.sort_array(F.collect_list(F.struct("range_start", "line_id", "line"))).alias("lines"))
    columns = ("file_name", "downloaded_at", "number")
    found = whole.select(*columns, F.col("line").alias("record")).unionByName(
        pieces.select(*columns, F.array_join("lines.line", "\n").alias("record")))
    marked = (F.col("number") == 1) & F.col("record").startswith("\ufeff")
    return found.withColumn("record", F.when(marked, F.substring("record", 2, 2**31 - 1)).otherwise(F.col("record")))
