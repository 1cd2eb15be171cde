"""One copy of the table that is selective for several columns, each on its own.

Sorting by one column helps only filters on that column. Here every column is cut
into ranges of about equally many rows, and the bits of the range numbers are
interleaved into one sort key, which follows a space-filling curve. Rows that are close on the curve are
close in every column, so each file, and each row group in it, holds a narrow span of
each of them, and the Parquet reader skips those that a filter cannot match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from civicdesk.schema import REQUEST_COLUMNS, REQUEST_READ_SCHEMA

#: Each column is cut into 2^BITS ranges.
BITS = 5
#: Rows that the ranges are fitted to. They only shape the layout; every row is stored.
SAMPLE_ROWS = 20_000
ROWS_PER_FILE = 2_000_000
#: Small row groups, so that more of a file can be skipped.
ROW_GROUP_BYTES = 16 << 20


def range_edges(df: DataFrame, columns: list[str], rows: int) -> dict[str, list]:
    """Per column, the values at which its next range begins, in order."""
    share = min(1.0, SAMPLE_ROWS / max(rows, 1))
    # The rows are chosen by a hash of their content, in the tasks, so that only they reach the driver.
    picked = F.pmod(F.xxhash64(*df.columns), F.lit(1 << 48)) < F.lit(int(share * (1 << 48)))
    sample = df.where(picked).select(*columns).collect()
    edges = {}
    for c in columns:
        values = sorted(r[c] for r in sample if r[c] is not None)
        cuts = {values[len(values) * i // 2**BITS] for i in range(1, 2**BITS)} if values else set()
        edges[c] = sorted(cuts - {values[0]}) if values else []
    return edges


def curve_position(edges: dict[str, list]) -> Column:
    """The interleaved bits of the columns' range numbers, highest bits first; NULL is in the first range."""
    numbers = []
    for c, cuts in edges.items():
        number = reduce(lambda n, cut: n + F.when(F.col(c) >= F.lit(cut), 1).otherwise(0), cuts, F.lit(0))
        # Fewer ranges than possible are spread out, so that their first bits differ too.
        numbers.append(F.floor(number * 2**BITS / (len(cuts) + 1)).cast("int"))
    position = F.lit(0)
    for bit in range(BITS - 1, -1, -1):
        for number in numbers:
            position = position * 2 + F.shiftright(number, bit).bitwiseAND(1)
    return position


def write_interleaved(df: DataFrame, path: str, columns: list[str], rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` to the new folder ``path``, so that a filter on any one of ``columns`` reads part of it."""
    rows = df.count()
    placed = df.withColumn("_position", curve_position(range_edges(df, columns, rows)))
    # The columns break ties, so a position that holds many rows is still split between tasks.
    order = ["_position", *columns]
    files = max(1, -(-rows // rows_per_file))
    placed.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_position").write.option(
        "parquet.block.size", ROW_GROUP_BYTES).parquet(path)


#: The creation day is stored too: Spark can skip row groups by a DATE, but not by a TIMESTAMP_NTZ.
DAY_COLUMN = "created_day"
LOOKUP_COLUMNS = ("created_date", "borough", "complaint_type", "agency")


def store_for_lookups(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store the request table once, selective for each of ``LOOKUP_COLUMNS``."""
    keyed = df.withColumn(DAY_COLUMN, F.col("created_date").cast("date"))
    write_interleaved(keyed, path, [DAY_COLUMN, *LOOKUP_COLUMNS[1:]], rows_per_file)


def look_up(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    """Stored requests whose ``column`` is ``value``, compared exactly; for created_date, those of that day."""
    stored = spark.read.schema(T.StructType([*REQUEST_READ_SCHEMA.fields, T.StructField(DAY_COLUMN, T.DateType())])).parquet(path)
    matches = F.col(DAY_COLUMN) == F.lit(str(value)).cast("date") if column == "created_date" else F.col(column) == value
    return stored.where(matches).select(*REQUEST_COLUMNS)
