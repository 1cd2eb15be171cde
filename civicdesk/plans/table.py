"""The request table: a Parquet folder of append-only segments.

Each append writes one new segment folder, so a write never touches the
files of earlier loads, and nothing is ever deleted. Readers take only
segments whose Spark job commit finished (their ``_SUCCESS`` marker exists),
so a job lost half-way through an append leaves nothing visible. A named
segment (a stream's batch) may be written by several attempts, each into a
folder of its own; readers take one committed attempt per name, and once
one has committed, later attempts write nothing.

Resetting the table starts a new generation: a new, empty set of segments
that readers switch to once its first segment has committed. Older
generations stay on disk, unread. Optional seed locations (for example an
existing table that must not be rewritten) are read with the first
generation only. Keys are kept unique by the loads, not by the storage: run
one writer at a time.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from civicdesk.functions.expressions import created_window, month_of
from civicdesk.schema import REQUEST_COLUMNS, REQUEST_READ_SCHEMA, typed_columns

GENERATION_PREFIX = "generation-"
SEGMENT_PREFIX = "segment-"
INIT_SEGMENT = "00000000-init"
ATTEMPT_SEPARATOR = "--"
MONTH_COLUMN = "created_month"


class RequestTable:
    def __init__(self, spark: SparkSession, path: str, seeds=()):
        self.spark = spark
        self.path = path
        self.seeds = tuple(seeds)

    @classmethod
    def create(cls, spark: SparkSession, path: str, seeds=(), reset: bool = False) -> "RequestTable":
        """Create the table with the fixed schema; ``reset`` starts a new, empty generation."""
        table = cls(spark, path, seeds)
        live = table.generation()
        if live is None or reset:
            folders = _generation_numbers(spark, path)
            table._write_segment(spark.createDataFrame([], REQUEST_READ_SCHEMA), INIT_SEGMENT,
                                 max(folders) + 1 if folders else 0)
        return table

    def generation(self) -> int | None:
        """The newest generation whose first segment committed, or None."""
        live = [n for n in _generation_numbers(self.spark, self.path)
                if INIT_SEGMENT in _committed(self.spark, self._generation_path(n))]
        return max(live) if live else None

    def _generation_path(self, n: int) -> str:
        return posixpath.join(self.path, f"{GENERATION_PREFIX}{n:06d}")

    def segments(self, generation: int | None = None) -> list[str]:
        """Paths of the committed segments of the live generation, one per name, in name order."""
        n = self.generation() if generation is None else generation
        if n is None:
            return []
        committed = _committed(self.spark, self._generation_path(n))
        return [committed[name] for name in sorted(committed)]

    def locations(self) -> list[str]:
        """Paths of everything that readers take: seed locations and committed segments."""
        n = self.generation()
        seeds = self.seeds if n in (None, 0) else ()
        return [*seeds, *(self.segments(n) if n is not None else [])]

    def read(self) -> DataFrame:
        paths = self.locations()
        if not paths:
            return self.spark.createDataFrame([], REQUEST_READ_SCHEMA)
        return self.spark.read.schema(REQUEST_READ_SCHEMA).parquet(*paths)

    def keys(self) -> DataFrame:
        return self.read().select("unique_key")

    def committed_segment(self, name: str) -> str | None:
        """The committed segment of that name in the live generation, if any."""
        n = self.generation()
        return None if n is None else _committed(self.spark, self._generation_path(n)).get(name)

    def _write_segment(self, rows: DataFrame, name: str, generation: int) -> str:
        folder = f"{SEGMENT_PREFIX}{name}{ATTEMPT_SEPARATOR}{uuid.uuid4().hex}"
        path = posixpath.join(self._generation_path(generation), folder)
        typed_columns(rows).write.mode("errorifexists").parquet(path)
        _, p, fs = _fs(self.spark, path)
        return fs.makeQualified(p).toString()

    def append(self, rows: DataFrame, segment: str | None = None) -> str:
        """Append rows as a new segment and return its path.

        A named segment that already committed is left as it is, so replaying
        the same named append (as a restarted stream does) writes nothing twice.
        """
        if segment is not None:
            done = self.committed_segment(segment)
            if done is not None:
                return done
        n = self.generation()
        if n is None:
            raise RuntimeError(f"no table at {self.path}; create it first")
        return self._write_segment(rows, segment or uuid.uuid4().hex, n)

    def read_segment(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(REQUEST_READ_SCHEMA).parquet(*paths)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _generation_numbers(spark: SparkSession, path: str) -> list[int]:
    _, root, fs = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(GENERATION_PREFIX):
            out.append(int(name[len(GENERATION_PREFIX):]))
    return out


def _committed(spark: SparkSession, generation_path: str) -> dict[str, str]:
    """Segment name -> path of its first committed attempt, within one generation."""
    jvm, root, fs = _fs(spark, generation_path)
    if not fs.exists(root):
        return {}
    found: dict[str, str] = {}
    for status in sorted(fs.listStatus(root), key=lambda st: st.getPath().getName()):
        child = status.getPath()
        name = child.getName()
        if not (status.isDirectory() and name.startswith(SEGMENT_PREFIX)):
            continue
        seg = name[len(SEGMENT_PREFIX):].rsplit(ATTEMPT_SEPARATOR, 1)[0]
        if seg not in found and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            found[seg] = child.toString()
    return found


def bulk_append(spark: SparkSession, path: str, batch: DataFrame, reset: bool = True) -> RequestTable:
    """Create or reset the table with its schema, then append the batch as is."""
    table = RequestTable.create(spark, path, reset=reset)
    table.append(batch)
    return table


def write_by_month(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Lay the table out in one folder per creation month, for selective reads.

    Rows are range-partitioned by (month, created_date, unique_key), so a large
    month, or many rows without a creation date, spread over several tasks
    instead of one, and each file is sorted by creation time, which keeps
    row-group statistics tight for date filters. NULL creation dates get a
    folder of their own.
    """
    (
        df.withColumn(MONTH_COLUMN, month_of("created_date"))
        .repartitionByRange(MONTH_COLUMN, "created_date", "unique_key")
        .sortWithinPartitions(MONTH_COLUMN, "created_date")
        .write.mode(mode)
        .partitionBy(MONTH_COLUMN)
        .parquet(path)
    )


def read_window_by_month(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Rows created from start 00:00 to before the day after end, read from the
    month layout; the month bound prunes partitions and the time bound is
    pushed to the Parquet reader."""
    schema = T.StructType([*REQUEST_READ_SCHEMA.fields, T.StructField(MONTH_COLUMN, T.DateType())])
    df = spark.read.schema(schema).parquet(path)
    months = F.col(MONTH_COLUMN).between(F.trunc(F.lit(str(start)).cast("date"), "month"),
                                        F.trunc(F.lit(str(end)).cast("date"), "month"))
    return df.where(months & created_window(start, end)).select(*REQUEST_COLUMNS)
