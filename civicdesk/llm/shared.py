"""Helpers that several text operators use: staging, small joins and word hashes."""

from __future__ import annotations

import posixpath
from contextlib import contextmanager

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from civicdesk.plans.workspace import new_work_dir

#: A table of up to this many rows is broadcast in :func:`join_small`; rows are narrow (at most a few KB).
BROADCAST_ROWS = 20_000


class Stage:
    """A new folder below the session's checkpoint folder, where one run keeps its intermediate tables.

    Writing and rereading a table cuts its lineage, so a lost executor costs
    only the tasks that it was running.
    """

    def __init__(self, spark, name: str):
        self.spark = spark
        self.path = new_work_dir(spark, name)

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        path = posixpath.join(self.path, name)
        # Each writing task holds a row group; with whole texts, one of the usual size weighs on a small executor.
        df.write.option("parquet.block.size", 32 << 20).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark, size: str = "2m"):
    """Jobs run inside exchange wide rows with Python about ``size`` at a time.

    Both sides hold a few copies of each batch, which at the usual 10,000 rows with whole texts are most of their memory.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def join_small(df: DataFrame, small: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join a staged per-group table to rows, NULL keys matching NULL keys.

    ``small`` is broadcast only after its rows were counted; a larger one
    leaves the choice, and the splitting of hot keys, to Spark.
    """
    right = small.select(*[F.col(k).alias(f"_join_{k}") if k in keys else F.col(k) for k in small.columns])
    if small.count() <= BROADCAST_ROWS:
        right = F.broadcast(right)
    on = None
    for k in keys:
        same = df[k].eqNullSafe(right[f"_join_{k}"])
        on = same if on is None else on & same
    return df.join(right, on, how).drop(*[f"_join_{k}" for k in keys])


#: Up to this many ids are broadcast in :func:`with_ids`, some 100 MB in a hash table.
BROADCAST_IDS = 3_000_000


def with_ids(df: DataFrame, key: str, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose ``key`` is (``left_anti``: isn't) in the staged one-column table ``ids``.

    Few enough ids are broadcast, so that wide rows need not be shuffled.
    """
    right = ids.toDF("_wanted_id")
    if ids.count() <= BROADCAST_IDS:
        right = F.broadcast(right)
    return df.join(right, df[key] == right["_wanted_id"], how)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_parts(frames, rows: int = 1_000):
    """The rows of ``frames`` a few at a time, where what is made of them weighs more than they do."""
    for frame in frames:
        for i in range(0, len(frame), rows):
            yield frame.iloc[i:i + rows]


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words seen last."""

    LIMIT = 300_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def forget_hashes() -> None:
    """Give back the memory of the words seen so far, once no more texts are hashed."""
    _hashes.clear()


def words_of(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
