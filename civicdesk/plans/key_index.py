"""An index of the stored keys, so that a load reads only the part of them that its own keys can match.

Keys are dealt into buckets by their hash. The keys of a load fall into few
buckets when there are few of them, wherever they lie in the key range: one stray key adds one
bucket, where a range filter would then read everything in between.

The index is derived from the table's segments and says which of them it covers, so it
is never ahead of the table or wrong after a stop. Segments that it doesn't cover yet are read themselves;
:meth:`KeyIndex.refresh` adds them, all in one go.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, functions as F

from civicdesk.plans.table import RequestTable
from civicdesk.plans.workspace import path_exists

#: An index keeps its buckets for good, so this number must not change.
BUCKETS = 64
#: Loads leave up to this many segments uncovered before they refresh the index.
UNCOVERED_SEGMENTS = 16


def bucket_of(key: Column) -> Column:
    return F.pmod(F.hash(key), F.lit(BUCKETS))


class KeyIndex:
    def __init__(self, table: RequestTable):
        self.table = table
        self.spark = table.spark
        self.keys_path = posixpath.join(table.path, "key_index", "keys")
        self.covers_path = posixpath.join(table.path, "key_index", "covers")

    def exists(self) -> bool:
        return path_exists(self.spark, self.covers_path)

    def _covered(self) -> dict[str, str]:
        """Segment -> the entry that holds its keys."""
        if not self.exists():
            return {}
        rows = self.spark.read.schema("segment string, entry string").parquet(self.covers_path).collect()
        return {r.segment: r.entry for r in rows}

    def _split(self) -> tuple[list[str], list[str]]:
        """The entries that cover live segments, and the live segments without one."""
        covered, live = self._covered(), self.table.locations()
        return sorted({covered[s] for s in live if s in covered}), [s for s in live if s not in covered]

    def refresh(self) -> None:
        """Cover all segments. The new keys count only once the list of covered segments is written."""
        _, uncovered = self._split()
        if not uncovered and self.exists():
            return
        entry = uuid.uuid4().hex
        keys = self.table.read_segment(*uncovered).select("unique_key", bucket_of(F.col("unique_key")).alias("bucket"))
        # A bucket may be split between tasks, each with its own range of keys.
        keys.repartitionByRange("bucket", "unique_key").sortWithinPartitions("bucket", "unique_key").write.partitionBy(
            "bucket").parquet(posixpath.join(self.keys_path, f"entry={entry}"))
        covers = self.spark.createDataFrame([(s, entry) for s in uncovered], "segment string, entry string")
        covers.coalesce(1).write.mode("append").parquet(self.covers_path)

    def candidates(self, keys: DataFrame, low, high) -> DataFrame:
        """The stored keys that ``keys``, which lie between ``low`` and ``high``, may match.

        Only their buckets are read; which these are is at most ``BUCKETS`` numbers.
        """
        entries, uncovered = self._split()
        buckets = [r.bucket for r in keys.select(bucket_of(F.col("unique_key")).alias("bucket")).distinct().collect()]
        between = F.col("unique_key").between(F.lit(low), F.lit(high))
        stored = self.spark.read.schema("unique_key bigint, entry string, bucket int").parquet(self.keys_path)
        found = stored.where(F.col("entry").isin(entries) & F.col("bucket").isin(buckets) & between).select("unique_key")
        if uncovered:
            found = found.unionByName(self.table.read_segment(*uncovered).select("unique_key").where(between))
        return found

    def refresh_when_due(self) -> None:
        if len(self._split()[1]) > UNCOVERED_SEGMENTS:
            self.refresh()
