"""Exact copies: a lasting index of text digests that every new batch of documents is held against.

Two texts are equal when they are identical after lower-casing A-Z only. A
:class:`DigestIndex` is a Parquet table of SHA-256 digests, bucketed and sorted
by digest. A new batch is reduced to one row per digest, dealt into the same buckets, and
merge-joined with the index: digests that it lacks are appended, all others are
copies of earlier documents. The index itself is never shuffled, and a text never leaves the task
that reads it. Adding a batch again, for example after a failure, changes nothing.

NULL counts as an empty text, and all empty texts are equal. Rows that share an id are one
document. Rows without an id count as copies, and all stay only where no copy has an id.
"""

from __future__ import annotations

import hashlib
import posixpath
import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from civicdesk.llm.shared import Stage, free_name
from civicdesk.plans.workspace import path_exists

#: The documents of one table are added in this many batches, the largest ids first.
BATCHES = 3
#: Groups with more than one in this many rows are joined by broadcast; there are at most as many.
HOT_SHARE = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text, with A-Z in lower case."""
    text = F.coalesce(text, F.lit(""))
    # Where every character is one byte, lower() changes A-Z only, and faster.
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.unhex(F.sha2(lowered.cast("binary"), 256))


class DigestIndex:
    """The digests seen so far, each with the id of the document that brought it.

    ``path`` is a folder that all executors reach. An existing index keeps its number of buckets.
    Run one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        settings, digests = posixpath.join(path, "settings"), posixpath.join(path, "digests")
        if not path_exists(spark, posixpath.join(settings, "_SUCCESS")):
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.mode("overwrite").parquet(settings)
        self.buckets = spark.read.parquet(settings).first().buckets
        self.table = f"text_digests_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        where = digests.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{where}'")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def missing(self, batch: DataFrame) -> DataFrame:
        """``(digest, keep_id)`` of the texts in ``batch(digest, doc_id)`` that the index lacks."""
        # Written first, so that copies within the batch are merged before the join, however many there are.
        once = Stage(self.spark, "digest-batch").keep(batch.groupBy("digest").agg(F.max("doc_id").cast("bigint").alias("keep_id")), "once")
        return once.repartition(self.buckets, "digest").join(self.read().select("digest").hint("merge"), "digest", "left_anti")

    def add(self, batch: DataFrame) -> None:
        """Append what the index lacks; of equal texts within the batch, the largest id counts."""
        self.missing(batch).select("digest", "keep_id").write.insertInto(self.table)


def drop_known_texts(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` whose text the index lacked, one document per text; the index learns them."""
    stage = Stage(docs.sparkSession, "new-texts")
    digest = free_name(docs, "digest")
    batch = docs.select("doc_id", text_digest(F.col("text")).alias("digest"))
    new = stage.keep(index.missing(batch), "missing")
    kept = docs.withColumn(digest, text_digest(F.col("text"))).join(
        new.toDF("_new_digest", "_new_id"), (F.col(digest) == F.col("_new_digest")) & (
            F.col("_new_id").isNull() | (docs["doc_id"] == F.col("_new_id"))), "left_semi").drop(digest)
    kept = stage.keep(kept, "kept")
    new.write.insertInto(index.table)
    return kept


def find_copies(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` per row of ``docs(doc_id, text)``.

    The documents are added to the index in batches, the largest ids first, so
    the first to bring a text has the largest id; ``keep_id`` names it, or the
    document that had brought the text to the index before.
    """
    stage = Stage(docs.sparkSession, "exact-copies")
    digests = stage.keep(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    shares = [i / BATCHES for i in range(BATCHES - 1, 0, -1)]
    row = digests.agg(F.percentile_approx("doc_id", F.lit(shares)).alias("cuts"), F.count(F.lit(1)).alias("n")).first()
    upper = None
    for cut in [*(row.cuts or []), None]:
        part = digests if upper is None else digests.where(F.col("doc_id").isNull() | (F.col("doc_id") < upper))
        index.add(part if cut is None else part.where(F.col("doc_id") >= cut))
        upper = cut
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = stage.keep(sizes.join(index.read(), "digest"), "groups")

    # A text may have a third of all rows as its copies, so the largest groups are joined without a shuffle.
    is_hot = F.col("group_size") * HOT_SHARE > row.n
    hot = groups.where(is_hot).select("digest", F.struct("keep_id", "group_size").alias("hot"))
    marked = digests.join(F.broadcast(hot), "digest", "left")
    cold = marked.where("hot IS NULL").drop("hot").join(groups.where(~is_hot), "digest")
    found = marked.where("hot IS NOT NULL").select("doc_id", "digest", "hot.*").unionByName(cold)
    stays = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull())
    return found.select("doc_id", "keep_id", "group_size", stays.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def exact_copies(spark, tables: str) -> DataFrame:
    """The exact copies among all documents, found with a new index."""
    index = DigestIndex(spark, posixpath.join(Stage(spark, "digest-index").path, "index"))
    return find_copies(spark.read.parquet(f"{tables}/documents.parquet"), index)
