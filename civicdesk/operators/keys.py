"""Key checks across the stored table and the incoming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from civicdesk.plans.cleaning import ACCEPTED, API_TYPED_SQL, CSV_TYPED_SQL
from civicdesk.plans.loads import BROADCAST_KEY_LIMIT
from civicdesk.schema import REQUEST_COLUMNS


def _typed(df: DataFrame, source: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), F.struct(*REQUEST_COLUMNS).alias("row"), "unique_key")


def _accepted(csv_records: DataFrame, api_records: DataFrame) -> DataFrame:
    """Accepted incoming records of both sources, with source and record id."""
    ok = F.col("outcome") == ACCEPTED
    return (
        csv_records.where(ok)
        .select(F.lit("csv").alias("source"), F.col("line_id").alias("record_id"), *REQUEST_COLUMNS)
        .unionByName(api_records.where(ok).select(F.lit("api").alias("source"), "record_id", *REQUEST_COLUMNS))
    )


def stored_matching(stored: DataFrame, incoming: DataFrame) -> tuple[DataFrame, bool]:
    """Stored rows whose key occurs in ``incoming``, and whether that set is small.

    Stored keys are unique, so only these rows can collide with incoming
    records. One pass over the incoming records finds their count and key
    range; the range is pushed to the stored table's scan, and when the
    count is under ``BROADCAST_KEY_LIMIT`` the incoming keys are broadcast,
    so the stored table is filtered map-side and never shuffled. The match
    then has at most that many rows (the second value is True).
    """
    b = incoming.agg(F.count(F.lit(1)).alias("n"), F.min("unique_key").alias("lo"), F.max("unique_key").alias("hi")).first()
    if b["lo"] is None:
        return stored.limit(0), True
    k = F.col("unique_key")
    ranged = stored.where(k.between(F.lit(b["lo"]), F.lit(b["hi"])))
    keys = incoming.select("unique_key")
    small = int(b["n"]) <= BROADCAST_KEY_LIMIT
    return ranged.join(F.broadcast(keys) if small else keys, "unique_key", "left_semi"), small


def duplicate_keys(stored: DataFrame, csv_records: DataFrame, api_records: DataFrame) -> DataFrame:
    """Keys seen more than once across the stored rows and accepted records.

    occurrences counts every row (repeats included), sources the number of
    the three inputs holding the key, versions the distinct contents of the
    12 typed columns (NULL equal to NULL). Only stored rows whose key also
    arrives take part (stored keys are unique). One shuffle on the key;
    identical rows collapse map-side before it.
    """
    incoming = _accepted(csv_records, api_records)
    matched, _ = stored_matching(stored, incoming)
    rows = _typed(matched, "stored").unionByName(
        incoming.select("source", F.struct(*REQUEST_COLUMNS).alias("row"), "unique_key")
    )
    per_version = rows.groupBy("unique_key", "row", "source").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_version.groupBy("unique_key").agg(
        F.sum("_n").alias("occurrences"),
        F.count_distinct("source").cast("int").alias("sources"),
        F.count_distinct("row").alias("versions"),
    )
    return per_key.where(F.col("occurrences") > 1).select(
        "unique_key", F.col("occurrences").cast("bigint"), "sources", "versions"
    )


def key_conflicts(stored: DataFrame, csv_records: DataFrame, api_records: DataFrame) -> DataFrame:
    """Incoming accepted records whose key is stored with different values.

    This is what first write wins throws away. ``changed`` lists the differing
    columns in table order (NULL equals NULL, text compared exactly).
    """
    incoming = _accepted(csv_records, api_records)
    matched, small = stored_matching(stored, incoming)
    s = matched.select(*[F.col(c).alias(f"_s_{c}") for c in REQUEST_COLUMNS])
    # The matched stored rows are at most the incoming count: broadcast when that is small.
    joined = incoming.join(F.broadcast(s) if small else s, incoming["unique_key"] == s["_s_unique_key"])
    others = [c for c in REQUEST_COLUMNS if c != "unique_key"]
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_s_{c}")), F.lit(c)) for c in others])
    )
    return (
        joined.select("source", F.col("record_id").cast("bigint"), "unique_key", changed.alias("changed"))
        .where(F.size("changed") > 0)
    )


_ROW = "(" + ", ".join(REQUEST_COLUMNS) + ")"

DUPLICATE_KEYS_SQL = f"""
WITH a AS (
  SELECT 'stored' AS source, unique_key, {_ROW} AS r FROM service_requests
  UNION ALL SELECT 'csv', unique_key, {_ROW} FROM ({{csv}}) WHERE outcome = 'accepted'
  UNION ALL SELECT 'api', unique_key, {_ROW} FROM ({{api}}) WHERE outcome = 'accepted')
SELECT unique_key, count(*) AS occurrences, CAST(count(DISTINCT source) AS INTEGER) AS sources,
       count(DISTINCT r) AS versions
FROM a GROUP BY unique_key HAVING count(*) > 1
"""

_CHANGED = "[" + ", ".join(
    f"CASE WHEN i.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in REQUEST_COLUMNS if c != "unique_key"
) + "]"

KEY_CONFLICTS_SQL = f"""
WITH i AS (
  SELECT 'csv' AS source, line_id AS record_id, * EXCLUDE (line_id) FROM ({{csv}}) WHERE outcome = 'accepted'
  UNION ALL BY NAME
  SELECT 'api' AS source, record_id, * EXCLUDE (record_id) FROM ({{api}}) WHERE outcome = 'accepted'),
c AS (SELECT i.source, i.record_id, i.unique_key, [x FOR x IN {_CHANGED} IF x IS NOT NULL] AS changed
      FROM i JOIN service_requests s ON i.unique_key = s.unique_key)
SELECT source, CAST(record_id AS BIGINT) AS record_id, unique_key, changed FROM c WHERE len(changed) > 0
"""

DUPLICATE_KEYS_SQL = DUPLICATE_KEYS_SQL.replace("{csv}", CSV_TYPED_SQL).replace("{api}", API_TYPED_SQL)
KEY_CONFLICTS_SQL = KEY_CONFLICTS_SQL.replace("{csv}", CSV_TYPED_SQL).replace("{api}", API_TYPED_SQL)
