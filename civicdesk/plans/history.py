"""The states each request went through, as the stored table, the extracts and the API showed them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from civicdesk.functions.parsing import empty_to_null
from civicdesk.plans.cleaning import ACCEPTED

STATE = ("agency", "status", "closed_date")
# Records of one file are compared in blocks of so many lines, so that a key
# that fills a file is spread over several tasks.
BLOCK_LINES = 100_000


def _observed(rows: DataFrame, time: Column, source: int, origin: Column, number: Column, position: Column) -> DataFrame:
    order = F.struct(time.cast("timestamp_ntz").alias("time"), F.lit(source).alias("source"), origin.alias("origin"),
                     number.cast("bigint").alias("number"), position.cast("bigint").alias("position"))
    state = F.struct(empty_to_null("agency").alias("agency"), empty_to_null("status").alias("status"), "closed_date")
    return rows.where("unique_key IS NOT NULL").select("unique_key", order.alias("seen"), state.alias("state"))


def _changes(rows: DataFrame, *group: str) -> DataFrame:
    """Rows whose state differs from the one before in their group, and each group's first."""
    before = F.lag("state").over(Window.partitionBy(*group).orderBy("seen"))
    return rows.withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")


def request_history(stored: DataFrame, csv_records: DataFrame, api_records: DataFrame) -> DataFrame:
    """One row per request and version: its state, and from when to when it was seen.

    The stored row comes first and has no time; then accepted records by the
    time of their file or page. Repeated states collapse within a file or
    page first, so a request repeated very often reaches the comparison
    across files with its changes only.
    """
    ok = F.col("outcome") == ACCEPTED
    none, zero = F.lit(""), F.lit(0)
    a = F.col("arrival")
    csv = _observed(csv_records.where(ok), a["downloaded_at"], 1, a["file_name"], a["line_no"], zero)
    api = _observed(api_records.where(ok), a["fetched_at"], 2, none, a["page_id"], a["position"])
    s = F.col("seen")
    block = F.when(s["source"] == 1, F.floor(s["number"] / BLOCK_LINES)).otherwise(s["number"])
    incoming = csv.unionByName(api).select("*", s["time"].alias("time"), s["source"].alias("source"),
                                           s["origin"].alias("origin"), block.alias("block"))
    incoming = _changes(incoming, "unique_key", "time", "source", "origin", "block").select("unique_key", "seen", "state")
    known = _observed(stored, F.lit(None), 0, none, zero, zero)
    versions = _changes(known.unionByName(incoming), "unique_key")
    by_time = Window.partitionBy("unique_key").orderBy("seen")
    return versions.select("unique_key", F.row_number().over(by_time).alias("version"), s["time"].alias("seen_from"),
                           F.lead(s["time"]).over(by_time).alias("seen_to"), *[F.col("state")[c].alias(c) for c in STATE])
