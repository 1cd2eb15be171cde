"""Recorded responses of the paged request API.

A page row holds one response: the scan that asked, the creation-date
window, the offset and limit, when it arrived, the HTTP status and the body
(a JSON array of flat objects, an error object, or NULL).

Records are the elements of JSON-array bodies of pages with status 200,
unpacked JVM-side with ``from_json``; every field is text, a field the
object lacks is NULL and fields outside the 12 request columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from civicdesk.plans.workspace import checkpoint_root
from civicdesk.schema import RAW_RECORD_SCHEMA, REQUEST_COLUMNS

RECORDS_TYPE = T.ArrayType(RAW_RECORD_SCHEMA)
PAGE_COLUMNS = ("page_id", "scan_id", "slice_start", "slice_end", "page_offset", "page_limit", "fetched_at")
WINDOW = ("slice_start", "slice_end")
OK = 200

JSON_PAGES_SQL = """
WITH p AS (
  SELECT page_id, CAST(body AS JSON) AS j FROM api_pages
  WHERE http_status = 200 AND json_type(CAST(body AS JSON)) = 'ARRAY'),
e AS (SELECT page_id, CAST(g.i AS INTEGER) AS position, j -> CAST(g.i AS INTEGER) AS r
      FROM p, LATERAL (SELECT unnest(range(CAST(json_array_length(j) AS BIGINT))) AS i) g)
SELECT page_id, position,
  r ->> 'unique_key' AS unique_key, r ->> 'created_date' AS created_date, r ->> 'closed_date' AS closed_date,
  r ->> 'agency' AS agency, r ->> 'complaint_type' AS complaint_type, r ->> 'descriptor' AS descriptor,
  r ->> 'location_type' AS location_type, r ->> 'borough' AS borough, r ->> 'incident_zip' AS incident_zip,
  r ->> 'status' AS status, r ->> 'latitude' AS latitude, r ->> 'longitude' AS longitude
FROM e
"""


def is_array_body(body="body") -> Column:
    b = F.col(body) if isinstance(body, str) else body
    return b.isNotNull() & b.rlike(r"^\s*\[")


def _record_pages(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("http_status") == OK) & is_array_body())


def page_records(pages: DataFrame, keep=("page_id",)) -> DataFrame:
    """One all-text row per record: the ``keep`` page columns, position, 12 fields."""
    arr = F.from_json(F.col("body"), RECORDS_TYPE)
    exploded = _record_pages(pages).select(*keep, F.posexplode(arr).alias("position", "r"))
    return exploded.select(
        *keep, F.col("position").cast("int").alias("position"), *[F.col(f"r.{c}").alias(c) for c in REQUEST_COLUMNS]
    )


def json_pages(pages: DataFrame) -> DataFrame:
    """Records with their page id and 0-based position in the array."""
    return page_records(pages, keep=("page_id",))


def conform_records(pages: DataFrame) -> DataFrame:
    """All records of all pages stacked by name as the 12 text columns."""
    return page_records(pages, keep=()).select(*REQUEST_COLUMNS)


def record_id(page_id="page_id", position="position") -> Column:
    """A record's id: page_id * 1,000,000 + position."""
    return F.col(page_id) * F.lit(1_000_000) + F.col(position)


def page_outline(pages: DataFrame) -> DataFrame:
    """Page metadata without the body; n_records for 200 array bodies, else NULL."""
    n = F.when((F.col("http_status") == OK) & is_array_body(), F.json_array_length("body"))
    return pages.select(*PAGE_COLUMNS, "http_status", n.alias("n_records"))


def _chain(outline: DataFrame) -> DataFrame:
    """Mark pages that follow on from the previous page of their scan.

    A scan's first page must be at offset 0; each later page at the previous
    offset plus the previous limit. Windows run over page metadata only.
    """
    by_offset = Window.partitionBy("scan_id").orderBy("page_offset")
    prev_end = F.lag(F.col("page_offset") + F.col("page_limit")).over(by_offset)
    cont = F.when(prev_end.isNull(), F.col("page_offset") == 0).otherwise(F.col("page_offset") == prev_end)
    return outline.withColumn("_prev_end", prev_end).withColumn("_cont", cont)


def _one_per_offset(outline: DataFrame) -> DataFrame:
    first = Window.partitionBy("scan_id", "page_offset").orderBy("fetched_at", "page_id")
    return outline.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1).drop("_r")


def delivered_pages(pages: DataFrame) -> DataFrame:
    """Pages a paging loop would deliver, per scan, with where each one starts.

    The loop takes offsets 0, then previous offset + limit, while the page
    there exists with status 200 and a non-empty array. It ends on an empty
    array (finished) or on an error, a NULL or non-array body, or a missing
    offset (not finished).
    """
    chain = _chain(_one_per_offset(page_outline(pages)))
    good = F.coalesce(F.col("_cont") & (F.col("n_records") > 0), F.lit(False))
    empty_end = F.coalesce(F.col("_cont") & (F.col("n_records") == 0), F.lit(False))
    scan = Window.partitionBy("scan_id")
    before = Window.partitionBy("scan_id").orderBy("page_offset").rowsBetween(Window.unboundedPreceding, -1)
    marked = (
        chain.withColumn("_good", good)
        .withColumn("_empty_end", empty_end)
        .withColumn("_first_break", F.min(F.when(~F.col("_good"), F.col("page_offset"))).over(scan))
        .withColumn("_before", F.coalesce(F.sum("n_records").over(before), F.lit(0)))
    )
    finished = F.coalesce(
        F.max(F.col("_empty_end") & (F.col("page_offset") == F.col("_first_break"))).over(scan), F.lit(False)
    )
    marked = marked.withColumn("finished", finished)
    delivered = F.col("_good") & (F.col("_first_break").isNull() | (F.col("page_offset") < F.col("_first_break")))
    return marked.where(delivered).select(
        "page_id", "scan_id", "page_offset", F.col("_before").alias("records_before"), "finished"
    )


def paged_scan(pages: DataFrame) -> DataFrame:
    """Records in the order a paging loop delivers them, per scan.

    seq is 1-based within the scan; finished is the same for all of a scan's
    rows. Scans that deliver nothing give no rows.
    """
    recs = page_records(pages, keep=("page_id",)).select("page_id", "position", "unique_key")
    d = delivered_pages(pages)
    return recs.join(d, "page_id").select(
        "scan_id",
        (F.col("records_before") + F.col("position") + 1).cast("bigint").alias("seq"),
        "page_offset",
        "position",
        "unique_key",
        "finished",
    )


def scan_progress(pages: DataFrame) -> DataFrame:
    """Per requested window: scans, page counts, records, completion, resume offset.

    A scan is complete when its status-200 pages run from offset 0, each at
    the previous offset plus limit, up to an empty array. When no scan of a
    window is complete, resume_offset is the first offset from 0 that the
    latest scan (greatest last arrival) holds no status-200 page for.
    Runs one job at once to checkpoint the page outline.
    """
    # The outline (one small row per page, no body) feeds three aggregations;
    # checkpointing it reads and measures the bodies once.
    checkpoint_root(pages.sparkSession)
    outline = page_outline(pages).checkpoint(eager=True)
    per_window = outline.groupBy(*WINDOW).agg(
        F.count_distinct("scan_id").alias("scans"),
        F.count_if(F.col("http_status") == OK).alias("ok_pages"),
        F.count_if(F.col("http_status") != OK).alias("failed_pages"),
        F.coalesce(F.sum("n_records"), F.lit(0)).cast("bigint").alias("records"),
    )
    ok = _chain(_one_per_offset(outline.where(F.col("http_status") == OK)))
    by_offset = Window.partitionBy("scan_id").orderBy("page_offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ok = ok.withColumn("_gaps", F.sum(F.when(F.col("_cont"), 0).otherwise(1)).over(by_offset))
    per_scan_ok = ok.groupBy("scan_id").agg(
        F.coalesce(F.max((F.col("_gaps") == 0) & (F.col("n_records") == 0)), F.lit(False)).alias("_complete"),
        F.min(F.when(~F.col("_cont"), F.coalesce(F.col("_prev_end"), F.lit(0)))).alias("_gap_at"),
        F.max(F.col("page_offset") + F.col("page_limit")).alias("_end"),
    )
    scans = outline.groupBy(*WINDOW, "scan_id").agg(F.max("fetched_at").alias("_last"))
    scans = scans.join(per_scan_ok, "scan_id", "left").select(
        *WINDOW,
        "scan_id",
        "_last",
        F.coalesce(F.col("_complete"), F.lit(False)).alias("_complete"),
        F.coalesce(F.col("_gap_at"), F.col("_end"), F.lit(0)).cast("bigint").alias("_resume"),
    )
    per_window_scans = scans.groupBy(*WINDOW).agg(
        F.bool_or("_complete").alias("completed"),
        F.max_by("_resume", F.struct("_last", "scan_id")).alias("_latest_resume"),
    )
    return per_window.join(per_window_scans, list(WINDOW)).select(
        *WINDOW,
        "scans",
        "ok_pages",
        "failed_pages",
        "records",
        "completed",
        F.when(~F.col("completed"), F.col("_latest_resume")).alias("resume_offset"),
    )


def late_arrivals(pages: DataFrame) -> DataFrame:
    """Keys a window's first scan missed that a later scan of it delivered.

    The first scan is the one whose earliest page arrived first; finding it
    reads page metadata only. The records are then unpacked once and grouped
    by (window, key): whether the first scan delivered the key, and the
    earliest arrival of another scan's page delivering it. Keys are compared
    as exact text.
    """
    scan_start = pages.groupBy(*WINDOW, "scan_id").agg(F.min("fetched_at").alias("_first"))
    first_scan = scan_start.groupBy(*WINDOW).agg(
        F.min_by("scan_id", F.struct("_first", "scan_id")).alias("_first_scan")
    )
    recs = page_records(pages, keep=("scan_id", *WINDOW, "fetched_at")).where(F.col("unique_key").isNotNull())
    in_first = F.col("scan_id") == F.col("_first_scan")
    per_key = recs.join(first_scan, list(WINDOW)).groupBy(*WINDOW, "unique_key").agg(
        F.bool_or(in_first).alias("_in_first"),
        F.min(F.when(~in_first, F.col("fetched_at"))).alias("first_seen_at"),
    )
    return per_key.where(~F.col("_in_first")).select(*WINDOW, "unique_key", "first_seen_at")


CONFORM_SCHEMA_SQL = f"SELECT {', '.join(REQUEST_COLUMNS)} FROM ({JSON_PAGES_SQL})"

EXTRACT_API_TO_CSV_SQL = (
    "SELECT " + ", ".join(f"nullif({c}, '') AS {c}" for c in REQUEST_COLUMNS) + f" FROM ({JSON_PAGES_SQL})"
)

# The paging loop written as a recursive walk from offset 0.
PAGED_SCAN_SQL = """
WITH RECURSIVE p AS (
  SELECT page_id, scan_id, page_offset, page_limit, http_status,
         CASE WHEN http_status = 200 AND json_type(CAST(body AS JSON)) = 'ARRAY'
              THEN json_array_length(CAST(body AS JSON)) END AS n,
         row_number() OVER (PARTITION BY scan_id, page_offset ORDER BY fetched_at, page_id) AS rk
  FROM api_pages),
q AS (SELECT * FROM p WHERE rk = 1),
walk AS (
  SELECT scan_id, page_id, page_offset, page_limit, n, CAST(0 AS BIGINT) AS before
  FROM q WHERE page_offset = 0
  UNION ALL
  SELECT q.scan_id, q.page_id, q.page_offset, q.page_limit, q.n, w.before + w.n
  FROM walk w JOIN q ON q.scan_id = w.scan_id AND q.page_offset = w.page_offset + w.page_limit
  WHERE w.n > 0),
fin AS (SELECT scan_id, bool_or(n = 0) AS finished FROM walk GROUP BY scan_id),
rec AS (
  SELECT w.scan_id, w.page_id, w.page_offset, w.before, CAST(g.i AS INTEGER) AS position,
         CAST(q2.body AS JSON) -> CAST(g.i AS INTEGER) ->> 'unique_key' AS unique_key
  FROM walk w JOIN api_pages q2 ON q2.page_id = w.page_id,
       LATERAL (SELECT unnest(range(CAST(w.n AS BIGINT))) AS i) g
  WHERE w.n > 0)
SELECT r.scan_id, r.before + r.position + 1 AS seq, r.page_offset, r.position, r.unique_key,
       coalesce(f.finished, false) AS finished
FROM rec r JOIN fin f USING (scan_id)
"""

API_SCAN_PROGRESS_SQL = """
WITH RECURSIVE p AS (
  SELECT *, CASE WHEN http_status = 200 AND json_type(CAST(body AS JSON)) = 'ARRAY'
                 THEN json_array_length(CAST(body AS JSON)) END AS n FROM api_pages),
w AS (SELECT slice_start, slice_end, count(DISTINCT scan_id) AS scans,
             count(*) FILTER (WHERE http_status = 200) AS ok_pages,
             count(*) FILTER (WHERE http_status <> 200) AS failed_pages,
             CAST(coalesce(sum(n), 0) AS BIGINT) AS records
      FROM p GROUP BY 1, 2),
ok AS (SELECT scan_id, page_offset, min(page_limit) AS page_limit, min(n) AS n
       FROM p WHERE http_status = 200 GROUP BY 1, 2),
walk AS (
  SELECT scan_id, page_offset, page_limit, n FROM ok WHERE page_offset = 0
  UNION ALL
  SELECT ok.scan_id, ok.page_offset, ok.page_limit, ok.n
  FROM walk JOIN ok ON ok.scan_id = walk.scan_id AND ok.page_offset = walk.page_offset + walk.page_limit
  WHERE coalesce(walk.n, 1) <> 0),
per_scan AS (
  SELECT s.slice_start, s.slice_end, s.scan_id, s.last_fetch,
         coalesce(bool_or(walk.n = 0), false) AS complete,
         coalesce(max(walk.page_offset + walk.page_limit), 0) AS resume
  FROM (SELECT slice_start, slice_end, scan_id, max(fetched_at) AS last_fetch FROM p GROUP BY 1, 2, 3) s
  LEFT JOIN walk ON walk.scan_id = s.scan_id
  GROUP BY 1, 2, 3, 4),
latest AS (SELECT slice_start, slice_end, bool_or(complete) AS completed,
                  arg_max(resume, (last_fetch, scan_id)) AS resume
           FROM per_scan GROUP BY 1, 2)
SELECT w.slice_start, w.slice_end, w.scans, w.ok_pages, w.failed_pages, w.records, l.completed,
       CASE WHEN NOT l.completed THEN CAST(l.resume AS BIGINT) END AS resume_offset
FROM w JOIN latest l ON w.slice_start = l.slice_start AND w.slice_end = l.slice_end
"""

API_RECORDS_SQL = (
    "SELECT page_id, scan_id, slice_start, slice_end, fetched_at, position, "
    + ", ".join(f"r ->> '{c}' AS r_{c}" for c in REQUEST_COLUMNS)
    + " FROM (SELECT p.*, CAST(g.i AS INTEGER) AS position, p.j -> CAST(g.i AS INTEGER) AS r FROM "
    "(SELECT *, CAST(body AS JSON) AS j FROM api_pages WHERE http_status = 200 "
    "AND json_type(CAST(body AS JSON)) = 'ARRAY') p, "
    "LATERAL (SELECT unnest(range(CAST(json_array_length(p.j) AS BIGINT))) AS i) g)"
)

LATE_ARRIVALS_SQL = f"""
WITH first_scan AS (
  SELECT slice_start, slice_end, arg_min(scan_id, (first_fetch, scan_id)) AS scan_id
  FROM (SELECT slice_start, slice_end, scan_id, min(fetched_at) AS first_fetch FROM api_pages GROUP BY 1, 2, 3)
  GROUP BY 1, 2),
r AS (SELECT slice_start, slice_end, scan_id, fetched_at, r_unique_key AS unique_key
      FROM ({{records}}) WHERE r_unique_key IS NOT NULL),
seen_first AS (SELECT DISTINCT r.slice_start, r.slice_end, r.unique_key FROM r
               JOIN first_scan f USING (slice_start, slice_end) WHERE r.scan_id = f.scan_id)
SELECT r.slice_start, r.slice_end, r.unique_key, min(r.fetched_at) AS first_seen_at
FROM r JOIN first_scan f USING (slice_start, slice_end)
WHERE r.scan_id <> f.scan_id
  AND NOT EXISTS (SELECT 1 FROM seen_first s WHERE s.slice_start = r.slice_start
                  AND s.slice_end = r.slice_end AND s.unique_key = r.unique_key)
GROUP BY 1, 2, 3
"""

LATE_ARRIVALS_SQL = LATE_ARRIVALS_SQL.replace("{records}", API_RECORDS_SQL)
