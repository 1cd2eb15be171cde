"""Typing raw text records and sorting out the bad ones.

Both load routes type records the same way (exact keys, wall-clock times,
doubles for coordinates). They differ in missing values: the CSV route turns
'' into NULL in text columns, the API route keeps ''. A bad time or
coordinate becomes NULL and never rejects a record; rejection reasons are,
first that applies: malformed_row (more fields than the header),
missing_key, invalid_key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from civicdesk.functions.parsing import KEY_OK, empty_to_null, key_status, parse_coordinate, parse_key, parse_timestamp
from civicdesk.schema import COORDINATE_COLUMNS, REQUEST_COLUMNS, TEXT_COLUMNS, TIME_COLUMNS
from civicdesk.sources.api_pages import API_RECORDS_SQL, PAGE_COLUMNS, page_records, record_id
from civicdesk.sources.extracts import bind_fields

ACCEPTED = "accepted"
MALFORMED_ROW = "malformed_row"
REJECT_REASONS = (MALFORMED_ROW, "missing_key", "invalid_key")


def typed_record_columns(empty_as_null: bool) -> list[Column]:
    """The 12 typed request columns from the 12 text columns of a record."""
    text = empty_to_null if empty_as_null else F.col
    cols = [parse_key("unique_key").alias("unique_key")]
    cols += [parse_timestamp(c).alias(c) for c in TIME_COLUMNS]
    cols += [text(c).alias(c) for c in TEXT_COLUMNS]
    cols += [parse_coordinate(c).alias(c) for c in COORDINATE_COLUMNS]
    return _ordered(cols)


def _ordered(cols: list[Column]) -> list[Column]:
    order = ["unique_key", *TIME_COLUMNS, *TEXT_COLUMNS, *COORDINATE_COLUMNS]
    return [cols[order.index(name)] for name in REQUEST_COLUMNS]


def outcome(malformed: Column | None = None) -> Column:
    status = key_status("unique_key")
    o = F.when(status == KEY_OK, F.lit(ACCEPTED)).otherwise(status)
    if malformed is not None:
        o = F.when(malformed, F.lit(MALFORMED_ROW)).otherwise(o)
    return o


def classify_csv(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Records of fully-headed extract files, typed, with outcome and arrival order.

    Arrival order: files by downloaded_at then file_name, records by line_no.
    """
    bound = bind_fields(files, lines)
    malformed = F.col("n_fields") > F.col("header_fields")
    return bound.select(
        "line_id",
        "file_name",
        "line_no",
        outcome(malformed).alias("outcome"),
        F.struct("downloaded_at", "file_name", "line_no").alias("arrival"),
        *typed_record_columns(empty_as_null=True),
    )


def classify_api(pages: DataFrame) -> DataFrame:
    """Records of status-200 array pages, typed ('' kept), with outcome and arrival.

    Arrival order: fetched_at, then page_id, then position in the array.
    """
    recs = page_records(pages, keep=PAGE_COLUMNS)
    return recs.select(
        "page_id",
        "position",
        record_id().alias("record_id"),
        outcome().alias("outcome"),
        F.struct("fetched_at", "page_id", "position").alias("arrival"),
        *typed_record_columns(empty_as_null=False),
    )


def classify_source(records: DataFrame) -> DataFrame:
    """Rows of the paged request source, typed as API records, with outcome and arrival.

    Arrival order: window, then offset, then position in the page.
    """
    return records.select(
        "slice_start", "page_offset", "position", outcome().alias("outcome"),
        F.struct("slice_start", "page_offset", "position").alias("arrival"),
        *typed_record_columns(empty_as_null=False),
    )


# DuckDB references for typing, written independently of the Spark code.
_NUM = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"
_INF = r"(?i)\s*[+-]?inf(inity)?\s*"
_TS = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?"


def _sql_key(x: str) -> str:
    d = f"TRY_CAST(trim({x}) AS DECIMAL(38,18))"
    return (f"(CASE WHEN regexp_full_match({x}, '{_NUM}') AND {d} = floor({d}) "
            f"THEN TRY_CAST({d} AS BIGINT) END)")


def _sql_time(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_TS}') THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END)"


def _sql_coord(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '{_NUM}') OR regexp_full_match({x}, '{_INF}') "
            f"THEN TRY_CAST(trim({x}) AS DOUBLE) END)")


def _sql_typed(text) -> str:
    parts = [f"{_sql_key('r_unique_key')} AS unique_key"]
    parts += [f"{_sql_time('r_' + c)} AS {c}" for c in TIME_COLUMNS]
    parts += [f"{text('r_' + c)} AS {c}" for c in TEXT_COLUMNS]
    parts += [f"{_sql_coord('r_' + c)} AS {c}" for c in COORDINATE_COLUMNS]
    order = ["unique_key", *TIME_COLUMNS, *TEXT_COLUMNS, *COORDINATE_COLUMNS]
    return ", ".join(parts[order.index(c)] for c in REQUEST_COLUMNS)


def _sql_outcome(malformed: str | None) -> str:
    m = f"WHEN {malformed} THEN 'malformed_row' " if malformed else ""
    return (f"CASE {m}WHEN r_unique_key IS NULL OR r_unique_key = '' THEN 'missing_key' "
            f"WHEN {_sql_key('r_unique_key')} IS NULL THEN 'invalid_key' ELSE 'accepted' END")


_ALL_NAMES_SQL = "[" + ", ".join(f"'{c}'" for c in REQUEST_COLUMNS) + "]"

CSV_BOUND_SQL = (
    "SELECT l.line_id, l.file_name, l.line_no, f.downloaded_at, len(l.fields) AS n_fields, "
    "len(f.header) AS header_fields, "
    + ", ".join(f"l.fields[list_position(f.header, '{c}')] AS r_{c}" for c in REQUEST_COLUMNS)
    + f" FROM extract_lines l JOIN extract_files f USING (file_name) WHERE list_has_all(f.header, {_ALL_NAMES_SQL})"
)

CSV_TYPED_SQL = (
    f"SELECT line_id, file_name, line_no, downloaded_at, {_sql_outcome('n_fields > header_fields')} AS outcome, "
    f"{_sql_typed(lambda c: f'nullif({c}, {chr(39)}{chr(39)})')} FROM ({CSV_BOUND_SQL})"
)

API_TYPED_SQL = (
    f"SELECT page_id, position, page_id * 1000000 + position AS record_id, fetched_at, "
    f"{_sql_outcome(None)} AS outcome, {_sql_typed(lambda c: c)} FROM ({API_RECORDS_SQL})"
)

QUARANTINE_SQL = f"""
SELECT line_id, file_name, line_no, outcome, CASE WHEN outcome = 'accepted' THEN unique_key END AS parsed_key
FROM ({CSV_TYPED_SQL})
"""


def reject_report(files: DataFrame, lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Rejected records per source, origin and reason, so an extract can be fixed before a reload.

    origin is the extract's file name for CSV records, and the requested
    window ``slice_start/slice_end`` for API records. records counts the
    rejects; first_record_id is the smallest record id (line_id, or
    page_id * 1,000,000 + position) among them, a place to start looking.
    Counts combine map-side, so a file holding most rejects costs one row
    per task in the shuffle.
    """
    csv = classify_csv(files, lines).select(
        F.lit("csv").alias("source"), F.col("file_name").alias("origin"), "outcome", F.col("line_id").alias("record_id")
    )
    recs = page_records(pages, keep=("page_id", "slice_start", "slice_end"))
    api = recs.select(
        F.lit("api").alias("source"),
        F.concat_ws("/", F.col("slice_start").cast("string"), F.col("slice_end").cast("string")).alias("origin"),
        outcome().alias("outcome"),
        record_id().alias("record_id"),
    )
    rejected = csv.unionByName(api).where(F.col("outcome") != ACCEPTED)
    return rejected.groupBy("source", "origin", F.col("outcome").alias("reason")).agg(
        F.count(F.lit(1)).alias("records"), F.min("record_id").alias("first_record_id")
    )


REJECT_REPORT_SQL = f"""
WITH c AS (SELECT 'csv' AS source, file_name AS origin, outcome, line_id AS record_id FROM ({CSV_TYPED_SQL})),
a AS (SELECT 'api' AS source, CAST(slice_start AS VARCHAR) || '/' || CAST(slice_end AS VARCHAR) AS origin,
             {_sql_outcome(None)} AS outcome, page_id * 1000000 + position AS record_id FROM ({API_RECORDS_SQL}))
SELECT source, origin, outcome AS reason, count(*) AS records, min(record_id) AS first_record_id
FROM (SELECT * FROM c UNION ALL SELECT * FROM a) WHERE outcome <> 'accepted'
GROUP BY 1, 2, 3
"""
