"""Runnable jobs: each takes a SparkSession and a folder of tables.

The folder holds ``service_requests.parquet`` (the stored table),
``extract_files.parquet`` and ``extract_lines.parquet`` (CSV extracts), and
``api_pages.parquet`` (recorded API responses). Jobs that write put their
files in a new folder under the session's checkpoint folder and return what
they wrote, read back. Parameters default to the dashboard's values.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from civicdesk.functions.expressions import created_window, month_of
from civicdesk.functions.parsing import empty_to_null, key_status, parse_coordinate, parse_key, parse_timestamp
from civicdesk.operators import activity, approx, durations, keys, ordering, profiling, reports
from civicdesk.plans import extract, loads, report_set as report_set_plan
from civicdesk.plans.cleaning import ACCEPTED, classify_api, classify_csv
from civicdesk.plans.cleaning import reject_report as reject_report_plan
from civicdesk.plans.history import request_history as request_history_plan
from civicdesk.plans.layout import LOOKUP_COLUMNS, look_up, store_for_lookups
from civicdesk.plans.month_table import MonthTable, upsert_by_month as upsert_months
from civicdesk.plans.refresh import daily_refresh as daily_refresh_plan
from civicdesk.plans.table import RequestTable, bulk_append as bulk_append_table, read_window_by_month, write_by_month
from civicdesk.plans.workspace import new_work_dir, written_once
from civicdesk.schema import DEFAULT_CATEGORY, REQUEST_COLUMNS, TEXT_COLUMNS
from civicdesk.sources import api_pages as pages_src
from civicdesk.sources import extracts
from civicdesk.sources.csv_files import read_requests_csv, write_csv
from civicdesk.sources.tables import read_requests, read_table, table_path

REQUEST_TABLE = "service_requests"


def _requests(spark, d):
    return read_requests(spark, d)


def _pages(spark, d):
    return read_table(spark, d, "api_pages")


def _files(spark, d):
    return read_table(spark, d, "extract_files")


def _lines(spark, d):
    return read_table(spark, d, "extract_lines")


def _stored_table(spark, d, work_dir) -> RequestTable:
    """A table whose stored rows are the folder's request table, left untouched;
    loads append their own segments in the work folder."""
    return RequestTable.create(spark, posixpath.join(work_dir, "table"), seeds=[table_path(d, REQUEST_TABLE)])


# --- reports -------------------------------------------------------------

def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.summary(_requests(spark, tables_dir))


def monthly_volume(spark, tables_dir):
    return reports.monthly_volume(_requests(spark, tables_dir))


def top_categories(spark, tables_dir, k: int = 10):
    return reports.top_categories(_requests(spark, tables_dir), k=k)


def category_share(spark, tables_dir, value: str = DEFAULT_CATEGORY):
    return reports.category_share(_requests(spark, tables_dir), value=value)


def median_response_days(spark, tables_dir):
    return durations.median_response_days(_requests(spark, tables_dir))


def median_response_hours(spark, tables_dir):
    return durations.median_response_hours(_requests(spark, tables_dir))


def overrepresentation(spark, tables_dir, min_count: int = 500, limit: int | None = 25):
    return reports.overrepresentation(_requests(spark, tables_dir), min_count=min_count, limit=limit)


def volume_selected(spark, tables_dir, groups=None):
    """Monthly volume of the chosen boroughs; by default all but 'Unspecified'."""
    return reports.volume_selected(reports.monthly_volume(_requests(spark, tables_dir)), groups)


def top_categories_drilldown(spark, tables_dir, value: str = "BRONX"):
    return reports.top_categories_drilldown(_requests(spark, tables_dir), value)


def group_options(spark, tables_dir):
    return reports.group_options(_requests(spark, tables_dir))


def headline(spark, tables_dir):
    return reports.headline(reports.summary(_requests(spark, tables_dir)))


def dashboard_report_set(spark, tables_dir):
    work = new_work_dir(spark, "report-set")
    return report_set_plan.report_set_long(spark, _requests(spark, tables_dir), work)


def monthly_type_counts(spark, tables_dir):
    return reports.monthly_type_counts(_requests(spark, tables_dir))


def overrepresentation_by_month(spark, tables_dir, min_count: int = 500):
    return reports.overrepresentation_by_month(_requests(spark, tables_dir), min_count=min_count)


def category_share_by_month(spark, tables_dir, value: str = DEFAULT_CATEGORY):
    return reports.category_share_by_month(_requests(spark, tables_dir), value=value)


def median_response_by_borough(spark, tables_dir):
    return durations.median_response_by_borough(_requests(spark, tables_dir))


def monthly_median_response(spark, tables_dir):
    return durations.monthly_median_response(_requests(spark, tables_dir))


def top_categories_by_month(spark, tables_dir, k: int = 10):
    return reports.top_categories_by_month(_requests(spark, tables_dir), k=k)


def duration_exclusions(spark, tables_dir):
    return durations.duration_exclusions(_requests(spark, tables_dir))


def valid_durations(spark, tables_dir):
    return durations.valid_durations(_requests(spark, tables_dir))


def stored_suspicious_rows(spark, tables_dir):
    return reports.stored_suspicious_rows(_requests(spark, tables_dir))


def daily_backlog(spark, tables_dir):
    """Requests opened, closed and still open per agency and day."""
    return activity.daily_backlog(written_once(activity.daily_moves(_requests(spark, tables_dir)), "daily-moves"))


def volume_trend(spark, tables_dir):
    """Each borough's daily volume as trend, weekly pattern and remainder."""
    return activity.volume_trend(written_once(activity.daily_requests(_requests(spark, tables_dir)), "daily-requests"))


def hot_spots(spark, tables_dir):
    """Where each complaint type clusters, per grid cell."""
    return activity.hot_spots(written_once(activity.cell_counts(_requests(spark, tables_dir)), "cell-counts"))


def approx_median_response(spark, tables_dir):
    return durations.approx_median_response(_requests(spark, tables_dir))


def approx_top_categories(spark, tables_dir):
    return approx.approx_top_categories(_requests(spark, tables_dir))


def approx_distinct_keys(spark, tables_dir):
    stored = _requests(spark, tables_dir).select(month_of("created_date").alias("month"), "unique_key")
    csv = classify_csv(_files(spark, tables_dir), _lines(spark, tables_dir))
    api = classify_api(_pages(spark, tables_dir))
    keyed = stored
    for recs in (csv, api):
        keyed = keyed.unionByName(
            recs.where(F.col("outcome") == ACCEPTED).select(month_of("created_date").alias("month"), "unique_key")
        )
    return approx.approx_distinct_keys(keyed)


# --- table access ----------------------------------------------------------

def date_window(spark, tables_dir, start="2024-01-01", end="2024-03-31"):
    return _requests(spark, tables_dir).where(created_window(start, end))


def table_page(spark, tables_dir, offset: int = 0, limit: int = 50_000):
    return ordering.table_page(_requests(spark, tables_dir), offset, limit)


def run_sql(spark: SparkSession, table: DataFrame, query: str, name: str = REQUEST_TABLE) -> DataFrame:
    """Run ad-hoc Spark SQL against the table registered as a temporary view."""
    table.createOrReplaceTempView(name)
    return spark.sql(query)


# Ad-hoc example: requests and open requests per borough and agency.
EXAMPLE_SQL = """
SELECT borough, agency, count(*) AS requests, count_if(closed_date IS NULL) AS still_open
FROM service_requests GROUP BY borough, agency
"""


def sql_view(spark, tables_dir, query: str = EXAMPLE_SQL):
    return run_sql(spark, _requests(spark, tables_dir), query)


def pruned_scan(spark, tables_dir, start="2024-02-01", end="2024-02-29"):
    path = posixpath.join(new_work_dir(spark, "by-month"), "requests")
    write_by_month(_requests(spark, tables_dir), path)
    return read_window_by_month(spark, path, start, end)


def indexed_lookup(spark, tables_dir, day="2024-02-14", borough="STATEN ISLAND", complaint_type="HEAT/HOT WATER", agency="EDCX"):
    """Requests of one day, one borough, one complaint type and one agency, each looked up in one stored copy of the table."""
    path = posixpath.join(new_work_dir(spark, "by-lookup"), "requests")
    store_for_lookups(_requests(spark, tables_dir), path)
    lookups = zip(LOOKUP_COLUMNS, (day, borough, complaint_type, agency))
    found = [look_up(spark, path, column, value).select(F.lit(column).alias("lookup"), "*") for column, value in lookups]
    return reduce(DataFrame.unionByName, found)


INDEXED_LOOKUP_SQL = """
SELECT 'created_date' AS lookup, * FROM service_requests WHERE created_date >= '2024-02-14' AND created_date < '2024-02-15'
UNION ALL SELECT 'borough', * FROM service_requests WHERE borough = 'STATEN ISLAND'
UNION ALL SELECT 'complaint_type', * FROM service_requests WHERE complaint_type = 'HEAT/HOT WATER'
UNION ALL SELECT 'agency', * FROM service_requests WHERE agency = 'EDCX'
"""


def bulk_append(spark, tables_dir):
    path = posixpath.join(new_work_dir(spark, "bulk-append"), "requests")
    return bulk_append_table(spark, path, _requests(spark, tables_dir)).read()


def csv_roundtrip(spark, tables_dir):
    path = posixpath.join(new_work_dir(spark, "csv-roundtrip"), "requests_csv")
    write_csv(_requests(spark, tables_dir), path)
    return read_requests_csv(spark, path)


# --- API pages ---------------------------------------------------------------

def json_pages(spark, tables_dir):
    return pages_src.json_pages(_pages(spark, tables_dir))


def conform_schema(spark, tables_dir):
    return pages_src.conform_records(_pages(spark, tables_dir))


def paged_scan(spark, tables_dir):
    return pages_src.paged_scan(_pages(spark, tables_dir))


def api_scan_progress(spark, tables_dir):
    return pages_src.scan_progress(_pages(spark, tables_dir))


def late_arrivals(spark, tables_dir):
    return pages_src.late_arrivals(_pages(spark, tables_dir))


def extract_api_to_csv(spark, tables_dir, path: str | None = None, mode: str = "errorifexists"):
    """``path`` is the folder to write, by default a new one; ``mode="overwrite"`` replaces it on each run."""
    path = path or posixpath.join(new_work_dir(spark, "api-extract"), "extract_csv")
    return extract.extract_api_to_csv(spark, _pages(spark, tables_dir), path, mode=mode)


# --- CSV extracts --------------------------------------------------------------

def bind_extract_fields(spark, tables_dir, report_path: str | None = None):
    """Also writes the files whose header lacks a name, with the names, to ``report_path`` (default: a new folder)."""
    files = _files(spark, tables_dir)
    report_path = report_path or posixpath.join(new_work_dir(spark, "bind-extract"), "missing_headers")
    extracts.missing_header_columns(files).write.parquet(report_path)
    return extracts.bind_extract_fields(files, _lines(spark, tables_dir))


def coerce_timestamps(spark, tables_dir):
    bound = extracts.bind_fields(_files(spark, tables_dir), _lines(spark, tables_dir))
    return bound.select(
        "line_id", parse_timestamp("created_date").alias("created_date"), parse_timestamp("closed_date").alias("closed_date")
    )


def coerce_numbers(spark, tables_dir):
    bound = extracts.bind_fields(_files(spark, tables_dir), _lines(spark, tables_dir))
    return bound.select(
        "line_id",
        parse_key("unique_key").alias("unique_key"),
        key_status("unique_key").alias("key_status"),
        parse_coordinate("latitude").alias("latitude"),
        parse_coordinate("longitude").alias("longitude"),
    )


def normalize_nulls(spark, tables_dir):
    bound = extracts.bind_fields(_files(spark, tables_dir), _lines(spark, tables_dir))
    csv = bound.select(
        F.lit("csv").alias("source"), F.col("line_id").alias("record_id"), *[empty_to_null(c).alias(c) for c in TEXT_COLUMNS]
    )
    recs = pages_src.page_records(_pages(spark, tables_dir), keep=("page_id",))
    api = recs.select(F.lit("api").alias("source"), pages_src.record_id().alias("record_id"), *TEXT_COLUMNS)
    return csv.unionByName(api)


def schema_check(spark, tables_dir):
    return extracts.schema_check(_files(spark, tables_dir))


def suspicious_rows(spark, tables_dir):
    return profiling.suspicious_records(_files(spark, tables_dir), _lines(spark, tables_dir))


def row_slice(spark, tables_dir, start_row: int = 5, nrows: int = 10, file_name: str | None = None):
    """A range of raw records of one extract file (by default the earliest downloaded one)."""
    lines = _lines(spark, tables_dir)
    if file_name is not None:
        return extracts.row_slice(lines, file_name, start_row, nrows)
    first = _files(spark, tables_dir).orderBy("downloaded_at", "file_name").limit(1).select("file_name")
    # One row: a bounded broadcast side.
    picked = lines.join(F.broadcast(first), "file_name", "left_semi")
    start = max(int(start_row), 1)
    return picked.where(F.col("line_no").between(start, start + int(nrows) - 1)).select("line_id", "line_no", "fields")


def profile_columns(spark, tables_dir):
    return profiling.profile_columns(_files(spark, tables_dir), _lines(spark, tables_dir))


def profile_extract(spark, tables_dir, first_rows: int | None = None):
    """Column profile per file; the missing header names per file and the first
    suspicious records of each fully-headed file are written beside it."""
    files, lines = _files(spark, tables_dir), _lines(spark, tables_dir)
    report = profiling.write_profile_report(spark, files, lines, new_work_dir(spark, "profile"), first_rows)
    return report["columns"]


def profile_first_rows(spark, tables_dir, n: int = 200_000):
    return profile_extract(spark, tables_dir, first_rows=n).drop("header_ok")


def quarantine(spark, tables_dir):
    """Split extract records into accepted typed rows and rejects with a reason.

    One write folders the typed records by outcome: ``outcome=accepted`` holds
    the accepted rows, one folder per reason the rejects. The result is the
    folder read back, one row per record.
    """
    path = posixpath.join(new_work_dir(spark, "quarantine"), "records")
    classified = classify_csv(_files(spark, tables_dir), _lines(spark, tables_dir)).select(
        "line_id", "file_name", "line_no", "outcome", *REQUEST_COLUMNS
    )
    classified.write.partitionBy("outcome").parquet(path)
    staged = spark.read.schema(classified.schema).parquet(path)
    parsed = F.when(F.col("outcome") == ACCEPTED, F.col("unique_key"))
    return staged.select("line_id", "file_name", "line_no", "outcome", parsed.alias("parsed_key"))


def reject_report(spark, tables_dir):
    """Rejected extract and API records per source, origin and reason."""
    return reject_report_plan(_files(spark, tables_dir), _lines(spark, tables_dir), _pages(spark, tables_dir))


# --- loads -------------------------------------------------------------------

def load_csv_extract(spark, tables_dir):
    work = new_work_dir(spark, "load-csv")
    table = _stored_table(spark, tables_dir, work)
    loads.load_csv_extract(spark, table, _files(spark, tables_dir), _lines(spark, tables_dir), posixpath.join(work, "load"))
    return table.read()


def load_api_pages(spark, tables_dir):
    work = new_work_dir(spark, "load-api")
    table = _stored_table(spark, tables_dir, work)
    loads.load_api_pages(spark, table, _pages(spark, tables_dir), posixpath.join(work, "load"))
    return table.read()


def _load_all(spark, tables_dir):
    work = new_work_dir(spark, "load-all")
    table = _stored_table(spark, tables_dir, work)
    csv, api = loads.load_all_sources(
        spark, table, _files(spark, tables_dir), _lines(spark, tables_dir), _pages(spark, tables_dir), work
    )
    return table, csv, api


def load_all_sources(spark, tables_dir):
    table, _, _ = _load_all(spark, tables_dir)
    return table.read()


def load_metrics(spark, tables_dir):
    _, csv, api = _load_all(spark, tables_dir)
    return csv.metrics.unionByName(api.metrics)


def upsert_from_pages(spark, tables_dir):
    work = new_work_dir(spark, "upsert")
    table = _stored_table(spark, tables_dir, work)
    return loads.upsert_from_pages(spark, table, _pages(spark, tables_dir), posixpath.join(work, "merged")).read()


def upsert_by_month(spark, tables_dir):
    """As upsert_from_pages, but only the creation months that hold a changed request are written again."""
    work = new_work_dir(spark, "upsert-by-month")
    table = MonthTable.create(spark, posixpath.join(work, "table"), _requests(spark, tables_dir))
    upsert_months(spark, table, _pages(spark, tables_dir), posixpath.join(work, "refresh"))
    return table.read()


def request_history(spark, tables_dir):
    """Every state that the stored table, the extracts and the API showed for each request, and when."""
    return request_history_plan(
        _requests(spark, tables_dir),
        classify_csv(_files(spark, tables_dir), _lines(spark, tables_dir)),
        classify_api(_pages(spark, tables_dir)),
    )


def daily_refresh(spark, tables_dir, published: str | None = None, mode: str = "errorifexists"):
    """Load all sources, then publish the reports to ``published`` (default: a new folder)."""
    work = new_work_dir(spark, "daily-refresh")
    return daily_refresh_plan(
        spark, _stored_table(spark, tables_dir, work), _files(spark, tables_dir), _lines(spark, tables_dir),
        _pages(spark, tables_dir), posixpath.join(work, "load"), published or posixpath.join(work, "reports"), mode
    )


def duplicate_keys(spark, tables_dir):
    return keys.duplicate_keys(
        _requests(spark, tables_dir),
        classify_csv(_files(spark, tables_dir), _lines(spark, tables_dir)),
        classify_api(_pages(spark, tables_dir)),
    )


def key_conflicts(spark, tables_dir):
    return keys.key_conflicts(
        _requests(spark, tables_dir),
        classify_csv(_files(spark, tables_dir), _lines(spark, tables_dir)),
        classify_api(_pages(spark, tables_dir)),
    )


# DuckDB references for the jobs above that are plain selections.
DATE_WINDOW_SQL = """
SELECT * FROM service_requests
WHERE created_date >= TIMESTAMP '2024-01-01 00:00:00' AND created_date < TIMESTAMP '2024-04-01 00:00:00'
"""

PRUNED_SCAN_SQL = """
SELECT * FROM service_requests
WHERE created_date >= TIMESTAMP '2024-02-01 00:00:00' AND created_date < TIMESTAMP '2024-03-01 00:00:00'
"""

TABLE_PAGE_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_date NULLS LAST, unique_key) - 1 AS seq, *
  FROM service_requests)
WHERE seq < 50000
"""

BULK_APPEND_SQL = "SELECT * FROM service_requests"

CSV_ROUNDTRIP_SQL = (
    "SELECT unique_key, created_date, closed_date, "
    + ", ".join(f"nullif({c}, '') AS {c}" for c in TEXT_COLUMNS)
    + ", latitude, longitude FROM service_requests"
)

ROW_SLICE_SQL = """
SELECT line_id, line_no, fields FROM extract_lines
WHERE file_name = (SELECT file_name FROM extract_files ORDER BY downloaded_at, file_name LIMIT 1)
  AND line_no BETWEEN 5 AND 14
"""

APPROX_TOP_CATEGORIES_SQL = """
WITH c AS (
  SELECT borough, complaint_type, count(*) AS approx_count FROM service_requests
  WHERE borough IS NOT NULL AND borough NOT IN ('', 'Unspecified')
    AND complaint_type IS NOT NULL AND complaint_type <> ''
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY borough
        ORDER BY approx_count DESC, complaint_type COLLATE "C") AS rn FROM c)
SELECT borough, complaint_type, approx_count FROM r WHERE rn <= 10
"""


def _bound_sql(select: str) -> str:
    from civicdesk.plans.cleaning import CSV_BOUND_SQL

    return f"SELECT {select} FROM ({CSV_BOUND_SQL})"


def _typed_sql(select: str) -> str:
    from civicdesk.plans.cleaning import CSV_TYPED_SQL

    return f"SELECT {select} FROM ({CSV_TYPED_SQL})"


COERCE_TIMESTAMPS_SQL = _typed_sql("line_id, created_date, closed_date")

COERCE_NUMBERS_SQL = f"""
WITH b AS ({_bound_sql('line_id, r_unique_key')}),
t AS ({_typed_sql('line_id, unique_key, latitude, longitude')})
SELECT t.line_id, t.unique_key,
       CASE WHEN b.r_unique_key IS NULL OR b.r_unique_key = '' THEN 'missing_key'
            WHEN t.unique_key IS NULL THEN 'invalid_key' ELSE 'ok' END AS key_status,
       t.latitude, t.longitude
FROM t JOIN b USING (line_id)
"""

NORMALIZE_NULLS_SQL = (
    "SELECT 'csv' AS source, line_id AS record_id, "
    + ", ".join(f"nullif(r_{c}, '') AS {c}" for c in TEXT_COLUMNS)
    + " FROM ({bound}) UNION ALL SELECT 'api', page_id * 1000000 + position, "
    + ", ".join(f"r_{c}" for c in TEXT_COLUMNS)
    + " FROM ({records})"
)


def _fill_sources(sql: str) -> str:
    from civicdesk.plans.cleaning import CSV_BOUND_SQL
    from civicdesk.sources.api_pages import API_RECORDS_SQL

    return sql.replace("{bound}", CSV_BOUND_SQL).replace("{records}", API_RECORDS_SQL)


NORMALIZE_NULLS_SQL = _fill_sources(NORMALIZE_NULLS_SQL)
