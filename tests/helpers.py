"""Small request tables built in the tests. All rows are made up."""

import datetime as dt
import json

from civicdesk.schema import REQUEST_COLUMNS, REQUEST_READ_SCHEMA

T0 = dt.datetime(2024, 1, 5, 8, 0, 0)


def request(key, created=T0, closed=None, agency="AG", ctype="x", borough="A", zip_code="10001",
            status="Closed", descriptor="d", location="L", lat=40.7, lon=-73.9):
    return (key, created, closed, agency, ctype, descriptor, location, borough, zip_code, status, lat, lon)


def requests_df(spark, rows):
    return spark.createDataFrame(rows, REQUEST_READ_SCHEMA)


def page(page_id, records, scan_id=1, offset=0, limit=20, fetched=None, status=200,
         start=dt.date(2024, 1, 1), end=dt.date(2024, 1, 7), body=None):
    fetched = fetched or dt.datetime(2024, 2, 1, 0, 0, 0) + dt.timedelta(seconds=page_id)
    text = body if body is not None else json.dumps(records)
    return (page_id, scan_id, start, end, offset, limit, fetched, status, text)


PAGE_DDL = ("page_id bigint, scan_id bigint, slice_start date, slice_end date, page_offset bigint, "
            "page_limit int, fetched_at timestamp_ntz, http_status int, body string")
FILE_DDL = "file_name string, window_start date, window_end date, downloaded_at timestamp_ntz, header array<string>"
LINE_DDL = "line_id bigint, file_name string, line_no bigint, fields array<string>"


def pages_df(spark, pages):
    return spark.createDataFrame(pages, PAGE_DDL)


def extract_df(spark, header, records, name="f.csv", downloaded=dt.datetime(2024, 4, 1)):
    files = spark.createDataFrame([(name, dt.date(2024, 1, 1), dt.date(2024, 3, 31), downloaded, list(header))], FILE_DDL)
    lines = spark.createDataFrame([(i + 1, name, i + 1, list(r)) for i, r in enumerate(records)], LINE_DDL)
    return files, lines


def text_record(key="1", created="2024-01-05T08:00:00.000", agency="AG", status="Closed", zip_code="10001",
                borough="BRONX", lat="40.7", lon="-73.9"):
    values = {"unique_key": key, "created_date": created, "closed_date": "", "agency": agency,
              "complaint_type": "x", "descriptor": "d", "location_type": "L", "borough": borough,
              "incident_zip": zip_code, "status": status, "latitude": lat, "longitude": lon}
    return [values[c] for c in REQUEST_COLUMNS]
