"""Downloaded CSV extracts, held as one row per file and one row per record.

``extract_files`` gives each file's header (column names in file order);
``extract_lines`` gives each data record's fields, already unquoted. Fields
bind to names by the header of their file. The header lookup is computed
once per file, so the per-record work is plain array indexing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from civicdesk.schema import REQUEST_COLUMNS

BIND_EXTRACT_FIELDS_SQL = """
WITH f AS (
  SELECT file_name, header, len(header) AS header_fields FROM extract_files
  WHERE list_has_all(header, ['unique_key', 'created_date', 'closed_date', 'agency', 'complaint_type',
        'descriptor', 'location_type', 'borough', 'incident_zip', 'status', 'latitude', 'longitude']))
SELECT l.line_id,
  l.fields[list_position(f.header, 'unique_key')] AS unique_key,
  l.fields[list_position(f.header, 'created_date')] AS created_date,
  l.fields[list_position(f.header, 'closed_date')] AS closed_date,
  l.fields[list_position(f.header, 'agency')] AS agency,
  l.fields[list_position(f.header, 'complaint_type')] AS complaint_type,
  l.fields[list_position(f.header, 'descriptor')] AS descriptor,
  l.fields[list_position(f.header, 'location_type')] AS location_type,
  l.fields[list_position(f.header, 'borough')] AS borough,
  l.fields[list_position(f.header, 'incident_zip')] AS incident_zip,
  l.fields[list_position(f.header, 'status')] AS status,
  l.fields[list_position(f.header, 'latitude')] AS latitude,
  l.fields[list_position(f.header, 'longitude')] AS longitude,
  CAST(len(l.fields) AS INTEGER) AS n_fields, CAST(f.header_fields AS INTEGER) AS header_fields
FROM extract_lines l JOIN f USING (file_name)
"""

SCHEMA_CHECK_SQL = """
SELECT file_name, c AS column_name, list_contains(header, c) AS present
FROM extract_files, unnest(['unique_key', 'created_date', 'closed_date', 'agency', 'complaint_type',
  'descriptor', 'location_type', 'borough', 'incident_zip', 'status', 'latitude', 'longitude']) AS t(c)
"""

ROW_SLICE_SQL = """
SELECT line_id, line_no, fields FROM extract_lines
WHERE file_name = 'sr_extract_000_00.csv' AND line_no BETWEEN 2 AND 11
"""


def _pos(c: str) -> str:
    return f"_pos_{c}"


def header_layout(files: DataFrame, expected=REQUEST_COLUMNS) -> DataFrame:
    """Per file: header size, 1-based position of each expected name (0 if absent),
    the missing names and whether none is missing."""
    positions = [F.array_position("header", c).cast("int").alias(_pos(c)) for c in expected]
    missing = F.array_compact(F.array(*[F.when(~F.array_contains("header", c), F.lit(c)) for c in expected]))
    return files.select(
        "file_name",
        "downloaded_at",
        F.size("header").cast("int").alias("header_fields"),
        *positions,
        missing.alias("missing_columns"),
    ).withColumn("header_ok", F.size("missing_columns") == 0)


def missing_header_columns(files: DataFrame, expected=REQUEST_COLUMNS) -> DataFrame:
    """Files whose header lacks an expected name, with the names and an error text."""
    layout = header_layout(files, expected)
    return layout.where(~F.col("header_ok")).select(
        "file_name",
        "missing_columns",
        F.concat(F.lit("missing column(s): "), F.array_join("missing_columns", ", ")).alias("error"),
    )


def schema_check(files: DataFrame, expected=REQUEST_COLUMNS) -> DataFrame:
    """One row per (file, expected name): whether the header holds it, anywhere."""
    names = F.array(*[F.lit(c) for c in expected])
    return files.select("file_name", "header", F.explode(names).alias("column_name")).select(
        "file_name", "column_name", F.array_contains("header", F.col("column_name")).alias("present")
    )


def _field_at(position: Column) -> Column:
    return F.when(position > 0, F.try_element_at("fields", position))


def bind_fields(files: DataFrame, lines: DataFrame, expected=REQUEST_COLUMNS, require_all: bool = True) -> DataFrame:
    """Records with fields bound to names by their file's header.

    With ``require_all`` only files whose header holds every expected name
    take part. A name at a position beyond the record's end gives NULL; extra
    header columns are dropped. n_fields and header_fields let callers spot
    short and long records. The file table is small next to the records, so
    the join is a broadcast whenever it fits the broadcast threshold.
    """
    layout = header_layout(files, expected)
    if require_all:
        layout = layout.where(F.col("header_ok"))
    joined = lines.join(layout, "file_name")
    return joined.select(
        "line_id",
        "file_name",
        "line_no",
        "downloaded_at",
        *[_field_at(F.col(_pos(c))).alias(c) for c in expected],
        F.size("fields").cast("int").alias("n_fields"),
        "header_fields",
    )


def bind_extract_fields(files: DataFrame, lines: DataFrame) -> DataFrame:
    return bind_fields(files, lines).select("line_id", *REQUEST_COLUMNS, "n_fields", "header_fields")


def row_slice(lines: DataFrame, file_name: str, start_row: int = 1, nrows: int = 10) -> DataFrame:
    """Raw records of one file by 1-based position; a start of 0 acts as 1."""
    start = max(int(start_row), 1)
    end = start + int(nrows) - 1
    return lines.where((F.col("file_name") == file_name) & F.col("line_no").between(start, end)).select(
        "line_id", "line_no", "fields"
    )


def all_of(conditions) -> Column:
    return reduce(lambda a, b: a & b, conditions)
