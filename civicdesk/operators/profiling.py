"""Profiles of raw CSV extract records, as Spark aggregations over all records.

Per column: how many values are blank (empty after removing white space,
NULL and missing fields included) and the longest value in code points.
Per file the profile runs over header positions, so it also covers files
whose header lacks expected names. Misaligned (shifted) records are found
by values that belong in another column.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, Window, functions as F

from civicdesk.functions.expressions import is_blank, text_length
from civicdesk.schema import BOROUGH_NAMES, REQUEST_COLUMNS, STATUS_NAMES_IN_ZIP
from civicdesk.sources.extracts import bind_fields, header_layout, missing_header_columns

# Number of suspicious records listed per file, in line order.
SUSPICIOUS_SAMPLE = 20

PROFILE_COLUMNS_SQL = r"""
WITH f AS (
  SELECT file_name, header FROM extract_files
  WHERE list_has_all(header, ['unique_key', 'created_date', 'closed_date', 'agency', 'complaint_type',
        'descriptor', 'location_type', 'borough', 'incident_zip', 'status', 'latitude', 'longitude'])),
c AS (SELECT * FROM (VALUES (1, 'unique_key'), (2, 'created_date'), (3, 'closed_date'), (4, 'agency'),
        (5, 'complaint_type'), (6, 'descriptor'), (7, 'location_type'), (8, 'borough'), (9, 'incident_zip'),
        (10, 'status'), (11, 'latitude'), (12, 'longitude')) t(position, column_name)),
v AS (SELECT c.position, c.column_name, l.fields[list_position(f.header, c.column_name)] AS val
      FROM extract_lines l JOIN f USING (file_name) CROSS JOIN c)
SELECT CAST(position AS INTEGER) AS position, column_name, count(*) AS row_count,
       count(*) FILTER (WHERE val IS NULL OR regexp_full_match(val, '[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*')) AS blank_count,
       CAST(coalesce(max(length(val)), 0) AS INTEGER) AS max_length
FROM v GROUP BY 1, 2
"""


def looks_shifted(zip_col="incident_zip", status_col="status") -> Column:
    """Zip or status holds a borough name or 'Unspecified', or zip holds a status.

    Exact, case-sensitive; NULL never matches.
    """
    z, s = F.col(zip_col), F.col(status_col)
    hit = z.isin(*BOROUGH_NAMES) | z.isin(*STATUS_NAMES_IN_ZIP) | s.isin(*BOROUGH_NAMES)
    return F.coalesce(hit, F.lit(False))


def _column_stats(values, names) -> list[Column]:
    aggs = []
    for i, (v, name) in enumerate(zip(values, names), start=1):
        aggs.append(F.count_if(is_blank(v)).alias(f"_blank_{i}"))
        aggs.append(F.max(text_length(v)).alias(f"_len_{i}"))
    return aggs


def profile_columns(files: DataFrame, lines: DataFrame, columns=REQUEST_COLUMNS) -> DataFrame:
    """Column profile of all records of files whose header has every name, bound by name.

    One aggregation computes all columns at once; the twelve results are then
    unpivoted into one row per column.
    """
    bound = bind_fields(files, lines, columns)
    stats = bound.agg(F.count(F.lit(1)).alias("row_count"), *_column_stats([F.col(c) for c in columns], columns))
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"_blank_{i}").alias("blank_count"),
                F.coalesce(F.col(f"_len_{i}"), F.lit(0)).alias("max_length"),
            )
            for i, c in enumerate(columns, start=1)
        ]
    )
    return stats.select("row_count", F.inline(rows)).select(
        F.col("position").cast("int"),
        "column_name",
        F.col("row_count").cast("bigint"),
        F.col("blank_count").cast("bigint"),
        F.col("max_length").cast("int"),
    )


def profile_extract(files: DataFrame, lines: DataFrame, max_header: int, first_rows: int | None = None,
                    expected=REQUEST_COLUMNS) -> DataFrame:
    """Per (file, header position): records, blanks and longest value, plus header_ok.

    Every record of every file counts. ``max_header`` is the longest header
    of any file; positions beyond a file's header are dropped. With
    ``first_rows`` only records with line_no <= first_rows count, the sample
    a single-machine profiler would read.
    """
    if first_rows is not None:
        lines = lines.where(F.col("line_no") <= int(first_rows))
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        *_column_stats(
            [F.try_element_at("fields", F.lit(i)) for i in range(1, max_header + 1)],
            [str(i) for i in range(1, max_header + 1)],
        ),
    )
    layout = header_layout(files, expected).select("file_name", "header_ok")
    headers = files.select("file_name", F.posexplode("header").alias("_p", "column_name"))
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.col(f"_blank_{i}").alias("blank_count"),
                F.coalesce(F.col(f"_len_{i}"), F.lit(0)).alias("max_length"),
            )
            for i in range(1, max_header + 1)
        ]
    )
    stats = per_file.select("file_name", "row_count", F.inline(cells))
    joined = headers.withColumn("position", (F.col("_p") + 1).cast("int")).join(
        stats, ["file_name", "position"], "left"
    )
    return joined.join(layout, "file_name").select(
        "file_name",
        "position",
        "column_name",
        F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.col("blank_count"), F.lit(0)).cast("bigint").alias("blank_count"),
        F.coalesce(F.col("max_length"), F.lit(0)).cast("int").alias("max_length"),
        "header_ok",
    )


def longest_header(files: DataFrame) -> int:
    """The longest header of any file: one scalar from the small file table."""
    row = files.agg(F.max(F.size("header")).alias("m")).first()
    return int(row["m"] or 0)


def suspicious_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every record of fully-headed files whose zip or status looks shifted."""
    bound = bind_fields(files, lines)
    return bound.where(looks_shifted()).select("line_id", "file_name", "line_no", *REQUEST_COLUMNS)


def suspicious_sample(files: DataFrame, lines: DataFrame, n: int = SUSPICIOUS_SAMPLE) -> DataFrame:
    """The first n suspicious records per file in line order, only where the header is complete."""
    order = Window.partitionBy("file_name").orderBy("line_no", "line_id")
    return (
        suspicious_records(files, lines)
        .withColumn("_r", F.row_number().over(order))
        .where(F.col("_r") <= n)
        .drop("_r")
    )


def write_profile_report(spark, files: DataFrame, lines: DataFrame, out_dir: str, first_rows: int | None = None,
                         sample: int = SUSPICIOUS_SAMPLE) -> dict[str, DataFrame]:
    """Write the extract profile as three folders under ``out_dir`` and read them back.

    ``columns``: per (file, header position) counts, blanks and longest value;
    ``missing_headers``: files whose header lacks request names, naming them;
    ``suspicious``: the first ``sample`` shifted-looking records of each file
    whose header is complete, in line order.
    """
    if first_rows is not None:
        lines = lines.where(F.col("line_no") <= int(first_rows))
    parts = {
        "columns": profile_extract(files, lines, longest_header(files)),
        "missing_headers": missing_header_columns(files),
        "suspicious": suspicious_sample(files, lines, sample),
    }
    out = {}
    for name, df in parts.items():
        path = posixpath.join(out_dir, name)
        df.write.mode("errorifexists").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


SUSPICIOUS_ROWS_SQL = """
WITH f AS (
  SELECT file_name, header FROM extract_files
  WHERE list_has_all(header, ['unique_key', 'created_date', 'closed_date', 'agency', 'complaint_type',
        'descriptor', 'location_type', 'borough', 'incident_zip', 'status', 'latitude', 'longitude'])),
b AS (
  SELECT l.line_id, l.file_name, l.line_no,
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
    l.fields[list_position(f.header, 'longitude')] AS longitude
  FROM extract_lines l JOIN f USING (file_name))
SELECT * FROM b
WHERE incident_zip IN ('BROOKLYN', 'BRONX', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND', 'Unspecified',
                       'In Progress', 'Closed')
   OR status IN ('BROOKLYN', 'BRONX', 'MANHATTAN', 'QUEENS', 'STATEN ISLAND', 'Unspecified')
"""

_BLANK_RE = r"[\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*"

_PROFILE_EXTRACT_TEMPLATE = """
WITH h AS (SELECT file_name, CAST(g.p AS INTEGER) AS position, header[g.p] AS column_name,
                  list_has_all(header, ['unique_key', 'created_date', 'closed_date', 'agency', 'complaint_type',
                    'descriptor', 'location_type', 'borough', 'incident_zip', 'status', 'latitude', 'longitude'])
                    AS header_ok
           FROM extract_files, LATERAL (SELECT unnest(range(1, len(header) + 1)) AS p) g),
l AS (SELECT * FROM extract_lines WHERE {where}),
v AS (SELECT h.file_name, h.position, h.column_name, h.header_ok, l.fields[h.position] AS val, l.line_id
      FROM h LEFT JOIN l ON l.file_name = h.file_name)
SELECT file_name, position, column_name, count(line_id) AS row_count,
       count(line_id) FILTER (WHERE val IS NULL OR regexp_full_match(val, '{blank}')) AS blank_count,
       CAST(coalesce(max(length(val)), 0) AS INTEGER) AS max_length{ok}
FROM v GROUP BY file_name, position, column_name, header_ok
"""

PROFILE_EXTRACT_SQL = _PROFILE_EXTRACT_TEMPLATE.format(where="true", blank=_BLANK_RE, ok=", header_ok")
PROFILE_FIRST_ROWS_SQL = _PROFILE_EXTRACT_TEMPLATE.format(where="line_no <= 200000", blank=_BLANK_RE, ok="")
