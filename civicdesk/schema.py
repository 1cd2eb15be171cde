"""The request table's fixed schema, raw text schemas and value conventions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

# Column names of the request table, in table order.
REQUEST_COLUMNS = (
    "unique_key",
    "created_date",
    "closed_date",
    "agency",
    "complaint_type",
    "descriptor",
    "location_type",
    "borough",
    "incident_zip",
    "status",
    "latitude",
    "longitude",
)

TEXT_COLUMNS = (
    "agency",
    "complaint_type",
    "descriptor",
    "location_type",
    "borough",
    "incident_zip",
    "status",
)
TIME_COLUMNS = ("created_date", "closed_date")
COORDINATE_COLUMNS = ("latitude", "longitude")

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("unique_key", T.LongType(), False),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("closed_date", T.TimestampNTZType()),
        *[T.StructField(c, T.StringType()) for c in TEXT_COLUMNS[:4]],
        T.StructField("borough", T.StringType()),
        T.StructField("incident_zip", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
# Same columns, every one nullable: Parquet readers and unions expect that.
REQUEST_READ_SCHEMA = T.StructType([T.StructField(f.name, f.dataType, True) for f in REQUEST_SCHEMA])

# All-text record, as exported to CSV or sent by the API.
RAW_RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in REQUEST_COLUMNS])

# Borough values that mean "unknown" besides NULL.
UNKNOWN_BOROUGHS = ("", "Unspecified")

# Default category of the category-share report.
DEFAULT_CATEGORY = "HEAT/HOT WATER"

# Values that betray a shifted (misaligned) record when found in zip or status.
BOROUGH_NAMES = ("BROOKLYN", "BRONX", "MANHATTAN", "QUEENS", "STATEN ISLAND", "Unspecified")
STATUS_NAMES_IN_ZIP = ("In Progress", "Closed")


def typed_columns(df: DataFrame) -> DataFrame:
    """Select the 12 request columns in table order, cast to the table types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in REQUEST_READ_SCHEMA])


def conform(df: DataFrame, columns=REQUEST_COLUMNS, dtype: str = "string") -> DataFrame:
    """Lenient alignment: fixed column order, missing columns NULL, extras dropped."""
    present = set(df.columns)
    return df.select(
        *[(F.col(c) if c in present else F.lit(None).cast(dtype)).alias(c) for c in columns]
    )


def stack_conformed(frames, columns=REQUEST_COLUMNS) -> DataFrame:
    """Stack frames whose column sets differ, by name, after aligning each."""
    frames = [conform(f, columns) for f in frames]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def missing_columns(columns, expected=REQUEST_COLUMNS) -> list[str]:
    """Expected names absent from a header; order and extras do not matter."""
    have = set(columns)
    return [c for c in expected if c not in have]


def project_strict(df: DataFrame, expected=REQUEST_COLUMNS) -> DataFrame:
    """Strict projection by name: reorder, drop extras, fail on a missing column."""
    missing = missing_columns(df.columns, expected)
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    return df.select(*expected)
