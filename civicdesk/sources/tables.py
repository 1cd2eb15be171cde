"""Reading the stored Parquet tables from a folder of tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from civicdesk.schema import REQUEST_READ_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored request table, read with its fixed schema."""
    return spark.read.schema(REQUEST_READ_SCHEMA).parquet(table_path(tables_dir, "service_requests"))
