"""The key index: few keys read few buckets, and loads through it equal loads without it. All rows are made up."""

from civicdesk.plans import key_index
from civicdesk.plans.key_index import KeyIndex
from civicdesk.plans.table import RequestTable
from helpers import request, requests_df
from pyspark.sql import functions as F


def keys(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "unique_key bigint")


def table_of(spark, scratch, rows):
    requests_df(spark, rows).write.parquet(scratch + "/stored")
    return RequestTable.create(spark, scratch + "/table", seeds=[scratch + "/stored"])


def test_a_load_reads_only_the_buckets_of_its_keys(spark, scratch):
    table = table_of(spark, scratch, [request(i) for i in range(5000)])
    index = KeyIndex(table)
    index.refresh()
    # One stray key far from the others: a range would hold every stored key.
    found = index.candidates(keys(spark, 3, 4, 4999, 10**12), 3, 10**12)
    wanted = {r.b for r in keys(spark, 3, 4, 4999, 10**12).select(key_index.bucket_of(F.col("unique_key")).alias("b")).collect()}
    read = found.select("unique_key", F.regexp_extract(F.input_file_name(), r"bucket=(\d+)", 1).cast("int").alias("b")).collect()
    assert {r.b for r in read} <= wanted and {3, 4, 4999} <= {r.unique_key for r in read} and len(read) < 5000 / 8
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "bucket" in plan.split("PartitionFilters")[1][:200]


def test_a_half_written_index_entry_is_not_read(spark, scratch):
    table = table_of(spark, scratch, [request(1)])
    index = KeyIndex(table)
    keys(spark, 77).withColumn("bucket", key_index.bucket_of(F.col("unique_key"))).write.partitionBy("bucket").parquet(
        index.keys_path + "/entry=stopped")
    assert not index.exists()
    index.refresh()
    assert [r.unique_key for r in index.candidates(keys(spark, 1, 77), 1, 77).collect()] == [1]
    RequestTable.create(spark, scratch + "/table", reset=True)
    assert index.candidates(keys(spark, 1), 1, 1).count() == 0
