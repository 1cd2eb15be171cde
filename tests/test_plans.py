"""Plan checks: built-in expressions only, filters and pruning at the scan."""

from civicdesk import jobs
from civicdesk.plans.table import read_window_by_month, write_by_month
from civicdesk.sources.tables import read_requests
from oracle import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_and_loads_stay_in_the_jvm(spark):
    tables = data_dir("sf0.01")
    for job in (jobs.summary, jobs.monthly_volume, jobs.top_categories, jobs.category_share, jobs.median_response_days,
                jobs.overrepresentation, jobs.json_pages, jobs.paged_scan, jobs.bind_extract_fields, jobs.coerce_numbers,
                jobs.duplicate_keys, jobs.profile_extract):
        text = plan(job(spark, tables))
        assert not any(n in text for n in PYTHON_NODES), job.__name__


def test_date_filter_reaches_the_scan(spark):
    text = plan(jobs.date_window(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(created_date), GreaterThanOrEqual(created_date" in text


def test_month_layout_prunes_partitions(spark, scratch):
    write_by_month(read_requests(spark, data_dir("sf0.01")), scratch + "/by_month")
    df = read_window_by_month(spark, scratch + "/by_month", "2024-02-01", "2024-02-29")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(created_month" in text
    assert "created_date" in text.split("PushedFilters:")[1].split("]")[0]


def test_column_pruning_on_reports(spark):
    text = plan(jobs.category_share(spark, data_dir("sf0.01")))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "descriptor" not in schema and "latitude" not in schema


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_lift_and_medians_scan_the_table_once(spark):
    tables = data_dir("sf0.1")
    for job in (jobs.overrepresentation, jobs.overrepresentation_by_month, jobs.median_response_days,
                jobs.monthly_median_response):
        plan = _final_plan(job(spark, tables))
        assert plan.count("FileScan parquet") == 1, job.__name__
        assert "ReusedExchange" in plan, job.__name__


def test_duplicate_checks_never_shuffle_the_stored_table(spark):
    plan = _final_plan(jobs.key_conflicts(spark, data_dir("sf0.01")))
    stored_scans = [line for line in plan.splitlines() if "service_requests.parquet" in line and "FileScan" in line]
    assert len(stored_scans) == 1
    assert "LeftSemi" in plan and "SortMergeJoin" not in plan
