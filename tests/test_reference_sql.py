"""Each job against its DuckDB reference over the same tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from civicdesk import jobs
from oracle import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_headline_reports_match_a_count_in_python(spark, scale):
    tables = data_dir(scale)
    rows = pq.read_table(f"{tables}/service_requests.parquet", columns=["created_date", "borough"]).to_pylist()
    times = [r["created_date"] for r in rows if r["created_date"] is not None]
    known = {r["borough"] for r in rows} - {None, "", "Unspecified"}
    assert tuple(jobs.summary(spark, tables).first()) == (len(rows), len(known), min(times), max(times))
    volume = Counter((r["created_date"].date().replace(day=1), r["borough"]) for r in rows if r["created_date"] and r["borough"])
    assert {(r.month, r.borough): r.complaint_count for r in jobs.monthly_volume(spark, tables).collect()} == volume
