"""Parsing, null rules, loads and CSV handling on hand-built records. All rows are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from civicdesk.functions.expressions import created_window
from civicdesk.functions.parsing import key_status, parse_coordinate, parse_key, parse_timestamp
from civicdesk.operators import profiling
from civicdesk.plans.cleaning import classify_api, classify_csv
from civicdesk.plans.table import RequestTable
from civicdesk.schema import REQUEST_COLUMNS
from civicdesk.sources import extracts
from civicdesk.sources.csv_files import read_requests_csv, write_csv
from helpers import extract_df, page, pages_df, request, requests_df, text_record


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr("v")).collect()]


def test_timestamps_parse_two_layouts_and_reject_the_rest(spark):
    got = one_col(spark, ["2024-01-05T01:02:03.000", "2024-01-05 01:02:03", "2024-02-30", "10458", "",
                          "2024-01-05", "2024-01-05T01:02:03+05:00"], parse_timestamp)
    t = dt.datetime(2024, 1, 5, 1, 2, 3)
    assert got == [t, t, None, None, None, dt.datetime(2024, 1, 5), None]


def test_keys_are_exact_whole_numbers(spark):
    vals = ["12", "12.0", "1e3", "9007199254740993", "12.5", "abc", "9223372036854775808", ""]
    assert one_col(spark, vals, parse_key) == [12, 12, 1000, 9007199254740993, None, None, None, None]
    assert one_col(spark, vals, key_status) == ["ok"] * 4 + ["invalid_key"] * 3 + ["missing_key"]


def test_coordinates(spark):
    got = one_col(spark, ["40.7", "NaN", "1.5d", "inf", ""], parse_coordinate)
    assert got == [40.7, None, None, float("inf"), None]


def test_empty_text_rules_differ_by_route(spark):
    header = REQUEST_COLUMNS
    files, lines = extract_df(spark, header, [text_record(str(i), agency=a) for i, a in enumerate(["", " ", "NA"], 1)])
    csv = [r.agency for r in classify_csv(files, lines).orderBy("line_id").collect()]
    recs = [dict(zip(REQUEST_COLUMNS, text_record(str(i), agency=a))) for i, a in enumerate(["", " ", "NA"], 1)]
    api = [r.agency for r in classify_api(pages_df(spark, [page(1, recs)])).orderBy("position").collect()]
    assert csv == [None, " ", "NA"]
    assert api == ["", " ", "NA"]


def test_short_and_long_records(spark):
    short = text_record("1")[:-1]
    long = text_record("2") + ["extra"]
    files, lines = extract_df(spark, REQUEST_COLUMNS, [short, long])
    got = {r.line_id: r for r in classify_csv(files, lines).collect()}
    assert got[1].outcome == "accepted" and got[1].longitude is None
    assert got[2].outcome == "malformed_row"


def test_header_bound_by_name_and_missing_column_named(spark):
    order = ["status", *[c for c in REQUEST_COLUMNS if c != "status"]]
    rec = dict(zip(REQUEST_COLUMNS, text_record("7", status="Open")))
    files, lines = extract_df(spark, order, [[rec[c] for c in order]])
    assert extracts.bind_fields(files, lines).first().status == "Open"
    no_status = [c for c in REQUEST_COLUMNS if c != "status"]
    files2, _ = extract_df(spark, no_status, [])
    err = extracts.missing_header_columns(files2).first()
    assert err.missing_columns == ["status"] and "status" in err.error


def test_blank_counts_and_lengths(spark):
    files, lines = extract_df(spark, REQUEST_COLUMNS,
                              [text_record(str(i), agency=a) for i, a in enumerate(["", "\t", "   ", "NA"], 1)])
    prof = {r.column_name: r for r in profiling.profile_columns(files, lines).collect()}
    assert (prof["agency"].blank_count, prof["agency"].max_length) == (3, 3)


def test_shifted_records(spark):
    recs = [text_record("1", zip_code="BRONX"), text_record("2", zip_code="Closed"), text_record("3", status="QUEENS"),
            text_record("4", zip_code="bronx"), text_record("5", status="Closed")]
    files, lines = extract_df(spark, REQUEST_COLUMNS, recs)
    assert sorted(r.line_id for r in profiling.suspicious_records(files, lines).collect()) == [1, 2, 3]


def test_row_slice(spark):
    files, lines = extract_df(spark, REQUEST_COLUMNS, [text_record(f"r{i}") for i in range(1, 5)])
    assert [r.line_no for r in extracts.row_slice(lines, "f.csv", 2, 2).orderBy("line_no").collect()] == [2, 3]
    assert [r.line_no for r in extracts.row_slice(lines, "f.csv", 0, 1).collect()] == [1]


def test_window_includes_fractions_of_the_last_second(spark):
    df = requests_df(spark, [request(1, created=dt.datetime(2024, 3, 31, 23, 59, 59, 500000)),
                             request(2, created=dt.datetime(2024, 4, 1))])
    assert [r.unique_key for r in df.where(created_window("2024-01-01", "2024-03-31")).collect()] == [1]


def test_csv_round_trip_keeps_awkward_text(spark, scratch):
    texts = ['say "hi"', "a, b", "line1\nline2", "café 水"]
    df = requests_df(spark, [request(i, descriptor=t, zip_code="09950", lat=float("inf"),
                                     created=dt.datetime(2024, 1, 5, 1, 2, 3, 123456)) for i, t in enumerate(texts)])
    write_csv(df, scratch + "/csv")
    back = {r.unique_key: r for r in read_requests_csv(spark, scratch + "/csv").collect()}
    for r in df.collect():
        assert back[r.unique_key] == r


def test_paging_replay_stops_at_empty_page(spark):
    from civicdesk.sources.api_pages import paged_scan, scan_progress

    recs = [{"unique_key": str(i)} for i in range(5)]
    pages = pages_df(spark, [page(1, recs[:2], offset=0, limit=2), page(2, recs[2:4], offset=2, limit=2),
                             page(3, recs[4:], offset=4, limit=2), page(4, [], offset=6, limit=2),
                             page(5, recs[:2], scan_id=2, offset=0, limit=2),
                             page(6, None, scan_id=2, offset=2, limit=2, status=500, body='{"error":true}')])
    got = paged_scan(pages).orderBy("scan_id", "seq").collect()
    assert [(r.scan_id, r.seq, r.unique_key, r.finished) for r in got] == (
        [(1, i + 1, str(i), True) for i in range(5)] + [(2, 1, "0", False), (2, 2, "1", False)])
    prog = scan_progress(pages).first()
    assert (prog.scans, prog.ok_pages, prog.failed_pages, prog.records, prog.completed) == (2, 5, 1, 7, True)


def test_reset_starts_an_empty_generation_and_keeps_old_files(spark, scratch):
    from civicdesk.plans.table import bulk_append

    first = bulk_append(spark, scratch + "/t", requests_df(spark, [request(1), request(2)]))
    old_segments = first.segments()
    again = bulk_append(spark, scratch + "/t", requests_df(spark, [request(3)]))
    assert [r.unique_key for r in again.read().collect()] == [3]
    assert all(os.path.exists(p.removeprefix("file:")) for p in old_segments)


def test_a_replayed_named_append_writes_nothing_twice(spark, scratch):
    table = RequestTable.create(spark, scratch + "/t")
    rows = requests_df(spark, [request(1)])
    first = table.append(rows, "batch-1")
    assert table.append(requests_df(spark, [request(2)]), "batch-1") == first
    assert [r.unique_key for r in table.read().collect()] == [1]


def test_profile_report_lists_missing_names_and_the_first_suspicious_records(spark, scratch):
    full, lines = extract_df(spark, REQUEST_COLUMNS,
                             [text_record(str(i), zip_code="BRONX" if i % 2 else "10001") for i in range(1, 50)])
    partial, _ = extract_df(spark, [c for c in REQUEST_COLUMNS if c != "status"], [], name="g.csv")
    report = profiling.write_profile_report(spark, full.unionByName(partial), lines, scratch + "/profile")
    missing = {r.file_name: list(r.missing_columns) for r in report["missing_headers"].collect()}
    assert missing == {"g.csv": ["status"]}
    sample = [r.line_no for r in report["suspicious"].orderBy("line_no").collect()]
    assert sample == list(range(1, 40, 2))
    columns = {r.column_name: r for r in report["columns"].where(F.col("file_name") == "f.csv").collect()}
    assert columns["incident_zip"].row_count == 49 and columns["incident_zip"].header_ok


def test_keys_and_times_are_never_rounded_or_trimmed(spark):
    from civicdesk.functions.parsing import parse_key, parse_timestamp

    keys = {"12": 12, "12.0": 12, "1.2e1": 12, "-0": 0, "0e5": 0, "00012": 12, "+7": 7, "9223372036854775807": 2**63 - 1,
            "9223372036854775808": None, "-9223372036854775808": -(2**63), "1e-30": None, "12.0000000000000000001": None,
            "1e19": None, "120e-1": 12, ".5e1": 5, "1e99999999999": None, "0.0": 0, "x": None, "": None, None: None,
            "9007199264818929.000000000000000000000": 9007199264818929}
    df = spark.createDataFrame([(k,) for k in keys], "t string")
    assert {r.t: r.k for r in df.select("t", parse_key("t").alias("k")).collect()} == keys
    times = spark.createDataFrame([("2024-01-01\n",), ("2024-01-01",)], "t string")
    assert [r[0] is None for r in times.select(parse_timestamp("t")).collect()] == [True, False]


def test_raw_extract_files_keep_every_field(spark, scratch):
    import os

    from civicdesk.sources.csv_files import read_extract_folder

    # Made-up records: quoted commas, quotes and line breaks, trailing empty fields, 300 columns.
    wide = [f"c{i}" for i in range(300)]
    records = [wide, [str(i) for i in range(300)], [*map(str, range(299)), "", ""], ['a "b"', "x,y", "line\nbreak", ""], ["only"], ["", "2"]]
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if any(ch in v for ch in ',"\n') else v
    os.mkdir(scratch + "/raw")
    with open(scratch + "/raw/f.csv", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(",".join(map(quoted, r)) for r in records) + "\n")
    files, lines = read_extract_folder(spark, scratch + "/raw", scratch + "/work")
    assert files.first().header == wide
    assert [r.fields for r in lines.orderBy("line_no").collect()] == records[1:]
