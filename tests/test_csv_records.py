"""Raw CSV files split between tasks, against Python's own CSV reader. All records are made up."""

import csv
import random

import pytest

from civicdesk.sources.csv_files import read_extract_folder


@pytest.fixture
def small_ranges(spark):
    """Spark reads a few hundred bytes per task, so records and quoted fields cross the edges."""
    names = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "0"}
    before = {n: spark.conf.get(n) for n in names}
    for n, v in names.items():
        spark.conf.set(n, v)
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def expected(path):
    with open(path, encoding="utf-8-sig", newline="") as f:
        return [r for r in csv.reader(f, strict=False) if r]


def write(path, rows, end="\n"):
    with open(path, "w", encoding="utf-8", newline="") as f:
        csv.writer(f, lineterminator=end).writerows(rows)


def read(spark, scratch):
    files, lines = read_extract_folder(spark, scratch + "/raw", scratch + "/work")
    found = {r.file_name.rsplit("/", 1)[-1]: [r.header] for r in files.collect()}
    rows = lines.orderBy("line_id").collect()
    for r in rows:
        name = r.file_name.rsplit("/", 1)[-1]
        assert r.line_no == len(found[name])
        found[name].append(r.fields)
    assert len({r.line_id for r in rows}) == len(rows)
    return found


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_file_read_by_many_tasks(spark, scratch, small_ranges, tmp_path, end):
    rng = random.Random(6)
    text = lambda: "".join(rng.choice(['a', 'é', ',', '"', '\n', '""', ' ', 'bc']) for _ in range(rng.choice([0, 2, 9, 200])))
    (tmp_path / "raw").mkdir()
    for name in ("one.csv", "two.csv"):
        write(tmp_path / "raw" / name, [["k", "v", "w"]] + [[str(i), text(), text()] for i in range(150)], end)
    assert spark.read.text(str(tmp_path / "raw")).rdd.getNumPartitions() > 50
    found = read(spark, str(tmp_path))
    assert found == {name: expected(tmp_path / "raw" / name) for name in ("one.csv", "two.csv")}


def test_a_field_full_of_quotes_loads(spark, scratch, tmp_path):
    (tmp_path / "raw").mkdir()
    long = ['"' * 100_000, 'x"\n' * 50_000, "y" * 1_000_000]
    write(tmp_path / "raw" / "f.csv", [["a", "b", "c"], long, ["1", "2", "3"]])
    assert read(spark, str(tmp_path)) == {"f.csv": [["a", "b", "c"], long, ["1", "2", "3"]]}


def test_stray_quotes_blank_lines_and_a_byte_order_mark(spark, scratch, small_ranges, tmp_path):
    (tmp_path / "raw").mkdir()
    lines = ['\ufeffa,b', '', '1,6" pipe', '2,"x\n\ny"', '3,it is 5" or 6"', '"4",', ',""', "\r", '5,"left open', "to the end"]
    (tmp_path / "raw" / "f.csv").write_text("\n".join(lines), encoding="utf-8", newline="")
    assert read(spark, str(tmp_path))["f.csv"] == [
        ["a", "b"], ["1", '6" pipe'], ["2", "x\n\ny"], ["3", 'it is 5" or 6"'], ["4", ""], ["", ""], ["5", '"left open\nto the end']]


def test_no_records(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "f.csv").write_text("")
    assert read(spark, str(tmp_path)) == {}
