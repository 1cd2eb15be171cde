"""Document statistics against a brute-force count, and the outlier rules. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicdesk.llm.outliers import ALL, CONSISTENCY, LEAST_SPREAD, _concentrate, _smallest, _starts, _whitening, judge_quality
from civicdesk.llm.statistics import with_statistics

ODD = [None, "", " \n\t ", "one", "a b c a b c a b", "x y z\x0bq", "# $ | 😀<>\n# $ |", "l\nl\n \nl\n", "Ab cD " * 700,
       "same same same same", "a\r\nb\r\na\r\n"]


def counted(text):
    text = text or ""
    ws = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(ws[i:i + 3]) for i in range(len(ws) - 2))
    covered = {i + k for i in range(len(ws) - 2) if seen[tuple(ws[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(ws), sum(map(len, ws)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_match_brute_force(spark):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choice("ab #\n") for _ in range(rng.randrange(80))) for _ in range(150)]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, _stat_text int")
    got = {r.doc_id: r for r in with_statistics(df).collect()}
    for i, t in enumerate(texts):
        s = got[i].stats
        assert (s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words) == counted(t), repr(t)
        assert got[i]["_stat_text"] == 7


def test_distinct_windows_of_a_very_long_text_are_not_repeated(spark):
    numbers = F.transform(F.sequence(F.lit(1), F.lit(1_500_000)), lambda i: i.cast("string"))
    df = spark.range(1).select("id", F.array_join(numbers, " ").alias("text"))
    stats = with_statistics(df).first().stats
    assert (stats.n_words, stats.n_repeat_words) == (1_500_000, 0)


def prose(rng, n=120):
    return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.choice([2, 3, 5, 7, 9]))) for _ in range(n))


def test_outliers_go_and_usual_texts_stay(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng), "en", "a" if i % 3 else None) for i in range(300)]
    rows += [(1000 + i, prose(rng).replace(" ", "### "), "en", "a") for i in range(20)]
    rows += [(2000, None, None, None), (2001, "", "en", "a"), (2002, prose(rng), "xx", "alone"), (2002, prose(rng), "xx", "alone")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").withColumn("group", F.lit("x"))
    kept = [r.doc_id for r in judge_quality(df).where("kept").collect()]
    assert sorted(kept) == [*range(300), 2002, 2002]


def test_a_verdict_does_not_hang_on_the_size_of_its_group(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng), "en", "large") for i in range(300)]
    for size in (1, 5, 99, 101):
        rows += [(1000 * size + i, prose(rng), "en", f"source of {size}") for i in range(size)]
        rows.append((-size, prose(rng).replace(" ", "### "), "en", f"source of {size}"))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    assert sorted(r.doc_id for r in judge_quality(df).where("NOT kept").collect()) == [-101, -99, -5, -1]


def test_estimates_match_numpy(spark):
    rng = np.random.default_rng(7)
    data = rng.multivariate_normal(np.zeros(5), np.eye(5) * 0.5 + 0.5, 400)
    data[:80] += 6
    names = [f"x_{i}" for i in range(5)]
    rows = spark.createDataFrame([(g, *map(float, x)) for x in data for g in ("a", ALL)], ["group", *names])
    model = _whitening(_starts(rows), 100)
    step = _smallest(_whitening(_concentrate(rows, model, 0.75), 100)).where("group = 'a'").first()
    least = np.diag([v**2 for v in LEAST_SPREAD.values()])
    quartiles = np.quantile(data, [0.25, 0.5, 0.75], axis=0, method="inverted_cdf")
    found = []
    for mean, cov in [(quartiles[1], np.diag(((quartiles[2] - quartiles[0]) / 1.35) ** 2)), (data.mean(0), np.cov(data.T, bias=True))]:
        away = np.einsum("ni,ij,nj->n", data - mean, np.linalg.inv(cov + least), data - mean)
        near = data[np.argsort(away)[:300]]
        cov = np.cov(near.T, bias=True) * CONSISTENCY + least
        found.append((np.linalg.slogdet(cov)[1] / 2, near.mean(0), np.linalg.inv(np.linalg.cholesky(cov))))
    volume, mean, factor = min(found, key=lambda f: f[0])
    assert step.volume == pytest.approx(volume)
    assert [step[f"mean_{i}"] for i in range(5)] == pytest.approx(mean.tolist())
    assert [step[f"w_{i}_{j}"] for i in range(5) for j in range(i + 1)] == pytest.approx(factor[np.tril_indices(5)].tolist())


def test_an_estimate_has_a_short_plan(spark, capsys):
    """Spark's driver plans an estimate several times in each run, and keeps the plans."""
    rows = spark.createDataFrame([(ALL, *map(float, range(5)))], ["group", *[f"x_{i}" for i in range(5)]])
    _whitening(_starts(rows), 100).explain()
    assert capsys.readouterr().out.count("Project") <= 12


def test_a_concentration_step_has_short_expressions(spark, capsys):
    rows = spark.createDataFrame([(ALL, *map(float, range(5)))], ["group", *[f"x_{i}" for i in range(5)]])
    model = _whitening(_starts(rows), 100).localCheckpoint()
    _whitening(_concentrate(rows, model, 0.75), 100).explain("extended")
    size = len(capsys.readouterr().out)
    assert size < 90_000, size


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string, lang string, source string")
    assert judge_quality(df).count() == 0
