"""The quality discriminant and the secret scan. All texts and secrets are made up for the test."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from civicdesk.llm.quality_classifier import score_quality
from civicdesk.llm.secret_scan import find_secrets, span_text


def prose(rng, n=80):
    return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.choice([2, 3, 5, 7, 9]))) for _ in range(n))


def test_held_out_quality(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng) if i % 3 else prose(rng).replace(" ", rng.choice([" | ", "%% "]))) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), (0, rows[0][1])], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(1, 1), (None, 0), (2, None)], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in score_quality(docs, labels, learn_from="doc_id < 300").collect()}
    right = sum(got[i].predicted == int(i % 3 > 0) for i in range(300, 600))
    assert right >= 295 and all(0 <= r.score <= 1 for r in got.values()) and {900, 901} <= set(got)
    assert score_quality(docs, labels.limit(0)).where("score = 0.5").count() == 603
    assert score_quality(docs.limit(0), labels).count() == 0


PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


def expected(text):
    spans = [(m.start(), k, kind, m.end()) for k, (kind, (p, ok)) in enumerate(PATTERNS.items()) for m in re.finditer(p, text or "") if ok(m)]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))


def test_patterns_and_random_strings(spark):
    rng = random.Random(4)
    key = lambda n, letters="0123456789abcdef": "".join(rng.choice(letters) for _ in range(n))
    odd = [None, "", "token: secret: abcdefghij", 'Token = "' + key(40) + '" 😀 password:short PASSWD=longenough1', "AKIA" + key(16, "ABC123") + " AKIAX",
           key(40) + "G" + key(31), "api_key=" * 5, 'apikey":"a.b-c_d/e+f=" ' + key(64), "é" * 30 + "token=" + key(20)]
    texts = odd + [prose(rng) + ' token = "' + key(40) + '" ' + prose(rng, 9) for _ in range(40)] + [prose(rng) for _ in range(400)]
    base64 = "kX9mQ2vR7tLp4WzB8nYc3HfJ6sDg"
    texts.append(f"see {base64} and interpretationsandrepresentations here")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r for r in find_secrets(df).select("doc_id", span_text(F.col("spans")).alias("base"), span_text(F.col("found")).alias("more")).collect()}
    for i, text in enumerate(texts):
        assert got[i].base == expected(text), repr(text)
    assert got[len(texts) - 1].more == f"random:4:{4 + len(base64)}"
    assert sum(bool(r.more) for r in got.values()) == 1
    assert find_secrets(df.limit(0)).count() == 0 and hashlib.sha256(b"").hexdigest() == spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]


def test_a_random_string_is_found_in_a_table_of_any_size(spark):
    rng = random.Random(8)
    key = "kX9mQ2vR7tLp4WzB8nYc3HfJ6sDg"  # made up
    for size in (0, 1, 10, 20, 300):
        rows = [(i, prose(rng)) for i in range(size)] + [(-1, f"see {key} and internationalization_settings here")]
        found = find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string")).where("size(found) > 0").collect()
        assert [(r.doc_id, [s.value for s in r.found]) for r in found] == [(-1, [key])], size
