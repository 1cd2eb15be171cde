"""Personal data rules against plain patterns, and the tagger on held-out text. All data is made up for the test."""

import random
import re
import time

from civicdesk.llm.personal_data import find_personal_data, passes_luhn, rule_spans, tagged_spans, train_tagger

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")


def test_emails_match_the_plain_pattern():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice("ab.@-é 1") for _ in range(rng.randrange(25)))
        assert [s[1:] for s in rule_spans(text) if s[0] == 0] == [m.span() for m in EMAIL.finditer(text)], text


def test_rules_drop_failing_matches():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    text = "é 4111-1111 1111 1111, 1.2.3.400 10.0.0.1 +1 (555) 555-0100 +12 3"
    assert [(k, text[a:b]) for k, a, b in rule_spans(text)] == [(1, "10.0.0.1"), (2, "4111-1111 1111 1111"), (3, "+1 (555) 555-0100")]


def sentence(rng, n):
    return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randrange(2, 9))) for _ in range(n))


def sample(rng):
    item = rng.choice([lambda: f"{sentence(rng, 1)}.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com",
                       lambda: f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}",
                       lambda: ".".join(str(rng.randrange(256)) for _ in range(4)), lambda: f"version {rng.randrange(9)}.0"])()
    return f"{sentence(rng, rng.randrange(12))} {item} {sentence(rng, 9)}"


def test_tagger_learns_the_labelled_spans(spark):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, sample(rng)) for i in range(800)] + [(None, None), (-1, "")], "doc_id bigint, text string")
    model = train_tagger(docs)
    texts = [sample(rng) for _ in range(300)]
    want, got = [rule_spans(t) for t in texts], tagged_spans(model, texts)
    found = sum(len(set(a) & set(b)) for a, b in zip(want, got))
    assert found > 0.9 * sum(map(len, want)) and found > 0.9 * sum(map(len, got))
    assert find_personal_data(docs, model).count() == 802
    assert train_tagger(docs.where("text = ''")) is None and find_personal_data(docs.limit(0), None).count() == 0


def test_a_long_run_of_digits_is_read_once():
    start = time.process_time()
    assert [s for s in rule_spans("7" * 1_000_000 + " 10.0.0.1.2.3.4.5x") if s[0] == 1] == [(1, 1_000_001, 1_000_009), (1, 1_000_010, 1_000_017)]
    assert time.process_time() - start < 5


def test_ip_addresses_match_the_plain_pattern():
    rng = random.Random(3)
    plain = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3_000):
        text = "".join(rng.choice("12.. 3") for _ in range(rng.randrange(40)))
        want = [(1, *m.span()) for m in plain.finditer(text) if all(int(p) < 256 for p in m[0].split("."))]
        assert [s for s in rule_spans(text) if s[0] == 1] == want, text
