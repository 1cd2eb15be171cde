"""The source audit against exact sums in Python. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from civicdesk.llm import source_divergence
from civicdesk.llm.source_divergence import audit_sources, terms_of

DDL = "text string, lang string, source string, share int, block int"


def words(text):
    return re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(rows, least_docs, top):
    rows = [(text, lang or "", source or "") for text, lang, source in rows]
    out = set()
    for lang in {r[1] for r in rows}:
        docs = Counter(t for text, l, _ in rows if l == lang for t in set(words(text)))
        kept = {t for t, n in docs.items() if n >= least_docs}

        def shares(source):
            n = Counter(t for text, l, s in rows if l == lang and source in (None, s) for t in words(text) if t in kept)
            return n, {t: 1 + 10**9 * (n[t] + 5) // (sum(n.values()) + 5 * len(kept)) for t in kept}

        sources = {r[2] for r in rows if r[1] == lang}
        by_source, whole = {s: shares(s) for s in sources}, shares(None)[1]
        rank = lambda items: enumerate(sorted(items, key=lambda x: (-x[1], x[0].encode())), 1)
        for s, (n, p) in by_source.items():
            pairs = [(o, sum(abs(p[t] - q[t]) for t in kept)) for o, (_, q) in by_source.items() if o != s]
            out |= {(lang, s, "pair", item, value, i) for i, (item, value) in rank(pairs)}
            terms = [(t, p[t] - whole[t]) for t in kept if n[t] and p[t] > whole[t]]
            out |= {(lang, s, "term", item, value, i) for i, (item, value) in rank(terms) if i <= top}
    return out


@pytest.mark.parametrize("sources, terms, counts", [(32, 4096, 300_000), (2, 5, 10)])
def test_audit_matches_brute_force(spark, monkeypatch, sources, terms, counts):
    for name, value in [("SOURCES_PER_BLOCK", sources), ("TERMS_PER_BLOCK", terms), ("MOST_COUNTS", counts)]:
        monkeypatch.setattr(source_divergence, name, value)
    rng = random.Random(8)
    vocabulary = [f"{a}{b}" for a in "abcdeé" for b in ["x", "Y", "ß", "日"]] + ["Éa", "éa"]
    rows = []
    for i in range(250):
        source = rng.choice(["a", "a", "a", "b", "c", "d", "é", None])
        some = vocabulary[:12] if source == "a" else vocabulary
        rows.append(("-".join(rng.choice(some) for _ in range(rng.randrange(12))), rng.choice(["en", "en", None]), source))
    rows += [(None, "en", "no text"), ("", "xx", "alone"), ("rare words", "yy", "p"), (None, "yy", "q"), rows[0], rows[0]]
    got = audit_sources(spark.createDataFrame([(*r, 1, 2) for r in rows], DDL), least_docs=6, top_terms=5).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == brute_force(rows, 6, 5)


def test_no_documents(spark):
    assert audit_sources(spark.createDataFrame([], DDL)).count() == 0


def test_terms_match_their_pattern():
    rng = random.Random(1)
    for _ in range(300):
        text = "".join(chr(rng.choice([rng.randrange(128), rng.randrange(0x3000)])) for _ in range(30))
        assert [t.decode() for t in terms_of(text)] == words(text)
