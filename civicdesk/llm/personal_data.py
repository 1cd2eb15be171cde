"""Personal data in texts: e-mail and IP addresses, payment card and telephone numbers.

Fixed rules find the plain forms. A character tagger (a bidirectional LSTM with a
conditional random field), trained on labelled spans from the documents, adds
spans that the rules miss. Every kind has a digit or an ``@``, so only the
surroundings of these characters are tagged: overlapping windows score each
stretch, the scores are averaged by how central a character was, and one Viterbi
pass reconciles the whole stretch.

Positions are in characters from 0, ends exclusive. NULL and empty texts have no
spans. Where the documents have no labelled span at all, only the rules apply.
"""

from __future__ import annotations

import re
import string

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from civicdesk.llm.chain_crf import best_labels
from civicdesk.llm.span_tagger import SpanTagger, character_numbers

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
Span = tuple[int, int, int]  # kind, start, end

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match never begins inside a run of digits, so a long run is read once.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]")
_DIGITS = re.compile(r"[^0-9]")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    """Found from the ``@``, so a long run of letters is read once."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((0, start, free))
        at = text.find("@", max(at + 1, free))
    return found


def rule_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping spans of each kind, by kind and start."""
    found = _emails(text)
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    cards = ((m.span(), _DIGITS.sub("", m[0])) for m in _CARD.finditer(text))
    found += [(2, *span) for span, digits in cards if 16 <= len(digits) <= 19 and passes_luhn(digits)]
    return found + [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_DIGITS.sub("", m[0])) <= 15]


def stretches(text: str) -> list[tuple[int, int]]:
    """Where a window must look: up to half a window around each digit and ``@``."""
    merged: list[list[int]] = []
    for m in _SIGNS.finditer(text):
        start, end = max(0, m.start() - STRIDE), min(len(text), m.end() + STRIDE)
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return [tuple(m) for m in merged]


def _windows(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over one stretch, padded with spaces, and where they start."""
    starts = np.arange(0, max(len(numbers) - WINDOW, 0) + STRIDE, STRIDE)
    padded = np.concatenate([numbers, np.zeros(WINDOW + STRIDE, np.int64)])
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[starts], starts


_CENTRAL = (np.minimum(np.arange(WINDOW), WINDOW - 1 - np.arange(WINDOW)) + 1.0)[:, None]


def tagged_spans(model: SpanTagger, texts: list[str]) -> list[list[Span]]:
    """The model's spans in each text."""
    work = [(i, a, *_windows(character_numbers(text[a:b])), b - a) for i, text in enumerate(texts) for a, b in stretches(text)]
    found: list[list[Span]] = [[] for _ in texts]
    if not work:
        return found
    everything = np.concatenate([w for _, _, w, _, _ in work])
    scores = np.concatenate([model.scores(everything[k:k + 1024]) for k in range(0, len(everything), 1024)])
    at = 0
    for i, offset, windows, starts, length in work:
        total = np.zeros((starts[-1] + WINDOW, scores.shape[-1]))
        weight = np.zeros((len(total), 1))
        for start, score in zip(starts, scores[at:at + len(windows)]):
            total[start:start + WINDOW] += score * _CENTRAL
            weight[start:start + WINDOW] += _CENTRAL
        at += len(windows)
        labels = best_labels((total / weight)[:length], model.weights["steps"])
        kinds = np.where(labels > 0, (labels + 1) // 2, 0)
        edges = [0, *(np.flatnonzero((np.diff(kinds) != 0) | (labels[1:] % 2 == 1)) + 1), length]
        found[i] += [(int(kinds[a]) - 1, int(offset + a), int(offset + b)) for a, b in zip(edges, edges[1:]) if kinds[a]]
    return found


def labelled_windows(docs: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` windows of the documents with the label of each character, chosen by hash."""

    def cut(frames):
        for frame in frames:
            rows = []
            for text in frame["text"]:
                if not text or not _SIGNS.search(text):
                    continue
                labels = np.zeros(len(text) + 2 * WINDOW, np.uint8)
                for kind, start, end in rule_spans(text):
                    labels[start:end] = 2 * kind + 2
                    labels[start] = 2 * kind + 1
                for a, b in stretches(text):
                    windows, starts = _windows(character_numbers(text[a:b]))
                    for window, start in zip(windows, starts):
                        own = np.where(np.arange(WINDOW) < b - a - start, labels[a + start:a + start + WINDOW], 0)
                        rows.append((window.astype(np.uint8).tobytes(), own.astype(np.uint8).tobytes()))
            yield pd.DataFrame(rows, columns=["window", "labels"])

    rows = docs.select("text").mapInPandas(cut, "window binary, labels binary").orderBy(F.xxhash64("window"), "window").limit(most).collect()
    read = lambda k: np.array([np.frombuffer(r[k], np.uint8) for r in rows], np.int64).reshape(-1, WINDOW)
    return read(0), read(1)


def train_tagger(docs: DataFrame, *, most_windows: int = 3_000, **options) -> SpanTagger | None:
    windows, labels = labelled_windows(docs, most_windows)
    if not labels.any():
        return None
    model = SpanTagger(2 * len(KINDS) + 1)
    model.train(windows, labels, **options)
    return model


def find_personal_data(docs: DataFrame, model: SpanTagger | None) -> DataFrame:
    """``(doc_id, base, added)`` per row of ``docs(doc_id, text)``: spans of the rules, and more from the model."""
    span = "array<struct<kind:int,start:bigint,end:bigint>>"

    def search(frames):
        for frame in frames:
            texts = [t if t and _SIGNS.search(t) else "" for t in frame["text"]]
            base = [rule_spans(t) if t else [] for t in texts]
            more = tagged_spans(model, texts) if model else [[] for _ in texts]
            added = [[s for s in new if _SIGNS.search(t, s[1], s[2]) and not any(s[1] < e and b < s[2] for _, b, e in old)]
                     for t, new, old in zip(texts, more, base)]
            named = lambda spans: [[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in spans]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "base": named(base), "added": named(added)})

    return docs.select("doc_id", "text").mapInPandas(search, f"doc_id bigint, base {span}, added {span}")


def personal_data_spans(spark, tables: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = find_personal_data(docs, train_tagger(docs))
    names = F.array(*[F.lit(k) for k in KINDS])
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("bigint").alias(f"n_{KINDS[i]}")
    return found.select("doc_id", *map(count, range(len(KINDS))), F.sha2(text(F.col("base")), 256).alias("base_sha256"),
                        text(F.array_sort(F.concat("base", "added"))).alias("spans"))
