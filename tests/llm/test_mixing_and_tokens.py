"""Source mixing and token files. All texts are made up."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicdesk.llm.mixing import mix_sources, poisson_steps
from civicdesk.llm.token_files import TOKENIZER_FILE, Encoder, TokenFile, read_token_index, write_token_files


def test_mix_reaches_its_weights(spark):
    docs = spark.range(9000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some text "), F.col("id")).alias("text"),
        F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 == 8, "small").alias("source"), F.lit(1).alias("key"))
    mixed = mix_sources(docs, {"big": 1, "small": 1})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"} and all(abs(n - 4500) < 250 for n in counts.values())
    again = mix_sources(docs, {"big": 1, "small": 1})
    assert mixed.exceptAll(again).count() == 0 and mixed.columns == [*docs.columns, "copy"]
    tempered = {r.source: r["count"] for r in mix_sources(docs).groupBy("source").count().collect()}
    assert None in tempered and tempered["big"] > tempered["small"] > 900
    assert mix_sources(docs.limit(0)).count() == 0


def test_poisson_distribution(spark):
    row = spark.range(1).select(poisson_steps(F.lit(2.0)).alias("a"), poisson_steps(F.lit(900.0)).alias("b"), poisson_steps(F.lit(0.0)).alias("c")).first()
    assert row.a[:3] == pytest.approx([np.exp(-2), 3 * np.exp(-2), 5 * np.exp(-2)]) and row.a[-1] == pytest.approx(1)
    assert row.b[-1] == pytest.approx(1) and row.b[900] == pytest.approx(0.509, abs=0.01) and row.c is None


TEXTS = ["Plain words, here.", "", None, " lead and trail ", "two  spaces\n\n next\tline \n", "naïve café 😀 'tis", "x" * 5000,
         "end<|endoftext|> mark", "a b  c", "don't stop\nnow", "\n", " "]


def test_pieces_encode_like_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        rules = f.read()
    encoder, plain = Encoder(rules), Tokenizer.from_str(rules)
    for text in TEXTS:
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_files_round_trip(spark, scratch):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    rows = [(50 - i, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (7, "b"), (7, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    files = write_token_files(docs, scratch + "/ids")
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = [tuple(r) for r in read_token_index(spark, scratch + "/ids").orderBy("start").collect()]
    assert got == want
    last = files.orderBy(F.desc("file")).first()
    one = TokenFile(scratch + "/ids", last["name"], last.id_bytes, last.dictionary)
    assert one.ids(len(one) - 1).tolist() == plain.encode(TEXTS[0], add_special_tokens=False).ids + [2]


def test_empty_table(spark, scratch):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    write_token_files(docs, scratch + "/none")
    assert read_token_index(spark, scratch + "/none").count() == 0


def test_words_with_marks_and_forgotten_pieces_encode_like_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        encoder = Encoder(f.read())
    encoder.pieces.most = 3
    texts = ["we don't, 'tis x's end.\nNext ªb x²y ÀÉ ß1a", "a <|endoftext|>b c<|endoftext|>", "ǅa ʼn áb _a a_b c­d", "one two three one two four one"]
    for text in texts * 2:
        assert encoder.encode(text) == encoder.encode_whole(text)
