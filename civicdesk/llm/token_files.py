"""Token ids in binary files: one zstandard frame per document, one dictionary shared by all.

A data set is a folder with

* ``dictionary-<hash>.zdict``: a zstandard dictionary trained on the id arrays of some documents;
* ``*.ids``: one frame per document, in ascending document order within and between files;
* ``*.index``: for each such file, a NumPy archive of document ids, frame offsets and token counts;
* ``files``: a Parquet table with one row per finished file, in order, with its counts and the
  dictionary's hash. Only files listed there are read, so what a lost or repeated
  task left behind is never seen.

One short document is read by seeking to its frame. Ids are little-endian, of two
bytes where the vocabulary allows, else of four. The folder may lie in any file
system that PyArrow opens by its path.

NULL and empty texts have only the end id. Documents without an id come first, and
rows with equal ids are ordered by text.
"""

from __future__ import annotations

import hashlib
import io
import json
import os
import posixpath
import re
import uuid
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F
from tokenizers import Tokenizer

from civicdesk.llm.shared import Stage

TOKENIZER_FILE = "byte_bpe_50k.json"
DICTIONARY_BYTES = 64_000


def _open_folder(path: str):
    return fs.FileSystem.from_uri(path)


class _Ambiguous(Exception):
    """A piece begins or ends with white space, which the tokenizer may join to its neighbour's."""


class _Remembered(dict):
    """Results of a function. When full, those not asked for again since the last time it was full go."""

    def __init__(self, function, most: int):
        self.function, self.most, self.older = function, most, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class Encoder:
    """Encodes whole texts with a byte-level tokenizer, remembering the ids of space-separated pieces.

    Such a tokenizer splits a text before every single space between other
    characters, so pieces cut there have the same ids alone and in the text. A text
    with other white space next to a space is encoded in one go.
    """

    MOST_PIECES = 600_000
    LETTERS = "".join(c for c in map(chr, range(0x250)) if c.isalpha())

    def __init__(self, tokenizer_json: str, most_pieces: int = MOST_PIECES):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.pieces = _Remembered(self._piece, most_pieces)
        self.tails = _Remembered(self.encode_whole, most_pieces)
        rules = json.loads(tokenizer_json)
        splitter = rules["pre_tokenizer"] or {}
        # The plain byte-level splitter ends a word after its last letter, whatever follows.
        self.word = None
        if splitter.get("type") == "ByteLevel" and splitter.get("use_regex") and not rules["normalizer"]:
            self.word = re.compile(f"[{self.LETTERS}]+").match
            shown = self.tokenizer.pre_tokenizer.pre_tokenize_str
            self.space = shown(" a")[0][0][:-1]
            self.as_bytes = str.maketrans({c: shown(c)[0][0].removeprefix(self.space) for c in self.LETTERS})
            self.model = self.tokenizer.model

    def _piece(self, piece: str) -> bytes:
        """Ids of a piece with the space before it."""
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _Ambiguous
        word = self.word and self.word(piece)
        if not word:
            return self.encode_whole(" " + piece)
        if word.end() < len(piece):
            return self.pieces[word[0]] + self.tails[piece[word.end():]]
        tokens = self.model.tokenize(self.space + (piece if piece.isascii() else piece.translate(self.as_bytes)))
        return array(self.dtype.char, [t.id for t in tokens]).tobytes()

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            if not first or first[-1].isspace():
                raise _Ambiguous
            return self.encode_whole(first) + b"".join(map(self.pieces.__getitem__, rest))
        except _Ambiguous:
            return self.encode_whole(text)


@lru_cache(1)
def shared_encoder(tokenizer_json: str, most_pieces: int = Encoder.MOST_PIECES) -> Encoder:
    """The worker's own encoder, kept with its pieces from task to task."""
    return Encoder(tokenizer_json, most_pieces)


def train_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary for frames like ``samples``; too few of them serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES] or b"\0" * 8


def _sample(docs: DataFrame, size: int, longest: int) -> list[str]:
    """Beginnings of ``size`` documents chosen by hash: enough to train a dictionary on.

    Only documents with a low hash are compared, about four times as many as are taken,
    so what the tasks send doesn't grow with their number.
    """
    rows = max(docs.count(), 1)
    low = (2**64 - 1) * min(4 * size, rows) // rows - 2**63
    some = docs.where("length(text) > 0").select(F.xxhash64("doc_id", F.length("text")).alias("h"), F.substring("text", 1, longest).alias("text"))
    return [r.text for r in some.where(F.col("h") <= low).orderBy("h", "text").limit(size).collect()]


def write_token_files(docs: DataFrame, path: str, *, tokenizer: str | None = None, end_id: int = 2,
                      sample: int = 400, sample_chars: int = 8_000) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into a new data set at ``path``; returns its table of files.

    The dictionary is trained on the first ``sample_chars`` characters of
    ``sample`` documents; every document is encoded whole.
    """
    with open(tokenizer or posixpath.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        rules = f.read()
    encoder = Encoder(rules)
    dictionary = train_dictionary([encoder.encode(t) for t in _sample(docs, sample, sample_chars)])
    digest = hashlib.sha256(dictionary).hexdigest()
    store, folder = _open_folder(path)
    store.create_dir(folder, recursive=True)
    with store.open_output_stream(f"{folder}/dictionary-{digest[:16]}.zdict") as out:
        out.write(dictionary)

    def write(frames):
        store, folder = _open_folder(path)
        encoder = shared_encoder(rules)
        end = np.array([end_id], encoder.dtype).tobytes()
        pack = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)).compress
        number = TaskContext.get().partitionId()
        name = f"{number:06d}-{uuid.uuid4().hex[:12]}"
        ids, sizes, counts = [], [], []
        with store.open_output_stream(f"{folder}/{name}.ids") as out:
            for frame in frames:
                ids.append(frame["doc_id"].astype("Int64"))
                for text in frame["text"]:
                    data = encoder.encode(text) + end
                    packed = pack(data)
                    out.write(packed)
                    sizes.append(len(packed))
                    counts.append(len(data) // encoder.dtype.itemsize)
        if not sizes:
            store.delete_file(f"{folder}/{name}.ids")
            return
        known = pd.concat(ids)
        index = io.BytesIO()
        np.savez(index, doc_id=known.fillna(0).to_numpy(np.int64), has_id=known.notna().to_numpy(bool),
                 offset=np.concatenate(([0], np.cumsum(sizes))).astype(np.int64), tokens=np.array(counts, np.int64))
        with store.open_output_stream(f"{folder}/{name}.index") as out:
            out.write(index.getvalue())
        yield pd.DataFrame({"file": [number], "name": [name], "documents": [len(sizes)], "tokens": [sum(counts)],
                            "bytes": [sum(sizes)], "id_bytes": [encoder.dtype.itemsize], "dictionary": [digest]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(write, "file bigint, name string, documents bigint, tokens bigint, bytes bigint, id_bytes int, dictionary string") \
        .write.parquet(posixpath.join(path, "files"))
    return docs.sparkSession.read.parquet(posixpath.join(path, "files"))


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str, name: str, id_bytes: int, dictionary: str):
        store, folder = _open_folder(path)
        with store.open_input_stream(f"{folder}/{name}.index") as f:
            index = np.load(io.BytesIO(f.read()))
            self.doc_id, self.has_id, self.offset, self.tokens = (index[k] for k in ("doc_id", "has_id", "offset", "tokens"))
        with store.open_input_stream(f"{folder}/dictionary-{dictionary[:16]}.zdict") as f:
            known = f.read()
        if hashlib.sha256(known).hexdigest() != dictionary:
            raise ValueError(f"the dictionary of {name} has changed")
        self.unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(known)).decompress
        self.file = store.open_input_file(f"{folder}/{name}.ids")
        self.dtype = np.dtype(f"<u{id_bytes}")

    def __len__(self) -> int:
        return len(self.tokens)

    def ids(self, i: int) -> np.ndarray:
        start, end = self.offset[i:i + 2].tolist()
        self.file.seek(start)
        return np.frombuffer(self.unpack(self.file.read(end - start)), self.dtype)


def read_token_index(spark, path: str) -> DataFrame:
    """Per document of a data set, in order: doc_id, start, n_tokens and the checksum of its 32-bit ids."""
    files = spark.read.parquet(posixpath.join(path, "files"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(frames):
        for frame in frames:
            for row in frame.itertuples():
                source = TokenFile(path, row.name, row.id_bytes, row.dictionary)
                start = row.start + np.concatenate(([0], np.cumsum(source.tokens)[:-1]))
                checks = [zlib.crc32(source.ids(i).astype("<u4").tobytes()) for i in range(len(source))]
                yield pd.DataFrame({
                    "doc_id": pd.Series(source.doc_id, dtype="Int64").mask(~source.has_id),
                    "start": start, "n_tokens": source.tokens, "ids_crc32": np.array(checks, np.int64)})

    # A stated number, as Spark would put a table this small into one partition.
    spread = placed.select("file", "name", "id_bytes", "dictionary", "start").repartition(max(1, files.count()), "file")
    return spread.mapInPandas(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenize_to_files(docs: DataFrame, **options) -> DataFrame:
    """Write ``docs`` into a new data set below the checkpoint folder and read its index back."""
    path = posixpath.join(Stage(docs.sparkSession, "tokens").path, "ids")
    write_token_files(docs, path, **options)
    return read_token_index(docs.sparkSession, path)


def token_index(spark, tables: str) -> DataFrame:
    """Every document's place in the token files."""
    return tokenize_to_files(spark.read.parquet(f"{tables}/documents.parquet"))
