"""SentencePiece encoding and decoding with a table of distinct words.

No piece of the usual vocabularies crosses from a word to the white-space
marker after it, so a word with the markers before it is segmented the same way
in every text.  Each task keeps a table of the distinct marked words that it has
segmented; a text's ids are its words' ids in order.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wakat.llm.words import slices

MARKER = "▁"
_MARKED_WORDS = re.compile(" +[^ ]*")


def cuts_at_markers(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether words can be segmented apart: text is taken as it is, with one
    marker put before it, and no piece has a marker after another character."""
    sample = " ﬁ  A\t①\n "
    return (model.decode(model.encode(sample)) == sample
            and not any(MARKER in piece.lstrip(MARKER) for piece in map(model.id_to_piece, range(len(model)))))


class WordTable(dict):
    """Ids of marked words as little-endian 32-bit integers, made when first
    asked for.  The table is emptied when full, so its memory is bounded."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor, size: int = 100_000):
        super().__init__()
        self.model, self.size = model, size

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.size:
            self.clear()
        # The model itself puts one marker before each text.
        ids = np.array(self.model.encode(word[1:]) if word != " " else [self.model.piece_to_id(MARKER)], "<u4").tobytes()
        if len(word) < 100:
            self[word] = ids
        return ids


class Codec:
    """Encodes and decodes texts with one model and its table of words."""

    def __init__(self, proto: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=proto)
        self.table, self.apart = WordTable(model), cuts_at_markers(model)
        self.first, self.last = (np.array([i], "<u4").tobytes() for i in (model.bos_id(), model.eos_id()))
        self.pieces = [b"" if model.is_control(i) else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                       else model.id_to_piece(i).replace(MARKER, " ").encode() for i in range(len(model))]

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if not text:
            return self.first + self.last
        if not self.apart:
            return self.first + np.array(self.model.encode(text), "<u4").tobytes() + self.last
        words = _MARKED_WORDS.findall(" " + text.replace(MARKER, " "))
        return b"".join([self.first, *map(self.table.__getitem__, words), self.last])

    def decode(self, ids: bytes | None) -> str | None:
        if ids is None:
            return None
        row = np.frombuffer(ids, "<u4")
        if self.apart and not (row == self.model.unk_id()).any():
            try:
                return b"".join([self.pieces[i] for i in row.tolist()])[1:].decode()
            except UnicodeDecodeError:
                pass
        return self.model.decode(row.tolist())


def _read(model_file: str) -> bytes:
    with open(model_file, "rb") as f:
        return f.read()


def encode(text: Column | str, model_file: str) -> Column:
    """The ids of a text with begin and end ids, as little-endian unsigned
    32-bit integers in one binary value.  NULL counts as empty."""
    proto = _read(model_file)

    @F.pandas_udf("binary")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(proto)
        for series in texts:
            yield series.map(codec.encode, na_action=None)

    return encoded(text)


def decode(ids: Column | str, model_file: str) -> Column:
    """The text of ids made by ``encode``; NULL for NULL."""
    proto = _read(model_file)

    @F.pandas_udf("string")
    def decoded(values: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(proto)
        for series in values:
            yield series.map(codec.decode, na_action=None)

    return decoded(ids)


def encode_and_check(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``text`` replaced by its ids (see ``encode``), a digest of the text
    decoded from them, and whether that is the text: columns ids, decoded_sha256 and exact.

    Both ways are gone in one Python worker for each task, a few megabytes of text at a
    time.  NULL counts as empty; repeated rows are treated alike; columns of ``docs`` named
    like the new ones are replaced."""
    proto, names = _read(model_file), ("ids", "decoded_sha256", "exact")
    others = [c for c in docs.columns if c not in (text, *names)]
    schema = docs.select(*others, F.lit(b"").alias("ids"), F.lit("").alias("decoded_sha256"), F.lit(True).alias("exact")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(proto)
        for batch in slices(batches, text):
            ids, digests, exact = [], [], []
            for value in batch.column(text):
                value = value.as_py() or ""
                ids.append(codec.encode(value))
                back = codec.decode(ids[-1])
                digests.append(hashlib.sha256(back.encode()).hexdigest())
                exact.append(back == value)
            columns = [pa.array(ids, pa.binary()), pa.array(digests, pa.string()), pa.array(exact, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), *columns], names=[*others, *names])

    return docs.select(*others, text).mapInArrow(run, schema)


def round_trip_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's number of ids with digests of the ids and of the text
    decoded from them."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = encode_and_check(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), model_file)
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), "decoded_sha256")
