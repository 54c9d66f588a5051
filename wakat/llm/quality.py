"""Score texts for quality with a factorisation machine.

A text's features are its distinct words, hashed, and classes of its structure
statistics and metadata.  The machine weighs each feature and, through a short
vector per feature, each pair of features.  The sum over all pairs takes linear
time: half of the squared sum of the vectors less the sum of their squares.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from wakat.llm.labelled import labelled_texts
from wakat.llm.words import TOKENS, doc_of, per_doc, slices, split_words

WORD_BUCKETS, CLASSES, RANK = 1 << 16, 16, 8
STATISTICS = ("length", "word length", "capitals", "digits", "marks", "words with marks", "distinct words",
              "repeated neighbours", "line breaks", "distinct pairs")
_KIND = np.zeros((4, 256), bool)
for _row, _pattern in enumerate(("[A-Z]", "[0-9]", r"[!-/:-@\[-`{-~]", "\n")):
    _KIND[_row] = [bool(re.match(_pattern, chr(b))) and b < 128 for b in range(256)]


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


@dataclass
class Features:
    """Feature numbers with their weights, row after row."""

    index: np.ndarray
    value: np.ndarray
    docs: np.ndarray


def features(texts: pa.Array, metadata: np.ndarray) -> Features:
    """``metadata`` holds a column of numbers per field; missing ones are NaN."""
    words = split_words(texts, TOKENS)
    n, rows, count = len(texts), doc_of(words.docs), np.diff(words.docs)
    order = np.lexsort((words.hashes, rows))
    new = np.ones(len(order), bool)
    new[1:] = (words.hashes[order[1:]] != words.hashes[order[:-1]]) | (rows[order[1:]] != rows[order[:-1]])
    distinct, doc = words.hashes[order[new]], rows[order[new]]
    sizes = np.bincount(doc, minlength=n)
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    offsets = np.concatenate([[0], ends])
    length = np.diff(offsets)
    capitals, digits, marks, breaks = (per_doc(offsets, kind[words.data]) for kind in _KIND)
    marked = _KIND[2][words.data[words.end - 1]] if len(words.end) else np.zeros(0, bool)
    again = np.zeros(len(words.hashes), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])
    statistics = np.column_stack([
        np.log2(length + 1) / 20, _share(length, count) / 20, _share(capitals, length), _share(digits, length) * 4,
        _share(marks, length) * 3, _share(per_doc(words.docs, marked), count), _share(sizes, count),
        _share(per_doc(words.docs, again), count), _share(breaks, length) * 50, _share(capitals, count) / 4,
        np.log2(np.maximum(metadata, 0) + 1) / 20])
    fields = statistics.shape[1]
    classes = np.where(np.isnan(statistics), CLASSES - 1, np.clip(np.nan_to_num(statistics) * (CLASSES - 1), 0, CLASSES - 2)).astype(np.int64)
    classes += WORD_BUCKETS + np.arange(fields) * CLASSES
    at = np.concatenate([doc, np.repeat(np.arange(n), fields)])
    order = np.argsort(at, kind="stable")
    index = np.concatenate([(distinct % np.uint64(WORD_BUCKETS)).astype(np.int64), classes.ravel()])[order]
    value = np.concatenate([1 / np.sqrt(sizes[doc]), np.full(n * fields, 0.5)])[order].astype(np.float32)
    return Features(index, value, np.concatenate([[0], np.cumsum(sizes + fields)]))


@dataclass
class FactorisationMachine:
    """``table`` has for each feature its weight and then its vector."""

    table: np.ndarray
    bias: float

    def sums(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """Each row's raw score and the sum of its features' vectors."""
        own = self.table[x.index] * x.value[:, None]
        total = np.add.reduceat(own, x.docs[:-1])
        squares = np.add.reduceat(np.square(own[:, 1:]).sum(axis=1), x.docs[:-1])
        return self.bias + total[:, 0] + (np.square(total[:, 1:]).sum(axis=1) - squares) / 2, total[:, 1:]

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.sums(x)[0], -40, 40)))


def fit(x: Features, y: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.1) -> FactorisationMachine:
    """Minimise the log loss with Adagrad steps over small batches."""
    rng = np.random.default_rng(7)
    size = int(x.index.max()) + 1
    table = np.concatenate([np.zeros((size, 1)), rng.normal(0, 0.05, (size, RANK))], axis=1).astype(np.float32)
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    machine, seen = FactorisationMachine(table, float(np.log(share / (1 - share)))), np.full_like(table, 1e-2)
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for rows in np.split(order, range(batch, len(order), batch)):
            spans = [np.arange(x.docs[r], x.docs[r + 1]) for r in rows]
            docs = np.concatenate([[0], np.cumsum([len(s) for s in spans])])
            at = np.concatenate(spans)
            own = Features(x.index[at], x.value[at], docs)
            raw, total = machine.sums(own)
            error = ((1 / (1 + np.exp(-np.clip(raw, -40, 40))) - y[rows]) / len(rows)).astype(np.float32)
            doc, value = doc_of(docs), own.value[:, None]
            step = np.concatenate([value, value * (total[doc] - machine.table[own.index, 1:] * value)], axis=1) * error[doc][:, None]
            used, place = np.unique(own.index, return_inverse=True)
            gradient = np.column_stack([np.bincount(place, step[:, k], len(used)) for k in range(RANK + 1)]) + 1e-5 * machine.table[used]
            seen[used] += gradient ** 2
            machine.table[used] -= rate * gradient / np.sqrt(seen[used])
            machine.bias -= rate * float(error.sum())
    return machine


def _metadata(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    columns = [batch.column(name).cast(pa.float64()).to_numpy(zero_copy_only=False) for name in names]
    return np.column_stack(columns) if names else np.zeros((batch.num_rows, 0))


def _columns(docs: DataFrame, text: str, metadata: list[str]) -> list:
    return [F.col(text).alias("text"), *(F.col(m).cast("double").alias(f"m{k}") for k, m in enumerate(metadata))]


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
          metadata: tuple[str, ...] = (), max_texts: int = 8_000) -> FactorisationMachine:
    """Fit on the rows of ``docs`` that ``labels`` marks 0 or 1, at most
    ``max_texts``, chosen by a hash of the id.  Without labels every text scores
    one half."""
    names = [f"m{k}" for k in range(len(metadata))]
    rows = labelled_texts(docs, labels, doc_id, text, label, max_texts, metadata).select("text", *names, "label")

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x = features(batch.column("text"), _metadata(batch, names))
            spans = pa.array(x.docs, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(spans, pa.array(x.index, pa.int32())),
                 pa.ListArray.from_arrays(spans, pa.array(x.value)), batch.column("label")], ["index", "value", "label"])

    found = rows.mapInArrow(extracted, "index array<int>, value array<float>, label int").toArrow().combine_chunks()
    if not found.num_rows:
        return FactorisationMachine(np.zeros((WORD_BUCKETS + CLASSES * 64, RANK + 1), np.float32), 0.0)
    index, value = (found.column(c).combine_chunks() for c in ("index", "value"))
    x = Features(index.flatten().to_numpy().astype(np.int64), value.flatten().to_numpy(),
                 np.concatenate([[0], np.cumsum(pc.list_value_length(index).to_numpy())]))
    machine = fit(x, found.column("label").to_numpy())
    table = np.zeros((WORD_BUCKETS + CLASSES * (len(STATISTICS) + len(metadata)), RANK + 1), np.float32)
    table[:len(machine.table)] = machine.table
    return FactorisationMachine(table, machine.bias)


def quality(docs: DataFrame, machine: FactorisationMachine, doc_id: str = "doc_id", text: str = "text",
            metadata: tuple[str, ...] = ()) -> DataFrame:
    """The id and the score of each row: the probability of label 1.  NULL texts
    count as empty; missing metadata is a class of its own."""
    shared, names = docs.sparkSession.sparkContext.broadcast(machine), [f"m{k}" for k in range(len(metadata))]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            score = shared.value.score(features(batch.column("text"), _metadata(batch, names)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(score.astype(float))], [doc_id, "score"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("id"), *_columns(docs, text, list(metadata))).mapInArrow(scored, f"`{doc_id}` {kind}, score double")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality; a fifth of the labels is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    machine = train(docs.where(~held_out), labels, metadata=("n_chars",))
    return quality(docs, machine, metadata=("n_chars",)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
