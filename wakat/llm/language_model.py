"""Score texts with a hidden Markov language model.

Frequent words are symbols of their own; other words are grouped into classes by
how they end.  Latent states emit symbols, and a word of a class is drawn by its
smoothed count.  Baum-Welch counts are summed over all partitions of all training
texts.  A text's likelihood is exact: forward matrices of short segments are
computed side by side and then multiplied in order, so long texts cost no more per
word than short ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wakat.llm.words import TOKENS, Words, doc_of, per_doc, slices, split_words
from wakat.session import run_folder

STATES, OWN, CLASSES, SEGMENT = 4, 256, 256, 64
SYMBOLS = OWN + CLASSES
#: The key and symbol of a text's end.
END = 0
#: Counts that every task holds; rarer words are joined.
COMMON = 400_000


def keys(words: Words) -> np.ndarray:
    """Word hashes with the word's class in their top eight bits."""
    if not len(words.hashes):
        return np.zeros(0, np.int64)
    last = words.values[words.end - 1]
    before = np.where(words.end - words.begin > 1, words.values[np.maximum(words.end - 2, 0)], 0)
    return ((words.hashes >> np.uint64(8)) | ((last * np.uint64(31) + before) % np.uint64(CLASSES) << np.uint64(56))).view(np.int64)


def class_of(key: np.ndarray) -> np.ndarray:
    return (key.view(np.uint64) >> np.uint64(56)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counts(found: list) -> pa.RecordBatch:
        key, n = np.unique(np.concatenate(found), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], ["key", "n"])

    found: list[np.ndarray] = []
    for batch in slices(batches, "text"):
        found.append(keys(split_words(batch.column("text"), TOKENS)))
        if sum(map(len, found)) > 3_000_000:
            yield counts(found)
            found = []
    if found:
        yield counts(found)


@dataclass
class Segments:
    """Texts cut into segments, longest first.  ``symbols[t, i]`` is the t-th
    symbol of segment i; ``active[t]`` segments are longer than t; ``chain[j]``
    are each text's j-th segments, texts with most segments first."""

    symbols: np.ndarray
    active: np.ndarray
    chain: list[np.ndarray]
    texts: np.ndarray


def segments(symbols: np.ndarray, docs: np.ndarray) -> Segments:
    length = np.diff(docs)
    parts = -(-length // SEGMENT)
    doc = np.repeat(np.arange(len(length)), parts)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = docs[doc] + place * SEGMENT
    size = np.minimum(docs[doc + 1] - begin, SEGMENT)
    order = np.argsort(-size, kind="stable")
    at = np.minimum(begin[order] + np.arange(SEGMENT)[:, None], len(symbols) - 1)
    spot = np.empty(len(order), np.int64)
    spot[order] = np.arange(len(order))
    texts = np.argsort(-parts, kind="stable")
    firsts = (np.cumsum(parts) - parts)[texts]
    chain = [spot[firsts[:np.count_nonzero(parts > j)] + j] for j in range(int(parts.max(initial=0)))]
    return Segments(symbols[at], np.array([np.count_nonzero(size > t) for t in range(SEGMENT)]), chain, texts)


@dataclass
class MarkovModel:
    """``start`` is the state before a text's first word."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def _forward(self, x: Segments) -> tuple[np.ndarray, np.ndarray]:
        """Each segment's matrix from the state before it to its last one."""
        n = x.symbols.shape[1]
        matrix, scale = np.tile(np.eye(STATES), (n, 1, 1)), np.zeros(n)
        emits = np.ascontiguousarray(self.emits.T)
        for t, k in enumerate(x.active.tolist()):
            if not k:
                break
            matrix[:k] = (matrix[:k].reshape(-1, STATES) @ self.moves).reshape(k, STATES, STATES) * emits[x.symbols[t, :k]][:, None]
            if t % 8 == 7 or t == SEGMENT - 1:
                total = matrix[:k].sum(axis=(1, 2))
                matrix[:k] /= total[:, None, None]
                scale[:k] += np.log(total)
        return matrix, scale

    def _enter(self, x: Segments, matrix: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The state before each segment, and each text's log-likelihood."""
        before, total = np.zeros((len(matrix), STATES)), np.zeros(len(x.texts))
        state = np.tile(self.start, (len(x.texts), 1))
        for at in x.chain:
            k = len(at)
            before[at] = state[:k]
            new = np.einsum("ij,ijk->ik", state[:k], matrix[at])
            norm = new.sum(axis=1)
            state[:k] = new / norm[:, None]
            total[:k] += np.log(norm) + scale[at]
        result = np.empty_like(total)
        result[x.texts] = total
        return before, result

    def log_likelihood(self, x: Segments) -> np.ndarray:
        return self._enter(x, *self._forward(x))[1]

    def expected(self, x: Segments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions over the texts."""
        matrix, scale = self._forward(x)
        before, _ = self._enter(x, matrix, scale)
        n, emits = len(matrix), np.ascontiguousarray(self.emits.T)
        after, state = np.ones((n, STATES)), np.ones((len(x.texts), STATES))
        for at in reversed(x.chain):
            k = len(at)
            after[at] = state[:k]
            new = np.einsum("ijk,ik->ij", matrix[at], state[:k])
            state[:k] = new / new.sum(axis=1, keepdims=True)
        start = self.start * state
        start = (start / start.sum(axis=1, keepdims=True)).sum(axis=0)
        steps = [before]
        for t, k in enumerate(x.active.tolist()):
            new = (steps[-1][:k] @ self.moves) * emits[x.symbols[t, :k]]
            steps.append(new / new.sum(axis=1, keepdims=True))
        moves, emitted = np.zeros((STATES, STATES)), np.zeros((STATES, SYMBOLS))
        for t in range(SEGMENT - 1, -1, -1):
            k = int(x.active[t])
            seen = emits[x.symbols[t, :k]] * after[:k]
            both = (steps[t][:k] @ self.moves) * seen
            norm = both.sum(axis=1, keepdims=True)
            moves += (steps[t][:k] / norm).T @ seen
            for s in range(STATES):
                emitted[s] += np.bincount(x.symbols[t, :k], both[:, s] / norm[:, 0], SYMBOLS)
            new = seen @ self.moves.T
            after[:k] = new / new.sum(axis=1, keepdims=True)
        return start, moves * self.moves, emitted


def _normal(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def first_guess(counts: np.ndarray) -> MarkovModel:
    """States that stay put and emit each symbol nearly as often as it occurs."""
    rng = np.random.default_rng(5)
    return MarkovModel(np.full(STATES, 1 / STATES), _normal(np.eye(STATES) * STATES + 1),
                       _normal((counts + 1) * np.exp(rng.normal(0, 0.7, (STATES, SYMBOLS)))))


def _read_symbols(batch: pa.RecordBatch) -> Segments:
    ends = np.concatenate([[0], np.cumsum(batch.column("symbols").to_pandas().str.len().to_numpy(np.int64) // 2)])
    return segments(np.frombuffer(b"".join(batch.column("symbols").to_pylist()), np.uint16), ends)


def _improve(model: MarkovModel, encoded: DataFrame) -> MarkovModel:
    """One round of Baum-Welch over all rows."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES * (1 + STATES + SYMBOLS))
        for batch in slices(batches, "symbols"):
            total += np.concatenate([x.ravel() for x in shared.value.expected(_read_symbols(batch))])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    sums = encoded.select("symbols").mapInArrow(expected, "place long, value double").groupBy("place").agg(F.sum("value")).toPandas()
    total = np.zeros(STATES * (1 + STATES + SYMBOLS))
    total[sums.iloc[:, 0]] = sums.iloc[:, 1]
    start, moves, emits = np.split(total, [STATES, STATES * (1 + STATES)])
    return MarkovModel(_normal(start + 0.1), _normal(moves.reshape(STATES, -1) + 0.1), _normal(emits.reshape(STATES, -1) + 0.01))


def score(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text", rounds: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id; ``training``, whether the model learns
    from it; n_tokens with the end; n_known, tokens found in training texts;
    train_tokens; base_score, the log10 probability by single smoothed counts; and
    score, that by the hidden Markov model.

    Tokens are runs without white space, with A-Z lowered.  NULL and empty texts
    have only an end.  Without training rows all tokens are unknown."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "language-model")
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    rows.where("training").select("text").mapInArrow(_counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    texts = rows.where("training").count()
    level = F.floor(F.log2("n") * 8).cast("int")
    levels = counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect()
    held = np.cumsum([r.words for r in levels])
    lowest = next((r.level for r, below in zip(reversed(levels), held[::-1]) if below <= COMMON), 10_000)
    common = counts.where(level >= lowest).toPandas().sort_values("key")
    key, n = common["key"].to_numpy(np.int64), common["n"].to_numpy(np.int64)
    own = np.sort(np.argsort(-n, kind="stable")[:OWN - 1])
    symbol = np.full(len(key), -1)
    symbol[own] = 1 + np.arange(len(own))
    in_class = F.shiftrightunsigned("key", 56).cast("int")
    sums = counts.groupBy(in_class.alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    total, words = np.zeros(CLASSES), np.zeros(CLASSES)
    total[sums["class"]], words[sums["class"]] = sums["n"], sums["words"]
    train_tokens, vocabulary = int(total.sum()) + texts, int(words.sum()) + (texts > 0)
    np.subtract.at(total, class_of(key[own]), n[own])
    np.subtract.at(words, class_of(key[own]), 1)
    by_symbol = np.zeros(SYMBOLS)
    by_symbol[END], by_symbol[1:1 + len(own)], by_symbol[OWN:] = texts, n[own], total
    # One more for all words of the class that training texts lack.
    shared = spark.sparkContext.broadcast((key, n, symbol, np.log10(total + words + 1)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, n, symbol, class_size = shared.value
        logs = np.log10(n + 1)
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), TOKENS)
            own, size = keys(words), np.diff(words.docs)
            at = np.minimum(np.searchsorted(key, own), max(len(key) - 1, 0))
            known = key[at] == own if len(key) else np.zeros(len(own), bool)
            log = np.zeros(len(own))
            log[known] = logs[at[known]]
            sign = OWN + class_of(own)
            alone = known.copy()
            alone[known] = symbol[at[known]] > 0
            sign[alone] = symbol[at[alone]]
            drawn = np.where(alone, 0, log - class_size[class_of(own)])
            signs = np.insert(sign.astype(np.uint16), words.docs[1:], END)
            docs = words.docs + np.arange(len(words.docs))
            rare = np.concatenate([[0], np.cumsum(~known)])[words.docs]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("training"), pa.array(size + 1), pa.array(per_doc(words.docs, known)),
                 pa.array(per_doc(words.docs, log)), pa.array(per_doc(words.docs, drawn)),
                 pa.array([signs[a:b].tobytes() for a, b in zip(docs[:-1], docs[1:])], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(own[~known]))],
                ["id", "training", "n_tokens", "known", "logs", "drawn", "symbols", "rare"])

    kind = docs.schema[doc_id].dataType.simpleString()
    (rows.mapInArrow(encode, f"id {kind}, training boolean, n_tokens long, known long, logs double, drawn double, symbols binary, rare array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/encoded"))
    encoded = spark.read.parquet(f"{folder}/encoded")
    model = first_guess(by_symbol)
    for _ in range(rounds if texts else 0):
        model = _improve(model, encoded.where("training"))
    final = spark.sparkContext.broadcast(model)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "symbols"):
            value = final.value.log_likelihood(_read_symbols(batch)) / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(value)], [*batch.schema.names[:-1], "path"])

    scored = encoded.drop("rare").select("row", "id", "training", "n_tokens", "known", "logs", "drawn", "symbols").mapInArrow(
        likelihood, f"row long, id {kind}, training boolean, n_tokens long, known long, logs double, drawn double, path double")
    rare = (encoded.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
            .join(counts.where(level < lowest), "key").groupBy("row")
            .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs")))
    or_zero = lambda c: F.coalesce(c, F.lit(0))
    end_known, end_log = int(texts > 0), float(np.log10(texts + 1))
    base = F.col("logs") + or_zero("rare_logs") + end_log - F.col("n_tokens") * float(np.log10(train_tokens + vocabulary + 1))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(doc_id), "training", "n_tokens", (F.col("known") + or_zero("rare_known") + end_known).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
        (F.col("path") + F.col("drawn") + or_zero("rare_logs")).alias("score"))


def likelihood_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's likelihood; a seventh of the documents is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score(docs, ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
