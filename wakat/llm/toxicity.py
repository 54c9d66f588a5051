"""Score texts for toxicity with a string kernel.

The kernel compares words by their subsequences of three letters, weighted down
for each letter skipped between them, so an insult keeps most of its likeness
when characters are put into it or left out.  A support vector machine is
trained in the space of a few hundred landmark words (Nyström approximation) and
then folded into one weight per subsequence, which makes scoring a table lookup.
A text is judged by its most toxic words, however long it is.

The words to learn from are found in labelled texts: those that toxic texts have far more
often than others, and clean words that are hard to tell from them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wakat.llm.labelled import labelled_texts
from wakat.llm.words import SPACES, slices, utf8

#: Places of the second and third letter after the first, with their weight.
DECAY = 0.6
SUBSEQUENCES = tuple((i, j, DECAY ** (j - 2)) for j in (2, 3, 4) for i in range(1, j))
TRIPLES = 1 << 15
_SPACE, _SKIP = 0, 255


def _letter_codes() -> np.ndarray:
    """a to z are 1 to 26, bytes of other letters share five codes, and what is
    neither letter nor space is skipped."""
    codes = np.full(256, _SKIP, np.uint8)
    codes[np.frombuffer(SPACES, np.uint8)] = _SPACE
    codes[ord("a"):ord("z") + 1] = codes[ord("A"):ord("Z") + 1] = np.arange(1, 27)
    codes[128:] = 27 + np.arange(128) % 5
    return codes


_CODES = _letter_codes()


@dataclass
class Letters:
    """Letters of several texts; ``word`` tells each letter's word and ``doc``
    each word's text.  Single letters in a row make one word."""

    codes: np.ndarray
    word: np.ndarray
    doc: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.bincount(self.word, minlength=len(self.doc))


def letters(texts: pa.Array) -> Letters:
    data, offsets = utf8(texts)
    codes = _CODES[data]
    keep = codes != _SKIP
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    codes = codes[keep]
    inside = codes != _SPACE
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    filled = offsets[:-1][np.diff(offsets) > 0]
    first[filled] = inside[filled]
    starts = np.flatnonzero(first)
    doc = np.searchsorted(offsets, starts, "right") - 1
    word = np.cumsum(first)[inside] - 1
    single = np.bincount(word, minlength=len(doc)) == 1
    opens = np.ones(len(doc), bool)
    opens[1:] = ~(single[1:] & single[:-1] & (doc[1:] == doc[:-1]))
    return Letters(codes[inside].astype(np.int32), (np.cumsum(opens) - 1)[word], doc[opens])


def _subsequences(x: Letters) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(first letter, triple, weight) of all subsequences within words."""
    pairs = {i: x.codes[:-i] * 32 + x.codes[i:] for i in (1, 2, 3)}
    for i, j, weight in SUBSEQUENCES:
        at = np.flatnonzero(x.word[:-j] == x.word[j:])
        yield at, pairs[i][at] * 32 + x.codes[at + j], weight


def _norms(sizes: np.ndarray) -> np.ndarray:
    """Length of a word's weight vector if no triple repeats; at least that of
    a four-letter word, so that scraps of text don't look like anything."""
    squares = sum(np.maximum(sizes - j, 0) * weight ** 2 for _, j, weight in SUBSEQUENCES)
    return np.sqrt(np.maximum(squares, 2 + 2 * DECAY ** 2))


def margins(x: Letters, weights: np.ndarray, bias: float) -> np.ndarray:
    """Signed distance of each word from the separating plane."""
    total = np.zeros(len(x.codes), np.float32)
    for at, triple, weight in _subsequences(x):
        total[at] += weight * weights[triple]
    return np.bincount(x.word, total, minlength=len(x.doc)) / _norms(x.sizes) + bias


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    slope: np.ndarray
    offset: float

    def text_features(self, texts: pa.Array) -> np.ndarray:
        """Each text's largest margin, and that of its second toxic-looking word."""
        x = letters(texts)
        value = np.clip(margins(x, self.weights, self.bias), -1.5, 1.5)
        top = np.full((len(texts), 2), -1.5)
        np.maximum.at(top[:, 0], x.doc, value)
        high = np.flatnonzero(value > -0.5)
        order = high[np.lexsort((-value[high], x.doc[high]))]
        second = order[1:][(x.doc[order[1:]] == x.doc[order[:-1]])
                           & np.concatenate([[True], x.doc[order[1:-1]] != x.doc[order[:-2]]])] if len(order) > 1 else order[:0]
        top[x.doc[second], 1] = value[second]
        return top

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.text_features(texts) @ self.slope + self.offset)))


_WORD = re.compile(r"[^\W\d_]+")


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words of three letters and more, each with one of the words before it,
    chosen by a hash: copies of a text choose the same."""
    for batch in slices(batches, "text"):
        found = []
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words, chosen = _WORD.findall(text.lower()), {}
            for before, word in set(zip(["", *words], words)):
                if len(word) > 2:
                    place = crc32(f"{before} {word}".encode())
                    chosen[word] = min(place, chosen.get(word, place))
            found.extend((word, place, toxic) for word, place in chosen.items())
        yield pa.RecordBatch.from_pylist([dict(zip(("word", "place", "toxic"), f)) for f in found], _EVIDENCE)


_EVIDENCE = pa.schema([("word", pa.string()), ("place", pa.int64()), ("toxic", pa.int32())])
#: How much likelier a word's texts must be under its own share of toxic ones than under
#: the usual share, as a natural logarithm.
MIN_EVIDENCE = 8.0


def _word_evidence(docs: DataFrame, share: float) -> DataFrame:
    """For each word, in how many toxic and clean texts it stands, copies counted once, and
    the evidence that it marks toxic ones (0 if it is no more frequent there).

    A quotation or a wrong label takes little from a word that many toxic texts have."""
    places = docs.mapInArrow(_contexts, "word string, place long, toxic int").groupBy("word", "place").agg(F.min("toxic").alias("toxic"))
    counts = places.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    own = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    gain = F.col("toxic") * F.log(own / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - own) / (1 - share))).otherwise(0)
    return counts.withColumn("evidence", F.when(own > share, gain).otherwise(0.0))


#: Words that clean texts have at least as often as toxic ones.
CLEAN = "clean > 0 and toxic <= clean"


def _likest_words(words: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """Words that come near the toxic side, with their margins."""
    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = letters(batch.column("word"))
            best = np.full(batch.num_rows, -np.inf)
            np.maximum.at(best, x.doc, margins(x, weights, bias))
            found = np.flatnonzero(best > -0.8)
            yield pa.RecordBatch.from_arrays([batch.column("word").take(pa.array(found)), pa.array(best[found])], ["word", "margin"])

    return words.select("word").mapInArrow(near, "word string, margin double")


def _kernel_rows(words: list[str]) -> tuple[Letters, np.ndarray]:
    x = letters(pa.array(words))
    return x, _norms(x.sizes)


def _fit_words(bad: list[str], good: list[str], landmarks: int = 300, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Weights per triple and bias of a machine that tells bad words from good."""
    marks = bad[:landmarks // 2] + good[:landmarks - min(len(bad), landmarks // 2)]
    x, norms = _kernel_rows(marks)
    table = np.zeros((TRIPLES, len(marks)), np.float32)
    for at, triple, weight in _subsequences(x):
        np.add.at(table, (triple, x.word[at]), weight / norms[x.word[at]])
    used = np.flatnonzero(table.any(axis=1))
    values, vectors = np.linalg.eigh((table[used].T @ table[used]).astype(float))
    kept = values > 1e-3 * values[-1]
    project = vectors[:, kept] / np.sqrt(values[kept])
    rows = []
    for k in range(0, len(bad) + len(good), 500):
        x, norms = _kernel_rows((bad + good)[k:k + 500])
        kernel = np.zeros((len(x.doc), len(marks)))
        for at, triple, weight in _subsequences(x):
            np.add.at(kernel, x.word[at], weight * table[triple])
        rows.append(np.concatenate([kernel / norms[:, None] @ project, np.ones((len(x.doc), 1))], axis=1))
    features = np.concatenate(rows)
    target = np.where(np.arange(len(features)) < len(bad), 1.0, -1.0)
    cost = np.where(target > 0, 0.5 / len(bad), 0.5 / len(good)) * 200
    # Newton steps on the squared hinge loss.
    plane = np.zeros(features.shape[1])
    ridge = np.append(np.ones(len(plane) - 1), 1e-6)
    for _ in range(rounds):
        active = target * (features @ plane) < 1
        own, c = features[active], cost[active]
        new = np.linalg.solve(own.T @ (own * c[:, None]) + np.diag(ridge) * 0.05, own.T @ (c * target[active]))
        if np.allclose(new, plane, atol=1e-7):
            break
        plane = (new + plane) / 2 if _ > 20 else new
    return (table @ (project @ plane[:-1])).astype(np.float32), float(plane[-1])


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    x1, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x1 @ w))
        w -= np.linalg.solve(x1.T @ (x1 * (p * (1 - p))[:, None]) + 0.05 * np.eye(len(w)), x1.T @ (p - y) + 0.05 * w)
    return w[:-1], float(w[-1])


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
          max_texts: int = 20_000, max_words: int = 3_000) -> ToxicityModel:
    """Fit a model on the rows of ``docs`` that ``labels`` marks 0 or 1.

    At most ``max_texts`` labels are used, chosen by a hash of the id, so that only
    their texts leave the scan; and at most ``max_words`` words of each kind.  Toxic
    words are those that toxic texts have far more often than others (``_word_evidence``).
    Without any, every text gets the share of toxic texts as its score."""
    rows = labelled_texts(docs, labels, doc_id, text, label, max_texts).withColumnRenamed("label", "toxic").persist()
    share = min(max(rows.agg(F.avg("toxic")).first()[0] or 0.0, 1e-6), 1 - 1e-6)
    evidence = _word_evidence(rows, share).persist()
    marks = (F.col("evidence") >= MIN_EVIDENCE) & (F.col("toxic") > 2 * F.col("clean"))
    bad = [r.word for r in evidence.where(marks).orderBy(F.desc("evidence"), "word").limit(max_words).collect()]
    good = [r.word for n, order in ((max_words // 2, F.desc("clean")), (max_words, F.xxhash64("word")))
            for r in evidence.where(CLEAN).orderBy(order, "word").limit(n).collect()]
    good = list(dict.fromkeys(good))
    if not bad or not good:
        evidence.unpersist()
        rows.unpersist()
        return ToxicityModel(np.zeros(TRIPLES, np.float32), 0.0, np.zeros(2), float(np.log(share / (1 - share))))
    # Clean words that the first machine takes for insults teach the second one.
    hard = _likest_words(evidence.where(CLEAN), *_fit_words(bad, good)).orderBy(F.desc("margin"), "word").limit(max_words).collect()
    evidence.unpersist()
    model = ToxicityModel(*_fit_words(bad, list(dict.fromkeys([*good, *(r.word for r in hard)]))), np.zeros(2), 0.0)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            top = model.text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(top[:, 0]), pa.array(top[:, 1]), batch.column("toxic")], ["a", "b", "toxic"])

    fitted = rows.mapInArrow(features, "a double, b double, toxic int").toPandas().to_numpy(float)
    rows.unpersist()
    model.slope, model.offset = _fit_logistic(fitted[:, :2], fitted[:, 2])
    return model


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The probability that a text is toxic; NULL counts as empty."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([shared.value.score(x.column(0)) for x in slices(iter([rows]), "text")] or [np.zeros(0)]))

    return scored(text)


def toxicity_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's toxicity; a third of the labels is held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = train(docs.where("not held_out"), labels)
    return (docs.select("doc_id", "held_out", toxicity("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
