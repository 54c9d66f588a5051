"""Find passages of benchmark items in documents.

Every run of words as long as an item is a window.  Windows with too many word
pairs that no item has cannot be similar enough and are skipped.  The others get
a 64-bit SimHash of their words.  Fingerprints are cut into four blocks: two that
differ in at most ``RADIUS`` bits differ in at most a quarter of that in one
block, so looking up the blocks finds every window within the radius.  Windows
found are then compared with the item by their runs of words, weighted by how
often each occurs.  A text shorter than an item is one window for it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wakat.llm.words import doc_of, rolling, slices, split_words

RADIUS, BLOCKS = 19, 4
_BITS = np.arange(64, dtype=np.uint64)
#: Items held by a task at once; larger benchmarks take several passes.
ITEMS_PER_PASS = 20_000


def _fingerprints(counts: np.ndarray, size: int) -> np.ndarray:
    """SimHash from the number of words with each bit set."""
    return np.packbits(2 * counts > size, axis=1, bitorder="little").view(np.uint64)[:, 0]


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """For each word, the number of earlier words with each bit set."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def _near_values(blocks: np.ndarray) -> np.ndarray:
    """Marks the 16-bit values within a block's share of the radius."""
    values = np.arange(1 << 16, dtype=np.uint16)
    near = np.zeros(1 << 16, bool)
    for b in np.unique(blocks):
        near |= np.bitwise_count(values ^ b) <= RADIUS // BLOCKS
    return near


class ItemIndex:
    """Items grouped by their number of words."""

    def __init__(self, ids: list, texts: list, threshold: float, shingle: int):
        words = split_words(pa.array(texts, pa.string()))
        self.threshold, self.known, self.sizes = threshold, np.zeros(1 << 20, bool), {}
        self.known[rolling(words.hashes, 2) & np.uint64(0xFFFFF)] = True
        by_size: dict[int, list] = {}
        for k, item in enumerate(ids):
            own = words.hashes[words.docs[k]:words.docs[k + 1]]
            if len(own):
                by_size.setdefault(len(own), []).append((item, own))
        for size, items in by_size.items():
            run = min(shingle, size)
            prints = np.array([_fingerprints(_bit_sums(own)[-1:], size)[0] for _, own in items], np.uint64)
            blocks = prints.view(np.uint16).reshape(-1, BLOCKS)
            runs = size - run + 1
            self.sizes[size] = {
                "run": run, "ids": [item for item, _ in items], "prints": prints,
                "near": [_near_values(blocks[:, b]) for b in range(BLOCKS)],
                "shingles": [Counter(rolling(own, run).tolist()) for _, own in items],
                "needed": int(np.ceil(2 * runs * threshold / (1 + threshold) - 1e-9)),
                # Each unknown pair costs at least one run of words on both sides.
                "unknown": int(runs * (1 - threshold) / (1 + threshold) + 1e-9)}
        for items in self.sizes.values():
            #: The items that have each run of words.
            items["holders"] = {}
            for k, own in enumerate(items["shingles"]):
                for x in own:
                    items["holders"].setdefault(x, []).append(k)
        #: A similar window has at least so many known pairs on end.
        self.stretch = min((-(-(size - 1 - x["unknown"]) // (x["unknown"] + 1)) for size, x in self.sizes.items()), default=0)

    def _near_known(self, known: np.ndarray) -> np.ndarray:
        """Marks the words that windows around long enough stretches of known
        pairs can reach."""
        gaps = np.concatenate([[-1], np.flatnonzero(~known), [len(known)]])
        long = np.flatnonzero(np.diff(gaps) > self.stretch)
        n, reach = len(known) + 1, max(self.sizes)
        change = (np.bincount(np.maximum(gaps[long] + 1 - reach, 0), minlength=n + 1)
                  - np.bincount(np.minimum(gaps[long + 1] + reach, n), minlength=n + 1))
        return np.cumsum(change[:n]) > 0

    def matches(self, hashes: np.ndarray, docs: np.ndarray) -> Iterator[tuple[int, object, int, int, float]]:
        """(row, item, first word, number of words, similarity) of each window
        that is similar enough to an item."""
        if not len(hashes) or not self.sizes:
            return
        yield from self._short_texts(hashes, docs)
        known = self.known[rolling(hashes, 2) & np.uint64(0xFFFFF)]
        origin = np.flatnonzero(self._near_known(known))
        rows, hashes, unknown = doc_of(docs)[origin], hashes[origin], np.append(~known, True)[origin]
        unknown = np.concatenate([[0], np.cumsum(unknown, dtype=np.int32)])
        windows, covered = {}, np.zeros(len(hashes) + 1, np.int64)
        for size, items in self.sizes.items():
            if size > len(hashes):
                continue
            last = size - 1
            at = np.flatnonzero(unknown[last:-1] - unknown[:-size] <= items["unknown"])
            at = at[(rows[at] == rows[at + last]) & (origin[at + last] - origin[at] == last)]
            if len(at):
                windows[size] = at
                covered += np.bincount(at, minlength=len(covered)) - np.bincount(at + size, minlength=len(covered))
        used = np.cumsum(covered[:-1]) > 0
        place = np.concatenate([[0], np.cumsum(used)])
        sums = _bit_sums(hashes[used])
        shingles = {run: rolling(hashes, run) for run in {self.sizes[size]["run"] for size in windows}}
        for size, at in windows.items():
            items = self.sizes[size]
            own, runs = shingles[items["run"]], np.arange(size - items["run"] + 1)
            prints = _fingerprints(sums[place[at + size]] - sums[place[at]], size)
            blocks = prints.view(np.uint16).reshape(-1, BLOCKS)
            close = np.any([near[blocks[:, b]] for b, near in enumerate(items["near"])], axis=0)
            at, prints = at[close], prints[close]
            for k, item in enumerate(items["ids"]):
                found = at[np.bitwise_count(prints ^ items["prints"][k]) <= RADIUS]
                if not len(found):
                    continue
                # Windows with too few runs of the item, however often it has them, fall out in one go.
                common = np.isin(own[found[:, None] + runs], np.fromiter(items["shingles"][k], np.uint64))
                for i in found[common.sum(axis=1) >= items["needed"]].tolist():
                    similarity = _weighted_jaccard(items["shingles"][k], own[i:i + len(runs)].tolist())
                    if similarity >= self.threshold:
                        yield int(rows[i]), item, int(origin[i] - docs[rows[i]]), size, similarity


    def _short_texts(self, hashes: np.ndarray, docs: np.ndarray) -> Iterator[tuple[int, object, int, int, float]]:
        """Compare whole texts with the items that are longer than they are."""
        lengths = np.diff(docs)
        for row in np.flatnonzero((lengths > 0) & (lengths < max(self.sizes))).tolist():
            n, own = int(lengths[row]), hashes[docs[row]:docs[row + 1]]
            shingles: dict[int, list[int]] = {}
            for size, items in self.sizes.items():
                run = items["run"]
                # Even if all its runs are the item's, a much shorter text has too few.
                if not run <= n < size or n - run + 1 < self.threshold * (size - run + 1) - 1e-9:
                    continue
                if run not in shingles:
                    shingles[run] = rolling(own, run).tolist()
                shared = Counter(k for x in set(shingles[run]) for k in items["holders"].get(x, ()))
                for k in shared:
                    similarity = _weighted_jaccard(items["shingles"][k], shingles[run])
                    if similarity >= self.threshold:
                        yield row, items["ids"][k], 0, n, similarity


def _weighted_jaccard(item: Counter, window: list[int]) -> float:
    shared = (item & Counter(window)).total()
    return shared / (item.total() + len(window) - shared)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", threshold: float = 0.8,
                       shingle: int = 5) -> DataFrame:
    """One row per document and item it repeats: both ids, the most similar
    window's first word, length and similarity, and the number of windows that
    reach the threshold.  Words are runs of letters and digits with A-Z lowered.
    A text shorter than an item is compared with it as a whole.  Items of fewer than
    ``shingle`` words must match whole; texts and items
    without words match nothing; repeated items each match.  ``benchmark`` is
    read through the driver in passes of bounded size."""
    names = [(doc_id, docs.schema[doc_id].dataType.simpleString()), (item_id, benchmark.schema[item_id].dataType.simpleString())]
    schema = ", ".join(f"`{n}` {t}" for n, t in names) + ", first_word long, n_words long, similarity double, windows long"
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))

    def search(items: list) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(([i for i, _ in items], [t for _, t in items]))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            item_index = ItemIndex(*index.value, threshold, shingle)
            for batch in slices(batches, "text"):
                words = split_words(batch.column("text"))
                best: dict[tuple, list] = {}
                for row, item, first, size, similarity in item_index.matches(words.hashes, words.docs):
                    x = best.setdefault((row, item), [first, size, similarity, 0])
                    x[3] += 1
                    if similarity > x[2]:
                        x[:3] = first, size, similarity
                ids = batch.column("id")
                columns = list(zip(*((ids[row].as_py(), item, *x) for (row, item), x in best.items()))) or [[]] * 6
                kinds = (ids.type, None, pa.int64(), pa.int64(), pa.float64(), pa.int64())
                if best:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                     [doc_id, item_id, "first_word", "n_words", "similarity", "windows"])

        return texts.mapInArrow(found, schema)

    result, items = None, []
    for row in benchmark.select(item_id, item_text).where(F.length(item_text) > 0).toLocalIterator():
        items.append(tuple(row))
        if len(items) == ITEMS_PER_PASS:
            result, items = search(items) if result is None else result.union(search(items)), []
    if items or result is None:
        result = search(items) if result is None else result.union(search(items))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the rows whose text repeats a benchmark item.  Rows with
    a NULL id stay only if ``docs`` has no such id among the matches."""
    found = benchmark_passages(docs, benchmark, doc_id, **options).select(F.col(doc_id).alias("__found")).distinct()
    return docs.join(found, docs[doc_id].eqNullSafe(found["__found"]), "left_anti")


def leak_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents repeat."""
    return benchmark_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
