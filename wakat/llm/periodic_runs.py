"""Words that a text repeats again and again, such as a looping generator's output.

A run is a stretch of words with smallest period p: words p apart are equal, at least
``MIN_PERIODS`` periods and ``MIN_WORDS`` words long, and no neighbouring word goes on
with the period.  Re-Pair (:mod:`wakat.llm.grammar`) turns the texts into rules.  Every
run crosses the border between the two halves of some rule, so runs are sought once for
each rule, around that border, and then carried over to all places where the rule stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wakat.llm.grammar import compress
from wakat.llm.words import BASE, INVERSE, SPACES, doc_of, mix, powers, rolling, slices, split_words

MIN_WORDS, MIN_PERIODS = 24, 3
#: In a run each stretch of so many words occurs again one period before or after.
_GRAM = 8
_CASED = np.arange(1, 257, dtype=np.uint64)
_CASED[np.frombuffer(SPACES, np.uint8)] = 0


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements are equal."""
    done, size, n = 0, 64, min(len(a), len(b))
    while done < n:
        stop = min(done + size, n)
        differ = np.flatnonzero(a[done:stop] != b[done:stop])
        if len(differ):
            return done + int(differ[0])
        done, size = stop, size * 4
    return n


class Searcher:
    """Runs that cross a given position, found with sums over ``words`` that give the
    hash of any stretch."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.inverse = powers(INVERSE, max(len(words), 1))
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASE, max(len(words), 1))[:len(words)])])

    def _hash(self, at: np.ndarray, size: np.ndarray) -> np.ndarray:
        return (self.sums[at + size] - self.sums[at]) * self.inverse[at]

    def crossing(self, begin: int, middle: int, end: int) -> list[tuple[int, int, int]]:
        """Start, end and period of the runs of ``words[begin:end]`` that have words on
        both sides of ``middle``.

        The longer side holds at least half of the run.  There, half a period and no
        less than four words are equal to those one period further from ``middle``."""
        found: dict[tuple[int, int], int] = {}
        longest = (end - begin) // MIN_PERIODS
        for after in (True, False):
            room = end - middle if after else middle - begin
            period = np.arange(1, min(longest, room) + 1)
            need = np.maximum(4, (period + 1) // 2)
            fits = period + need <= room
            period, need = period[fits], need[fits]
            near = np.full(len(period), middle) if after else middle - need
            equal = self._hash(near, need) == self._hash(near + period if after else near - period, need)
            candidates = period[equal]
            while len(candidates):
                p, candidates = int(candidates[0]), candidates[1:]
                first = middle if after else middle - p - 1
                stop = first + _agree(self.words[first:end - p], self.words[first + p:end]) + p
                start = first - _agree(self.words[begin:first][::-1], self.words[begin + p:first + p][::-1])
                if stop - start >= max(MIN_WORDS, MIN_PERIODS * p) and start < middle < stop:
                    found[start, stop] = min(p, found.get((start, stop), p))
                    # A longer period that holds this far would be a multiple of this one.
                    side = stop - middle if after else middle - start
                    candidates = candidates[(candidates < 2 * p) | (candidates > side - p)]
        return [(start, stop, p) for (start, stop), p in found.items()]


def _borders(at: np.ndarray, end: int) -> Iterator[tuple[int, int, int]]:
    """Halve a sequence of symbols, and its halves, as rules that occur once."""
    todo = [(0, len(at), int(at[0]), end)]
    while todo:
        i, j, begin, end = todo.pop()
        if j - i < 2 or end - begin < MIN_WORDS:
            continue
        k = min(max(int(np.searchsorted(at[i:j], (begin + end) // 2)) + i, i + 1), j - 1)
        yield begin, int(at[k]), end
        todo += [(i, k, begin, int(at[k])), (k, j, int(at[k]), end)]


def find_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Start, end and period, in three columns, of the runs of the word sequences
    ``words[ends[i - 1]:ends[i]]``, ordered by start and period."""
    distinct, ids = np.unique(words, return_inverse=True)
    grammar, search, found = compress(ids, ends, len(distinct)), Searcher(words), []
    size = lambda symbol: grammar.length[symbol - grammar.terminals] if symbol >= grammar.terminals else 1
    for rule in np.flatnonzero(grammar.length >= MIN_WORDS):
        places = grammar.places[rule]
        begin = int(places[0])
        for run in search.crossing(begin, begin + int(size(grammar.left[rule])), begin + int(grammar.length[rule])):
            moved = np.tile(np.array(run), (len(places), 1))
            moved[:, :2] += (places - begin)[:, None]
            found.append(moved)
    first = 0
    for last, end in zip(grammar.ends, ends):
        if last > first:
            found.extend(np.array([run]) for borders in _borders(grammar.at[first:last], int(end)) for run in search.crossing(*borders))
        first = last
    if not found:
        return np.zeros((0, 3), np.int64)
    runs = np.unique(np.concatenate(found), axis=0)
    # What a rule saw of a longer run lies within it.
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = runs[:, 1] + runs[:, 2] * (len(words) + 1)
    whole = np.concatenate([[True], reach[1:] > np.maximum.accumulate(reach)[:-1]])
    runs = runs[whole]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_of_texts(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of several texts (see ``find_runs``) and the text of each.  Only
    stretches covered by groups of words that occur twice in a text are searched, as a
    run lies within such a stretch."""
    owner = doc_of(docs)
    grams = rolling(hashes, _GRAM)
    if not len(grams):
        return np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
    inside = owner[:len(grams)] == owner[_GRAM - 1:]
    keys = mix(grams + owner[:len(grams)].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    order = order[inside[order]]
    same = keys[order[1:]] == keys[order[:-1]]
    twice = np.zeros(len(hashes) + 1, np.int64)
    for at in (order[1:][same], order[:-1][same]):
        np.add.at(twice, at, 1)
        np.add.at(twice, at + _GRAM, -1)
    covered = np.flatnonzero(np.cumsum(twice[:-1]) > 0)
    new = (np.diff(covered, prepend=-2) != 1) | (np.diff(owner[covered], prepend=-1) != 0)
    begins = np.flatnonzero(new)
    sizes = np.diff(begins, append=len(covered))
    long = np.repeat(sizes >= MIN_WORDS, sizes)
    covered, sizes = covered[long], sizes[sizes >= MIN_WORDS]
    runs = find_runs(hashes[covered], np.cumsum(sizes))
    lengths = runs[:, 1] - runs[:, 0]
    starts = covered[runs[:, 0]] if len(runs) else runs[:, 0]
    text = owner[starts]
    return np.stack([starts - docs[text], lengths, runs[:, 2]], 1), text


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of each text and the text without its repetitions.

    ``runs`` is an array of start (a word's number from 0), length and period, ordered by
    start and period.  ``collapsed`` holds the words that no run repeats, joined by one
    space; of each run the first period stays.  Words are separated by ASCII white space.
    NULL and empty texts have no runs and collapse to an empty text.  Repeated rows are
    treated alike; a column of ``docs`` named like a new one is replaced.  No rows are
    shuffled, and texts are taken in slices, so memory is bounded by the longest text."""
    docs = docs.drop(runs, collapsed)
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            column = batch.column(text)
            words = split_words(column, _CASED)
            found, owner = _runs_of_texts(words.hashes, words.docs)
            counts = np.bincount(owner, minlength=len(column))
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            rows = pa.StructArray.from_arrays([pa.array(found[:, k]) for k in range(3)], fields=list(kind.value_type))
            kept = []
            for i, value in enumerate(column.cast(pa.binary())):
                split = (value.as_py() or b"").split()
                if counts[i]:
                    repeated = np.zeros(len(split) + 1, np.int64)
                    part = found[offsets[i]:offsets[i + 1]]
                    np.add.at(repeated, part[:, 0] + part[:, 2], 1)
                    np.add.at(repeated, part[:, 0] + part[:, 1], -1)
                    split = [split[k] for k in np.flatnonzero(np.cumsum(repeated[:-1]) == 0)]
                kept.append(b" ".join(split))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, rows).cast(kind), pa.array(kept, pa.binary()).cast(pa.string())],
                names=[*batch.schema.names, runs, collapsed])

    empty = docs.select("*", F.lit(None).cast("array<struct<start:bigint,length:bigint,period:bigint>>").alias(runs),
                        F.lit("").alias(collapsed))
    return docs.mapInArrow(search, empty.schema)
