"""Words of Arrow string columns as 64-bit hashes.

Texts are split and hashed on their UTF-8 buffers with NumPy, many rows at a
time, so no Python object is made per word.  A word's hash depends only on its
bytes, so hashes agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_table(separators: bytes) -> np.ndarray:
    """For each byte 0 if it separates words, else one more than its value,
    with A-Z read as a-z."""
    lowered = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64) + np.uint64(1)
    lowered[np.frombuffer(separators, np.uint8)] = 0
    return lowered


SPACES = b" \t\n\x0b\x0c\r"
#: Runs of anything but white space.
TOKENS = byte_table(SPACES)
#: Runs of ASCII letters, digits and non-ASCII characters.
WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = powers(BASE, 2 * SLICE_BYTES), powers(INVERSE, 2 * SLICE_BYTES)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread differences over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Word hashes of several texts, one after the other.  The words of text i
    are ``hashes[docs[i]:docs[i + 1]]``; ``begin`` and ``end`` are positions in
    ``data``, the texts' bytes; ``values`` are the bytes read by the table."""

    hashes: np.ndarray
    docs: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray
    values: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins, with one more at the end.
    NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text, or
    one row, which bounds the memory that arrays over the bytes need."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        row, done = 0, 0
        while row < batch.num_rows:
            stop = max(row + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(row, stop - row)
            row, done = stop, int(ends[stop - 1])


def split_words(texts: pa.Array, table: np.ndarray = WORDS) -> Words:
    data, offsets = utf8(texts)
    values = table[data]
    inside = values != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    first[offsets[filled]] = inside[offsets[filled]]
    last[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes, at = np.empty(len(begin), np.uint64), 0
    while at < len(begin):
        base = begin[at]
        stop = max(at + 1, int(np.searchsorted(end, base + SLICE_BYTES, "right")))
        n = int(end[stop - 1] - base)
        up, down = (_POWERS, _INVERSES) if n <= len(_POWERS) else (powers(BASE, n), powers(INVERSE, n))
        starts = begin[at:stop] - base
        hashes[at:stop] = np.add.reduceat(values[base:base + n] * up[:n], starts) * down[starts]
        at = stop
    return Words(mix(hashes), np.searchsorted(begin, offsets), begin, end, data, values)


def doc_of(docs: np.ndarray) -> np.ndarray:
    """The row of each word."""
    return np.repeat(np.arange(len(docs) - 1), np.diff(docs))


def per_doc(docs: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum values of words for each row."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[docs[1:]] - total[docs[:-1]]


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, by its first word."""
    n = len(hashes) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        out = mix(out * BASE + hashes[k:k + n])
    return out
