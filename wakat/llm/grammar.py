"""Re-Pair: a grammar of repeated pairs for many integer sequences at once.

Re-Pair puts a new symbol in place of the most frequent pair of neighbours, again
and again, until no pair repeats.  Here each pass replaces, at the same time, every
pair that is more frequent than the pairs it overlaps, so long inputs need few passes
and each pass is array work.  Equal stretches are replaced alike apart from a few
symbols at their ends, so one rule serves all its occurrences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from wakat.llm.words import mix


@dataclass
class Grammar:
    """Symbols below ``terminals`` are the input's own; ``terminals + k`` stands for
    ``left[k]`` followed by ``right[k]``, both made before it.  ``symbols[ends[i - 1]:ends[i]]``
    derives sequence i, and ``at`` is where in the input each of them begins.  Rule k
    was put at the input positions ``places[k]``, and covers ``length[k]`` symbols there."""

    terminals: int
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    places: list[np.ndarray]
    symbols: np.ndarray
    at: np.ndarray
    ends: np.ndarray


def compress(symbols: np.ndarray, ends: np.ndarray, terminals: int) -> Grammar:
    """The grammar of the sequences ``symbols[ends[i - 1]:ends[i]]`` of integers from 0
    to ``terminals - 1``.  No rule spans two sequences."""
    symbols, at = symbols.astype(np.int64), np.arange(len(symbols))
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    sizes, left, right, places = np.ones(len(symbols), np.int64), [], [], []
    lengths, made = [], terminals
    while len(symbols) > 1:
        keys = np.where(owner[1:] == owner[:-1], symbols[:-1] * made + symbols[1:], -1)
        pairs, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
        counts[pairs < 0] = 0
        # Ties go by a hash, so that neighbours of equal frequency don't form long slopes.
        rank = np.empty(len(pairs), np.int64)
        rank[np.lexsort((mix(pairs.astype(np.uint64)), counts))] = np.arange(len(pairs))
        rank[counts < 2] = -1
        weight = np.concatenate([[-1], rank[which], [-1]])
        peaks = np.flatnonzero((weight[1:-1] >= 0) & (weight[1:-1] >= weight[:-2]) & (weight[1:-1] >= weight[2:]))
        if not len(peaks):
            break
        # Peaks side by side are one symbol repeated: every second one starts a pair.
        begins = np.diff(peaks, prepend=-2) != 1
        offset = np.arange(len(peaks)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
        chosen = peaks[offset % 2 == 0]
        order = chosen[np.argsort(keys[chosen], kind="stable")]
        first = np.flatnonzero(np.diff(keys[order], prepend=-1))
        left.append(symbols[order[first]])
        right.append(symbols[order[first] + 1])
        lengths.append(sizes[order[first]] + sizes[order[first] + 1])
        places.extend(np.split(at[order], first[1:]))
        sizes[chosen] += sizes[chosen + 1]
        symbols[order] = made + np.repeat(np.arange(len(first)), np.diff(first, append=len(order)))
        made += len(first)
        keep = np.ones(len(symbols), bool)
        keep[chosen + 1] = False
        symbols, at, owner, sizes = symbols[keep], at[keep], owner[keep], sizes[keep]
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return Grammar(terminals, join(left), join(right), join(lengths), places, symbols, at,
                   np.searchsorted(owner, np.arange(len(ends)), "right"))
