"""Runs against a plain search over all periods, on small made-up texts."""

import random

import pytest

from wakat.llm.grammar import compress
from wakat.llm.periodic_runs import collapse_runs


def plain_runs(words):
    """Every run by trying each period at each word."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(24, 3 * p):
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((start, stop - start, p) for (start, stop), p in found.items())


def plain_collapse(words):
    repeated = {i for start, length, p in plain_runs(words) for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeated)


def looping_text(rng):
    words = []
    for _ in range(rng.randrange(5)):
        unit = [rng.choice("abcdeĄ") for _ in range(rng.randrange(1, 12))]
        words += (unit * rng.randrange(1, 12))[:rng.randrange(1, 90)]
    return words


def test_runs_equal_a_search_over_all_periods(spark):
    rng = random.Random(5)
    texts = [looping_text(rng) for _ in range(300)]
    docs = spark.createDataFrame([(i, rng.choice([" ", "\n", "\t "]).join(t)) for i, t in enumerate(texts)], "id int, text string")
    rows = collapse_runs(docs).collect()
    assert len(rows) == len(texts)
    assert sum(len(plain_runs(t)) for t in texts) > 100
    for row in rows:
        assert [tuple(r) for r in row["runs"]] == plain_runs(texts[row["id"]])
        assert row["collapsed"] == plain_collapse(texts[row["id"]])


def test_odd_rows(spark):
    long = "x " * 50_000 + " ".join(map(str, range(20_000)))
    rows = [(None, None, "a"), (1, "", "b"), (1, "", "b"), (2, " \n ", None), (3, long, None), (3, "A a " * 20, None)]
    found = collapse_runs(spark.createDataFrame(rows, "id int, text string, runs string")).collect()
    assert [f["id"] for f in found] == [r[0] for r in rows]
    assert [len(f["runs"]) for f in found] == [0, 0, 0, 0, 1, 1]
    assert tuple(found[4]["runs"][0]) == (0, 50_000, 1)
    assert found[4]["collapsed"] == "x " + " ".join(map(str, range(20_000)))
    assert found[5]["collapsed"] == "A a"
    assert collapse_runs(spark.createDataFrame([], "text string")).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_grammar_derives_its_sequences(seed):
    import numpy as np

    rng = random.Random(seed)
    sequences = [[rng.randrange(3) for _ in range(rng.randrange(6))] * rng.randrange(1, 9) for _ in range(40)]
    flat = np.array([s for seq in sequences for s in seq], np.int64)
    grammar = compress(flat, np.cumsum([len(s) for s in sequences]), 3)

    def derive(symbol):
        rule = symbol - grammar.terminals
        return [symbol] if rule < 0 else derive(grammar.left[rule]) + derive(grammar.right[rule])

    first = 0
    for sequence, last in zip(sequences, grammar.ends):
        assert [t for s in grammar.symbols[first:last] for t in derive(s)] == sequence
        first = last
    assert len(grammar.symbols) < len(flat) / 2
