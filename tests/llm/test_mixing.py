"""Mixes of small made-up documents against a queue kept word by word."""

import random
from collections import defaultdict

import pytest

from wakat.llm.mixing import mix_report, mix_sources


def shared(sizes, weights, budget, copies):
    """Share by weight, and again what full sources leave over."""
    target, open_ = dict.fromkeys(sizes, 0.0), set(sizes)
    while open_:
        left = budget - sum(target[s] for s in sizes if s not in open_)
        for s in open_:
            target[s] = left * weights[s] / sum(weights[o] for o in open_)
        full = {s for s in open_ if target[s] > copies * sizes[s]}
        if not full:
            break
        for s in full:
            target[s] = copies * sizes[s]
        open_ -= full
    return target


@pytest.mark.parametrize("seed,share", [(1, 1.5), (2, 0.3), (3, 2.0), (4, 1.0)])
def test_mix_reaches_the_shared_targets(spark, seed, share):
    rng = random.Random(seed)
    names = ["a", "B", "ł", "c", None]
    docs = [(i, rng.choices(names, [30, 3, 1, 9, 5])[0], " ".join(["w"] * rng.randrange(12))) for i in range(400)]
    rows = mix_sources(spark.createDataFrame(docs, "doc_id int, source string, text string"), (5, 2, 1), share).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(400))

    source = {i: s for i, s, _ in docs}
    sizes, taken, longest = defaultdict(int), defaultdict(int), 11
    for i, s, text in docs:
        sizes[s] += len(text.split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    target = shared(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, share * sum(sizes.values()), 2)
    for r in rows:
        assert r["size"] == len(docs[r["doc_id"]][2].split())
        assert r["source_size"] == sizes[source[r["doc_id"]]]
        assert r["target"] == pytest.approx(target[source[r["doc_id"]]])
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[source[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= longest for s in sizes)
    budget = share * sum(sizes.values())
    assert budget - longest < sum(taken.values()) <= budget
    finish = [r["finish"] for r in rows]
    assert finish == sorted(finish)


def test_every_beginning_has_the_same_shares(spark):
    docs = [(i, "big" if i % 4 else "small", "one two three") for i in range(4000)]
    rows = mix_sources(spark.createDataFrame(docs, "doc_id int, source string, text string"), (1, 1), 0.4).collect()
    kept = [docs[r["doc_id"]][1] for r in rows if r["taken"]]
    assert len(kept) == 1600
    for n in (10, 100, 1000, 1600):
        assert abs(kept[:n].count("small") - n / 2) <= 1


def test_odd_rows(spark):
    rows = [(1, None, "a b"), (1, None, "a b"), (None, "s", None), (None, "s", " \t  "), (2, "s", "x " * 3000)]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "doc_id int, source string, text string, size string")
    found = mix_sources(docs, (1,), 2.0).collect()
    assert sorted((r["size"], r["taken"]) for r in found) == [(0, 0), (1, 2), (2, 4), (2, 4), (3000, 6000)]
    blank = mix_sources(docs.where("text is null"), (1,)).collect()
    assert [(r["target"], r["taken"], r["finish"]) for r in blank] == [(0, 0, None)]
    assert mix_sources(docs.limit(0), (1,)).count() == 0


def test_report_agrees_with_itself(spark, tmp_path):
    docs = [(i, f"s{i % 5}", "word " * (i % 17)) for i in range(300)]
    spark.createDataFrame(docs, "doc_id int, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = (sorted(mix_report(spark, str(tmp_path)).collect()) for _ in range(2))
    assert first == second and len(first) == 300
