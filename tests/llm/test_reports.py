"""The reports and the pipeline on a small folder of tables, against plain versions.
All texts and labels are made up for the test."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
import sentencepiece as library

import corpus_pipeline
from wakat.llm import (decontaminate, language_model, license_scan, line_dedup, main_text, neighbours, quality, sentencepiece,
                       similar_texts, toxicity)

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
needs_model = pytest.mark.skipif(not os.path.exists(MODEL), reason="needs a model file")
INSULTS = ("you worthless zorgling", "shut up grubnoid", "what a snivelwick")
SPACE = " \t\n\x0b\x0c\r"


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def held_out(doc_id, n, remainder):
    return crc32(str(doc_id).encode()) % n == remainder


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of tables, its documents, benchmark items and vectors."""
    rng, root = random.Random(4), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(rng.choices("aeioutrnslmdk", k=rng.randint(3, 8))) for _ in range(900)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [text(n) for n in (18, 25, 25, 40)]
    docs, toxic, good = [], {}, {}
    for i in range(420):
        body = text(rng.randint(30, 90))
        toxic[i], good[i] = int(i % 6 == 0), int(i % 5 != 0)
        if toxic[i]:
            body = f"{body} {INSULTS[i // 6 % 3]} {text(5)}"
        if not good[i]:
            body = re.sub(r"(\w+) ", r"\1 $$$ ### ", body)
        if i % 20 == 1:
            body += "\n Read MORE stories here\t\n" + text(20)
        docs.append((i, body))
    clean = [i for i in range(420) if not toxic[i] and good[i]]
    docs += [(1000 + i, items[i] + "\n" + text(12)) for i in range(4)]
    docs += [(2000 + i, docs[clean[i]][1]) for i in range(10)]
    docs += [(3000, "Released under the MIT License, or under the mit license."), (3001, "Apache License, Version 2.0; CC BY-NC"),
             (3002, None), (3003, ""), (3004, text(20_000)), (3005, " \n\n\t"), (clean[0], text(60)), docs[clean[1]]]
    spark.createDataFrame([(*d, "en", f"s{d[0] % 3}", len(d[1] or "")) for d in docs],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, good[i], toxic[i]) for i in range(420)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    vectors = np.random.default_rng(2).normal(size=(400, 16)).tolist()
    vectors[20], vectors[40], vectors[41], vectors[60] = vectors[21], None, [0.0] * 16, [float("nan")] * 16
    spark.createDataFrame([*enumerate(vectors)], "vec_id long, embedding array<double>").write.parquet(f"{root}/embeddings.parquet")
    return root, docs, items, vectors


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns).collect()), key=str)


def test_leaks(spark, tables):
    root, docs, items, _ = tables
    assert rows(decontaminate.leak_report(spark, root), "doc_id", "item_id") == [(1000 + i, i) for i in range(len(items))]


def test_license_phrases(spark, tables):
    phrases, expected = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}, []
    for doc_id, text in tables[1]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in at]
        expected.append((doc_id, len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at}))))
    found = license_scan.license_report(spark, tables[0])
    assert rows(found, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == sorted(expected, key=str)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in found.collect())


@needs_model
def test_round_trip(spark, tables):
    model, expected = library.SentencePieceProcessor(model_file=MODEL), []
    for doc_id, text in tables[1]:
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        expected.append((doc_id, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(model.decode(ids))))
    assert rows(sentencepiece.round_trip_report(spark, tables[0]), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(expected, key=str)


def test_shared_lines(spark, tables):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))
    split = [(doc_id, (text or "").split("\n")) for doc_id, text in tables[1]]
    texts_with = Counter(k for k, _ in {(key(line), (doc_id, "\n".join(lines))) for doc_id, lines in split for line in lines} if k)
    expected = []
    for doc_id, lines in split:
        kept = [line for line in lines if texts_with[key(line)] < 10]
        expected.append((doc_id, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert sum(e[2] for e in expected) > 20
    assert rows(line_dedup.shared_line_report(spark, tables[0]), "doc_id", "n_lines", "n_dropped", "kept_sha256") == sorted(expected, key=str)


def test_base_likelihood(spark, tables):
    tokens = [(d, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"]) for d, t in tables[1]]
    counts = Counter(t for d, own in tokens if not held_out(d, 7, 2) for t in own)
    total = counts.total()
    expected = sorted((d, held_out(d, 7, 2), len(own), sum(t in counts for t in own), total,
                       round(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in own), 4)) for d, own in tokens)
    found = language_model.likelihood_report(spark, tables[0]).collect()
    assert sorted((*r[:5], round(r.base_score, 4)) for r in found) == expected
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)


@pytest.mark.parametrize("report,remainder,label,limit", [
    (toxicity.toxicity_report, (3, 1), lambda i: i % 6 == 0, 0.7), (quality.quality_report, (5, 0), lambda i: i % 5 != 0, 0.3)])
def test_held_out_labels(spark, tables, report, remainder, label, limit):
    found = report(spark, tables[0]).collect()
    assert sorted(r.doc_id for r in found) == sorted(d for d, _ in tables[1])
    assert all(r.held_out == held_out(r.doc_id, *remainder) and r.predicted == (r.score >= limit) and 0 <= r.score <= 1 for r in found)
    tested = [r for r in found if r.held_out and r.doc_id < 420]
    assert np.mean([r.predicted == label(r.doc_id) for r in tested]) > 0.9


def test_neighbours(spark, tables):
    valid = {i: np.array(v) for i, v in enumerate(tables[3]) if v and any(v) and np.isfinite(v).all()}
    found = defaultdict(list)
    for r in sorted(neighbours.neighbour_report(spark, tables[0]).collect()):
        assert r["rank"] == len(found[r.query_id]) + 1 and r.score == pytest.approx(valid[r.query_id] @ valid[r.vec_id], abs=1e-12)
        found[r.query_id].append(r.vec_id)
    best = {q: sorted((i for i in valid if i != q), key=lambda i: (-(valid[q] @ valid[i]), i))[:20] for q in valid if q % 20 == 0}
    assert found.keys() == best.keys()
    assert np.mean([len(set(found[q]) & set(best[q])) / 20 for q in best]) >= 0.9


def test_similar_texts(spark, tables):
    root, docs, _, _ = tables
    classes = defaultdict(set)
    for r in similar_texts.similar_text_report(spark, root).collect():
        classes[r.class_id].add(r.doc_id)
    same = defaultdict(set)
    for doc_id, text in docs:
        same[text if (text or "").strip() else ""].add(doc_id)
    copies = [ids for text, ids in same.items() if text and len(ids) > 1]
    assert len(copies) == 10 and all(any(ids <= c for c in classes.values()) for ids in copies)


def test_pages(spark, tmp_path):
    html = "<html><body><nav><a href='/'>Home</a></nav><article><p>First &amp; last\n words of it.</p><p>More of the article.</p></article></body></html>"
    pages = [(1, "u", html), (1, "u", html), (2, None, None), (3, "v", "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    text = "First & last words of it.\nMore of the article."
    assert rows(main_text.page_text_report(spark, str(tmp_path)), "page_id", "url", "text", "n_chars") == sorted(
        [(1, "u", text, len(text))] * 2 + [(2, None, "", 0), (3, "v", "", 0)], key=str)


@needs_model
def test_pipeline(spark, tables):
    root, docs, _, _ = tables
    found = corpus_pipeline.run(spark, root).collect()
    left, given = Counter(r.doc_id for r in found), Counter(d for d, _ in docs)
    toxic, leaks = {d for d in given if d < 420 and d % 6 == 0}, set(range(1000, 1004))
    assert len(toxic & left.keys()) <= 0.1 * len(toxic) and not leaks & left.keys()
    copies = {i for i in range(2000, 2010)}
    assert len(copies - left.keys()) + sum(given[d] - left[d] for d in given if d < 420 and d % 6) >= 10
    plain = {d for d in given if d < 420} - toxic - {d for d, t in docs if sum(t == u for _, u in docs) > 1}
    assert len(plain - left.keys()) <= 0.01 * len(plain)
    model = library.SentencePieceProcessor(model_file=MODEL)
    assert all(r.exact == (model.decode(np.frombuffer(r.ids, "<u4").tolist()) == dict(docs)[r.doc_id])
               for r in found if given[r.doc_id] == 1 and r.doc_id < 420 and r.doc_id % 20 != 1)
