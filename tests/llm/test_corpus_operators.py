"""Corpus operators against plain Python versions on small invented texts, with
NULL and empty texts, repeated rows, ties and extra columns."""

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece as library

from wakat.llm import (decontaminate, language_model, license_scan, line_dedup, main_text, neighbours, quality, sentencepiece,
                       similar_texts, toxicity)

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ROW = "doc_id long, text string, doc string, name int"


def _texts(n=60, words=40, seed=1):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices("aeioutrnsl", k=rng.randint(3, 7))) for _ in range(words)) for _ in range(n)]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], ROW)


def test_shared_lines_go_and_bitmaps_keep_the_rest(spark):
    texts = [f" Shared LINE\t\nown {i}\n\nshared line" for i in range(12)] + ["own 3", "", None]
    docs = _docs(spark, texts)
    kept = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(docs).collect()}
    assert kept == {**{i: f"own {i}\n" for i in range(12)}, 12: "own 3", 13: "", 14: None}
    first = [r.text for r in line_dedup.drop_shared_lines(docs, keep_first=True).collect()]
    assert sum("hared" in (t or "") for t in first) == 1
    assert line_dedup.drop_shared_lines(docs.limit(0)).columns == docs.columns


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs a model file")
def test_ids_and_text_equal_the_library(spark):
    rng = random.Random(3)
    parts = [" ", "  ", "a", "the", "\n", "▁", "é", "<s>", "①", "\t", "<0x0A>", "."]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(300)] + [None, "x" * 5000]
    model = library.SentencePieceProcessor(model_file=MODEL)
    rows = _docs(spark, texts).select("doc_id", sentencepiece.encode("text", MODEL).alias("ids")).withColumn("back", sentencepiece.decode("ids", MODEL))
    for row in rows.collect():
        ids = model.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.back == model.decode(ids)


def test_license_statements_and_containment(spark):
    texts = ["Released under the MIT License.", "SPDX-License-Identifier: GPL-3.0", "Licensed under CC BY-NC 4.0.", None, "a mit b"]
    rows = sorted(license_scan.scan(_docs(spark, texts)).collect())
    assert [r.labels for r in rows] == ["mit", "gpl-3", "cc-by-nc", "", ""]
    assert (rows[0].first_word, rows[0].n_base, rows[3].n_words, rows[4].first_word) == (1, 1, 0, None)
    outer, inner = license_scan.Detection(0, 9, "a", 2, 1.0), license_scan.Detection(2, 5, "b", 1, 1.0)
    assert license_scan.resolve([inner, outer]) == [outer]


def test_rights_notices_versionless_names_and_license_texts(spark):
    expected = {
        "Copyright 2020 Someone. All rights reserved.": "all-rights-reserved",
        "You may copy it under the GNU General Public License.": "gpl",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the": "gpl-2",
        "under the terms of the GNU Lesser General Public License": "lgpl",
        "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "Licensed under the Apache License, Version 2.0.": "apache-2",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and": "mit",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and": "boost-1",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
        "They reserved all seats; permission was granted, and general rights are public.": ""}
    found = {r.doc_id: r for r in license_scan.scan(_docs(spark, list(expected))).collect()}
    assert [found[i].labels for i in range(len(expected))] == list(expected.values())
    assert all((found[i].score > 0) == bool(label) for i, label in enumerate(expected.values()))
    assert all(word in sentence for _, word, sentence in license_scan.SENTENCES)


def test_lists_of_licenses_and_names_that_are_ordinary_words(spark):
    names = ["MIT", "ISC", "Zlib", "0BSD", "BSD-3-Clause", "EPL-2.0"]
    expected = {
        "The director took artistic license with the plot, and his expat license expired.": "",
        "Released under the Artistic License 2.0": "artistic-2",
        "Distributed under the Expat license": "mit",
        "SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2,mit",
        "SPDX-License-Identifier: (GPL-2.0-or-later AND Artistic) OR ISC": "artistic,gpl-2,isc",
        "License: MIT or the Apache License, version 2.0, or whatever": "apache-2,mit",
        "Licensed under the MIT license and artistic freedom": "mit",
        "SPDX-License-Identifier: " + " OR ".join(names * 30 + ["WTFPL"]) + " and more": "0bsd,bsd-3,epl-2,isc,mit,wtfpl,zlib"}
    found = {r.doc_id: r.labels for r in license_scan.scan(_docs(spark, list(expected))).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


def test_benchmark_passages_equal_brute_force(spark):
    items = [" ".join(t.split()[:n]) for t, n in zip(_texts(6, 60, 2), (14, 20, 30, 45, 59, 3))]
    texts = _texts(20)
    texts[3] += " " + items[0].upper()
    texts[4] = items[4].replace(" ", ", ") + " " + texts[4]
    texts[5] += " " + " ".join(items[3].split()[:-2])
    texts[6] = items[5]
    texts += [None, "", texts[3]]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_passages(_docs(spark, texts), benchmark).collect()}
    assert found == {(3, 0), (4, 4), (5, 3), (6, 5), (22, 0)}
    assert decontaminate.drop_contaminated(_docs(spark, texts), benchmark).count() == len(texts) - 5


def test_a_text_shorter_than_the_item_it_repeats(spark):
    item = _texts(1, 59, 2)[0].split()
    texts = [" ".join(item[:-2]), " ".join(item[:48]), " ".join(item[:47]), " ".join(item[:4]), " ".join(item[3:])]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.first_word, r.n_words, round(r.similarity, 3), r.windows)
             for r in decontaminate.benchmark_passages(_docs(spark, texts), benchmark).collect()}
    assert found == {0: (0, 57, 0.964, 1), 1: (0, 48, 0.8, 1), 4: (0, 56, 0.945, 1)}


def test_links_of_similar_texts_equal_brute_force(spark):
    base, rng = _texts(8, 80, 4), random.Random(5)
    texts = [None, "", "one two", "One, two!"]
    for k, text in enumerate(base):
        for _ in range(70 if k == 0 else 4):
            words = text.split()
            words[rng.randrange(len(words))] = rng.choice(["changed", "other"])
            texts.append(" ".join(words))
    rows = {r.doc_id: r for r in similar_texts.similar_texts(_docs(spark, texts)).collect()}
    sets = []
    for text in texts:
        words = re.findall(r"\w+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    links = [sum(i != j and bool(a | b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    assert [rows[i].n_links for i in range(len(texts))] == links
    assert similar_texts.keep_one(_docs(spark, texts)).count() == len({r.class_id for r in rows.values()})


def test_a_text_similar_to_a_crowd_is_linked(spark):
    texts = []
    for seed in (139, 141, 186):  # These part from their crowd early in each of the first ten runs.
        base, other = (t.split() for t in _texts(2, 300, seed))
        texts += [" ".join([*base, f"copy{i}"]) for i in range(60)] + [" ".join(other[:26] + base[26:])]
    rows = {r.doc_id: r for r in similar_texts.similar_texts(_docs(spark, texts)).collect()}
    assert [(rows[k].class_id, rows[k].n_links) for k in (60, 121, 182)] == [(0, 60), (61, 60), (122, 60)]


def test_quality_tells_symbols_from_prose(spark):
    good = _texts(200, 30, 6)
    texts = [t if i % 2 else " ".join(w + "###" for w in t.split()) for i, t in enumerate(good)]
    docs = _docs(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, i % 2) for i in range(140)], "doc_id long, quality int")
    score = {r.doc_id: r.score for r in quality.quality(docs, quality.train(docs, labels)).collect()}
    assert all((score[i] > 0.5) == bool(i % 2) for i in range(140, 200)) and 0 <= score[200] <= 1
    machine = quality.FactorisationMachine(np.random.default_rng(1).normal(size=(5, 4)).astype("f4"), 0.5)
    x, (w, v) = np.array([1, 2, 3.0]), (machine.table[[0, 2, 4], 0], machine.table[[0, 2, 4], 1:])
    pairs = sum(v[i] @ v[j] * x[i] * x[j] for i in range(3) for j in range(i))
    assert np.isclose(machine.sums(quality.Features(np.array([0, 2, 4]), x, np.array([0, 3])))[0][0], 0.5 + w @ x + pairs, atol=1e-4)


def test_insults_are_found_with_characters_put_in(spark):
    # The texts and their labels are made up for the test.
    texts = [t + (" you idiot " + t[:9] if i % 4 == 0 else "") for i, t in enumerate(_texts(200, 25, 7))]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.train(_docs(spark, [t.replace("you idiot", f"w{chr(97 + i % 26)}x idiot") for i, t in enumerate(texts)]), labels)
    score = model.score(pa.array(["plain " + _texts(1, 20, 8)[0], "an idiot", "an i-d-i-o-t", "an i d i o t", None, ""]))
    assert min(score[1:4]) > 0.5 > max(score[0], *score[4:])


def test_article_without_the_parts_around_it():
    page = ("<html><head><title>T</title><script>x='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
            "<div class='ad'>Buy</div><div><h1>Head &amp; line</h1><p>First   <b>part</b> of a long enough text.<p>Second part, also long."
            "<p>x</div><div class=comments><p>Nice one, said a reader at length.</div><footer>&copy; us</footer>")
    assert main_text.main_text(page) == "Head & line\nFirst part of a long enough text.\nSecond part, also long.\nx"
    assert [main_text.main_text(x) for x in (None, "", "<", "<p>only")] == ["", "", "<", "only"]


def test_wrappers_named_like_asides_keep_the_article():
    text = "First part of a long enough text, with a second half.\nSecond part, which is also long enough to be read."
    body = "".join(f"<p>{line}</p>" for line in text.split("\n"))
    around = "<nav><a href=/>Home</a></nav><div class='wide comments'><p>Nice one.</p></div>"
    for page in (f"<div class='content has-sidebar'>{body}</div>{around}", f"<form id='aspnetForm'>{around}<div>{body}</div></form>",
                 f"<form>{around}<div>{body}</div></form>", f"<div id=search>{around}<article>{body}</article></div>"):
        assert main_text.main_text(page) == text
    page = f"<div><div class='article-header'><h1>Headline</h1></div>{body}</div>{around}"
    assert main_text.main_text(page) == f"Headline\n{text}"


def test_neighbours_against_all_products(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(600, 16))
    x[40:60] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [None] * 16), (704, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        order = np.lexsort((np.arange(600), -(x * x[q]).sum(axis=1)))
        hits += len(set(order[order != q][:20]) & set(found[q]))
    assert len(found) == 30 and hits >= 0.9 * 600
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_likelihood_equals_the_plain_forward_recursion():
    rng = np.random.default_rng(1)
    model = language_model.first_guess(rng.random(language_model.SYMBOLS))
    lengths = [1, 5, 64, 65, 200, 3]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    symbols = rng.integers(0, language_model.SYMBOLS, ends[-1])
    x, plain = language_model.segments(symbols, ends), []
    for a, b in zip(ends, ends[1:]):
        state = model.start
        for s in symbols[a:b]:
            state = (state @ model.moves) * model.emits[:, s]
        plain.append(np.log(state.sum()) if b - a < 70 else None)
    likelihood = model.log_likelihood(x)
    assert all(p is None or np.isclose(p, q) for p, q in zip(plain, likelihood))
    start, moves, emits = model.expected(x)
    assert np.allclose([start.sum(), moves.sum(), emits.sum()], [len(lengths), ends[-1], ends[-1]])


def test_base_score_counts_whole_corpus(spark):
    docs = _docs(spark, ["A b a", "a\tc", None, "zz"])
    rows = sorted(language_model.score(docs, docs.doc_id < 3).collect())
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(4, 4, 8), (3, 3, 8), (1, 1, 8), (2, 1, 8)]
    assert np.isclose(rows[3].base_score, np.log10(1 / 13) + np.log10(4 / 13))


ARTICLE = [f"Paragraph {i} of the article, long enough to be read as one." for i in range(3)]


@pytest.mark.parametrize("page,lines", [
    # Comments longer than the article, which has no element of its own.
    ("<div>{0}</div><div id=comments>" + "<p>A reader's view, at some length. " * 40 + "</div>", ARTICLE),
    ("<form><div>{0}</div><section class='replies'>" + "<p>A reader's view, at some length. " * 40 + "</section></form>", ARTICLE),
    # Short paragraphs beside the container, and a second, shorter section.
    ("<p>Short start.</p><div>{0}</div><p>End.</p>", ["Short start.", *ARTICLE, "End."]),
    ("<section>{0}</section><section><h2>More</h2><p>Brief.</p></section>", [*ARTICLE, "More", "Brief."]),
    # Menus without a mark; a link that is a paragraph of the text stays.
    ("<div><a href=a>Home</a> <a href=b>News</a> <a href=c>Help</a></div><div>{0}</div>", ARTICLE),
    ("<div>{0}</div><p><a href=a>All the figures that this article rests on, as a table</a></p>",
     [*ARTICLE, "All the figures that this article rests on, as a table"]),
    # Nothing but parts around an article.
    ("<nav>Home</nav><div class=comments><p>Nice one.</p></div><footer>Imprint</footer>", []),
])
def test_pages_keep_all_of_the_article_and_no_comments(page, lines):
    assert main_text.main_text(page.format("".join(f"<p>{p}</p>" for p in ARTICLE))).split("\n") == (lines or [""])


def test_a_clean_quotation_hides_no_insult(spark):
    """Made-up texts, a quarter of them with one of five insults."""
    insults = ["moron", "scumbag", "worthless", "halfwit", "pathetic"]
    texts = _texts(400, 30, 11)
    texts = [f"{t} {insults[i // 4 % 5]} {t[:9]}" if i % 4 == 0 else t for i, t in enumerate(texts)] + [" ".join(insults)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0 and i < 400)) for i in range(401)], "doc_id long, toxic int")
    model = toxicity.train(_docs(spark, texts), labels)
    fresh = _texts(50, 30, 12)
    assert min(model.score(pa.array([f"{t} {insults[i % 5]}" for i, t in enumerate(fresh)]))) >= 0.7
    assert (model.score(pa.array(fresh)) >= 0.7).mean() <= 0.04


def test_different_texts_under_one_id_are_both_kept(spark):
    a, b, c = _texts(3, 40, 21)
    rows = [(1, a), (1, b), (1, b), (2, a + " more"), (3, c), (None, c), (None, c), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], ROW)
    kept = [(r.doc_id, r.text) for r in similar_texts.keep_one(docs).collect()]
    assert collections.Counter(kept) == collections.Counter([(1, a), (1, b), (3, c), (None, c), (None, c), (4, None), (5, "")])


@pytest.mark.parametrize("batch_rows,partitions", [(3, 7), (50, 3), (10_000, 1)])
def test_lines_across_batches_and_tasks_count_as_a_whole(spark, batch_rows, partitions):
    """Made-up lines, one of which nearly all documents have, against a plain count."""
    rng = random.Random(batch_rows)
    texts = ["\n".join(rng.choices(["Hot", *"abcdefgh", *(f"own {rng.random()}" for _ in range(9))], [30, *[1] * 17], k=rng.randrange(9))) for _ in range(120)]
    having = collections.Counter(line.lower() for t in texts for line in set(t.split("\n")) if line)
    keep = lambda t: "\n".join(x for x in t.split("\n") if having[x.lower()] < 10)
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows, "spark.sql.shuffle.partitions": partitions,
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, str(v))
    try:
        docs = _docs(spark, texts)
        assert {r.doc_id: r.text for r in line_dedup.drop_shared_lines(docs).collect()} == {i: keep(t) for i, t in enumerate(texts)}
        once = "\n".join(r.text for r in line_dedup.drop_shared_lines(docs, keep_first=True).collect()).lower().split("\n")
        assert all(once.count(line) == 1 for line, n in having.items() if n >= 10)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
