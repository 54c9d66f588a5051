"""Find license statements in texts.

Two layers work on a text's words.  Short phrases that name a license outright
are found by word hash in every text.  Where a text holds a word that license
statements, rights notices or license texts use, ordered signature rules run as
regular expressions over the words joined by single spaces.  Overlapping detections are resolved by
priority: one that lies inside a detection of higher priority is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wakat.llm.words import Words, doc_of, slices, split_words

#: Phrases that settle a license by themselves, with their labels.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def _dated(name: str, version: str) -> tuple[str, str]:
    """A GNU license's name with its version further on, as in file headers, or before it."""
    return (rf"gnu {name} as published by the free software foundation( either)? version {version}",
            rf"version {version}( 0)?( or( any)? later( version)?)? of the gnu {name}")


#: Label, then the license's names as regular expressions over lower-case words
#: with single spaces for punctuation.
LICENSES = (
    ("mit", "mit", "expat"),
    ("apache-2", r"apache( software)?( license)?( version)? 2( 0)?", "asl 2( 0)?"),
    ("apache-1.1", r"apache( software)?( license)?( version)? 1 1",),
    ("gpl-3", r"gnu (general public license|gpl)( version| v)? ?3( 0)?", "gpl ?v?3( 0)?( only| or later)?",
     *_dated("general public license", "3")),
    ("gpl-2", r"gnu (general public license|gpl)( version| v)? ?2( 0)?", "gpl ?v?2( 0)?( only| or later)?",
     *_dated("general public license", "2")),
    ("lgpl-3", r"(gnu )?(lesser general public license|lgpl)( version| v)? ?3( 0)?( only| or later)?",
     *_dated("lesser general public license", "3")),
    ("lgpl-2.1", r"(gnu )?(lesser general public license|lgpl)( version| v)? ?2 1( only| or later)?",
     *_dated("lesser general public license", "2 1")),
    ("agpl-3", r"(gnu )?(affero general public license|agpl)( version| v)? ?3( 0)?( only| or later)?",
     *_dated("affero general public license", "3")),
    ("bsd-2", r"(simplified|freebsd|2 clause|two clause) bsd", "bsd 2 clause"),
    ("bsd-3", r"(new|modified|revised|3 clause|three clause) bsd", "bsd 3 clause"),
    ("bsd-4", r"(original|4 clause|four clause) bsd", "bsd 4 clause"),
    ("0bsd", "0bsd", "zero clause bsd"),
    ("isc", "isc", "internet systems consortium"),
    ("mpl-2", r"mozilla public license( version| v)? 2( 0)?", "mpl 2( 0)?"),
    ("mpl-1.1", r"mozilla public license( version| v)? 1 1", "mpl 1 1"),
    ("epl-2", r"eclipse public license( version| v)? 2( 0)?", "epl 2( 0)?"),
    ("epl-1", r"eclipse public license( version| v)? 1( 0)?", "epl 1( 0)?"),
    ("eupl-1.2", r"european union public licen[cs]e( version| v)? 1 2", "eupl 1 2"),
    ("cddl-1", r"common development and distribution license( version)?( 1( 0)?)?", "cddl( 1( 0)?)?"),
    ("artistic-2", r"artistic( license)? 2( 0)?",),
    ("boost-1", r"boost software license( version)?( 1( 0)?)?", "bsl 1 0"),
    ("zlib", "zlib( libpng)?"),
    ("unlicense", "unlicense"),
    ("wtfpl", "wtfpl"),
    ("ofl-1.1", r"sil open font license( version)?( 1 1)?", "ofl 1 1"),
    ("odbl-1", r"open (data commons open )?database license", "odbl( 1 0)?"),
    ("cc0", r"cc0( 1 0)?( universal)?", "creative commons zero"),
    ("cc-by-nc-nd", r"cc by nc nd( \d \d)?", r"(creative commons )?attribution non ?commercial no ?deriv(ative)?s"),
    ("cc-by-nc-sa", r"cc by nc sa( \d \d)?", r"(creative commons )?attribution non ?commercial share ?alike"),
    ("cc-by-nc", r"cc by nc( \d \d)?", r"(creative commons )?attribution non ?commercial"),
    ("cc-by-nd", r"cc by nd( \d \d)?", r"(creative commons )?attribution no ?deriv(ative)?s"),
    ("cc-by-sa", r"cc by sa( \d \d)?", r"(creative commons )?attribution share ?alike"),
    ("cc-by", r"cc by( \d \d)?", r"creative commons attribution"),
    ("proprietary", r"proprietary( software)?",),
    # Without a version.  Where one is stated, the longer names above win.
    ("gpl", r"(gnu )?general public licen[cs]e", r"(gnu )?gpl"),
    ("lgpl", r"(gnu )?(lesser|library) general public licen[cs]e", r"(gnu )?lgpl"),
    ("agpl", r"(gnu )?affero general public licen[cs]e", r"(gnu )?agpl"),
    ("gfdl", r"(gnu )?free documentation licen[cs]e", "gfdl"),
    ("apache", r"apache( software)?( licen[cs]e)?"),
    ("bsd", "bsd"),
    ("mpl", r"mozilla public licen[cs]e", "mpl"),
    ("epl", r"eclipse public licen[cs]e", "epl"),
    ("eupl", r"european union public licen[cs]e", "eupl"),
    ("artistic", r"artistic( licen[cs]e)?"),
    ("cc", r"creative commons( licen[cs]e)?"),
)
#: Names that are ordinary words too: "license" after them states no license.
ORDINARY = ("expat", r"artistic( licen[cs]e)?")
#: How licenses are stated, strongest first: priority, confidence, frame.
STATEMENTS = (
    (5, 1.0, r"spdx license identifier {}"),
    (4, 0.95, r"(?:licen[cs]ed|released|distributed|published|available|provided|made available|covered|governed)"
              r" (?:to you )?(?:under|by)(?: the| an?)?(?: terms of(?: the| an?)?)?(?: conditions of(?: the)?)? {}(?: licen[cs]e)?"),
    # A name that ends in a version, or is a license by its last word, needs no further word.
    (3, 0.9, r"under(?: the| an?)?(?: terms(?: and conditions)? of(?: the| an?)?)? {}(?: licen[cs]e|(?<=licen[cs]e)|(?<=gpl)|(?<=\d))"),
    (2, 0.8, r"licen[cs]e(?: type| name)?(?: is| as)? {}"),
    (1, 0.7, r"{} licen[cs]e"),
)
#: Words of which a license's statement has at least one.
STATEMENT_WORDS = ("license", "licence", "licensed", "licenced", "released", "distributed", "published", "available",
                   "provided", "covered", "governed", "spdx", "gnu", "gpl", "lgpl", "agpl", "mpl", "epl", "eupl", "apache",
                   "cc", "cc0", "commons")
#: Rights notices and characteristic sentences of license texts: label, a word that
#: the sentence always has, and the sentence.  Where licenses share a beginning, the
#: longer sentence wins.
SENTENCES = (
    ("all-rights-reserved", "reserved", r"all (?:other )?rights(?: not expressly granted(?: herein)?)?(?: are)?(?: hereby)? reserved"),
    ("all-rights-reserved", "vorbehalten", r"alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", r"tous droits r(?:é|É|e)serv(?:é|É|e)s"),
    ("all-rights-reserved", "reservados", r"todos (?:los derechos|os direitos) reservados"),
    ("all-rights-reserved", "riservati", r"tutti i diritti(?: sono)? riservati"),
    ("all-rights-reserved", "voorbehouden", r"alle rechten voorbehouden"),
    ("all-rights-reserved", "reproduced", r"no part of this \w+ may be (?:\w+ ){0,3}?reproduced"),
    ("some-rights-reserved", "reserved", r"some rights reserved"),
    ("proprietary", "unauthorized", r"unauthorized (?:copying|use|reproduction|distribution)(?: or \w+)? of this \w+(?: via any medium)? is(?: strictly)? prohibited"),
    ("public-domain", "domain", r"(?:released|dedicated|placed|is) (?:in|into|to) the public domain"),
    ("mit", "hereby", r"permission is hereby granted free of charge(?: to any person obtaining a copy of this software)?"),
    ("mit", "permission", r"the above copyright notice and this permission notice shall be included in all copies"),
    ("boost-1", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl-1.1", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", "hereby", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby"
                      r" granted provided that"),
    ("0bsd", "hereby", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby"
                       r" granted(?! provided)"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms"),
    ("bsd", "redistributions", r"redistributions (?:of source code must retain|in binary form must reproduce) the above copyright notice"),
    ("bsd-3", "endorse", r"neither the names? of (?:\w+ ){1,12}?may be used to endorse or promote products"),
    ("bsd-4", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2", "compliance", r"you may not use this (?:file|software|work) except in compliance with the license"),
    ("apache-2", "contributor", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("apache-1.1", "apache", r"this product includes software developed by the apache software foundation"),
    ("gpl", "verbatim", r"everyone is permitted to copy and distribute verbatim copies of this license document"),
    ("wtfpl", "verbatim", r"everyone is permitted to copy and distribute verbatim or modified copies of this license document"),
    ("gpl-2", "freedom", r"the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3", "copyleft", r"the gnu general public license is a free copyleft license"),
    ("agpl-3", "copyleft", r"the gnu affero general public license is a free copyleft license"),
    ("lgpl-3", "incorporates", r"this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("mpl-2", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl", "accompanying", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("artistic", "package", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("cc0", "deed", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc", "redistribute", r"copy and redistribute the material in any medium or format"),
    ("cc", "licensor", r"the licensor hereby grants you a worldwide royalty free non ?sublicensable non exclusive irrevocable license"),
)
#: A text without any of these words holds no statement.
KEYWORDS = tuple(dict.fromkeys([*STATEMENT_WORDS, *(word for _, word, _ in SENTENCES)]))
#: Words without which a rule's regular expression cannot match.
_ANCHORS = {5: ("spdx",), 4: ("under", " by "), 3: ("under",), 2: ("licen",), 1: ("licen",)}


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    confidence: float
    anchors: tuple[str, ...]
    pattern: re.Pattern


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """Every way of stating each name of each license, in order of priority, then
    the sentences."""
    stated = tuple(Rule(label, priority, confidence, _ANCHORS[priority], re.compile(rf"\b{frame.format(f'(?:{name})')}\b"))
                   for priority, confidence, frame in STATEMENTS for label, *names in LICENSES for name in names
                   if priority > 1 or name not in ORDINARY)
    return stated + tuple(Rule(label, 3, 0.9, (word,), re.compile(rf"\b{sentence}\b")) for label, word, sentence in SENTENCES)


def _most_words(pattern: str) -> int:
    """No match has more words: each space of the pattern matches once, but for those in
    groups with a stated number of repeats, which hold one space each."""
    return 1 + pattern.count(" ") + sum(int(n) for n in re.findall(r"\{\d+,(\d+)\}", pattern))


@lru_cache(maxsize=1)
def reach() -> int:
    """How many words before or after its keyword a statement can extend."""
    return max(_most_words(rule.pattern.pattern) for rule in rules())


@dataclass(frozen=True)
class Detection:
    begin: int
    end: int
    label: str
    priority: int
    confidence: float


def resolve(found: list[Detection]) -> list[Detection]:
    """Drop detections that lie inside one of higher priority or, at the same
    priority, inside a longer one; of equal spans the first rule's stays."""
    kept: list[Detection] = []
    for x in sorted(found, key=lambda d: (-d.priority, d.begin - d.end)):
        if not any(k.begin <= x.begin and x.end <= k.end for k in kept):
            kept.append(x)
    return kept


_JOINT = re.compile(r"(?: licen[cs]e)? (?:and or|or|and)(?: the| an?)? ")


@lru_cache(maxsize=2)
def _names(ordinary: bool) -> tuple[tuple[str, re.Pattern], ...]:
    return tuple((label, re.compile(rf"(?:{name})\b")) for label, *names in LICENSES for name in names
                 if ordinary or name not in ORDINARY)


def _listed(text: str, stated: Detection) -> Iterator[Detection]:
    """Licenses named after a stated one, as in "MIT OR Apache-2.0"."""
    while joint := _JOINT.match(text, stated.end):
        found = [(m.end(), label) for label, name in _names(stated.priority == 5) if (m := name.match(text, joint.end()))]
        if not found:
            return
        end, label = max(found, key=lambda f: f[0])
        stated = Detection(joint.end(), end, label, stated.priority, stated.confidence)
        yield stated


def detect(text: str) -> list[Detection]:
    """Resolved detections in a text of lower-case words with single spaces."""
    found = resolve([Detection(*m.span(), rule.label, rule.priority, rule.confidence)
                     for rule in rules() if any(a in text for a in rule.anchors) for m in rule.pattern.finditer(text)])
    listed = [x for d in found if d.priority > 1 for x in _listed(text, d)]
    return resolve(found + listed) if listed else found


def _places(hashes: np.ndarray, rows: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase's words stand one after the other in one text."""
    at = np.flatnonzero(hashes[:len(hashes) - len(phrase) + 1] == phrase[0]) if len(hashes) >= len(phrase) else np.zeros(0, int)
    for k in range(1, len(phrase)):
        at = at[hashes[at + k] == phrase[k]]
    return at[rows[at] == rows[at + len(phrase) - 1]]


def _surroundings(at: np.ndarray, rows: np.ndarray, docs: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(row, first word, end) of the runs of words within reach of a keyword."""
    begin = end = row = -1
    for i in at.tolist():
        if rows[i] != row or i - reach() > end:
            if row >= 0:
                yield row, begin, end
            row = int(rows[i])
            begin = max(i - reach(), int(docs[row]))
        end = min(i + reach() + 1, int(docs[row + 1]))
    if row >= 0:
        yield row, begin, end


#: No further license of a list takes more words, with those that join it to the list.
_LONGEST_LISTED = _most_words(_JOINT.pattern) + max(_most_words(name) for _, *names in LICENSES for name in names)


def _detect_around(words: Words, row: int, begin: int, end: int) -> list[Detection]:
    """Detections in some words of a text, and in those after them while a list of licenses goes on."""
    while True:
        joined = b" ".join([words.data[b:e].tobytes() for b, e in zip(words.begin[begin:end], words.end[begin:end])]).lower().decode()
        found, stop = detect(joined), int(words.docs[row + 1])
        if end == stop or all(joined.count(" ", d.end) >= _LONGEST_LISTED for d in found):
            return found
        end = min(2 * end - begin, stop)


SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double")


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its id; n_words; the number of places of
    the fixed phrases with the first and last word they start at (NULL without
    any); the phrases' labels; all labels; and the confidence of the surest
    detection, 0 without one.  NULL and empty texts have no words."""
    id_type = docs.schema[doc_id].dataType.simpleString()

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = [(split_words(pa.array([p])).hashes, label) for p, label in PHRASES.items()]
        keywords = split_words(pa.array([" ".join(KEYWORDS)])).hashes
        likely = np.zeros(1 << 16, bool)
        likely[keywords & np.uint64(0xFFFF)] = True
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            rows, n = doc_of(words.docs), batch.num_rows
            base, labels = [set() for _ in range(n)], [set() for _ in range(n)]
            count, score = np.zeros(n, np.int64), np.zeros(n)
            first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            for phrase, label in phrases:
                at = _places(words.hashes, rows, phrase)
                row, place = rows[at], at - words.docs[rows[at]]
                np.add.at(count, row, 1)
                np.minimum.at(first, row, place)
                np.maximum.at(last, row, place)
                score[row] = 0.9
                for r in set(row.tolist()):
                    base[r].add(label)
            near = np.flatnonzero(likely[words.hashes & np.uint64(0xFFFF)])
            for r, begin, end in _surroundings(near[np.isin(words.hashes[near], keywords)], rows, words.docs):
                for d in _detect_around(words, r, begin, end):
                    labels[r].add(d.label)
                    score[r] = max(score[r], d.confidence)
            missing = count == 0
            joined_labels = [",".join(sorted(b | x)) for b, x in zip(base, labels)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(words.docs)), pa.array(count), pa.array(first, mask=missing),
                 pa.array(last, mask=missing), pa.array([",".join(sorted(b)) for b in base]),
                 pa.array(joined_labels), pa.array(score)],
                [doc_id, *(c.split()[0] for c in SCHEMA.split(", "))])

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(scanned, f"`{doc_id}` {id_type}, {SCHEMA}")


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License statements of every document."""
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet"))
