"""Drop lines that many documents share.

Lines are hashed to 128 bits and dealt out by ranges of (line, document), so a
line found in a third of all documents spreads over many tasks.  Each task
streams its sorted rows and settles all lines but those at its borders, of which
few are left to settle together.  What comes back per document is a compressed bitmap of the lines
to keep, not text; texts move once, when the bitmaps are applied.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, StringType

from wakat.llm.words import SPACES
from wakat.session import run_folder


def _hashed_lines(min_chars: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines, docs, places = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for place, line in enumerate((text or "").encode().lower().split(b"\n")):
                    key = line.strip(SPACES)
                    # UTF-8 takes up to four bytes a character.
                    if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                        lines.append(xxhash.xxh3_128_digest(key))
                        docs.append(doc)
                        places.append(place)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines, pa.binary()), pa.array(docs, pa.int64()), pa.array(places, pa.int32())],
                ["line", "doc", "place"])
    return hashed


_FOUND = pa.schema([("line", pa.binary()), ("doc", pa.int64()), ("place", pa.int32()), ("n_docs", pa.int64()), ("first", pa.bool_())])


class _Run:
    """The rows of one line that a task has seen so far.  They wait until enough documents
    have the line; what comes after that is passed on at once."""

    def __init__(self, line: bytes, at_border: bool):
        self.line, self.at_border = line, at_border
        self.n_docs, self.last_doc, self.begin, self.waiting = 0, None, None, []


def _shared_rows(min_docs: int):
    """The rows of lines that ``min_docs`` documents have.  Rows come sorted by line,
    document and place.

    Of a task's first and last line others may have more rows.  Its rows are passed on with
    the line, to be settled together; if the last one is settled already, a row without a
    place tells how many documents had it."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = None

        def rows(docs, places, new, line=None, begins=None):
            first = np.zeros(len(docs), bool) if begins is None else begins
            return pa.RecordBatch.from_arrays([pa.array([line] * len(docs), pa.binary()), pa.array(docs), pa.array(places),
                                               pa.array(new.astype(np.int64)), pa.array(first)], schema=_FOUND)

        def add(run, docs, places, new):
            new = new.copy()
            new[0] = docs[0] != run.last_doc
            run.n_docs, run.last_doc = run.n_docs + int(new.sum()), docs[-1]
            if run.at_border:
                yield rows(docs, places, new, run.line)
                return
            begins = np.zeros(len(docs), bool)
            if run.begin is None:
                run.begin, begins[0] = int(docs[0]), True
            run.waiting.append((docs, places, new, None, begins))
            if run.n_docs >= min_docs:
                yield from (rows(*part) for part in run.waiting)
                run.waiting = []

        for batch in batches:
            if not batch.num_rows:
                continue
            lines = np.array(batch.column(0).to_pylist(), dtype="V16").view("u8").reshape(-1, 2)
            docs, places = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            new_line = np.concatenate([[True], (lines[1:] != lines[:-1]).any(axis=1)])
            new = new_line | np.concatenate([[True], docs[1:] != docs[:-1]])
            starts = np.append(np.flatnonzero(new_line), len(docs))
            if run is None or run.line != batch.column(0)[0].as_py():
                run = _Run(batch.column(0)[0].as_py(), run is None)
            yield from add(run, *(x[:starts[1]] for x in (docs, places, new)))
            if len(starts) == 2:
                continue
            # Lines that begin and end within the batch.
            begin, end = starts[1], starts[-2]
            if end > begin:
                inner = starts[1:-2]
                enough = np.repeat(np.add.reduceat(new[begin:end].astype(np.int64), inner - begin) >= min_docs, np.diff(starts[1:-1]))
                yield rows(docs[begin:end][enough], places[begin:end][enough], new[begin:end][enough], None, new_line[begin:end][enough])
            run = _Run(batch.column(0)[int(end)].as_py(), False)
            yield from add(run, docs[end:], places[end:], new[end:])
        if run and not run.at_border:
            for docs, places, new, *_ in run.waiting:
                yield rows(docs, places, new, run.line)
            if not run.waiting:
                yield pa.RecordBatch.from_pylist([{"line": run.line, "doc": run.begin, "n_docs": run.n_docs, "first": False}], _FOUND)
    return shared


@F.pandas_udf(BinaryType())
def _keep_bitmap(dropped: pd.Series) -> pd.Series:
    def bitmap(places):
        keep = np.ones(max(places) // 8 * 8 + 8, bool)  # whole bytes
        keep[places] = False
        return zlib.compress(np.packbits(keep).tobytes())
    return dropped.map(bitmap)


@F.pandas_udf(StringType())
def _kept_text(text: pd.Series, bitmap: pd.Series) -> pd.Series:
    def kept(text, bitmap):
        if text is None or bitmap is None:
            return text
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8))
        lines = text.split("\n")
        return "\n".join([x for i, x in enumerate(lines) if i >= len(keep) or keep[i]])
    return pd.Series([kept(t, b) for t, b in zip(text, bitmap)], dtype=object)


def _doc_key(doc_id: str, text: str):
    return F.xxhash64(F.col(doc_id), F.col(text))


def line_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_docs: int = 10,
                 min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Which lines each document keeps: doc (a hash of id and text), n_dropped,
    and keep, a zlib-compressed bitmap with one bit per line from the first to
    the last dropped one; later lines are kept.  Documents that keep all lines
    have no row.

    Lines are compared without white space at their ends and with A-Z lowered.
    Those of ``min_chars`` characters found in ``min_docs`` documents go, except
    for the first occurrence if ``keep_first``.  Rows equal in id and text count
    as one document; a NULL text has one empty line; a NULL id is an id."""
    spark = docs.sparkSession
    store = run_folder(spark, "lines")
    (docs.select(_doc_key(doc_id, text).alias("doc"), F.col(text).alias("text"))
     .mapInArrow(_hashed_lines(min_chars), "line binary, doc long, place int").write.parquet(store))
    lines = spark.read.parquet(store)
    (lines.repartitionByRange("line", "doc").sortWithinPartitions("line", "doc", "place")
     .mapInArrow(_shared_rows(min_docs), "line binary, doc long, place int, n_docs long, first boolean").write.parquet(f"{store}-shared"))
    found = spark.read.parquet(f"{store}-shared")
    settled, open_ = found.where("line is null"), found.where("line is not null")
    # At most two lines for each task.  A row without a place comes before all others.
    totals = (open_.groupBy("line").agg(F.sum("n_docs").alias("docs"), F.min(F.struct("doc", "place")).alias("begin"))
              .where(F.col("docs") >= min_docs))
    open_ = open_.join(F.broadcast(totals), "line").where("place is not null").withColumn("first", F.struct("doc", "place") == F.col("begin"))
    dropped = settled.select("doc", "place", "first").unionByName(open_.select("doc", "place", "first"))
    if keep_first:
        dropped = dropped.where("not first")
    # Bitmaps grow with the documents, so they are merged with them at every size.
    return (dropped.groupBy("doc").agg(F.collect_set("place").alias("places"))
            .select("doc", F.size("places").alias("n_dropped"), _keep_bitmap("places").alias("keep")).hint("merge"))


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **rules) -> DataFrame:
    """``docs`` with shared lines taken out of ``text``; see ``line_bitmaps``
    for the rules.  All rows and columns stay; a text may become empty."""
    bitmaps = line_bitmaps(docs, doc_id, text, **rules)
    rows = docs.select(F.struct("*").alias("row"), _doc_key(doc_id, text).alias("doc")).join(bitmaps, "doc", "left")
    return rows.select(*[(_kept_text(F.col("row")[c], "keep") if c == text else F.col("row")[c]).alias(c)
                         for c in docs.columns])


def shared_line_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's lines, dropped lines and the digest of what stays, when
    lines found in ten documents lose all their copies."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    rows = docs.withColumn("doc", _doc_key("doc_id", "text")).join(line_bitmaps(docs), "doc", "left")
    text = F.coalesce("text", F.lit(""))
    return rows.select(
        "doc_id", F.size(F.split(text, "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
        F.sha2(_kept_text(text, "keep"), 256).alias("kept_sha256"))
