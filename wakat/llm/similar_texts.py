"""Link texts that share most of their runs of words, by chosen-path join.

A text is the set of its runs of five words.  Sets are split by a sampled shared
token, the run with the least value of a random hash; buckets that stay large are
split again by the next token.  Small buckets are compared row by row.  Similar
sets may part at a split, so ten runs with other tokens are made.  That is enough
where buckets are small at once.  In a bucket that stays large, two sets must agree
on up to six tokens, so sets that were in a large one make further runs with fresh
tokens, until two sets of similarity 0.8 miss each other in all runs less than once
in 10^5 times.  What this finds are candidates; their sets are then compared exactly,
in blocks, so that a group of any size is spread over many tasks and no table of all
its pairs is made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from wakat.llm.components import components
from wakat.llm.words import doc_of, mix, rolling, slices, split_words
from wakat.session import run_folder

RUNS, DEPTH = 10, 6
HASHES = 64
#: How often two sets of similarity 0.8 may miss each other in all runs, and the runs
#: that takes beyond the first where they must agree on all tokens.
MISSED = 1e-5
FURTHER = math.ceil(math.log(MISSED) / math.log(1 - 0.8 ** DEPTH)) - RUNS
#: The most sets compared with each other in a bucket, and in a block.
BUCKET, BLOCK = 32, 256
#: Estimated similarity that makes a candidate.  Sets of similarity 0.8 are estimated
#: lower less than once in 10^5 times.
CANDIDATE = 0.55
_FACTORS = mix(np.arange(1, HASHES + FURTHER * DEPTH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words of each text, and where each text's begin.
    A shorter text is one run."""
    words = split_words(texts)
    rows, count = doc_of(words.docs), np.diff(words.docs)
    runs = rolling(words.hashes, size)
    inside = np.flatnonzero(rows[:len(runs)] == rows[size - 1:]) if len(runs) else np.zeros(0, np.int64)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = [rolling(words.hashes[words.docs[r]:words.docs[r + 1]], int(count[r]))[0] for r in short]
    doc = np.concatenate([rows[inside], short])
    run = np.concatenate([runs[inside], np.array(whole, np.uint64)]).astype(np.uint32)
    both = np.unique(doc.astype(np.uint64) << np.uint64(32) | run)
    return both.astype(np.uint32), np.searchsorted(both >> np.uint64(32), np.arange(len(texts) + 1))


def _least(runs: np.ndarray, starts: np.ndarray, factor: np.uint32) -> np.ndarray:
    """The least value of a random hash in each set."""
    return np.minimum.reduceat((x := runs * factor) ^ (x >> np.uint32(15)), starts)


def _further_buckets(runs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each set's bucket in every further run, a hash of all its tokens there."""
    buckets = np.tile(np.arange(FURTHER, dtype=np.uint64), (len(starts), 1))
    for k, factor in enumerate(_FACTORS[HASHES:]):
        buckets[:, k // DEPTH] = mix(buckets[:, k // DEPTH] + _least(runs, starts, factor) + np.uint64(1))
    return buckets.view(np.int64)


def _sets(size: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            runs, docs = shingles(batch.column("text"), size)
            filled = np.flatnonzero(np.diff(docs))
            if not len(filled):
                continue
            starts = docs[filled]
            least = np.column_stack([_least(runs, starts, f) for f in _FACTORS[:HASHES]])
            wide = mix(runs.astype(np.uint64) + np.uint64(1))
            name = mix(np.add.reduceat(wide, starts) ^ mix(np.bitwise_xor.reduceat(wide, starts)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(filled)), pa.array(name.view(np.int64)),
                 pa.array([row.tobytes() for row in least], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(starts) + 1) * FURTHER, pa.int32()),
                                          pa.array(_further_buckets(runs, starts).ravel())),
                 pa.array([runs[a:b].tobytes() for a, b in zip(docs[filled], docs[filled + 1])], pa.binary())],
                ["id", "name", "least", "further", "runs"])
    return sets


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's sampled tokens, one row per run."""
    for batch in batches:
        least = np.frombuffer(b"".join(batch.column("least").to_pylist()), np.int32).reshape(-1, HASHES)
        tokens = np.ascontiguousarray(least[:, :RUNS * DEPTH]).ravel()
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("name").to_numpy(), RUNS)), pa.array(np.tile(np.arange(RUNS), batch.num_rows)),
             pa.ListArray.from_arrays(pa.array(np.arange(0, len(tokens) + 1, DEPTH), pa.int32()), pa.array(tokens))],
            ["name", "run", "tokens"])


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches where the first column changes, never within a group."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch.column(0).to_numpy()
        cuts = np.flatnonzero(group[1:] != group[:-1]) + 1
        if rest and rest[-1].column(0)[-1].as_py() != group[0]:
            yield pa.concat_batches(rest)
            rest = []
        if len(cuts):
            yield pa.concat_batches([*rest, batch.slice(0, int(cuts[-1]))])
            rest, batch = [], batch.slice(int(cuts[-1]))
        rest.append(batch)
    if rest:
        yield pa.concat_batches(rest)


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _bucket_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all sets of a bucket and link each to the first of those that it
    can be reached from."""
    for batch in _whole_groups(batches):
        bucket, name = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        least = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint32).reshape(-1, HASHES)
        close = []
        for k in range(1, min(BUCKET, len(bucket))):
            at = np.flatnonzero(bucket[k:] == bucket[:-k])
            if not len(at):
                break
            at = at[(least[at] == least[at + k]).mean(axis=1) >= CANDIDATE]
            close.append((at, at + k))
        if close:
            a, b = (np.concatenate(x) for x in zip(*close))
            first = _first_reached(len(bucket), a, b)
            linked = np.flatnonzero(first != np.arange(len(first)))
            yield _links(name[linked], name[first[linked]])


def _first_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least row that each of n rows is connected to by links a-b."""
    first = np.arange(n)
    while True:
        new = first.copy()
        np.minimum.at(new, a, first[b])
        np.minimum.at(new, b, first[a])
        new = new[new]
        if (new == first).all():
            return first
        first = new


def _common(runs: list[np.ndarray]) -> np.ndarray:
    """How many runs each two sets have in common."""
    row = np.repeat(np.arange(len(runs)), [len(x) for x in runs])
    _, column, count = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    order = np.cumsum(count > 1) - 1
    row, column, common = row[shared], order[column[shared]], np.zeros((len(runs), len(runs)), np.float32)
    for begin in range(0, int((count > 1).sum()), 8192):
        here = (column >= begin) & (column < begin + 8192)
        has = np.zeros((len(runs), min(8192, int((count > 1).sum()) - begin)), np.float32)
        has[row[here], column[here] - begin] = 1
        common += has @ has.T
    return common


def _exact_links(threshold: float):
    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches):
            group, name, copies, side = (batch.column(k).to_numpy() for k in range(4))
            runs = [np.frombuffer(x, np.uint32) for x in batch.column(4).to_pylist()]
            cuts = np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]])
            first, links = name.copy(), np.zeros(len(group), np.int64)
            for at in map(slice, cuts[:-1].tolist(), cuts[1:].tolist()):
                size, common = np.array([len(x) for x in runs[at]]), _common(runs[at])
                linked = common >= threshold * (size[:, None] + size - common) - 1e-6
                np.fill_diagonal(linked, False)
                if side[at].any():  # two blocks: only links between them are new
                    linked &= side[at][:, None] != side[at]
                links[at] = linked @ copies[at]
                first[at] = name[at][_first_reached(len(size), *np.nonzero(linked))]
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(name[found]), pa.array(first[found]), pa.array(links[found])], ["a", "b", "links"])
    return exact


def _compared(buckets: DataFrame, names: DataFrame) -> DataFrame:
    """Links between the sets of small buckets that look similar."""
    return (buckets.join(names.select("name", "least"), "name").select("bucket", "name", "least")
            .repartition("bucket").sortWithinPartitions("bucket", "name").mapInArrow(_bucket_links, "a long, b long"))


def _candidates(names: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Links between sets that meet in a bucket and look similar, and the names of
    the sets that were in a large bucket."""
    spark = names.sparkSession
    rows = names.select("name", "least").mapInArrow(_paths, "name long, run long, tokens array<int>").withColumn("bucket", F.xxhash64("run", F.get("tokens", F.lit(0))))
    small, large, crowded = [], [], None
    for depth in range(1, DEPTH + 1):
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("name").alias("first")).where("n > 1")
        rows.join(sizes, "bucket").write.parquet(f"{folder}/depth-{depth}")
        met = spark.read.parquet(f"{folder}/depth-{depth}")
        small.append(met.where(F.col("n") <= BUCKET).select("bucket", "name"))
        rows = met.where(F.col("n") > BUCKET)
        crowded = rows.select("name").distinct() if crowded is None else crowded
        if rows.isEmpty():
            break
        if depth == DEPTH:
            # Sets that share all sampled tokens: the exact comparison takes them apart.
            large.append(rows.select(F.col("name").alias("a"), F.col("first").alias("b")))
        else:
            rows = rows.select("name", "run", "tokens", F.xxhash64("bucket", F.get("tokens", F.lit(depth))).alias("bucket"))
    buckets = small[0]
    for more in small[1:]:
        buckets = buckets.union(more)
    links = _compared(buckets, names)
    return (links.union(large[0]) if large else links), crowded


def _clusters(names: DataFrame, folder: str) -> DataFrame:
    """Connected candidates: a, and b, the least name of its cluster.  Further runs
    look only at buckets where sets of different clusters meet, as all sets of one
    cluster are compared anyway."""
    links, crowded = _candidates(names, folder)
    clusters = components(links, f"{folder}/candidates")
    rows = (names.join(crowded, "name", "left_semi").join(clusters.withColumnRenamed("a", "name"), "name", "left")
            .select("name", F.coalesce("b", "name").alias("cluster"), F.explode("further").alias("bucket")))
    mixed = (rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("name").alias("first"), F.min("cluster").alias("least"), F.max("cluster").alias("most"))
             .where("least < most").select("bucket", "n", "first"))
    rows.join(mixed, "bucket").select("bucket", "name", "n", "first").write.parquet(f"{folder}/further")
    met = names.sparkSession.read.parquet(f"{folder}/further")
    if met.isEmpty():
        return clusters
    more = _compared(met.where(F.col("n") <= BUCKET), names).union(met.where(F.col("n") > BUCKET).select("name", "first"))
    return components(clusters.select("a", "b").union(more), f"{folder}/all-candidates")


def similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = 0.8, shingle: int = 5) -> DataFrame:
    """One row per document: its id; class_id, the least id of the documents it is
    connected to by links; and n_links, how many other documents have a similarity
    (Jaccard, of distinct runs of ``shingle`` words) of ``threshold`` with it.

    Texts equal in their runs are compared once and counted each.  A text without
    words is linked to nothing; a shorter text is one run.  Rows without an id are
    left out; repeated ids count as documents of their own."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "similar-texts")
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("id is not null")
    rows.mapInArrow(_sets(shingle), f"id {kind}, name long, least binary, further array<long>, runs binary").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    (sets.groupBy("name").agg(F.count("*").alias("copies"), F.min("id").alias("id"), F.min("least").alias("least"),
                               F.min("further").alias("further"))
     .write.parquet(f"{folder}/names"))
    names = spark.read.parquet(f"{folder}/names")

    clusters = _clusters(names, folder)
    clusters = clusters.select(F.col("a").alias("name"), F.col("b").alias("cluster")).union(clusters.select("b", "b").distinct())
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("name"), "blocks").cast("int")
    members = (clusters.join(blocks, "cluster").join(names.select("name", "copies", "id"), "name").withColumn("block", own)
               .join(sets.select("id", "name", "runs"), ["name", "id"]).dropDuplicates(["name"])
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    compared = members.select(
        F.xxhash64("cluster", F.least("block", "other"), F.greatest("block", "other")).alias("group"), "name", "copies",
        F.when(F.col("block") > F.col("other"), 1).otherwise(0).alias("side"), "runs")
    (compared.repartition("group").sortWithinPartitions("group", "name")
     .mapInArrow(_exact_links(threshold), "a long, b long, links long").write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")

    classes = components(links, f"{folder}/classes").select(F.col("a").alias("name"), F.col("b").alias("class"))
    counts = links.groupBy(F.col("a").alias("name")).agg(F.sum("links").alias("links"))
    named = names.select("name", "copies", "id").join(classes, "name", "left").join(counts, "name", "left").withColumn("class", F.coalesce("class", "name"))
    least = named.groupBy("class").agg(F.min("id").alias("class_id"))
    result = named.join(least, "class").select("name", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = sets.select("id", "name").join(result, "name").select("id", "class_id", "n_links")
    alone = rows.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")).select("id", F.col("id").alias("class_id"), F.lit(0).cast("long"))
    return linked.union(alone).withColumnRenamed("id", doc_id)


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class of similar texts, that with the least id.
    Different texts under one id are judged apart, of equal rows one stays, and rows
    without an id all stay."""
    key = F.when(F.col(doc_id).isNotNull(), F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text")))
    keyed = docs.withColumn("__key", key)
    kept = (similar_texts(keyed.select("__key", text), "__key", text, **options).where("__key = class_id")
            .select(F.col("__key.id").alias("__id"), F.col("__key.text").alias("__text")).distinct())
    same = (keyed["__key.id"] == kept["__id"]) & (keyed["__key.text"] == kept["__text"])
    return (keyed.join(kept, same, "left_semi").dropDuplicates(["__key"]).union(keyed.where("__key is null"))).drop("__key")


def similar_text_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's class of similar texts and its number of links."""
    return similar_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
