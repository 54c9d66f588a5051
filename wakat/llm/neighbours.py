"""Nearest neighbours by inner product, with an adaptive scan of dimensions.

Vectors are dealt into lists around centroids.  A query visits its nearest lists.
There, rotated vectors are read in blocks of columns: after each block, a
candidate whose partial distance is already too large, by a test that holds for
random rotations, is given up without reading the rest.  One more component makes
all vectors equally long, so the smallest distance is the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

#: Rows of a list, and queries, that one task compares at once.
GROUP = 4096
COLUMNS = 16
#: Standard deviations by which a partial distance must be too large.
CERTAINTY = 2.1


def _centroids(x: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    centres = x[np.linspace(0, len(x) - 1, n).astype(int)]
    for _ in range(rounds):
        near = _nearest(x, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        count = np.bincount(near, minlength=n)[:, None]
        centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    return centres


def _nearest(x: np.ndarray, centres: np.ndarray, k: int) -> np.ndarray:
    distance = np.square(centres).sum(axis=1) - 2 * x @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :k]


def scan(queries: np.ndarray, rotated: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a row that may be among its ``k`` nearest.

    All pairs are compared block by block of columns while many are in the race;
    once few are left, only those are read on."""
    size = rotated.shape[1]
    slack = 1e-9 * np.square(rotated).sum(axis=1).max(initial=0)
    best, found = np.full((len(queries), k), np.inf), []
    for begin in range(0, len(rotated), 512):
        rows, pairs = rotated[begin:begin + 512], None
        partial, limit = np.zeros((len(queries), len(rows))), best.max(axis=1)
        for column in range(0, size, COLUMNS):
            read = min(column + COLUMNS, size)
            q, x = queries[:, column:read], rows[:, column:read]
            # Partial distances of a random rotation grow evenly with the columns.
            bound = limit * (read / size * (1 + CERTAINTY / np.sqrt(read)) ** 2 if read < size else 1) + slack
            if pairs is None:
                partial += np.square(q).sum(axis=1)[:, None] + np.square(x).sum(axis=1) - 2 * q @ x.T
                near = partial <= bound[:, None]
                if read == size or near.mean() < 1 / 16:
                    pairs = np.nonzero(near)
                    distance = partial[pairs]
            else:
                distance += np.square(q[pairs[0]] - x[pairs[1]]).sum(axis=1)
                near = distance <= bound[pairs[0]]
                pairs, distance = (pairs[0][near], pairs[1][near]), distance[near]
        partial[:] = np.inf
        partial[pairs] = distance
        best = np.partition(np.column_stack([best, partial]), k - 1)[:, :k]
        found.append((pairs[0], pairs[1] + begin, distance))
    query, row, distance = (np.concatenate(x) for x in zip(*found))
    near = distance <= best.max(axis=1)[query] + slack
    return query[near], row[near]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding",
            probe: float = 0.6, fit_rows: int = 20_000) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products for each row
    of ``queries``, itself left out: query_id, rank from 1, vec_id and score.
    Ties go to the smaller id.

    Centroids are fitted on at most ``fit_rows`` vectors; all are indexed.  Each
    query visits the share ``probe`` of the lists.  Vectors that are NULL or zero,
    hold NULL or non-finite components, or differ in length from most, take no
    part; nor do rows without an id."""
    spark = vectors.sparkSession
    valid = (F.col("id").isNotNull() & F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
             & F.exists("x", lambda v: v != 0))
    read = lambda df: df.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("x")).where(valid)
    rows = read(vectors)
    length = F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v)
    sizes = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n"), F.max(length).alias("longest")).orderBy(F.desc("n"), "size").first()
    result = "query_id long, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, n, longest = sizes
    rows = rows.where(F.size("x") == size)

    def lifted(x: np.ndarray) -> np.ndarray:
        return np.column_stack([x, np.sqrt(np.maximum(longest - np.square(x).sum(axis=1), 0))])

    sample = np.array([r.x for r in rows.orderBy(F.xxhash64("id"), "id").limit(fit_rows).collect()])
    lists = max(1, min(int(n ** 0.5) // 2, len(sample) // 4, 4096))
    model = spark.sparkContext.broadcast(
        (_centroids(lifted(sample), lists), np.linalg.qr(np.random.default_rng(11).normal(size=(size + 1, size + 1)))[0]))
    visits = max(min(lists, 16), round(lists * probe))

    def dealt(visits: int, lift):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = np.stack(batch.column("x").to_numpy(zero_copy_only=False))
                    near = _nearest(lift(x), model.value[0], visits).astype(np.int32)
                    spans = pa.array(np.arange(0, near.size + 1, visits), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id"), batch.column("x"), pa.ListArray.from_arrays(spans, pa.array(near.ravel()))], ["id", "x", "lists"])
        return deal

    schema = "id long, x array<double>, lists array<int>"
    stored = rows.mapInArrow(dealt(1, lifted), schema).select("id", "x", F.explode("lists").alias("list"))
    asked = (read(queries).where(F.size("x") == size).mapInArrow(dealt(visits, lambda x: np.column_stack([x, np.zeros(len(x))])), schema)
             .select("id", "x", F.explode("lists").alias("list")))
    # Long lists, and lists that many queries visit, are cut so that no task gets more than a group of either.
    parts = [{r["list"]: -(-r["count"] // GROUP) for r in side.groupBy("list").count().collect()} for side in (stored, asked)]
    cuts = spark.createDataFrame([(k, v, parts[1][k]) for k, v in parts[0].items() if k in parts[1]], "list int, rows int, queries int")
    own = lambda side, mine, other: (
        side.join(F.broadcast(cuts), "list").withColumn(mine, F.pmod(F.xxhash64("id"), mine).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))).groupBy("list", "rows", "queries"))

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values("id")
            ids, x, q = rows["id"].to_numpy(), np.stack(rows["x"]), np.stack(queries["x"])
            turned, asked = lifted(x) @ model.value[1], np.column_stack([q, np.zeros(len(q))]) @ model.value[1]
            names = queries["id"].to_numpy()
            for begin in range(0, len(q), 32):
                # One more, as the query itself may be among them.
                query, at = scan(asked[begin:begin + 32], turned, k + 1)
                query += begin
                other = ids[at] != names[query]
                query, at = query[other], at[other]
                score = (x[at] * q[query]).sum(axis=1)
                order = np.lexsort((ids[at], -score, query))
                order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
                found.append(pd.DataFrame({"query_id": names[query[order]], "vec_id": ids[at[order]], "score": score[order]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    pairs = own(asked, "queries", "rows").cogroup(own(stored, "rows", "queries")).applyInPandas(compare, result)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
