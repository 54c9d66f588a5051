"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger neighbours (or itself and its smaller ones) to the
    least of itself and its neighbours."""
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))) if larger else edges
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    linked = both.join(least, "a")
    if larger:
        new = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        new = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return new.where("a > b").distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """``links`` has columns a and b.  Returns one row for each linked node that
    isn't the least of its component: a, and b, that least node.  Rounds are
    written below ``folder``; each shortens the ways to the least node, so few are
    needed even for long chains, and no node's links are gathered in one row."""
    spark, n, before = links.sparkSession, 0, None
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    while True:
        edges.write.parquet(f"{folder}/{n}")
        edges = spark.read.parquet(f"{folder}/{n}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before, n = state, n + 1
        edges = _stars(_stars(edges, larger=True), larger=False)
