"""Mixing sources to target shares by weighted fair queueing.

Each source is a queue of its documents in shuffled order, gone through again when the
source must repeat.  A document's finish time is the number of words its queue has given
up to its end, divided by the source's target, so all queues reach their targets at time
1.  Taking documents in order of finish time up to the whole budget gives the mix, and
any beginning of it has about the same shares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from wakat.session import run_folder

#: Queues, and the order of all documents, are summed up in so many slices, so that no
#: task sorts a whole source.
SLICE_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, copies: int) -> DataFrame:
    """The target of each source of ``sizes`` (columns source and source_size, one row
    for each source).  The sources by code point, NULL last, have ``weights`` in turn, and
    share ``share`` times all words.  No target is above ``copies`` times the source's
    size; what that leaves over is shared by weight among the others.

    Adds ``queue`` (the source's number from 0), ``target`` and ``budget``, the words shared.
    One task orders the sources, of which there is one row each."""
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full = copies * F.col("source_size").cast("double")
    queues = (sizes.withColumn("queue", turn)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("queue") % len(weights) + 1))
              .withColumn("budget", share * F.sum("source_size").over(everything)))
    # In order of the level at which sources are full, the level rises as long as they are.
    by_level = Window.orderBy(full / F.col("weight"), "queue").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = F.col("budget") - (F.sum(full).over(by_level) - full)
    level = left / (F.sum("weight").over(everything) - F.sum("weight").over(by_level) + F.col("weight"))
    return (queues.withColumn("level", level).withColumn("target", F.least(full, F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "queue", "target", "budget"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.0, copies: int = 2, key: str = "doc_id",
                text: str = "text", source: str = "source", folder: str | None = None) -> DataFrame:
    """Each document with the number of its words that the mix takes, in the mix's order.

    Returns ``key``, size (words separated by ASCII white space), source_size, target (see
    ``source_targets``), taken (size times the number of copies taken, at most ``copies``)
    and finish, the time at which the mix reaches the document first.  A source misses its
    target by about one document at most, as documents are taken whole.

    A NULL or empty text has size 0 and a NULL source is a source of its own.  Repeated
    rows, and rows with the same or a NULL key, each count as a document.  If no text has
    words, targets are 0, nothing is taken and finish is NULL.  Other columns of ``docs``
    are not read.  Texts are read once: their sizes are written below ``folder``."""
    spark, folder = docs.sparkSession, folder or run_folder(docs.sparkSession, "mix")
    (docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.xxhash64(key).alias("place"),
                 F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long").alias("size"))
     .write.parquet(f"{folder}/sizes"))
    sizes = spark.read.parquet(f"{folder}/sizes").withColumn("slice", F.shiftright("place", 64 - SLICE_BITS))

    # Words of each slice of each source, and from those all that is known of a slice.
    slices = sizes.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, copies)
    earlier = Window.partitionBy("queue").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (slices.alias("s").join(targets.alias("t"), F.expr("s.source <=> t.source")).drop("source")
              .withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))))
    slices.write.parquet(f"{folder}/slices")
    slices = spark.read.parquet(f"{folder}/slices")
    names = targets.select("source", "queue")
    names.write.parquet(f"{folder}/queues")
    queued = sizes.alias("s").join(spark.read.parquet(f"{folder}/queues").alias("t"), F.expr("s.source <=> t.source")).drop("source")
    in_slice = Window.partitionBy("queue", "slice").orderBy("place", "key", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    queued = (queued.join(slices.drop("words"), ["queue", "slice"])
              .withColumn("given", F.col("before") + F.sum("size").over(in_slice))
              .select("key", "size", "queue", "source_size", "target", "budget", "given"))
    queued.write.parquet(f"{folder}/queued")
    queued = spark.read.parquet(f"{folder}/queued")

    finish = lambda copy: F.when(F.col("target") > 0, (copy * F.col("source_size") + F.col("given")) / F.col("target"))
    stop = _end_of_budget(queued.select("queue", "size", "budget", F.explode(F.array(*(finish(F.lit(c)) for c in range(copies)))).alias("finish")))
    def within(copy):
        at = finish(F.lit(copy))
        return F.lit(True) if stop is None else (at < stop["finish"]) | ((at == stop["finish"]) & (F.col("queue") < stop["queue"]))
    taken = sum((F.when(within(c), F.col("size")).otherwise(0) for c in range(copies)), F.lit(0))
    return (queued.select(F.col("key").alias(key), "size", "source_size", "target", taken.cast("long").alias("taken"), finish(F.lit(0)).alias("finish"))
            .orderBy("finish"))


def _end_of_budget(copies: DataFrame):
    """The finish time and queue of the first document that goes beyond the budget, None if
    there is none.  Time is cut into ranges: whole ranges are summed up, and only the
    range in which the budget ends is sorted."""
    copies = copies.where("size > 0").withColumn("range", F.floor(F.least("finish", F.lit(16.0)) * (1 << SLICE_BITS)))
    running = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (copies.groupBy("range").agg(F.sum("size").alias("size"), F.first("budget").alias("budget"))
            .withColumn("total", F.sum("size").over(running)).where("total > budget").orderBy("range").first())
    if last is None:
        return None
    before = last["total"] - last["size"]
    running = Window.orderBy("finish", "queue").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (copies.where(F.col("range") == last["range"]).withColumn("total", before + F.sum("size").over(running))
            .where("total > budget").orderBy("finish", "queue").first())


def mix_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What a mix of one and a half times all words takes of each document, with the
    sources weighted 5, 2 and 1 in turn and no document taken more than twice."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mix_sources(docs, weights=(5, 2, 1), share=1.5, copies=2)
