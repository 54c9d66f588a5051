"""Structured Streaming over landed documents and fetched pages.

Sources are file streams: each file is processed once, tracked by the query's
checkpoint, so a restarted query resumes where it stopped.  Sinks are
versioned tables written from ``foreachBatch``; each micro-batch writes a
version labelled with its batch id and skips the write when that version is
already committed, so a batch replayed after a failure changes nothing.
Queries run with ``trigger(availableNow=True)``: everything present is
processed, then the query stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakat.functions import json as J
from wakat.functions.text import cleanse_place
from wakat.operators.cleanse import cleanse_postings, guard_types, latest_per_key
from wakat.operators.staging import extract_postings, flatten_results
from wakat.schemas import SILVER_COLUMNS, SILVER_ID_RANGE
from wakat.sources import feed as FD
from wakat.sources import store
from wakat.sources.tables import read_table, stream_table

DOC_KEYS = ["file_name", "ingested_at", "_digest"]


def _label(epoch: int) -> str:
    return f"batch-{epoch:012d}"


def _run(stream: DataFrame, checkpoint: str, sink, output_mode: str = "append") -> None:
    query = (stream.writeStream.outputMode(output_mode)
             .foreachBatch(sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def distinct_documents(raw: DataFrame) -> DataFrame:
    """Raw rows reduced to one per (file_name, ingested_at, content); content is
    compared by SHA-256 digest so state and shuffles hold 64 letters per
    document instead of the document."""
    return raw.withColumn("_digest", F.sha2("raw_content", 256)).dropDuplicates(DOC_KEYS)


def merge_latest(silver: DataFrame, incoming: DataFrame, key: str = "job_id") -> DataFrame:
    """Silver after merging cleansed deliveries: for every non-NULL key in
    ``incoming`` exactly one row survives among silver's rows with that key
    and the incoming ones (greatest load time, ties by the remaining columns
    descending, NULLs last), so a late file never overwrites newer data.
    Other silver rows stay; NULL-key deliveries are added."""
    silver = silver.select(*SILVER_COLUMNS)
    incoming = incoming.select(*SILVER_COLUMNS)
    keyed = incoming.where(F.col(key).isNotNull())
    ids = keyed.select(key).distinct()
    silver_keyed = silver.where(F.col(key).isNotNull())
    touched = silver_keyed.join(ids, on=key, how="left_semi")
    # NULL-key rows never match a key, so they skip the join entirely.
    untouched = silver_keyed.join(ids, on=key, how="left_anti").unionByName(silver.where(F.col(key).isNull()))
    winners = latest_per_key(touched.unionByName(keyed), [key], ["loaded_at"])
    return untouched.unionByName(winners).unionByName(incoming.where(F.col(key).isNull()))


def stream_landing(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Stream the raw documents of ``root`` into silver: every distinct document
    is staged and cleansed, and each micro-batch merges its deliveries into
    the silver table under ``folder`` (seeded from ``root``'s silver).
    Returns the final silver table."""
    base_silver = read_table(spark, root, "silver_postings").select(*SILVER_COLUMNS)
    table = store.KeyRangeTable(spark, f"{folder}/silver_postings", "job_id", SILVER_ID_RANGE, base_silver)

    def sink(batch: DataFrame, epoch: int) -> None:
        label = _label(epoch)
        if table.has(label):
            return
        incoming = cleanse_postings(guard_types(extract_postings(flatten_results(batch.drop("_digest")))))
        # Only the job-id ranges the batch touches are rewritten; a retried
        # batch reads the versions from before its own label.
        table.apply(incoming, merge_latest, label=label, before=label)

    # Deduplicating in the stream (state in the checkpoint) makes a document
    # count once even when its copies arrive in different micro-batches.
    _run(distinct_documents(stream_table(spark, root, "jobs_raw")), f"{folder}/checkpoint", sink)
    return table.read()


def _complete_sink(spark: SparkSession, path: str):
    def sink(batch: DataFrame, epoch: int) -> None:
        if not store.has_version(spark, path, _label(epoch)):
            store.write_version(batch, path, _label(epoch))
    return sink


def streaming_regional_counts(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Running posting counts per cleansed province as documents stream in;
    each distinct document counts once, across restarts too (the
    deduplication state lives in the checkpoint).  The counts table is
    rewritten whole each micro-batch; it has one row per province."""
    docs = distinct_documents(stream_table(spark, root, "jobs_raw"))
    posts = docs.select(F.explode(J.results_array(J.parse_document("raw_content"))).alias("p"))
    counts = (posts.select(cleanse_place(J.field("p", "$.location.area[1]", "string")).alias("voivodeship"))
              .groupBy("voivodeship").agg(F.count(F.lit(1)).alias("n")))
    path = f"{folder}/regional_counts"
    _run(counts, f"{folder}/checkpoint", _complete_sink(spark, path), "complete")
    out = store.read_latest(spark, path)
    return out if out is not None else spark.createDataFrame([], "voivodeship string, n bigint")


def streaming_freshness_monitor(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Per load date, as documents stream in: documents, postings, newest load
    time and documents without postings."""
    docs = distinct_documents(stream_table(spark, root, "jobs_raw"))
    n = J.results_length(J.parse_document("raw_content"))
    per_doc = docs.select(F.to_date("ingested_at").alias("load_date"), "ingested_at", n.alias("n"))
    agg = per_doc.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.sum("n").cast("bigint").alias("n_postings"),
        F.max("ingested_at").alias("newest"),
        F.count_if(F.col("n") == 0).alias("empty_documents"))
    path = f"{folder}/freshness"
    _run(agg, f"{folder}/checkpoint", _complete_sink(spark, path), "complete")
    out = store.read_latest(spark, path)
    schema = "load_date date, n_documents bigint, n_postings bigint, newest timestamp_ntz, empty_documents bigint"
    return out if out is not None else spark.createDataFrame([], schema)


def stream_page_validation(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Validate fetched pages as they stream in and keep the quarantined
    postings apart.

    The state table holds, per page, only the stamp of its latest usable
    response (no bodies).  A micro-batch re-validates just the pages whose
    latest response arrived in it, from the batch's own bodies, and replaces
    those pages' earlier quarantine rows.  Each batch reads the versions
    written before its own label and skips writes already committed, so a
    retried batch gives the same tables."""
    state_path, quarantine_path = f"{folder}/page_state", f"{folder}/quarantine"
    qschema = "run_id bigint, page_no int, pos int, job_id string, reasons array<string>"
    stamp = ["run_id", "page_no", "fetched_at", "fetch_id"]

    def sink(batch: DataFrame, epoch: int) -> None:
        label = _label(epoch)
        if store.has_version(spark, quarantine_path, label):
            return
        fresh = FD.latest_usable(batch).select(*stamp, "body")
        prev = store.read_latest_before(spark, state_path, label)
        stamps = fresh.select(*stamp) if prev is None else prev.unionByName(fresh.select(*stamp))
        best = (stamps.groupBy("run_id", "page_no")
                .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_b"))
                .select("run_id", "page_no", "_b.*"))
        changed = fresh.join(best, on=stamp, how="left_semi")
        flagged = FD.validate_postings(changed.withColumn("doc", J.parse_document("body")))
        old_q = store.read_latest_before(spark, quarantine_path, label)
        kept = (spark.createDataFrame([], qschema) if old_q is None
                else old_q.join(changed.select("run_id", "page_no"), on=["run_id", "page_no"], how="left_anti"))
        if not store.has_version(spark, state_path, label):
            store.write_version(best, state_path, label)
        store.write_version(kept.unionByName(flagged.select(*kept.columns)), quarantine_path, label)

    _run(stream_table(spark, root, "feed_pages"), f"{folder}/checkpoint", sink)
    out = store.read_latest(spark, quarantine_path)
    return out if out is not None else spark.createDataFrame([], qschema)
