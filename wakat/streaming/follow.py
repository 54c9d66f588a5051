"""Following the paged feed as a stream of requests that can stop and resume."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from wakat.functions import json as J
from wakat.sources import feed as FD, landing as L, store

REQUEST = "run_id bigint, run_day date, page_no int"


def _is_done(spark: SparkSession, pattern: str) -> bool:
    """True when a folder that matches was written whole."""
    return any(fs.exists(path) for fs, path in (store.hadoop_fs(spark, f"{f}/_SUCCESS") for f in store.folders(spark, pattern)))


def follow_pages(runs: DataFrame, fetch: Callable[[DataFrame], DataFrame], folder: str, files_per_batch: int = 1000) -> None:
    """Request the pages of ``runs`` (run_id, run_day) and land each usable one as a file.

    Requests wait as files in ``folder``, and a stream answers them through ``fetch`` (see
    ``requester``).  Answers to page 1 add the requests for the pages that they plan, which the
    stream takes up when it next starts.  Its checkpoint holds the requests taken and each
    page asked for, so a call with the same ``folder`` goes on where the last one stopped,
    even between two pages of a run, and requests no page again.  Only a batch that broke off before
    its answers were stored is requested anew; ``files_per_batch`` bounds it.  Rows of ``runs``
    with a NULL id are left out; a failed page is stored as such and not tried again."""
    spark = runs.sparkSession
    queue, answers, landing = f"{folder}/requests", f"{folder}/responses", f"{folder}/landing"
    first = runs.where(F.col("run_id").isNotNull()).groupBy("run_id").agg(F.min("run_day").alias("run_day")).withColumn("page_no", F.lit(1))
    if store.folders(spark, queue):
        asked = spark.read.schema(REQUEST).parquet(queue).where("page_no = 1")
        first = first.join(asked.select("run_id"), "run_id", "left_anti")
    first.write.mode("append").parquet(queue)

    def answer(batch: DataFrame, epoch: int) -> None:
        label = f"{epoch:012d}"
        # A batch that is run again after a failure goes on with the step that broke off.
        if _is_done(spark, f"{answers}/batch={label}-*"):
            batch.write.format("noop").mode("overwrite").save()  # Spark keeps the pages asked for only if the batch is read.
        else:
            store.append_batch(fetch(batch).select("run_id", "run_day", "page_no", "http_status", "body"), answers, f"{label}-{uuid.uuid4().hex}")
        got = spark.read.parquet(*[f for f in store.folders(spark, f"{answers}/batch={label}-*") if _is_done(spark, f)])
        if not _is_done(spark, f"{landing}/{L.LANDING_PREFIX}{label}-*"):
            L.land_pages(FD.with_usability(got).where("usable"), landing, f"{label}-{uuid.uuid4().hex}")
        FD.later_requests(got).write.mode("append").parquet(queue)

    # The first pass answers page 1 of each run, the second one the pages planned by then.
    for _ in range(2):
        requests = spark.readStream.schema(REQUEST).option("maxFilesPerTrigger", files_per_batch).parquet(queue)
        # A batch that broke off while it added requests adds them again.
        (requests.dropDuplicates(["run_id", "page_no"]).writeStream.foreachBatch(answer)
         .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination())


def followed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Per run followed in ``folder``: its day, pages requested, requests without a usable
    answer, and postings in its landed files."""
    run = F.regexp_extract("path", r"run_(-?\d+)_page_\d+\.json$", 1).cast("bigint")
    landed = (L.read_landed(spark, f"{folder}/landing", every_landing=True)
              .groupBy(run.alias("run_id")).agg(F.sum(J.results_length(J.try_parse_object("content"))).cast("bigint").alias("n")))
    answers = store.read_appended(spark, f"{folder}/responses", f"{REQUEST}, http_status int, body string")
    if answers is None:
        return spark.createDataFrame([], "run_id bigint, run_day date, n_requests bigint, n_failed bigint, n_postings bigint")
    per_run = FD.with_usability(answers).groupBy("run_id").agg(
        F.min("run_day").alias("run_day"), F.count(F.lit(1)).alias("n_requests"), F.count_if(~F.coalesce("usable", F.lit(False))).alias("n_failed"))
    return per_run.join(landed, "run_id", "left").select(
        "run_id", "run_day", "n_requests", "n_failed", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_postings"))
