"""Postings that stop arriving, noticed in the stream of deliveries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from wakat.operators.cleanse import job_id_number
from wakat.sources import store
from wakat.sources.tables import stream_table

#: Time goes on with the newest delivery; rows of its own day must not count as late.
_SAME_DAY = "1 millisecond"


def silences(deliveries: DataFrame, quiet_days: int = 7, key: str = "job_id", day: str = "day") -> DataFrame:
    """Each time that a posting stops arriving: ``key``, first_day, last_day and n_days, the
    days with a delivery between them.

    ``deliveries`` is a stream with an integer key and a date.  A posting is silent when
    ``quiet_days`` whole days after a delivery have passed without another.  Deliveries must
    come in order of days, in any order and number of batches within a day.  A posting's
    deliveries form a session, whose state is the set of its days; it goes when the silence
    is reported, and begins anew if the posting returns.  Rows with a NULL key or date are
    left out."""
    # A day as a moment, the same in every time zone.
    moment = F.timestamp_seconds(F.unix_date(day) * 86_400)
    rows = deliveries.where(F.col(key).isNotNull() & F.col(day).isNotNull()).select(
        F.col(key).cast("bigint").alias(key), F.unix_date(day).alias("day"), moment.alias("at")).withWatermark("at", _SAME_DAY)
    # Half a day more than the quiet ones, so that no delivery falls on a session's very end.
    session = F.session_window("at", f"{quiet_days * 24 + 12} hours")
    found = rows.groupBy(key, session).agg(F.collect_set("day").alias("days"))
    return found.select(key, F.date_from_unix_date(F.array_min("days")).alias("first_day"),
                        F.date_from_unix_date(F.array_max("days")).alias("last_day"), F.size("days").cast("bigint").alias("n_days"))


def postings_gone_silent(spark: SparkSession, root: str, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Every silence found so far in the staged postings of ``root``.  The stream goes on
    where the last call with the same ``folder`` ended, and reports no silence twice."""
    staged = stream_table(spark, root, "stg_postings", files_per_batch)
    found = silences(staged.select(job_id_number("job_id").alias("job_id"), F.to_date("loaded_at").alias("day")))
    path = f"{folder}/silences"

    def sink(batch: DataFrame, epoch: int) -> None:
        # A batch that is run again after a failure must not be written twice.
        label = f"{epoch:012d}."
        if not any(v.removeprefix(store.VERSION_PREFIX).startswith(label) for v in store.committed_versions(spark, path)):
            store.write_version(batch, path, label + uuid.uuid4().hex)

    (found.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    written = store.version_paths(spark, path)
    schema = "job_id bigint, first_day date, last_day date, n_days bigint"
    return spark.read.schema(schema).parquet(*written) if written else spark.createDataFrame([], schema)
