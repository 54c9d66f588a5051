"""Spark session settings and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "wakat",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC session time, ANSI SQL,
    adaptive execution with partition coalescing and skew-join splitting, and
    no web UI.  ``master`` and ``shuffle_partitions`` are left to the cluster's
    defaults when not given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state is kept on disk, so it may outgrow the heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def together(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that don't need each other's results at the same time, so that planning
    one overlaps with running another.  Returns their results, or raises the first failure
    once all have ended."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [s.result() for s in started]


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor sees.  In local
    mode only, where driver and executors share one machine, an unset value is
    filled with a fresh temporary folder so tests and local runs need no setup.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wakat-checkpoints-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder, unique to this run, under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/wakat-runs/{job}-{uuid.uuid4().hex[:12]}"
