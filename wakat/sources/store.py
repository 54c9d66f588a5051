"""Versioned Parquet tables: every write is a new version, readers take the
newest committed one.

Overwriting a Parquet path that the same plan reads fails and can leave the
folder empty.  Writing each result as a new version folder and switching
readers to it only after Spark has committed the write (its ``_SUCCESS``
marker) never empties a table: a failed write leaves the previous version
readable.  Old versions are kept; retention is the operator's choice.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakat.session import checkpoint_dir

VERSION_PREFIX = "version="


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Names of the committed version folders of a table, oldest first."""
    fs, hpath = hadoop_fs(spark, table_path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def new_version_label(label: str | None = None) -> str:
    """A sortable version name: UTC time to the microsecond plus a random
    suffix, or a caller's label (such as a zero-padded micro-batch id)."""
    if label is None:
        now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        label = f"{now}-{uuid.uuid4().hex[:8]}"
    return VERSION_PREFIX + label


def write_version(df: DataFrame, table_path: str, label: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table and return its folder."""
    path = f"{table_path.rstrip('/')}/{new_version_label(label)}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_latest(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest committed version of a table, or None if it has none."""
    versions = committed_versions(spark, table_path)
    if not versions:
        return None
    return spark.read.parquet(f"{table_path.rstrip('/')}/{versions[-1]}")


def has_version(spark: SparkSession, table_path: str, label: str) -> bool:
    """True when a committed version with this label exists."""
    return (VERSION_PREFIX + label) in committed_versions(spark, table_path)


def materialize(df: DataFrame, table_path: str, label: str | None = None) -> DataFrame:
    """Store a full result as a new table version and read it back, so the next
    step scans stored Parquet instead of recomputing the lineage."""
    path = write_version(df, table_path, label)
    return df.sparkSession.read.parquet(path)


_BATCH_PREFIX = "batch="


def append_batch(df: DataFrame, table_path: str, label: str | None = None) -> str:
    """Append ``df`` to an append-only table as a new batch folder; earlier
    batches are never rewritten.  Returns the batch folder."""
    name = new_version_label(label)[len(VERSION_PREFIX):]
    path = f"{table_path.rstrip('/')}/{_BATCH_PREFIX}{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_appended(spark: SparkSession, table_path: str, schema=None) -> DataFrame | None:
    """All committed batches of an append-only table (None if it has none)."""
    fs, hpath = hadoop_fs(spark, table_path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    paths = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_BATCH_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                paths.append(status.getPath().toString())
    if not paths:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*sorted(paths))


def folders(spark: SparkSession, pattern: str) -> list[str]:
    """Full paths of the folders that match a pattern, such as ``table/state=*``."""
    fs, hpath = hadoop_fs(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(hpath) or [] if s.isDirectory()]


def version_paths(spark: SparkSession, table_path: str) -> list[str]:
    """Full paths of the committed versions of a table, oldest first."""
    return [f"{table_path.rstrip('/')}/{v}" for v in committed_versions(spark, table_path)]


def read_latest_before(spark: SparkSession, table_path: str, label: str) -> DataFrame | None:
    """The newest committed version older than ``label`` (None if there is
    none), so a step retried under the same label reads what it read first."""
    older = [v for v in committed_versions(spark, table_path) if v < VERSION_PREFIX + label]
    if not older:
        return None
    return spark.read.parquet(f"{table_path.rstrip('/')}/{older[-1]}")


RANGE_COLUMN = "key_range"


class KeyRangeTable:
    """A versioned table stored in ranges of an integer key, so an upsert
    rewrites only the ranges its updates touch.

    Rows are written below one folder per range (``key_range=<key // width>``;
    NULL keys have a range of their own).  A version is a small file that lists
    the folder of every range, put in place after the rows are written; readers
    take the newest one.  The ``base`` table stands for the contents until the
    first version is written.

    Every write may bring new columns at the end.  Rows written before hold NULL
    there, so a range never has to be rewritten for a new column.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, width: int, base: DataFrame):
        self.spark, self.path, self.key, self.width = spark, path.rstrip("/"), key, width
        self.base, self.schema = base, base.schema

    def range_of(self) -> Column:
        return F.floor(F.col(self.key) / F.lit(self.width)).cast("bigint")

    def versions(self, before: str | None = None) -> list[str]:
        """Names of the versions (older than label ``before``), oldest first."""
        fs, hpath = hadoop_fs(self.spark, self.path)
        names = [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
        return sorted(n for n in names if n.startswith(VERSION_PREFIX) and (before is None or n < VERSION_PREFIX + before))

    def ranges(self, before: str | None = None) -> dict[str, str] | None:
        """The folder of each range; None when no version is visible yet."""
        versions = self.versions(before)
        if not versions:
            return None
        fs, hpath = hadoop_fs(self.spark, f"{self.path}/{versions[-1]}")
        stream = fs.open(hpath)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return {path.rsplit("/", 1)[1]: path for path in text.splitlines()}

    def _columns(self, ranges: dict[str, str]):
        """The columns of the newest write, which has all that earlier ones have."""
        return self.spark.read.parquet(list(ranges.values())[-1]).schema if ranges else self.schema

    def _read_paths(self, paths, schema) -> DataFrame:
        paths = list(paths)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def exists(self) -> bool:
        """True once a version has been written."""
        return bool(self.versions())

    def has(self, label: str) -> bool:
        """True when a version with this label is committed."""
        return VERSION_PREFIX + label in self.versions()

    def read(self, before: str | None = None) -> DataFrame:
        """The whole table as of the newest visible version."""
        ranges = self.ranges(before)
        return self.base if ranges is None else self._read_paths(ranges.values(), self._columns(ranges))

    def _write(self, df: DataFrame, kept: dict[str, str], label: str | None) -> None:
        """Write ``df`` and a version that lists its ranges beside the ``kept``
        ones.  Rebalancing gathers a range's rows into few files and splits a
        range, such as that of NULL keys, that is too large for one task."""
        folder = f"{self.path}/rows-{uuid.uuid4().hex}"
        df.withColumn(RANGE_COLUMN, self.range_of()).hint("rebalance", RANGE_COLUMN).write.partitionBy(RANGE_COLUMN).parquet(folder)
        fs, hpath = hadoop_fs(self.spark, folder)
        written = [s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory()]
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        hidden = path(f"{folder}/_ranges")
        stream = fs.create(hidden)
        stream.write("\n".join([*kept.values(), *written]).encode())
        stream.close()
        fs.rename(hidden, path(f"{self.path}/{new_version_label(label)}"))
        self.schema = df.schema

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Write ``df`` as the whole table."""
        self._write(df, {}, label)
        return self.read()

    def apply(self, changes: DataFrame, rewrite, label: str | None = None, before: str | None = None) -> DataFrame:
        """Rewrite the ranges ``changes`` touches with ``rewrite(rows of those
        ranges, changes)``; other ranges stay as they are.  The first write
        applies the rewrite to the whole base table.  Returns the whole table."""
        ranges = self.ranges(before)
        if ranges is None:
            return self.replace(rewrite(self.base, changes), label)
        # The changes are used twice (to find the ranges and to rewrite them),
        # so they are checkpointed to the shared folder once.
        checkpoint_dir(self.spark)
        changes = changes.checkpoint(eager=True)
        touched = {r[0] for r in changes.select(self.range_of().alias("r")).distinct().collect()}
        if not touched:
            return self.read(before)
        names = {f"{RANGE_COLUMN}={'__HIVE_DEFAULT_PARTITION__' if r is None else r}" for r in touched}
        current = self._read_paths((path for name, path in ranges.items() if name in names), self._columns(ranges))
        self._write(rewrite(current, changes), {name: path for name, path in ranges.items() if name not in names}, label)
        return self.read()
