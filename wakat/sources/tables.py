"""Reading the layer tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a posting data folder, one Parquet file or folder each.
TABLES = ("feed_pages", "jobs_raw", "stg_postings", "silver_postings", "posting_history")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """Read table ``name`` as a file stream: every file present or added later
    is processed once, tracked by the query's checkpoint.  A backlog is worked off
    in batches of at most ``files_per_batch`` files.

    The path is given as a one-file glob so the stream source can also watch a
    single Parquet file; a folder of files works the same way.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    glob = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(glob)
