"""Streaming jobs over the tables of folder ``root``: each runs its stream to
completion in a new run folder (checkpoint and sink tables) and returns the
final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakat.session import run_folder
from wakat.streaming import landing as S, silence


def stream_landing(spark: SparkSession, root: str) -> DataFrame:
    """Stream raw documents into silver, one merge per micro-batch."""
    return S.stream_landing(spark, root, run_folder(spark, "stream_landing"))


def streaming_regional_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running posting counts per province over the raw document stream."""
    return S.streaming_regional_counts(spark, root, run_folder(spark, "streaming_regional_counts"))


def streaming_freshness_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Documents, postings and newest load time per load day over the stream."""
    return S.streaming_freshness_monitor(spark, root, run_folder(spark, "streaming_freshness_monitor"))


def stream_page_validation(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of fetched postings that would break the silver load, kept
    current as pages stream in."""
    return S.stream_page_validation(spark, root, run_folder(spark, "stream_page_validation"))


def postings_gone_silent(spark: SparkSession, root: str) -> DataFrame:
    """Each time that a posting stopped arriving for a week, over the stream of deliveries."""
    return silence.postings_gone_silent(spark, root, run_folder(spark, "postings_gone_silent"))
