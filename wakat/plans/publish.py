"""Jobs that publish tables built from silver: each writes its table and returns
it as stored.

Given the ``folder`` of an earlier run, a job goes on with that run's tables:
dimensions are rebuilt in full, fact and mart take only the rows loaded since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from wakat.operators import analytics as A, figures, quality as Q, star, summaries
from wakat.operators.cleanse import assert_no_type_violations, cleanse_postings
from wakat.operators.incremental import DELIVERY, assert_no_drift, late_deliveries, late_updates, posting_changes, upsert
from wakat.operators.staging import high_water_mark, newer_than
from wakat.plans.layers import (Workspace, gate_quality, refresh_dims_and_fact, refresh_fact, refresh_mart, refresh_star,
                                silver_updates)
from wakat.sources import store
from wakat.sources.tables import read_table


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "silver_postings")


def dim_company(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The company dimension, rebuilt in full."""
    return Workspace(spark, "dim_company", folder).save(star.dim_company(_silver(spark, root)), "dim_company")


def dim_location(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The location dimension, rebuilt in full."""
    return Workspace(spark, "dim_location", folder).save(star.dim_location(_silver(spark, root)), "dim_location")


def dim_category(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The category dimension, rebuilt in full."""
    return Workspace(spark, "dim_category", folder).save(star.dim_category(_silver(spark, root)), "dim_category")


def fact_postings(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The posting fact after upserting newly loaded postings."""
    return refresh_fact(Workspace(spark, "fact_postings", folder), _silver(spark, root))


def market_overview(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The market mart after upserting newly loaded postings, with the dimensions
    and the fact that it is joined from."""
    return refresh_star(Workspace(spark, "market_overview", folder), _silver(spark, root))["mart"]


def quality_report(spark: SparkSession, root: str, gate: str = "report", folder: str | None = None) -> DataFrame:
    """All 23 data tests on the dimensions and the fact, stored as a table.  The
    mart is published after them; with ``gate="block"`` a failed test stops the
    job before that."""
    ws = Workspace(spark, "quality_report", folder)
    tables = refresh_dims_and_fact(ws, _silver(spark, root))
    report = ws.save(Q.quality_report(spark, tables), "quality_report")
    gate_quality(report, gate)
    refresh_mart(ws, tables)
    return report


def resolve_companies(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The mapping of company spellings to one name each, stored as a table."""
    return Workspace(spark, "resolve_companies", folder).save(A.resolve_companies(_silver(spark, root)), "company_names")


def silver_change_feed(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Refresh silver from staging and publish what that changed.  Bad staging rows
    and schema drift stop the job before it writes.  The feed is written before
    silver, so a job that fails in between publishes the same changes again."""
    ws = Workspace(spark, "silver_change_feed", folder)
    table, staging = ws.silver(_silver(spark, root)), read_table(spark, root, "stg_postings")
    before = table.read()
    assert_no_type_violations(staging)
    assert_no_drift(before, cleanse_postings(staging))
    updates = silver_updates(staging, high_water_mark(before))
    changes = ws.save(posting_changes(before, updates), "silver_changes")
    table.apply(updates, lambda rows, new: upsert(rows, new, "job_id"))
    return changes


def load_late_deliveries(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load into silver the deliveries that its mark keeps out, and report what became of
    each: added, replaced (an older row) or superseded (by a newer delivery or row).  The
    report is written before silver, so a job that fails in between makes it again."""
    ws = Workspace(spark, "late_deliveries", folder)
    table, staging = ws.silver(_silver(spark, root)), read_table(spark, root, "stg_postings")
    silver = table.read()
    assert_no_drift(silver, cleanse_postings(staging))
    late = ws.save(late_deliveries(staging, silver, read_table(spark, root, "posting_history"), high_water_mark(silver)), "late")
    updates = ws.save(late_updates(staging, silver, late), "late_updates")
    outcomes = updates.select(*DELIVERY, "outcome").distinct().alias("u")
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"u.{c}")) for c in DELIVERY]
    report = ws.save(late.alias("l").join(outcomes, same, "left")
                     .select(*(f"l.{c}" for c in DELIVERY), F.coalesce("outcome", F.lit("superseded")).alias("outcome")), "late_report")
    table.apply(updates.drop("outcome"), lambda rows, new: upsert(rows, new, "job_id"))
    return report


def period_figures(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Companies hiring, companies hiring for the first time and median pay of each week,
    from one stored summary per load date.  Dates that have a summary are not read again."""
    ws = Workspace(spark, "period_figures", folder)
    staging, stored = read_table(spark, root, "stg_postings"), ws.appended("daily_summaries")
    if stored is not None:
        dates = stored.select(F.col("load_date").alias("_d"))
        staging = staging.join(F.broadcast(dates), F.to_date("loaded_at") == F.col("_d"), "left_anti")
    ws.append(summaries.daily_summaries(staging), "daily_summaries")
    week = F.date_trunc("week", "load_date").cast("date")
    return summaries.figures_of_periods(ws.appended("daily_summaries"), week).withColumnRenamed("period", "week_start")


def market_figures_refresh(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Load staging into silver one load date at a time, and keep postings and pay per
    province current from what each date changed: a replaced posting is taken out of its
    old figures and counted in its new ones.  Only the id ranges of silver that a date
    touches are read.  Returns the figures as they stood after each date.

    A date's figures are written before its silver rows, from the figures of the date
    before, so a job that fails in between makes the same figures again."""
    ws = Workspace(spark, "market_figures", folder)
    table, staging, path = ws.silver(_silver(spark, root)), read_table(spark, root, "stg_postings"), ws.path("province_figures")
    silver = table.read()
    assert_no_drift(silver, cleanse_postings(staging))
    assert_no_type_violations(staging)
    if not store.committed_versions(spark, path):
        first = figures.total_figures(figures.signed_figures(silver))
        store.write_version(first.withColumn("load_date", F.lit(None).cast("date")), path, "0")
    later = newer_than(staging, high_water_mark(silver))
    days = [r[0] for r in later.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        def replace(rows: DataFrame, updates: DataFrame) -> DataFrame:
            before = store.read_latest_before(spark, path, str(day)).drop("load_date")
            gone = rows.join(updates.select("job_id"), "job_id", "left_semi")
            now = figures.total_figures(before, figures.signed_figures(gone, -1), figures.signed_figures(updates))
            store.write_version(now.withColumn("load_date", F.lit(day)), path, f"{day}.{uuid.uuid4().hex}")
            return upsert(rows, updates, "job_id")

        table.apply(silver_updates(later.where(F.to_date("loaded_at") == F.lit(day)), None), replace)
    newest = {v.rsplit("/", 1)[1].split(".")[0]: v for v in store.version_paths(spark, path)}
    return (spark.read.parquet(*newest.values()).where("load_date is not null")
            .select("load_date", "voivodeship", "n", "n_disclosed", figures.mean_pay().alias("mean_salary_avg")))
