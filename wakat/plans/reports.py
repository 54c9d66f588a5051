"""Report and check jobs: each reads the layer tables from folder ``root`` and
returns a DataFrame, without writing anything.

Analytics over "postings" use the mart's columns, taken straight from silver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakat.operators import analytics as A
from wakat.operators import audits as U
from wakat.operators import history as H
from wakat.operators import quality as Q
from wakat.operators.cleanse import cleanse_postings, dedupe_latest, job_id_number, type_violations as _type_violations
from wakat.operators.incremental import schema_drift
from wakat.operators.staging import high_water_mark, newer_than
from wakat.operators.star import (calendar_of, dim_location as _dim_location, fact_postings as _fact,
                                  mart_from_silver, star_from_silver)
from wakat.schemas import DEFAULT_URL_PATTERN, PROVINCES
from wakat.sources.tables import read_table


def _silver(spark, root):
    return read_table(spark, root, "silver_postings")


def _staging(spark, root):
    return read_table(spark, root, "stg_postings")


# --- market analytics -------------------------------------------------------

def regional_demand(spark: SparkSession, root: str) -> DataFrame:
    """Postings per province of the mart, with share, rank and running share."""
    return A.regional_demand(mart_from_silver(_silver(spark, root)))


def top_provinces(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three provinces with the most postings and their shares."""
    return A.top_provinces(mart_from_silver(_silver(spark, root)), k)


def seniority_split(spark: SparkSession, root: str) -> DataFrame:
    """Junior / Mid / Senior counts and shares from posting titles."""
    return A.seniority_split(mart_from_silver(_silver(spark, root)))


def work_model_split(spark: SparkSession, root: str) -> DataFrame:
    """Fully Remote / Hybrid / On-site counts and shares from title and description."""
    return A.work_model_split(_fact(_silver(spark, root)))


def work_model_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Work-model mix per month of posting creation."""
    return A.work_model_by_month(_fact(_silver(spark, root)))


def salary_transparency(spark: SparkSession, root: str) -> DataFrame:
    """How many postings disclose pay, overall."""
    return A.salary_transparency(mart_from_silver(_silver(spark, root)))


def salary_transparency_by_province(spark: SparkSession, root: str) -> DataFrame:
    """How many postings disclose pay, per province."""
    return A.salary_transparency(mart_from_silver(_silver(spark, root)), by=("voivodeship",))


def hiring_velocity(spark: SparkSession, root: str) -> DataFrame:
    """Postings per creation day with gaps filled, day-over-day change and 7-day mean."""
    return A.hiring_velocity(mart_from_silver(_silver(spark, root)))


def weekend_posting_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of postings created on weekends, per month."""
    silver = _silver(spark, root)
    return A.weekend_posting_share(silver, calendar_of(silver))


def company_leaderboard(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The twenty companies with the most postings."""
    return A.company_leaderboard(mart_from_silver(_silver(spark, root)), k)


def salary_by_province_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median salary midpoint per province and category."""
    return A.salary_by_province_category(mart_from_silver(_silver(spark, root)))


def province_weekly_demand(spark: SparkSession, root: str) -> DataFrame:
    """Postings per province per creation week with the week-over-week change."""
    return A.province_weekly_demand(mart_from_silver(_silver(spark, root)))


def salary_band_distribution(spark: SparkSession, root: str, width: int = 5000) -> DataFrame:
    """Postings per salary-midpoint band within each category."""
    return A.salary_band_distribution(mart_from_silver(_silver(spark, root)), width)


def category_mix_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Category mix within each province."""
    return A.category_mix_by_province(_silver(spark, root))


# --- loading audits ---------------------------------------------------------

def reposted_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids kept more than once in silver because they were reposted."""
    return U.reposted_ids(_silver(spark, root))


def company_reposting(spark: SparkSession, root: str) -> DataFrame:
    """Per company, ids posted and ids reposted with a new creation time."""
    return U.company_reposting(_silver(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Postings staged more than once in one load: repeats versus conflicting copies."""
    return U.duplicate_deliveries(_staging(spark, root))


def redelivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Redeliveries whose pay changed from the previous delivery."""
    return U.redelivery_changes(_staging(spark, root))


def pay_revision_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pay revisions of redelivered postings by direction of the salary midpoint."""
    return U.pay_revision_summary(_staging(spark, root))


def late_rows_below_mark(spark: SparkSession, root: str) -> DataFrame:
    """Staged deliveries the strict high-water filter will never carry into silver."""
    silver = _silver(spark, root)
    return U.late_rows_below_mark(_staging(spark, root), silver, high_water_mark(silver))


def trace_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Each staged delivery with the history version in force when it was loaded."""
    staged = _staging(spark, root).select(job_id_number("job_id").alias("job_id"), "loaded_at").where("job_id is not null").distinct()
    return H.trace_deliveries(staged, read_table(spark, root, "posting_history"))


def dimension_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys shared by different location or category members."""
    return U.dimension_key_collisions(_silver(spark, root), _staging(spark, root))


def delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per load day, hours from creation to delivery and late arrivals."""
    return U.delivery_lag(_staging(spark, root))


def raw_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: loads, content changes and postings held."""
    return U.raw_load_audit(read_table(spark, root, "jobs_raw"))


def province_spelling_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw province spellings and what cleansing makes of them."""
    return U.province_spelling_audit(_staging(spark, root))


def contract_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Current postings by contract type, a field only staging carries."""
    return U.contract_type_mix(_staging(spark, root))


# --- cleansing steps that only read -----------------------------------------

def cleanse(spark: SparkSession, root: str) -> DataFrame:
    """Every staging row cleansed and typed into silver's columns."""
    return cleanse_postings(_staging(spark, root))


def type_violations(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows that cannot be narrowed to silver's bounded types."""
    return _type_violations(_staging(spark, root))


def dedupe(spark: SparkSession, root: str) -> DataFrame:
    """Latest delivery per (job id, creation time) of cleansed staging."""
    return dedupe_latest(cleanse_postings(_staging(spark, root)))


def newer_than_mark(spark: SparkSession, root: str) -> DataFrame:
    """Staging rows loaded strictly after silver's newest load."""
    return newer_than(_staging(spark, root), high_water_mark(_silver(spark, root)))


def schema_drift_check(spark: SparkSession, root: str) -> DataFrame:
    """Columns added, removed or retyped between staging and silver."""
    return schema_drift(spark, _silver(spark, root), _staging(spark, root))


# --- data tests ----------------------------------------------------------------

def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a NULL job id."""
    fact = _fact(_silver(spark, root))
    return Q.check_not_null(fact, "job_id").select("job_posting_key", "created_at", "job_url")


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Job ids occurring more than once in the fact."""
    return Q.check_unique(_fact(_silver(spark, root)), "job_id")


def check_trimmed(spark: SparkSession, root: str) -> DataFrame:
    """Untrimmed company and city values in staging."""
    return U.check_trimmed(_staging(spark, root))


def check_accepted_provinces(spark: SparkSession, root: str) -> DataFrame:
    """Location provinces outside the sixteen official ones."""
    loc = _dim_location(_silver(spark, root))
    return (Q.check_expression(loc, Q.accepted_violation("voivodeship", PROVINCES))
            .groupBy("voivodeship").agg(F.count(F.lit(1)).alias("n_locations")))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Foreign keys of cleansed staging rows with no member in silver's dimensions."""
    star = star_from_silver(_silver(spark, root))
    return U.orphan_keys(cleanse_postings(_staging(spark, root)), star)


def check_salary_nonnegative(spark: SparkSession, root: str) -> DataFrame:
    """Postings whose minimum salary is below zero."""
    return Q.check_between(_silver(spark, root), "salary_min", lo=0).select("job_id", "created_at", "salary_min")


def check_salary_quantile(spark: SparkSession, root: str) -> DataFrame:
    """Whether the 0.95 quantile of minimum salaries lies within its bounds."""
    return Q.quantile_check(_silver(spark, root), "salary_min")


def check_url_pattern(spark: SparkSession, root: str, pattern: str = DEFAULT_URL_PATTERN) -> DataFrame:
    """Postings whose link does not start with the feed's own https host."""
    return Q.check_regex(_silver(spark, root), "job_url", pattern).select("job_id", "job_url")


def check_salary_order(spark: SparkSession, root: str) -> DataFrame:
    """Postings whose minimum salary exceeds their maximum."""
    return Q.check_ordered_pair(_silver(spark, root)).select("job_id", "salary_min", "salary_max")


def check_source_freshness(spark: SparkSession, root: str,
                           now: _dt.datetime = _dt.datetime(2026, 6, 16)) -> DataFrame:
    """Grade the age of the raw table's newest load."""
    return Q.freshness(read_table(spark, root, "jobs_raw"), "ingested_at", now)


# --- history, read only ------------------------------------------------------

def history_as_of(spark: SparkSession, root: str, at: _dt.datetime = _dt.datetime(2026, 4, 15, 12)) -> DataFrame:
    """Each posting's version valid at a moment."""
    hist = read_table(spark, root, "posting_history")
    return H.as_of(hist, at).select(
        "job_id", "job_title", "company_name", "voivodeship", "city", "salary_min", "salary_max",
        "category_label", "created_at", "valid_from", "valid_to")


def history_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per day: versions opened, closed by a change and closed as deletes."""
    return H.churn_by_day(read_table(spark, root, "posting_history"))


def listing_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """How long postings of each category stay listed before they leave the feed."""
    return H.listing_lifespan(read_table(spark, root, "posting_history"))


def history_version_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per posting: versions, first and last start, pay changes, open or not."""
    return H.version_summary(read_table(spark, root, "posting_history"))


# --- approximate answers for large data ----------------------------------------

def approx_salary_quantile(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """The 0.95 quantile of minimum salaries within a rank error of n / accuracy,
    from a fixed-size sketch per partition merged once."""
    silver = _silver(spark, root)
    agg = silver.agg(F.count("salary_min").alias("n_values"),
                     F.percentile_approx(F.col("salary_min").cast("double"), 0.95, accuracy).alias("q"))
    passed = F.coalesce((F.col("q") >= 57000) & (F.col("q") <= 5000000), F.lit(False))
    return agg.select("n_values", F.col("q").cast("double").alias("approx_quantile"), passed.alias("passed"))


def approx_distinct_companies(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct company names of staging, estimated with HyperLogLog++."""
    stg = _staging(spark, root)
    return stg.agg(F.approx_count_distinct("company_name", rsd).cast("double").alias("n_estimate"),
                   F.count(F.lit(1)).alias("n_rows"))


def approx_top_companies(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Companies holding at least ``share`` of staged rows.

    One grouped count (combined map-side, so each mapper emits one partial
    count per company it saw) and the total as a scalar of the same scan; the
    counts are exact, which is within any stated error."""
    stg = _staging(spark, root)
    total = stg.select(F.count(F.lit(1))).scalar()
    counts = stg.where(F.col("company_name").isNotNull()).groupBy("company_name").agg(
        F.count(F.lit(1)).cast("double").alias("est_rows"))
    return counts.where(F.col("est_rows") >= total * F.lit(share))


def skill_demand(spark: SparkSession, root: str) -> DataFrame:
    """Demand for each skill per province, as data for a heatmap."""
    return A.skill_demand(_silver(spark, root))
