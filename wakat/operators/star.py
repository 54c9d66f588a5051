"""Star schema over silver: three dimensions with hashed keys, the posting
fact, the market mart, and the calendar."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakat.functions.text import surrogate_key
from wakat.schemas import FACT_COLUMNS, MART_COLUMNS, SALARY_TYPE


def dim_company(silver: DataFrame) -> DataFrame:
    """Distinct company names (NULL a member, case and spaces as stored), keyed.

    Distinct runs before hashing, so only the members are hashed; the distinct
    is a partial-then-final aggregation, so a company holding many rows is
    collapsed map-side."""
    return (silver.select("company_name").distinct()
            .select(surrogate_key("company_name").alias("company_key"), "company_name"))


def dim_location(silver: DataFrame) -> DataFrame:
    """Distinct (city, voivodeship) pairs, partly or wholly NULL ones included, keyed."""
    return (silver.select("city", "voivodeship").distinct()
            .select(surrogate_key("city", "voivodeship").alias("location_key"), "city", "voivodeship"))


def dim_category(silver: DataFrame) -> DataFrame:
    """Distinct (category_label, category_tag) pairs, keyed."""
    return (silver.select("category_label", "category_tag").distinct()
            .select(surrogate_key("category_label", "category_tag").alias("category_key"),
                    "category_label", "category_tag"))


def date_key(c) -> "F.Column":
    """A date or timestamp as a yyyyMMdd integer; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyyMMdd").cast("int")


def fact_postings(silver: DataFrame) -> DataFrame:
    """One fact row per silver row with hashed keys to the three dimensions.

    Keys are computed from the row's own values, not looked up, so the fact
    needs no join and no shuffle: a projection of the silver scan."""
    return silver.select(
        surrogate_key("job_id").alias("job_posting_key"),
        surrogate_key("category_label", "category_tag").alias("category_key"),
        surrogate_key("company_name").alias("company_key"),
        surrogate_key("city", "voivodeship").alias("location_key"),
        date_key("created_at").alias("date_key"),
        "job_id", "job_title", "salary_min", "salary_max", "job_description",
        "job_url", "loaded_at", "created_at",
    ).select(*FACT_COLUMNS)


def salary_midpoint(lo="salary_min", hi="salary_max") -> "F.Column":
    """(lo + hi) / 2 as decimal(12,2), rounded half up; NULL if either is NULL.
    Decimal arithmetic throughout, so 100.015 gives 100.02."""
    lo_c = F.col(lo) if isinstance(lo, str) else lo
    hi_c = F.col(hi) if isinstance(hi, str) else hi
    return ((lo_c + hi_c) / F.lit(2)).cast(SALARY_TYPE)


def market_overview(fact: DataFrame, company: DataFrame, location: DataFrame,
                    category: DataFrame) -> DataFrame:
    """Each fact row inner-joined to its company, location and category, with
    the salary midpoint and the load time.

    The three joins are plain equi-joins.  Dimension sizes are not known up
    front, so no broadcast is forced: adaptive execution measures each
    dimension after its aggregation and switches to a broadcast join only when
    the measured size is under the broadcast threshold, otherwise it keeps the
    shuffle join and splits skewed fact partitions (a company holding a large
    share of postings).
    """
    f = fact.alias("f")
    joined = (f.join(company.alias("co"), F.col("f.company_key") == F.col("co.company_key"))
              .join(location.alias("lo"), F.col("f.location_key") == F.col("lo.location_key"))
              .join(category.alias("ca"), F.col("f.category_key") == F.col("ca.category_key")))
    return joined.select(
        F.col("f.job_id").alias("job_id"),
        F.col("f.job_title").alias("job_title"),
        F.col("f.created_at").alias("created_at"),
        F.col("co.company_name").alias("company_name"),
        F.col("lo.city").alias("city"),
        F.col("lo.voivodeship").alias("voivodeship"),
        F.col("f.salary_min").alias("salary_min"),
        F.col("f.salary_max").alias("salary_max"),
        salary_midpoint(F.col("f.salary_min"), F.col("f.salary_max")).alias("salary_avg"),
        F.col("ca.category_label").alias("category_label"),
        F.col("f.loaded_at").alias("loaded_at"),
    ).select(*MART_COLUMNS)


def star_from_silver(silver: DataFrame) -> dict[str, DataFrame]:
    """Dimensions, fact and mart of a first build from silver (not written)."""
    company, location, category = dim_company(silver), dim_location(silver), dim_category(silver)
    fact = fact_postings(silver)
    return {"dim_company": company, "dim_location": location, "dim_category": category,
            "fact": fact, "mart": market_overview(fact, company, location, category)}


def mart_from_silver(silver: DataFrame) -> DataFrame:
    """The mart's columns taken straight from silver, one row per silver row.
    Silver holds every value that the dimensions would give back, so reports
    need one scan and no join."""
    return silver.withColumn("salary_avg", salary_midpoint()).select(*MART_COLUMNS)


def calendar_of(postings: DataFrame) -> DataFrame:
    """The calendar from the first to the last creation day of ``postings``."""
    first, last = postings.agg(F.min(F.to_date("created_at")), F.max(F.to_date("created_at"))).first()
    return dim_date(postings.sparkSession, first or CALENDAR_START, (last - first).days + 1 if first else 0)


CALENDAR_START = _dt.date(2025, 1, 1)
CALENDAR_DAYS = 10000


def dim_date(spark: SparkSession, start: _dt.date = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """The calendar: one row per day from ``start``.  Sunday is day 0 of the
    week and the weekend is days 0 and 6.  The size is fixed by ``days``
    (10,000 by default), so joins may broadcast it."""
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("date_full"))
    dow = F.dayofweek("date_full") - 1
    return base.select(
        date_key("date_full").alias("date_key"),
        "date_full",
        F.year("date_full").alias("date_year"),
        F.month("date_full").alias("date_month"),
        F.dayofmonth("date_full").alias("date_day"),
        F.when(dow.isin(0, 6), 1).otherwise(0).alias("is_weekend"),
        F.quarter("date_full").alias("date_quarter"),
        dow.alias("date_day_of_week"),
    )
