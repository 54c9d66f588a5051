"""Market analytics over the mart and fact: regional demand, seniority, work
model, salary transparency, hiring velocity and company rankings.

Every report first aggregates the postings (a grouped count or sum combined
map-side before its shuffle, so a hot province or company is pre-reduced),
then ranks or shares the small aggregate.  Windows without a partition key
only ever run over such aggregates, whose size is bounded by the number of
groups, never by the number of postings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakat.functions.text import word_pattern
from wakat.operators.star import date_key

# Seniority labels by title words, first match wins; titles matching neither
# list are Mid.
SENIOR_WORDS = ("senior", "lead", "starszy")
JUNIOR_WORDS = ("junior", "intern", "młodszy")

# Work-model stems searched anywhere in title and description, first match wins.
HYBRID_STEMS = ("hybrid", "hybryd")
REMOTE_STEMS = ("remote", "zdaln")

SENIORITY_LABELS = ("Senior", "Mid", "Junior")
WORK_MODEL_LABELS = ("Fully Remote", "Hybrid", "On-site")


def _safe_div(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _ranked(agg: DataFrame, partition: list[str], n_col: str, name_col: str) -> Column:
    """1, 2, ... by count descending, ties by name ascending, NULL last."""
    w = Window.partitionBy(*partition).orderBy(F.col(n_col).desc(), F.col(name_col).asc_nulls_last())
    return F.row_number().over(w)


def regional_demand(mart: DataFrame, k: int | None = None) -> DataFrame:
    """Postings per province with share of all postings, rank (count
    descending, name ascending, NULL last) and cumulative share; ``k`` keeps
    the top ranks.  NULL is its own group and counts in the total."""
    agg = mart.groupBy("voivodeship").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col("voivodeship").asc_nulls_last())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    out = agg.select(
        "voivodeship", "n",
        (F.col("n") / F.sum("n").over(everything)).alias("share"),
        F.row_number().over(order).cast("int").alias("rank"),
        (F.sum("n").over(running) / F.sum("n").over(everything)).alias("cum_share"),
    )
    if k is not None:
        out = out.where(F.col("rank") <= k)
    return out


def top_provinces(mart: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` provinces with the most postings, with share and running share."""
    return regional_demand(mart, k).select("rank", "voivodeship", "n", "share", "cum_share")


def seniority_label(title: Column) -> Column:
    return (F.when(F.lower(title).rlike(word_pattern(SENIOR_WORDS)), "Senior")
            .when(F.lower(title).rlike(word_pattern(JUNIOR_WORDS)), "Junior")
            .otherwise("Mid"))


def work_model_label(title: Column, description: Column) -> Column:
    text = F.lower(F.concat_ws(" ", F.coalesce(title, F.lit("")), F.coalesce(description, F.lit(""))))
    hybrid = F.lit(False)
    for s in HYBRID_STEMS:
        hybrid = hybrid | text.contains(s)
    remote = F.lit(False)
    for s in REMOTE_STEMS:
        remote = remote | text.contains(s)
    return F.when(hybrid, "Hybrid").when(remote, "Fully Remote").otherwise("On-site")


def _label_split(df: DataFrame, label: Column, labels, name: str) -> DataFrame:
    """Count and share of each label, every label present even with zero
    postings: one aggregation pass, then an unpivot of its single row."""
    aggs = [F.count_if(label == F.lit(lab)).alias(f"l{i}") for i, lab in enumerate(labels)]
    counts = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    stack = ", ".join(f"'{lab}', l{i}" for i, lab in enumerate(labels))
    rows = counts.selectExpr("_total", f"stack({len(labels)}, {stack}) as ({name}, n)")
    return rows.select(name, F.col("n").cast("bigint"), _safe_div(F.col("n"), F.col("_total")).alias("share"))


def seniority_split(mart: DataFrame) -> DataFrame:
    """Junior, Mid and Senior counts and shares by whole words of the title."""
    return _label_split(mart, seniority_label(F.col("job_title")), SENIORITY_LABELS, "seniority")


def work_model_split(fact: DataFrame) -> DataFrame:
    """Fully Remote, Hybrid and On-site counts and shares by stems in title
    and description (read from the fact; the mart has no description)."""
    label = work_model_label(F.col("job_title"), F.col("job_description"))
    return _label_split(fact, label, WORK_MODEL_LABELS, "work_model")


def work_model_by_month(fact: DataFrame) -> DataFrame:
    """Work-model counts and within-month shares per month of creation
    (NULL creation times form a NULL month)."""
    month = F.trunc(F.to_date("created_at"), "month")
    label = work_model_label(F.col("job_title"), F.col("job_description"))
    agg = fact.groupBy(month.alias("month"), label.alias("work_model")).agg(F.count(F.lit(1)).alias("n"))
    per_month = Window.partitionBy("month")
    return agg.select("month", "work_model", "n", (F.col("n") / F.sum("n").over(per_month)).alias("share"))


def _transparency_aggs() -> list[Column]:
    disclosed = F.col("salary_min").isNotNull() | F.col("salary_max").isNotNull()
    return [F.count(F.lit(1)).alias("n_total"),
            F.count_if(disclosed).alias("n_disclosed"),
            F.count_if(~disclosed).alias("n_hidden"),
            F.avg("salary_avg").cast("double").alias("mean_salary_avg")]


def _transparency_cols() -> list[Column]:
    return ["n_total", "n_disclosed", "n_hidden",
            _safe_div(F.col("n_disclosed"), F.col("n_total")).alias("disclosed_share"),
            _safe_div(F.col("n_disclosed"), F.col("n_hidden")).alias("disclosed_to_hidden"),
            "mean_salary_avg"]


def salary_transparency(mart: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Disclosed (either bound present) and hidden counts, disclosed share,
    disclosed-to-hidden ratio and mean midpoint, overall or per ``by``."""
    grouped = mart.groupBy(*by) if by else mart
    return grouped.agg(*_transparency_aggs()).select(*by, *_transparency_cols())


def daily_counts(mart: DataFrame) -> DataFrame:
    """Postings per creation date (NULL creation times ignored)."""
    return (mart.where(F.col("created_at").isNotNull())
            .groupBy(F.to_date("created_at").alias("date_full")).agg(F.count(F.lit(1)).alias("n")))


def hiring_velocity(mart: DataFrame) -> DataFrame:
    """Postings per creation day over every calendar day from the first to the
    last creation date (empty days 0), the change from the day before and the
    trailing seven-day mean.

    The window runs over calendar days only, after the postings were reduced to
    one count per day."""
    daily = daily_counts(mart)
    days = (daily.agg(F.min("date_full").alias("first"), F.max("date_full").alias("last"))
            .select(F.explode(F.sequence("first", "last")).alias("date_full")))
    filled = days.join(daily, on="date_full", how="left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    w = Window.orderBy("date_full")
    return filled.select(
        "date_full", date_key("date_full").alias("date_key"), "n",
        (F.col("n") - F.lag("n").over(w)).cast("bigint").alias("change"),
        F.avg("n").over(w.rowsBetween(-6, Window.currentRow)).cast("double").alias("avg_7d"),
    )


def weekend_posting_share(silver: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (year, month): postings, postings created on a weekend day by the
    calendar's flag, and their share.  The calendar has a fixed size and is
    broadcast."""
    days = (silver.where(F.col("created_at").isNotNull())
            .groupBy(F.to_date("created_at").alias("date_full")).agg(F.count(F.lit(1)).alias("n")))
    joined = days.join(F.broadcast(calendar), on="date_full", how="inner")
    agg = joined.groupBy("date_year", "date_month").agg(
        F.sum("n").cast("bigint").alias("n_total"),
        F.sum(F.when(F.col("is_weekend") == 1, F.col("n")).otherwise(0)).cast("bigint").alias("n_weekend"))
    return agg.select(F.col("date_year").cast("int"), F.col("date_month").cast("int"), "n_total", "n_weekend",
                      (F.col("n_weekend") / F.col("n_total")).alias("weekend_share"))


def company_leaderboard(mart: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with the most postings (ties by name ascending):
    share of all postings (NULL companies count in the total), provinces
    covered, and share of their postings disclosing pay.

    The per-company aggregate is combined map-side; the top ``k`` is a
    distributed take-ordered, so only ``k`` rows meet in one task."""
    total = mart.select(F.count(F.lit(1))).scalar()
    disclosed = F.col("salary_min").isNotNull() | F.col("salary_max").isNotNull()
    agg = (mart.where(F.col("company_name").isNotNull())
           .groupBy("company_name")
           .agg(F.count(F.lit(1)).alias("n"),
                F.count_distinct("voivodeship").alias("n_provinces"),
                F.count_if(disclosed).alias("n_disclosed")))
    top = agg.orderBy(F.col("n").desc(), F.col("company_name").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("company_name").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "company_name", "n",
        (F.col("n") / total).cast("double").alias("share"),
        F.col("n_provinces").cast("bigint"),
        (F.col("n_disclosed") / F.col("n")).alias("disclosed_share"),
    )


def salary_by_province_category(mart: DataFrame) -> DataFrame:
    """Per (province, category label): postings, postings with a midpoint, and
    the mean and exact median midpoint (linear interpolation).

    The median keeps one count per distinct midpoint of a group and merges
    partial buffers, so memory follows distinct values, not rows."""
    mid = F.col("salary_avg").cast("double")
    return mart.groupBy("voivodeship", "category_label").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("salary_avg").alias("n_salary"),
        F.avg("salary_avg").cast("double").alias("mean_salary"),
        F.percentile(mid, F.lit(0.5)).cast("double").alias("median_salary"),
    )


def category_mix_by_province(silver: DataFrame) -> DataFrame:
    """Postings per category within each province, their share of the
    province and their rank in it (count descending, label ascending, NULL last)."""
    agg = silver.groupBy("voivodeship", "category_label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("voivodeship")
    return agg.select(
        "voivodeship", "category_label", "n",
        (F.col("n") / F.sum("n").over(w)).alias("share_in_province"),
        _ranked(agg, ["voivodeship"], "n", "category_label").cast("int").alias("rank_in_province"),
    )


def province_weekly_demand(mart: DataFrame) -> DataFrame:
    """Postings per province per creation week (weeks start on Monday; NULL
    creation times ignored; NULL province its own group), with the previous
    week's count for the same province (0 when it had none) and the change.

    The previous week is found by an equi-join of the small weekly aggregate
    with itself shifted by seven days, not by a window over postings."""
    weekly = (mart.where(F.col("created_at").isNotNull())
              .groupBy("voivodeship", F.to_date(F.date_trunc("week", "created_at")).alias("week"))
              .agg(F.count(F.lit(1)).alias("n")))
    prev = weekly.select(F.col("voivodeship").alias("_v"), F.date_add("week", 7).alias("_w"), F.col("n").alias("_pn"))
    joined = weekly.join(prev, weekly["voivodeship"].eqNullSafe(prev["_v"]) & (weekly["week"] == prev["_w"]), "left")
    prev_n = F.coalesce(F.col("_pn"), F.lit(0)).cast("bigint")
    return joined.select("voivodeship", "week", "n", prev_n.alias("prev_n"), (F.col("n") - prev_n).alias("change"))


def salary_band_distribution(mart: DataFrame, width: int = 5000) -> DataFrame:
    """Postings with a salary midpoint per category label and midpoint band
    ``[band_low, band_low + width)``, with each band's share of the category's
    banded postings and the running share from the lowest band up.

    Postings missing either bound have no midpoint and are left out; a NULL
    category is its own group.  The windows run over the (category, band)
    aggregate, bounded by categories times bands, never over postings."""
    low = (F.floor(F.col("salary_avg") / F.lit(width)) * F.lit(width)).cast("bigint")
    agg = (mart.where(F.col("salary_avg").isNotNull())
           .groupBy("category_label", low.alias("band_low"))
           .agg(F.count(F.lit(1)).alias("n")))
    category = Window.partitionBy("category_label")
    upward = category.orderBy("band_low").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(category)
    return agg.select(
        "category_label", "band_low", (F.col("band_low") + F.lit(width)).alias("band_high"), "n",
        (F.col("n") / total).alias("share_in_category"),
        (F.sum("n").over(upward) / total).alias("cumulative_share"),
    )


SKILLS = ("python", "dbt", "sql", "spark", "kafka", "java", "c++", "c#")


def skill_demand(silver: DataFrame, skills: tuple[str, ...] = SKILLS) -> DataFrame:
    """Per skill and province: postings whose description names the skill as a
    word of its own, their share of the province's postings, and that share
    relative to the skill's share of all postings.

    Silver is scanned once and grouped by province with one counter per skill."""
    text = F.lower("job_description")
    edge = r"[\p{L}\p{Nd}]"
    asked = [F.count_if(text.rlike(rf"(?<!{edge})\Q{skill}\E(?!{edge})")).alias(f"s{i}") for i, skill in enumerate(skills)]
    provinces = silver.groupBy("voivodeship").agg(F.count(F.lit(1)).alias("n_postings"), *asked)
    pairs = provinces.select("voivodeship", "n_postings", F.explode(F.array(*[
        F.struct(F.lit(skill).alias("skill"), F.col(f"s{i}").alias("n")) for i, skill in enumerate(skills)])).alias("p"))
    everywhere = Window.partitionBy("skill")
    overall = F.sum("n").over(everywhere) / F.sum("n_postings").over(everywhere)
    return (pairs.select("p.skill", "voivodeship", "p.n", "n_postings", (F.col("p.n") / F.col("n_postings")).alias("share"))
            .withColumn("demand_index", F.try_divide("share", overall)))


def resolve_companies(silver: DataFrame) -> DataFrame:
    """Each spelling of a company with the company's most frequent spelling (ties:
    the first in code-point order).  Spellings that differ only in case and white
    space name the same company."""
    spellings = (silver.where("company_name is not null").groupBy("company_name").agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("company", F.trim(F.regexp_replace(F.lower("company_name"), r"(?U)\s+", " "))))
    companies = spellings.groupBy("company").agg(
        F.min(F.struct((-F.col("n")).alias("less"), "company_name")).getField("company_name").alias("canonical_name"),
        F.sum("n").alias("company_n"), F.count(F.lit(1)).alias("n_spellings"))
    return spellings.join(companies, "company").select("company_name", "canonical_name", "n", "company_n", "n_spellings")
