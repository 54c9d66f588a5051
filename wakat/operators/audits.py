"""Audits of the loading process: repeated and changed deliveries, rows the
high-water mark will never carry, key collisions, delivery lag, raw loads,
province spellings and contract types."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakat.functions.json import results_length
from wakat.functions.text import cleanse_place, surrogate_key, trim_spaces
from wakat.operators.cleanse import cleanse_postings, job_id_number, latest_per_key
from wakat.operators.staging import parsed_documents
from wakat.schemas import PROVINCES, STAGING_COLUMNS


def reposted_ids(silver: DataFrame) -> DataFrame:
    """Non-NULL ids kept more than once in silver because they were reposted
    with a different creation time (a NULL creation time counts as one value)."""
    n_created = F.count_distinct("created_at") + F.max(F.col("created_at").isNull().cast("int"))
    agg = silver.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        n_created.alias("_n_created"),
        F.min("created_at").alias("first_created"),
        F.max("created_at").alias("last_created"),
        F.max("loaded_at").alias("latest_loaded"),
    )
    return agg.where(F.col("_n_created") > 1).drop("_n_created")


def company_reposting(silver: DataFrame) -> DataFrame:
    """Per company (NULL its own group), the non-NULL ids it posted and how
    many of them it reposted with a different creation time (a NULL creation
    time counts as one value), with the reposted share; only companies with
    at least one repost.  Reposting the same role hints at a post that is
    hard to fill.  An id listed under two companies counts for each.

    Two grouped aggregates, per (company, id) and then per company, both
    combined map-side, so a company holding many postings is pre-reduced on
    every mapper.  No rank is computed: a window over all companies would
    run in one task."""
    per_id = (silver.where(F.col("job_id").isNotNull())
              .groupBy("company_name", "job_id")
              .agg((F.count_distinct("created_at") + F.max(F.col("created_at").isNull().cast("int"))).alias("_n")))
    reposted = F.col("_n") > 1
    agg = per_id.groupBy("company_name").agg(F.count(F.lit(1)).alias("n_ids"),
                                             F.count_if(reposted).alias("n_reposted"))
    return (agg.where(F.col("n_reposted") > 0)
            .select("company_name", "n_ids", "n_reposted", (F.col("n_reposted") / F.col("n_ids")).alias("repost_share")))


def duplicate_deliveries(staged: DataFrame) -> DataFrame:
    """Groups of staging rows with one id (as a number) and one load time that
    hold more than one row, with the number of distinct whole rows
    (NULLs equal): 1 means exact repeats, more means conflicting copies."""
    keyed = staged.withColumn("_id", job_id_number("job_id")).where(F.col("_id").isNotNull())
    agg = keyed.groupBy(F.col("_id").alias("job_id"), "loaded_at").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*[F.col(c) for c in STAGING_COLUMNS])).alias("n_distinct"),
    )
    return (agg.where(F.col("n_rows") > 1)
            .withColumn("identical", F.col("n_distinct") == 1))


def redelivery_changes(staged: DataFrame) -> DataFrame:
    """Deliveries whose pay differs from the same posting's previous delivery
    (NULL versus a value is a difference), with the previous bounds.

    Deliveries are first reduced to one pay pair per (id, load time), the
    greatest; the lag window is partitioned by id only, and after that
    reduction holds at most one row per load of the id, however many copies
    a load delivered."""
    d = (staged.select(job_id_number("job_id").alias("job_id"), "loaded_at", "salary_min", "salary_max")
         .where(F.col("job_id").isNotNull() & F.col("loaded_at").isNotNull()))
    per_load = (d.groupBy("job_id", "loaded_at")
                .agg(F.max(F.struct("salary_min", "salary_max")).alias("p"))
                .select("job_id", "loaded_at", "p.salary_min", "p.salary_max"))
    w = Window.partitionBy("job_id").orderBy("loaded_at")
    lagged = per_load.select(
        "job_id", "loaded_at",
        F.lag("loaded_at").over(w).alias("prev_loaded_at"),
        F.lag("salary_min").over(w).alias("prev_salary_min"), "salary_min",
        F.lag("salary_max").over(w).alias("prev_salary_max"), "salary_max")
    changed = (~F.col("salary_min").eqNullSafe(F.col("prev_salary_min"))
               | ~F.col("salary_max").eqNullSafe(F.col("prev_salary_max")))
    return lagged.where(F.col("prev_loaded_at").isNotNull() & changed)


def pay_revision_summary(staged: DataFrame) -> DataFrame:
    """Pay revisions of redelivered postings (:func:`redelivery_changes`) by
    what happened to the salary midpoint: ``raised``, ``cut``, ``same
    midpoint`` (the bounds moved around it), ``disclosed`` (no midpoint
    before), ``withdrawn`` (none after) or ``partial`` (none on either side),
    with each direction's count and share of all revisions and the mean,
    smallest and largest midpoint change where both midpoints are known.

    There are at most six groups and every aggregate is combined map-side;
    no median is kept, because changes are continuous and an exact median
    would hold one value per revision of a hot direction."""
    changes = redelivery_changes(staged)
    before = (F.col("prev_salary_min") + F.col("prev_salary_max")) / F.lit(2)
    after = (F.col("salary_min") + F.col("salary_max")) / F.lit(2)
    direction = (F.when(before.isNull() & after.isNotNull(), "disclosed")
                 .when(before.isNotNull() & after.isNull(), "withdrawn")
                 .when(after > before, "raised")
                 .when(after < before, "cut")
                 .when(after == before, "same midpoint")
                 .otherwise("partial"))
    change = after - before
    agg = changes.groupBy(direction.alias("direction")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(change).alias("mean_change"),
        F.min(change).alias("min_change"), F.max(change).alias("max_change"))
    return agg.select("direction", "n", (F.col("n") / F.sum("n").over(Window.partitionBy())).alias("share"),
                      "mean_change", "min_change", "max_change")


def late_rows_below_mark(staged: DataFrame, silver: DataFrame, mark) -> DataFrame:
    """Staged deliveries stamped at or before silver's mark that silver lacks:
    no silver row with the same id and creation time (NULL equal to NULL) was
    loaded at or after them.  The strict high-water filter will never carry
    them.

    Silver is first reduced to its newest load per (id, creation time), so
    the join is many-to-one and a NULL key cannot multiply rows."""
    if mark is None:
        return staged.sparkSession.createDataFrame(
            [], "job_id bigint, created_at timestamp_ntz, loaded_at timestamp_ntz, n_rows bigint")
    cand = (staged.where(F.col("loaded_at") <= F.lit(mark))
            .groupBy(job_id_number("job_id").alias("job_id"), "created_at", "loaded_at")
            .agg(F.count(F.lit(1)).alias("n_rows")))
    newest = (silver.groupBy(F.col("job_id").alias("s_job_id"), F.col("created_at").alias("s_created_at"))
              .agg(F.max("loaded_at").alias("s_loaded_at")))
    cond = (cand["job_id"].eqNullSafe(newest["s_job_id"])
            & cand["created_at"].eqNullSafe(newest["s_created_at"])
            & (newest["s_loaded_at"] >= cand["loaded_at"]))
    return cand.join(newest, cond, "left_anti")


def dimension_key_collisions(silver: DataFrame, staged: DataFrame) -> DataFrame:
    """Surrogate keys shared by more than one distinct member (pairs compared
    exactly, NULL equal to NULL) among the location and category pairs of
    silver and of cleansed staging: the hyphen that joins key parts can
    also occur inside a value."""
    cleansed = cleanse_postings(staged)
    cols_loc, cols_cat = ["city", "voivodeship"], ["category_label", "category_tag"]

    def members(cols, name):
        pairs = silver.select(*cols).unionByName(cleansed.select(*cols)).distinct()
        return (pairs.groupBy(surrogate_key(*cols).alias("key"))
                .agg(F.count(F.lit(1)).alias("n_members"))
                .where(F.col("n_members") > 1)
                .select(F.lit(name).alias("dimension"), "key", "n_members"))

    return members(cols_loc, "location").unionByName(members(cols_cat, "category"))


def delivery_lag(staged: DataFrame, late_hours: int = 72) -> DataFrame:
    """Per load date: rows, rows delivered more than ``late_hours`` after
    creation, the longest lag and the median lag, in whole hours rounded down."""
    rows = staged.where(F.col("created_at").isNotNull() & F.col("loaded_at").isNotNull())
    # Whole seconds would be cut towards zero, which puts some negative lags an hour too high.
    micros = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("loaded_at"))
    lag = F.floor(micros / F.lit(3_600_000_000)).cast("bigint")
    with_lag = rows.select(F.to_date("loaded_at").alias("load_date"), lag.alias("lag"))
    return with_lag.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag") > late_hours).alias("n_late"),
        F.max("lag").alias("max_lag_hours"),
        F.percentile(F.col("lag").cast("double"), F.lit(0.5)).cast("double").alias("median_lag_hours"),
    )


def raw_load_audit(raw: DataFrame) -> DataFrame:
    """Per landed file: loads, distinct load times, whether its content
    changed between loads, first and last load, and the number of postings
    in the latest load's document.

    Content is compared by SHA-256 digest so the shuffle carries 64 letters per
    row instead of whole documents; documents are parsed inside the scan."""
    docs = parsed_documents(raw).select(
        "file_name", "ingested_at", F.sha2("raw_content", 256).alias("_digest"),
        results_length("doc").alias("_n"))
    agg = docs.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.count_distinct("ingested_at").alias("n_times"),
        (F.count_distinct("_digest") > 1).alias("replaced"),
        F.min("ingested_at").alias("first_loaded"),
        F.max("ingested_at").alias("last_loaded"),
        F.max(F.struct("ingested_at", "_n")).alias("_latest"),
    )
    return agg.select("file_name", "n_loads", "n_times", "replaced", "first_loaded", "last_loaded",
                      F.col("_latest._n").cast("int").alias("n_results"))


def province_spelling_audit(staged: DataFrame) -> DataFrame:
    """Each distinct stored province spelling with its cleansed form, its row
    count and whether the cleansed form is one of the sixteen provinces."""
    agg = (staged.where(F.col("voivodeship").isNotNull())
           .groupBy(F.col("voivodeship").alias("raw_value")).agg(F.count(F.lit(1)).alias("n")))
    cleansed = cleanse_place("raw_value")
    return agg.select("raw_value", cleansed.alias("cleansed"), "n",
                      F.coalesce(cleansed.isin(PROVINCES), F.lit(False)).alias("accepted"))


def current_staged(staged: DataFrame) -> DataFrame:
    """Staging reduced to one row per id taken as a number (NULL ids left out):
    greatest load time, ties by the remaining columns in table order,
    descending, NULLs last."""
    keyed = staged.select(*STAGING_COLUMNS).withColumn("_id", job_id_number("job_id")) \
        .where(F.col("_id").isNotNull())
    latest = latest_per_key(keyed.select("_id", *STAGING_COLUMNS), ["_id"], ["loaded_at"])
    return latest.drop("_id")


def contract_type_mix(staged: DataFrame) -> DataFrame:
    """Current postings by contract type (a staging field silver drops), with
    each type's share and disclosed-pay share; NULL is its own type."""
    cur = current_staged(staged)
    total = cur.select(F.count(F.lit(1))).scalar()
    disclosed = F.col("salary_min").isNotNull() | F.col("salary_max").isNotNull()
    agg = cur.groupBy("contract_type").agg(F.count(F.lit(1)).alias("n"), F.count_if(disclosed).alias("_d"))
    return agg.select("contract_type", "n", (F.col("n") / total).cast("double").alias("share"),
                      (F.col("_d") / F.col("n")).alias("disclosed_share"))


def check_trimmed(staged: DataFrame, columns=("company_name", "city")) -> DataFrame:
    """Values differing from their space-trimmed form, per column, with counts."""
    stack = ", ".join(f"'{c}', {c}" for c in columns)
    pairs = staged.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, value)")
    return (pairs.where(F.col("value").isNotNull() & (F.col("value") != trim_spaces("value")))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def orphan_keys(child: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Foreign keys of cleansed child rows that match no dimension member, per
    key column, with a readable sample of the member and the child row count.

    Child rows are first reduced to one row per (key column, key), so the
    anti joins see each key once however many postings share it."""
    specs = [
        ("company_key", surrogate_key("company_name"), F.coalesce(F.col("company_name"), F.lit("")),
         dims["dim_company"]),
        ("location_key", surrogate_key("city", "voivodeship"),
         F.concat_ws(", ", F.coalesce(F.col("city"), F.lit("")), F.coalesce(F.col("voivodeship"), F.lit(""))),
         dims["dim_location"]),
        ("category_key", surrogate_key("category_label", "category_tag"),
         F.concat_ws(", ", F.coalesce(F.col("category_label"), F.lit("")),
                     F.coalesce(F.col("category_tag"), F.lit(""))),
         dims["dim_category"]),
    ]
    out = None
    for name, key, sample, parent in specs:
        grouped = (child.groupBy(key.alias("key"))
                   .agg(F.min(sample).alias("sample"), F.count(F.lit(1)).alias("n")))
        missing = grouped.join(parent.select(F.col(name).alias("key")).distinct(), on="key", how="left_anti")
        part = missing.select(F.lit(name).alias("fk_column"), "key", "sample", "n")
        out = part if out is None else out.unionByName(part)
    return out
