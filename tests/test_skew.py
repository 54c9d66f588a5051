"""Hot keys: a third of all rows on one key must give exact results, and
the heavy operators must combine map-side before their shuffle."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helpers import rows_equal
from wakat.operators.analytics import company_leaderboard, regional_demand, salary_band_distribution
from wakat.operators.audits import company_reposting, pay_revision_summary
from wakat.operators.cleanse import latest_per_key
from wakat.operators.incremental import upsert
from wakat.schemas import SILVER_COLUMNS, SILVER_SCHEMA, STAGING_SCHEMA


def skewed_silver(spark, n=3000):
    """Silver rows built here: every third row has a NULL id and one company
    and province; the rest are spread out."""
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rows.append((None if hot else i % 700, f"t{i % 13}", None, "Hot Co" if hot else f"Co {i % 50}",
                     "Mazowieckie" if hot else f"P{i % 7}", "Warszawa", None, None, None, "IT", "IT",
                     base + dt.timedelta(days=i % 5), base + dt.timedelta(hours=i % 97)))
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def test_latest_per_key_exact_on_a_hot_key(spark):
    df = skewed_silver(spark)
    got = latest_per_key(df, ["job_id"], ["loaded_at"]).collect()
    rows = df.collect()
    order = ["loaded_at"] + [c for c in SILVER_COLUMNS if c != "loaded_at"]

    def rank(r):
        return tuple((v is not None, v) for v in (r[c] for c in order))

    best = {}
    for r in rows:
        if r.job_id not in best or rank(r) > rank(best[r.job_id]):
            best[r.job_id] = r
    ok, why = rows_equal([tuple(r) for r in got], [tuple(r) for r in best.values()])
    assert ok, why


def test_latest_per_key_combines_map_side(spark):
    plan = latest_per_key(skewed_silver(spark), ["job_id"], ["loaded_at"])._jdf.queryExecution() \
        .executedPlan().toString()
    assert "partial_max" in plan


def test_upsert_keeps_every_null_key_row(spark):
    df = skewed_silver(spark)
    updates = latest_per_key(df.where(F.col("job_id").isNotNull()), ["job_id"], ["loaded_at"])
    out = upsert(df, updates)
    assert out.where(F.col("job_id").isNull()).count() == df.where(F.col("job_id").isNull()).count()
    assert out.where(F.col("job_id").isNotNull()).count() == updates.count()


def test_reports_exact_on_a_hot_company(spark):
    df = skewed_silver(spark).withColumn("salary_avg", F.lit(None).cast("decimal(12,2)"))
    top = company_leaderboard(df, 3).collect()
    assert (top[0].company_name, top[0].n) == ("Hot Co", 1000)
    demand = {r.voivodeship: r.n for r in regional_demand(df).collect()}
    assert demand["Mazowieckie"] == 1000 and sum(demand.values()) == 3000


def skewed_history(spark, n=3000):
    """History rows built here: a third of the postings share one category,
    every other posting was removed after ``i % 48`` hours, and posting 0
    has 300 versions of one hour each before it was removed."""
    base = dt.datetime(2026, 1, 1)
    schema = StructType(list(SILVER_SCHEMA.fields)).add("scd_id", "string").add("updated_at", "timestamp_ntz") \
        .add("valid_from", "timestamp_ntz").add("valid_to", "timestamp_ntz")
    names = [f.name for f in schema.fields]
    rows = [{"job_id": 0, "category_label": "Hot", "valid_from": base + dt.timedelta(hours=v),
             "valid_to": base + dt.timedelta(hours=v + 1)} for v in range(300)]
    for i in range(1, n):
        rows.append({"job_id": i, "category_label": "Hot" if i % 3 == 0 else f"C{i % 10}", "valid_from": base,
                     "valid_to": base + dt.timedelta(hours=i % 48) if i % 2 == 0 else None})
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], schema), rows


def test_salary_bands_exact_on_a_hot_category(spark):
    df = skewed_silver(spark).withColumn(
        "salary_avg", F.when(F.col("job_id").isNull(), F.lit(7500)).otherwise(F.col("job_id") * 10).cast("decimal(12,2)"))
    got = {(r.category_label, r.band_low): r.n for r in salary_band_distribution(df).collect()}
    expected = {}
    for r in df.select("category_label", "salary_avg").collect():
        band = int(r.salary_avg // 5000) * 5000
        expected[(r.category_label, band)] = expected.get((r.category_label, band), 0) + 1
    assert got == expected and got[("IT", 5000)] >= 1000
    plan = salary_band_distribution(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_company_reposting_exact_on_a_hot_company(spark):
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        # the hot company posts ids 0..99 over and over with 1 to 3 creation times each
        job_id = (i // 3) % 100 if hot else 1000 + i
        created = base + dt.timedelta(days=(i // 300) % (1 + job_id % 3)) if hot else base
        rows.append((job_id, None, None, "Hot Co" if hot else f"Co {i % 50}", None, None, None, None, None,
                     None, None, created, base))
    df = spark.createDataFrame(rows, SILVER_SCHEMA)
    created_by_id = {}
    for r in rows:
        created_by_id.setdefault((r[3], r[0]), set()).add(r[11])
    hot_ids = [k for k in created_by_id if k[0] == "Hot Co"]
    n_reposted = sum(1 for k in hot_ids if len(created_by_id[k]) > 1)
    got = {r.company_name: r for r in company_reposting(df).collect()}
    assert 0 < n_reposted < len(hot_ids)
    assert set(got) == {"Hot Co"}
    assert (got["Hot Co"].n_ids, got["Hot Co"].n_reposted) == (len(hot_ids), n_reposted)
    plan = company_reposting(df)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_pay_revisions_exact_on_a_hot_direction(spark):
    base = dt.datetime(2026, 1, 1)
    rows, expected = [], {}
    for job in range(900):
        # every third posting is raised by 100 on each of its 4 loads; the rest
        # alternate a cut of 50 with a raise of 50
        for load in range(4):
            pay = 1000.0 + (100.0 * load if job % 3 == 0 else (-50.0 if load % 2 else 0.0))
            rows.append({"job_id": str(job), "loaded_at": base + dt.timedelta(days=load),
                         "salary_min": pay, "salary_max": pay})
            if load:
                prev = rows[-2]["salary_min"]
                d = "raised" if pay > prev else "cut"
                expected[d] = expected.get(d, 0) + 1
    names = [f.name for f in STAGING_SCHEMA.fields]
    stg = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], STAGING_SCHEMA)
    got = {r.direction: r.n for r in pay_revision_summary(stg).collect()}
    assert got == expected and expected["raised"] > sum(expected.values()) / 3
    plan = pay_revision_summary(stg)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_max" in plan
