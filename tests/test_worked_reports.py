"""Reports, checks and closures on small made-up tables, with results worked out by hand."""

import datetime as dt
import random
import tempfile
from decimal import Decimal

import pytest
from wakat.operators.quality import exact_quantile, quantile_check
from wakat.plans import reports
from wakat.schemas import SILVER_COLUMNS, SILVER_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA


def day(n, hour=9):
    return dt.datetime(2026, 3, n, hour)


SILVER = [
    dict(job_id=1, job_title="Senior Analyst", job_description="Fully remote.", voivodeship="Mazowieckie", city="Warszawa",
         salary_min=Decimal(100), salary_max=Decimal(200), created_at=day(1)),
    dict(job_id=2, job_title="Junior Clerk", job_description="Hybrid, remote on Fridays", voivodeship="Mazowieckie", city="Warszawa",
         salary_min=Decimal(90), created_at=day(1, 23)),
    dict(job_id=3, job_title="Seniority expert", voivodeship="Atlantis", city="Port", created_at=day(4)),
    dict(job_id=4, job_description="In the office", voivodeship="Atlantis", city="Reef", created_at=dt.datetime(2026, 4, 1)),
    dict(job_id=5, salary_min=Decimal(300), salary_max=Decimal(500)),
]
STAGED = [
    dict(job_id="6", company_name=None, city="Warszawa ", voivodeship="mazowieckie"),
    dict(job_id="7", company_name="Newcomer", city="Port", voivodeship="Atlantis"),
    dict(job_id="8", company_name="Newcomer", city="Port", voivodeship="Atlantis", category_label="New", category_tag="new"),
]


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp(prefix="wakat-test-worked-")
    for name, rows, columns, schema in (("silver_postings", SILVER, SILVER_COLUMNS, SILVER_SCHEMA), ("stg_postings", STAGED, STAGING_COLUMNS, STAGING_SCHEMA)):
        filled = [tuple({"loaded_at": day(9), **r}.get(c) for c in columns) for r in rows]
        spark.createDataFrame(filled, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_seniority_needs_whole_words(spark, root):
    assert rows_of(reports.seniority_split(spark, root)) == {("Senior", 1, 0.2), ("Junior", 1, 0.2), ("Mid", 3, 0.6)}


def test_hybrid_wins_over_remote(spark, root):
    assert rows_of(reports.work_model_split(spark, root)) == {("Fully Remote", 1, 0.2), ("Hybrid", 1, 0.2), ("On-site", 3, 0.6)}
    assert rows_of(reports.work_model_by_month(spark, root)) == {
        (dt.date(2026, 3, 1), "Fully Remote", 1, 1 / 3), (dt.date(2026, 3, 1), "Hybrid", 1, 1 / 3), (dt.date(2026, 3, 1), "On-site", 1, 1 / 3),
        (dt.date(2026, 4, 1), "On-site", 1, 1.0), (None, "On-site", 1, 1.0)}


def test_one_bound_discloses_pay_but_has_no_midpoint(spark, root):
    r, = reports.salary_transparency(spark, root).collect()
    assert (r.n_total, r.n_disclosed, r.n_hidden) == (5, 3, 2)
    assert [float(x) for x in tuple(r)[3:]] == [0.6, 1.5, 275.0]
    by_province = {r.voivodeship: (r.n_disclosed, r.n_hidden) for r in reports.salary_transparency_by_province(spark, root).collect()}
    assert by_province == {"Mazowieckie": (2, 0), "Atlantis": (0, 2), None: (1, 0)}


def test_empty_days_count_as_zero(spark, root):
    days = reports.hiring_velocity(spark, root).orderBy("date_full").collect()
    assert len(days) == 32
    assert [(r.date_full.day, r.n, r.change) for r in days[:5]] == [(1, 2, None), (2, 0, -2), (3, 0, 0), (4, 1, 1), (5, 0, -1)]
    assert days[6][-1] == pytest.approx(3 / 7)


def test_unknown_provinces_and_keys_without_member(spark, root):
    assert rows_of(reports.check_accepted_provinces(spark, root)) == {("Atlantis", 2)}
    orphans = {(r.fk_column, r.sample, r.n) for r in reports.check_relationships(spark, root).collect()}
    assert orphans == {("company_key", "Newcomer", 2), ("category_key", "New, NEW", 1)}


@pytest.mark.parametrize("values,q", [
    ([7.0], 0.95), ([1.0, 2.0], 0.25), ([3.0] * 500 + [9.0], 0.5), ([1.0] * 300 + [2.0] * 300, 0.5), (list(range(999)), 0.95),
    ([random.Random(8).random() for _ in range(3000)], 0.333), ([5.0] * 2000 + list(range(1000)), 0.9)])
def test_quantile_by_narrowing_equals_the_sorted_one(spark, values, q):
    ordered = sorted(map(float, values))
    place = (len(ordered) - 1) * q
    low = ordered[int(place)]
    expected = low + (place - int(place)) * (ordered[min(int(place) + 1, len(ordered) - 1)] - low)
    rows = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "v double")
    found, n = exact_quantile(rows, "v", q, keep=20, accuracy=50)
    assert n == len(values) and found == pytest.approx(expected, rel=1e-12)


def test_quantile_of_a_million_distinct_values(spark):
    rows = spark.range(1_000_000).selectExpr("cast((id * 7919) % 1000003 as decimal(12, 2)) as v")
    exact = rows.selectExpr("percentile(cast(v as double), 0.95)").first()[0]
    assert exact_quantile(rows, "v", 0.95, keep=1000)[0] == pytest.approx(exact, rel=1e-12)
    assert tuple(quantile_check(rows.limit(0), "v").first()) == (None, 0, False)
