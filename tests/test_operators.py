"""Operator tests on small rows built here, including awkward ones."""

import datetime as dt
import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakat.functions.text import cleanse_place, surrogate_key
from wakat.operators import analytics as A
from wakat.operators import audits as U
from wakat.operators import quality as Q
from wakat.operators.cleanse import cleanse_postings, dedupe_latest, type_violations
from wakat.operators.incremental import schema_drift, upsert
from wakat.operators.staging import extract_postings, flatten_results, high_water_mark, newer_than
from wakat.operators.star import dim_date, mart_from_silver, star_from_silver
from wakat.plans.layers import silver_updates
from wakat.schemas import SILVER_SCHEMA, STAGING_SCHEMA

T = dt.datetime


def staging_rows(spark, rows):
    """Staging rows from dicts; unspecified columns are NULL."""
    names = [f.name for f in STAGING_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], STAGING_SCHEMA)


def silver_rows(spark, rows):
    names = [f.name for f in SILVER_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SILVER_SCHEMA)


@pytest.mark.parametrize("raw,expected", [
    ("kujawsko-pomorskie", "Kujawsko-Pomorskie"), ("bielsko-biała", "Bielsko-Biała"),
    ("ZIELONA GÓRA ", "Zielona Góra"), ("ŁÓDŹ", "Łódź"), ("", ""), (None, None),
    ("\tkraków", "\tKraków"),
])
def test_title_case(spark, raw, expected):
    got = spark.createDataFrame([(raw,)], "x string").select(cleanse_place("x").alias("y")).first().y
    assert got == expected


def test_surrogate_key_null_differs_from_empty(spark):
    df = spark.createDataFrame([(None, "x"), ("x", None), ("", "x")], "a string, b string")
    keys = [r.k for r in df.select(surrogate_key("a", "b").alias("k")).collect()]
    assert len(set(keys)) == 3 and all(k is not None for k in keys)


# An envelope of invented postings, made up for the test, with awkward
# values: padded text, a numeric id, a quoted salary, a zone offset, a
# zero-padded id, a NULL company and short location arrays.
ENVELOPE = {"count": 3, "results": [
    {"id": "5678901234", "title": " Senior Analyst ", "company": {"display_name": " Acme "},
     "location": {"area": ["Polska", "mazowieckie", "WARSZAWA"]}, "salary_min": 100.01, "salary_max": 100.02,
     "category": {"label": "IT", "tag": "it-jobs"}, "created": "2026-03-25T10:00:00Z"},
    {"id": 2, "location": {"area": ["Polska", "kujawsko-pomorskie"]}, "salary_min": "12.5",
     "created": "2026-03-25T23:30:00-02:00", "unknown_field": True},
    {"id": "007", "company": None, "location": {"area": ["Polska"]}},
]}


def test_awkward_envelope_reaches_the_mart(spark):
    docs = [json.dumps(ENVELOPE), json.dumps({"results": []}), "{}"]
    raw = spark.createDataFrame([(d, "f.json", T(2026, 3, 26, 6)) for d in docs],
                                "raw_content string, file_name string, ingested_at timestamp_ntz")
    staged = extract_postings(flatten_results(raw))
    silver = silver_updates(staged)
    star = star_from_silver(silver)
    mart = {r.job_id: r for r in star["mart"].collect()}
    assert set(mart) == {5678901234, 2, 7}
    a = mart[5678901234]
    assert (a.company_name, a.voivodeship, a.city, a.salary_avg) == ("Acme", "Mazowieckie", "Warszawa", Decimal("100.02"))
    b = mart[2]
    assert (b.company_name, b.voivodeship, b.city, b.salary_min, b.salary_avg) == (
        None, "Kujawsko-Pomorskie", None, Decimal("12.50"), None)
    assert b.created_at == T(2026, 3, 25, 23, 30)
    fact = {r.job_id: r for r in star["fact"].collect()}
    assert fact[5678901234].date_key == 20260325 and fact[7].date_key is None
    assert fact[5678901234].job_posting_key == "5f47719135d9a9cf474b5ffe04bd6f92"
    assert fact[5678901234].location_key == "b71a6b761b4d1002578aba9c7afb99e1"
    assert fact[7].company_key == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def test_salary_bands_against_brute_force(spark):
    D = Decimal
    pay = [("IT", D("4999.98"), D("5000.00")),   # midpoint 4999.99, just under a band edge
           ("IT", D("5000.00"), D("5000.00")),   # exactly on an edge opens the upper band
           ("IT", D("9000.00"), D("11000.00")),
           ("IT", D("5000.00"), None),           # one bound only: no midpoint
           ("IT", D("-3000.00"), D("-1000.00")), # negative pay floors downwards
           (None, D("7000.00"), D("8000.00")),   # NULL category is its own group
           ("Sales", None, None)]
    silver = silver_rows(spark, [{"job_id": i, "category_label": c, "salary_min": lo, "salary_max": hi,
                                  "loaded_at": T(2026, 1, 1)} for i, (c, lo, hi) in enumerate(pay)])
    got = {(r.category_label, r.band_low): r for r in A.salary_band_distribution(mart_from_silver(silver)).collect()}

    counts = {}
    for c, lo, hi in pay:
        if lo is not None and hi is not None:
            band = math.floor((lo + hi) / 2 / 5000) * 5000
            counts[(c, band)] = counts.get((c, band), 0) + 1
    assert set(got) == set(counts) == {("IT", 0), ("IT", 5000), ("IT", 10000), ("IT", -5000), (None, 5000)}
    for (c, band), n in counts.items():
        total = sum(v for (k, _), v in counts.items() if k == c)
        below = sum(v for (k, b), v in counts.items() if k == c and b <= band)
        r = got[(c, band)]
        assert (r.n, r.band_high) == (n, band + 5000)
        assert r.share_in_category == pytest.approx(n / total)
        assert r.cumulative_share == pytest.approx(below / total)


def test_pay_revision_directions(spark):
    t1, t2, t3 = T(2026, 1, 1), T(2026, 1, 2), T(2026, 1, 3)
    deliveries = [("1", t1, 100.0, 200.0), ("1", t2, 200.0, 300.0),      # raised by 100
                  ("2", t1, 100.0, 300.0), ("2", t2, 150.0, 250.0),      # bounds moved, midpoint kept
                  ("3", t1, None, None), ("3", t2, 100.0, 200.0),        # disclosed
                  ("4", t1, 100.0, 200.0), ("4", t2, 100.0, None),       # withdrawn
                  ("5", t1, 100.0, None), ("5", t2, 200.0, None),        # no midpoint either side
                  ("6", t1, 500.0, 700.0), ("6", t2, 300.0, 500.0),      # cut by 200 ...
                  ("6", t3, 300.0, 500.0),                               # ... then redelivered unchanged
                  (" 007", t1, 1.0, 1.0), ("7", t2, 3.0, 3.0),           # padded id is the same posting
                  (None, t1, 1.0, 2.0), (None, t2, 5.0, 6.0)]            # no id: never a revision
    stg = staging_rows(spark, [{"job_id": i, "loaded_at": t, "salary_min": lo, "salary_max": hi}
                               for i, t, lo, hi in deliveries])
    got = {r.direction: r for r in U.pay_revision_summary(stg).collect()}
    expected = {"raised": [100.0, 2.0], "same midpoint": [0.0], "disclosed": [None], "withdrawn": [None],
                "partial": [None], "cut": [-200.0]}
    assert set(got) == set(expected)
    total = sum(len(v) for v in expected.values())
    for direction, changes in expected.items():
        r = got[direction]
        assert (r.n, r.share) == (len(changes), pytest.approx(len(changes) / total))
        known = [c for c in changes if c is not None]
        if known:
            assert (r.mean_change, r.min_change, r.max_change) == (
                pytest.approx(sum(known) / len(known)), min(known), max(known))
        else:
            assert (r.mean_change, r.min_change, r.max_change) == (None, None, None)


def test_company_reposting(spark):
    c1, c2, c3 = T(2026, 1, 1), T(2026, 2, 1), T(2026, 3, 1)
    rows = [("A", 1, c1), ("A", 1, c2),              # reposted
            ("A", 2, c1), ("A", 2, c1),              # same creation twice: not a repost
            ("A", 3, None), ("A", 3, c3),            # NULL creation time is its own value
            ("B", 1, c1),                            # id 1 under another company, posted once
            (None, 4, c1), (None, 4, c2),            # NULL company is its own group
            ("C", None, c1), ("C", None, c2),        # no id: ignored
            ("D", 5, None), ("D", 5, None)]          # two NULL creation times are one value
    silver = silver_rows(spark, [{"company_name": c, "job_id": i, "created_at": t, "loaded_at": c1}
                                 for c, i, t in rows])
    got = {r.company_name: (r.n_ids, r.n_reposted, r.repost_share) for r in U.company_reposting(silver).collect()}
    assert got == {"A": (3, 2, pytest.approx(2 / 3)), None: (1, 1, 1.0)}


def test_type_violations(spark):
    stg = staging_rows(spark, [
        {"job_id": "x", "loaded_at": T(2026, 1, 1)},
        {"job_id": "12345678901", "loaded_at": T(2026, 1, 1)},
        {"job_id": "0001234567890", "salary_min": 1e11, "loaded_at": T(2026, 1, 1)},
        {"job_id": " 42 ", "job_description": "d" * 501, "loaded_at": T(2026, 1, 1)},
        {"job_id": "7", "job_description": " " + "d" * 500 + " ", "loaded_at": T(2026, 1, 1)},
        {"job_id": None, "loaded_at": T(2026, 1, 1)},
    ])
    got = sorted((r.job_id or "", tuple(r.reasons)) for r in type_violations(stg).collect())
    assert got == [(" 42 ", ("too_long",)), ("0001234567890", ("bad_salary",)),
                   ("12345678901", ("bad_id",)), ("x", ("bad_id",))]


def test_dedupe_redelivery_repost_and_tie(spark):
    c1, c2 = T(2026, 1, 1), T(2026, 1, 2)
    t1, t2 = T(2026, 2, 1), T(2026, 2, 2)
    rows = [
        {"job_id": 1, "created_at": c1, "loaded_at": t1, "job_title": "old"},
        {"job_id": 1, "created_at": c1, "loaded_at": t2, "job_title": "new"},
        {"job_id": 2, "created_at": c1, "loaded_at": t1},
        {"job_id": 2, "created_at": c2, "loaded_at": t2},
        {"job_id": 3, "created_at": c1, "loaded_at": t1, "job_title": "A"},
        {"job_id": 3, "created_at": c1, "loaded_at": t1, "job_title": "B"},
        {"job_id": None, "created_at": None, "loaded_at": t1, "job_title": None},
        {"job_id": None, "created_at": None, "loaded_at": t1, "job_title": "Z"},
    ]
    for order in (rows, list(reversed(rows))):
        got = dedupe_latest(silver_rows(spark, order)).collect()
        by = sorted((r.job_id or 0, r.created_at or c1, r.job_title) for r in got)
        assert by == [(0, c1, "Z"), (1, c1, "new"), (2, c1, None), (2, c2, None), (3, c1, "B")]
    per_id = silver_updates(staging_rows(spark, [
        {"job_id": "1", "created_at": c1, "loaded_at": t1}, {"job_id": "001", "created_at": c2, "loaded_at": t2}]))
    assert [(r.job_id, r.created_at) for r in per_id.collect()] == [(1, c2)]


def test_high_water_mark(spark):
    t1, t2, t3 = T(2026, 1, 1), T(2026, 1, 2), T(2026, 1, 3)
    target = silver_rows(spark, [{"job_id": 1, "loaded_at": t2}])
    source = staging_rows(spark, [{"loaded_at": t} for t in (t1, t2, t3)])
    assert [r.loaded_at for r in newer_than(source, high_water_mark(target)).collect()] == [t3]
    empty = silver_rows(spark, [])
    assert high_water_mark(empty) is None
    assert newer_than(source, high_water_mark(empty)).count() == 3


def test_upsert_replaces_inserts_and_keeps(spark):
    target = silver_rows(spark, [{"job_id": 1, "job_title": "a"}, {"job_id": 2, "job_title": "b"},
                                 {"job_id": None, "job_title": "n"}])
    updates = silver_rows(spark, [{"job_id": 2, "job_title": "B"}, {"job_id": 3, "job_title": "c"},
                                  {"job_id": None, "job_title": "n"}])
    got = sorted((r.job_id or 0, r.job_title) for r in upsert(target, updates, null_keys="new").collect())
    assert got == [(0, "n"), (1, "a"), (2, "B"), (3, "c")]
    appended = sorted((r.job_id or 0, r.job_title) for r in upsert(target, updates).collect())
    assert appended == [(0, "n"), (0, "n"), (1, "a"), (2, "B"), (3, "c")]


def test_schema_drift(spark):
    target = spark.createDataFrame([], "a bigint, b string, c decimal(12,2)")
    incoming = spark.createDataFrame([], "a string, b string, d timestamp_ntz")
    got = sorted(tuple(r) for r in schema_drift(spark, target, incoming).collect())
    assert got == [("a", "retyped", "bigint", "string"), ("c", "removed", "decimal(12,2)", None),
                   ("d", "added", None, "timestamp_ntz")]


def test_quality_checks_find_planted_violations(spark):
    df = spark.createDataFrame([("a", -0.01, 2.0, 1.0, "https://www.praca.example/1"),
                                (" a", 0.0, 1.0, 1.0, "https://www.praca.example.pl.mirror.test/"),
                                (None, None, 1.0, None, None)],
                               "s string, lo double, x double, y double, url string")
    assert Q.check_not_null(df, "s").count() == 1
    assert [r.s for r in Q.check_expression(df, Q.trimmed_violation("s")).collect()] == [" a"]
    assert [r.lo for r in Q.check_between(df, "lo", lo=0).collect()] == [-0.01]
    assert Q.check_regex(df, "url").count() == 1
    assert [(r.x, r.y) for r in Q.check_ordered_pair(df, "x", "y").collect()] == [(2.0, 1.0)]
    q = Q.quantile_check(spark.createDataFrame([(10.0,), (20.0,), (30.0,), (None,)], "v double"), "v").first()
    assert (q.quantile, q.n_values, q.passed) == (29.0, 3, False)
    uniq = Q.check_unique(spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string"), "k")
    assert [tuple(r) for r in uniq.collect()] == [("a", 2)]


@pytest.mark.parametrize("hours,status", [(12, "pass"), (13, "warn"), (24, "warn"), (25, "error")])
def test_freshness(spark, hours, status):
    now = T(2026, 6, 16)
    df = spark.createDataFrame([(now - dt.timedelta(hours=hours),)], "ts timestamp_ntz")
    assert Q.freshness(df, "ts", now).first().status == status


def test_freshness_empty_table_is_error(spark):
    df = spark.createDataFrame([], "ts timestamp_ntz")
    assert Q.freshness(df, "ts", T(2026, 6, 16)).first().status == "error"


def _page(run, page, status, body, fetched, error=None, fid=[0]):
    fid[0] += 1
    return (fid[0], run, dt.date(2026, 6, 16), page, fetched, status, body, error)


PAGES_SCHEMA = ("fetch_id bigint, run_id bigint, run_day date, page_no int, fetched_at timestamp_ntz, "
                "http_status int, body string, error string")


def _body(count, n):
    """A page body with invented postings, made up for the test."""
    return json.dumps({"count": count, "results": [{"id": str(i)} for i in range(n)]})


def test_calendar(spark):
    cal = dim_date(spark)
    assert cal.count() == 10000
    last = cal.orderBy(F.col("date_full").desc()).first()
    assert last.date_full == dt.date(2052, 5, 18)
    sunday = cal.where(F.col("date_full") == F.lit(dt.date(2026, 6, 14))).first()
    assert (sunday.date_day_of_week, sunday.is_weekend, sunday.date_key) == (0, 1, 20260614)


def _feed(pages_by_day):
    """A fetch function over responses held in memory, made up for the test:
    {run_day: {page_no: body or None}}; a missing or None body fails."""
    def fetch(run_day, page_no):
        body = pages_by_day.get(str(run_day), {}).get(page_no)
        if body is None:
            return 500, None, f"HTTP 500 for page {page_no}"
        return 200, body, None
    return fetch


def test_guard_fails_the_job_on_a_bad_row(spark):
    from wakat.operators.cleanse import guard_types
    good = staging_rows(spark, [{"job_id": "12", "loaded_at": T(2026, 1, 1)}])
    assert guard_types(good).count() == 1
    bad = staging_rows(spark, [{"job_id": "12", "loaded_at": T(2026, 1, 1)},
                               {"job_id": "x1", "loaded_at": T(2026, 1, 1)}])
    with pytest.raises(Exception, match="breaks silver types"):
        guard_types(bad).select("loaded_at").collect()
