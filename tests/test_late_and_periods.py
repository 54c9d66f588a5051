"""Late deliveries, the version in force at a delivery, and figures from daily summaries."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import folder_with, rows_equal
from wakat.operators import summaries
from wakat.plans import publish
from wakat.sources.tables import read_table

DAY = dt.datetime(2026, 3, 1)


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def test_late_deliveries_enter_once_and_never_replace_newer_rows(spark, data_dir):
    root = str(data_dir / "sf0.001")
    staging, silver = read_table(spark, root, "stg_postings"), read_table(spark, root, "silver_postings")
    history, mark = read_table(spark, root, "posting_history"), silver.agg(F.max("loaded_at")).first()[0]
    ids = [str(r[0]) for r in silver.groupBy("job_id").count().where("count = 1 and job_id is not null").orderBy("job_id").limit(2).collect()]
    stamp = {str(r[0]): r[1] for r in silver.where(F.col("job_id").isin(ids)).select("job_id", "loaded_at").collect()}
    base = staging.limit(1)

    def staged(job_id, hours, title="made up", since=None):
        return base.withColumns({"job_id": F.lit(job_id).cast("string"), "job_title": F.lit(title), "created_at": F.lit(at(hours)).cast("timestamp_ntz"),
                                 "loaded_at": F.lit(since or mark - dt.timedelta(days=9, hours=-hours)).cast("timestamp_ntz")})

    late = [staged("77", 1), staged("77", 2), staged(None, 3), staged(None, 3), staged(None, 4), staged("88", 5),
            staged(ids[0], 6, since=mark), staged(ids[1], 7, since=stamp[ids[1]] - dt.timedelta(days=1))]
    known = history.limit(1).withColumns({"job_id": F.lit(88).cast("bigint"), "loaded_at": F.lit(mark - dt.timedelta(days=9, hours=-5)).cast("timestamp_ntz")})
    rows = late[0]
    for row in late[1:]:
        rows = rows.unionByName(row)
    # Silver's row of the first id must be older than the mark to be replaced.
    older = silver.withColumn("loaded_at", F.when(F.col("job_id") == int(ids[0]), F.lit(mark - dt.timedelta(days=2)).cast("timestamp_ntz")).otherwise(F.col("loaded_at")))
    folder = folder_with(spark, root, stg_postings=rows, posting_history=history.unionByName(known),
                         silver_postings=older.where(F.col("job_id").isNotNull()))
    tables = tempfile.mkdtemp(prefix="wakat-test-late-")
    outcome = {(r.job_id, (r.created_at - DAY).seconds // 3600): r.outcome for r in publish.load_late_deliveries(spark, folder, tables).collect()}
    assert outcome == {(77, 1): "superseded", (77, 2): "added", (None, 3): "added", (None, 4): "added",
                       (int(ids[0]), 6): "replaced", (int(ids[1]), 7): "superseded"}
    loaded = publish.Workspace(spark, "test", tables).silver(silver).read()
    assert loaded.count() == older.where("job_id is not null").count() + 3
    assert {r.job_id for r in loaded.where("job_title = 'made up'").collect()} == {77, None, int(ids[0])}
    assert {r.outcome for r in publish.load_late_deliveries(spark, folder, tables).collect()} == {"superseded"}
    assert rows_equal(publish.Workspace(spark, "test", tables).silver(silver).read().collect(), loaded.collect()) == (True, "")


def test_periods_from_summaries_stay_within_their_bounds(spark):
    rng = random.Random(4)
    rows = [(at(24 * d + rng.randrange(24)), rng.choice(["", None, *(f"c{rng.randrange(400 + 60 * d)}" for _ in range(8))]),
             None if d == 20 or rng.random() < 0.4 else float(rng.randrange(1, 90_000))) for d in range(21) for _ in range(900)]
    stored = summaries.daily_summaries(spark.createDataFrame(rows, "loaded_at timestamp_ntz, company_name string, salary_min double"))
    periods = {"week": F.date_trunc("week", "load_date").cast("date"), "day": F.col("load_date")}
    for name, period in periods.items():
        weeks = defaultdict(list)
        for row in rows:
            day = row[0].date()
            weeks[day - dt.timedelta(days=day.weekday()) if name == "week" else day].append(row)
        got = {r.period: r for r in summaries.figures_of_periods(stored, period).collect()}
        assert got.keys() == weeks.keys()
        before = set()
        for start in sorted(weeks):
            names = {r[1] for r in weeks[start]} - {None}
            pay = sorted(r[2] for r in weeks[start] if r[2] is not None)
            r = got[start]
            assert r.n_rows == len(weeks[start])
            assert r.n_companies == pytest.approx(len(names), rel=0.05)
            assert abs(r.n_new_companies - len(names - before)) <= 0.05 * len(names | before)
            before |= names
            if not pay:
                assert r.median_salary_min is None
                continue
            positions = [i + 1 for i, p in enumerate(pay) if p == r.median_salary_min]
            assert min(abs(p - (len(pay) + 1) / 2) for p in positions) <= 0.01 * len(pay) + 1


def test_stored_summaries_are_not_made_again(spark, data_dir):
    root, tables = str(data_dir / "sf0.001"), tempfile.mkdtemp(prefix="wakat-test-periods-")
    first = publish.period_figures(spark, root, tables).collect()
    staging = read_table(spark, root, "stg_postings")
    assert sum(r.n_rows for r in first) == staging.count()
    half = folder_with(spark, root, stg_postings=staging.limit(0))
    assert rows_equal(publish.period_figures(spark, half, tables).collect(), first) == (True, "")
