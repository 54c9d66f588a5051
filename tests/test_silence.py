"""Postings that stop arriving, in one batch, in several, and across restarts."""

import datetime as dt
import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wakat.sources.tables import read_table
from wakat.streaming.silence import postings_gone_silent

START = dt.date(2026, 3, 1)
STAGED = "job_id string, loaded_at timestamp_ntz"


def expected(rows):
    """Silences found by looking at all days at once."""
    days, newest, found = defaultdict(set), max(r[1].date() for r in rows), set()
    for job_id, at in rows:
        if job_id is not None:
            days[int(job_id)].add(at.date())
    for job_id, seen in days.items():
        first, n = None, 0
        for day in sorted(seen):
            first, n = first or day, n + 1
            following = [d for d in seen if day < d <= day + dt.timedelta(days=7)]
            if not following:
                if newest >= day + dt.timedelta(days=8):
                    found.add((job_id, first, day, n))
                first, n = None, 0
    return found


@pytest.fixture(scope="module")
def deliveries():
    rng = random.Random(6)
    rows = [(str(i) if i else None, dt.datetime.combine(START + dt.timedelta(days=d), dt.time(6, i % 60)))
            for d in range(40) for i in range(60) if rng.random() < (0.5 if i % 3 else 0.06)]
    return rows + rows[:50]


@pytest.mark.parametrize("days_per_file,files_per_batch", [(40, 1), (5, 2)])
def test_split_and_restart_change_nothing(spark, deliveries, days_per_file, files_per_batch):
    root, folder = (tempfile.mkdtemp(prefix="wakat-test-silence-") for _ in range(2))
    per_file = defaultdict(list)
    for row in deliveries:
        per_file[(row[1].date() - START).days // days_per_file].append(row)
    parts = [per_file[n] for n in sorted(per_file)]
    half = (len(parts) + 1) // 2
    for part_of_files in (parts[:half], parts[half:]):  # the second half arrives after a restart
        for part in part_of_files:
            spark.createDataFrame(part, STAGED).coalesce(1).write.mode("append").parquet(f"{root}/stg_postings.parquet")
        got = [tuple(r) for r in postings_gone_silent(spark, root, folder, files_per_batch).collect()]
        assert len(got) == len(set(got))
    assert set(got) == expected(deliveries) and len(got) > 20
    assert sorted(tuple(r) for r in postings_gone_silent(spark, root, folder).collect()) == sorted(got)


def test_staged_postings(spark, data_dir):
    root = str(data_dir / "sf0.01")
    rows = [tuple(r) for r in read_table(spark, root, "stg_postings").select(F.trim("job_id"), "loaded_at").collect()]
    got = [tuple(r) for r in postings_gone_silent(spark, root, tempfile.mkdtemp(prefix="wakat-test-silence-")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_a_delivery_that_comes_in_a_later_batch_still_counts(spark):
    root, folder = (tempfile.mkdtemp(prefix="wakat-test-silence-") for _ in range(2))
    at = lambda day: dt.datetime.combine(START + dt.timedelta(days=day), dt.time(6))
    for part in ([("1", at(0)), ("2", at(3))], [("1", at(2)), ("2", at(20))]):
        spark.createDataFrame(part, STAGED).coalesce(1).write.mode("append").parquet(f"{root}/stg_postings.parquet")
        got = {tuple(r) for r in postings_gone_silent(spark, root, folder).collect()}
    day = lambda n: START + dt.timedelta(days=n)
    assert got == {(1, day(0), day(2), 2), (2, day(3), day(3), 1)}
