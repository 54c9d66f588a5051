"""Jobs that write tables or files, checked against brute-force versions,
exact round trips and the laws they promise, on the sf0.01 tables."""

import json
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from helpers import rows_equal
from wakat.operators.cleanse import cleanse_postings
from wakat.operators.staging import extract_postings, flatten_results, stage_postings
from wakat.plans import layers, reports
from wakat.plans.layers import Workspace, refresh_silver
from wakat.schemas import SILVER_COLUMNS
from wakat.sources.tables import read_table
from wakat.streaming import landing as S


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.01")


def test_stream_landing_matches_batch_and_restarts(spark, root):
    folder = tempfile.mkdtemp(prefix="wakat-test-stream-")
    first = S.stream_landing(spark, root, folder).collect()
    again = S.stream_landing(spark, root, folder).collect()
    raw = read_table(spark, root, "jobs_raw").dropDuplicates(["file_name", "ingested_at", "raw_content"])
    incoming = cleanse_postings(extract_postings(flatten_results(raw)))
    brute = S.merge_latest(read_table(spark, root, "silver_postings"), incoming).collect()
    ok, why = rows_equal([tuple(r) for r in first], [tuple(r) for r in brute])
    assert ok, why
    ok, why = rows_equal([tuple(r) for r in again], [tuple(r) for r in first])
    assert ok, "restart changed the result: " + why


def test_streaming_counts_match_batch(spark, root):
    folder = tempfile.mkdtemp(prefix="wakat-test-counts-")
    got = S.streaming_regional_counts(spark, root, folder).collect()
    raw = read_table(spark, root, "jobs_raw").dropDuplicates(["file_name", "ingested_at", "raw_content"])
    staged = cleanse_postings(extract_postings(flatten_results(raw)))
    expected = staged.groupBy("voivodeship").count().collect()
    ok, why = rows_equal([tuple(r) for r in got], [tuple(r) for r in expected])
    assert ok, why


def test_backfill_equals_one_build(spark, root):
    by_day = layers.backfill_by_day(spark, root).collect()
    staging = read_table(spark, root, "stg_postings")
    everything = staging.unionByName(stage_postings(read_table(spark, root, "jobs_raw"), staging))
    once = refresh_silver(everything, read_table(spark, root, "silver_postings")).collect()
    ok, why = rows_equal([tuple(r) for r in by_day], [tuple(r) for r in once])
    assert ok, why


def test_refresh_layers_replay_changes_nothing(spark, root):
    ws = Workspace(spark, "test-refresh")
    first = layers.refresh_layers(spark, root, ws=ws).collect()
    second = layers.refresh_layers(spark, root, ws=ws).collect()
    ok, why = rows_equal([tuple(r) for r in second], [tuple(r) for r in first])
    assert ok, why
    report = ws.latest("quality_report").collect()
    assert len(report) == 23
    hist = layers.HistoryStore(ws, read_table(spark, root, "posting_history")).read()
    assert hist.count() >= read_table(spark, root, "posting_history").count()
    open_per_id = hist.where("valid_to IS NULL").groupBy("job_id").count().where("count > 1")
    assert open_per_id.count() == 0


def test_upsert_postings_twice_equals_once(spark, root):
    once = layers.upsert_postings(spark, root)
    silver_cols = once.select(*SILVER_COLUMNS)
    staging = read_table(spark, root, "stg_postings")
    twice = layers.upsert(silver_cols, layers.silver_updates(staging, None), "job_id", null_keys="new")
    ok, why = rows_equal([tuple(r) for r in twice.collect()], [tuple(r) for r in once.collect()])
    assert ok, why


def test_snapshot_history_keeps_closed_versions(spark, root):
    hist_in = read_table(spark, root, "posting_history")
    out = layers.snapshot_history(spark, root)
    closed_in = hist_in.where("valid_to IS NOT NULL")
    assert closed_in.join(out, on=["job_id", "valid_from", "valid_to", "scd_id"], how="left_anti").count() == 0
    assert out.where("valid_to IS NULL").groupBy("job_id").count().where("count > 1").count() == 0


def test_approximate_answers_within_bounds(spark, root):
    silver = read_table(spark, root, "silver_postings")
    vals = sorted(float(r.salary_min) for r in silver.where("salary_min IS NOT NULL").collect())
    n = len(vals)
    approx = reports.approx_salary_quantile(spark, root).first()
    target = -(-95 * n // 100)
    ok_positions = [i + 1 for i, v in enumerate(vals) if v == approx.approx_quantile]
    assert approx.n_values == n and any(abs(p - target) <= 0.001 * n for p in ok_positions)

    stg = read_table(spark, root, "stg_postings")
    exact = stg.where("company_name IS NOT NULL").select("company_name").distinct().count()
    est = reports.approx_distinct_companies(spark, root).first()
    assert abs(est.n_estimate - exact) <= 0.05 * exact and est.n_rows == stg.count()

    total = stg.count()
    counts = {r.company_name: r["count"] for r in stg.where("company_name IS NOT NULL")
              .groupBy("company_name").count().collect()}
    top = {r.company_name: r.est_rows for r in reports.approx_top_companies(spark, root).collect()}
    assert all(c in top for c, k in counts.items() if k >= 0.01 * total)
    assert all(counts[c] >= 0.005 * total and abs(top[c] - counts[c]) <= 0.005 * total for c in top)


def test_materialize_layer_round_trip(spark, root):
    back = layers.materialize_layer(spark, root)
    src = read_table(spark, root, "silver_postings")
    assert back.schema == src.schema
    ok, why = rows_equal([tuple(r) for r in back.collect()], [tuple(r) for r in src.collect()])
    assert ok, why


def test_full_refresh_rebuilds_silver_from_staging(spark, root):
    ws = Workspace(spark, "test-full-refresh")
    mart = layers.refresh_layers(spark, root, ws=ws, full_refresh=True)
    silver = ws.silver(read_table(spark, root, "silver_postings")).read()
    staging = layers.staging_with_appends(ws, read_table(spark, root, "stg_postings"))
    expected = layers.silver_updates(staging, None).collect()
    ok, why = rows_equal([tuple(r) for r in silver.collect()], [tuple(r) for r in expected])
    assert ok, why
    assert mart.count() == silver.count()


def test_blocking_gate_stops_before_the_mart(spark, root):
    ws = Workspace(spark, "test-gate")
    with pytest.raises(ValueError, match="data tests failed"):
        layers.refresh_layers(spark, root, ws=ws, gate="block")
    assert ws.latest("quality_report") is not None
    assert ws.latest("mart") is None


def test_key_range_table_rewrites_only_touched_ranges(spark, root):
    from wakat.sources import store
    base = read_table(spark, root, "silver_postings").select(*SILVER_COLUMNS)
    folder = tempfile.mkdtemp(prefix="wakat-test-ranges-")
    table = store.KeyRangeTable(spark, folder + "/silver", "job_id", 1000, base)
    assert table.read().count() == base.count()
    first = table.apply(base.limit(0), lambda rows, upd: rows)
    assert first.count() == base.count()
    one_id = base.where("job_id IS NOT NULL").agg(F.max("job_id")).first()[0]
    update = base.where(F.col("job_id") == one_id).limit(1).withColumn("job_title", F.lit("changed"))
    earlier = table.ranges()
    after = table.apply(update, lambda rows, upd: layers.upsert(rows, upd, "job_id"))
    expected = layers.upsert(base, update, "job_id")
    ok, why = rows_equal([tuple(r) for r in after.collect()], [tuple(r) for r in expected.collect()])
    assert ok, why
    now = table.ranges()
    assert [name for name in now if now[name] != earlier.get(name)] == [f"key_range={one_id // 1000}"]
    # A range that a rewrite empties is gone.
    in_range = F.floor(F.col("job_id") / 1000) == one_id // 1000
    emptied = table.apply(update, lambda rows, upd: rows.limit(0))
    assert emptied.where(in_range).count() == 0
    assert emptied.count() == expected.count() - expected.where(in_range).count()
    assert table.replace(base).count() == base.count()


def test_incremental_mart_equals_a_first_build(spark, root):
    from wakat.operators.star import mart_from_silver
    ws = Workspace(spark, "test-incremental")
    silver0 = read_table(spark, root, "silver_postings")
    layers.refresh_star(ws, silver0)
    silver1 = layers.load_silver(ws.silver(silver0), read_table(spark, root, "stg_postings"))
    mart = layers.refresh_star(ws, silver1)["mart"]
    ok, why = rows_equal([tuple(r) for r in mart.collect()], [tuple(r) for r in mart_from_silver(silver1).collect()])
    assert ok, why
