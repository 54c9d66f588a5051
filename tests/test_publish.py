"""Published tables across runs, and loads that must stop before they write."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import folder_with
from wakat.plans import layers, publish
from wakat.plans.layers import Workspace
from wakat.sources.tables import read_table
from wakat.streaming import landing as S


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


def test_fact_and_mart_take_a_changed_posting_on_the_second_run(spark, root):
    silver = read_table(spark, root, "silver_postings")
    one = silver.groupBy("job_id").count().where("count = 1 and job_id is not null").orderBy("job_id").first().job_id
    later = silver.agg(F.max("loaded_at")).first()[0] + dt.timedelta(days=1)
    is_one = F.col("job_id") == one
    changed = folder_with(spark, root, silver_postings=silver.withColumns({
        "job_title": F.when(is_one, "changed").otherwise(F.col("job_title")),
        "loaded_at": F.when(is_one, F.lit(later)).otherwise(F.col("loaded_at"))}))
    for job in (publish.fact_postings, publish.market_overview):
        tables = tempfile.mkdtemp(prefix="wakat-test-publish-")
        assert job(spark, root, tables).count() == silver.count()
        second = job(spark, changed, tables)
        assert second.count() == silver.count()
        assert [r.job_title for r in second.where(is_one).collect()] == ["changed"]


def test_a_failed_report_blocks_the_mart(spark, root):
    silver = read_table(spark, root, "silver_postings")
    bad = folder_with(spark, root, silver_postings=silver.withColumn("salary_min", F.lit(-1).cast("decimal(12,2)")))
    tables = tempfile.mkdtemp(prefix="wakat-test-gate-")
    with pytest.raises(ValueError, match="data tests failed"):
        publish.quality_report(spark, bad, "block", tables)
    ws = Workspace(spark, "test", tables)
    assert ws.latest("quality_report").where("status = 'fail'").count() > 0
    assert not ws.ranged("mart", silver).exists()


@pytest.fixture(scope="module")
def bad_root(spark, root):
    """Tables where a staged row and a new document hold an id too long for
    silver; both are made up for the test."""
    staging, raw = (read_table(spark, root, name) for name in ("stg_postings", "jobs_raw"))
    document = json.dumps({"count": 1, "results": [{"id": "12345678901", "title": "made up"}]})
    late = raw.agg(F.max("ingested_at")).first()[0] + dt.timedelta(days=1)
    new = raw.limit(1).withColumns({"raw_content": F.lit(document), "ingested_at": F.lit(late)})
    staged = staging.limit(1).withColumns({"job_id": F.lit("12345678901"), "loaded_at": F.lit(late)})
    return (folder_with(spark, root, jobs_raw=raw.unionByName(new)),
            folder_with(spark, root, stg_postings=staging.unionByName(staged)))


def test_a_new_document_with_a_bad_id_stops_the_refresh_before_it_writes(spark, root, bad_root):
    ws = Workspace(spark, "test-bad-refresh")
    with pytest.raises(Exception):
        layers.refresh_layers(spark, bad_root[0], ws=ws)
    assert ws.appended("stg_postings") is None
    assert not ws.silver(read_table(spark, root, "silver_postings")).exists()
    assert layers.refresh_layers(spark, root, ws=ws).count() > 0


def test_a_new_document_with_a_bad_id_stops_the_stream_and_the_backfill(spark, bad_root):
    folder = tempfile.mkdtemp(prefix="wakat-test-bad-stream-")
    with pytest.raises(Exception):
        S.stream_landing(spark, bad_root[0], folder)
    silver = read_table(spark, bad_root[0], "silver_postings")
    assert not layers.store.KeyRangeTable(spark, f"{folder}/silver_postings", "job_id", 1, silver).exists()
    with pytest.raises(Exception):
        layers.backfill_by_day(spark, bad_root[0])


@pytest.mark.parametrize("load", [layers.build_silver, layers.upsert_postings])
def test_a_staged_row_with_a_bad_id_stops_the_load(spark, bad_root, load):
    with pytest.raises(Exception):
        load(spark, bad_root[1])
