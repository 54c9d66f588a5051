"""Loads of silver: changed columns, new columns, day-by-day replays and lags."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import folder_with, rows_equal
from wakat.operators.audits import delivery_lag
from wakat.operators.incremental import SchemaDriftError
from wakat.plans import layers, publish
from wakat.plans.layers import Workspace
from wakat.sources.store import hadoop_fs
from wakat.sources.tables import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return str(data_dir / "sf0.001")


CHANGES = {
    "added": lambda df: df.withColumn("note", F.lit("made up")),
    "removed": lambda df: df.drop("city"),
    "retyped": lambda df: df.withColumn("salary_min", F.col("salary_min").cast("double")),
}


@pytest.mark.parametrize("change", CHANGES)
def test_changed_columns_stop_every_load_before_it_writes(spark, root, change):
    changed = folder_with(spark, root, silver_postings=CHANGES[change](read_table(spark, root, "silver_postings")))
    with pytest.raises(SchemaDriftError, match="note removed|city added|salary_min retyped"):
        layers.build_silver(spark, changed)
    with pytest.raises(SchemaDriftError, match="note removed|city added|salary_min retyped"):
        layers.snapshot_history(spark, changed)
    tables = tempfile.mkdtemp(prefix="wakat-test-drift-")
    with pytest.raises(SchemaDriftError, match="note removed|city added|salary_min retyped"):
        publish.silver_change_feed(spark, changed, tables)
    with pytest.raises(SchemaDriftError, match="note removed|city added|salary_min retyped"):
        layers.refresh_layers(spark, changed, ws=Workspace(spark, "test", tables))
    fs, path = hadoop_fs(spark, tables)
    assert not fs.listStatus(path)


def test_new_column_is_refused_left_out_or_appended(spark, root):
    """On a stored table, so that ranges written before the change stay as they are."""
    staging, silver = read_table(spark, root, "stg_postings"), read_table(spark, root, "silver_postings")
    plain = layers.build_silver(spark, root)
    ids = layers.silver_updates(staging, silver.agg(F.max("loaded_at")).first()[0]).select("job_id").where("job_id is not null")
    for mode in ("fail", "ignore", "append"):
        table = Workspace(spark, "test-columns").ranged("silver", silver)
        table.width = 20
        table.replace(silver)
        before = table.ranges()
        if mode == "fail":
            with pytest.raises(SchemaDriftError, match="contract_type added"):
                layers.load_silver(table, staging, extra=("contract_type",))
            assert table.ranges() == before
            continue
        after = layers.load_silver(table, staging, extra=("contract_type",), on_change=mode)
        assert set(before.values()) & set(table.ranges().values())
        assert after.columns == silver.columns + ["contract_type"] * (mode == "append")
        assert rows_equal(after.select(*silver.columns).collect(), plain.collect()) == (True, "")
        if mode == "append":
            assert after.where("contract_type is not null").join(ids, "job_id", "left_anti").where("job_id is not null").count() == 0
            assert after.where("contract_type is not null").count() > 0
            again = layers.load_silver(table, staging, extra=("contract_type",), on_change="append")
            assert again.count() == after.count()


def test_replay_by_day_takes_postings_without_id_as_one_load_does(spark, root):
    raw, staging = read_table(spark, root, "jobs_raw"), read_table(spark, root, "stg_postings")
    latest = staging.agg(F.max("loaded_at")).first()[0]
    nameless = staging.limit(1).withColumns({"job_id": F.lit(None).cast("string"), "loaded_at": F.lit(latest)})
    body = '{"results": [{"title": "made up"}]}'
    documents = [raw.limit(1).withColumns({"raw_content": F.lit(body), "ingested_at": F.lit(latest + dt.timedelta(days=d))}) for d in (30, 31)]
    folder = folder_with(spark, root, stg_postings=staging.unionByName(nameless), jobs_raw=raw.unionByName(documents[0]).unionByName(documents[1]))
    by_day = layers.backfill_by_day(spark, folder)
    everything = read_table(spark, folder, "stg_postings").unionByName(layers.stage_new_documents(spark, folder))
    once = layers.refresh_silver(everything, read_table(spark, folder, "silver_postings"))
    assert rows_equal(by_day.collect(), once.collect()) == (True, "")
    assert by_day.where("job_id is null and job_title = 'made up'").count() == 1


def test_lag_is_rounded_down_below_zero(spark):
    at = dt.datetime(2026, 3, 2, 12)
    rows = [(at, at - dt.timedelta(hours=1, milliseconds=1)), (at, at - dt.timedelta(hours=1)), (at, at + dt.timedelta(hours=72, seconds=1))]
    got = delivery_lag(spark.createDataFrame(rows, "created_at timestamp_ntz, loaded_at timestamp_ntz")).orderBy("load_date").collect()
    assert [tuple(r)[1:] for r in got] == [(2, 0, -1, -1.5), (1, 0, 72, 72.0)]
