"""Figures kept current from changes against a recount of the whole of silver."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import rows_equal
from wakat.operators import figures
from wakat.plans import layers, publish
from wakat.sources.tables import read_table

POSTING = "voivodeship string, salary_min decimal(12,2), salary_max decimal(12,2)"


def test_postings_are_taken_out_of_their_old_figures(spark):
    before = spark.createDataFrame([("a", Decimal(10), Decimal(20)), ("a", None, Decimal(5)), (None, None, None)], POSTING)
    moved = spark.createDataFrame([("b", Decimal(10), Decimal(30))], POSTING)
    stored = figures.total_figures(figures.signed_figures(before))
    now = figures.total_figures(stored, figures.signed_figures(before.limit(1), -1), figures.signed_figures(moved))
    got = {r[0]: tuple(r[1:]) for r in now.select("voivodeship", "n", "n_disclosed", figures.mean_pay()).collect()}
    assert got == {"a": (1, 1, None), "b": (1, 1, 20.0), None: (1, 0, None)}
    gone = figures.total_figures(stored, figures.signed_figures(before, -1))
    assert gone.count() == 0


def recount(silver):
    middle = ((F.col("salary_min") + F.col("salary_max")) / 2).cast("decimal(12,2)")
    return silver.groupBy("voivodeship").agg(F.count(F.lit(1)), F.count_if(F.expr("salary_min is not null or salary_max is not null")),
                                             F.avg(middle).cast("double"))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_figures_equal_a_recount_after_every_date(spark, data_dir, size):
    root, tables = str(data_dir / size), tempfile.mkdtemp(prefix="wakat-test-figures-")
    got = publish.market_figures_refresh(spark, root, tables).collect()
    staging, silver = read_table(spark, root, "stg_postings"), read_table(spark, root, "silver_postings")
    later = staging.where(F.col("loaded_at") > silver.agg(F.max("loaded_at")).first()[0])
    days = sorted({r[0] for r in later.select(F.to_date("loaded_at")).distinct().collect()})
    assert sorted({r.load_date for r in got}) == days and len(days) > 3
    for day in days[:3] + days[-1:]:
        upto = staging.where(F.col("loaded_at") < F.lit(dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)))
        expected = recount(layers.refresh_silver(upto, read_table(spark, root, "silver_postings")))
        assert rows_equal([tuple(r)[1:] for r in got if r.load_date == day], expected.collect()) == (True, "")
    again = publish.market_figures_refresh(spark, root, tables).collect()
    assert rows_equal(again, got) == (True, "")
