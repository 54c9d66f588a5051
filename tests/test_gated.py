"""Tables that are tested before those that need them are built."""

import pytest
from pyspark.sql import functions as F

from wakat.plans import gated
from wakat.plans.layers import Workspace
from wakat.sources.tables import read_table


@pytest.fixture(scope="module")
def sound(spark, data_dir):
    return gated.sound_postings(read_table(spark, str(data_dir / "sf0.001"), "silver_postings"))


def test_a_failed_dimension_leaves_fact_and_mart_as_they_were(spark, sound):
    ws = Workspace(spark, "test-gated")
    n = sound.count()
    first = gated.build_gated(ws, sound)
    assert [(name, status, failures) for name, status, failures, _ in first] == [(t.name, "built", 0) for t in gated.STAR]
    assert [rows for *_, rows in first[3:]] == [n, n]

    # Made-up provinces in half of the postings; the other half has gone.
    bad = sound.where("job_id % 2 = 0").withColumn("voivodeship", F.concat(F.lit("West "), "city"))
    places = bad.select("city", "voivodeship").distinct().count()
    second = {name: rest for name, *rest in gated.build_gated(ws, bad)}
    assert second["dim_location"] == ["failed", bad.select("city", "voivodeship").where("city is not null").distinct().count(), places]
    assert second["dim_company"][0] == second["dim_category"][0] == "built"
    assert second["fact"] == second["mart"] == ["skipped", None, n]
    assert ws.latest("mart").where("voivodeship like 'West%'").count() == 0


def test_nothing_is_built_from_a_table_that_was_never_built(spark, sound):
    bad = sound.withColumn("voivodeship", F.lit("Nowhere"))
    outcome = gated.build_gated(Workspace(spark, "test-gated"), bad)
    assert outcome[3:] == [("fact", "skipped", None, 0), ("mart", "skipped", None, 0)]


def test_failed_fact_stops_the_mart_only(spark, sound):
    bad = sound.unionByName(sound.limit(1))
    outcome = {name: rest for name, *rest in gated.build_gated(Workspace(spark, "test-gated"), bad)}
    assert outcome["fact"] == ["failed", 2, bad.count()] and outcome["mart"] == ["skipped", None, 0]
