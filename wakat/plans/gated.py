"""Building tables in the order of their dependencies, each tested before those that need it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from wakat.operators import quality as Q, star
from wakat.plans.layers import Workspace
from wakat.schemas import PROVINCES
from wakat.sources.tables import read_table


@dataclass(frozen=True)
class Table:
    """How a table is made from silver and the tables it needs, and how it is tested.
    ``tests`` returns rows with a column ``failures``; None stands for no tests."""

    name: str
    build: Callable[[DataFrame, dict[str, DataFrame]], DataFrame]
    needs: tuple[str, ...] = ()
    tests: Callable[[dict[str, DataFrame], str], DataFrame] | None = Q.table_tests


#: Each table comes after those it needs.
STAR = (
    Table("dim_company", lambda silver, _: star.dim_company(silver)),
    Table("dim_location", lambda silver, _: star.dim_location(silver)),
    Table("dim_category", lambda silver, _: star.dim_category(silver)),
    Table("fact", lambda silver, _: star.fact_postings(silver), ("dim_company", "dim_location", "dim_category")),
    Table("mart", lambda _, built: star.market_overview(built["fact"], built["dim_company"], built["dim_location"], built["dim_category"]),
          ("fact", "dim_company", "dim_location", "dim_category"), None),
)


def build_gated(ws: Workspace, silver: DataFrame, tables: tuple[Table, ...] = STAR) -> list[tuple[str, str, int | None, int]]:
    """Write each table of ``ws`` in full, then test it as stored.

    A table that fails a test stays written, so that it can be looked into.  Tables that
    need it, directly or not, are skipped and keep the rows of their last build.  Returns
    name, status (built, failed or skipped), failures (None if skipped) and stored rows of
    each table."""
    built: dict[str, DataFrame] = {}
    outcome = []
    for table in tables:
        if not all(name in built for name in table.needs):
            stored = ws.latest(table.name)
            outcome.append((table.name, "skipped", None, 0 if stored is None else stored.count()))
            continue
        written = ws.save(table.build(silver, built), table.name)
        failures = 0
        if table.tests:
            failures = table.tests({**built, table.name: written}, table.name).agg(F.sum("failures")).first()[0] or 0
        if not failures:
            built[table.name] = written
        outcome.append((table.name, "failed" if failures else "built", failures, written.count()))
    return outcome


def sound_postings(silver: DataFrame) -> DataFrame:
    """Silver rows that pass the tests on single postings: an id of their own, an official
    province, and valid pay and link."""
    once = silver.where("job_id is not null").groupBy("job_id").agg(F.count(F.lit(1)).alias("n")).where("n = 1").select("job_id")
    bad = Q.accepted_violation("voivodeship", PROVINCES) | Q.between_violation("salary_min", lo=0) | Q.regex_violation(
        "job_url", Q.DEFAULT_URL_PATTERN) | Q.ordered_violation("salary_min", "salary_max")
    return silver.where(~bad).join(once, "job_id", "left_semi").select(*silver.columns)


def gated_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the star schema twice on the same tables, first from the sound postings of
    silver, then from all of them, and report for each run what became of each table."""
    ws = Workspace(spark, "gated_star_build")
    silver = read_table(spark, root, "silver_postings")
    rows = [(run, *outcome) for run, postings in ((1, sound_postings(silver)), (2, silver)) for outcome in build_gated(ws, postings)]
    return spark.createDataFrame(rows, "run_no int, table_name string, status string, failures bigint, n_rows bigint")
