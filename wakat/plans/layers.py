"""Jobs that refresh the layers and write tables.

Every job reads the input tables from folder ``root`` (never modified) and
writes its tables under a new run folder inside the shared checkpoint folder
(``spark.checkpoint.dir``).  Tables are versioned (see
:mod:`wakat.sources.store`): a new version becomes visible only once Spark has
committed it, so a failed step never empties a table, and every written
version is read back before the next step, which also cuts the lineage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakat.operators import history as H
from wakat.operators import quality as Q
from wakat.operators.analytics import top_provinces
from wakat.operators.cleanse import assert_no_type_violations, cleanse_postings, guard_types, latest_per_key
from wakat.operators.incremental import SchemaDriftError, assert_no_drift, fit_columns, upsert, widen
from wakat.operators.staging import extract_postings, flatten_results, high_water_mark, newer_than, stage_postings
from wakat.operators.star import (dim_category, dim_company, dim_location, fact_postings, market_overview,
                                  star_from_silver)
from wakat.schemas import HISTORY_COLUMNS, SILVER_COLUMNS, SILVER_ID_RANGE
from wakat.session import run_folder, together
from wakat.sources import store
from wakat.sources.tables import read_table

DEFAULT_REFRESH_RUN_AT = _dt.datetime(2026, 6, 16, 7, 15)
DEFAULT_SNAPSHOT_RUN_AT = _dt.datetime(2026, 6, 1, 7, 15)
DEFAULT_CLOSE_RUN_AT = _dt.datetime(2026, 5, 25, 7, 15)


# --- building blocks -------------------------------------------------------------

def silver_updates(staging: DataFrame, mark=None, key: str = "job_id", extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleansed staging rows past ``mark``, one per ``key`` (NULL keys one group):
    greatest load time, ties by the remaining silver columns descending, then by
    the ``extra`` staging columns.

    The mark filter runs before the deduplication: the winner of a key is its
    newest row, so filtering first keeps the same winners and lets the Parquet
    scan skip old row groups."""
    fresh = newer_than(staging, mark)
    return latest_per_key(cleanse_postings(fresh, extra).select(*SILVER_COLUMNS, *extra), [key], ["loaded_at"])


def refresh_silver(staging: DataFrame, silver: DataFrame, high_water: bool = True,
                   null_keys: str = "append") -> DataFrame:
    """Silver after one incremental load from staging: type and schema checks
    first (both raise before anything is written), then the updates past
    silver's mark upserted on job id.  Nothing is deleted."""
    assert_no_type_violations(staging)
    assert_no_drift(silver, cleanse_postings(staging))
    mark = high_water_mark(silver) if high_water else None
    return upsert(silver.select(*SILVER_COLUMNS), silver_updates(staging, mark), "job_id", null_keys)


def load_silver(table: store.KeyRangeTable, staging: DataFrame, high_water: bool = True,
                null_keys: str = "append", extra: tuple[str, ...] = (), on_change: str = "fail",
                checked: bool = False) -> DataFrame:
    """:func:`refresh_silver` applied to a stored silver table: the same
    checks, then only the job-id ranges holding updates are rewritten.
    ``extra`` staging columns come along as far as ``on_change`` lets them (see
    :func:`wakat.operators.incremental.fit_columns`).  ``checked`` says that every row of
    ``staging`` has passed the type check.  Returns the whole new silver table."""
    current = table.read()
    fit_columns(current, cleanse_postings(staging, extra), on_change)
    if not checked:
        assert_no_type_violations(staging)
    mark = high_water_mark(current) if high_water else None
    updates = fit_columns(current, silver_updates(staging, mark, extra=extra), on_change)
    return table.apply(updates, lambda rows, upd: upsert(widen(rows, upd), upd, "job_id", null_keys))


class Workspace:
    """The tables of one run, under a folder of the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.folder = folder or run_folder(spark, job)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def save(self, df: DataFrame, name: str, label: str | None = None) -> DataFrame:
        """Write a new version of table ``name`` and return it read back."""
        return store.materialize(df, self.path(name), label)

    def latest(self, name: str) -> DataFrame | None:
        return store.read_latest(self.spark, self.path(name))

    def append(self, df: DataFrame, name: str) -> None:
        store.append_batch(df, self.path(name))

    def appended(self, name: str, schema=None) -> DataFrame | None:
        return store.read_appended(self.spark, self.path(name), schema)

    def ranged(self, name: str, base: DataFrame) -> store.KeyRangeTable:
        """This run's table ``name`` stored in job-id ranges; ``base`` stands
        for it until the first write."""
        return store.KeyRangeTable(self.spark, self.path(name), "job_id", SILVER_ID_RANGE, base)

    def silver(self, base: DataFrame) -> store.KeyRangeTable:
        return self.ranged("silver_postings", base)


class HistoryStore:
    """The type-2 history of a run, on top of the ``base`` history, which is only read.

    A snapshot works on those ids alone for which something changed.  It writes, in one step,
    the versions it closed and the open versions of these ids.  So the open versions of an id
    are found in the newest write that has the id, and closed ones in all writes."""

    def __init__(self, ws: Workspace, base: DataFrame, width: int = SILVER_ID_RANGE):
        self.spark, self.width = ws.spark, width
        self.path, self.keys_path = ws.path("posting_history"), ws.path("changed_ids")
        self.base = base.select(*HISTORY_COLUMNS)

    def _written(self) -> DataFrame | None:
        """All rows written so far, with the ``version`` that brought them and their ``state``."""
        paths = store.version_paths(self.spark, self.path)
        if not paths:
            return None
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.base.schema)
        return (self.spark.read.schema(f"{columns}, version string, state string, key_range bigint")
                .option("basePath", self.path).parquet(*paths))

    def open(self, ids: DataFrame | None = None) -> DataFrame:
        """The open versions, of all ids or of ``ids`` alone."""
        among = (lambda rows: rows) if ids is None else (lambda rows: rows.join(ids, "job_id", "left_semi"))
        base, written = among(self.base.where(F.col("valid_to").isNull())), self._written()
        if written is None:
            return base
        written = among(written)
        newest = written.groupBy("job_id").agg(F.max("version").alias("version"))
        standing = written.where("state = 'open'").join(newest, ["job_id", "version"], "left_semi")
        return base.join(newest, "job_id", "left_anti").select(*HISTORY_COLUMNS).unionByName(standing.select(*HISTORY_COLUMNS))

    def closed(self) -> DataFrame:
        base, written = self.base.where(F.col("valid_to").isNotNull()), self._written()
        return base if written is None else base.unionByName(written.where("state = 'closed'").select(*HISTORY_COLUMNS))

    def read(self) -> DataFrame:
        """The whole history: every closed version plus the current open set."""
        return self.closed().unionByName(self.open())

    def _write(self, emitted: DataFrame) -> DataFrame:
        state = F.when(F.col("valid_to").isNull(), "open").otherwise("closed")
        rows = emitted.withColumns({"state": state, "key_range": H.id_range("job_id", self.width)})
        store.write_version(rows.hint("rebalance", "key_range"), self.path, partition_by=["state", "key_range"])
        return self.read()

    def snapshot(self, silver: DataFrame, run_at) -> DataFrame:
        """Take one snapshot of the whole of ``silver`` at ``run_at`` and return the whole
        new history."""
        # Stored, the few changed ids have a known size, so that joins needn't shuffle whole tables for them.
        ids = store.materialize(H.differing_keys(self.open(), silver), self.keys_path)
        if ids.isEmpty():
            return self.read()
        current = H.current_versions(silver.join(ids, "job_id", "left_semi"))
        last = H.last_closed(self.closed().join(ids, "job_id", "left_semi"))
        return self._write(H.snapshot_changes(self.open(ids), last, current, run_at))

    def close(self, closed_now: DataFrame) -> DataFrame:
        """Replace open versions by their closed form (matched on key and
        ``valid_from``) and return the whole new history."""
        return self._write(H.apply_closures(self.open(closed_now.select("job_id")), closed_now))


class ReplayedSilver:
    """Silver during a replay of many loads: the ``base`` table, which is only read, and the
    updates of each load, written once.  A load thus costs what it brings, however large
    silver is.  Updates without an id form one group, as in a single load."""

    def __init__(self, ws: Workspace, base: DataFrame):
        self.ws, self.base = ws, base.select(*SILVER_COLUMNS)

    def load(self, updates: DataFrame) -> None:
        self.ws.append(updates, "silver_postings")

    def read(self) -> DataFrame:
        """The whole of silver after the loads so far."""
        updates = self.ws.appended("silver_postings", self.base.schema)
        return self.base if updates is None else upsert(self.base, latest_per_key(updates, ["job_id"], ["loaded_at"]), "job_id")


def staging_with_appends(ws: Workspace, base: DataFrame) -> DataFrame:
    """The given staging table plus every batch this run appended to it."""
    extra = ws.appended("stg_postings", base.schema)
    return base if extra is None else base.unionByName(extra)


def write_star(ws: Workspace, silver: DataFrame) -> dict[str, DataFrame]:
    """Rebuild the three dimensions, then the fact and the mart, writing each
    (dimensions first) and reading them back."""
    out = {
        "dim_company": ws.save(dim_company(silver), "dim_company"),
        "dim_location": ws.save(dim_location(silver), "dim_location"),
        "dim_category": ws.save(dim_category(silver), "dim_category"),
    }
    out["fact"] = ws.save(fact_postings(silver), "fact")
    out["mart"] = ws.save(market_overview(out["fact"], out["dim_company"], out["dim_location"],
                                          out["dim_category"]), "mart")
    return out


def refresh_fact(ws: Workspace, silver: DataFrame, rebuild: bool = False) -> DataFrame:
    """Upsert into the fact only the silver rows loaded after the fact's own
    newest load (a first build when the fact has no version yet or ``rebuild``
    is set).  The fact is stored in job-id ranges, so an upsert rewrites only
    touched ranges."""
    fact_all = fact_postings(silver)
    table = ws.ranged("fact", fact_all.limit(0))
    if rebuild or not table.exists():
        return table.replace(fact_all)
    fresh = fact_postings(newer_than(silver, high_water_mark(table.read())))
    # Matched on job_id, which job_posting_key hashes: the same match for every
    # real id, while NULL ids (all hashing to one key) never match, as in silver.
    return table.apply(fresh, lambda rows, upd: upsert(rows, upd, "job_id"))


def refresh_dims_and_fact(ws: Workspace, silver: DataFrame, rebuild: bool = False) -> dict[str, DataFrame]:
    """Rebuild the dimensions from all of silver and refresh the fact."""
    company, location, category, fact = together(
        ws.spark,
        lambda: ws.save(dim_company(silver), "dim_company"),
        lambda: ws.save(dim_location(silver), "dim_location"),
        lambda: ws.save(dim_category(silver), "dim_category"),
        lambda: refresh_fact(ws, silver, rebuild))
    return {"dim_company": company, "dim_location": location, "dim_category": category, "fact": fact}


def refresh_mart(ws: Workspace, star: dict[str, DataFrame], rebuild: bool = False) -> DataFrame:
    """Upsert into the mart the fact rows loaded after the mart's own newest
    load, joined to the current dimensions (a first build when the mart has
    no version yet or ``rebuild`` is set).  Stored in job-id ranges."""
    fact = star["fact"]

    def mart_of(rows: DataFrame) -> DataFrame:
        return market_overview(rows, star["dim_company"], star["dim_location"], star["dim_category"])

    table = ws.ranged("mart", mart_of(fact).limit(0))
    if rebuild or not table.exists():
        return table.replace(mart_of(fact))
    fresh = mart_of(newer_than(fact, high_water_mark(table.read())))
    return table.apply(fresh, lambda rows, upd: upsert(rows, upd, "job_id"))


def refresh_star(ws: Workspace, silver: DataFrame) -> dict[str, DataFrame]:
    """Dimensions rebuilt, fact and mart upserted with the rows loaded after
    each table's own newest load."""
    star = refresh_dims_and_fact(ws, silver)
    return {**star, "mart": refresh_mart(ws, star)}


def gate_quality(report: DataFrame, gate: str) -> None:
    """With ``gate="block"`` a failed test stops the run before anything
    downstream is published; ``"report"`` only records the report."""
    if gate == "block":
        failed = report.where(F.col("status") == "fail").collect()
        if failed:
            names = ", ".join(f"{r.table_name}.{r.column_name} {r.check_name}" for r in failed)
            raise ValueError(f"data tests failed: {names}")


# --- jobs ---------------------------------------------------------------------

def flagship_top_provinces(spark: SparkSession, root: str) -> DataFrame:
    """From raw documents alone: flatten, stage, cleanse, keep the latest
    delivery per job id, build the star schema in memory and name the three
    provinces with the most postings."""
    raw = read_table(spark, root, "jobs_raw")
    staged = extract_postings(flatten_results(raw))
    postings = silver_updates(staged, None, "job_id")
    return top_provinces(star_from_silver(postings)["mart"], 3)


def stage_new_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stage the raw documents loaded after staging's newest load and append
    them to the staging table; returns the appended rows."""
    ws = Workspace(spark, "stage_postings")
    new_rows = stage_postings(read_table(spark, root, "jobs_raw"), read_table(spark, root, "stg_postings"))
    ws.append(new_rows, "stg_postings")
    return ws.appended("stg_postings")


def materialize_layer(spark: SparkSession, root: str) -> DataFrame:
    """Store silver as a new version of a layer table and read it back."""
    ws = Workspace(spark, "materialize_layer")
    return ws.save(read_table(spark, root, "silver_postings"), "silver_postings")


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    """Incremental silver refresh: checks, mark filter, latest per job id, upsert."""
    ws = Workspace(spark, "build_silver")
    table = ws.silver(read_table(spark, root, "silver_postings"))
    return load_silver(table, read_table(spark, root, "stg_postings"))


def upsert_postings(spark: SparkSession, root: str) -> DataFrame:
    """Replay-safe reload: the latest cleansed delivery of every staged posting
    upserted into silver without a mark; running it twice equals once."""
    ws = Workspace(spark, "upsert_postings")
    staging = read_table(spark, root, "stg_postings")
    table = ws.silver(read_table(spark, root, "silver_postings"))
    assert_no_drift(table.read(), cleanse_postings(staging))
    return table.apply(silver_updates(guard_types(staging), None), lambda rows, upd: upsert(rows, upd, "job_id", null_keys="new"))


def schema_change_modes(spark: SparkSession, root: str) -> DataFrame:
    """What a load of silver does when staging brings ``contract_type`` as a new column:
    one row for each way to handle it, with silver's columns and rows afterwards.  Each
    load starts from the given silver table."""
    ws = Workspace(spark, "schema_change_modes")
    staging, silver = read_table(spark, root, "stg_postings"), read_table(spark, root, "silver_postings")
    reports = []
    for mode in ("fail", "ignore", "append"):
        table, loaded = ws.ranged(f"silver_{mode}", silver), True
        try:
            load_silver(table, staging, extra=("contract_type",), on_change=mode)
        except SchemaDriftError:
            loaded = False
        after = table.read()
        known = F.count("contract_type") if "contract_type" in after.columns else F.lit(0).cast("bigint")
        reports.append(after.agg(F.lit(mode).alias("mode"), F.lit(loaded).alias("loaded"),
                                 F.lit(after.columns).cast("array<string>").alias("columns"),
                                 F.count(F.lit(1)).alias("n_rows"), known.alias("n_contract_type")))
    return reports[0].unionByName(reports[1]).unionByName(reports[2])


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Write the three dimensions, the fact and the mart from silver and report
    the row counts read back from each written table."""
    ws = Workspace(spark, "build_star_schema")
    tables = write_star(ws, read_table(spark, root, "silver_postings"))
    counts = [t.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"))
              for name, t in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def snapshot_history(spark: SparkSession, root: str, run_at: _dt.datetime = DEFAULT_SNAPSHOT_RUN_AT) -> DataFrame:
    """Refresh silver from staging, then take one type-2 snapshot of it into
    the history and write the whole new history."""
    ws = Workspace(spark, "snapshot_history")
    silver = load_silver(ws.silver(read_table(spark, root, "silver_postings")), read_table(spark, root, "stg_postings"))
    history = HistoryStore(ws, read_table(spark, root, "posting_history"))
    return history.snapshot(silver, run_at)


def close_deleted_versions(spark: SparkSession, root: str,
                           run_at: _dt.datetime = DEFAULT_CLOSE_RUN_AT) -> DataFrame:
    """Close open versions of postings absent from the whole silver table and
    write them back into the history; returns the closed versions."""
    ws = Workspace(spark, "close_deleted_versions")
    hist = read_table(spark, root, "posting_history")
    closed = H.close_deleted(hist, read_table(spark, root, "silver_postings"), run_at)
    closed = ws.save(closed, "closed_versions")
    HistoryStore(ws, hist).close(closed)
    return closed.select("job_id", "scd_id", "valid_from", "valid_to")


def refresh_layers(spark: SparkSession, root: str, run_at: _dt.datetime = DEFAULT_REFRESH_RUN_AT,
                   gate: str = "report", high_water: bool = True, ws: Workspace | None = None,
                   raw: DataFrame | None = None, full_refresh: bool = False) -> DataFrame:
    """One run of the whole refresh: stage the newly loaded raw documents,
    refresh silver (deduplicated on job id), rebuild the dimensions, upsert
    fact and mart, snapshot the history and record the quality report.
    Returns the mart after the run.  Type violations or schema drift stop
    the run before silver is written; replaying the same raw input changes
    nothing (the mark filters drop what was already loaded).

    ``full_refresh`` rebuilds silver from the whole staging table and the
    star schema from scratch.  The history is still only snapshotted: it
    records what silver looked like at each run and cannot be rebuilt."""
    ws = ws or Workspace(spark, "refresh_layers")
    raw = raw if raw is not None else read_table(spark, root, "jobs_raw")
    base_staging = read_table(spark, root, "stg_postings")
    staging_now = staging_with_appends(ws, base_staging)
    # Changed columns and bad rows, stored or new, fail the run before anything is written.
    table = ws.silver(read_table(spark, root, "silver_postings"))
    assert_no_drift(table.read(), cleanse_postings(staging_now))
    assert_no_type_violations(staging_now)
    new_rows = stage_postings(raw, staging_now if high_water else None)
    ws.append(guard_types(new_rows), "stg_postings")
    staging_now = staging_with_appends(ws, base_staging)

    if full_refresh:
        assert_no_type_violations(staging_now)
        silver = table.replace(silver_updates(staging_now, None))
    else:
        # Stored rows were checked above, new ones as they were appended.
        silver = load_silver(table, staging_now, high_water, checked=True)

    star = refresh_dims_and_fact(ws, silver, rebuild=full_refresh)
    history = HistoryStore(ws, read_table(spark, root, "posting_history"))
    test = lambda: gate_quality(ws.save(Q.quality_report(spark, star), "quality_report"), gate)
    publish = (lambda: refresh_mart(ws, star, rebuild=full_refresh), lambda: history.snapshot(silver, run_at))
    if gate == "block":
        # A failed data test stops the run before anything downstream is published.
        test()
        return together(spark, *publish)[0]
    return together(spark, *publish, test)[0]


def backfill_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Replay the raw documents one load day at a time: each day's documents
    are appended to staging past its mark, and silver takes what staging holds
    past silver's mark.  Both are written for every day.

    The first day also brings what staging held beyond silver; after it, silver
    has everything but the rows a day appends, so only those are read.  The type
    check runs inside the writes."""
    ws = Workspace(spark, "backfill_by_day")
    raw, waiting = read_table(spark, root, "jobs_raw"), read_table(spark, root, "stg_postings")
    given = read_table(spark, root, "silver_postings")
    silver = ReplayedSilver(ws, given)
    assert_no_drift(given, cleanse_postings(waiting))
    staging_mark, silver_mark = high_water_mark(waiting), high_water_mark(given)
    days = [r[0] for r in raw.select(F.to_date("ingested_at").alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        documents = newer_than(raw.where(F.to_date("ingested_at") == F.lit(day)), staging_mark, "ingested_at")
        batch = store.append_batch(guard_types(extract_postings(flatten_results(documents))), ws.path("stg_postings"))
        staged = spark.read.parquet(batch)
        waiting = staged if waiting is None else waiting.unionByName(staged)
        silver.load(silver_updates(guard_types(newer_than(waiting, silver_mark)), None))
        marks = [m for m in (staging_mark, high_water_mark(staged)) if m is not None]
        staging_mark, waiting = max(marks, default=None), None
        silver_mark = max((m for m in (silver_mark, staging_mark) if m is not None), default=None)
    return silver.read()


def history_replay(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the history daily snapshots would have made: for each load day
    after silver's mark, upsert that day's staged rows into silver and
    snapshot the whole silver at 07:15 of that day, writing both every day.

    Days are in increasing order, so a day's rows all lie past the mark the
    previous day left; no mark needs to be re-read from the tables."""
    ws = Workspace(spark, "history_replay")
    staging = read_table(spark, root, "stg_postings")
    given = read_table(spark, root, "silver_postings")
    silver = ReplayedSilver(ws, given)
    history = HistoryStore(ws, read_table(spark, root, "posting_history"))
    assert_no_drift(given, cleanse_postings(staging))
    assert_no_type_violations(staging)
    later = newer_than(staging, high_water_mark(given))
    days = [r[0] for r in later.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        day_rows = later.where(F.to_date("loaded_at") == F.lit(day))
        silver.load(silver_updates(day_rows, None))
        history.snapshot(silver.read(), _dt.datetime.combine(day, _dt.time(7, 15)))
    return history.read()


def incremental_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Keep fact and mart current across runs: a first build from silver, then
    a run that refreshes silver from staging and upserts into fact and mart
    only the rows loaded after each table's own newest load.  Returns the
    mart after the second run."""
    ws = Workspace(spark, "incremental_mart_refresh")
    staging = read_table(spark, root, "stg_postings")
    silver0 = read_table(spark, root, "silver_postings")
    refresh_star(ws, silver0)
    silver1 = load_silver(ws.silver(silver0), staging)
    return refresh_star(ws, silver1)["mart"]
