"""Incremental maintenance: upsert on a key, schema-drift detection
and the changes that updates make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakat.operators.audits import late_rows_below_mark
from wakat.operators.cleanse import cleanse_postings, guard_types, latest_per_key
from wakat.schemas import SILVER_COLUMNS


def upsert(target: DataFrame, updates: DataFrame, key: str = "job_id",
           null_keys: str = "append") -> DataFrame:
    """Replace target rows whose key matches an update, insert the other
    updates, delete nothing.

    Updates must be unique on ``key``.  A NULL key never matches, so NULL-key
    target rows always stay.  ``null_keys`` decides what happens to NULL-key
    updates: ``"append"`` adds them all; ``"new"`` adds only those with no
    identical target row, which makes replaying the same updates a no-op.
    Plan: one anti join on the key (both sides hash-partitioned by it) and a
    union; no global sort.
    """
    updates = updates.select(*target.columns)
    keyed = updates.where(F.col(key).isNotNull())
    # NULL-key target rows can never match, so they bypass the join: hashed by
    # key they would all land in one task however many there are.
    kept = (target.where(F.col(key).isNotNull())
            .join(keyed.select(key), on=key, how="left_anti").select(*target.columns)
            .unionByName(target.where(F.col(key).isNull())))
    if null_keys == "new":
        null_updates = updates.where(F.col(key).isNull())
        cond = [target[c].eqNullSafe(null_updates[c]) for c in target.columns]
        fresh_nulls = null_updates.join(target.where(F.col(key).isNull()), on=cond, how="left_anti")
        return kept.unionByName(keyed).unionByName(fresh_nulls.select(*target.columns))
    return kept.unionByName(updates)


def type_name(dt: T.DataType) -> str:
    """Spark SQL type name in lower case ('bigint', 'decimal(12,2)', 'timestamp_ntz')."""
    return dt.simpleString().lower()


def changed_columns(target: DataFrame, incoming: DataFrame) -> list[tuple[str, str, str | None, str | None]]:
    """Columns added (incoming only), removed (target only) or retyped (types
    differ), matched by exact name, nullability ignored: name, change and both
    types.  Compares schemas only; no data is read and no job is run."""
    t_types = {f.name: type_name(f.dataType) for f in target.schema.fields}
    i_types = {f.name: type_name(f.dataType) for f in incoming.schema.fields}
    rows = []
    for name, ty in i_types.items():
        if name not in t_types:
            rows.append((name, "added", None, ty))
        elif t_types[name] != ty:
            rows.append((name, "retyped", t_types[name], ty))
    for name, ty in t_types.items():
        if name not in i_types:
            rows.append((name, "removed", ty, None))
    return rows


def schema_drift(spark: SparkSession, target: DataFrame, incoming: DataFrame) -> DataFrame:
    """:func:`changed_columns` as a table."""
    schema = "column_name string, change string, target_type string, incoming_type string"
    return spark.createDataFrame(changed_columns(target, incoming), schema)


class SchemaDriftError(ValueError):
    """The incoming columns differ from the target's; nothing was written."""


def assert_no_drift(target: DataFrame, incoming: DataFrame) -> None:
    """Fail before any write when columns were added, removed or retyped."""
    drift = changed_columns(target, incoming)
    if drift:
        desc = ", ".join(f"{name} {change}" for name, change, *_ in drift)
        raise SchemaDriftError(f"schema drift: {desc}")


def fit_columns(target: DataFrame, incoming: DataFrame, on_change: str = "fail") -> DataFrame:
    """The incoming rows with the columns that a load into ``target`` takes.

    ``on_change`` says what columns missing in the target do: ``"fail"`` stops the load,
    ``"ignore"`` leaves them out, ``"append"`` adds them at the target's end.  Removed and
    retyped columns always stop it.  Compares schemas only."""
    if on_change not in ("fail", "ignore", "append"):
        raise ValueError(f"unknown way to handle new columns: {on_change}")
    known = incoming.select(*(c for c in incoming.columns if c in target.columns))
    assert_no_drift(target, incoming if on_change == "fail" else known)
    return incoming if on_change == "append" else known


def widen(target: DataFrame, updates: DataFrame) -> DataFrame:
    """``target`` with the columns that only ``updates`` have, NULL, at the end."""
    new = [f for f in updates.schema.fields if f.name not in target.columns]
    return target.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in new))


def posting_changes(before: DataFrame, updates: DataFrame) -> DataFrame:
    """What ``updates`` change in silver as it was ``before``: each is new, changed
    (with the names of the columns that differ) or merely resent.

    The load time is no change, nor is what follows the first '?' of a link, which
    is tracking text.  A NULL id is always new."""
    touched = before.select(*SILVER_COLUMNS).join(updates.select("job_id"), "job_id", "left_semi").select(*SILVER_COLUMNS)
    old = latest_per_key(touched, ["job_id"], ["loaded_at"]).select("job_id", F.struct("*").alias("old"))
    link = lambda c: F.substring_index(c, "?", 1)
    differs = []
    for name in sorted(set(SILVER_COLUMNS) - {"job_id", "loaded_at"}):
        new, was = F.col(name), F.col(f"old.{name}")
        same = link(new).eqNullSafe(link(was)) if name == "job_url" else new.eqNullSafe(was)
        differs.append(F.when(F.col("old").isNotNull() & ~same, F.lit(name)))
    columns = F.array_compact(F.array(*differs))
    change = F.when(F.col("old").isNull(), "new").when(F.size("changed_columns") > 0, "changed").otherwise("resent")
    return (updates.join(old, "job_id", "left").withColumn("changed_columns", columns)
            .select("job_id", "loaded_at", F.col("old.loaded_at").alias("previous_loaded_at"), change.alias("change"), "changed_columns"))


DELIVERY = ("job_id", "created_at", "loaded_at")


def late_deliveries(staged: DataFrame, silver: DataFrame, history: DataFrame, mark) -> DataFrame:
    """Columns job_id, created_at and loaded_at of the staged deliveries that came too late
    for silver's ``mark``.  Those that history has a version of were loaded in their time
    and have been deleted since, so they are left out."""
    late = late_rows_below_mark(staged, silver, mark).select(*DELIVERY)
    return late.join(history.select("job_id", "loaded_at"), ["job_id", "loaded_at"], "left_anti").select(*DELIVERY)


def late_updates(staged: DataFrame, silver: DataFrame, late: DataFrame) -> DataFrame:
    """The silver rows that ``late`` deliveries bring, with ``outcome``: the newest of each
    id, unless silver has one loaded at the same time or later.  It is added, or replaces
    older ones.  Rows without an id are added, each distinct one once."""
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"l.{c}")) for c in DELIVERY]
    rows = cleanse_postings(guard_types(staged)).select(*SILVER_COLUMNS).alias("s").join(late.alias("l"), same, "left_semi")
    newest = silver.where("job_id is not null").groupBy("job_id").agg(F.max("loaded_at").alias("_stored"))
    winners = latest_per_key(rows.where("job_id is not null"), ["job_id"], ["loaded_at"]).join(newest, "job_id", "left")
    outcome = F.when(F.col("_stored").isNull(), "added").otherwise("replaced")
    fitting = winners.where("_stored is null or _stored < loaded_at").select(*SILVER_COLUMNS, outcome.alias("outcome"))
    return fitting.unionByName(rows.where("job_id is null").distinct().withColumn("outcome", F.lit("added")))
