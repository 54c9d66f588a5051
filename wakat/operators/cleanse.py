"""Staging to silver: cleanse and type each row, find rows that cannot be
narrowed to silver's bounded types, and keep the latest delivery per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakat.functions.text import cleanse_place, code_points, trim_spaces
from wakat.schemas import (MAX_ID_DIGITS, MAX_SALARY_INTEGER_DIGITS, SALARY_TYPE,
                           SILVER_COLUMNS, SILVER_TEXT_LIMITS)


def job_id_number(c="job_id") -> Column:
    """A staged id as a number: surrounding spaces and leading zeros ignored."""
    col = F.col(c) if isinstance(c, str) else c
    return trim_spaces(col).cast("bigint")


def cleanse_postings(staged: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One silver-shaped row per staging row; no row is removed.

    Text is trimmed of U+0020 with case kept; province and city are also
    title-cased; the tag is upper-cased; id and salaries are cast (salaries
    to decimal(12,2), rounding half up).  ``location_full`` and
    ``contract_type`` are dropped, unless named in ``extra``, whose columns follow
    unchanged.  A pure projection: no shuffle.
    """
    return staged.select(
        job_id_number("job_id").alias("job_id"),
        trim_spaces("job_title").alias("job_title"),
        trim_spaces("job_description").alias("job_description"),
        trim_spaces("company_name").alias("company_name"),
        cleanse_place("voivodeship").alias("voivodeship"),
        cleanse_place("city").alias("city"),
        F.col("salary_min").cast(SALARY_TYPE).alias("salary_min"),
        F.col("salary_max").cast(SALARY_TYPE).alias("salary_max"),
        trim_spaces("job_url").alias("job_url"),
        trim_spaces("category_label").alias("category_label"),
        F.upper(trim_spaces("category_tag")).alias("category_tag"),
        F.col("created_at").cast("timestamp_ntz").alias("created_at"),
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        *extra,
    )


def id_is_bad(id_text: Column) -> Column:
    """An id that is present but not all ASCII digits, or longer than ten
    digits once leading zeros are dropped."""
    digits = F.regexp_replace(id_text, "^0+", "")
    return id_text.isNotNull() & (~id_text.rlike("^[0-9]+$") | (F.length(digits) > MAX_ID_DIGITS))


def salary_overflows(c: Column) -> Column:
    """More than ten digits before the decimal point."""
    return F.abs(c) >= F.lit(10.0 ** MAX_SALARY_INTEGER_DIGITS)


def too_long(columns: dict[str, Column]) -> Column:
    """Any text longer than its silver limit after trimming U+0020."""
    checks = [code_points(trim_spaces(c)) > F.lit(SILVER_TEXT_LIMITS[name]) for name, c in columns.items()]
    out = checks[0]
    for chk in checks[1:]:
        out = out | chk
    return F.coalesce(out, F.lit(False))


def reasons(rules: list[tuple[str, Column]]) -> Column:
    """Sorted array of the names of the rules that hold (NULL rules count as not holding)."""
    flagged = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules])
    return F.array_sort(F.filter(flagged, lambda x: x.isNotNull()))


def type_violations(staged: DataFrame) -> DataFrame:
    """Staging rows that cannot be narrowed to silver's bounded types, with the
    sorted names of the rules each breaks (bad_id, bad_salary, too_long).
    Repeated rows repeat.  Any row here must fail the silver load."""
    rules = [
        ("bad_id", id_is_bad(trim_spaces("job_id"))),
        ("bad_salary", salary_overflows(F.col("salary_min")) | salary_overflows(F.col("salary_max"))),
        ("too_long", too_long({name: F.col(name) for name in SILVER_TEXT_LIMITS})),
    ]
    return (staged
            .select("job_id", "loaded_at", "job_url", reasons(rules).alias("reasons"))
            .where(F.size("reasons") > 0))


class TypeViolationError(ValueError):
    """Staging rows break silver's bounded types; nothing was written."""


def assert_no_type_violations(staged: DataFrame) -> None:
    """Fail before any write when a staging row cannot be narrowed."""
    bad = type_violations(staged).limit(5).collect()
    if bad:
        sample = ", ".join(f"{r.job_id!r}: {list(r.reasons)}" for r in bad)
        raise TypeViolationError(f"staging rows break silver types: {sample}")


def guard_types(staged: DataFrame) -> DataFrame:
    """The staging rows unchanged, with an in-plan guard that fails the job
    reading them when any row cannot be narrowed to silver's types.

    The guard is a filter predicate, so the optimizer cannot prune it; a
    write fed by these rows fails before its version is committed, without a
    separate scan to check first."""
    rules = [
        ("bad_id", id_is_bad(trim_spaces("job_id"))),
        ("bad_salary", salary_overflows(F.col("salary_min")) | salary_overflows(F.col("salary_max"))),
        ("too_long", too_long({name: F.col(name) for name in SILVER_TEXT_LIMITS})),
    ]
    bad = F.size(reasons(rules)) > 0
    message = F.concat(F.lit("staging row breaks silver types: job_id "), F.coalesce(F.col("job_id"), F.lit("NULL")))
    return staged.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order``, ties broken by the
    remaining columns in table order, descending, NULLs last (text by code
    point).  NULL keys form one group each.

    Implemented as ``max(struct(...))`` per key rather than a ranking window:
    the maximum is combined map-side before the shuffle, so a hot key (say
    the NULL id) is reduced on every mapper instead of landing whole in one
    task.  Struct comparison is field by field with NULL smallest, which is
    exactly "descending, NULLs last".
    """
    cols = df.columns
    rest = [c for c in cols if c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_w")
    out = (df.groupBy(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
           .agg(F.max(packed).alias("_w")))
    return out.select(*[F.col(f"_w.{c}").alias(c) for c in cols])


def dedupe_latest(silver_rows: DataFrame, keys=("job_id", "created_at"), order=("loaded_at",)) -> DataFrame:
    """Latest delivery per key of silver-shaped rows (greatest ``loaded_at``,
    then the remaining silver columns descending, NULLs last)."""
    return latest_per_key(silver_rows.select(*SILVER_COLUMNS), list(keys), list(order))
