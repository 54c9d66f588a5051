"""Data-quality checks.  Each row-level check returns its violations, so an
empty result passes; ``quality_report`` runs the full suite on the star
schema and returns one status row per test."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakat.functions.text import trim_spaces
from wakat.schemas import (DEFAULT_URL_PATTERN, FRESHNESS_ERROR_HOURS, FRESHNESS_WARN_HOURS,
                           PROVINCES, SALARY_QUANTILE, SALARY_QUANTILE_HIGH, SALARY_QUANTILE_LOW)


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Row predicates: true marks a violation.  NULL passes every check but not_null.

def not_null_violation(c) -> Column:
    return _c(c).isNull()


def trimmed_violation(c) -> Column:
    return F.coalesce(_c(c) != trim_spaces(c), F.lit(False))


def accepted_violation(c, values) -> Column:
    return F.coalesce(~_c(c).isin(list(values)), F.lit(False))


def between_violation(c, lo=None, hi=None) -> Column:
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (_c(c) < F.lit(lo))
    if hi is not None:
        cond = cond | (_c(c) > F.lit(hi))
    return F.coalesce(cond, F.lit(False))


def regex_violation(c, pattern: str) -> Column:
    return F.coalesce(~_c(c).rlike(pattern), F.lit(False))


def ordered_violation(lo, hi) -> Column:
    return F.coalesce(_c(lo) > _c(hi), F.lit(False))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(not_null_violation(col))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` seen more than once, with their counts.
    A grouped count: partial counts are combined map-side before the shuffle."""
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def check_expression(df: DataFrame, violation: Column) -> DataFrame:
    """Rows where a predicate fails (the given violation holds)."""
    return df.where(violation)


def check_accepted_values(df: DataFrame, col: str, values) -> DataFrame:
    """Distinct values outside the list, with counts; NULL passes."""
    return df.where(accepted_violation(col, values)).groupBy(col).agg(F.count(F.lit(1)).alias("n"))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows with a non-NULL foreign key that matches no parent key."""
    keys = parent.select(F.col(field).alias("_pk")).distinct()
    return (child.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("_pk"), "left_anti"))


def check_between(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows outside inclusive, optional bounds; NULL passes."""
    return df.where(between_violation(col, lo, hi))


def check_regex(df: DataFrame, col: str, pattern: str = DEFAULT_URL_PATTERN) -> DataFrame:
    """Rows where a regex search finds nothing; NULL passes."""
    return df.where(regex_violation(col, pattern))


def check_ordered_pair(df: DataFrame, lo: str = "salary_min", hi: str = "salary_max") -> DataFrame:
    """Rows where ``lo`` exceeds ``hi``; equal or NULL bounds pass."""
    return df.where(ordered_violation(lo, hi))


def exact_quantile(df: DataFrame, col: str, q: float, keep: int = 100_000, accuracy: int = 10_000) -> tuple[float | None, int]:
    """The linearly interpolated quantile of the non-NULL values of ``col``, exactly, and
    their number, in bounded memory.

    A sketch brackets the quantile, which leaves about one value in ``accuracy / 4``; the
    values inside are bracketed again until at most ``keep`` are left, and only those are
    ranked.  So each pass reads the column once and sends a few numbers to the driver."""
    rows = df.select(F.col(col).cast("double").alias("v")).where("v is not null")
    low, high, n = rows.agg(F.min("v"), F.max("v"), F.count("v")).first()
    if not n:
        return None, 0
    place = (n - 1) * q
    first = int(place)
    last = min(first + 1, n - 1)
    below, inside = 0, n
    while inside > keep and low < high:
        margin = 1 / accuracy + 1 / inside
        shares = [max((first - below) / inside - margin, 0.0), min((last - below + 1) / inside + margin, 1.0)]
        bounds = rows.where(F.col("v").between(low, high)).agg(F.percentile_approx("v", shares, accuracy)).first()[0]
        if bounds == [low, high]:
            break  # a few values that many rows have fill the bracket
        low, high = bounds
        below, inside = rows.agg(F.count_if(F.col("v") < low), F.count_if(F.col("v").between(low, high))).first()
    values = rows.where(F.col("v").between(low, high)).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
    ranked = values.withColumn("upto", below + F.sum("n").over(Window.orderBy("v")))
    a, b = ranked.agg(*(F.min(F.when(F.col("upto") > rank, F.col("v"))) for rank in (first, last))).first()
    return a + (place - first) * (b - a), n


def quantile_check(df: DataFrame, col: str, q: float = SALARY_QUANTILE,
                   lo: float = SALARY_QUANTILE_LOW, hi: float = SALARY_QUANTILE_HIGH) -> DataFrame:
    """One row: the exact, linearly interpolated quantile of the non-NULL
    values, their number and whether the quantile lies within ``[lo, hi]``
    (false when there are no values)."""
    value, n = exact_quantile(df, col, q)
    passed = value is not None and lo <= value <= hi
    return df.sparkSession.createDataFrame([(value, n, passed)], "quantile double, n_values bigint, passed boolean")


def freshness(df: DataFrame, col: str, now, warn_hours: int = FRESHNESS_WARN_HOURS,
              error_hours: int = FRESHNESS_ERROR_HOURS) -> DataFrame:
    """One row grading the age of the newest ``col`` against ``now``: 'error'
    beyond ``error_hours``, else 'warn' beyond ``warn_hours``, else 'pass'.
    An age exactly at a threshold does not trip it; an empty table is an error."""
    now_c = F.lit(now).cast("timestamp_ntz")
    agg = df.agg(F.max(col).alias("newest"))
    age = F.timestamp_diff("SECOND", F.col("newest"), now_c)
    status = (F.when(F.col("newest").isNull(), "error")
              .when(F.col("age_seconds") > error_hours * 3600, "error")
              .when(F.col("age_seconds") > warn_hours * 3600, "warn")
              .otherwise("pass"))
    return agg.select("newest", age.cast("bigint").alias("age_seconds")).withColumn("status", status)


#: Key columns that are tested for uniqueness, and those that refer to a dimension.
UNIQUE_KEYS = {"dim_company": ["company_key"], "dim_location": ["location_key"], "dim_category": ["category_key"],
               "fact": ["job_posting_key", "job_id"]}
FOREIGN_KEYS = {"category_key": "dim_category", "company_key": "dim_company", "location_key": "dim_location"}


def row_tests(table: str, url_pattern: str = DEFAULT_URL_PATTERN) -> list[tuple[str, str, Column]]:
    """The tests of single rows of a table: name, column and what marks a violation."""
    not_null = lambda *columns: [("not_null", c, not_null_violation(c)) for c in columns]
    return {
        "dim_company": lambda: [*not_null("company_key"), ("expression_is_true", "company_name", trimmed_violation("company_name"))],
        "dim_location": lambda: [*not_null("location_key"), ("expression_is_true", "city", trimmed_violation("city")),
                                 ("accepted_values", "voivodeship", accepted_violation("voivodeship", PROVINCES))],
        "dim_category": lambda: not_null("category_key"),
        "fact": lambda: [*not_null("job_posting_key", "job_id", *FOREIGN_KEYS), ("between", "salary_min", between_violation("salary_min", lo=0)),
                         ("regex", "job_url", regex_violation("job_url", url_pattern)),
                         ("ordered_pair", "salary_min", ordered_violation("salary_min", "salary_max"))],
    }[table]()


def table_tests(star: dict[str, DataFrame], table: str, url_pattern: str = DEFAULT_URL_PATTERN) -> DataFrame:
    """The data tests of one table of the star schema, one row per test: table_name,
    check_name, column_name and failures.

    The table is read twice: once for all tests of single rows and the quantile, and once
    to count the rows of each key, which decides uniqueness and relationships together.
    For the latter the keys of the dimensions in ``star`` join the counts."""
    rows, found = star[table], row_tests(table, url_pattern)
    aggregates = [F.count_if(violation).alias(f"c{i}") for i, (_, _, violation) in enumerate(found)]
    names = [(check, column) for check, column, _ in found]
    if table == "fact":
        quantile = F.percentile(F.col("salary_min").cast("double"), F.lit(SALARY_QUANTILE))
        within = F.coalesce(quantile.between(SALARY_QUANTILE_LOW, SALARY_QUANTILE_HIGH), F.lit(False))
        aggregates.append((~within).cast("bigint").alias(f"c{len(found)}"))
        names.append(("quantile_between", "salary_min"))
    results = F.array(*(F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("failures"))
                        for i, (check, column) in enumerate(names)))
    of_rows = rows.agg(*aggregates).select(F.inline(results))

    # Each key's rows are counted map-side, so a key that most rows share costs no more than others.
    unique, foreign = UNIQUE_KEYS[table], list(FOREIGN_KEYS) if table == "fact" else []
    pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("key")) for c in unique + foreign))
    keys = rows.select(F.inline(pairs)).where("key is not null").groupBy("column_name", "key").agg(F.count(F.lit(1)).alias("n"))
    failed = F.when(F.col("column_name").isin(unique), (F.col("n") > 1).cast("bigint"))
    if foreign:
        members = None
        for column in foreign:
            part = star[FOREIGN_KEYS[column]].select(F.lit(column).alias("column_name"), F.col(column).alias("key")).distinct()
            members = part if members is None else members.unionByName(part)
        keys = keys.join(members.withColumn("known", F.lit(True)), ["column_name", "key"], "left")
        failed = failed.otherwise(F.when(F.col("known").isNull(), F.col("n")).otherwise(0))
    counts = keys.groupBy("column_name").agg(F.sum(failed).alias("failures"))
    tests = F.array(*(F.struct(F.lit("unique" if c in unique else "relationships").alias("check_name"), F.lit(c).alias("column_name"))
                      for c in unique + foreign))
    # Without rows a column has no counts, and no failures.
    of_keys = (rows.sparkSession.range(1).select(F.inline(tests)).join(counts, "column_name", "left")
               .select("check_name", "column_name", F.coalesce("failures", F.lit(0)).alias("failures")))
    return of_rows.unionByName(of_keys).select(F.lit(table).alias("table_name"), "check_name", "column_name", "failures")


def quality_report(spark: SparkSession, star: dict[str, DataFrame],
                   url_pattern: str = DEFAULT_URL_PATTERN) -> DataFrame:
    """All 23 data tests on the dimensions and fact, one row per test:
    (table_name, check_name, column_name, failures, status).  ``failures`` counts
    violating rows, duplicated values for ``unique``, and 1 or 0 for the quantile."""
    out = None
    for table in UNIQUE_KEYS:
        part = table_tests(star, table, url_pattern)
        out = part if out is None else out.unionByName(part)
    return out.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))
