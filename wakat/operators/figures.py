"""Market figures per province that are kept current from changed postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from wakat.operators.star import salary_midpoint

#: What is stored for each province: sums, so that postings can be taken out again.
FIGURES = ("n", "n_disclosed", "n_paid", "pay")


def signed_figures(postings: DataFrame, sign: int = 1) -> DataFrame:
    """Each posting's share in the figures, counted up or down by ``sign``."""
    one = lambda condition: F.when(condition, sign).otherwise(0).cast("bigint")
    middle = salary_midpoint("salary_min", "salary_max")
    return postings.select("voivodeship", one(F.lit(True)).alias("n"),
                           one(F.col("salary_min").isNotNull() | F.col("salary_max").isNotNull()).alias("n_disclosed"),
                           one(middle.isNotNull()).alias("n_paid"),
                           (F.coalesce(middle, F.lit(0)) * sign).cast("decimal(38,2)").alias("pay"))


def total_figures(*parts: DataFrame) -> DataFrame:
    """The sums of figures per province, NULL being one of its own.  Provinces without
    postings go."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    sums = [F.sum(c).cast("decimal(38,2)" if c == "pay" else "bigint").alias(c) for c in FIGURES]
    return rows.groupBy("voivodeship").agg(*sums).where("n > 0")


def mean_pay() -> Column:
    """The mean midpoint of the postings that have one, NULL if none has."""
    return F.when(F.col("n_paid") > 0, F.col("pay").cast("double") / F.col("n_paid"))
