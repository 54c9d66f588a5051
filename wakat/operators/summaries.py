"""Small daily summaries from which the figures of any period of whole days are made.

A summary holds the number of rows, a sketch of the companies' names and one of the
salaries.  Sketches of several days can be merged, and names counted in one period but not
in another, so no posting is read again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Distinct names are wrong by less than one percent (one standard error).
NAME_SKETCH_BITS = 14
#: Positions of quantiles are wrong by about half a percent of the values.
SALARY_SKETCH_SIZE = 1024


def daily_summaries(staged: DataFrame) -> DataFrame:
    """One row per load date of staged postings, repeats included.  Sketches are made
    map-side, so a busy date costs no more shuffling than others."""
    # Sketches leave out empty texts, which are names like any other here.
    name = F.concat(F.lit("="), F.col("company_name"))
    return staged.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("salary_min").alias("n_salaries"),
        F.theta_sketch_agg(name, NAME_SKETCH_BITS).alias("companies"),
        F.kll_sketch_agg_double(F.col("salary_min").cast("double"), SALARY_SKETCH_SIZE).alias("salaries"))


def figures_of_periods(summaries: DataFrame, period: Column) -> DataFrame:
    """The figures of each ``period``, an expression over ``load_date`` that grows with it:
    rows, distinct companies, those in no earlier period, and the median minimum salary
    (NULL without salaries).  Only the last three are estimates."""
    merged = summaries.groupBy(period.alias("period")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_salaries").alias("n_salaries"),
        F.theta_union_agg("companies", NAME_SKETCH_BITS).alias("companies"), F.kll_merge_agg_double("salaries", SALARY_SKETCH_SIZE).alias("salaries"))
    # One row per period, so a single task orders them.
    earlier = F.theta_union_agg("companies", NAME_SKETCH_BITS).over(Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1))
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("bigint")
    new = F.when(F.col("earlier").isNull(), count("companies")).otherwise(count(F.theta_difference("companies", "earlier")))
    return merged.withColumn("earlier", earlier).select(
        "period", "n_rows", count("companies").alias("n_companies"), new.alias("n_new_companies"),
        F.when(F.col("n_salaries") > 0, F.kll_sketch_get_quantile_double("salaries", F.lit(0.5))).alias("median_salary_min"))
