"""Plan shape of headline reports: the Parquet scans read only the columns a
report needs and receive its row filters, so large tables are pruned at the
source rather than after a full read."""

import re

import pytest
from wakat.plans import reports


def scans(df):
    """(PushedFilters, ReadSchema) of every file scan in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"PushedFilters: \[(.*?)\], ReadSchema: (struct<\S*>)", plan)


@pytest.fixture
def root(spark, data_dir):
    # Plan text shortens long scan metadata; show it whole while testing.
    key = "spark.sql.maxMetadataStringLength"
    before = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield str(data_dir / "sf0.01")
    spark.conf.set(key, before)


@pytest.mark.parametrize("report", [reports.regional_demand, reports.salary_band_distribution,
                                    reports.company_reposting, reports.pay_revision_summary,
                                    reports.listing_lifespan])
def test_reports_never_read_the_description(spark, root, report):
    found = scans(report(spark, root))
    assert found
    assert all("job_description" not in schema for _, schema in found)


def test_salary_bands_push_the_bound_filters(spark, root):
    found = scans(reports.salary_band_distribution(spark, root))
    fact_scans = [f for f, schema in found if "salary_min" in schema]
    assert fact_scans and all("IsNotNull(salary_min)" in f and "IsNotNull(salary_max)" in f for f in fact_scans)


def test_pay_revisions_read_four_columns(spark, root):
    (filters, schema), = scans(reports.pay_revision_summary(spark, root))
    assert schema == "struct<job_id:string,salary_min:double,salary_max:double,loaded_at:timestamp_ntz>"
    assert "IsNotNull(loaded_at)" in filters


def test_listing_lifespan_reads_four_history_columns(spark, root):
    (_, schema), = scans(reports.listing_lifespan(spark, root))
    assert schema == "struct<job_id:bigint,category_label:string,valid_from:timestamp_ntz,valid_to:timestamp_ntz>"


def test_company_reposting_reads_three_silver_columns(spark, root):
    (filters, schema), = scans(reports.company_reposting(spark, root))
    assert schema == "struct<job_id:bigint,company_name:string,created_at:timestamp_ntz>"
    assert "IsNotNull(job_id)" in filters
