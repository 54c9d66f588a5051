"""Company names, demand for skills, loads of new files and the feed of changes."""

import datetime as dt
import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from wakat.operators import analytics as A
from wakat.operators.incremental import posting_changes
from wakat.plans import publish
from wakat.sources.tables import read_table


def test_spellings_of_a_company_share_its_most_frequent_name(spark):
    names = ["Żabka  Polska", "żabka polska", "ŻABKA POLSKA ", "żabka polska", "Zabka Polska", "b", "B", None]
    got = A.resolve_companies(spark.createDataFrame([(n,) for n in names], "company_name string"))
    assert {tuple(r) for r in got.collect()} == {
        ("Żabka  Polska", "żabka polska", 1, 4, 3), ("żabka polska", "żabka polska", 2, 4, 3),
        ("ŻABKA POLSKA ", "żabka polska", 1, 4, 3), ("Zabka Polska", "Zabka Polska", 1, 1, 1),
        ("b", "B", 1, 2, 2), ("B", "B", 1, 2, 2)}


def test_company_mapping_covers_silver(spark, data_dir):
    root = str(data_dir / "sf0.01")
    rows = publish.resolve_companies(spark, root).collect()
    silver = Counter(r[0] for r in read_table(spark, root, "silver_postings").select("company_name").collect())
    del silver[None]
    groups = defaultdict(list)
    for name, n in silver.items():
        groups[" ".join(name.lower().split())].append((-n, name))
    expected = {name: (min(g)[1], -n, -sum(x for x, _ in g), len(g)) for g in groups.values() for n, name in g}
    assert {r[0]: tuple(r[1:]) for r in rows} == expected


def test_skills_are_words_of_their_own(spark):
    texts = [("a", "JavaScript, C++ and c#."), ("a", "java/SQL java"), ("b", "żsql C++11"), (None, None)]
    got = {(r.skill, r.voivodeship): r for r in
           A.skill_demand(spark.createDataFrame(texts, "voivodeship string, job_description string")).collect()}
    assert len(got) == 8 * 3
    assert {k for k, r in got.items() if r.n} == {("java", "a"), ("sql", "a"), ("c++", "a"), ("c#", "a")}
    assert (got["java", "a"].share, got["java", "a"].demand_index) == (0.5, 2.0)
    assert got["dbt", "a"].demand_index is None and got["java", None].demand_index == 0


def test_change_feed_tells_changes_from_redeliveries(spark, data_dir):
    silver = read_table(spark, str(data_dir / "sf0.001"), "silver_postings")
    ids = [r.job_id for r in silver.groupBy("job_id").count().where("count = 1 and job_id is not null").orderBy("job_id").limit(2).collect()]
    rows = silver.where(F.col("job_id").isin(ids))
    later = rows.withColumns({
        "loaded_at": F.col("loaded_at") + F.expr("interval 1 day"), "job_url": F.concat(F.substring_index("job_url", "?", 1), F.lit("?again")),
        "city": F.when(F.col("job_id") == ids[0], "elsewhere").otherwise(F.col("city"))})
    unknown = later.limit(1).withColumn("job_id", F.lit(None).cast("bigint"))
    got = {r.job_id: (r.change, r.changed_columns) for r in posting_changes(silver, later.union(unknown)).collect()}
    assert got == {ids[0]: ("changed", ["city"]), ids[1]: ("resent", []), None: ("new", [])}


def test_change_feed_has_one_row_per_update_and_none_on_a_second_run(spark, data_dir):
    tables = tempfile.mkdtemp(prefix="wakat-test-")
    first = publish.silver_change_feed(spark, str(data_dir / "sf0.01"), tables)
    assert first.count() == first.select("job_id").distinct().count() > 0
    assert publish.silver_change_feed(spark, str(data_dir / "sf0.01"), tables).count() == 0
