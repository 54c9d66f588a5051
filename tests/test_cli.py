"""The command line runs a named job and stores its result."""

import tempfile

import pytest

from wakat.__main__ import main, resolve
from wakat.plans import reports


def test_resolve_names_a_plan_function():
    assert resolve("reports.top_provinces") is reports.top_provinces
    with pytest.raises(SystemExit):
        resolve("os.system")
    with pytest.raises(SystemExit):
        resolve("reports.no_such_job")


def test_main_writes_the_result(spark, data_dir):
    out = tempfile.mkdtemp(prefix="wakat-test-cli-") + "/top"
    main(["reports.top_provinces", str(data_dir / "sf0.01"), "--out", out])
    rows = spark.read.parquet(out).collect()
    assert [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == [1, 2, 3]
