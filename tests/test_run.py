import pytest

from tallyspark.run import main, resolve
from tests.oracle import assert_same


def test_runs_a_job_and_writes_its_result(spark, root, tmp_path):
    from tallyspark.jobs import lodging
    out = main(["lodging.top_reviewers", root, str(tmp_path / "out")])
    assert_same(spark.read.parquet(out), lodging.TOP_REVIEWERS_SQL, root)


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        resolve("lodging.no_such_job")
    with pytest.raises(SystemExit):
        resolve("top_reviewers")
