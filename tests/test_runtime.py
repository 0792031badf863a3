from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from evenkeel import runtime


def stub_session_without_checkpoint_dir(master):
    recorded_dirs = []
    sc = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return SimpleNamespace(sparkContext=sc, conf={}), recorded_dirs


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = runtime.new_scratch_path(spark, "job")
    second = runtime.new_scratch_path(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(stub_session_without_checkpoint_dir(master)[0])


def test_local_session_defaults_to_temp_checkpoint_dir():
    session, recorded_dirs = stub_session_without_checkpoint_dir("local[2]")
    assert [runtime.get_shared_dir(session)] == recorded_dirs


def test_materialized_dataframe_is_not_recomputed(spark):
    df = runtime.materialize(spark.range(5).withColumn("moment", F.current_timestamp()))
    assert df.collect() == df.select("*").collect()


def test_bounded_collect_fails_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        runtime.collect_bounded(spark.range(4), 3, "rows")


def test_concurrent_jobs_preserve_result_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "caller")
    jobs = [spark.range(3).count, lambda: sc.getLocalProperty("owner")]
    assert runtime.run_concurrently(spark, jobs) == [3, "caller"]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [lambda: 1 / 0])
