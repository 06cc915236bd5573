from unittest.mock import Mock

import pytest

from clanlens.runtime import (
    cached,
    map_concurrently,
    resolve_output_dir,
    get_allocated_cores,
    get_shared_dir,
)


def create_spark_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_dir_is_read_from_session_config():
    spark = create_spark_session("yarn", "hdfs:///work/")
    assert resolve_output_dir(spark, None, "job").startswith(
        "hdfs:///work/clanlens/job-"
    )
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///work/")


@pytest.mark.parametrize("master", ["yarn", "spark://host.example:7077"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(create_spark_session(master))


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        assert df.is_cached
        raise KeyError
    assert not df.is_cached


def test_concurrent_calls_preserve_order_and_share_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    results = map_concurrently(
        spark, lambda n: (n, get_allocated_cores(spark)), range(cores), cores
    )
    assert results == [(n, 1) for n in range(cores)]
    assert get_allocated_cores(spark) == cores
