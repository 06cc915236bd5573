import pytest
from pyspark.sql.functions import spark_partition_id

from clanlens.operators.joins import filter_by_keys
from clanlens.sources.tables import create_local_dataframe
from tests.support import assert_rows, physical_plan

SKEWED_ROWS = list(
    enumerate(["hot"] * 400 + [None] * 300 + ["unlisted"] * 200 + [*"abcdefghij"] * 3)
)
LOOKUP_KEYS = ["hot", None, "a", "b", "absent"]


@pytest.fixture
def tables(spark):
    skewed_df = create_local_dataframe(
        spark, SKEWED_ROWS, "id int, key string"
    ).repartition(8)
    return skewed_df, create_local_dataframe(spark, zip(LOOKUP_KEYS), "key string")


@pytest.mark.parametrize("how", ["semi", "anti"])
@pytest.mark.parametrize("max_bytes", [10_000, 10], ids=["broadcast", "shuffled"])
def test_broadcast_and_shuffle_joins_return_same_rows(tables, how, max_bytes):
    filtered_df = filter_by_keys(*tables, how, max_bytes, hot_keys=3)

    assert ("SortMergeJoin" in physical_plan(filtered_df)) == (max_bytes == 10)
    assert_rows(
        filtered_df,
        [row for row in SKEWED_ROWS if (row[1] in LOOKUP_KEYS) == (how == "semi")],
    )


def test_hot_key_does_not_skew_partitions(tables):
    filtered_df = filter_by_keys(*tables, max_broadcast_bytes=0, hot_keys=3)
    partition_sizes_df = filtered_df.groupBy(spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes_df.collect()) < 150
