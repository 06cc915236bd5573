import pytest

from clanlens.operators.splitting import train_test_split, with_split
from clanlens.sources.tables import create_local_dataframe
from tests.support import rows_of


@pytest.mark.parametrize("key", ["id", None])
def test_splits_are_disjoint_complete_and_independent_of_partitioning(spark, key):
    df = spark.range(2000)
    train, test = map(rows_of, train_test_split(df, key))

    assert sorted(train + test) == rows_of(df)
    assert len(train) == pytest.approx(1600, abs=60)
    assert rows_of(train_test_split(df.repartition(7), key)[1]) == test


def test_null_key_is_treated_as_empty_string(spark):
    null_row, empty_row = with_split(
        create_local_dataframe(spark, [[None], [""]], "key string"), "key"
    ).collect()
    assert null_row[1:] == empty_row[1:]


def test_only_train_rows_have_a_fold(spark):
    assignments_df = (
        with_split(spark.range(500), "id", folds=3).select("split", "fold").distinct()
    )
    assert rows_of(assignments_df) == [
        ("test", None),
        ("train", 0),
        ("train", 1),
        ("train", 2),
    ]
