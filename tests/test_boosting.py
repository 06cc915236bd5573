import pytest
from pyspark.ml.regression import GBTRegressor

from clanlens.models.boosting import Boosting
from clanlens.models.instances import labeled_vectors


def test_multi_block_boosting_matches_mllib_predictions(spark, monkeypatch):
    monkeypatch.setattr("clanlens.models.instances.ROWS_PER_TREE_TASK", 1000)
    monkeypatch.setattr("clanlens.models.boosting._ROUNDS_PER_CHECKPOINT", 2)
    df = spark.range(3000).selectExpr(
        "greatest(hash(id) % 900, 0) AS a", "id % 11 AS b", "id"
    )
    df = df.selectExpr("a", "b", "sqrt(a) * b + hash(id, 1) % 20 AS y")
    vectors = labeled_vectors(df, ["a", "b"], "y")
    expected = (
        GBTRegressor(maxIter=4, maxDepth=3, maxBins=256).fit(vectors).transform(vectors)
    )

    scored = Boosting(rounds=4, depth=3).fit(df, ["a", "b"], "y").score(df)

    assert [row.prediction for row in scored.collect()] == pytest.approx(
        [row.prediction for row in expected.collect()], rel=1e-9
    )


def test_bin_edges_are_computed_from_all_rows(spark):
    df = spark.range(100_000).selectExpr("id AS x", "double(id >= 50000) AS y")
    scored = Boosting(rounds=1, depth=1, bins=2).fit(df, ["x"], "y").score(df)
    assert scored.filter("prediction <> y").isEmpty()
