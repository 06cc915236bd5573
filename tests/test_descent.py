import pytest

from clanlens.models.logistic import Logistic
from tests.support import assert_rows, count_spark_jobs


def test_grid_fit_shares_data_passes_and_matches_individual_fits(spark):
    df = spark.range(0, 600, 1, 2).selectExpr(
        "id AS a",
        "id * 500 + hash(id) % 9000 AS b",
        "sin(id) AS c",
        "0.1D AS constant",
        "int(id + 200 * sin(id) + hash(id, 1) % 300 > 350) AS y",
    )
    features = df.columns[:-1]
    grid_models = []
    individual_models = []
    grid = [
        Logistic(),
        Logistic(0.1, max_iter=3),
        Logistic(0.01, 0.1),
        Logistic(0.1, 0.9, 4),
    ]

    grid_job_count = count_spark_jobs(
        spark,
        lambda: grid_models.extend(Logistic.fit_together(grid, df, features, "y")),
    )
    individual_job_counts = [
        count_spark_jobs(
            spark,
            lambda estimator=estimator: individual_models.append(
                estimator.fit(df, features, "y")
            ),
        )
        for estimator in grid
    ]

    assert grid_job_count <= max(individual_job_counts) + 2
    for model, expected in zip(grid_models, individual_models, strict=True):
        assert_rows(model.log_odds.terms(), expected.log_odds.terms(), tolerance=1e-8)
        assert model.objective == pytest.approx(expected.objective, rel=1e-10)


def test_single_class_grid_fit_always_predicts_that_class(spark):
    df = spark.range(3).selectExpr("id AS x", "1 AS y")
    for model in Logistic.fit_together([Logistic(), Logistic(0.1)], df, ["x"], "y"):
        assert_rows(model.score(df).select("probability"), [(1.0,)] * 3)
