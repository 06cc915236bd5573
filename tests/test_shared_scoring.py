"""Tests for jointly scoring forests that were fitted together."""

import numpy as np
import pytest

from clanlens.models import forest
from clanlens.models.forest import Forest
from tests.support import physical_plan, rows_of


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(300).selectExpr(
        "id", "id % 40 AS x", "id % 7 AS z", "hash(id) & 1 AS y"
    )


@pytest.fixture(scope="module")
def models(rows):
    estimators = {"few": Forest(10, 4), "many": Forest(20, 4), "shallow": Forest(20, 2)}
    return dict(
        zip(
            estimators,
            Forest.fit_together([*estimators.values()], rows, ["x", "z"], "y"),
        )
    )


def test_joint_predictions_match_individual_predictions(rows, models):
    models = models | {"unrelated": Forest(3, 2).fit(rows, ["z"], "y")}
    joint_df = Forest.predict_together(models, rows)
    assert joint_df.columns == [*rows.columns, *models]
    for name, model in models.items():
        individual_df = model.score(rows).select("id", "prediction")
        assert rows_of(joint_df.select("id", name)) == rows_of(individual_df)


def test_joint_scoring_bins_rows_and_traverses_shared_trees_once(
    rows, models, monkeypatch
):
    assert physical_plan(Forest.predict_together(models, rows)).count("scores(") == 1
    traversed_trees = []
    monkeypatch.setattr(
        forest, "leaf_values", lambda tree, _: traversed_trees.append(tree) or 0
    )
    forest._mean_votes(
        [model._all_trees() for model in models.values()], np.zeros((2, 1), np.uint8)
    )
    assert len(traversed_trees) == 40
