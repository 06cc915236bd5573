"""Training small subtrees locally gives the same trees as level-wise histogram aggregation."""

from itertools import repeat

import numpy as np
import pytest

from clanlens.models import forest
from clanlens.models.forest import Forest
from tests.support import rdd_shuffles

FEATURES = ["wide", "narrow", "kind", "flag", "constant"]


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr("clanlens.models.instances.ROWS_PER_TREE_TASK", 1500)
    return spark.range(4000).selectExpr(
        "pmod(hash(id), 900) AS wide",
        "id % 7 AS narrow",
        "id % 40 AS kind",
        "id % 2 AS flag",
        "3 AS constant",
        "int(wide < 150 OR pmod(hash(id, 1), 50) < kind) AS y",
    )


def fit_trees(estimator, df):
    subforests = estimator.fit(df, FEATURES, "y").groves
    return [
        (nodes.tolist(), subsets)
        for subforest in subforests
        for nodes, subsets in subforest.trees
    ]


@pytest.mark.parametrize("categories", [{}, {"kind": 40, "narrow": 7}])
def test_trees_are_independent_of_local_training_threshold(
    rows, monkeypatch, categories
):
    estimator = Forest(6, 7, categories=categories)
    default_trees = fit_trees(estimator, rows)
    monkeypatch.setattr(forest, "BRANCH_BYTES", 4000)
    low_threshold_trees = fit_trees(estimator, rows)
    monkeypatch.setattr(forest, "BRANCH_BYTES", 1)
    assert default_trees == low_threshold_trees == fit_trees(estimator, rows)


def test_deep_trees_on_small_input_need_at_most_three_shuffles(spark, rows):
    with rdd_shuffles() as shuffles:
        fit_trees(Forest(spark.sparkContext.defaultParallelism, 12), rows)
    assert len(shuffles) <= 3


def test_bootstrap_samples_are_reproducible_from_seed():
    trainer = forest._ForestTrainer(7, np.array([2]), frozenset())
    expected = np.random.default_rng([1, 3, 2, 7]).integers(
        2**16, size=1001, dtype=np.uint16
    )
    assert trainer._lots(3, 2, 1001).tolist() == expected.tolist()
