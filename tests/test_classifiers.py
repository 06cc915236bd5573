import logging
import random
import subprocess
import sys
from math import log
from pathlib import Path

import numpy as np
import pytest

from clanlens.models.forest import Forest
from clanlens.models.logistic import Logistic, Multinomial
from clanlens.models.trained import TrainedModel
from clanlens.plans import training
from clanlens.plans.inputs import read_raw_clans
from clanlens.schema import CLAN_TYPES, PREDICTORS, TAG
from clanlens.sources.store import TableStore
from clanlens.sources.tables import create_local_dataframe
from tests import brute_force, made_up
from tests.brute_force import design_matrix
from tests.support import add_rows, assert_rows, rows_of

SMALL_FOREST = {"trees": 15, "depth": 4}


@pytest.fixture(scope="module")
def plain_dir(tmp_path_factory):
    """Write clans whose type is predictable with ~80% accuracy. A constant baseline has F1 0.4."""
    data_dir = tmp_path_factory.mktemp("plain")
    add_rows(data_dir, "clans", map(made_up.clan, range(1500)))
    return str(data_dir)


def load_forest_params(spark, model_dir):
    """Return a saved forest's tree count and the set of its MLlib (maxDepth, maxBins) settings."""
    model = TrainedModel.load(TableStore(spark, model_dir)).model
    return model.trees, {
        (subforest.getMaxDepth(), subforest.getMaxBins()) for subforest in model.groves
    }


def roc_auc(scored):
    ranks = scored.probability.rank()[scored.label == 1]
    n_positive = scored.label.sum()
    return (ranks.mean() - (n_positive + 1) / 2) / (len(scored) - n_positive)


@pytest.fixture(scope="module")
def clans(awkward_dir):
    return brute_force.typed_clans(awkward_dir)


class TestLogistic:
    def test_known_log_odds(self, spark):
        df = create_local_dataframe(
            spark, zip([0] * 4 + [1] * 4, [0, 0, 0, 1, 0, 1, 1, 1]), "x int, y int"
        )
        terms = Logistic().fit(df, ["x"], "y").log_odds.terms()
        assert_rows(terms, [("intercept", -log(3)), ("x", log(9))], tolerance=1e-4)

    @pytest.mark.parametrize("label", [0, 1])
    def test_single_class_fit_always_predicts_that_class(self, spark, label):
        df = create_local_dataframe(spark, [(1, label), (2, label)], "x int, y int")
        scored = Logistic().fit(df, ["x"], "y").score(df)
        assert_rows(
            scored.select("probability", "prediction"), [(float(label), label)] * 2
        )

    @pytest.mark.parametrize(
        ("job", "reg"), [(training.fit_logistic, 0.0), (training.fit_logistic_l2, 0.1)]
    )
    def test_fit_minimizes_objective(self, spark, awkward_dir, clans, job, reg):
        train, test = brute_force.imputed_train_test_split(clans)
        x, y = design_matrix(train), train.clan_type
        min_objective = brute_force.logistic_objective(
            x, y, brute_force.logistic(x, y, reg), reg
        )

        result = job(spark, awkward_dir).toPandas()

        coefficients = result.coefficient.to_numpy()
        assert list(result.term) == ["intercept", *PREDICTORS]
        assert result.objective[0] == pytest.approx(min_objective, rel=1e-3)
        assert result.objective[0] == pytest.approx(
            brute_force.logistic_objective(x, y, coefficients, reg), rel=1e-10
        )
        assert result.test_accuracy[0] == np.mean(
            (design_matrix(test) @ coefficients > 0) == test.clan_type
        )


class TestMultinomial:
    def test_probabilities_match_reference_fit(self, spark, awkward_dir, clans):
        splits = brute_force.imputed_train_test_split(clans)
        train, test = (split[split.raw_type.isin(CLAN_TYPES)] for split in splits)
        labels = [CLAN_TYPES.index(name) for name in train.raw_type]
        expected_probs = brute_force.multinomial_probabilities(
            design_matrix(train), labels, design_matrix(test)
        )

        result = training.fit_type_multiclass(spark, awkward_dir).collect()

        expected = zip(test[TAG], test.raw_type, *expected_probs.T)
        assert_rows([row[:5] for row in result], expected, tolerance=0.005)
        assert all(row.prediction == CLAN_TYPES[np.argmax(row[2:5])] for row in result)

    def test_probability_vector_includes_unseen_class(self, spark):
        df = create_local_dataframe(spark, zip([0, 1, 2, 3], "abab"), "x int, y string")
        [probabilities] = (
            Multinomial(("a", "b", "c")).fit(df, ["x"], "y").score(df).first()[2:3]
        )
        assert len(probabilities) == 3 and probabilities[2] < 0.001


class TestForest:
    def test_default_forest_is_at_least_as_accurate_as_logistic(
        self, spark, medium_dir
    ):
        train, test = brute_force.imputed_train_test_split(
            brute_force.typed_clans(medium_dir)
        )
        coefficients = brute_force.logistic(design_matrix(train), train.clan_type)

        scored = training.fit_forest(spark, medium_dir).toPandas()

        accuracy = np.mean(scored.label == scored.prediction)
        assert (
            np.mean((design_matrix(test) @ coefficients > 0) == test.clan_type)
            <= accuracy
            < 0.9
        )
        assert sorted(scored.label) == sorted(test.clan_type)
        assert list(scored.prediction) == list(scored.probability > 0.5)

    def test_large_forest_uses_configured_hyperparameters(
        self, spark, plain_dir, tmp_path
    ):
        scored = training.fit_forest_large(spark, plain_dir, str(tmp_path)).toPandas()
        assert load_forest_params(spark, tmp_path) == (150, {(10, 10_000)})
        assert 0.77 < np.mean(scored.label == scored.prediction) < 0.9

    def test_probabilities_are_independent_of_core_count(
        self, spark, medium_dir, tmp_path
    ):
        options = [f"--{name}={value}" for name, value in SMALL_FOREST.items()]
        options += ["--master=local[2]", f"--save={tmp_path}/two"]
        command = [sys.executable, "-m", "clanlens", "fit_forest", medium_dir, *options]
        subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)

        scored = training.fit_forest(spark, medium_dir, **SMALL_FOREST)

        assert rows_of(scored) == rows_of(spark.read.parquet(f"{tmp_path}/two"))

    def test_larger_forest_reuses_trees_of_smaller_forest(self, spark, monkeypatch):
        monkeypatch.setattr("clanlens.models.instances.ROWS_PER_TREE_TASK", 100)
        df = spark.range(250).selectExpr(
            "id % 40 AS x", "int(hash(id) % 9 + id % 40 > 20) AS y"
        )

        small, large = Forest.fit_together(
            [Forest(10, 3), Forest(25, 3)], df, ["x"], "y"
        )

        assert large.trees == 25 and large.groves[0] is small.groves[0]
        assert (
            len(
                {
                    subforest.toDebugString.split("\n", 1)[1]
                    for subforest in large.groves
                }
            )
            == 3
        )
        standalone = Forest(25, 3).fit(df.repartition(5), ["x"], "y")
        assert rows_of(large.score(df)) == rows_of(standalone.score(df))

    def test_categorical_forest_overfits_training_set(self, spark, small_dir):
        scored = training.fit_forest_categorical(spark, small_dir).toPandas()
        train_auc, test_auc = (
            roc_auc(scored[scored.split == split]) for split in ("train", "test")
        )
        assert len(scored) == read_raw_clans(spark, small_dir).count()
        assert train_auc > 0.95 and 0.6 < test_auc < 0.9

    def test_bins_must_cover_every_category(self, spark, plain_dir):
        with pytest.raises(
            ValueError, match="200 bins do not cover .* clan_points_index"
        ):
            training.fit_forest_categorical(spark, plain_dir, bins=200)

    def test_reloaded_forest_reproduces_scores_from_raw_rows(
        self, spark, awkward_dir, tmp_path
    ):
        scored = training.fit_forest(spark, awkward_dir, str(tmp_path), **SMALL_FOREST)
        loaded_model = TrainedModel.load(TableStore(spark, tmp_path))
        rescored = loaded_model.score(read_raw_clans(spark, awkward_dir))
        assert set(rows_of(scored[TAG, "probability"])) < set(
            rows_of(rescored[TAG, "probability"])
        )

    def test_holdout_labels_do_not_leak_into_probabilities(self, spark, tmp_path):
        rows = [made_up.clan(number) for number in range(200)]
        add_rows(tmp_path / "first", "clans", rows)
        first = rows_of(training.fit_forest(spark, tmp_path / "first", **SMALL_FOREST))
        test_tags = {row[0] for row in first}
        relabeled = [
            row | {"clan_type": "open"} if row[TAG] in test_tags else row
            for row in rows
        ]
        add_rows(tmp_path / "second", "clans", relabeled[::-1])

        second = rows_of(
            training.fit_forest(spark, tmp_path / "second", **SMALL_FOREST)
        )

        assert [row[2] for row in second] == [row[2] for row in first]

    def test_feature_importance_ranks_informative_feature_first(self, spark, tmp_path):
        add_rows(tmp_path, "clans", map(made_up.clan, range(400)))
        ranking = rows_of(
            training.forest_feature_importance(spark, tmp_path, **SMALL_FOREST)
        )
        assert ranking[0][:2] == (1, "required_trophies")
        assert {row[1] for row in ranking} == set(PREDICTORS)
        assert sum(row[2] for row in ranking) == pytest.approx(1)
