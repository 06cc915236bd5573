import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

from clanlens.operators import metrics
from clanlens.operators.bootstrap import bootstrap_intervals, resample_cells
from clanlens.operators.curves import compute_auc_metrics
from clanlens.plans.evaluation import bootstrap_metric_intervals
from clanlens.sources.tables import create_local_dataframe
from tests import brute_force
from tests.support import assert_rows, rows_of, run_sql


def test_metrics_for_known_confusion_matrix(spark):
    rows = (
        [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2 + [(None, 1), (1, None)]
    )
    summary_df = metrics.classification_summary(
        create_local_dataframe(spark, rows, "label int, prediction int")
    )
    assert_rows(
        summary_df, [(10, 2, 5, 1, 2, 2, 0.7, 0.690110, 0.7, 0.6)], tolerance=1e-6
    )


def test_empty_input_returns_zero_counts_and_null_metrics(spark):
    summary_df = metrics.classification_summary(
        create_local_dataframe(spark, [], "label int, prediction int")
    )
    assert_rows(summary_df, [(0, 0, 0, 0, 0, 0, None, None, None, None)])


def test_metrics_match_mllib(spark):
    scored_df = spark.range(500).selectExpr(
        "double(id % 4) AS label",
        "double(if(id % 3 = 0, id % 5, id % 4)) AS prediction",
    )
    classification_metrics = metrics.classification_summary(scored_df).first()
    regression_metrics = metrics.regression_summary(scored_df).first()

    for column, name in zip(
        metrics.CLASS_METRICS, ("accuracy", "f1", "weightedRecall")
    ):
        expected = MulticlassClassificationEvaluator(metricName=name).evaluate(
            scored_df
        )
        assert classification_metrics[column] == pytest.approx(expected)
    for name in ("rmse", "mae", "r2"):
        assert regression_metrics[name] == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(scored_df)
        )


def test_models_without_common_keys_are_still_listed(spark):
    rows = [("a", "x", 1, 1, 1), ("b", "y", 2, 0, 0)]
    scored_df = create_local_dataframe(
        spark, rows, "model string, key string, at int, label int, prediction int"
    )
    comparison_df = metrics.compare_models(
        scored_df, "model", "key", ["at"], ["accuracy"]
    )
    assert_rows(comparison_df, [("a", 0, "accuracy", None), ("b", 0, "accuracy", None)])


def test_auc_metrics_are_null_for_single_class(spark):
    scores_df = create_local_dataframe(
        spark, [(True, 0.2), (True, 0.9)], "is_positive boolean, score double"
    )
    assert_rows(compute_auc_metrics(scores_df), [(2, 0, None, None)])


def test_bootstrap_intervals_match_row_resampling_and_are_deterministic(
    spark, awkward_dir
):
    scores = run_sql(awkward_dir, "FROM type_scores").to_pandas()
    valid_scores = scores.dropna(subset=["label", "prediction"])
    metric_fns = {
        "accuracy": lambda a, b: np.mean(a == b),
        "weighted_f1": brute_force.weighted_f1,
    }
    rng = np.random.default_rng(1)

    intervals = rows_of(bootstrap_metric_intervals(spark, awkward_dir))

    assert len(intervals) == 2 * valid_scores.model_name.nunique()
    assert rows_of(bootstrap_metric_intervals(spark, awkward_dir)) == intervals
    for model, metric, n, value, low, high in intervals:
        pairs = valid_scores[valid_scores.model_name == model][
            ["label", "prediction"]
        ].to_numpy()
        estimates = [
            metric_fns[metric](*rng.choice(pairs, len(pairs)).T) for _ in range(3000)
        ]
        bounds = np.percentile(estimates, [2.5, 97.5])
        assert (n, value) == (len(pairs), pytest.approx(metric_fns[metric](*pairs.T)))
        assert [low, high] == pytest.approx(
            bounds, abs=0.1 * (bounds[1] - bounds[0]) + 1 / n
        )


def test_single_row_has_zero_width_interval(spark):
    intervals_df = bootstrap_intervals(
        create_local_dataframe(spark, [(3, 3)], "label int, prediction int")
    )
    assert_rows(
        intervals_df,
        [("accuracy", 1, 1.0, 1.0, 1.0), ("weighted_f1", 1, 1.0, 1.0, 1.0)],
    )


def test_blockwise_resampling_preserves_multinomial_distribution(spark):
    cells_df = spark.range(9).selectExpr(
        "id div 3 AS label", "id % 3 AS prediction", "10 + id AS n"
    )
    samples = resample_cells(
        cells_df, [], resamples=2000, seed=1, cells_per_task=2
    ).toPandas()
    first_cell_counts = samples[(samples.label == 0) & (samples.prediction == 0)].n

    assert set(samples.groupby("resample").n.sum()) == {126}
    assert first_cell_counts.mean() == pytest.approx(10, rel=0.03)
    assert first_cell_counts.var() == pytest.approx(10 * (1 - 10 / 126), rel=0.15)
