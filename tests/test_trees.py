import numpy as np
import pytest

from clanlens.models.binning import bin_counts, fit_bin_edges
from clanlens.models.forest import Forest
from clanlens.models.trees import find_best_split
from clanlens.sources.tables import create_local_dataframe
from tests.support import count_spark_jobs, rows_of


def compute_gini_decrease(labels, right_mask):
    def weighted_gini(y):
        return 2 * len(y) * y.mean() * (1 - y.mean()) if len(y) else 0

    return (
        weighted_gini(labels)
        - weighted_gini(labels[right_mask])
        - weighted_gini(labels[~right_mask])
    )


@pytest.mark.parametrize("seed", range(5))
def test_best_threshold_and_subset_splits_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    bin_ids = rng.choice([0, 1, 2, 4, 5, 7], 80)
    labels = (rng.random(80) < rng.random(8)[bin_ids]).astype(float)
    histogram = [np.bincount(bin_ids).astype(float)], [np.bincount(bin_ids, labels)]

    _, threshold_split = find_best_split([0], *histogram)
    _, subset_split = find_best_split([0], *histogram, frozenset([0]))

    threshold_gains = [
        compute_gini_decrease(labels, bin_ids > threshold) for threshold in range(8)
    ]
    subset_gains = [
        compute_gini_decrease(labels, bitmask >> bin_ids & 1 == 1)
        for bitmask in range(256)
    ]
    assert (
        2 * threshold_split[0],
        threshold_gains[threshold_split[2]],
    ) == pytest.approx((max(threshold_gains),) * 2)
    assert (2 * subset_split[0], subset_gains[subset_split[3][0]]) == pytest.approx(
        (max(subset_gains),) * 2
    )


def test_bin_edges_are_exact_quantiles_and_skewed_columns_use_all_bins(
    spark, many_partitions
):
    df = spark.range(30_000).selectExpr(
        "id AS even", "greatest(id, 15000) AS heavy", "id % 3 AS few", "7 AS constant"
    )
    edges = fit_bin_edges(df, df.columns, 10_000)
    assert bin_counts(edges).tolist() == [10_000, 10_000, 3, 1]
    assert edges[0].tolist() == [start - 0.5 for start in range(3, 30_000, 3)]


def test_spark_job_count_does_not_scale_with_tree_count(spark):
    df = spark.range(400).selectExpr(
        "id AS x", "hash(id) AS z", "pmod(hash(id, 1), 2) AS y"
    )
    small_forest_jobs = count_spark_jobs(
        spark, lambda: Forest(10, 3).fit(df, ["x", "z"], "y")
    )
    large_forest_jobs = count_spark_jobs(
        spark, lambda: Forest(100, 3).fit(df, ["x", "z"], "y")
    )
    assert large_forest_jobs < 1.5 * small_forest_jobs


def test_merged_block_histograms_find_exact_threshold_among_thousands(
    spark, monkeypatch
):
    monkeypatch.setattr("clanlens.models.instances.ROWS_PER_TREE_TASK", 30_000)
    df = spark.range(100_000).selectExpr("id % 5000 AS x", "int(id % 5000 > 3216) AS y")
    scored_df = Forest(3, 1).fit(df, ["x"], "y").score(df)
    assert scored_df.filter("probability <> y").isEmpty()


def test_single_split_separates_any_subset_and_routes_unseen_categories_to_larger_child(
    spark,
):
    df = spark.range(9000).selectExpr("id % 300 AS x", "int(id % 3 > 0) AS y")
    model = Forest(3, 1, categories={"x": 300}).fit(df, ["x"], "y")
    unseen_df = create_local_dataframe(spark, [(300, 1)], "x bigint, y int")
    assert model.score(df.union(unseen_df)).filter("probability <> y").isEmpty()


@pytest.mark.parametrize("categories", [{}, {"x": 40}])
def test_truncated_deep_forest_matches_shallow_forest(spark, categories):
    df = spark.range(500).selectExpr(
        "id % 40 AS x", "id % 7 AS z", "pmod(hash(id), 2) AS y"
    )
    shallow, deep = (Forest(5, depth, categories=categories) for depth in (2, 4))

    truncated, _ = Forest.fit_together([shallow, deep], df, ["x", "z"], "y")

    assert rows_of(truncated.score(df)) == rows_of(
        shallow.fit(df, ["x", "z"], "y").score(df)
    )
