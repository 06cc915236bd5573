import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql.functions import spark_partition_id

from clanlens.models.segments import assign_segments
from clanlens.plans.insights import clan_segments
from clanlens.schema import MEASURES, MEMBER_TROPHIES, TAG
from tests import brute_force, made_up
from tests.support import add_rows, run_sql


def test_segments_are_compact_converged_and_ordered(spark, small_dir, tmp_path):
    rows = run_sql(small_dir, "FROM clans").to_pylist()
    add_rows(tmp_path, "clans", [row | {TAG: f"{i:05d}"} for i, row in enumerate(rows)])
    clans = brute_force.typed_clans(tmp_path).sort_values(TAG)
    imputed = clans.fillna(brute_force.fills(clans))[list(MEASURES)]
    points = ((imputed - imputed.mean()) / imputed.std()).to_numpy()

    result = clan_segments(spark, tmp_path).toPandas().sort_values(TAG)

    segment_ids = result.segment.to_numpy()
    centroids = np.array([points[segment_ids == i].mean(axis=0) for i in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert result.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(points)), segment_ids]
    )
    assert np.mean(distances.argmin(axis=1) == segment_ids) >= 0.99
    assert (result.distance**2).sum() <= 0.55 * (points**2).sum()
    assert result.groupby("segment")[MEMBER_TROPHIES].mean().is_monotonic_increasing


def test_empty_input_returns_no_segments(spark, tmp_path):
    add_rows(tmp_path, "clans", [])
    assert clan_segments(spark, tmp_path).isEmpty()


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_up_to_k_distinct_points_get_separate_segments(spark, tmp_path, distinct):
    add_rows(
        tmp_path,
        "clans",
        [*map(made_up.clan, range(distinct)), *[made_up.clan(0)] * 200],
    )
    result = clan_segments(spark, tmp_path).toPandas()
    assert sorted(result.segment.unique()) == list(range(distinct))
    assert result.distance.max() == pytest.approx(0, abs=1e-9)


def test_large_partition_is_split_before_caching_vectors(spark, monkeypatch):
    original_fit, partition_sizes = KMeans.fit, []

    def spy_fit(kmeans, vectors_df):
        partition_sizes.extend(
            n for _, n in vectors_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_fit(kmeans, vectors_df)

    monkeypatch.setattr(KMeans, "fit", spy_fit)
    monkeypatch.setattr("clanlens.models.segments.POINTS_PER_TASK", 100)
    points_df = spark.range(0, 2000, 1, 1).selectExpr("double(id % 5) AS x")

    result = assign_segments(points_df, ["x"], "x")

    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= 100
    assert result.where("segment = x AND distance = 0").count() == 2000
