"""Row segmentation with k-means clustering."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    expr,
    lit,
    spark_partition_id,
    sqrt,
)

from clanlens.functions.columns import column, quoted
from clanlens.functions.vectors import dense_vector
from clanlens.operators.splitting import SEED
from clanlens.operators.vectors import FEATURES

TOLERANCE = 1e-4

# Cached vectors are many times larger than their rows on disk, so scan partitions can be too large.
POINTS_PER_TASK = 400_000


def assign_segments(
    df: DataFrame,
    features: Sequence[str],
    order_by: str,
    n_segments: int = 5,
    tolerance: float = TOLERANCE,
    seed: int = SEED,
) -> DataFrame:
    """Add ``segment``, and ``distance``, the Euclidean distance to the segment's centroid.

    ``features`` should be z-scores, so that ``tolerance``, the convergence threshold for centroid
    movement, is in standard deviations. Segments are numbered from 0 by ascending mean of
    ``order_by``. There are fewer than ``n_segments`` if there are too few distinct points.
    """
    vectors_df = df.withColumn(FEATURES, dense_vector(features))
    # Use one initialisation step per centroid so that extreme outliers cannot dominate the
    # candidate centroids.
    kmeans = KMeans(
        k=n_segments,
        initSteps=n_segments,
        maxIter=300,
        tol=tolerance,
        seed=seed,
        predictionCol="_cluster",
    )
    clustered_df = kmeans.fit(_to_partitioned_vectors(df, features)).transform(
        vectors_df
    )

    cluster_stats_df = clustered_df.groupBy("_cluster").agg(
        avg(column(order_by)).alias("rank"),
        array(*(avg(column(name)) for name in features)).alias("centre"),
    )
    ranked = sorted(
        cluster_stats_df.collect(), key=lambda row: (row["rank"], row["centre"])
    )
    cluster_ids, centroids = (
        lit([row[name] for row in ranked]) for name in ("_cluster", "centre")
    )
    segment = array_position(cluster_ids, col("_cluster")).cast("int") - 1
    diff_exprs = [f"({quoted(name)} - _centre[{i}])" for i, name in enumerate(features)]
    return (
        clustered_df.withColumn("segment", segment)
        .withColumn("_centre", centroids[col("segment")])
        .withColumn(
            "distance", sqrt(expr(" + ".join(f"{d} * {d}" for d in diff_exprs)))
        )
        .drop(FEATURES, "_cluster", "_centre")
    )


def _to_partitioned_vectors(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble feature vectors, repartitioning if any partition exceeds `POINTS_PER_TASK` rows."""
    partition_sizes_df = df.groupBy(spark_partition_id()).count()
    n_rows, max_partition_rows = partition_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    features_df = df.select(*map(column, features))
    if n_rows and max_partition_rows > POINTS_PER_TASK:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        features_df = features_df.repartition(
            max(math.ceil(n_rows / POINTS_PER_TASK), parallelism)
        )
    return features_df.select(dense_vector(features).alias(FEATURES))
