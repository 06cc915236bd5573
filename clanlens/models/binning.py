"""Quantile binning of features, and encoding of training rows as blocks of bin indices."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc, broadcast, explode, lit

from clanlens.functions.batches import array_columns
from clanlens.functions.columns import column, double_array, quoted
from clanlens.models.instances import repartition_by_content
from clanlens.operators.profiling import histogram
from clanlens.operators.ranking import add_running_totals
from clanlens.operators.reshaping import COLUMN_NAME, VALUE
from clanlens.runtime import materialize, register_pickle_by_value
from clanlens.sources.tables import create_local_dataframe

register_pickle_by_value(__name__)

# Ascending bin edges for each feature. A value equal to an edge falls in the lower bin.
Edges = tuple[np.ndarray, ...]

# Block ID, bin indices with shape (n_features, n_rows), and labels.
Block = tuple[int, np.ndarray, np.ndarray]

# Maximum distinct values, across all features, for collecting the full histogram to the driver.
MAX_COLLECTED_VALUES = 500_000


def fit_bin_edges(
    df: DataFrame,
    features: Sequence[str],
    max_bins: int,
    categories: Mapping[str, int] | None = None,
) -> Edges:
    """Compute edges for up to ``max_bins`` quantile bins per feature from exact value counts.

    A feature with at most ``max_bins`` distinct values gets one bin per value. ``categories`` maps
    categorical features to their cardinality ``n``. Each gets one bin per value in ``range(n)``,
    plus an overflow bin for larger values.
    """
    if max_bins < 2:
        raise ValueError("A feature needs at least two bins")
    edges = {name: np.arange(size) + 0.5 for name, size in (categories or {}).items()}
    numeric_features = [name for name in features if name not in edges]
    if numeric_features:
        edges |= zip(numeric_features, _quantile_edges(df, numeric_features, max_bins))
    return tuple(edges[name] for name in features)


def bin_counts(edges: Edges) -> np.ndarray:
    """Return the number of bins for each feature."""
    return np.array([len(feature_edges) + 1 for feature_edges in edges])


@contextmanager
def binned_blocks(
    train: DataFrame,
    n_rows: int,
    features: Sequence[str],
    label: str,
    edges: Edges,
    classes: bool,
) -> Iterator[RDD]:
    """Cache the rows as one `Block` per partition. If ``classes`` is true, labels must be 0 or 1.

    Blocks have bounded size and depend only on the data, not on its partitioning or the cluster.
    Trees sample rows by position, so each block is sorted by its features and label.
    """
    if not n_rows:
        raise ValueError("Cannot fit: there are no training rows")
    label_dtype = np.uint8 if classes else np.float64

    def encode_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        non_empty = list(filter(len, batches))
        if not non_empty:
            return
        points, counts = pa.Table.from_batches(non_empty).columns
        columns = map(np.concatenate, zip(*map(array_columns, points.chunks)))
        (*feature_values, label_values), ranks = zip(*map(_dense_rank, columns))
        if classes and not np.isin(label_values, (0, 1)).all():
            raise ValueError("Labels must be 0 or 1")
        order = _lexicographic_order(ranks)
        order = order.repeat(counts.to_numpy().take(order))
        codes = np.empty((len(edges), len(order)), _bin_dtype(edges))
        for feature_codes, feature_edges, distinct, rank in zip(
            codes, edges, feature_values, ranks
        ):
            feature_codes[:] = feature_edges.searchsorted(distinct).take(
                rank.take(order)
            )
        labels = label_values.astype(label_dtype).take(ranks[-1].take(order))
        yield pa.record_batch(
            [[codes.tobytes()], [labels.tobytes()]], ["codes", "labels"]
        )

    def decode_block(
        partition_id: int, records: Iterator[tuple[bytes, bytes]]
    ) -> Iterator[Block]:
        for codes, labels in records:
            bin_indices = np.frombuffer(codes, _bin_dtype(edges)).reshape(
                len(edges), -1
            )
            yield partition_id, bin_indices, np.frombuffer(labels, label_dtype)

    partitioned_df = repartition_by_content(
        train.select(*map(quoted, [*features, label])), n_rows
    )
    points_df = partitioned_df.select(
        double_array([*features, label]).alias("points"), "_copies"
    )
    encoded_df = points_df.mapInArrow(encode_block, "codes binary, labels binary")
    blocks = encoded_df.rdd.mapPartitionsWithIndex(decode_block).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        blocks.count()
        yield blocks
    finally:
        blocks.unpersist()


def binned_score(
    features: Sequence[str], edges: Edges, score_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Return a column that applies ``score_fn`` to bin indices of shape (n_features, n_rows)."""

    @arrow_udf("double")
    def score_batch(points: pa.Array) -> pa.Array:
        return pa.array(score_fn(_bin_points(points, edges)), pa.float64())

    return score_batch(double_array(features))


def binned_scores(
    features: Sequence[str],
    edges: Edges,
    score_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
) -> Column:
    """Like `binned_score`, but return an array of scores per row."""

    @arrow_udf("array<double>")
    def score_batch(points: pa.Array) -> pa.Array:
        scores = np.column_stack(score_fn(_bin_points(points, edges)))
        offsets = np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1]
        return pa.ListArray.from_arrays(offsets, scores.ravel())

    return score_batch(double_array(features))


def _dense_rank(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a column's sorted distinct values and each row's zero-based dense rank."""
    if not np.isfinite(values).all():
        raise ValueError("Features and labels must not be null, NaN or infinite")
    encoded = pa.array(values).dictionary_encode()
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    ranks = ranks.astype(np.min_scalar_type(len(distinct)))
    return distinct, ranks.take(encoded.indices.to_numpy())


def _lexicographic_order(ranks: Sequence[np.ndarray]) -> np.ndarray:
    """Return indices that sort the rows lexicographically, packing columns into one integer key."""
    keys = np.zeros(len(ranks[0]), np.int64)
    key_range = 1
    for rank in ranks:
        cardinality = int(rank.max()) + 1
        if key_range * cardinality >= 2**63:
            keys, key_range = np.unique(keys, return_inverse=True)[1], len(keys)
        keys *= cardinality
        keys += rank
        key_range *= cardinality
    return keys.argsort()


def _bin_points(points: pa.Array, edges: Edges) -> np.ndarray:
    values = points.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(edges))
    return _bin_indices(values.T, edges)


def _bin_dtype(edges: Edges) -> np.dtype:
    return np.min_scalar_type(max(map(len, edges)))


def _bin_indices(columns: Sequence[np.ndarray], edges: Edges) -> np.ndarray:
    indices = [
        feature_edges.searchsorted(values)
        for feature_edges, values in zip(edges, columns)
    ]
    return np.array(indices, _bin_dtype(edges))


def _quantile_edges(
    df: DataFrame, features: Sequence[str], max_bins: int
) -> list[np.ndarray]:
    """Compute bin edges at midpoints between adjacent values, from a single-pass histogram."""
    features_df = df.select(
        *(
            column(name).cast("double").alias(f"_{index}")
            for index, name in enumerate(features)
        )
    )
    counts = materialize(histogram(features_df))
    if counts.count() > MAX_COLLECTED_VALUES:
        edges = _high_cardinality_edges(counts, max_bins)
    else:
        edges = {
            name: _low_cardinality_edges(*hist, max_bins)
            for name, hist in _collect_by_column(counts).items()
        }
    return [edges.get(name, np.empty(0)) for name in features_df.columns]


def _low_cardinality_edges(
    values: np.ndarray, counts: np.ndarray, max_bins: int
) -> np.ndarray:
    """Compute one column's bin edges from its sorted distinct values and their counts."""
    upper_indices = np.arange(1, len(values))
    if len(values) > max_bins:
        value_quantiles = ((2 * counts.cumsum() - counts) * max_bins - 1) // (
            2 * counts.sum()
        )
        quantiles, first_indices = np.unique(value_quantiles[1:], return_index=True)
        starts = _bin_starts(quantiles, first_indices + 1)
        upper_indices = starts[starts < len(values)]
    return (values[upper_indices - 1] + values[upper_indices]) / 2


def _high_cardinality_edges(counts: DataFrame, max_bins: int) -> dict[str, np.ndarray]:
    """Compute all columns' edges from a histogram of any size, collecting only boundary values."""
    counts = counts.withColumn("place", lit(1))
    totals = add_running_totals(counts, [COLUMN_NAME], [asc(VALUE)], ["n", "place"])
    quantile_expr = f"((2 * running_n - n) * {int(max_bins)} - 1) div (2 * total_n)"
    ranked = totals.selectExpr(
        COLUMN_NAME,
        VALUE,
        "running_place - 1 AS place",
        f"if(total_place <= {int(max_bins)}, running_place - 1, {quantile_expr}) AS quantile",
    )
    first_ranks = (
        ranked.where("place > 0").groupBy(COLUMN_NAME, "quantile").agg(F.min("place"))
    )
    starts = {
        name: _bin_starts(*arrays)
        for name, arrays in _collect_by_column(first_ranks).items()
    }

    edge_ranks = [
        (name, np.union1d(ranks - 1, ranks).tolist()) for name, ranks in starts.items()
    ]
    lookup = create_local_dataframe(
        counts.sparkSession, edge_ranks, f"{COLUMN_NAME} string, places array<bigint>"
    )
    lookup = broadcast(lookup.select(COLUMN_NAME, explode("places").alias("place")))
    boundary_values = ranked.join(lookup, [COLUMN_NAME, "place"]).select(
        COLUMN_NAME, "place", VALUE
    )
    edges = {}
    for name, (ranks, values) in _collect_by_column(boundary_values).items():
        upper_indices = ranks.searchsorted(starts[name][starts[name] <= ranks[-1]])
        edges[name] = (values[upper_indices - 1] + values[upper_indices]) / 2
    return edges


def _bin_starts(quantiles: np.ndarray, first_ranks: np.ndarray) -> np.ndarray:
    """Return the dense rank at which each bin after the first starts.

    If one value spans several quantiles, its unused bins are reassigned to subsequent values.
    """
    bin_ids = np.arange(1, quantiles[-1] + 1)
    return bin_ids + np.maximum.accumulate(
        first_ranks[quantiles.searchsorted(bin_ids)] - bin_ids
    )


def _collect_by_column(df: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """Collect (column_name, key, value) rows into per-column key and value arrays, sorted by key."""
    _, key_col, value_col = df.columns
    groups = df.toArrow().to_pandas().sort_values(key_col).groupby(COLUMN_NAME)
    return {
        name: (rows[key_col].to_numpy(), rows[value_col].to_numpy())
        for name, rows in groups
    }
