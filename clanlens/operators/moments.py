"""Centred sums of products: sufficient statistics for correlations and linear models.

The statistics are computed per group, such as a fold, in a single pass. They can be merged across
groups and batches, and they track missing values, so any fill values can be applied afterwards.
Cross-validation with per-fold imputation therefore scans the table only once.

Products are mean-centred to avoid losing precision on large values. A variance is exactly zero if
and only if all values are equal.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from clanlens.functions.batches import array_columns
from clanlens.functions.columns import double_array
from clanlens.operators.imputation import FillValues, fill_value_from_mean
from clanlens.spec import TableSpec

# Pickle this module's helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NUM_STATS = 5
# Per-task results are merged into this many buckets to bound the data collected to the driver.
_NUM_SALT_BUCKETS = 32
_PARTIAL_SCHEMA = "key int, n bigint, figures array<double>"


@dataclass(frozen=True)
class Scatter:
    """Row count, means and population covariance matrix of columns with no missing values."""

    columns: tuple[str, ...]
    n: int
    means: np.ndarray
    covariance: np.ndarray

    def select(self, columns: Sequence[str]) -> "Scatter":
        """Return the statistics for a subset of the columns, in the given order."""
        indices = [self.columns.index(name) for name in columns]
        return Scatter(
            tuple(columns),
            self.n,
            self.means[indices],
            self.covariance[np.ix_(indices, indices)],
        )

    def mean(self, name: str) -> float | None:
        """Return a column's mean, or None if it has no values."""
        mean = float(self.means[self.columns.index(name)])
        return mean if self.n and not np.isnan(mean) else None

    def deviation(self, name: str, sample: bool = False) -> float:
        """Return the population or sample standard deviation, or 0 for fewer than two rows."""
        i = self.columns.index(name)
        correction = self.n / (self.n - 1) if sample and self.n > 1 else 1
        return float(np.sqrt(self.covariance[i, i] * correction))


@dataclass(frozen=True)
class Moments:
    """Pairwise-complete statistics, computed over the rows where neither column is missing.

    ``figures`` stacks five square matrices. For columns a and b, they hold the count of such rows,
    the sum and mean of a over those rows, and the centred sums of a * a and a * b.
    """

    columns: tuple[str, ...]
    n: int
    figures: np.ndarray

    @classmethod
    def total(cls, columns: Sequence[str], partials: Iterable["Moments"]) -> "Moments":
        """Merge partial moments into one result. ``partials`` may be empty."""
        return sum(
            partials,
            cls(tuple(columns), 0, np.zeros((_NUM_STATS, len(columns), len(columns)))),
        )

    @classmethod
    def from_list(cls, columns: Sequence[str], values: Sequence[float]) -> "Moments":
        """Deserialize moments from the output of `to_list`."""
        stats = np.reshape(values[1:], (_NUM_STATS, len(columns), len(columns)))
        return cls(tuple(columns), int(values[0]), stats)

    def to_list(self) -> list[float]:
        """Serialize the row count and statistics to a flat list for storage."""
        return [float(self.n), *self.figures.ravel().tolist()]

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.columns, self.n + other.n, _merge_stats(self.figures, other.figures)
        )

    def mean(self, name: str) -> float | None:
        """Return the mean of a column's non-missing values, or None if it has none."""
        i = self.columns.index(name)
        count, total = self.figures[:2, i, i]
        return float(total / count) if count else None

    def fills(self, spec: TableSpec) -> FillValues:
        """Return the fill values that the cleaning step would compute from these rows."""
        return {
            name: fill_value_from_mean(spec, name, self.mean(name))
            for name in self.columns
        }

    def correlation(self, col_a: str, col_b: str) -> tuple[int, float | None]:
        """Return the pairwise-complete count and Pearson's r (None if a column is constant)."""
        a = self.columns.index(col_a)
        b = self.columns.index(col_b)
        counts, _, _, squares, products = self.figures
        scale = np.sqrt(squares[a, b]) * np.sqrt(squares[b, a])
        return int(counts[a, b]), (
            float(np.clip(products[a, b] / scale, -1, 1)) if scale else None
        )

    def scatter(self, fill_values: FillValues | None = None) -> Scatter:
        """Compute means and covariances after imputation. Fill values default to column means."""
        counts, _, means, _, products = self.figures
        n = max(self.n, 1)
        n_present = counts.diagonal()
        observed_mean = means.diagonal()
        fill_by_column = dict(
            zip(self.columns, np.where(n_present, observed_mean, np.nan))
        ) | dict(fill_values or {})
        fill = np.array([fill_by_column[name] for name in self.columns], float)
        is_undefined = np.isnan(fill)
        fill = np.nan_to_num(fill)
        imputed_mean = observed_mean + (fill - observed_mean) * (1 - n_present / n)

        # For each pair, sum over rows with both values, only the first, only the second or neither.
        offsets = means - imputed_mean[:, None]
        fill_offset = fill - imputed_mean
        both = products + counts * offsets * offsets.T
        only_first = (
            (counts * offsets).diagonal()[:, None] - counts * offsets
        ) * fill_offset
        neither = (self.n - n_present[:, None] - n_present + counts) * np.outer(
            fill_offset, fill_offset
        )
        covariance = (both + only_first + only_first.T + neither) / n
        return Scatter(
            self.columns,
            self.n,
            np.where(is_undefined, np.nan, imputed_mean),
            covariance,
        )


def collect_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of numeric columns, treating null and NaN as missing."""
    return Moments.total(columns, moments_by_group(df, columns, lit(0)).values())


def moments_by_group(
    df: DataFrame, columns: Sequence[str], group_key: Column
) -> dict[int | None, Moments]:
    """Compute moments for each value of ``group_key``, a low-cardinality nullable integer.

    Each task reduces its Arrow batches with matrix operations, which is far cheaper than hundreds
    of SQL aggregates.
    """
    columns = tuple(columns)
    shape = (_NUM_STATS, len(columns), len(columns))

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in filter(len, batches):
            encoded_keys = batch.column(0).dictionary_encode(null_encoding="encode")
            matrix = np.ascontiguousarray(array_columns(batch.column(1)))
            for code, key in enumerate(encoded_keys.dictionary.to_pylist()):
                values = matrix.compress(
                    encoded_keys.indices.to_numpy() == code, axis=1
                )
                yield key, values.shape[1], _compute_pairwise_stats(values)

    def deserialize_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            stats = batch["figures"].flatten().to_numpy().reshape(-1, *shape)
            yield from zip(batch["key"].to_pylist(), batch["n"].to_pylist(), stats)

    partials_df = (
        df.select(
            group_key.cast("int").alias("_group"),
            double_array(columns).alias("_values"),
        )
        .mapInArrow(
            lambda batches: _merge_stats_by_key(compute_partials(batches)),
            _PARTIAL_SCHEMA,
        )
        .withColumn("task", spark_partition_id())
        .repartition(col("task") % _NUM_SALT_BUCKETS)
        .sortWithinPartitions("task")
        .mapInArrow(
            lambda batches: _merge_stats_by_key(deserialize_partials(batches)),
            _PARTIAL_SCHEMA,
        )
    )
    partials_by_key: dict[int | None, list[Moments]] = {}
    for key, n, stats in deserialize_partials(partials_df.toArrow().to_batches()):
        partials_by_key.setdefault(key, []).append(Moments(columns, n, stats))
    return {
        key: Moments.total(columns, partials)
        for key, partials in partials_by_key.items()
    }


def _compute_pairwise_stats(values: np.ndarray) -> np.ndarray:
    """Compute pairwise statistics for an (n_columns, n_rows) matrix where NaN means missing."""
    is_present = ~np.isnan(values)
    if is_present.all():
        return _compute_complete_pairwise_stats(values)
    stats = np.zeros((_NUM_STATS, len(values), len(values)))
    for b, b_values in enumerate(values):
        both_present = is_present & is_present[b]
        count = both_present.sum(axis=1)
        first_index = both_present.argmax(axis=1, keepdims=True)
        # Shift each column by one of its values, so constants are exactly zero and the rest small.
        origin = np.take_along_axis(values, first_index, axis=1)
        x = np.where(both_present, values - origin, 0)
        y = np.where(both_present, b_values - b_values[first_index], 0)
        origin = np.where(count, origin[:, 0], 0)
        shifted_sum = x.sum(axis=1)
        shifted_mean = shifted_sum / np.maximum(count, 1)
        squares = np.einsum("ar,ar->a", x, x) - shifted_mean * shifted_sum
        products = np.einsum("ar,ar->a", x, y) - shifted_mean * y.sum(axis=1)
        stats[:, :, b] = (
            count,
            origin * count + shifted_sum,
            origin + shifted_mean,
            squares,
            products,
        )
    return stats


def _compute_complete_pairwise_stats(values: np.ndarray) -> np.ndarray:
    """Compute pairwise statistics with a single matrix product when no values are missing."""
    n, origin = values.shape[1], values[:, :1]
    x = values - origin
    shifted_sum = x.sum(axis=1, keepdims=True)
    products = x @ x.T - shifted_sum / n * shifted_sum.T
    column_stats = (
        origin * n + shifted_sum,
        origin + shifted_sum / n,
        products.diagonal()[:, None],
    )
    return np.array(np.broadcast_arrays(n, *column_stats, products))


def _merge_stats(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sets of statistics using the parallel update of Chan, Golub and LeVeque."""
    count, total, _, squares, products = left + right
    right_weight = right[0] / np.maximum(count, 1)
    delta = right[2] - left[2]
    weighted_delta = left[0] * right_weight * delta
    mean = left[2] + right_weight * delta
    return np.array(
        [
            count,
            total,
            mean,
            squares + weighted_delta * delta,
            products + weighted_delta * delta.T,
        ]
    )


def _merge_stats_by_key(partials: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for key, n, stats in partials:
        acc_n, acc_stats = totals.get(key, (0, np.zeros_like(stats)))
        totals[key] = acc_n + n, _merge_stats(acc_stats, stats)
    for key, (n, stats) in totals.items():
        row = [pa.array([key], pa.int32()), pa.array([n]), pa.array([stats.ravel()])]
        yield pa.record_batch(row, ["key", "n", "figures"])
