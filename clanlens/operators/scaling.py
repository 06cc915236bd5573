"""Z-score standardization using the mean and sample standard deviation of the training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, stddev_samp

from clanlens.functions.columns import z_score
from clanlens.operators.imputation import FillValues, compute_imputation_impact
from clanlens.operators.reshaping import aggregate_columns
from clanlens.spec import Z_SCORE_SUFFIX, TableSpec


@dataclass(frozen=True)
class Scaling:
    """A fitted standard scaler holding each column's mean and sample standard deviation.

    It scales individual columns rather than an assembled vector, because centring a sparse vector
    would make it dense.
    """

    spreads: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute the mean and sample standard deviation of numeric columns in one pass."""
        rows = aggregate_columns(df, columns, mean=avg, deviation=stddev_samp).collect()
        return cls({name: (mean, stddev) for name, mean, stddev in rows})

    @property
    def output_columns(self) -> list[str]:
        """The columns that `transform` adds."""
        return [name + Z_SCORE_SUFFIX for name in self.spreads]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_z``. It is 0 if the fitted column was constant or had under two values."""
        z_scores = [z_score(name, *stats) for name, stats in self.spreads.items()]
        return df.withColumns(dict(zip(self.output_columns, z_scores)))


def compute_fills_and_scaling(
    raw_df: DataFrame, spec: TableSpec
) -> tuple[FillValues, Scaling]:
    """Compute fill values and post-imputation scaling for a raw table in a single pass."""
    stats = {
        row.column_name: row
        for row in compute_imputation_impact(raw_df, spec).collect()
    }
    fill_values = {name: stats[name].fill_value for name in spec.columns}
    scaling_params = {
        name: (stats[name].mean_after, stats[name].stddev_after)
        for name in spec.columns
    }
    return fill_values, Scaling(scaling_params)
