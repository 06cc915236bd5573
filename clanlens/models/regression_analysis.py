"""Exploratory least-squares analysis: feature selection, effect sizes and per-group fits."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_pop
from pyspark.sql.types import ArrayType, DoubleType

from clanlens.functions.columns import column
from clanlens.models.linear import INTERCEPT, RANK_TOLERANCE, Linear, LinearModel
from clanlens.operators.cleaning import drop_null_rows
from clanlens.operators.moments import Scatter

# Errors within this relative tolerance of the minimum count as ties.
_TIE_TOLERANCE = 1e-9


class Effect(NamedTuple):
    """A feature's standardised coefficient, standard error and variance inflation factor (VIF)."""

    effect: float | None = None
    std_error: float | None = None
    inflation: float | None = None


def forward_selection(
    scatter: Scatter, features: Sequence[str], target: str
) -> list[LinearModel]:
    """Return one model per step, each appending the feature that reduces RMSE the most.

    Ties go to the feature listed first.
    """
    steps: list[LinearModel] = []
    selected: tuple[str, ...] = ()
    while remaining := [name for name in features if name not in selected]:
        models = [
            Linear().solve(scatter, [*selected, name], target) for name in remaining
        ]
        errors = np.array([model.rmse(scatter, target) for model in models])
        steps.append(models[np.argmax(errors <= errors.min() * (1 + _TIE_TOLERANCE))])
        selected = steps[-1].features
    return steps


def standardized_effects(
    scatter: Scatter, features: Sequence[str], target: str
) -> dict[str, Effect]:
    """Compute each feature's standardised effect on the target, controlling for the others.

    Constant features are excluded from the fit and get an empty `Effect`. If the target is
    constant, every `Effect` is empty.
    """
    effects = dict.fromkeys(features, Effect())
    non_constant = [name for name in features if scatter.deviation(name)]
    if not non_constant or not scatter.deviation(target):
        return effects
    covariance = scatter.select([*non_constant, target]).covariance
    stddevs = np.sqrt(covariance.diagonal())
    correlation = covariance / np.outer(stddevs, stddevs)
    inverse = np.linalg.pinv(correlation[:-1, :-1], RANK_TOLERANCE, hermitian=True)
    slopes = inverse @ correlation[:-1, -1]
    residual_var = max(1 - slopes @ correlation[:-1, -1], 0.0)
    dof = scatter.n - len(non_constant) - 1
    for name, slope, vif in zip(
        non_constant, slopes.tolist(), inverse.diagonal().tolist()
    ):
        std_error = float(np.sqrt(residual_var * vif / dof)) if dof > 0 else None
        effects[name] = Effect(slope, std_error, vif)
    return effects


def fit_by_group(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    min_rows: int = 1,
) -> DataFrame:
    """Fit a least-squares model per group and return (keys..., n, intercept, slopes, rmse).

    Rows with a null feature or target are dropped. Each group is reduced to its covariances by a
    native aggregation, so this scales to any size and number of groups.
    """
    value_cols = [column(name) for name in (*features, target)]
    n_cols = len(value_cols)
    pairs = [(min(i, j), max(i, j)) for i in range(n_cols) for j in range(n_cols)]
    group_stats_df = (
        drop_null_rows(df, [*features, target])
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            array(*map(avg, value_cols)).alias("means"),
            array(*(covar_pop(value_cols[i], value_cols[j]) for i, j in pairs)).alias(
                "covariance"
            ),
        )
        .filter(col("n") >= min_rows)
    )
    schema = group_stats_df.select(*keys, "n").schema
    schema = schema.add(INTERCEPT, "double").add("slopes", ArrayType(DoubleType()))
    schema = schema.add("rmse", "double")
    output_names = schema.names

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = batch["means"].flatten().to_numpy().reshape(-1, n_cols)
            covariance = (
                batch["covariance"].flatten().to_numpy().reshape(-1, n_cols, n_cols)
            )
            cov_xx = covariance[:, :-1, :-1]
            cov_xy = covariance[:, :-1, -1]
            stddevs = np.sqrt(cov_xx.diagonal(axis1=1, axis2=2))
            scale = 1 / np.where(stddevs > 0, stddevs, np.inf)
            inverse = np.linalg.pinv(
                np.einsum("ga,gab,gb->gab", scale, cov_xx, scale), RANK_TOLERANCE
            )
            slopes = np.einsum("ga,gab,gb->ga", scale, inverse, scale * cov_xy)
            intercept = means[:, -1] - (slopes * means[:, :-1]).sum(axis=1)
            mse = covariance[:, -1, -1] - (slopes * cov_xy).sum(axis=1)
            mse[mse <= RANK_TOLERANCE * covariance[:, -1, -1]] = 0.0
            result_cols = [
                intercept,
                pa.array(list(slopes), pa.list_(pa.float64())),
                np.sqrt(mse),
            ]
            yield pa.record_batch([*batch.columns[:-2], *result_cols], output_names)

    return group_stats_df.mapInArrow(solve_batches, schema)
