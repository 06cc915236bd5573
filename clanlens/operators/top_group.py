"""Feature effect sizes between top-percentile rows and the remaining rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from clanlens.functions.columns import column
from clanlens.operators.cleaning import to_typed_table
from clanlens.operators.imputation import (
    fill_missing,
    compute_fills_and_imputed_histogram,
)
from clanlens.operators.moments import Moments, Scatter, moments_by_group
from clanlens.operators.profiling import exact_percentiles
from clanlens.sources.tables import create_local_dataframe
from clanlens.spec import TableSpec

_SCHEMA = """target string, trait string, cutoff int, n_high bigint, mean_high double,
    mean_rest double, effect double"""


def compare_top_group(
    raw_df: DataFrame,
    spec: TableSpec,
    targets: Sequence[str],
    features: Sequence[str],
    percentile: int,
) -> DataFrame:
    """Compare cleaned feature means between rows at or above a target's percentile and the rest.

    Returns one row per target and feature. ``effect`` is the difference in means divided by the
    feature's overall sample standard deviation. One pass over the targets finds the cutoffs, and a
    second pass computes all comparisons.
    """
    target_fill_values, histogram_df = compute_fills_and_imputed_histogram(
        raw_df, spec.only(*targets)
    )
    percentile_rows = exact_percentiles(histogram_df, [percentile]).collect()
    cutoffs = dict.fromkeys(targets) | {
        name: value for name, _, value in percentile_rows
    }

    # The group key is a bitmask with one bit per target, set if the row is at or above its cutoff.
    target_bits = {target: 1 << i for i, target in enumerate(targets)}
    group_key = sum(
        when(column(name) >= cutoffs[name], target_bits[name]).otherwise(0)
        for name in targets
    )
    typed_df = fill_missing(
        to_typed_table(raw_df, spec.only(*features, *targets)), target_fill_values
    )
    group_moments = moments_by_group(typed_df, features, group_key)
    overall_moments = Moments.total(features, group_moments.values())
    fill_values = overall_moments.fills(spec)

    rows = []
    for target, bit in target_bits.items():
        top_moments = Moments.total(
            features, (group_moments[key] for key in group_moments if key & bit)
        )
        rest_moments = Moments.total(
            features, (group_moments[key] for key in group_moments if not key & bit)
        )
        stats = [
            moments.scatter(fill_values)
            for moments in (top_moments, rest_moments, overall_moments)
        ]
        rows += [
            (
                target,
                name,
                cutoffs[target],
                top_moments.n,
                *_compute_effect_size(name, *stats),
            )
            for name in features
        ]
    return create_local_dataframe(raw_df.sparkSession, rows, _SCHEMA)


def _compute_effect_size(
    feature: str, top_stats: Scatter, rest_stats: Scatter, overall_stats: Scatter
) -> tuple[float | None, ...]:
    top_mean = top_stats.mean(feature)
    rest_mean = rest_stats.mean(feature)
    stddev = overall_stats.deviation(feature, sample=True)
    if top_mean is None or rest_mean is None or not stddev:
        return top_mean, rest_mean, None
    return top_mean, rest_mean, (top_mean - rest_mean) / stddev
