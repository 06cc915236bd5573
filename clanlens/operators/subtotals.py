"""Counts, means and exact medians for every grouping set of a cube."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    count,
    expr,
    grouping,
    percentile,
    try_divide,
    when,
)

from clanlens.operators.ranking import add_running_totals

# Spark's exact percentile holds a group's distinct values in memory, so limit it to this many.
MAX_PERCENTILE_VALUES = 2**16


def compute_subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    means: Mapping[str, str],
    median: tuple[str, str],
    max_percentile_values: int = MAX_PERCENTILE_VALUES,
) -> DataFrame:
    """Return (grouped_by, dimensions..., n, means..., median) for the cube over ``dimensions``.

    ``means`` maps output names to input columns; ``median`` is one such pair for an integer column.
    ``grouped_by`` lists the grouping set, distinguishing a rolled-up dimension from a null value.

    Rows are pre-aggregated to a histogram of the median column, so the grouping sets expand that
    histogram rather than the full table. If the value range is wide, medians are computed from
    distributed running totals.
    """
    median_name, value_col = median
    partial_aggs = {"n": count("*"), "n_values": count(value_col)}
    final_aggs = [F.sum("n").alias("n")]
    for alias, name in means.items():
        partial_aggs[f"{name}_sum"] = F.sum(col(name).cast("double"))
        partial_aggs[f"{name}_count"] = count(name)
        final_aggs.append(
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(alias)
        )
    preaggregated_df = df.groupBy(*dimensions, value_col).agg(
        *(partial_aggs[name].alias(name) for name in partial_aggs)
    )

    min_value, max_value = df.agg(F.min(value_col), F.max(value_col)).first()
    keys = ["grouped_by", *dimensions]
    if min_value is None or max_value - min_value < max_percentile_values:
        median_expr = percentile(value_col, 0.5, col("n_values")).alias(median_name)
        subtotals_df = preaggregated_df.cube(*dimensions).agg(
            _grouping_set_name(dimensions), *final_aggs, median_expr
        )
    else:
        histogram_df = _histogram_by_grouping_set(
            preaggregated_df, dimensions, value_col, list(partial_aggs)
        )
        cumulative_df = add_running_totals(
            histogram_df, keys, [asc(value_col)], ["n_values"]
        )
        subtotals_df = cumulative_df.groupBy(*keys).agg(
            *final_aggs, _median_from_running_totals(value_col).alias(median_name)
        )
    return subtotals_df.select(*keys, "n", *means, median_name)


def _grouping_set_name(dimensions: Sequence[str]) -> Column:
    names = [when(grouping(name) == 0, name) for name in dimensions]
    return concat_ws(",", *names).alias("grouped_by")


def _histogram_by_grouping_set(
    preaggregated_df: DataFrame,
    dimensions: Sequence[str],
    value_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    grouping_sets = [[value_col]]
    for name in dimensions:
        grouping_sets += [[*grouping_set, name] for grouping_set in grouping_sets]
    sums = [F.sum(name).alias(name) for name in sum_cols]
    return preaggregated_df.groupingSets(grouping_sets, *dimensions, value_col).agg(
        _grouping_set_name(dimensions), *sums
    )


def _median_from_running_totals(value_col: str) -> Column:
    def value_at_rank(rank_expr: str) -> Column:
        reaches_rank = expr(f"running_n_values >= {rank_expr}")
        return F.min(when(reaches_rank, col(value_col).cast("double")))

    return (
        value_at_rank("(total_n_values + 1) div 2")
        + value_at_rank("total_n_values div 2 + 1")
    ) / 2
