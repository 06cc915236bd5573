"""Approximate column profiles that scan every row but shuffle only fixed-size sketches."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    sign,
    when,
)

from clanlens.functions.columns import quoted
from clanlens.operators.profiling import HIGH_CARDINALITY
from clanlens.operators.reshaping import (
    COLUMN_NAME,
    VALUE,
    aggregate_columns,
    add_missing_keys,
)

# 2^15 HyperLogLog registers give a standard error of 0.6%, an eighth of CARDINALITY_MARGIN.
_HLL_BITS = 15
CARDINALITY_MARGIN = 0.05


def approx_distinct_counts(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    threshold: int = HIGH_CARDINALITY,
) -> DataFrame:
    """Estimate distinct counts as (column_name, n_estimate, verdict), counting null as one value.

    ``verdict`` indicates whether the cardinality is clearly below the threshold ('low'), clearly
    above it ('high') or close enough to need an exact count ('unsure').
    """

    def estimate_cardinality(value: Column) -> Column:
        # The sketch ignores nulls and empty strings, so add one for each if it occurs.
        hll_estimate = hll_sketch_estimate(hll_sketch_agg(value, _HLL_BITS))
        n_ignored = sign(count_if(isnull(value))) + sign(count_if(value == ""))
        return hll_estimate + n_ignored

    string_df = _cast_to_string(df, columns or df.columns)
    n = col("n_estimate").cast("bigint")
    margin = round(threshold * CARDINALITY_MARGIN)
    cardinality_level = when(n < threshold - margin, "low").when(
        n > threshold + margin, "high"
    )
    return aggregate_columns(
        string_df, string_df.columns, n_estimate=estimate_cardinality
    ).select(COLUMN_NAME, n, cardinality_level.otherwise("unsure").alias("verdict"))


def approx_percentiles(
    unpivoted_df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of unpivoted columns as (column_name, pct, n, estimate).

    Each estimate is a column value whose rank is within ``rank_error * n`` of the target rank.
    """
    # Merging sketches from many tasks can exhaust the error budget, hence the factor of 2.
    accuracy = round(2 / rank_error)
    summary_df = unpivoted_df.groupBy(COLUMN_NAME).agg(
        count(VALUE).alias("n"),
        percentile_approx(VALUE, [pct / 100 for pct in percentiles], accuracy).alias(
            "estimates"
        ),
    )
    return (
        add_missing_keys(summary_df, COLUMN_NAME, columns, zero=["n"])
        .select("*", posexplode(lit(list(percentiles))).alias("position", "pct"))
        .select(COLUMN_NAME, "pct", "n", get("estimates", "position").alias("estimate"))
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str] | None = None, min_support: float = 0.01
) -> DataFrame:
    """Return (column_name, value, n_estimate) for non-null values that meet ``min_support``.

    Each Arrow batch emits only values found in more than ``min_support / 4`` of its rows, so counts
    are underestimated by at most that fraction of all rows. Every frequent value is reported, and
    none with support below ``0.75 * min_support``. Unique columns produce no shuffle data.
    """
    error_bound = min_support / 4

    def count_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, counts = [], []
            for name, values in zip(batch.schema.names, batch.columns):
                value_counts = pc.value_counts(values)
                counts.append(
                    value_counts.filter(
                        pc.greater(
                            value_counts.field("counts"), error_bound * len(values)
                        )
                    )
                )
                names += [name] * len(counts[-1])
            arrays = [pa.array(names, pa.string()), *pa.concat_arrays(counts).flatten()]
            yield pa.record_batch(arrays, [COLUMN_NAME, VALUE, "n"])

    return (
        _cast_to_string(df, columns or df.columns)
        .mapInArrow(
            count_frequent_values, f"{COLUMN_NAME} string, {VALUE} string, n bigint"
        )
        .filter(isnotnull(VALUE))
        .groupBy(COLUMN_NAME, VALUE)
        .agg(F.sum("n").alias("n_estimate"))
        .filter(col("n_estimate") >= (min_support - error_bound) * df.count())
    )


def _cast_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        *(f"string({name}) AS {name}" for name in map(quoted, columns))
    )
