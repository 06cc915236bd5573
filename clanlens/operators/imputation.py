"""Compute fill values and impute missing data.

Fill values are one scalar per column, so they are passed as a dict and embedded in query plans as
literals. A column with no non-null values has a fill value of None and is left unchanged.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    map_from_arrays,
    sqrt,
    try_divide,
    when,
)

from clanlens.functions.casts import finite_or_null
from clanlens.functions.columns import column, quoted
from clanlens.operators.cleaning import (
    FLOATING_TYPES,
    typed_histogram,
    to_typed_table,
    stack_typed_values,
)
from clanlens.operators.profiling import column_means, column_modes, summarize_values
from clanlens.operators.reshaping import COLUMN_NAME, VALUE
from clanlens.runtime import materialize
from clanlens.sources.tables import create_local_dataframe
from clanlens.spec import TableSpec

FillValues = Mapping[str, Any]


def fill_value_from_mean(
    spec: TableSpec, column_name: str, mean: float | None
) -> int | None:
    """Return the truncated mean for a measure, or the mode for a flag (0 on a tie)."""
    if mean is None:
        return None
    return int(mean > 0.5) if column_name in spec.flags else int(mean)


def mean_fill_expr(spec: TableSpec, mean: Column) -> Column:
    """Build the Column equivalent of `fill_value_from_mean`, given one row per column_name."""
    is_flag = col(COLUMN_NAME).isin(list(spec.flags))
    return when(is_flag, (mean > 0.5).cast("int")).otherwise(mean.cast("int"))


def compute_fill_values(typed_df: DataFrame, spec: TableSpec) -> FillValues:
    """Compute fill values for all flags and measures of a typed table in a single aggregation."""
    means = column_means(typed_df, spec.columns).collect()
    return {name: fill_value_from_mean(spec, name, mean) for name, mean in means}


def validate_fill_values(fill_values: FillValues, columns: Sequence[str]) -> None:
    """Raise ValueError if any of the columns had no data to compute a fill value from."""
    empty_columns = [name for name in columns if fill_values[name] is None]
    if empty_columns:
        raise ValueError(
            f"Cannot fit: the training rows hold no usable {', '.join(empty_columns)}"
        )


def drop_null_fill_values(fill_values: FillValues) -> FillValues:
    """Return the entries whose fill value is not None."""
    return {name: value for name, value in fill_values.items() if value is not None}


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace nulls with each column's fill value, preserving column types."""
    replacements = {
        quoted(name): value
        for name, value in drop_null_fill_values(fill_values).items()
    }
    return df.fillna(replacements) if replacements else df


def clean_table(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the key column plus the flags and measures, cast to integers and imputed."""
    typed_df = to_typed_table(raw_df, spec)
    return fill_missing(typed_df, compute_fill_values(typed_df, spec))


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace null, NaN and infinite values with the mean of the column's finite values.

    Column types are preserved, so the mean is truncated toward zero for integer columns.
    """
    dtypes = dict(df.dtypes)
    finite_exprs = {
        name: finite_or_null(name) for name in columns if dtypes[name] in FLOATING_TYPES
    }
    means = column_means(df.withColumns(finite_exprs), columns).dropna().collect()
    fill_values = {name: float(mean) for name, mean in means}
    imputable_exprs = {
        name: expr for name, expr in finite_exprs.items() if name in fill_values
    }
    return fill_missing(df.withColumns(imputable_exprs), fill_values)


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with the column's mode, breaking ties by lowest value."""
    columns_by_type = defaultdict(list)
    for name, data_type in df.dtypes:
        if name in columns:
            columns_by_type[data_type].append(name)
    imputed_exprs = {
        name: coalesce(column(name), lit(mode).cast(data_type))
        for data_type, names in columns_by_type.items()
        for name, mode, _ in column_modes(df, names).collect()
    }
    return df.withColumns(imputed_exprs)


def fill_values_from_histogram(counts_df: DataFrame, spec: TableSpec) -> FillValues:
    """Compute the same result as `compute_fill_values` from a typed table's histogram."""
    mean = F.sum(col(VALUE).cast("double") * col("n")) / F.sum("n")
    means = dict(
        counts_df.filter(isnotnull(VALUE)).groupBy(COLUMN_NAME).agg(mean).collect()
    )
    return {
        name: fill_value_from_mean(spec, name, means.get(name)) for name in spec.columns
    }


def impute_histogram(counts_df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Reassign each column's null count to its fill value, like `fill_missing` for a histogram."""
    fill_map = map_from_arrays(lit(list(fill_values)), lit(list(fill_values.values())))
    return (
        counts_df.withColumn(VALUE, coalesce(VALUE, fill_map[col(COLUMN_NAME)]))
        .groupBy(*(name for name in counts_df.columns if name != "n"))
        .agg(F.sum("n").alias("n"))
    )


def compute_fills_and_imputed_histogram(
    raw_df: DataFrame, spec: TableSpec
) -> tuple[FillValues, DataFrame]:
    """Compute the fill values and histogram of `clean_table` in a single scan of the raw table."""
    counts_df = materialize(typed_histogram(raw_df, spec))
    fill_values = fill_values_from_histogram(counts_df, spec)
    return fill_values, impute_histogram(counts_df, fill_values)


def compute_imputation_impact(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each column's fill value, and its mean and sample stddev before and after imputation.

    Imputation only adds copies of a constant to the non-null values, so the post-imputation
    statistics are derived from the original ones and the table is scanned once.
    """
    n = col("n_rows")
    n_present = col("n_present")
    mean = col("mean")
    fill_value = mean_fill_expr(spec, mean)
    null_fraction = try_divide(n - n_present, n)
    ss_within = coalesce(col("stddev") ** 2 * (n_present - 1), lit(0.0))
    ss_between = (fill_value - mean) ** 2 * n_present * null_fraction
    return summarize_values(stack_typed_values(raw_df, spec), spec.columns).select(
        COLUMN_NAME,
        fill_value.alias("fill_value"),
        when(n_present > 0, n - n_present).otherwise(0).alias("n_filled"),
        mean.alias("mean_before"),
        col("stddev").alias("stddev_before"),
        (mean + (fill_value - mean) * null_fraction).alias("mean_after"),
        sqrt(try_divide(ss_within + ss_between, n - 1)).alias("stddev_after"),
    )


def fills_to_table(spark: SparkSession, fill_values: FillValues) -> DataFrame:
    """Serialize integer fill values to a DataFrame of (position, column_name, fill_value)."""
    rows = [
        (position, name, value)
        for position, (name, value) in enumerate(fill_values.items())
    ]
    return create_local_dataframe(
        spark, rows, "position int, column_name string, fill_value int"
    )


def fills_from_table(df: DataFrame) -> FillValues:
    """Deserialize fill values from the output of `fills_to_table`, preserving their order."""
    return {name: value for _, name, value in sorted(df.collect())}
