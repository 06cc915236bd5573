"""Reshaping helpers for processing any number of columns in a single aggregation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    lit,
    named_struct,
    when,
)

from clanlens.functions.columns import column, quoted

COLUMN_NAME = "column_name"
VALUE = "value"


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to (keep..., column_name, value), with one row per input row and column.

    Values keep their type if all columns share one, and are cast to string otherwise.
    """
    return _resolve_column_names(_unpivot_by_position(df, columns, keep), columns)


def aggregate_values(
    df: DataFrame,
    columns: Sequence[str],
    agg_exprs: Sequence[Column],
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot as in `unpivot_columns` and aggregate to (by..., column_name, value, aggregates...).

    ``agg_exprs`` may reference the ``keep`` columns. Column names are resolved after aggregating,
    because positions are cheaper to hash and shuffle.
    """
    unpivoted_df = _unpivot_by_position(df, columns, [*by, *keep])
    return _resolve_column_names(
        unpivoted_df.groupBy(*by, COLUMN_NAME, VALUE).agg(*agg_exprs), columns
    )


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    **agg_funcs: Callable[[Column], Column],
) -> DataFrame:
    """Apply the same aggregates to each listed column in one pass, without unpivoting the input.

    Returns the ``by`` columns, column_name and one column per keyword argument.
    """
    field_names = {alias: lit(alias) for alias in (COLUMN_NAME, *agg_funcs)}

    def build_stats_struct(name: str) -> Column:
        fields = [field_names[COLUMN_NAME], lit(name)]
        for alias, agg_func in agg_funcs.items():
            fields += [field_names[alias], agg_func(column(name))]
        return named_struct(*fields)

    wide_df = df.groupBy(*by).agg(
        array(*map(build_stats_struct, columns)).alias("_columns")
    )
    return wide_df.select(*by, inline("_columns"))


def add_missing_keys(
    summary_df: DataFrame,
    key_col: str,
    expected_keys: Sequence[str] | range,
    zero: Sequence[str] = (),
) -> DataFrame:
    """Return a summary row for every expected key, including keys with no input rows.

    ``summary_df`` must have at most one row per expected key, which bounds the broadcast size.
    Added rows have 0 in the ``zero`` columns and null in the others.
    """
    spark = summary_df.sparkSession
    if isinstance(expected_keys, range):
        expected_df = spark.range(
            expected_keys.start, expected_keys.stop, expected_keys.step, 1
        ).select(col("id").cast("int"))
    else:
        expected_df = spark.range(0, 1, 1, 1).select(explode(lit(list(expected_keys))))
    # Plain equality would make Catalyst push a key null check down to the summary's input rows.
    join_condition = col("_expected").eqNullSafe(column(key_col))
    joined_df = expected_df.toDF("_expected").join(
        broadcast(summary_df), join_condition, "left"
    )
    return (
        joined_df.drop(key_col)
        .withColumnRenamed("_expected", key_col)
        .fillna(0, list(zero))
    )


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, for conditions on expensive computed columns.

    Catalyst pushes a regular filter below the projection that feeds it, evaluating those columns
    twice. A generator that yields zero or one row is not pushed down.
    """
    filter_generator = explode(when(condition, array(lit(True))))
    return df.withColumn("_passed", filter_generator).drop("_passed")


def _unpivot_by_position(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    dtypes = dict(df.dtypes)
    value_exprs = [quoted(name) for name in columns]
    if len({dtypes[name] for name in columns}) > 1:
        value_exprs = [f"string({expr})" for expr in value_exprs]
    explode_expr = (
        f"posexplode(array({', '.join(value_exprs)})) AS ({COLUMN_NAME}, {VALUE})"
    )
    return df.selectExpr(*map(quoted, keep), explode_expr)


def _resolve_column_names(unpivoted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivoted_df.withColumn(COLUMN_NAME, lit(list(columns))[col(COLUMN_NAME)])
