"""Encoding, casting and filtering to convert a raw table into integer flags and measures."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, least

from clanlens.functions.casts import lenient_int
from clanlens.functions.columns import column, count_nulls, quoted
from clanlens.operators.profiling import histogram
from clanlens.operators.reshaping import (
    COLUMN_NAME,
    VALUE,
    filter_without_pushdown,
    unpivot_columns,
)
from clanlens.spec import TableSpec

FLOATING_TYPES = ("float", "double")


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ValueError if any of the columns is missing from the DataFrame."""
    existing_columns = set(df.columns)
    missing_columns = [name for name in columns if name not in existing_columns]
    if missing_columns:
        raise ValueError(f"The input lacks these columns: {', '.join(missing_columns)}")


def encode_flags(df: DataFrame, flags: Mapping[str, str]) -> DataFrame:
    """Encode each column as 1 if it exactly matches the given string, else 0, preserving nulls.

    For boolean columns, the string is interpreted as a case-insensitive boolean literal.
    """
    require_columns(df, list(flags))
    dtypes = dict(df.dtypes)

    def encode_flag(name: str, true_value: str) -> Column:
        expected = true_value.lower() if dtypes[name] == "boolean" else true_value
        return (column(name).cast("string") == expected).cast("int")

    return df.withColumns(
        {name: encode_flag(name, value) for name, value in flags.items()}
    )


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns, ignoring any that do not exist."""
    return df.drop(*columns)


def cast_int(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string or numeric columns to 32-bit integers, truncating toward zero.

    Unparseable strings, NaN, infinities and out-of-range values become null instead of raising.
    """
    require_columns(df, columns)
    dtypes = dict(df.dtypes)

    def cast_column(name: str) -> Column:
        if dtypes[name] != "string":
            return column(name).try_cast("int")
        # Repeat the expression so subexpression elimination compiles it into its own method.
        # Otherwise all columns share one method too large to JIT-compile, doubling the run time.
        value = lenient_int(name)
        return least(value, value)

    return df.withColumns(
        {name: cast_column(name) for name in columns if dtypes[name] != "int"}
    )


def filter_null(df: DataFrame, column_name: str) -> DataFrame:
    """Return the rows where the given column is null."""
    return df.filter(column(column_name).isNull())


def drop_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns (all columns by default)."""
    columns = columns or df.columns
    is_complete = count_nulls(columns) == 0
    for name, data_type in df.dtypes:
        if name in columns and data_type in FLOATING_TYPES:
            is_complete &= ~isnan(column(name))
    return filter_without_pushdown(df, is_complete)


def to_typed_table(
    raw_df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` and key columns as is, then flags and measures as nullable integers."""
    columns = [*keep, spec.key, *spec.columns]
    require_columns(raw_df, columns)
    return cast_int(
        encode_flags(raw_df.selectExpr(*map(quoted, columns)), spec.flags),
        spec.measures,
    )


def stack_typed_values(
    raw_df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the `to_typed_table` values in long format: (keep..., column_name, value)."""
    unpivoted_df = unpivot_columns(_as_text(raw_df, spec), spec.columns, keep)
    return unpivoted_df.withColumn(VALUE, lenient_int(VALUE))


def typed_histogram(
    raw_df: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `histogram` of `to_typed_table`, casting per distinct string, not per row."""
    string_counts_df = histogram(_as_text(raw_df, spec), spec.columns, by)
    typed_counts_df = string_counts_df.withColumn(VALUE, lenient_int(VALUE))
    return typed_counts_df.groupBy(*by, COLUMN_NAME, VALUE).agg(F.sum("n").alias("n"))


def _as_text(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert flags and measures to strings that `lenient_int` parses into their typed values."""
    dtypes = dict(raw_df.dtypes)
    numeric_columns = [name for name in spec.measures if dtypes.get(name) != "string"]
    typed_df = cast_int(encode_flags(raw_df, spec.flags), numeric_columns)
    string_exprs = {
        name: column(name).cast("string") for name in (*spec.flags, *numeric_columns)
    }
    return typed_df.withColumns(string_exprs)
