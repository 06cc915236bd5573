"""Exact column profiles, each computed in a single pass regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from clanlens.functions.columns import column
from clanlens.operators.ranking import add_row_numbers, add_running_totals
from clanlens.operators.reshaping import (
    COLUMN_NAME,
    VALUE,
    aggregate_columns,
    aggregate_values,
    add_missing_keys,
)

# A column with more distinct values than this is hashed rather than indexed.
HIGH_CARDINALITY = 10_000

# Row labels for the missing-value report.
MISSING_BUCKET = "Missing value"
PRESENT_BUCKET = "Non-missing value"


def row_count(df: DataFrame) -> DataFrame:
    """Return a single-row DataFrame with the row count in ``n_rows``."""
    return df.agg(count("*").alias("n_rows"))


def preview(
    df: DataFrame, n: int = 1, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``n`` rows. The result is non-deterministic without ``order_by``."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_name, mean) for each column, ignoring nulls."""
    return aggregate_columns(df, columns, mean=avg)


def group_means(
    df: DataFrame, keys: Sequence[str], means: Mapping[str, str]
) -> DataFrame:
    """Return each group's size ``n`` and means. ``means`` maps output names to input columns."""
    mean_exprs = [avg(column(name)).alias(alias) for alias, name in means.items()]
    return df.groupBy(*keys).agg(count("*").alias("n"), *mean_exprs)


def summarize_values(unpivoted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row and non-null counts, mean, sample stddev, min and max per unpivoted column."""
    summary_df = unpivoted_df.groupBy(COLUMN_NAME).agg(
        count("*").alias("n_rows"),
        count(VALUE).alias("n_present"),
        avg(VALUE).alias("mean"),
        stddev_samp(VALUE).alias("stddev"),
        F.min(VALUE).alias("min_value"),
        F.max(VALUE).alias("max_value"),
    )
    return add_missing_keys(
        summary_df, COLUMN_NAME, columns, zero=["n_rows", "n_present"]
    )


def null_counts(
    df: DataFrame, columns: Sequence[str] | None = None, only_nonzero: bool = True
) -> DataFrame:
    """Return (column_name, n_null), by default only for columns that contain nulls."""
    counts_df = aggregate_columns(
        df, columns or df.columns, n_null=lambda c: count_if(isnull(c))
    )
    return counts_df.filter(col("n_null") > 0) if only_nonzero else counts_df


def missing_value_summary(df: DataFrame, column_name: str) -> DataFrame:
    """Return (bucket, n, pct) for a column's null and non-null values, always as two rows.

    The percentage is rounded half up to one decimal place, and is null for empty input.
    """
    total = col("total")
    present = col("present")
    n = col("n")
    counts_df = df.agg(
        count("*").alias("total"), count(column(column_name)).alias("present")
    )
    buckets = create_map(
        lit(MISSING_BUCKET), total - present, lit(PRESENT_BUCKET), present
    )
    pct = F.round(try_divide((n * 100).cast("decimal(19, 0)"), total), 1).cast("double")
    return counts_df.select(total, explode(buckets).alias("bucket", "n")).select(
        "bucket", n, pct.alias("pct")
    )


def histogram(
    df: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the frequency of each value, including null, as (by..., column_name, value, n)."""
    return aggregate_values(df, columns or df.columns, [count("*").alias("n")], by)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return (column_name, place, value, n), ranked by descending count then value, nulls last."""
    order_by = [desc("n"), asc_nulls_last(VALUE)]
    ranked_df = add_row_numbers(histogram(df, columns), [COLUMN_NAME], order_by)
    return ranked_df.select(COLUMN_NAME, col("place").cast("int"), VALUE, "n")


def histogram_mode(value: Column, n: Column) -> Column:
    """Aggregate a histogram to its most frequent non-null value, the lowest one in a tie."""
    return F.min(when(value.isNotNull(), struct(-n, value.alias(VALUE))))[VALUE]


def column_modes(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return (column_name, mode_value, n), ignoring nulls. An all-null column gives null and 0.

    Unlike Spark's ``mode``, which holds a column's histogram in one task, this stays distributed.
    """
    columns = columns or df.columns
    value, n = col(VALUE), col("n")
    modes_df = (
        histogram(df, columns)
        .filter(value.isNotNull())
        .groupBy(COLUMN_NAME)
        .agg(histogram_mode(value, n).alias("mode_value"), F.max(n).alias("n"))
    )
    return add_missing_keys(modes_df, COLUMN_NAME, columns, zero=["n"])


def distinct_counts_from_histogram(
    histogram_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return (column_name, n_distinct) from a `histogram` of the columns."""
    counts_df = histogram_df.groupBy(COLUMN_NAME).agg(count("*").alias("n_distinct"))
    return add_missing_keys(counts_df, COLUMN_NAME, columns, zero=["n_distinct"])


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return exact distinct counts as (column_name, n_distinct), counting null as one value."""
    columns = columns or df.columns
    return distinct_counts_from_histogram(histogram(df, columns), columns)


def high_cardinality_columns(
    df: DataFrame, threshold: int = HIGH_CARDINALITY
) -> DataFrame:
    """Return `distinct_counts` for columns whose cardinality is strictly above ``threshold``."""
    return distinct_counts(df).filter(col("n_distinct") > threshold)


def exact_percentiles(histogram_df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Return (column_name, pct, value) from a `histogram`, at nearest rank ceil(pct * n / 100)."""
    non_null_df = histogram_df.filter(isnotnull(VALUE))
    cumulative_df = add_running_totals(non_null_df, [COLUMN_NAME], [asc(VALUE)], ["n"])
    rank = expr("greatest(1, (pct * total_n + 99) div 100)")
    return (
        cumulative_df.withColumn("pct", explode(lit(list(percentiles))))
        .filter(rank.between(expr("running_n - n + 1"), col("running_n")))
        .select(COLUMN_NAME, "pct", VALUE)
    )
