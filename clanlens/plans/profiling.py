"""Jobs that profile the columns of the clan export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from clanlens.operators import profiling, sketches
from clanlens.operators.cleaning import cast_int, stack_typed_values
from clanlens.operators.imputation import compute_fills_and_imputed_histogram
from clanlens.operators.ranking import get_top_k_rows
from clanlens.plans.inputs import read_raw_clans
from clanlens.schema import CATEGORICAL_COLUMNS, CLAN_SPEC, MEASURE_SPEC, MEASURES, TAG

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's row count, valid value count, mean, standard deviation and range."""
    values_df = stack_typed_values(read_raw_clans(spark, data_dir), MEASURE_SPEC)
    return profiling.summarize_values(values_df, MEASURES)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each raw value per categorical column, most frequent first."""
    return profiling.value_counts(read_raw_clans(spark, data_dir), CATEGORICAL_COLUMNS)


def column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent raw value in each column."""
    return profiling.column_modes(read_raw_clans(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts for the raw columns that contain nulls."""
    return profiling.null_counts(read_raw_clans(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each raw column."""
    return profiling.distinct_counts(read_raw_clans(spark, data_dir))


def high_cardinality_columns(
    spark: SparkSession, data_dir: str, threshold: int = profiling.HIGH_CARDINALITY
) -> DataFrame:
    """Count distinct values per cleaned column and flag columns with too many to index."""
    _, counts_df = compute_fills_and_imputed_histogram(
        read_raw_clans(spark, data_dir), CLAN_SPEC
    )
    cardinality_df = profiling.distinct_counts_from_histogram(
        counts_df, CLAN_SPEC.columns
    )
    return cardinality_df.withColumn("is_high", col("n_distinct") > threshold)


def top_clans(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` rows by clan points as a deterministic preview."""
    clans_df = cast_int(read_raw_clans(spark, data_dir), ["clan_points"])
    sort_order = [
        desc_nulls_last("clan_points"),
        asc_nulls_last(TAG),
        asc_nulls_last("clan_name"),
    ]
    return get_top_k_rows(clans_df, sort_order, k).select(
        "place", TAG, "clan_name", "clan_points"
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality as a quick check before indexing or hashing."""
    return sketches.approx_distinct_counts(read_raw_clans(spark, data_dir))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's percentiles to reveal skew that the mean does not show."""
    values_df = stack_typed_values(read_raw_clans(spark, data_dir), MEASURE_SPEC)
    return sketches.approx_percentiles(values_df, MEASURES, PERCENTILES)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that occur in at least 1% of rows, to identify candidate modes and data skew."""
    return sketches.approx_frequent_values(read_raw_clans(spark, data_dir))
