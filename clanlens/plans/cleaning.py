"""Jobs that cast, filter and impute the clan tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from clanlens.operators.cleaning import drop_null_rows, filter_null, to_typed_table
from clanlens.operators.imputation import clean_table, impute_mean, impute_mode
from clanlens.operators.profiling import null_counts
from clanlens.plans.inputs import read_raw_clans
from clanlens.reporting import log_table
from clanlens.runtime import resolve_output_dir
from clanlens.schema import CATEGORICAL_COLUMNS, CLAN_SPEC, LOCATION, MEASURES, TAG
from clanlens.sources.store import TableStore
from clanlens.sources.tables import read_table


def typed_clans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clan's tag, two flags as 0/1 and 17 measures as integers, preserving nulls."""
    return to_typed_table(read_raw_clans(spark, data_dir), CLAN_SPEC)


def clean_clans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the typed clans with mean-imputed measures and mode-imputed flags.

    Each run overwrites the 'clans' table in the store at ``out_dir``.
    """
    store = TableStore(spark, resolve_output_dir(spark, out_dir, "clean_clans"))
    cleaned_df = clean_table(read_raw_clans(spark, data_dir), CLAN_SPEC)
    log_table(
        "Nulls left after cleaning",
        null_counts(cleaned_df, CLAN_SPEC.columns),
        logging.WARNING,
    )
    store.replace({"clans": cleaned_df})
    return store.read("clans")


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed clans with no null flags or measures, as an alternative to imputation."""
    return drop_null_rows(typed_clans(spark, data_dir), CLAN_SPEC.columns)


def clans_without_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a null location, for inspection or refetching."""
    return filter_null(read_raw_clans(spark, data_dir), LOCATION)


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each update's measures with null, NaN and infinity replaced by the column mean."""
    updates_df = read_table(spark, data_dir, "clan_updates")
    return impute_mean(updates_df.select("update_id", *MEASURES), MEASURES)


def impute_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clan's raw categorical columns with nulls replaced by the column mode."""
    return impute_mode(
        read_raw_clans(spark, data_dir).select(TAG, *CATEGORICAL_COLUMNS),
        CATEGORICAL_COLUMNS,
    )
