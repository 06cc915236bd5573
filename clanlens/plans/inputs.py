"""Shared readers for the clan export and its updates."""

from pyspark.sql import DataFrame, SparkSession

from clanlens.operators.cleaning import require_columns, to_typed_table
from clanlens.operators.splitting import with_split
from clanlens.schema import CLAN_SPEC, PREDICTORS, TAG
from clanlens.sources.tables import read_table, table_path
from clanlens.spec import TableSpec


def read_raw_clans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export as 27 string columns."""
    return read_table(spark, data_dir, "clans")


def read_clans_with_split(
    spark: SparkSession, data_dir: str, spec: TableSpec = CLAN_SPEC
) -> DataFrame:
    """Read the spec's columns as nullable integers and add each row's split and fold."""
    return with_split(to_typed_table(read_raw_clans(spark, data_dir), spec), TAG)


def read_distinct_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated update IDs, tags and predictors. Raise ValueError on a missing column."""
    # Use the files' own schema; an explicit one would read a missing predictor column as nulls.
    updates_df = spark.read.parquet(table_path(data_dir, "clan_updates"))
    require_columns(updates_df, ["update_id", TAG, *PREDICTORS])
    return updates_df.select("update_id", TAG, *PREDICTORS).distinct()
