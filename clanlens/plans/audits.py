"""Jobs that audit the export's data quality and the effects of cleaning and splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, concat, count, count_distinct, lit

from clanlens.operators import audits, imputation
from clanlens.operators.cleaning import encode_flags, typed_histogram, to_typed_table
from clanlens.operators.metrics import LABEL
from clanlens.operators.reshaping import add_missing_keys
from clanlens.operators.splitting import FOLD, FOLDS, SPLIT, scope_name, with_split
from clanlens.plans.inputs import read_raw_clans, read_clans_with_split
from clanlens.schema import (
    CLAN_SPEC,
    CLAN_TYPE,
    EXPORT_COLUMNS,
    MEASURE_SPEC,
    MEASURES,
    MEMBER_TROPHIES,
    OPEN,
    PREDICTOR_SPEC,
    TAG,
)


def cast_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each measure that are lost or altered by casting, before imputation."""
    return audits.count_cast_failures(read_raw_clans(spark, data_dir), MEASURES)


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each measure's mean and standard deviation before and after mean imputation."""
    return imputation.compute_imputation_impact(
        read_raw_clans(spark, data_dir), MEASURE_SPEC
    )


def measure_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative values and outliers per measure and report their effect on the mean."""
    return audits.count_outliers(
        typed_histogram(read_raw_clans(spark, data_dir), MEASURE_SPEC), MEASURES
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each combination of missing flags and measures."""
    typed_df = to_typed_table(read_raw_clans(spark, data_dir), CLAN_SPEC)
    return audits.count_missing_patterns(typed_df, CLAN_SPEC.columns)


def repeated_tag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate clan tags and report where their rows conflict."""
    return audits.find_duplicate_keys(read_raw_clans(spark, data_dir), TAG)


def label_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for label leakage by scoring how well each raw column alone predicts an open clan.

    The label is derived from the clan type, so that column is expected to leak.
    """
    labeled_df = with_split(read_raw_clans(spark, data_dir), TAG).withColumn(
        LABEL, col(CLAN_TYPE)
    )
    return audits.detect_label_leakage(
        encode_flags(labeled_df, {LABEL: OPEN}), EXPORT_COLUMNS, LABEL
    )


def unseen_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test rows with predictor values that do not appear in the training set."""
    return audits.count_unseen_values(
        with_split(read_raw_clans(spark, data_dir), TAG), PREDICTOR_SPEC
    )


def fold_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, share of open clans and mean trophies for each fold and the test set."""
    clans_df = read_clans_with_split(
        spark, data_dir, CLAN_SPEC.only(CLAN_TYPE, MEMBER_TROPHIES)
    )
    scope = coalesce(concat(lit(FOLD), col(FOLD)), col(SPLIT))
    balance_df = clans_df.groupBy(scope.alias("scope")).agg(
        count("*").alias("n_rows"),
        count_distinct(TAG).alias("n_tags"),
        avg(CLAN_TYPE).alias("open_share"),
        avg(MEMBER_TROPHIES).alias("avg_trophies"),
    )
    scopes = [scope_name(fold) for fold in (*range(FOLDS), None)]
    return add_missing_keys(balance_df, "scope", scopes, zero=["n_rows", "n_tags"])
