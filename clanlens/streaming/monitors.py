"""Streaming jobs that maintain small metrics tables and update them when late data arrives.

The state store holds additive counts and sums, from which each micro-batch derives the output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    isnotnull,
    sequence,
    try_divide,
    unix_micros,
)

from clanlens.functions.casts import finite_or_null, to_utc_date
from clanlens.operators.cleaning import encode_flags
from clanlens.operators.metrics import (
    CONFUSION_CELLS,
    LABEL,
    PREDICTION,
    classification_summary,
    confusion_matrix,
)
from clanlens.operators.reshaping import aggregate_columns
from clanlens.schema import (
    CLAN_TYPE,
    EXPORT_COLUMNS,
    FETCH_ORDER,
    LOCATION,
    MODEL_NAME,
    OPEN,
    PERFORMANCE_MEANS,
    TAG,
    TARGETS,
)
from clanlens.streaming.changes import add_changes, build_changelog, means_from_sums
from clanlens.streaming.deduplication import deduplicate_by_id
from clanlens.streaming.runner import TriggerConfig, StreamJob


def stream_missing_share(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Track the daily null rate of every column in the feed to detect crawler failures."""
    job = StreamJob(spark, "stream_missing_share", out_dir, pace)
    # Project to null flags first to avoid shuffling long strings.
    null_flags = job.read(data_dir, "clan_updates").select(
        "update_id",
        to_utc_date("fetched_at").alias("fetch_day"),
        *(expr(f"{name} IS NULL AS {name}") for name in EXPORT_COLUMNS),
    )
    daily_counts = aggregate_columns(
        deduplicate_by_id(null_flags, "update_id"),
        EXPORT_COLUMNS,
        by=["fetch_day"],
        n=count,
        n_missing=count_if,
    )
    null_rates = daily_counts.withColumn("missing_share", col("n_missing") / col("n"))
    job.replace_tables(null_rates, lambda batch_df: {"days": batch_df})
    return job.store.read("days")


def stream_type_performance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig | None = None,
    window_days: int = 7,
) -> DataFrame:
    """Track mean member trophies and level for open and other clans over a daily sliding window.

    State is kept per day, so daily aggregates rather than raw rows are exploded into windows.
    """

    def aggregate_windows(daily_totals: DataFrame) -> dict[str, DataFrame]:
        window_starts = sequence(date_sub("day", window_days - 1), "day")
        means = [
            try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(alias)
            for alias, name in PERFORMANCE_MEANS.items()
        ]
        windows = (
            daily_totals.withColumn("window_start", explode(window_starts))
            .groupBy("window_start", col(CLAN_TYPE).alias("is_open"))
            .agg(F.sum("n").alias("n"), *means)
        )
        return {"windows": windows}

    job = StreamJob(spark, "stream_type_performance", out_dir, pace)
    updates = _select_performance_columns(
        job.read(data_dir, "clan_updates"), [CLAN_TYPE]
    )
    encoded = encode_flags(updates.filter(isnotnull(CLAN_TYPE)), {CLAN_TYPE: OPEN})
    daily_totals = (
        deduplicate_by_id(encoded, "update_id")
        .groupBy(to_utc_date("fetched_at").alias("day"), CLAN_TYPE)
        .agg(
            count("*").alias("n"),
            *(F.sum(name).alias(f"{name}_sum") for name in TARGETS),
            *(count(name).alias(f"{name}_count") for name in TARGETS),
        )
    )
    job.replace_tables(daily_totals, aggregate_windows)
    return job.store.read("windows")


def stream_current_standing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Track clan counts and performance by location and type, using each clan's latest update.

    The state holds one small row per clan. Each micro-batch emits only changed clans, retracts
    their old values from the exact group sums and adds their new values.
    """
    job = StreamJob(spark, "stream_current_standing", out_dir, pace)
    keys = [LOCATION, CLAN_TYPE]

    def apply_changes(changes: DataFrame) -> dict[str, DataFrame]:
        previous_sums = job.store.read("sums") if job.store.exists() else None
        sums = add_changes(previous_sums, changes, keys, TARGETS)
        summary = means_from_sums(sums, keys, PERFORMANCE_MEANS).withColumnRenamed(
            "n", "n_clans"
        )
        return {"sums": sums, "groups": summary}

    updates = _select_performance_columns(
        job.read(data_dir, "clan_updates"), [TAG, *keys]
    )
    with_micros = updates.withColumn("fetched_at", unix_micros("fetched_at"))
    job.replace_tables(
        build_changelog(with_micros, TAG, FETCH_ORDER), apply_changes, mode="append"
    )
    return job.store.read("groups")


def stream_model_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Track each deployed classifier's daily confusion matrix, accuracy and weighted F1."""
    keys = [MODEL_NAME, "score_day"]

    def compute_metrics(confusion_counts: DataFrame) -> dict[str, DataFrame]:
        summary = classification_summary(confusion_counts, keys, weight="n")
        return {
            "days": summary.select(
                *keys, "n", *CONFUSION_CELLS, "accuracy", "weighted_f1"
            )
        }

    job = StreamJob(spark, "stream_model_metrics", out_dir, pace)
    scores = job.read(data_dir, "type_scores").select(
        "score_id",
        MODEL_NAME,
        to_utc_date("scored_at").alias("score_day"),
        LABEL,
        PREDICTION,
    )
    job.replace_tables(
        confusion_matrix(deduplicate_by_id(scores, "score_id"), keys), compute_metrics
    )
    return job.store.read("days")


def _select_performance_columns(updates: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Select the ordering, ``keep`` and target columns, replacing non-finite targets with null."""
    return updates.select(
        *FETCH_ORDER, *keep, *(finite_or_null(name).alias(name) for name in TARGETS)
    )
