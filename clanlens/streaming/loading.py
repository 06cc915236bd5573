"""Streaming jobs that ingest CSV records, and clean and score clan updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clanlens.functions.columns import count_nulls
from clanlens.models.trained import TrainedModel
from clanlens.operators.cleaning import encode_flags, to_typed_table
from clanlens.operators.imputation import (
    fill_missing,
    fills_from_table,
    fills_to_table,
    drop_null_fill_values,
    compute_fill_values,
)
from clanlens.operators.metrics import LABEL, PREDICTION, PROBABILITY
from clanlens.plans import presets
from clanlens.plans.cleaning import typed_clans
from clanlens.plans.training import train_type_model
from clanlens.schema import CLAN_SPEC, CLAN_TYPE, OPEN, TAG
from clanlens.sources.export import (
    FILE_NAME,
    get_valid_records,
    open_export,
    get_rejected_records,
)
from clanlens.sources.store import TableStore
from clanlens.streaming.deduplication import deduplicate_by_id
from clanlens.streaming.runner import TriggerConfig, StreamJob


def stream_csv_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str | None = None,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Stream CSV records into a typed table and quarantine invalid ones.

    ``source`` is a directory of CSV files with headers, or a data directory with their raw records.
    """

    def split_by_validity(records: DataFrame) -> dict[str, DataFrame]:
        return {
            "loaded": to_typed_table(
                get_valid_records(records), CLAN_SPEC, keep=[FILE_NAME]
            ),
            "quarantine": get_rejected_records(records),
        }

    job = StreamJob(spark, "stream_csv_ingest", out_dir, pace)
    records = open_export(spark, source).stream_records(job.pace.files_per_batch)
    job.append_tables(records, split_by_validity)
    return job.store.read("loaded")


def stream_clean_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig | None = None,
) -> DataFrame:
    """Clean and deduplicate incoming updates, and append them to a table.

    Fill values are computed from the export on the first run and persisted, so imputation is
    consistent across restarts.
    """
    job = StreamJob(spark, "stream_clean_updates", out_dir, pace)
    if not job.store.exists():
        fills = compute_fill_values(typed_clans(spark, data_dir), CLAN_SPEC)
        job.store.replace({"fills": fills_to_table(spark, fills)})
    fills = fills_from_table(job.store.read("fills"))

    typed = to_typed_table(
        job.read(data_dir, "clan_updates"), CLAN_SPEC, keep=["update_id"]
    )
    imputed = fill_missing(
        typed.withColumn("n_filled", count_nulls(drop_null_fill_values(fills))), fills
    )
    return job.append_rows(deduplicate_by_id(imputed, "update_id"), "updates")


def stream_score_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict whether the clan is open for each unique update, and append the scores to a table.

    The first run saves a classifier under ``out_dir``, and every run loads it from there. It is
    copied from ``model_dir`` if given; otherwise an L2 logistic model is trained on the export.
    """
    job = StreamJob(spark, "stream_score_updates", out_dir, pace)
    if not job.store.exists():
        if model_dir:
            TrainedModel.load(TableStore(spark, model_dir)).save(job.store)
        else:
            train_type_model(spark, data_dir, presets.LOGISTIC_L2).save(job.store)
    model = TrainedModel.load(job.store)

    updates = encode_flags(job.read(data_dir, "clan_updates"), {CLAN_TYPE: OPEN})
    label = col(CLAN_TYPE).alias(LABEL)
    scores = model.score(updates).select(
        "update_id", TAG, label, PROBABILITY, PREDICTION
    )
    return job.append_rows(deduplicate_by_id(scores, "update_id"), "scores")
