"""Model serving jobs: persist trained pipelines, score clan updates and promote new models."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, to_json, xxhash64

from clanlens.models.forest import BINS
from clanlens.models.trained import TrainedModel
from clanlens.models.validation import Candidate
from clanlens.operators.metrics import (
    LABEL,
    PREDICTION,
    PROBABILITY,
    classification_summary,
    regression_summary,
)
from clanlens.operators.splitting import get_test_rows, get_train_rows, with_split
from clanlens.plans import presets
from clanlens.plans.inputs import read_distinct_updates, read_clans_with_split
from clanlens.plans.reports import export_evaluator, save_models
from clanlens.plans.training import train_model
from clanlens.plans.upsert import upsert_clan_updates
from clanlens.runtime import map_concurrently, materialize, resolve_output_dir
from clanlens.schema import CLAN_SPEC, CLAN_TYPE, MEMBER_TROPHIES, PREDICTORS, TAG
from clanlens.sources.store import TableStore
from clanlens.sources.tables import create_local_dataframe

# Tasks that have a serving model, each with its learner and label.
TASKS = (
    Candidate("type", presets.LOGISTIC_L2, CLAN_TYPE),
    Candidate("trophies", presets.LINEAR, MEMBER_TROPHIES),
)

_VERSIONS_SCHEMA = """task string, version string, n_train bigint, n_scored bigint, score double,
    is_serving boolean, model_folder string, scored_on string"""


def deploy_saved_models(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    model_dir: str | None = None,
    out_dir: str | None = None,
    bins: int = BINS,
) -> DataFrame:
    """Train and save three end-to-end pipelines on the CSV export, then score the updates.

    The pipelines are the refitted models from `cross_validated_model_report`. Training data comes
    from ``csv_path``, falling back to the records in ``data_dir``. Models are saved to
    ``model_dir``, which defaults to a directory next to the scores.
    """
    out_dir = resolve_output_dir(spark, out_dir, "deploy_saved_models")
    model_dir = model_dir or f"{out_dir}/models"
    updates = read_distinct_updates(spark, data_dir)
    candidates = presets.with_max_bins(presets.CV_CANDIDATES, bins)
    with export_evaluator(spark, csv_path or data_dir) as evaluator:
        save_models(spark, evaluator.evaluate(candidates), model_dir)

    store = TableStore(spark, out_dir)
    model_names = [candidate.name for candidate in candidates]
    store.replace(
        {
            "scores": score_with_saved_models(
                materialize(updates), model_dir, model_names
            )
        }
    )
    return store.read("scores")


def score_with_saved_models(
    updates: DataFrame, model_dir: str, names: Sequence[str]
) -> DataFrame:
    """Score the updates using only the saved pipelines.

    Returns the columns (model, update_id, clan_tag, probability, prediction).
    """

    def score_with_model(name: str) -> DataFrame:
        model = TrainedModel.load(
            TableStore(updates.sparkSession, f"{model_dir}/{name}")
        )
        scored = model.score(updates)
        probability = col(PROBABILITY) if PROBABILITY in scored.columns else lit(None)
        return scored.select(
            lit(name).alias("model"),
            "update_id",
            TAG,
            probability.cast("double").alias(PROBABILITY),
            col(PREDICTION).cast("double"),
        )

    return reduce(
        DataFrame.union, map_concurrently(updates.sparkSession, score_with_model, names)
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain each task's model on the updated clans and promote it only if it scores better.

    'old' is trained on the export and 'new' on the current table. Both are loaded from the store
    and evaluated on the labeled rows of the current test set. Model directories are immutable and
    named by training data fingerprint, and the registry is updated last, atomically. An interrupted
    run therefore leaves the serving models unchanged, and a rerun on the same input writes nothing.
    """
    out_dir = resolve_output_dir(spark, out_dir, "retrain_and_promote")
    current_df = with_split(
        upsert_clan_updates(spark, data_dir, f"{out_dir}/clans"), TAG
    )
    sources = {"old": read_clans_with_split(spark, data_dir), "new": current_df}
    train_sets = {
        version: _Snapshot.of(get_train_rows(df)) for version, df in sources.items()
    }
    test_set = _Snapshot.of(get_test_rows(current_df))
    model_dirs = {
        (task.name, version): f"models/{task.name}/{train_set.fingerprint}"
        for task in TASKS
        for version, train_set in train_sets.items()
    }

    def compare_versions(task: Candidate) -> list[tuple]:
        results = {}
        for version, train_set in train_sets.items():
            store = TableStore(spark, f"{out_dir}/{model_dirs[task.name, version]}")
            if not store.exists():
                spec = CLAN_SPEC.only(*PREDICTORS, task.label)
                train_model(train_set.rows, spec, task.learner, task.label).save(store)
            results[version] = _evaluate_model(
                TrainedModel.load(store), task, test_set.rows
            )
        serving_version = (
            "new" if _is_better(task, results["new"][1], results["old"][1]) else "old"
        )
        return [
            (
                task.name,
                version,
                train_sets[version].n,
                *result,
                version == serving_version,
            )
            + (model_dirs[task.name, version], test_set.fingerprint)
            for version, result in results.items()
        ]

    registry = TableStore(spark, out_dir)
    entries = registry.read("versions").collect() if registry.exists() else []
    evaluated_dirs = {
        r[:2]: r.model_folder for r in entries if r.scored_on == test_set.fingerprint
    }
    if evaluated_dirs != model_dirs:
        rows = [
            r
            for task_rows in map_concurrently(spark, compare_versions, TASKS)
            for r in task_rows
        ]
        registry.replace(
            {"versions": create_local_dataframe(spark, rows, _VERSIONS_SCHEMA)}
        )
    return registry.read("versions").drop("model_folder", "scored_on")


def load_serving_model(spark: SparkSession, out_dir: str, task: str) -> TrainedModel:
    """Load the pipeline that `retrain_and_promote` last selected for 'type' or 'trophies'."""
    versions = TableStore(spark, out_dir).read("versions")
    serving_row = versions.filter((col("task") == task) & col("is_serving")).first()
    if serving_row is None:
        raise ValueError(f"No model serves the task {task!r}")
    return TrainedModel.load(TableStore(spark, f"{out_dir}/{serving_row.model_folder}"))


class _Snapshot(NamedTuple):
    """A DataFrame of typed clan records with its row count and content fingerprint."""

    rows: DataFrame
    n: int
    fingerprint: str

    @classmethod
    def of(cls, rows: DataFrame) -> "_Snapshot":
        # Serialize to JSON so that the hash depends on which columns are null.
        row_hash = xxhash64(to_json(array(*CLAN_SPEC.columns))).cast("decimal(28, 0)")
        row_count, hash_sum = rows.agg(count("*"), F.sum(row_hash)).first()
        return cls(rows, row_count, f"{row_count}-{int(hash_sum or 0) % 2**64:016x}")


def _evaluate_model(
    model: TrainedModel, task: Candidate, test_df: DataFrame
) -> tuple[int, float | None]:
    summarize = (
        classification_summary if task.learner.is_classifier else regression_summary
    )
    metrics = summarize(
        model.score_typed(test_df).withColumn(LABEL, col(task.label))
    ).first()
    return metrics["n"], metrics[task.metric]


def _is_better(task: Candidate, new: float | None, old: float | None) -> bool:
    if new is None or old is None:
        return False
    return new > old if task.learner.is_classifier else new < old
