"""Four end-to-end jobs, each reading the raw CSV export and returning one result table.

``source`` is a path to CSV files with headers, or a data directory containing their records. Each
job also logs diagnostics, such as the inferred schema, a sample row and null counts after cleaning.
Pass ``multi_line=False`` for files with one record per line, so that Spark can split them.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from clanlens.functions.columns import to_ddl
from clanlens.models.forest import BINS
from clanlens.models.validation import (
    CONCURRENT_FOLDS,
    Evaluation,
    RowEvaluator,
    cross_validate,
)
from clanlens.operators.cleaning import drop_null_rows, to_typed_table
from clanlens.operators.imputation import (
    FillValues,
    fill_missing,
    compute_fill_values,
    validate_fill_values,
)
from clanlens.operators.indexing import CategoryIndex
from clanlens.operators.metrics import CONFUSION_CELLS, CLASS_METRICS
from clanlens.operators.profiling import (
    HIGH_CARDINALITY,
    group_means,
    missing_value_summary,
    null_counts,
    preview,
)
from clanlens.operators.reshaping import add_missing_keys
from clanlens.operators.splitting import get_train_rows, with_split
from clanlens.operators.vectors import (
    assemble_features,
    slot_cardinality,
    get_slot_names,
    extract_vector_slot,
)
from clanlens.plans import presets
from clanlens.reporting import log, log_table
from clanlens.runtime import cached, materialize
from clanlens.schema import (
    CLAN_SPEC,
    CLAN_TYPE,
    LOCATION,
    PERFORMANCE_MEANS,
    PREDICTORS,
    TAG,
)
from clanlens.sources.csv import infer_schema, schema_report
from clanlens.sources.export import Export, open_export
from clanlens.sources.store import TableStore
from clanlens.sources.tables import create_local_dataframe

_METRIC_TYPES = dict.fromkeys(CONFUSION_CELLS, "bigint") | dict.fromkeys(
    [*CLASS_METRICS, "rmse"], "double"
)


def holdout_model_report(
    spark: SparkSession,
    source: str,
    model_dir: str | None = None,
    bins: int = BINS,
    multi_line: bool = True,
) -> DataFrame:
    """Train six models on 80% of the CSV export and evaluate them on the holdout set.

    Returns one row per model: train and test row counts, plus confusion matrix counts and
    classification metrics, or RMSE. If ``model_dir`` is set, each pipeline is saved there by name.
    """
    with export_evaluator(spark, source, multi_line) as evaluator:
        fits = evaluator.evaluate(
            presets.with_max_bins(presets.HOLDOUT_CANDIDATES, bins)
        )
    save_models(spark, fits, model_dir)
    _log_confusion_matrices(spark, fits)
    rows = [
        (fit.candidate.name, fit.n_fit, fit.n_scored, *_get_metric_values(fit))
        for fit in fits
    ]
    schema = f"model string, n_train bigint, n_test bigint, {to_ddl(_METRIC_TYPES)}"
    return create_local_dataframe(spark, rows, schema)


def cross_validated_model_report(
    spark: SparkSession,
    source: str,
    model_dir: str | None = None,
    bins: int = BINS,
    multi_line: bool = True,
    concurrent_folds: int = CONCURRENT_FOLDS,
) -> DataFrame:
    """Cross-validate three models on the CSV export, then refit and evaluate them.

    Returns the columns of `holdout_model_report`, plus the five-fold mean score as ``cv_score``.
    If ``model_dir`` is set, each refitted pipeline is saved there by name.
    """
    with export_evaluator(spark, source, multi_line, concurrent_folds) as evaluator:
        results = cross_validate(
            evaluator, presets.with_max_bins(presets.CV_CANDIDATES, bins)
        )
    fits = [result.refit for result in results]
    save_models(spark, fits, model_dir)
    _log_confusion_matrices(spark, fits)
    rows = [
        (
            fit.candidate.name,
            fit.n_fit,
            fit.n_scored,
            result.mean_score,
            *_get_metric_values(fit),
        )
        for fit, result in zip(fits, results)
    ]
    schema = f"model string, n_train bigint, n_test bigint, cv_score double, {to_ddl(_METRIC_TYPES)}"
    return create_local_dataframe(spark, rows, schema)


def location_missing_report(
    spark: SparkSession, source: str, multi_line: bool = True
) -> DataFrame:
    """Return the count and percentage of clans in the CSV export with and without a location."""
    return missing_value_summary(
        _open_and_describe(spark, source, multi_line).rows(), LOCATION
    )


def feature_slot_diagnostic(
    spark: SparkSession,
    source: str,
    slot: int = 31,
    threshold: int = HIGH_CARDINALITY,
    multi_line: bool = True,
) -> DataFrame:
    """Report each feature slot's cardinality to find those that exceed a tree model's bin limit.

    The feature vector contains the predictors followed by their category indexes. ``too_many``
    flags indexed features with more than ``threshold`` categories. The selected ``slot`` is also
    extracted as an integer column, and its most frequent values are logged.
    """
    raw_df = _open_and_describe(spark, source, multi_line).even_rows()
    with cached(
        to_typed_table(raw_df, CLAN_SPEC, keep=[LOCATION]).drop(TAG)
    ) as typed_df:
        log_table("Missing locations", missing_value_summary(typed_df, LOCATION))
        clean_df = _impute_and_drop_nulls(
            typed_df, compute_fill_values(typed_df, CLAN_SPEC)
        ).select(*PREDICTORS)
        index = CategoryIndex.fit(clean_df, PREDICTORS)
        features_df = assemble_features(
            index.transform(clean_df), [*PREDICTORS, *index.output_columns]
        )
        counts_df = extract_vector_slot(features_df, slot).groupBy("slot_value").count()
        top_values_df = preview(counts_df, 10, [desc("count"), "slot_value"])
        log_table(f"Commonest values of slot {slot}", top_values_df)
        cardinality_df = materialize(slot_cardinality(features_df))
    slot_names = get_slot_names(features_df)
    is_high_cardinality = (col("slot") >= len(PREDICTORS)) & (
        col("n_distinct") > threshold
    )
    return add_missing_keys(
        cardinality_df, "slot", range(len(slot_names)), zero=["n_distinct"]
    ).select(
        "slot",
        lit(slot_names)[col("slot")].alias("feature_name"),
        "n_distinct",
        "max_value",
        is_high_cardinality.alias("too_many"),
    )


@contextmanager
def export_evaluator(
    spark: SparkSession,
    source: str,
    multi_line: bool = True,
    concurrent_folds: int = CONCURRENT_FOLDS,
) -> Iterator[RowEvaluator]:
    """Profile, cast and split the export; yield an evaluator with encoding fit on training rows."""
    typed_df = to_typed_table(
        _open_and_describe(spark, source, multi_line).even_rows(), CLAN_SPEC
    )
    with cached(with_split(typed_df, TAG).drop(TAG)) as clans_df:
        evaluator = RowEvaluator(
            clans_df, CLAN_SPEC, encode=True, concurrent_folds=concurrent_folds
        )
        fill_values = evaluator.statistics.fills(None)
        train_df = get_train_rows(_impute_and_drop_nulls(clans_df, fill_values))
        # A column with no fill value is null in every training row, so all would be dropped.
        validate_fill_values(fill_values, CLAN_SPEC.columns)
        log.info(
            "High-cardinality predictors: %s",
            ", ".join(evaluator.encoder.hashed) or "none",
        )
        log_table(
            "Performance by clan type",
            group_means(train_df, [CLAN_TYPE], PERFORMANCE_MEANS),
        )
        yield evaluator


def save_models(
    spark: SparkSession, fits: Sequence[Evaluation], model_dir: str | None
) -> None:
    """Save each fitted pipeline under its candidate name if ``model_dir`` is set."""
    for fit in fits if model_dir else ():
        fit.trained.save(TableStore(spark, f"{model_dir}/{fit.candidate.name}"))


def _open_and_describe(spark: SparkSession, source: str, multi_line: bool) -> Export:
    export = open_export(spark, source, multi_line)
    raw_df = export.rows()
    log_table(
        "Schema inferred from the export", schema_report(spark, infer_schema(raw_df))
    )
    log_table("First row of the export", preview(raw_df))
    return export


def _impute_and_drop_nulls(typed_df: DataFrame, fills: FillValues) -> DataFrame:
    """Impute missing values, log the remaining null counts, and drop rows that still have nulls."""
    imputed_df = fill_missing(typed_df, fills)
    log_table(
        "Nulls left after cleaning",
        null_counts(imputed_df, list(fills)),
        logging.WARNING,
    )
    return drop_null_rows(imputed_df, list(fills))


def _get_metric_values(fit: Evaluation) -> list[float | None]:
    return [fit.metrics.get(name) for name in _METRIC_TYPES]


def _log_confusion_matrices(spark: SparkSession, fits: Sequence[Evaluation]) -> None:
    schema = "label string, predicted_other bigint, predicted_open bigint"
    for fit in fits:
        if fit.candidate.learner.is_classifier:
            tn, fp, fn, tp = (fit.metrics[cell] for cell in CONFUSION_CELLS)
            matrix_df = create_local_dataframe(
                spark, [("other", tn, fp), ("open", fn, tp)], schema
            )
            log_table(f"Confusion matrix of {fit.candidate.name}", matrix_df)
