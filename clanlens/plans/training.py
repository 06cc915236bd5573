"""Jobs that fit a model on the training set, then evaluate it or use it for scoring.

If ``model_dir`` is set, a job saves its full pipeline there for `TrainedModel.load`.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clanlens.models.boosting import Boosting
from clanlens.models.forest import BINS, Forest
from clanlens.models.learner import Learner
from clanlens.models.linear import Linear, LinearModel
from clanlens.models.logistic import Logistic, Multinomial
from clanlens.models.trained import TrainedModel
from clanlens.models.validation import Candidate, MomentEvaluator, RowEvaluator
from clanlens.operators.cleaning import require_columns, to_typed_table
from clanlens.operators.imputation import (
    fill_missing,
    compute_fill_values,
    validate_fill_values,
)
from clanlens.operators.metrics import LABEL, PREDICTION, PROBABILITY
from clanlens.operators.splitting import (
    SPLIT,
    get_test_rows,
    get_train_rows,
    with_split,
)
from clanlens.plans import presets
from clanlens.plans.features import fit_encoding
from clanlens.plans.inputs import read_raw_clans, read_clans_with_split
from clanlens.reporting import log_table
from clanlens.runtime import cached, resolve_output_dir
from clanlens.schema import (
    CLAN_SPEC,
    CLAN_TYPE,
    CLAN_TYPES,
    MEMBER_TROPHIES,
    PREDICTOR_SPEC,
    PREDICTORS,
    TAG,
    TROPHY_MODEL_SPEC,
    TYPE_MODEL_SPEC,
)
from clanlens.sources.store import TableStore
from clanlens.sources.tables import create_local_dataframe, table_path
from clanlens.spec import TableSpec


def train_model(
    typed_df: DataFrame, spec: TableSpec, learner: Learner, label: str
) -> TrainedModel:
    """Compute fill values and fit a model on the unencoded predictors, using all input rows."""
    with cached(typed_df.select(*spec.columns)) as train_df:
        fill_values = compute_fill_values(train_df, spec)
        validate_fill_values(fill_values, spec.columns)
        model = learner.fit(fill_missing(train_df, fill_values), spec.predictors, label)
    return TrainedModel(spec, fill_values, model)


def train_type_model(
    spark: SparkSession, data_dir: str, learner: Learner
) -> TrainedModel:
    """Fit a classifier on the training set to predict whether a clan is open."""
    train_df = get_train_rows(read_clans_with_split(spark, data_dir, TYPE_MODEL_SPEC))
    return train_model(train_df, TYPE_MODEL_SPEC, learner, CLAN_TYPE)


def train_trophy_model(
    spark: SparkSession, data_dir: str, learner: Linear
) -> TrainedModel:
    """Fit a linear regression on the training set to predict a clan's mean member trophies."""
    fill_values, train_moments, _ = build_trophy_evaluator(spark, data_dir).sides()
    return TrainedModel(
        TROPHY_MODEL_SPEC,
        fill_values,
        learner.solve(train_moments, PREDICTORS, MEMBER_TROPHIES),
    )


def build_trophy_evaluator(spark: SparkSession, data_dir: str) -> MomentEvaluator:
    """Build an evaluator that reads the export once for any number of trophy regressions."""
    return MomentEvaluator(
        read_clans_with_split(spark, data_dir, TROPHY_MODEL_SPEC), TROPHY_MODEL_SPEC
    )


def save_model(
    spark: SparkSession, trained: TrainedModel, model_dir: str | None
) -> None:
    """Save the pipeline if ``model_dir`` is set."""
    if model_dir:
        trained.save(TableStore(spark, model_dir))


def fit_logistic(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    learner: Logistic = presets.LOGISTIC,
) -> DataFrame:
    """Fit the log-odds that a clan is open; return coefficients, train loss and test accuracy."""
    with cached(
        read_clans_with_split(spark, data_dir, TYPE_MODEL_SPEC).drop(TAG)
    ) as clans_df:
        candidate = Candidate("logistic", learner, CLAN_TYPE)
        [fit] = RowEvaluator(clans_df, TYPE_MODEL_SPEC).evaluate([candidate])
    save_model(spark, fit.trained, model_dir)
    model = fit.trained.model
    metrics = {"objective": model.objective, "test_accuracy": fit.metrics["accuracy"]}
    return _build_coefficient_table(spark, model.log_odds, **metrics)


def fit_logistic_l2(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Run `fit_logistic` with an L2 penalty to stabilize coefficients of correlated predictors."""
    return fit_logistic(spark, data_dir, model_dir, presets.LOGISTIC_L2)


def fit_forest(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    trees: int = presets.FOREST.trees,
    depth: int = presets.FOREST.depth,
    bins: int = BINS,
) -> DataFrame:
    """Fit a random forest and predict whether each clan in the test set is open."""
    trained = train_type_model(spark, data_dir, Forest(trees, depth, bins))
    save_model(spark, trained, model_dir)
    label = col(CLAN_TYPE).alias(LABEL)
    return _score_test_rows(spark, data_dir, trained).select(
        TAG, label, PROBABILITY, PREDICTION
    )


def fit_forest_large(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, bins: int = BINS
) -> DataFrame:
    """Run `fit_forest` with 50% more trees."""
    return fit_forest(spark, data_dir, model_dir, presets.FOREST_LARGE.trees, bins=bins)


def fit_forest_categorical(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, bins: int = BINS
) -> DataFrame:
    """Fit a forest that treats indexed features as unordered categories, and score both splits.

    This forest can isolate rare values, and the train/test performance gap shows how much it
    overfits. Fails before training if any feature has more categories than ``bins``.
    """
    spec = TYPE_MODEL_SPEC
    fill_values, encoder = fit_encoding(read_raw_clans(spark, data_dir), spec)
    validate_fill_values(fill_values, spec.columns)
    cardinalities = dict(
        zip(encoder.index.output_columns, encoder.index.sizes.values())
    )
    forest = replace(presets.FOREST, bins=bins, categories=cardinalities)

    imputed_df = fill_missing(read_clans_with_split(spark, data_dir, spec), fill_values)
    with cached(get_train_rows(imputed_df).select(*spec.columns)) as train_df:
        model = forest.fit(
            encoder.to_columns(train_df), encoder.column_names(), CLAN_TYPE
        )
    trained = TrainedModel(spec, fill_values, model, encoder)
    save_model(spark, trained, model_dir)
    label = col(CLAN_TYPE).alias(LABEL)
    return trained.score_typed(imputed_df).select(
        TAG, SPLIT, label, PROBABILITY, PREDICTION
    )


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    trees: int = presets.FOREST.trees,
    depth: int = presets.FOREST.depth,
    bins: int = BINS,
) -> DataFrame:
    """Rank the predictors by random forest feature importance (share of impurity reduction)."""
    importances = train_type_model(
        spark, data_dir, Forest(trees, depth, bins)
    ).model.importances()
    ranked = sorted(importances.items(), key=lambda item: -item[1])
    rows = [(rank, *item) for rank, item in enumerate(ranked, start=1)]
    return create_local_dataframe(
        spark, rows, "place int, predictor string, importance double"
    )


def fit_type_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict probabilities of the three clan types for each test row with a valid type label."""
    raw_df = read_raw_clans(spark, data_dir).withColumnRenamed(CLAN_TYPE, LABEL)
    clans_df = with_split(to_typed_table(raw_df, PREDICTOR_SPEC, keep=[LABEL]), TAG)
    has_valid_type = col(LABEL).isin(*CLAN_TYPES)
    with cached(get_train_rows(clans_df).select(LABEL, *PREDICTORS)) as train_df:
        fill_values = compute_fill_values(train_df, PREDICTOR_SPEC)
        validate_fill_values(fill_values, PREDICTORS)
        labeled_df = fill_missing(train_df, fill_values).filter(has_valid_type)
        model = Multinomial(CLAN_TYPES).fit(labeled_df, PREDICTORS, LABEL)
    scored_df = model.score(
        fill_missing(get_test_rows(clans_df), fill_values).filter(has_valid_type)
    )
    output_names = ("p_open", "p_invite_only", "p_closed")
    probabilities = [
        col(PROBABILITY)[i].alias(name) for i, name in enumerate(output_names)
    ]
    return scored_df.select(TAG, LABEL, *probabilities, PREDICTION)


def fit_linear(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Fit least squares to mean member trophies; return coefficients with train and test RMSE."""
    fill_values, train_moments, test_moments = build_trophy_evaluator(
        spark, data_dir
    ).sides()
    model = presets.LINEAR.solve(train_moments, PREDICTORS, MEMBER_TROPHIES)
    save_model(spark, TrainedModel(TROPHY_MODEL_SPEC, fill_values, model), model_dir)
    return _build_coefficient_table(
        spark,
        model,
        train_rmse=model.rmse(train_moments, MEMBER_TROPHIES),
        test_rmse=model.rmse(test_moments, MEMBER_TROPHIES),
    )


def fit_linear_elastic(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    learner: Linear = presets.LINEAR_ELASTIC,
) -> DataFrame:
    """Fit an elastic net to mean member trophies; return coefficients, objective and test RMSE."""
    fill_values, train_moments, test_moments = build_trophy_evaluator(
        spark, data_dir
    ).sides()
    model = learner.solve(train_moments, PREDICTORS, MEMBER_TROPHIES)
    save_model(spark, TrainedModel(TROPHY_MODEL_SPEC, fill_values, model), model_dir)
    return _build_coefficient_table(
        spark,
        model,
        objective=learner.objective(model, train_moments, MEMBER_TROPHIES),
        test_rmse=model.rmse(test_moments, MEMBER_TROPHIES),
    )


def fit_trophy_boosting(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    learner: Boosting = presets.BOOSTING,
) -> DataFrame:
    """Fit gradient-boosted trees and predict mean member trophies for each test row.

    Logs the test RMSE alongside a least-squares baseline. The difference shows the error
    introduced by assuming linearity.
    """
    learners = {"boosting": learner, "linear": presets.LINEAR}
    candidates = [
        Candidate(name, estimator, MEMBER_TROPHIES)
        for name, estimator in learners.items()
    ]
    with cached(
        read_clans_with_split(spark, data_dir, TROPHY_MODEL_SPEC).drop(TAG)
    ) as clans_df:
        boosting_fit, linear_fit = RowEvaluator(clans_df, TROPHY_MODEL_SPEC).evaluate(
            candidates
        )
    rmse_rows = [(fit.candidate.name, fit.score) for fit in (boosting_fit, linear_fit)]
    log_table(
        "Test RMSE",
        create_local_dataframe(spark, rmse_rows, "model string, rmse double"),
    )
    save_model(spark, boosting_fit.trained, model_dir)
    label = col(MEMBER_TROPHIES).alias(LABEL)
    return _score_test_rows(spark, data_dir, boosting_fit.trained).select(
        TAG, label, PREDICTION
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and return test set predictions from both logistic and both linear models.

    These predictions underlie the test metrics of those four jobs. A rerun overwrites them.
    """
    spec = CLAN_SPEC.only(CLAN_TYPE, *PREDICTORS, MEMBER_TROPHIES)
    clans_df = read_clans_with_split(spark, data_dir, spec)
    classifiers = {"logistic": presets.LOGISTIC, "logistic_l2": presets.LOGISTIC_L2}
    regressors = {"linear": presets.LINEAR, "linear_elastic": presets.LINEAR_ELASTIC}
    with cached(get_train_rows(clans_df).select(*spec.columns)) as typed_df:
        fill_values = compute_fill_values(typed_df, spec)
        validate_fill_values(fill_values, spec.columns)
        train_df = fill_missing(typed_df, fill_values)
        models = Logistic.fit_together(
            [*classifiers.values()], train_df, PREDICTORS, CLAN_TYPE
        )
        models += Linear.fit_together(
            [*regressors.values()], train_df, PREDICTORS, MEMBER_TROPHIES
        )

    scored_df = fill_missing(get_test_rows(clans_df), fill_values).select(
        TAG, *spec.columns
    )
    for name, model in zip(classifiers | regressors, models):
        rename_map = {
            column: f"{name}_{column}" for column in (PROBABILITY, PREDICTION)
        }
        scored_df = model.score(scored_df).withColumnsRenamed(rename_map)
    store = TableStore(spark, resolve_output_dir(spark, out_dir, "holdout_predictions"))
    store.replace({"predictions": scored_df.drop(*PREDICTORS)})
    return store.read("predictions")


def score_updates_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write and return a saved model's prediction for every update. A rerun overwrites the scores.

    Without ``model_dir``, first trains the least-squares trophy model and saves it in ``out_dir``.
    """
    out_dir = resolve_output_dir(spark, out_dir, "score_updates_saved_model")
    model_store = TableStore(spark, model_dir or f"{out_dir}/model")
    if not model_dir:
        train_trophy_model(spark, data_dir, presets.LINEAR).save(model_store)
    model = TrainedModel.load(model_store)

    # Use the Parquet files' schema: an explicit schema would read a missing predictor as nulls.
    updates_df = spark.read.parquet(table_path(data_dir, "clan_updates"))
    require_columns(updates_df, ["update_id", TAG])
    scores_df = (
        model.score(updates_df)
        .select("update_id", TAG, "n_filled", PREDICTION)
        .distinct()
    )
    store = TableStore(spark, out_dir)
    store.replace({"scores": scores_df})
    return store.read("scores")


def _score_test_rows(
    spark: SparkSession, data_dir: str, trained: TrainedModel
) -> DataFrame:
    test_df = get_test_rows(read_clans_with_split(spark, data_dir, trained.spec))
    return trained.score_typed(fill_missing(test_df, trained.fills))


def _build_coefficient_table(
    spark: SparkSession, model: LinearModel, **figures: float | None
) -> DataFrame:
    """Return one row per model term, with the metrics in ``figures`` repeated on each row."""
    schema = ", ".join(
        ["term string", *(f"{name} double" for name in ("coefficient", *figures))]
    )
    return create_local_dataframe(
        spark, [(*term, *figures.values()) for term in model.terms()], schema
    )
