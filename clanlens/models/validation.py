"""Hold-out evaluation, cross-validation and grid search.

Input rows are typed, may contain nulls, and carry the split and folds assigned by `with_split`.
To prevent data leakage, all learned state (fill values, category dictionaries, scaling and the
model) is recomputed for every fit from that fit's training rows only.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from statistics import fmean
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from clanlens.functions.columns import column
from clanlens.models.folds import FoldStatistics, is_fitted, is_held_out
from clanlens.models.learner import Learner, Model
from clanlens.models.trained import TrainedModel
from clanlens.operators.encoding import FeatureEncoder
from clanlens.operators.imputation import FillValues, fill_missing, validate_fill_values
from clanlens.operators.indexing import CategoryIndex
from clanlens.operators.metrics import (
    LABEL,
    PREDICTION,
    classification_summary,
    regression_summary,
)
from clanlens.operators.moments import Moments, Scatter, moments_by_group
from clanlens.operators.profiling import HIGH_CARDINALITY
from clanlens.operators.scaling import Scaling
from clanlens.operators.splitting import FOLD, FOLDS
from clanlens.reporting import log
from clanlens.runtime import cached, map_concurrently
from clanlens.spec import TableSpec

CONCURRENT_FOLDS = 3

# Maximum number of learner families fitted concurrently on the same rows, so that each can use
# the idle time between the others' steps.
CONCURRENT_FAMILIES = 3


@dataclass(frozen=True)
class Candidate:
    """A model configuration to evaluate: learner, label and whether to standardise features."""

    name: str
    learner: Learner
    label: str
    standardize: bool = False

    @property
    def metric(self) -> str:
        """The name of the metric used to evaluate this candidate."""
        return "weighted_f1" if self.learner.is_classifier else "rmse"


@dataclass(frozen=True)
class Evaluation:
    """One fit of a candidate, evaluated on a held-out fold, or on the test set if fold is None."""

    candidate: Candidate
    fold: int | None
    n_fit: int
    trained: TrainedModel
    metrics: Mapping[str, Any]

    @property
    def n_scored(self) -> int:
        """The number of held-out rows."""
        return self.metrics["n"]

    @property
    def score(self) -> float | None:
        """The value of the candidate's metric, or None if no rows were held out."""
        return self.metrics[self.candidate.metric]


class Evaluator(Protocol):
    """Fits candidates and evaluates them on a held-out fold or the test set."""

    def evaluate(
        self, candidates: Sequence[Candidate], folds: Sequence[int | None] = (None,)
    ) -> list[Evaluation]: ...


class RowEvaluator:
    """Evaluates any learner by training it on ``rows``, which the caller should cache.

    Counts, fill values and category dictionaries for all fits are computed in one pass. With
    ``encode``, the features are the output columns of a `FeatureEncoder` rather than the unencoded
    predictors. Each column's encoding strategy is chosen on the full training set, and each fold
    learns its own dictionaries. At most ``concurrent_folds`` fits run at a time, and only their
    training rows are cached.
    """

    def __init__(
        self,
        rows: DataFrame,
        spec: TableSpec,
        encode: bool = False,
        concurrent_folds: int = CONCURRENT_FOLDS,
    ):
        self._rows = rows
        self._spec = spec
        self._concurrent_folds = concurrent_folds
        self.statistics = FoldStatistics(rows, spec, with_values=encode)
        self.encoder = None
        if encode:
            histogram = self.statistics.clean_histogram(None)
            index = CategoryIndex.from_histogram(
                histogram, spec.predictors, HIGH_CARDINALITY
            )
            self.encoder = FeatureEncoder(spec.predictors, index)

    def evaluate(
        self, candidates: Sequence[Candidate], folds: Sequence[int | None] = (None,)
    ) -> list[Evaluation]:
        """Return one evaluation per fold and candidate."""
        _check_labels(self._spec, candidates)
        results = map_concurrently(
            self._rows.sparkSession,
            lambda fold: self._hold_out(fold, candidates),
            folds,
            self._concurrent_folds,
        )
        return [evaluation for result in results for evaluation in result]

    def _hold_out(
        self, fold: int | None, candidates: Sequence[Candidate]
    ) -> list[Evaluation]:
        features = list(self._spec.predictors)
        encoder = self.encoder
        fill_values = self.statistics.fills(fold)
        validate_fill_values(
            fill_values, [*features, *{candidate.label for candidate in candidates}]
        )
        imputed_df = fill_missing(self._rows, fill_values)
        train_df = imputed_df.filter(is_fitted(fold))
        holdout_df = imputed_df.filter(is_held_out(fold))

        with ExitStack() as caches:
            if encoder:
                if fold is not None:
                    encoder = encoder.refit(self.statistics.clean_histogram(fold))
                features = encoder.column_names()
                train_df = caches.enter_context(cached(encoder.to_columns(train_df)))
                holdout_df = encoder.to_columns(holdout_df)
            scaling = Scaling({})
            if any(candidate.standardize for candidate in candidates):
                scaling = Scaling.fit(train_df, features)
                train_df, holdout_df = scaling.transform(train_df), scaling.transform(
                    holdout_df
                )
            models = _fit_candidates(
                candidates, train_df, features, scaling.output_columns
            )

        evaluations = []
        model_metrics = _evaluate_models(candidates, models, holdout_df)
        for candidate, model, metrics in zip(candidates, models, model_metrics):
            candidate_scaling = scaling if candidate.standardize else None
            trained = TrainedModel(
                self._spec, fill_values, model, encoder, candidate_scaling
            )
            n_fit = self.statistics.n_fit(fold)
            evaluations.append(Evaluation(candidate, fold, n_fit, trained, metrics))
        return evaluations


class MomentEvaluator:
    """Evaluates linear learners on unencoded predictors, using moments computed in one pass."""

    def __init__(self, rows: DataFrame, spec: TableSpec):
        self._spec = spec
        self._by_fold = moments_by_group(rows, spec.columns, col(FOLD))

    def sides(self, fold: int | None = None) -> tuple[FillValues, Scatter, Scatter]:
        """Return a fold's fill values and the `Scatter` of its imputed train and held-out rows."""
        columns = self._spec.columns
        moments = self._by_fold
        train = Moments.total(
            columns, (moments[key] for key in moments if key not in (None, fold))
        )
        holdout = Moments.total(
            columns, (moments[key] for key in moments if key == fold)
        )
        fill_values = train.fills(self._spec)
        validate_fill_values(fill_values, columns)
        return fill_values, train.scatter(fill_values), holdout.scatter(fill_values)

    def evaluate(
        self, candidates: Sequence[Candidate], folds: Sequence[int | None] = (None,)
    ) -> list[Evaluation]:
        """Return one evaluation per fold and candidate."""
        _check_labels(self._spec, candidates)
        evaluations = []
        for fold in folds:
            fill_values, train, holdout = self.sides(fold)
            for candidate in candidates:
                model = candidate.learner.solve(
                    train, self._spec.predictors, candidate.label
                )
                metrics = {"n": holdout.n, "rmse": model.rmse(holdout, candidate.label)}
                trained = TrainedModel(self._spec, fill_values, model)
                evaluations.append(
                    Evaluation(candidate, fold, train.n, trained, metrics)
                )
        return evaluations


@dataclass(frozen=True)
class Validation:
    """A candidate's per-fold evaluations, and its refit on the full training set, if any."""

    candidate: Candidate
    folds: tuple[Evaluation, ...]
    refit: Evaluation | None

    @property
    def mean_score(self) -> float | None:
        """The unweighted mean score over non-empty folds."""
        scores = [fold.score for fold in self.folds if fold.score is not None]
        return fmean(scores) if scores else None


def cross_validate(
    evaluator: Evaluator, candidates: Sequence[Candidate], folds: int = FOLDS
) -> list[Validation]:
    """Score every candidate on each fold, refit on the full training set and score the test set."""
    return _build_validations(
        candidates, evaluator.evaluate(candidates, [*range(folds), None])
    )


def grid_search(
    evaluator: Evaluator, candidates: Sequence[Candidate], folds: int = FOLDS
) -> list[Validation]:
    """Like `cross_validate`, but only the candidate with the best mean score is refitted.

    Ties go to the candidate listed first. The test set is not used for model selection.
    """
    if len({candidate.metric for candidate in candidates}) != 1:
        raise ValueError(
            "A grid needs at least one candidate, and all must share one metric"
        )
    evaluations = evaluator.evaluate(candidates, range(folds))
    select_best = max if candidates[0].learner.is_classifier else min
    best = select_best(
        candidates,
        key=lambda candidate: _build_validation(candidate, evaluations).mean_score,
    )
    return _build_validations(candidates, evaluations + evaluator.evaluate([best]))


def _check_labels(spec: TableSpec, candidates: Sequence[Candidate]) -> None:
    for candidate in candidates:
        if candidate.label not in spec.outcomes:
            raise ValueError(
                f"Make {candidate.label} an outcome, or it would be its own feature"
            )


def _build_validation(
    candidate: Candidate, evaluations: Sequence[Evaluation]
) -> Validation:
    by_fold = {
        result.fold: result for result in evaluations if result.candidate is candidate
    }
    refit = by_fold.pop(None, None)
    return Validation(candidate, tuple(by_fold.values()), refit)


def _build_validations(
    candidates: Sequence[Candidate], evaluations: Sequence[Evaluation]
) -> list[Validation]:
    validations = [
        _build_validation(candidate, evaluations) for candidate in candidates
    ]
    for candidate, validation in zip(candidates, validations):
        log.info(
            "Mean fold %s of %s: %s",
            candidate.metric,
            candidate.name,
            validation.mean_score,
        )
    return validations


def _fit_candidates(
    candidates: Sequence[Candidate],
    rows: DataFrame,
    features: list[str],
    scaled_cols: list[str],
) -> list[Model]:
    """Fit one model per candidate, batching learners that have the same class and inputs."""
    families = defaultdict(list)
    for i, candidate in enumerate(candidates):
        families[
            type(candidate.learner), candidate.standardize, candidate.label
        ].append(i)

    def fit_family(family: tuple[type[Learner], bool, str]) -> dict[int, Model]:
        learner_cls, standardize, label = family
        learners = [candidates[i].learner for i in families[family]]
        models = learner_cls.fit_together(
            learners, rows, scaled_cols if standardize else features, label
        )
        return dict(zip(families[family], models))

    by_family = map_concurrently(
        rows.sparkSession, fit_family, families, CONCURRENT_FAMILIES
    )
    models_by_index = {i: model for models in by_family for i, model in models.items()}
    return [models_by_index[i] for i in range(len(candidates))]


def _evaluate_models(
    candidates: Sequence[Candidate], models: Sequence[Model], holdout_df: DataFrame
) -> list[dict[str, Any]]:
    """Compute each model's metrics, with one aggregation for classifiers and one for regressors."""
    metrics = {}
    for is_classifier, summarize in (
        (True, classification_summary),
        (False, regression_summary),
    ):
        scored_df = holdout_df
        result_structs = {}
        models_by_learner = defaultdict(dict)
        for i, (candidate, model) in enumerate(zip(candidates, models)):
            if candidate.learner.is_classifier == is_classifier:
                label = column(candidate.label).alias(LABEL)
                prediction_col = f"_prediction_{i}"
                prediction = col(prediction_col).alias(PREDICTION)
                result_structs[i] = struct(lit(i).alias("model"), label, prediction)
                models_by_learner[type(candidate.learner)][prediction_col] = model
        for learner_cls, models_by_column in models_by_learner.items():
            scored_df = learner_cls.predict_together(models_by_column, scored_df)
        if result_structs:
            stacked_df = scored_df.select(inline(array(*result_structs.values())))
            summaries = {
                row.model: row for row in summarize(stacked_df, ["model"]).collect()
            }
            summaries = summaries or dict.fromkeys(
                result_structs, summarize(stacked_df.limit(0)).first()
            )
            metrics |= {i: row.asDict() for i, row in summaries.items()}
    return [metrics[i] for i in range(len(candidates))]
