"""Logistic regression, scored with native column expressions.

A single model is fitted with MLlib. Multiple models on the same data share one cache and each
pass over it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, element_at, exp, lit

from clanlens.functions.batches import array_columns
from clanlens.functions.columns import column, double_array
from clanlens.functions.vectors import dense_vector
from clanlens.models.descent import minimize, run_batched_searches
from clanlens.models.instances import labeled_vectors
from clanlens.models.learner import Learner
from clanlens.models.linear import LinearModel
from clanlens.operators.metrics import PREDICTION, PROBABILITY
from clanlens.operators.vectors import FEATURES
from clanlens.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

DECISION_THRESHOLD = 0.5


def with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    """Add ``probability`` of class 1, and ``prediction``, which is 1 above the threshold."""
    prediction = (F.col(PROBABILITY) > DECISION_THRESHOLD).cast("int")
    return df.withColumn(PROBABILITY, probability).withColumn(PREDICTION, prediction)


@dataclass(frozen=True)
class LogisticModel:
    """A linear model of the log-odds of class 1, with its regularised training loss if known."""

    log_odds: LinearModel
    objective: float | None = None

    @property
    def features(self) -> tuple[str, ...]:
        """The feature column names, in order."""
        return self.log_odds.features

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` of class 1 and ``prediction``."""
        return with_prediction(df, 1 / (1 + exp(-self.log_odds.value())))


@dataclass(frozen=True)
class Logistic(Learner):
    """Elastic-net logistic regression for a 0/1 label. Minimises::

        mean log-loss + reg * (l1_ratio * sum(|b|) + (1 - l1_ratio) * sum(b^2) / 2)

    Here b is a coefficient times its feature's sample standard deviation. The intercept is not
    penalised.
    """

    reg: float = 0.0
    l1_ratio: float = 0.0
    max_iter: int = 20

    is_classifier: ClassVar[bool] = True

    def fit(
        self, train_df: DataFrame, features: Sequence[str], label: str
    ) -> LogisticModel:
        """Fit with about one pass per iteration, over blocks that MLlib caches internally."""
        mllib_model = LogisticRegression(
            family="binomial",
            regParam=self.reg,
            elasticNetParam=self.l1_ratio,
            maxIter=self.max_iter,
        ).fit(labeled_vectors(train_df, features, label))
        coefficients = dict(zip(features, mllib_model.coefficients.toArray().tolist()))
        log_odds = LinearModel(mllib_model.intercept, coefficients)
        return LogisticModel(log_odds, mllib_model.summary.objectiveHistory[-1])

    @classmethod
    def fit_together(
        cls,
        learners: Sequence["Logistic"],
        train_df: DataFrame,
        features: Sequence[str],
        label: str,
    ) -> list[LogisticModel]:
        """Fit the same models as `fit`, sharing about one pass per iteration across learners."""
        if len(learners) < 2:
            return super().fit_together(learners, train_df, features, label)
        points_df = train_df.select(double_array([*features, label]).alias("points"))
        packed_df = points_df.mapInArrow(
            _pack_batches, "types array<string>, columns array<binary>"
        )
        blocks = packed_df.rdd.map(_unpack_block).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            n, means, m2 = blocks.map(_block_moments).fold(
                (0, 0.0, 0.0), _merge_moments
            )
            if not n or not m2[-1]:
                # The loss has no minimum unless both classes are present.
                return super().fit_together(learners, train_df, features, label)
            centre = means[:-1]
            stddevs = np.sqrt(m2[:-1] / (n - 1))
            scale = 1 / np.where(stddevs > 0, stddevs, np.inf)

            def compute_loss_and_gradient(
                params: np.ndarray,
            ) -> Iterator[tuple[float, np.ndarray]]:
                weights = params * np.append(scale, 1)
                averages = (
                    blocks.map(partial(_loss_sums, centre, weights)).reduce(add) / n
                )
                return zip(averages[:, 0], averages[:, 1:] * np.append(scale, 1))

            # A parameter vector holds the standardised coefficients followed by the intercept.
            init_params = np.append(
                np.zeros(len(features)), np.log(means[-1] / (1 - means[-1]))
            )
            penalty_mask = np.append(np.ones(len(features)), 0)
            searches = []
            for learner in learners:
                l1, l2 = learner.reg * learner.l1_ratio, learner.reg * (
                    1 - learner.l1_ratio
                )
                searches.append(
                    minimize(
                        init_params,
                        l1 * penalty_mask,
                        l2 * penalty_mask,
                        learner.max_iter,
                    )
                )
            results = run_batched_searches(searches, compute_loss_and_gradient)
        finally:
            blocks.unpersist()

        models = []
        for result in results:
            coefficients = result.point[:-1] * scale
            intercept = float(result.point[-1] - coefficients @ centre)
            log_odds = LinearModel(
                intercept, dict(zip(features, coefficients.tolist()))
            )
            models.append(LogisticModel(log_odds, float(result.objective)))
        return models


@dataclass(frozen=True)
class MultinomialModel:
    """A fitted multinomial logistic regression model with named classes."""

    classes: tuple[str, ...]
    features: tuple[str, ...]
    fitted: LogisticRegressionModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability``, an array in class order, and ``prediction``, the most likely class.

        Ties go to the class listed first.
        """
        scored_df = self.fitted.transform(
            df.withColumn(FEATURES, dense_vector(self.features))
        )
        max_position = array_position(PROBABILITY, array_max(PROBABILITY)).cast("int")
        return (
            scored_df.withColumn(PROBABILITY, vector_to_array(F.col(PROBABILITY)))
            .withColumn(PREDICTION, element_at(lit(list(self.classes)), max_position))
            .select(*map(column, df.columns), PROBABILITY, PREDICTION)
        )


@dataclass(frozen=True)
class Multinomial:
    """Unregularised multinomial regression. Every string label must be one of ``classes``."""

    classes: tuple[str, ...]
    max_iter: int = 100

    def fit(
        self, train_df: DataFrame, features: Sequence[str], label: str
    ) -> MultinomialModel:
        """Fit until convergence, for at most ``max_iter`` iterations."""
        class_index = array_position(lit(list(self.classes)), column(label)) - 1
        vectors_df = labeled_vectors(
            train_df.withColumn(label, class_index), features, label, len(self.classes)
        )
        mllib_model = LogisticRegression(
            family="multinomial", maxIter=self.max_iter
        ).fit(vectors_df)
        return MultinomialModel(self.classes, tuple(features), mllib_model)


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Validate each non-empty batch and pack it into one row, downcasting columns losslessly."""
    for batch in filter(len, batches):
        columns = np.ascontiguousarray(array_columns(batch.column(0)))
        if not np.isfinite(columns).all():
            raise ValueError("Features and labels must not be null, NaN or infinite")
        if not np.isin(columns[-1], (0, 1)).all():
            raise ValueError("Labels must be 0 or 1")
        downcast = list(map(_downcast, columns))
        dtypes = [col.dtype.str for col in downcast]
        data = [col.tobytes() for col in downcast]
        yield pa.record_batch([[dtypes], [data]], ["types", "columns"])


def _downcast(values: np.ndarray) -> np.ndarray:
    max_abs = abs(values).max()
    if max_abs < 2**31 and (values == np.rint(values)).all():
        return values.astype(np.min_scalar_type(-int(max_abs) - 1))
    return values


def _unpack_block(row: tuple[list[str], list[bytes]]) -> list[np.ndarray]:
    return [np.frombuffer(data, dtype) for dtype, data in zip(*row)]


def _block_moments(block: list[np.ndarray]) -> tuple:
    """Return a block's row count, and each column's mean and sum of squared deviations (M2)."""
    values = np.array(block, float)
    offsets = values - values[:, :1]
    return (
        len(block[0]),
        values[:, 0] + offsets.mean(axis=1),
        offsets.var(axis=1) * len(block[0]),
    )


def _merge_moments(first: tuple, second: tuple) -> tuple:
    (n_a, mean_a, m2_a), (n_b, mean_b, m2_b) = first, second
    delta = mean_b - mean_a
    weight_b = n_b / (n_a + n_b or 1)
    return n_a + n_b, mean_a + delta * weight_b, m2_a + m2_b + delta**2 * n_a * weight_b


def _loss_sums(
    centre: np.ndarray, weights: np.ndarray, block: list[np.ndarray]
) -> np.ndarray:
    """Return a block's summed log-loss followed by its gradient, for each row of ``weights``."""
    values, labels = np.array(block, float), block[-1]
    values[:-1] -= centre[:, None]
    values[-1] = 1
    # Negate rows with label 1, so that each margin is the log-odds of the incorrect class.
    values *= 1.0 - 2 * labels
    margins = weights @ values
    odds = np.exp(-abs(margins))
    loss = np.maximum(margins, 0) + np.log1p(odds)
    return np.column_stack([loss.sum(axis=1), np.exp(margins - loss) @ values.T])
