"""Base interfaces for learners and fitted models."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame

from clanlens.operators.metrics import PREDICTION, PROBABILITY
from clanlens.runtime import map_concurrently


class Model(Protocol):
    """A fitted model that adds a prediction column to a DataFrame."""

    features: tuple[str, ...]

    def score(self, df: DataFrame) -> DataFrame: ...


class Learner(ABC):
    """An estimator that holds hyperparameters and fits a `Model`."""

    is_classifier: ClassVar[bool]

    @abstractmethod
    def fit(self, train: DataFrame, features: Sequence[str], label: str) -> Model:
        """Fit a model that predicts the label from the features, none of which may be null."""

    @classmethod
    def fit_together(
        cls,
        learners: Sequence["Learner"],
        train: DataFrame,
        features: Sequence[str],
        label: str,
    ) -> list[Model]:
        """Fit several learners of this class on the same data, sharing work where possible."""
        return map_concurrently(
            train.sparkSession,
            lambda learner: learner.fit(train, features, label),
            learners,
            2,
        )

    @classmethod
    def predict_together(cls, models: Mapping[str, Model], df: DataFrame) -> DataFrame:
        """Add a prediction column named after each model, sharing work where possible."""
        for name, model in models.items():
            df = model.score(df).withColumnRenamed(PREDICTION, name).drop(PROBABILITY)
        return df
