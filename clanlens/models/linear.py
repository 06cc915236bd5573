"""Least-squares and elastic-net regression, solved from the moments of the training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
from pyspark.sql import Column, DataFrame

from clanlens.functions.columns import weighted_sum
from clanlens.models.learner import Learner
from clanlens.operators.metrics import PREDICTION
from clanlens.operators.moments import Scatter, collect_moments

INTERCEPT = "intercept"

# Correlation matrix singular values below this cutoff reflect exact collinearity plus rounding.
RANK_TOLERANCE = 1e-12
_STEP_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature, on the original feature scale."""

    intercept: float
    coefficients: Mapping[str, float]

    @property
    def features(self) -> tuple[str, ...]:
        """The feature column names, in order."""
        return tuple(self.coefficients)

    def terms(self) -> list[tuple[str, float]]:
        """Return (term, coefficient) pairs, starting with the intercept."""
        return [(INTERCEPT, self.intercept), *self.coefficients.items()]

    def value(self) -> Column:
        """Return the prediction as a column expression."""
        return weighted_sum(self.coefficients, self.intercept)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        return df.withColumn(PREDICTION, self.value())

    def rmse(self, scatter: Scatter, target: str) -> float | None:
        """Compute the RMSE from summary statistics, or return None if there are no rows."""
        if not scatter.n:
            return None
        scatter = scatter.select([*self.features, target])
        weights = np.array([*self.coefficients.values(), -1.0])
        bias = self.intercept + weights @ scatter.means
        variance = weights @ scatter.covariance @ weights
        tolerance = (
            8
            * np.finfo(float).eps
            * (abs(weights) @ abs(scatter.covariance) @ abs(weights))
        )
        return float(np.sqrt(bias**2 + (variance if variance > tolerance else 0.0)))


@dataclass(frozen=True)
class Linear(Learner):
    """Minimises the same objective as MLlib's LinearRegression::

        MSE / 2 + reg * (l1_ratio * sum(|b|) + (1 - l1_ratio) * sum(b^2) / (2 * s))

    Here b is a coefficient times its feature's population standard deviation, and s is that of the
    target. The fit is thus the same for raw and standardised features. A constant feature gets a
    coefficient of 0, and collinear features share their weight. Only an L1 penalty requires
    iterations, and they do not rescan the data.
    """

    reg: float = 0.0
    l1_ratio: float = 0.0
    max_iter: int = 10_000

    is_classifier: ClassVar[bool] = False

    def fit(self, train: DataFrame, features: Sequence[str], label: str) -> LinearModel:
        """Fit in one pass over the data."""
        return self.fit_together([self], train, features, label)[0]

    @classmethod
    def fit_together(
        cls,
        learners: Sequence["Linear"],
        train: DataFrame,
        features: Sequence[str],
        label: str,
    ) -> list[LinearModel]:
        """Fit all learners from moments collected in a single pass."""
        scatter = collect_moments(train, [*features, label]).scatter()
        return [learner.solve(scatter, features, label) for learner in learners]

    def solve(
        self, scatter: Scatter, features: Sequence[str], target: str
    ) -> LinearModel:
        """Fit from precomputed summary statistics."""
        if not scatter.n:
            raise ValueError("Cannot fit: there are no training rows")
        non_constant = [
            name
            for name in features
            if scatter.deviation(name) and scatter.deviation(target)
        ]
        scatter = scatter.select([*non_constant, target])
        scale = np.sqrt(scatter.covariance.diagonal()[:-1])
        l1, l2 = self._penalties(scatter.deviation(target))
        hessian = scatter.covariance[:-1, :-1] / np.outer(scale, scale) + l2 * np.eye(
            len(scale)
        )
        slopes = (
            _coordinate_descent(
                hessian, scatter.covariance[:-1, -1] / scale, l1, self.max_iter
            )
            / scale
        )
        coefficients = dict.fromkeys(features, 0.0) | dict(
            zip(non_constant, slopes.tolist())
        )
        return LinearModel(
            float(scatter.means[-1] - slopes @ scatter.means[:-1]), coefficients
        )

    def objective(self, model: LinearModel, scatter: Scatter, target: str) -> float:
        """Evaluate the regularised objective for a model from its training summary statistics."""
        b = np.array(
            [
                slope * scatter.deviation(name)
                for name, slope in model.coefficients.items()
            ]
        )
        l1, l2 = self._penalties(scatter.deviation(target))
        return float(
            model.rmse(scatter, target) ** 2 / 2 + l1 * abs(b).sum() + l2 * (b @ b) / 2
        )

    def _penalties(self, target_stddev: float) -> tuple[float, float]:
        l2 = self.reg * (1 - self.l1_ratio) / target_stddev if target_stddev else 0.0
        return self.reg * self.l1_ratio, l2


def _coordinate_descent(
    hessian: np.ndarray, cov_xy: np.ndarray, l1: float, max_iter: int
) -> np.ndarray:
    """Return the b that minimises ``b @ hessian @ b / 2 - cov_xy @ b + l1 * sum(|b|)``.

    Coordinate descent finds the signs but converges slowly when features are correlated. With the
    signs known the problem is a linear system, so each sweep is followed by an active-set solve.
    """

    def solve_active_set(signs: np.ndarray, active: np.ndarray) -> np.ndarray:
        system = hessian * np.outer(active, active)
        return (
            np.linalg.lstsq(system, (cov_xy - l1 * signs) * active, RANK_TOLERANCE)[0]
            * active
        )

    def cost(b: np.ndarray) -> float:
        return b @ hessian @ b / 2 - cov_xy @ b + l1 * abs(b).sum()

    b = solve_active_set(np.zeros_like(cov_xy), np.ones_like(cov_xy))
    for _ in range(max_iter if l1 and len(b) else 0):
        b_prev = b.copy()
        for i in range(len(b)):
            residual_cov = cov_xy[i] - hessian[i] @ b + hessian[i, i] * b[i]
            b[i] = (
                np.sign(residual_cov) * max(abs(residual_cov) - l1, 0.0) / hessian[i, i]
            )
        if abs(b - b_prev).max() <= _STEP_TOLERANCE * abs(cov_xy).max():
            break
        b = min(b, solve_active_set(np.sign(b), b != 0), key=cost)
    return b + 0.0
