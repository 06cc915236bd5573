"""Principal component analysis (PCA) from a precomputed covariance matrix."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from clanlens.functions.columns import weighted_sum
from clanlens.operators.moments import Scatter

# Component variances below this threshold are treated as floating-point noise.
_VARIANCE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal components of standardised columns, one per row of ``loadings``.

    Components are sorted by descending variance. A constant column has z-scores of 0.
    """

    variances: np.ndarray
    loadings: np.ndarray

    @classmethod
    def fit(cls, scatter: Scatter) -> "PrincipalComponents":
        """Eigendecompose the correlation matrix, which is the covariance matrix of the z-scores."""
        stddevs = np.sqrt(scatter.covariance.diagonal())
        inv_std = 1 / np.where(stddevs > 0, stddevs, np.inf)
        variances, vectors = np.linalg.eigh(
            scatter.covariance * np.outer(inv_std, inv_std)
        )
        return cls(
            np.where(variances < _VARIANCE_TOLERANCE, 0.0, variances)[::-1],
            vectors.T[::-1],
        )

    def cumulative_shares(self) -> list[float | None]:
        """Return the cumulative explained variance ratios, all None if total variance is 0."""
        cumulative = np.cumsum(self.variances).tolist()
        return [
            variance / cumulative[-1] if cumulative[-1] else None
            for variance in cumulative
        ]

    def needed_for(self, min_ratio: float) -> int:
        """Return the number of components needed to explain ``min_ratio`` of the variance."""
        ratios = self.cumulative_shares()
        return (
            0
            if ratios[-1] is None
            else sum(ratio < min_ratio for ratio in ratios[:-1]) + 1
        )

    def coordinates(self, z_scores: list[str], n_components: int) -> list[Column]:
        """Project the z-score columns onto the first ``n_components`` components."""
        return [
            weighted_sum(dict(zip(z_scores, vector)))
            for vector in self.loadings[:n_components]
        ]
