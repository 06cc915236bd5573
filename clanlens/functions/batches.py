"""Helpers for reading Arrow batches on executors."""

import numpy as np
import pyarrow as pa

from clanlens.runtime import register_pickle_by_value

register_pickle_by_value(__name__)


def array_columns(points: pa.Array) -> np.ndarray:
    """Convert a non-empty `double_array` batch to a NumPy array of shape (columns, rows).

    Nulls become NaN. Spark transfers one array column to Python much faster than the equivalent
    separate columns.
    """
    return points.flatten().to_numpy(zero_copy_only=False).reshape(len(points), -1).T
