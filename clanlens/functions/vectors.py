"""SQL expressions for MLlib vectors that run without a Python worker."""

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    coalesce,
    transform,
    unwrap_udt,
)

from clanlens.functions.columns import column, double_array


def dense_vector(names: Iterable[str]) -> Column:
    """Assemble a dense vector from the given columns, which must not contain nulls."""
    return array_to_vector(double_array(names))


def vector_size(name: str) -> Column:
    """Return the length of a dense or sparse vector."""
    vector = unwrap_udt(column(name))
    return coalesce(vector["size"], array_size(vector["values"]))


def nonzero_indices(name: str) -> Column:
    """Return the ascending indices of a vector's non-zero values, without densifying it."""
    vector = unwrap_udt(column(name))
    indices = coalesce(vector["indices"], transform(vector["values"], lambda _, i: i))
    return F.filter(indices, lambda _, i: vector["values"][i] != 0)


def nonzero_values(name: str) -> Column:
    """Return a vector's non-zero values, in the same order as `nonzero_indices`."""
    return array_remove(unwrap_udt(column(name))["values"], 0.0)
