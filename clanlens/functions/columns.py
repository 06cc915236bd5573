"""Helpers for building multi-column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit


def quoted(name: str) -> str:
    """Quote a column name as an SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return expr(quoted(name))


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to type names."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )


def double_array(names: Iterable[str]) -> Column:
    """Combine numeric or boolean columns into one array of doubles."""
    return expr(f"array({', '.join(f'double({quoted(name)})' for name in names)})")


def count_nulls(names: Iterable[str]) -> Column:
    """Count the nulls in each row across the given columns."""
    return expr(" + ".join(["0", *(f"int({quoted(name)} IS NULL)" for name in names)]))


def weighted_sum(weights: Mapping[str, float], offset: float = 0.0) -> Column:
    """Return the weighted sum of the given columns plus an offset."""
    terms = [
        f"{_double_literal(weight)} * double({quoted(name)})"
        for name, weight in weights.items()
    ]
    return expr(" + ".join([_double_literal(offset), *terms]))


def z_score(name: str, mean: float | None, stddev: float | None) -> Column:
    """Return the column's z-score, or 0 if ``stddev`` is zero or None."""
    if not stddev:
        return lit(0.0)
    return expr(
        f"(double({quoted(name)}) - {_double_literal(mean)}) / {_double_literal(stddev)}"
    )


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"
