"""Casts that return null for invalid values, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, floor, unix_seconds

from clanlens.functions.columns import column, quoted

# Plain decimals with optional padding and sign. In Java, \s and \d match ASCII only.
_DECIMAL_PATTERN = r"^\s*+[+-]?+\d++\.?+\d*+\s*+\z"
_FRACTION_ONLY_PATTERN = r"^\s*+[+-]?+\.\d++\s*+\z"
_NON_DIGIT_PATTERN = r"\D"

_SECONDS_PER_DAY = 86_400


def lenient_int(name: str) -> Column:
    """Parse a string column as 32-bit integers, truncating plain decimals toward zero.

    ``' 7 '``, ``'+4'``, ``'-12.7'`` and ``'.5'`` parse as 7, 4, -12 and 0. Returns null for
    scientific notation, thousands separators, non-numeric or empty strings, and overflow.
    No floating-point conversion is involved.
    """
    identifier = quoted(name)
    return expr(f"""CASE
            WHEN {identifier} <> '' AND NOT {identifier} RLIKE r'{_NON_DIGIT_PATTERN}' THEN try_cast({identifier} AS INT)
            WHEN {identifier} RLIKE r'{_DECIMAL_PATTERN}'
                THEN try_cast(substring_index({identifier}, '.', 1) AS INT)
            WHEN {identifier} RLIKE r'{_FRACTION_ONLY_PATTERN}' THEN 0
        END""")


def has_fraction(name: str) -> Column:
    """Check whether a string has a non-zero digit after a decimal point."""
    return column(name).rlike(r"\.0*+[1-9]")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in a numeric column with null."""
    identifier = quoted(name)
    return expr(
        f"CASE WHEN abs(double({identifier})) < double('inf') THEN {identifier} END"
    )


def to_utc_date(name: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    epoch_days = floor(unix_seconds(column(name)) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))
