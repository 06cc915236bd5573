"""Skew-aware semi and anti joins for filtering a large table by a key set of any size."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, desc, lit, octet_length

from clanlens.functions.columns import column, quoted
from clanlens.runtime import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_HOT_KEYS = 10_000

_BYTES_PER_FIELD = 24


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    how: Literal["semi", "anti"] = "semi",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Filter ``df`` with a null-safe semi or anti join on all columns of ``keys_df``.

    The size of ``keys_df`` is estimated up front, because adaptive query execution would switch to
    a broadcast join only after shuffling ``df``. If it is too large to broadcast, the most frequent
    keys in ``df`` still use a broadcast join, so no shuffled key accounts for more than
    ``1 / hot_keys`` of the rows.
    """
    keys_df = materialize(keys_df)
    if _estimate_size_bytes(keys_df) <= max_broadcast_bytes:
        return _null_safe_join(df, broadcast(keys_df), how)

    key_counts_df = df.groupBy(*map(quoted, keys_df.columns)).agg(
        count("*").alias("_rows")
    )
    hot_keys_df = broadcast(
        materialize(key_counts_df.orderBy(desc("_rows")).limit(hot_keys).drop("_rows"))
    )
    hot_rows_df = _null_safe_join(
        _null_safe_join(df, hot_keys_df, "semi"),
        broadcast(_null_safe_join(keys_df, hot_keys_df, "semi")),
        how,
    )
    other_rows_df = _null_safe_join(
        _null_safe_join(df, hot_keys_df, "anti"), keys_df.hint("merge"), how
    )
    return hot_rows_df.unionByName(other_rows_df)


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    aliases = {name: f"_key_{i}" for i, name in enumerate(keys_df.columns)}
    join_conditions = [
        column(name).eqNullSafe(column(alias)) for name, alias in aliases.items()
    ]
    return df.join(keys_df.toDF(*aliases.values()), join_conditions, how)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size in bytes of a DataFrame with scalar columns."""
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for name, data_type in df.dtypes:
        if data_type in ("string", "binary"):
            row_bytes += coalesce(octet_length(column(name)), lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0
