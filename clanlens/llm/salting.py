"""Joins and group aggregates that handle data skew by salting hot keys."""

from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clanlens.llm.expressions import literal_table
from clanlens.llm.workspace import Workspace

# Maximum number of narrow rows per key that a single task should process.
ROWS_PER_SALT = 100_000

# Caps both the number of salted keys and the salts per key. A group that still exceeds
# ``ROWS_PER_SALT`` after salting therefore holds at most about 1 / _SHARE_RESOLUTION of all rows.
_SHARE_RESOLUTION = 10_000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: Literal["inner", "left"] = "inner",
    counts: DataFrame | None = None,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, salting hot keys to avoid skew.

    The result matches a plain join. Rows with a hot key are salted by a hash of all their columns,
    and the matching ``lookup`` row is replicated for each salt. Pass precomputed ``counts`` (the
    keys and their row ``count``) to avoid an extra scan. Only the hashes of the hottest keys are
    collected and broadcast, 160 kB at most.
    """
    if counts is None:
        counts = rows.groupBy(*keys).count()
    salt_counts = _salt_counts_by_hash(counts, keys, rows_per_salt or ROWS_PER_SALT)
    if not salt_counts:
        return rows.join(lookup, keys, how)
    salt_counts_df = literal_table(
        rows.sparkSession, salt_counts, {"_hash": "bigint", "_salts": "bigint"}
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            broadcast(salt_counts_df), xxhash64(*keys) == col("_hash"), "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    num_salts = coalesce("_salts", lit(1))
    salted_rows = add_salt(rows, pmod(xxhash64(*rows.columns), num_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    workspace: Workspace,
    rows: DataFrame,
    keys: list[str],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Add named group aggregates to each row, like a window partitioned by non-null ``keys``."""
    rows = workspace.store(rows)
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    group_stats = workspace.store(
        rows.groupBy(*keys).agg(count("*").alias("count"), *agg_exprs)
    )
    return salted_join(
        rows.drop(*aggregates), group_stats.drop("count"), keys, counts=group_stats
    )


def fits_one_task(rows: int) -> bool:
    """Return whether a group with this many narrow rows can be processed without salting."""
    return rows <= ROWS_PER_SALT


def _salt_counts_by_hash(
    counts: DataFrame, keys: list[str], rows_per_salt: int
) -> list[tuple[int, int]]:
    """Return (key hash, salt count) pairs for the hottest keys.

    Keys with colliding hashes share a salt count, which does not affect the join result.
    """
    num_salts = least(ceil(col("count") / rows_per_salt), lit(_SHARE_RESOLUTION)).alias(
        "salts"
    )
    hot_keys = counts.filter(col("count") > rows_per_salt).select(
        xxhash64(*keys), num_salts
    )
    return list(
        dict(hot_keys.orderBy(desc("salts")).limit(_SHARE_RESOLUTION).collect()).items()
    )
