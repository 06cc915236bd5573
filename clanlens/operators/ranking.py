"""Ranking, running totals and deduplication that avoid sorting a large group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    first,
    isnull,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from clanlens.runtime import materialize

MAX_WINDOW_ROWS = 1_000_000


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<column>`` and ``total_<column>`` for ``sum_cols``, grouped by ``keys``.

    The running total includes the current row. A plain window would send each group to a single
    task, so the rows are instead range-partitioned evenly. Each partition is summed independently,
    starting from a carry row that holds the sum of the preceding partitions.
    """
    # Range boundaries are sampled, so materialize to disk to keep them stable for later steps.
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys).orderBy("_range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carry_df = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *keys,
            "_range",
            lit(True).alias("_is_carry"),
            *(F.sum(name).over(preceding_window).alias(name) for name in sum_cols),
            *(
                F.sum(name).over(full_window).alias(f"total_{name}")
                for name in sum_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(desc_nulls_last("_is_carry"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.sum(name).over(running_window) for name in sum_cols
    }
    group_totals = {
        f"total_{name}": first(f"total_{name}").over(running_window)
        for name in sum_cols
    }
    return (
        partitioned_df.unionByName(carry_df, allowMissingColumns=True)
        .withColumns(running_totals | group_totals)
        .filter(isnull("_is_carry"))
        .select(*df.columns, *running_totals, *group_totals)
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    max_group_size: float = math.inf,
) -> DataFrame:
    """Add ``place``, the 1-based row number within each group, for groups of any size.

    Uses a plain window if the caller passes a known ``max_group_size`` that is small enough.
    """
    if max_group_size <= MAX_WINDOW_ROWS:
        return df.withColumn("place", _row_number(keys, order_by))
    numbered_df = add_running_totals(
        df.withColumn("place", lit(1)), keys, order_by, ["place"]
    )
    return numbered_df.select(*df.columns, col("running_place").alias("place"))


def get_top_k_rows(
    df: DataFrame, order_by: Sequence[Column], k: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group of ``keys``, with a 1-based ``place``.

    Spark keeps only ``k`` rows per group in each task before the shuffle.
    """
    row_number = _row_number(keys, order_by)
    if not keys:
        return df.orderBy(*order_by).limit(k).withColumn("place", row_number)
    return df.withColumn("place", row_number).filter(col("place") <= k)


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Supports streaming.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    non_key_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*non_key_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*").select(*df.columns)


def _row_number(keys: Sequence[str], order_by: Sequence[Column]) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
