"""Changelogs and incremental aggregates of each key's latest row. Cost depends only on new rows."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    isnotnull,
    lit,
    log2,
    try_divide,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from clanlens.operators.reshaping import COLUMN_NAME, VALUE, unpivot_columns

SIGN = "sign"

# A double's minimum binary exponent, and enough bits below the leading bit to cover its mantissa.
_LEAST_EXPONENT, _PRECISION = -1074, 54


def build_changelog(stream: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """When a key's latest row changes, emit the old row with ``sign`` -1 and the new row with 1.

    The latest row sorts highest on the ``order_by`` columns, which must be non-null integers. Stale
    and duplicate rows are ignored. Each Arrow batch is first reduced to one row per key, which
    limits shuffle skew from hot keys.
    """
    stream = stream.select(
        *order_by, *(name for name in stream.columns if name not in order_by)
    )
    columns = stream.columns
    n_order_cols = len(order_by)

    def keep_latest_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by([(name, "descending") for name in order_by])
            keys = sorted_batch[key].dictionary_encode(null_encoding="encode").indices
            yield sorted_batch.take(np.unique(keys.to_numpy(), return_index=True)[1])

    def update_state(
        _, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        rows = (tuple(row) for pdf in pdfs for row in pdf.to_numpy(object))
        new_row = max(rows, key=lambda row: row[:n_order_cols])
        old_row = state.getOption
        if old_row is None or new_row[:n_order_cols] > old_row[:n_order_cols]:
            state.update(new_row)
            changes = (
                [(*new_row, 1)] if old_row is None else [(*old_row, -1), (*new_row, 1)]
            )
            yield pd.DataFrame(changes, columns=[*columns, SIGN], dtype=object)

    output_schema = StructType([*stream.schema]).add(SIGN, "integer")
    grouped = stream.mapInArrow(keep_latest_per_key, stream.schema).groupBy(key)
    return grouped.applyInPandasWithState(
        update_state,
        output_schema,
        stream.schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def add_changes(
    sums: DataFrame | None,
    changes: DataFrame,
    group_by: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Apply a changelog to each group's running counts and sums. Measures must be finite or null.

    Each double is stored as an integer mantissa times a power of two, and mantissas are summed per
    exponent. Retractions are therefore exact at any magnitude. Empty groups are dropped.
    """
    raw_exponent = floor(log2(F.abs(VALUE))) - _PRECISION
    exponent = when(isnotnull(VALUE), greatest(raw_exponent, lit(_LEAST_EXPONENT)))
    mantissa = (col(VALUE) / F.pow(2.0, exponent)).cast("bigint") * col(SIGN)
    deltas = unpivot_columns(changes, measures, keep=[*group_by, SIGN]).select(
        *group_by,
        COLUMN_NAME,
        exponent.alias("exponent"),
        col(SIGN).cast("bigint").alias("n"),
        mantissa.cast("decimal(38, 0)").alias("units"),
    )
    return (
        (deltas if sums is None else deltas.unionByName(sums))
        .groupBy(*group_by, COLUMN_NAME, "exponent")
        .agg(F.sum("n").alias("n"), F.sum("units").alias("units"))
        .where("n != 0")
    )


def means_from_sums(
    sums: DataFrame, group_by: Sequence[str], means: Mapping[str, str]
) -> DataFrame:
    """Compute (group_by..., n, means...) from `add_changes`. ``means`` maps aliases to measures."""
    column = col(COLUMN_NAME)
    subtotal = col("units").cast("double") * F.pow(2.0, "exponent")
    agg_exprs = [F.sum(when(column == next(iter(means.values())), col("n"))).alias("n")]
    for alias, measure in means.items():
        has_value = (column == measure) & isnotnull("exponent")
        total = F.sum(when(has_value, subtotal))
        count = F.sum(when(has_value, col("n")))
        agg_exprs.append(try_divide(total, count).alias(alias))
    return sums.groupBy(*group_by).agg(*agg_exprs)
