"""Bootstrap confidence intervals for classification metrics, without row-level resampling.

A metric depends on a resample only through its confusion matrix, which is a multinomial draw from
the observed cells. Rows are therefore aggregated once and only the cell counts are resampled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    expr,
    lit,
    percentile,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from clanlens.operators.metrics import (
    LABEL,
    PREDICTION,
    classification_summary,
    confusion_matrix,
)
from clanlens.operators.ranking import add_row_numbers
from clanlens.operators.splitting import SEED

_OBSERVED_RESAMPLE_ID = 0


def bootstrap_intervals(
    predictions_df: DataFrame,
    by: Sequence[str] = (),
    metrics: Sequence[str] = ("accuracy", "weighted_f1"),
    confidence: float = 0.95,
    resamples: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Compute each metric's exact value and percentile bootstrap confidence interval.

    Returns (by..., metric, n, value, low, high).
    """
    cells_df = resample_cells(confusion_matrix(predictions_df, by), by, resamples, seed)
    group_keys = [*by, "resample"]
    metrics_df = classification_summary(cells_df, group_keys, weight="n").unpivot(
        [*group_keys, "n"], list(metrics), "metric", "value"
    )
    is_observed = col("resample") == _OBSERVED_RESAMPLE_ID
    resampled_value = when(~is_observed, col("value"))
    return metrics_df.groupBy(*by, "metric").agg(
        F.max("n").alias("n"),
        F.max(when(is_observed, col("value"))).alias("value"),
        percentile(resampled_value, (1 - confidence) / 2).alias("low"),
        percentile(resampled_value, (1 + confidence) / 2).alias("high"),
    )


def resample_cells(
    cells_df: DataFrame,
    by: Sequence[str],
    resamples: int,
    seed: int,
    cells_per_task: int = 2048,
) -> DataFrame:
    """Resample each group's confusion matrix. ``resample`` 0 is the observed matrix.

    Matrices with many classes are split into blocks. Each block derives the same per-block row
    totals from the group seed and then samples its own cells, so the result is exactly multinomial.
    """
    cells_df = cells_df.withColumn(
        "_group", xxhash64(lit(seed), to_json(struct(lit(0), *by)))
    )
    blocks_df = add_row_numbers(
        cells_df, ["_group"], [asc(LABEL), asc(PREDICTION)]
    ).withColumn("_block", expr(f"(place - 1) div {cells_per_task}"))
    block_sizes_df = (
        blocks_df.groupBy("_group", "_block")
        .agg(F.sum("n").alias("n"))
        .groupBy("_group")
        .agg(sort_array(collect_list(struct("_block", "n")))["n"].alias("_sizes"))
    )
    cell_columns = [*by, LABEL, PREDICTION]

    def resample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        first_row = block.slice(0, 1).to_pylist()[0]
        sizes = np.array(first_row["_sizes"])
        counts = block["n"].to_numpy()
        group_seed = first_row["_group"] % 2**64
        group_rng = np.random.default_rng([group_seed, 0])
        block_rng = np.random.default_rng([group_seed, first_row["_block"] + 1])
        totals = group_rng.multinomial(sizes.sum(), sizes / sizes.sum(), resamples)[
            :, first_row["_block"]
        ]
        samples = np.vstack(
            [counts, block_rng.multinomial(totals, counts / counts.sum())]
        )
        resample_ids, cell_indices = np.nonzero(samples)
        return (
            block.select(cell_columns)
            .take(cell_indices)
            .append_column("resample", pa.array(resample_ids, pa.int64()))
            .append_column(
                "n", pa.array(samples[resample_ids, cell_indices], pa.int64())
            )
        )

    schema = (
        cells_df.select(*cell_columns).schema.add("resample", "long").add("n", "long")
    )
    return (
        blocks_df.join(block_sizes_df, "_group")
        .groupBy("_group", "_block")
        .applyInArrow(resample_block, schema)
    )
