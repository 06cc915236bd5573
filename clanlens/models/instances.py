"""Convert training data to the input formats that learners expect."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from clanlens.functions.columns import column, quoted
from clanlens.functions.vectors import dense_vector
from clanlens.operators.metrics import LABEL
from clanlens.operators.vectors import FEATURES

# In larger partitions more rows share a bin, which reduces shuffle volume per row at each tree
# level. Partitions are therefore as large as their rows and histograms comfortably allow.
ROWS_PER_TREE_TASK = 500_000

# Salt buckets per partition for heavily duplicated rows, to avoid skew in hash partitioning.
_NUM_BUCKETS = 16


def labeled_vectors(
    train: DataFrame, features: Sequence[str], label: str, n_classes: int | None = None
) -> DataFrame:
    """Return a (label, features) DataFrame. Class labels must be zero-based.

    Pass ``n_classes`` to account for classes that are absent from the training data.
    """
    label_metadata = (
        {"ml_attr": {"type": "nominal", "num_vals": n_classes}} if n_classes else {}
    )
    feature_attrs = {"num_attrs": len(features)}
    return train.select(
        column(label).cast("double").alias(LABEL, metadata=label_metadata),
        dense_vector(features).alias(FEATURES, metadata={"ml_attr": feature_attrs}),
    )


def repartition_by_content(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition evenly and deterministically, based only on row content.

    The output is unordered, with a trailing ``_copies`` column giving the number of input rows
    each row represents. Duplicates are salted so they spread across partitions like other rows.
    """
    n_partitions = n_rows // ROWS_PER_TREE_TASK + 1
    columns = [quoted(name) for name in df.columns]
    return (
        df.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn(
            "_hand",
            expr(
                f"explode(sequence(1, least(_copies, {n_partitions * _NUM_BUCKETS})))"
            ),
        )
        .repartition(n_partitions, "_hand", *columns)
        .selectExpr(
            *columns,
            f"(_copies - _hand) div {n_partitions * _NUM_BUCKETS} + 1 AS _copies",
        )
    )
