"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, xxhash64

from clanlens.llm.salting import salted_join
from clanlens.llm.texts import Columns, map_batches
from clanlens.llm.workspace import Workspace

EDGES_PER_TASK = 500_000


def connected_components(
    workspace: Workspace, edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` that has an edge with a representative node of its ``component``.

    ``edges_df`` must have columns ``a`` and ``b`` and no self-loops. Uses random-mate contraction:
    in each round, every node flips a coin and each tail merges into a neighbouring head. This
    removes a constant expected fraction of the nodes regardless of graph structure. Once at most
    ``edges_per_task`` edges remain, they are processed in a single task. Partial aggregation and
    salted joins handle skew from high-degree nodes.
    """
    merge_history, remaining_df = [], edges_df
    while remaining_df.count() > edges_per_task:
        symmetric_df = remaining_df.select("a", "b").union(
            remaining_df.select("b", "a")
        )
        merges_df = workspace.store(
            symmetric_df.filter(
                ~_coin_flip("a", len(merge_history))
                & _coin_flip("b", len(merge_history))
            )
            .groupBy(col("a").alias("node"))
            .agg(F.min("b").alias("component"))
        )
        contracted_df = relabel_nodes(
            relabel_nodes(remaining_df, "a", merges_df), "b", merges_df
        ).filter("a != b")
        canonical_df = contracted_df.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        remaining_df = workspace.store(canonical_df.distinct())
        merge_history.append(merges_df)

    node_type = edges_df.schema["a"].dataType.simpleString()
    schema = f"node {node_type}, component {node_type}"
    labels_df = workspace.store(
        map_batches(remaining_df.coalesce(1), _label_local_components, schema)
    )
    for merges_df in reversed(merge_history):
        roots_df = merges_df.select(col("component").alias("node"), "component")
        labels_df = workspace.store(
            compose_labels(merges_df.union(roots_df), labels_df)
        )
    return labels_df


def relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace each node in a column with its component, leaving unlabelled nodes unchanged."""
    lookup_df = labels_df.select(
        col("node").alias(column), col("component").alias("_renamed")
    )
    joined_df = salted_join(df, lookup_df, [column], "left")
    return joined_df.withColumn(column, coalesce("_renamed", column)).select(df.columns)


def compose_labels(labels_df: DataFrame, later_labels_df: DataFrame) -> DataFrame:
    """Apply the component merges in ``later_labels_df`` to ``labels_df``, keeping nodes from both."""
    return (
        relabel_nodes(labels_df, "component", later_labels_df)
        .union(later_labels_df)
        .distinct()
    )


def _coin_flip(column: str, seed: int) -> Column:
    return xxhash64(column, lit(seed)) >= 0


def _label_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Label components in memory using vectorized union-find.

    Link each root to its smallest adjacent root and compress paths until no edge spans two roots.
    """
    batches = list(batches)
    if not batches:
        return
    nodes = pa.concat_arrays(
        [batch[endpoint] for endpoint in "ab" for batch in batches]
    ).dictionary_encode()
    a, b = nodes.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(nodes.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield {"node": nodes.dictionary, "component": nodes.dictionary.take(root)}
