"""Gradient-boosted regression trees, grown level by level from cached blocks of binned rows.

Each task builds residual histograms for one block by node, feature and bin. Only the smaller of
two sibling nodes is scanned; the other's histogram is derived by subtraction from the parent's.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import ClassVar

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from clanlens.models.binning import (
    Block,
    Edges,
    bin_counts,
    binned_blocks,
    binned_score,
    fit_bin_edges,
)
from clanlens.models.learner import Learner
from clanlens.models.trees import (
    Tree,
    find_best_split,
    extend,
    leaf_values,
    open_nodes,
    prune_tree,
    rows_by_leaf,
    init_tree,
)
from clanlens.operators.metrics import PREDICTION
from clanlens.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_ROUNDS_PER_CHECKPOINT = 25

# Sized so that a batch's bin codes and residuals stay in the CPU cache during aggregation.
_ROWS_PER_BATCH = 32_768


@dataclass(frozen=True, eq=False)
class BoostedModel:
    """A fitted additive tree ensemble with its ordered feature columns and their bin edges."""

    features: tuple[str, ...]
    trees: tuple[Tree, ...]
    edges: Edges

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``prediction`` column."""
        predict = partial(_sum_tree_predictions, self.trees)
        return df.withColumn(
            PREDICTION, binned_score(self.features, self.edges, predict)
        )


@dataclass(frozen=True)
class Boosting(Learner):
    """Gradient boosting with squared-error loss. Each round fits one tree to the residuals."""

    rounds: int = 30
    depth: int = 5
    step: float = 0.1
    bins: int = 256

    is_classifier: ClassVar[bool] = False

    def fit(
        self, train: DataFrame, features: Sequence[str], label: str
    ) -> BoostedModel:
        """Fit on all rows, periodically checkpointing the residuals to the shared directory."""
        edges = fit_bin_edges(train, features, self.bins)
        trees = []
        cached_rdds = []
        width = int(bin_counts(edges).max())
        with binned_blocks(
            train, train.count(), features, label, edges, classes=False
        ) as blocks:
            try:
                for iteration in range(self.rounds):
                    if trees:
                        blocks = blocks.map(partial(_update_residuals, trees[-1]))
                        blocks.persist(StorageLevel.MEMORY_AND_DISK)
                        if iteration % _ROUNDS_PER_CHECKPOINT == 0:
                            blocks.checkpoint()
                    cached_rdds.append(blocks)
                    nodes, subsets = _grow_tree(blocks, self.depth, width)
                    # The first tree gets no shrinkage. The gradient is twice the residual.
                    nodes["value"] *= 2 * self.step if trees else 1
                    trees.append((nodes, subsets))
                    if len(cached_rdds) > 1:
                        cached_rdds.pop(0).unpersist()
            finally:
                for rdd in cached_rdds:
                    rdd.unpersist()
        return BoostedModel(tuple(features), tuple(trees), edges)


def _grow_tree(blocks: RDD, depth: int, width: int) -> Tree:
    """Fit one tree to the blocks' residuals, using one pass per level."""
    tree, histograms, scan_nodes, derived = init_tree(), {}, [0], []
    # Even a tree of depth 0 needs one pass to compute its mean.
    for _ in range(max(depth, 1)):
        partials = blocks.flatMap(partial(_block_histograms, tree, scan_nodes, width))
        histograms |= (
            partials.groupByKey(len(scan_nodes))
            .mapValues(_sum_in_block_order)
            .collect()
        )
        histograms |= {
            node: histograms[parent] - histograms[sibling]
            for node, parent, sibling in derived
        }
        parents = open_nodes(tree).tolist()
        tree = extend(
            tree,
            [
                find_best_split(range(histograms[node].shape[1]), *histograms[node])
                for node in parents
            ],
        )
        derived = []
        for node in parents:
            *_, feature, split_bin, _, left = tree[0][node].item()
            if left != node:
                counts = histograms[node][0, feature]
                left_is_larger = int(
                    counts[: split_bin + 1].sum() > counts[split_bin + 1 :].sum()
                )
                derived.append((left + 1 - left_is_larger, node, left + left_is_larger))
        scan_nodes = [sibling for _, _, sibling in derived]
        if not scan_nodes:
            break
    return prune_tree(tree, depth)


def _block_histograms(
    tree: Tree, nodes: Sequence[int], width: int, block: Block
) -> Iterator[tuple]:
    """Yield (node, (block ID, histogram)) with row counts and residual sums per feature and bin."""
    block_id, codes, residuals = block
    leaf_rows = rows_by_leaf(tree, codes, np.arange(len(residuals)))
    for node in nodes:
        histogram = np.zeros((2, len(codes), width))
        for start in range(0, len(leaf_rows[node]), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            rows = leaf_rows[node][batch]
            batch_residuals = residuals.take(rows)
            for feature, feature_codes in enumerate(codes):
                batch_codes = (
                    feature_codes.take(rows, mode="clip")
                    if node
                    else feature_codes[batch]
                ).astype(np.intp)
                histogram[0, feature] += np.bincount(batch_codes, minlength=width)
                histogram[1, feature] += np.bincount(
                    batch_codes, batch_residuals, width
                )
        yield node, (block_id, histogram)


def _sum_in_block_order(parts: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
    """Sum histograms in block ID order so that floating-point rounding is deterministic."""
    return sum(histogram for _, histogram in sorted(parts, key=itemgetter(0)))


def _update_residuals(tree: Tree, block: Block) -> Block:
    block_id, codes, residuals = block
    new_residuals = residuals.copy()
    for leaf, rows in rows_by_leaf(tree, codes, np.arange(len(residuals))).items():
        new_residuals[rows] -= tree[0]["value"][leaf]
    return block_id, codes, new_residuals


def _sum_tree_predictions(trees: Sequence[Tree], codes: np.ndarray) -> np.ndarray:
    return sum((leaf_values(tree, codes) for tree in trees), np.zeros(codes.shape[1]))
