"""Random forests for a 0/1 label, with all trees trained together in one shuffle per pass.

For a large node, each task builds a label histogram for one block of rows per candidate feature.
The non-empty bins are shuffled by tree and node, and the reducer chooses the best split.

Deeper nodes have about as many non-empty bins as rows, so a small node's rows are shuffled once
instead, and the reducer grows the entire branch locally. Both strategies find the same splits,
and only the splits are collected to the driver.

A tree depends only on the rows, the seed and its ID. A smaller forest is therefore a prefix of a
larger one, and a shallower forest consists of the same trees pruned to a lower depth.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, partial
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from clanlens.models.binning import (
    Block,
    Edges,
    bin_counts,
    binned_blocks,
    binned_score,
    binned_scores,
    fit_bin_edges,
)
from clanlens.models.branches import (
    PURE,
    SLICE_ROWS,
    Packing,
    Recodings,
    branch_splits,
    find_recodings,
    shared_recodings,
)
from clanlens.models.learner import Learner
from clanlens.models.logistic import with_prediction
from clanlens.models.trees import (
    Split,
    Tree,
    find_best_split,
    describe,
    extend,
    from_levels,
    leaf_values,
    open_nodes,
    prune_tree,
    row_shares,
    rows_at_leaves,
    init_tree,
)
from clanlens.operators.metrics import PREDICTION, PROBABILITY
from clanlens.operators.splitting import SEED
from clanlens.runtime import get_allocated_cores, register_pickle_by_value

register_pickle_by_value(__name__)

BINS = 10_000
TREES_PER_SUBFOREST = 10

# These limit map task memory, the data grouped under one key and the input of a reduce task.
# A lookup reads one row's value of one candidate feature for one tree.
_TREES_PER_TASK = 25
_NODES_PER_KEY = 16
_LOOKUPS_PER_TASK = 100_000_000

# Maximum bytes of packed rows that one tree sends to a task per pass. Larger nodes use histograms.
BRANCH_BYTES = 64 * 2**20

# A table needing more branches than this would take too many passes, so it uses only histograms.
_MAX_BRANCHES = 12

# Number of nodes in a level for which a branch samples candidate features in one batch.
_NODES_PER_DRAW = 64

# Inverse CDF table that maps a 16-bit random number to a Poisson(1) bootstrap weight.
_POISSON_CDF = np.cumsum([2**16 / math.e / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = _POISSON_CDF.searchsorted(np.arange(2**16) + 0.5).astype(np.uint8)
_FIRST_NONZERO_INDEX = int(_POISSON_LOOKUP.searchsorted(1))


@dataclass(frozen=True, eq=False)
class Grove:
    """A subforest with the same accessors as MLlib's tree ensembles."""

    trees: tuple[Tree, ...]
    depth: int
    bins: int

    def getMaxDepth(self) -> int:
        """Return the depth limit used in training."""
        return self.depth

    def getMaxBins(self) -> int:
        """Return the bin limit used in training."""
        return self.bins

    @property
    def toDebugString(self) -> str:
        """A header followed by a description of every node in every tree."""
        trees = (f"Tree {i}:\n{describe(tree)}" for i, tree in enumerate(self.trees))
        return "\n".join([f"Grove of {len(self.trees)} trees", *trees])


@dataclass(frozen=True, eq=False)
class ForestModel:
    """A fitted forest, stored as subforests, with its ordered feature columns and bin edges."""

    features: tuple[str, ...]
    groves: tuple[Grove, ...]
    edges: Edges

    @property
    def trees(self) -> int:
        """The number of trees across all subforests."""
        return len(self._all_trees())

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` of class 1, averaged over all trees, and ``prediction``."""
        predict = partial(_mean_votes, [self._all_trees()])
        probability = binned_score(
            self.features, self.edges, lambda codes: predict(codes)[0]
        )
        return with_prediction(df, probability)

    def importances(self) -> dict[str, float]:
        """Return normalised feature importances based on mean decrease in impurity."""
        totals = np.zeros(len(self.features))
        for nodes, _ in self._all_trees():
            gains = np.bincount(nodes["feature"], nodes["gain"], len(totals))
            totals += gains / (gains.sum() or 1)
        return dict(zip(self.features, (totals / (totals.sum() or 1)).tolist()))

    def _all_trees(self) -> list[Tree]:
        return [tree for subforest in self.groves for tree in subforest.trees]


@dataclass(frozen=True)
class Forest(Learner):
    """Random forest with Gini impurity, bootstrapping and sqrt(n_features) candidates per node.

    ``bins`` caps the quantile bins per feature. Run time and shuffle volume grow with it.
    ``categories`` maps each categorical feature, indexed from 0, to its cardinality.
    ``bins`` must cover every category plus one extra value for those unseen in training.
    """

    trees: int = 100
    depth: int = 10
    bins: int = BINS
    seed: int = SEED
    categories: Mapping[str, int] = field(default_factory=dict, hash=False, repr=False)

    is_classifier: ClassVar[bool] = True

    def __post_init__(self):
        if self.trees < 1:
            raise ValueError("A forest needs at least one tree")
        if self.depth < 0:
            raise ValueError("A tree's depth cannot be negative")
        for name, size in self.categories.items():
            if size + 1 > self.bins:
                raise ValueError(
                    f"{self.bins} bins do not cover the {size} + 1 values of {name}"
                )

    def fit(self, train: DataFrame, features: Sequence[str], label: str) -> ForestModel:
        """Fit the forest on all rows."""
        return self.fit_together([self], train, features, label)[0]

    @classmethod
    def fit_together(
        cls,
        learners: Sequence["Forest"],
        train: DataFrame,
        features: Sequence[str],
        label: str,
    ) -> list[ForestModel]:
        """Bin the rows and train once for all forests that differ only in tree count or depth."""
        forests_by_config, models = defaultdict(list), {}
        for forest in learners:
            forests_by_config[replace(forest, trees=1, depth=0)].append(forest)
        for config, forests in forests_by_config.items():
            models |= zip(
                forests, config._fit_sizes(forests, train, tuple(features), label)
            )
        return [models[forest] for forest in learners]

    @classmethod
    def predict_together(
        cls, models: Mapping[str, ForestModel], df: DataFrame
    ) -> DataFrame:
        """Bin the rows and traverse each tree once for all forests that were fitted together."""
        forests_by_binning = defaultdict(dict)
        for name, model in models.items():
            forests_by_binning[model.features, id(model.edges)][
                name
            ] = model._all_trees()
        for forests in forests_by_binning.values():
            first = models[next(iter(forests))]
            predict = partial(_mean_votes, [*forests.values()])
            df = df.withColumn(
                "_votes", binned_scores(first.features, first.edges, predict)
            )
            for i, name in enumerate(forests):
                df = with_prediction(df, col("_votes")[i]).withColumnRenamed(
                    PREDICTION, name
                )
        return df.drop("_votes", PROBABILITY)

    def _fit_sizes(
        self,
        forests: Sequence["Forest"],
        train: DataFrame,
        features: tuple[str, ...],
        label: str,
    ) -> list[ForestModel]:
        n_rows = train.count()
        edges = fit_bin_edges(train, features, self.bins, self.categories)
        depths = {
            tree_id: max(forest.depth for forest in forests if tree_id < forest.trees)
            for tree_id in range(max(forest.trees for forest in forests))
        }
        categorical = frozenset(
            i for i, name in enumerate(features) if name in self.categories
        )
        n_bins = bin_counts(edges)
        with binned_blocks(
            train, n_rows, features, label, edges, classes=True
        ) as blocks:
            block_recodings = blocks.map(lambda block: find_recodings(n_bins, block[1]))
            recodings = block_recodings.treeReduce(shared_recodings)
            trainer = _ForestTrainer(self.seed % 2**64, n_bins, categorical, recodings)
            trees = trainer.grow(
                blocks, n_rows, depths, get_allocated_cores(train.sparkSession)
            )

        @cache
        def build_subforest(start: int, end: int, depth: int) -> Grove:
            return Grove(
                tuple(prune_tree(tree, depth) for tree in trees[start:end]),
                depth,
                self.bins,
            )

        def iter_subforests(forest: Forest) -> Iterator[Grove]:
            for i in range(0, forest.trees, TREES_PER_SUBFOREST):
                yield build_subforest(
                    i, min(i + TREES_PER_SUBFOREST, forest.trees), forest.depth
                )

        return [
            ForestModel(features, tuple(iter_subforests(forest)), edges)
            for forest in forests
        ]


def _mean_votes(
    forests: Sequence[Sequence[Tree]], codes: np.ndarray
) -> list[np.ndarray]:
    """Return each forest's mean leaf value per row, traversing shared trees only once."""
    sums = np.zeros((len(forests), codes.shape[1]))
    tree_counts = [0] * len(forests)
    for trees in itertools.zip_longest(*forests):
        predictions = {}
        for i, tree in enumerate(trees):
            # Exclude trees with an empty bootstrap sample from the mean.
            if tree is None or np.isnan(tree[0]["value"][0]):
                continue
            if id(tree) not in predictions:
                predictions[id(tree)] = leaf_values(tree, codes)
            sums[i] += predictions[id(tree)]
            tree_counts[i] += 1
    return [total / max(n, 1) for total, n in zip(sums, tree_counts)]


class _GrowthStep(NamedTuple):
    """The work planned for one tree in one pass.

    Attributes:
        number: The tree ID.
        top: The nodes split using histograms so far, and their children.
        branches: The small nodes whose rows are shuffled.
        share: The fraction of the tree's bootstrap sample in ``branches``.
        counted: The nodes to the right of ``branches`` whose histograms are shuffled.
        level: The level of the ``counted`` nodes.
        first: The number of open nodes at that level to the left of ``counted``.
        n_split: The number of open nodes at each level that already have a split.
    """

    number: int
    top: Tree
    branches: list[int]
    share: float
    counted: list[int]
    level: int
    first: int
    n_split: list[int]


class _TreeBuilder:
    """The state of one tree during training.

    A node's candidate features depend on the number of open nodes to its left at the same level,
    so the ``waiting`` nodes are processed from left to right.
    """

    def __init__(self, tree_id: int, depth: int):
        self.number = tree_id
        self.top = init_tree()
        self.waiting = [0]
        # Even a tree of depth 0 needs one pass to compute its mean.
        self.splits: list[list[Split]] = [[] for _ in range(max(depth, 1))]

    def next_step(self, max_fraction: float) -> _GrowthStep:
        """Select the next small nodes, up to ``max_fraction`` of the sample, then larger ones."""
        fractions = row_shares(self.top).tolist()
        levels = self.top[0]["level"].tolist()

        def is_branch(node: int) -> bool:
            return (
                0 < levels[node] < len(self.splits) - 1
                and fractions[node] < max_fraction
            )

        branches, total_fraction = [], 0.0
        for node in itertools.takewhile(is_branch, self.waiting):
            # Never send both subtrees of the root to one task, however small the sample is.
            if branches and total_fraction + fractions[node] > min(max_fraction, 0.5):
                break
            branches.append(node)
            total_fraction += fractions[node]
        remaining = self.waiting[len(branches) :]
        level = levels[remaining[0]] if remaining else 0
        histogram_nodes = itertools.takewhile(
            lambda i: levels[i] == level and not is_branch(i), remaining
        )
        n_split = list(map(len, self.splits))
        offset = n_split[level] + sum(levels[node] == level for node in branches)
        return _GrowthStep(
            self.number,
            self.top,
            branches,
            total_fraction,
            list(histogram_nodes),
            level,
            offset,
            n_split,
        )

    def advance(self, step: _GrowthStep, results: Sequence[tuple[int, Split]]) -> None:
        """Apply a step's (level, split) results, which list branches before histogram nodes."""
        for level, split in results:
            self.splits[level].append(split)
        if step.level + 1 < len(self.splits):
            splits = [split for _, split in results[len(results) - len(step.counted) :]]
            self.top = extend(self.top, splits, PURE, step.counted)
        children = [
            node for node in open_nodes(self.top).tolist() if node >= len(step.top[0])
        ]
        self.waiting[: len(step.branches) + len(step.counted)] = children

    def tree(self) -> Tree:
        """Build the finished tree with its nodes in level order."""
        return from_levels(self.splits, PURE)


@dataclass(frozen=True)
class _ForestTrainer:
    """Runs the Spark jobs that train the trees. ``sizes`` holds the number of bins per feature."""

    seed: int
    sizes: np.ndarray
    unordered: frozenset[int]
    recodings: Recodings = field(default_factory=dict)

    @property
    def n_tried(self) -> int:
        return math.ceil(math.sqrt(len(self.sizes)))

    @property
    def packing(self) -> Packing:
        return Packing.of(self.sizes.tolist(), self.recodings)

    def grow(
        self, blocks: RDD, n_rows: int, depths: Mapping[int, int], cores: int
    ) -> list[Tree]:
        """Train the trees together. ``depths`` maps each tree ID to its maximum depth."""
        builders = {
            tree_id: _TreeBuilder(tree_id, depth) for tree_id, depth in depths.items()
        }
        max_fraction = BRANCH_BYTES / (n_rows * self.packing.row_bytes)
        # One task per tree grows branches, which would leave most of a very large cluster idle.
        if max_fraction * _MAX_BRANCHES < 1 or cores > 2 * len(builders):
            max_fraction = 0
        while steps := [
            builder.next_step(max_fraction)
            for builder in builders.values()
            if builder.waiting
        ]:
            # Assignment is round-robin, so sorting balances tasks and starts the longest first.
            steps.sort(key=lambda step: -step.share)
            for step, results in zip(
                steps, self._take_steps(blocks, n_rows, steps, cores)
            ):
                builders[step.number].advance(step, results)
        return [builder.tree() for builder in builders.values()]

    def _take_steps(
        self, blocks: RDD, n_rows: int, steps: Sequence[_GrowthStep], cores: int
    ) -> list[list[tuple[int, Split]]]:
        """Compute each step's (level, split) pairs in one pass with one shuffle."""
        sc = blocks.context
        n_blocks = blocks.getNumPartitions()
        candidates = [
            self._tried(step.number, step.level, len(step.counted), step.first)
            for step in steps
        ]
        # A block emits at most one histogram cell per lookup and two per candidate feature bin.
        n_lookups = n_rows * self.n_tried
        max_cells = sum(
            min(n_lookups, 2 * n_blocks * int(self.sizes[features].sum()))
            for features in candidates
        )
        branch_load = (
            sum(step.share for step in steps)
            * n_rows
            * self.packing.row_bytes
            / BRANCH_BYTES
        )
        min_batches = math.ceil(
            max_cells / n_lookups / _TREES_PER_TASK + branch_load / (2 * n_blocks)
        )
        n_batches = min(
            math.ceil(min_batches * n_blocks / cores) * cores // n_blocks, len(steps)
        )
        step_batches = [range(i, len(steps), n_batches) for i in range(n_batches)]
        # Branches are most of the work, so they may also use the cores that other fits leave idle.
        parallelism = sc.defaultParallelism if branch_load else cores

        # Use plain tuples because a broadcast does not serialise class definitions.
        broadcast_steps = sc.broadcast(list(zip(map(tuple, steps), candidates)))
        results = (
            blocks.cartesian(sc.parallelize(step_batches, n_batches))
            .flatMap(partial(self._send, broadcast_steps))
            .groupByKey(
                math.ceil((branch_load + max_cells / _LOOKUPS_PER_TASK) / parallelism)
                * parallelism
            )
            .map(partial(self._receive, broadcast_steps))
        )
        splits_by_step = [[] for _ in steps]
        for key, splits in sorted(results.collect()):
            splits_by_step[key % len(steps)] += splits
        results.cleanShuffleDependencies()
        broadcast_steps.destroy()
        return splits_by_step

    def _tried(
        self, tree_id: int, level: int, n_nodes: int, offset: int = 0
    ) -> np.ndarray:
        """Sample candidate features for a level's open nodes, starting at node ``offset``."""
        rng = np.random.default_rng([0, tree_id, level, self.seed])
        rng.bit_generator.advance(offset * len(self.sizes))
        order = rng.random((n_nodes, len(self.sizes))).argsort(axis=1)
        return order[:, : self.n_tried].astype(np.int32)

    def _lots(self, tree_id: int, block: int, n_rows: int) -> np.ndarray:
        """Generate a 16-bit random number per block row to set its bootstrap weight in a tree."""
        bits = np.random.PCG64([1, tree_id, block, self.seed]).random_raw(
            math.ceil(n_rows / 4)
        )
        return bits.astype("<u8", copy=False).view("<u2")[:n_rows]

    def _send(
        self, broadcast_steps: Broadcast, task: tuple[Block, range]
    ) -> Iterator[tuple]:
        """Emit a block's packed rows and histograms for a batch of steps.

        Rows are keyed by step index. Histograms are emitted in chunks of a few nodes, under
        successive keys that equal the step index modulo the number of steps.
        """
        (block_id, codes, labels), step_batch = task
        words = None
        for step_idx in step_batch:
            fields, candidates = broadcast_steps.value[step_idx]
            step = _GrowthStep(*fields)
            random_values = self._lots(step.number, block_id, len(labels))
            leaf_rows = rows_at_leaves(
                step.top,
                codes,
                random_values >= _FIRST_NONZERO_INDEX,
                step.branches + step.counted,
            )
            if step.branches:
                words = words or self.packing.pack(codes)
                packed_rows = [
                    [
                        *(word.take(rows, mode="clip") for word in words),
                        _pack_weights_and_labels(random_values, labels, rows),
                    ]
                    for rows in map(leaf_rows.get, step.branches)
                ]
                yield step_idx, packed_rows
            nodes = list(zip(map(leaf_rows.get, step.counted), candidates.tolist()))
            for chunk_idx, offset in enumerate(
                range(0, len(nodes), _NODES_PER_KEY), start=1
            ):
                chunk = nodes[offset : offset + _NODES_PER_KEY]
                histograms = self._filled_cells(chunk, codes, random_values, labels)
                yield step_idx + chunk_idx * len(broadcast_steps.value), histograms

    def _receive(
        self, broadcast_steps: Broadcast, group: tuple[int, Iterable]
    ) -> tuple[int, list[tuple[int, Split]]]:
        """Reduce all blocks' output for one shuffle key to (level, split) pairs."""
        key, payloads = group
        chunk_idx, step_idx = divmod(key, len(broadcast_steps.value))
        fields, candidates = broadcast_steps.value[step_idx]
        step = _GrowthStep(*fields)
        if not chunk_idx:
            return key, list(self._grow_branches(step, payloads))
        chunk_candidates = candidates[
            (chunk_idx - 1) * _NODES_PER_KEY : chunk_idx * _NODES_PER_KEY
        ]
        return key, [
            (step.level, split) for split in self._choose(chunk_candidates, payloads)
        ]

    def _grow_branches(
        self, step: _GrowthStep, payloads: Iterable
    ) -> Iterator[tuple[int, Split]]:
        """Grow each of a step's small nodes to full depth, using its rows from all blocks."""

        def iter_candidates(level: int) -> Iterator[list[int]]:
            for offset in itertools.count(step.n_split[level], _NODES_PER_DRAW):
                yield from self._tried(
                    step.number, level, _NODES_PER_DRAW, offset
                ).tolist()

        candidates = list(map(iter_candidates, range(len(step.n_split))))
        packing = self.packing
        for level, packed_rows in zip(
            step.top[0]["level"][step.branches].tolist(), zip(*payloads)
        ):
            yield from branch_splits(
                packed_rows, level, candidates, packing, self.unordered
            )

    def _filled_cells(
        self,
        nodes: Sequence[tuple],
        codes: np.ndarray,
        random_values: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build sparse histograms as (cells per node and feature, cell indices, counts).

        A cell index is ``2 * bin + label``, and a row's packed label is ``2 * weight + label``.
        When there are no more rows than bins, each row is emitted as its own cell, because
        map-side aggregation would save almost nothing.
        """
        n_bins = self.sizes.tolist()
        cells = []
        counts = []
        cell_type = np.min_scalar_type(2 * max(n_bins))
        n_classes = cell_type.type(2)
        for rows, features in nodes:
            histograms = {
                i: np.zeros(2 * n_bins[i]) for i in features if len(rows) > n_bins[i]
            }
            # A node with fewer rows than some feature has bins fits in a single batch.
            batch_size = max(SLICE_ROWS, *(n_bins[i] for i in features))
            for start in range(0, len(rows) or 1, batch_size):
                batch_rows = rows[start : start + batch_size]
                packed = _pack_weights_and_labels(random_values, labels, batch_rows)
                label, weight = (packed & 1).astype(cell_type), (packed >> 1).astype(
                    float
                )
                batch_cells = {
                    i: codes[i].take(batch_rows, mode="clip") * n_classes + label
                    for i in features
                }
                for feature, histogram in histograms.items():
                    histogram += np.bincount(
                        batch_cells[feature], weight, len(histogram)
                    )
            for feature in features:
                indices, cell_counts = batch_cells[feature], weight
                if feature in histograms:
                    indices = (histograms[feature] > 0).nonzero()[0]
                    cell_counts = histograms[feature].take(indices)
                cells.append(indices)
                counts.append(cell_counts)
        all_counts = np.concatenate(counts)
        return (
            np.array([len(indices) for indices in cells], np.int32),
            np.concatenate(cells, dtype=cell_type, casting="unsafe"),
            all_counts.astype(np.min_scalar_type(int(all_counts.max(initial=0)))),
        )

    def _choose(self, candidates: np.ndarray, partials: Iterable) -> list[Split]:
        """Merge all blocks' histograms for a chunk of nodes and find each node's best split."""
        widths = 2 * self.sizes[candidates]
        ends = widths.cumsum().reshape(candidates.shape)
        starts = ends - widths
        totals = np.zeros(ends[-1, -1])
        for lengths, cells, counts in partials:
            np.add.at(totals, starts.repeat(lengths) + cells, counts.astype(float))
        splits = []
        for features, *bounds in zip(
            candidates.tolist(), starts.tolist(), ends.tolist()
        ):
            histograms = [totals[start:end] for start, end in zip(*bounds)]
            counts = [h[::2] + h[1::2] for h in histograms]
            positives = [h[1::2] for h in histograms]
            splits.append(find_best_split(features, counts, positives, self.unordered))
        return splits


def _pack_weights_and_labels(
    random_values: np.ndarray, labels: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return ``2 * bootstrap weight + label`` for the given rows of a block."""
    weights = _POISSON_LOOKUP.take(random_values.take(rows, mode="clip"), mode="clip")
    return 2 * weights + labels.take(rows, mode="clip")
