"""Decision trees over binned features, stored as arrays to pass between executors and driver."""

from collections.abc import Sequence

import numpy as np

from clanlens.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# A row goes to child ``left``, or to ``left + 1`` if its bin for ``feature`` exceeds ``cut``.
# For unordered categories, the bitset at byte offset ``subset`` marks the bins that go right.
# A leaf's ``left`` points to itself, and ``is_open`` is true while it may still be split.
NODE = np.dtype(
    [
        ("level", "<i2"),
        ("is_open", "?"),
        ("value", "<f8"),
        ("gain", "<f8"),
        ("feature", "<i4"),
        ("cut", "<i4"),
        ("subset", "<i4"),
        ("left", "<i4"),
    ]
)
NO_CUT, _NO_SUBSET = 2**31 - 1, -1

# If a node has at least this fraction of a block's rows, a boolean mask is faster than row indices.
_DENSITY_THRESHOLD = 1 / 24

# The nodes in level order, and the concatenated bitsets of their categorical splits.
Tree = tuple[np.ndarray, bytes]

# A node's mean label, then (gain, feature, threshold, bitset, left mean, right mean), or None if
# the node stays a leaf.
Split = tuple[float, tuple[float, int, int, bytes, float, float] | None]


def init_tree() -> Tree:
    """Create a tree with a single open leaf."""
    return np.array([_make_leaf(0, 0, np.nan, is_open=True)], NODE), b""


def open_nodes(tree: Tree) -> np.ndarray:
    """Return the IDs of the leaves that may still be split."""
    return np.flatnonzero(tree[0]["is_open"])


def subset_bits(bitsets: bytes) -> np.ndarray:
    """Unpack one or more bitsets into a boolean mask of the bins that go right."""
    return np.unpackbits(np.frombuffer(bitsets, np.uint8), bitorder="little").view(bool)


def row_shares(tree: Tree) -> np.ndarray:
    """Return the fraction of training rows in each node.

    Relies on each node's mean being the weighted average of its children's means.
    """
    values = tree[0]["value"].tolist()
    fractions = np.ones(len(tree[0]))
    for node_id, left in enumerate(tree[0]["left"].tolist()):
        if left != node_id:
            p_right = (values[node_id] - values[left]) / (
                values[left + 1] - values[left] or 1
            )
            fractions[left : left + 2] = (
                fractions[node_id] * (1 - p_right),
                fractions[node_id] * p_right,
            )
    return fractions


def rows_at_leaves(
    tree: Tree, binned: np.ndarray, sample_mask: np.ndarray, leaves: Sequence[int]
) -> dict[int, np.ndarray]:
    """Map each of ``leaves`` to the indices of the rows in ``sample_mask`` that reach it."""
    nodes, bitsets = tree[0].tolist(), tree[1]
    path_nodes = set(leaves)
    for node_id, (*_, left) in reversed(list(enumerate(nodes))):
        if left != node_id and (left in path_nodes or left + 1 in path_nodes):
            path_nodes.add(node_id)
    leaf_rows, stack = {}, [(0, sample_mask)]
    while stack:
        node_id, rows = stack.pop()
        *_, feature, threshold, bitset_offset, left = nodes[node_id]
        if rows.dtype == bool and (
            threshold == NO_CUT
            or np.count_nonzero(rows) < _DENSITY_THRESHOLD * len(rows)
        ):
            rows = rows.nonzero()[0]
        if left == node_id:
            leaf_rows[node_id] = rows
            continue
        is_mask = rows.dtype == bool
        bins = binned[feature] if is_mask else binned[feature].take(rows, mode="clip")
        right_mask = _goes_right(bins, threshold, bitset_offset, bitsets)
        for child in path_nodes.intersection((left, left + 1)):
            child_mask = ~right_mask if child == left else right_mask
            stack.append(
                (child, rows & child_mask if is_mask else rows.compress(child_mask))
            )
    return leaf_rows


def rows_by_leaf(
    tree: Tree, binned: np.ndarray, rows: np.ndarray
) -> dict[int, np.ndarray]:
    """Group a block's row indices by the leaf they reach."""
    nodes, bitsets = tree
    by_node = {0: rows}
    for node_id, (*_, feature, threshold, bitset_offset, left) in enumerate(
        nodes.tolist()
    ):
        if left == node_id:
            continue
        node_rows = by_node.pop(node_id)
        right_mask = _goes_right(
            binned[feature].take(node_rows, mode="clip"),
            threshold,
            bitset_offset,
            bitsets,
        )
        by_node[left], by_node[left + 1] = node_rows.compress(
            ~right_mask
        ), node_rows.compress(right_mask)
    return by_node


def leaf_values(tree: Tree, binned: np.ndarray) -> np.ndarray:
    """Return the value of the leaf that each row reaches."""
    nodes, bitsets = tree
    feature, threshold, bitset_offset, left = (
        nodes[name].astype(np.int64) for name in NODE.names[-4:]
    )
    # Adding a bin above the threshold carries into the high bits, turning left into left + 1.
    packed_splits = (left << 31) + (NO_CUT - threshold)
    n_rows = binned.shape[1]
    bits = subset_bits(bitsets + b"\0")
    first_bit = np.where(bitset_offset == _NO_SUBSET, len(bits), 8 * bitset_offset)
    feature_offsets = feature * n_rows
    rows = np.arange(n_rows)
    node_ids = np.zeros(n_rows, np.int64)
    for _ in range(nodes["level"][-1]):
        flat_indices = feature_offsets.take(node_ids, mode="clip")
        flat_indices += rows
        bins = binned.take(flat_indices, mode="clip").astype(np.int64)
        child_ids = packed_splits.take(node_ids, mode="clip")
        child_ids += bins
        child_ids >>= 31
        if bitsets:
            bins += first_bit.take(node_ids, mode="clip")
            child_ids += bits.take(bins, mode="clip")
        node_ids = child_ids
    return nodes["value"].take(node_ids)


def find_best_split(
    features: Sequence[int],
    counts: Sequence[np.ndarray],
    sums: Sequence[np.ndarray],
    unordered: frozenset[int] = frozenset(),
) -> Split:
    """Find the split that minimises squared error, given per-bin row counts and label sums.

    For a 0/1 label this also minimises Gini impurity. Unordered categories are sorted by mean
    label, since the optimal subset is contiguous in that order. Categories absent from the node
    go to the larger child. Ties go to the first feature and the lowest threshold.
    """
    mean, best_split, best_gain = np.nan, None, 0.0
    for feature, bin_counts, bin_sums in zip(features, counts, sums):
        used_bins = (bin_counts > 0).nonzero()[0]
        if feature in unordered:
            used_bins = used_bins[
                np.argsort(bin_sums[used_bins] / bin_counts[used_bins], kind="stable")
            ]
        cum_n = bin_counts[used_bins].cumsum()
        cum_sum = bin_sums[used_bins].cumsum()
        if len(used_bins):
            mean = float(cum_sum[-1] / cum_n[-1])
        if len(used_bins) < 2:
            continue
        n_left = cum_n[:-1]
        sum_left = cum_sum[:-1]
        n_right = cum_n[-1] - cum_n[:-1]
        gains = (sum_left * cum_n[-1] - n_left * cum_sum[-1]) ** 2 / (n_left * n_right)
        idx = gains.argmax()
        if gains[idx] > best_gain:
            best_gain = gains[idx]
            threshold = int(used_bins[idx])
            bitset = b""
            if feature in unordered:
                right_mask = np.full(len(bin_counts), n_right[idx] > n_left[idx])
                right_mask[used_bins] = np.arange(len(used_bins)) > idx
                threshold = NO_CUT
                bitset = np.packbits(right_mask, bitorder="little").tobytes()
            child_means = float(cum_sum[idx] / cum_n[idx]), float(
                (cum_sum[-1] - cum_sum[idx]) / n_right[idx]
            )
            best_split = (
                float(best_gain / cum_n[-1]),
                feature,
                threshold,
                bitset,
                *child_means,
            )
    return mean, best_split


def extend(
    tree: Tree,
    splits: Sequence[Split],
    pure_values: Sequence[float] = (),
    leaves: Sequence[int] | None = None,
) -> Tree:
    """Apply one split to each open leaf, or to each of ``leaves``.

    A new leaf is open unless its mean is in ``pure_values``.
    """
    nodes = tree[0].tolist()
    bitsets = bytearray(tree[1])
    leaves = open_nodes(tree).tolist() if leaves is None else leaves
    _split_leaves(nodes, bitsets, leaves, splits, pure_values)
    return np.array(nodes, NODE), bytes(bitsets)


def from_levels(
    levels: Sequence[Sequence[Split]], pure_values: Sequence[float] = ()
) -> Tree:
    """Build a tree from per-level splits, as if calling `extend` on a new tree once per level."""
    nodes = init_tree()[0].tolist()
    bitsets = bytearray()
    leaves = [0]
    for splits in levels:
        first_child = len(nodes)
        _split_leaves(nodes, bitsets, leaves, splits, pure_values)
        leaves = [
            node_id for node_id in range(first_child, len(nodes)) if nodes[node_id][1]
        ]
    return np.array(nodes, NODE), bytes(bitsets)


def prune_tree(tree: Tree, depth: int) -> Tree:
    """Truncate the tree to ``depth``, turning the nodes at that level into leaves."""
    nodes, bitsets = tree
    if nodes["level"][-1] <= depth:
        return tree
    retained_nodes = nodes[nodes["level"] <= depth]
    pruned_offsets = nodes["subset"][nodes["level"] >= depth]
    for node_id in np.flatnonzero(retained_nodes["level"] == depth):
        retained_nodes[node_id] = _make_leaf(
            node_id, depth, retained_nodes["value"][node_id]
        )
    return (
        retained_nodes,
        bitsets[
            : pruned_offsets[pruned_offsets != _NO_SUBSET].min(initial=len(bitsets))
        ],
    )


def describe(tree: Tree) -> str:
    """Format the tree as one line per node: its split condition and children, or its prediction."""
    lines = []
    for node_id, (_, _, value, _, feature, threshold, bitset_offset, left) in enumerate(
        tree[0].tolist()
    ):
        condition = (
            f"bin > {threshold}"
            if bitset_offset == _NO_SUBSET
            else f"in subset {bitset_offset}"
        )
        branch = f"node {left + 1} if feature {feature} {condition} else node {left}"
        lines.append(
            f"node {node_id}: " + (f"predict {value}" if left == node_id else branch)
        )
    return "\n".join(lines)


def _split_leaves(
    nodes: list[tuple],
    bitsets: bytearray,
    leaves: Sequence[int],
    splits: Sequence[Split],
    pure_values: Sequence[float],
) -> None:
    for node_id, (mean, split) in zip(leaves, splits, strict=True):
        level = nodes[node_id][0]
        if split is None:
            nodes[node_id] = _make_leaf(node_id, level, mean)
            continue
        gain, feature, threshold, bitset, *child_means = split
        bitset_offset = len(bitsets) if bitset else _NO_SUBSET
        bitsets += bitset
        nodes[node_id] = (
            level,
            False,
            mean,
            gain,
            feature,
            threshold,
            bitset_offset,
            len(nodes),
        )
        for value in child_means:
            nodes.append(
                _make_leaf(
                    len(nodes), level + 1, value, is_open=value not in pure_values
                )
            )


def _goes_right(
    bins: np.ndarray, threshold: int, bitset_offset: int, bitsets: bytes
) -> np.ndarray:
    if bitset_offset == _NO_SUBSET:
        return bins > threshold
    bitset = bitsets[bitset_offset : bitset_offset + int(bins.max(initial=0)) // 8 + 1]
    return subset_bits(bitset).take(bins, mode="clip")


def _make_leaf(node_id: int, level: int, value: float, is_open: bool = False) -> tuple:
    return level, is_open, value, 0.0, 0, NO_CUT, _NO_SUBSET, node_id
