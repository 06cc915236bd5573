"""Seed-and-extend matching: extend seed matches in both directions to find repeated windows.

A probe is an anchor plus its context, the symbols of all windows assigned to that anchor. Probes
with the same seed are colocated in one task and compared symbol by symbol. Sorting their left and
right contexts gives all common prefix lengths at once, which avoids pairwise comparisons.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from clanlens.llm.arrays import run_start_mask
from clanlens.llm.blocks import Corpus, add_cross_block_aggregates
from clanlens.llm.texts import Columns, map_batches
from clanlens.llm.winnowing import Windows
from clanlens.llm.workspace import Workspace

# The context starts ``lead`` symbols before the seed. It occurs ``copies`` times in its block, and
# ``first_id`` is the smallest id among those occurrences. A probe with a null ``lead`` represents
# one full window and holds that window's digest, so it needs no extension.
PROBES_SCHEMA = (
    "seed bigint, context binary, lead int, block bigint, start int, windows int, "
    "copies bigint, first_id bigint"
)
REPEATS_SCHEMA = "block bigint, start int, windows int, first_id bigint"

# Symbols compared per batch. This is a soft limit, as a seed's probes must be compared together.
_SYMBOLS_PER_BATCH = 1 << 20


def find_repeated_windows(
    workspace: Workspace, corpus: Corpus, probes: DataFrame, windows: Windows
) -> DataFrame:
    """Return runs of probed windows that occur more than once, with their smallest containing id."""
    aggregates = {"copies": F.sum("copies"), "first_id": F.min("first_id")}
    candidates = add_cross_block_aggregates(
        workspace, corpus, probes, ["seed", "context"], corpus.partitions, **aggregates
    )
    candidates = candidates.filter(col("lead").isNotNull() | (col("copies") > 1))
    if corpus.needs_salt:
        # Colocate each seed's contexts again. Full-window probes are resolved, so they stay salted.
        salt = when(col("lead").isNull(), col("block"))
        candidates = candidates.repartition(corpus.partitions, "seed", salt)
    batch_size = max(_SYMBOLS_PER_BATCH // (windows.length + windows.reach), 1)

    def extend_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        carryover = []
        for batch in _slice_batches(batches, batch_size):
            is_full_window = pc.is_null(batch["lead"])
            yield batch.filter(is_full_window)
            pending = pa.concat_batches(
                [*carryover, batch.filter(pc.invert(is_full_window))]
            )
            if len(pending):
                seeds = pending["seed"].to_numpy()
                last_seed_start = np.searchsorted(seeds, seeds[-1])
                carryover = [pending.slice(last_seed_start)]
                yield _extend_seed_matches(pending.slice(0, last_seed_start), windows)
        for remainder in carryover:
            yield _extend_seed_matches(remainder, windows)

    return map_batches(
        candidates.sortWithinPartitions("seed"), extend_batches, REPEATS_SCHEMA
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            yield batch.slice(start, batch_size)


def _extend_seed_matches(probes: pa.RecordBatch, windows: Windows) -> Columns:
    """Find runs of repeated windows. ``probes`` must include every occurrence of its seeds."""
    lead, window_counts, copies, first_id, block, start = (
        probes[name].to_numpy()
        for name in ("lead", "windows", "copies", "first_id", "block", "start")
    )
    # One row per probe, aligned so that all seeds start in column ``reach``.
    reach = windows.reach
    columns = np.arange(windows.reach + windows.length)
    context_start = reach - lead
    symbols = windows.symbols(probes["context"].to_numpy(zero_copy_only=False).tolist())
    aligned = np.zeros((len(probes), len(columns)), symbols.dtype)
    context_end = context_start + window_counts + windows.length - 1
    aligned[(columns >= context_start[:, None]) & (columns < context_end[:, None])] = (
        symbols
    )
    left_index = _CommonPrefixIndex(aligned[:, reach::-1])
    right_index = _CommonPrefixIndex(aligned[:, reach:])

    is_repeated = np.zeros((len(probes), reach + 1), bool)
    min_ids = np.zeros(is_repeated.shape, np.int64)
    for column in range(reach + 1):
        rows = np.flatnonzero(
            (context_start <= column) & (column < context_start + window_counts)
        )
        class_ids = left_index.classes(rows, reach - column + 1) * (len(probes) + 1)
        class_ids += right_index.classes(rows, windows.seed_length + column)
        order = np.argsort(class_ids)
        rows = rows[order]
        class_starts = np.flatnonzero(run_start_mask(class_ids[order]))
        class_sizes = np.diff(class_starts, append=len(rows))
        is_repeated[rows, column] = np.repeat(
            np.add.reduceat(copies[rows], class_starts) > 1, class_sizes
        )
        min_ids[rows, column] = np.repeat(
            np.minimum.reduceat(first_id[rows], class_starts), class_sizes
        )

    rows, offsets = np.nonzero(is_repeated)
    run_starts = np.flatnonzero(
        run_start_mask(rows, offsets - np.arange(len(offsets)), min_ids[is_repeated])
    )
    run_lengths = np.diff(run_starts, append=len(rows))
    rows = rows[run_starts]
    offsets = offsets[run_starts]
    return {
        "block": block[rows],
        "start": start[rows] + offsets - context_start[rows],
        "windows": run_lengths,
        "first_id": min_ids[rows, offsets],
    }


class _CommonPrefixIndex:
    """A longest common prefix (LCP) index over the rows of a matrix."""

    def __init__(self, matrix: np.ndarray):
        matrix = np.ascontiguousarray(matrix)
        order = np.argsort(matrix.view(f"S{matrix.shape[1] * matrix.itemsize}").ravel())
        sorted_rows = matrix[order]
        mismatches = sorted_rows[1:] != sorted_rows[:-1]
        self._shared = np.zeros(len(matrix), np.int32)
        self._shared[1:] = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), matrix.shape[1]
        )
        self._rank = np.empty_like(order)
        self._rank[order] = np.arange(len(order))

    def classes(self, rows: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return class ids, equal exactly when the rows' first ``prefix_length`` columns match."""
        return np.cumsum(self._shared < prefix_length)[self._rank[rows]]
