"""Removal of repeated passages from a packed corpus, given its matching seeds.

Only the contexts around matched seeds are shuffled, after deduplication within each block. A seed
with more than ``crowd`` occurrences is a hot seed: its windows are distributed individually, keyed
by their own 128-bit digests. As a result, no task compares more than ``crowd`` contexts per seed,
and no key has more than one row per block. Keys that still have too many rows are salted.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clanlens.llm.arrays import (
    run_start_mask,
    to_list_array,
    find_sequence_indices,
    concat_ranges,
)
from clanlens.llm.blocks import (
    Block,
    Corpus,
    add_cross_block_aggregates,
    attach_findings,
    map_blocks,
)
from clanlens.llm.extension import PROBES_SCHEMA, find_repeated_windows
from clanlens.llm.texts import Columns
from clanlens.llm.winnowing import Anchors, Windows, fingerprints
from clanlens.llm.workspace import Workspace

HOT_SEED_THRESHOLD = 1000

_NULL_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = (
    "doc_id bigint, size bigint, n_removed bigint, "
    "spans array<struct<start: bigint, end: bigint>>, kept binary"
)


def remove_repeats(
    workspace: Workspace,
    corpus: Corpus,
    seeds: DataFrame,
    windows: Windows,
    spare_first: bool,
    crowd: int = HOT_SEED_THRESHOLD,
) -> DataFrame:
    """Remove every symbol covered by a repeated window.

    ``seeds`` has one (``seed``, ``block``, ``copies``) row per seed and block, and may omit seeds
    that occur only once. With ``spare_first``, a window is removed only if it also occurs in a
    document with a smaller id. Returns ``doc_id``, ``size`` and ``n_removed`` (both in symbols),
    the maximal removed ``spans``, and the remaining bytes as ``kept``.
    """
    with Workspace(workspace.spark, "seed-totals") as scratch:
        total = F.sum("copies")
        matched = workspace.store(
            add_cross_block_aggregates(
                scratch, corpus, seeds, ["seed"], corpus.partitions, total=total
            )
            .filter(col("total") > 1)
            .select("block", "seed", (col("total") > crowd).alias("crowded"))
        )
    blocks_with_matches = attach_findings(corpus, matched=matched)
    probes = map_blocks(
        blocks_with_matches, lambda block: _build_probes(block, windows), PROBES_SCHEMA
    )
    with Workspace(workspace.spark, "context-totals") as scratch:
        repeats = workspace.store(
            find_repeated_windows(scratch, corpus, probes, windows)
        )
    return map_blocks(
        attach_findings(corpus, matched=matched, repeats=repeats),
        lambda block: _remove_block_repeats(block, windows, spare_first),
        _RESULT_SCHEMA,
    )


class _Candidates(NamedTuple):
    """A block's windows with a matched seed, each mapped to an identical representative window.

    Only the representatives (``stand_in``) are probed. They are the windows of the anchors in
    ``contexts``, plus the individual hot-seed windows in ``single``.
    """

    window: np.ndarray
    stand_in: np.ndarray
    doc_id: np.ndarray
    contexts: np.ndarray
    single: np.ndarray


def _find_candidates(block: Block, anchors: Anchors, window_length: int) -> _Candidates:
    matched = block.findings["matched"]
    anchor_indices = np.flatnonzero(_is_in(anchors.seed, matched["seed"]))
    is_hot = _is_in(anchors.seed[anchor_indices], matched["seed"][matched["crowded"]])
    starts = anchors.start[anchor_indices]
    counts = anchors.windows[anchor_indices]

    first_starts = _first_occurrence_starts(
        anchors, starts, starts + counts + window_length - 1
    )
    is_first = first_starts == starts
    window_starts = concat_ranges(starts, counts)
    representatives = concat_ranges(first_starts, counts)

    hot_starts = concat_ranges(starts[is_first & is_hot], counts[is_first & is_hot])
    first_hot_starts = _first_occurrence_starts(
        anchors, hot_starts, hot_starts + window_length
    )
    is_hot_window = np.repeat(is_hot, counts)
    representatives[is_hot_window] = first_hot_starts[
        np.searchsorted(hot_starts, representatives[is_hot_window])
    ]

    doc_ids = block.doc_ids.fill_null(_NULL_ID).to_numpy()
    window_doc_ids = np.repeat(
        doc_ids[find_sequence_indices(anchors.text_bounds, starts)], counts
    )
    return _Candidates(
        window_starts,
        representatives,
        window_doc_ids,
        anchor_indices[is_first & ~is_hot],
        hot_starts[first_hot_starts == hot_starts],
    )


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(values), pa.array(value_set)).to_numpy(
        zero_copy_only=False
    )


def _first_occurrence_starts(
    anchors: Anchors, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Map each symbol range to the start offset of the first range with the same content."""
    seen: dict[bytes, int] = {}
    first_indices = map(
        seen.setdefault, anchors.slices(starts, ends), range(len(starts))
    )
    return starts[np.fromiter(first_indices, np.int64, len(starts))]


def _build_probes(block: Block, windows: Windows) -> Columns:
    anchors = windows.anchors(block.texts)
    candidates = _find_candidates(block, anchors, windows.length)
    starts = anchors.start[candidates.contexts]
    counts = anchors.windows[candidates.contexts]
    contexts = list(anchors.slices(starts, starts + counts + windows.length - 1))
    hot_windows = anchors.slices(candidates.single, candidates.single + windows.length)
    digests = list(map(xxhash.xxh3_128_digest, hot_windows))

    probe_starts = np.concatenate([starts, candidates.single])
    min_doc_ids = np.full(anchors.text_bounds[-1], _NULL_ID)
    np.minimum.at(min_doc_ids, candidates.stand_in, candidates.doc_id)
    return {
        "seed": np.concatenate(
            [anchors.seed[candidates.contexts], fingerprints(digests)]
        ),
        "context": contexts + digests,
        "lead": (anchors.position[candidates.contexts] - starts).tolist()
        + [None] * len(digests),
        "block": np.full(len(probe_starts), block.number),
        "start": probe_starts,
        "windows": np.concatenate([counts, np.ones_like(candidates.single)]),
        "copies": np.bincount(candidates.stand_in)[probe_starts],
        "first_id": min_doc_ids[probe_starts],
    }


def _remove_block_repeats(block: Block, windows: Windows, spare_first: bool) -> Columns:
    anchors = windows.anchors(block.texts)
    candidates = _find_candidates(block, anchors, windows.length)
    repeats = block.findings["repeats"]
    bounds = anchors.text_bounds
    repeated_starts = concat_ranges(repeats["start"], repeats["windows"])
    if spare_first:
        min_doc_ids = np.full(bounds[-1], _NULL_ID)
        min_doc_ids[repeated_starts] = np.repeat(
            repeats["first_id"], repeats["windows"]
        )
        remove_mask = min_doc_ids[candidates.stand_in] < candidates.doc_id
    else:
        remove_mask = np.isin(candidates.stand_in, repeated_starts, kind="table")
    text_indices, starts, ends = _maximal_spans(
        candidates.window[remove_mask], windows.length, bounds
    )

    span_bounds = np.searchsorted(text_indices, np.arange(len(bounds)))
    retained_segments = list(
        anchors.slices(np.sort([*bounds[:-1], *ends]), np.sort([*starts, *bounds[1:]]))
    )
    segment_bounds = (span_bounds + np.arange(len(bounds))).tolist()
    spans = [starts - bounds[text_indices], ends - bounds[text_indices]]
    return {
        "doc_id": block.doc_ids,
        "size": np.diff(bounds),
        "n_removed": np.bincount(text_indices, ends - starts, len(block.texts)).astype(
            np.int64
        ),
        "spans": to_list_array(
            span_bounds, pa.StructArray.from_arrays(spans, ["start", "end"])
        ),
        "kept": [
            b"".join(retained_segments[start:end])
            for start, end in zip(segment_bounds, segment_bounds[1:])
        ],
    }


def _maximal_spans(
    starts: np.ndarray, window_length: int, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows within each text into spans.

    ``starts`` must be in ascending order. Returns the text index, start and end of each span.
    """
    text_indices = find_sequence_indices(text_bounds, starts)
    is_span_start = run_start_mask(text_indices) | (
        np.diff(starts, prepend=0) > window_length
    )
    return (
        text_indices[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + window_length,
    )
