"""Exact substring deduplication using a log-structured set of suffix arrays.

The suffix arrays are sparse: they index only suffixes starting at winnowing anchors, sorted by
their first ``depth`` bytes. These prefixes are stored inline, so scans and merges never read the
text. Every repeated substring of ``min_bytes`` bytes contains such an anchor at the same offset in
all its occurrences. Suffixes with equal prefixes are then extended against the source text.

Each level is a table bucketed and sorted by suffix. All levels use the same bucketing, so
merge-scans and merges run as shuffle-free sort-merge joins.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from clanlens.llm.blocks import (
    Block,
    Corpus,
    add_cross_block_aggregates,
    map_blocks,
    pack,
)
from clanlens.llm.repeats import HOT_SEED_THRESHOLD, remove_repeats
from clanlens.llm.texts import BLOCK_BYTES, Columns
from clanlens.llm.winnowing import ByteWindows
from clanlens.llm.workspace import Workspace


class Level(NamedTuple):
    """A suffix array over a power-of-two number of batches, with one entry per distinct ``suffix``.

    ``block`` locates a suffix until its first match and is null afterwards. By then all its
    occurrences have been emitted, and the entry is only used to match later batches. ``entries``
    is a view of the ``stored`` table.
    """

    batches: int
    entries: DataFrame
    stored: DataFrame


class SuffixIndex:
    """An incremental index of the duplicate byte substrings in a corpus.

    After ``n`` batches there is one level per set bit of ``n``, and every entry has been rewritten
    at most ``log2(n)`` times. Tables are written to shared storage.

    ``depth`` defaults to a quarter of ``min_bytes``, and ``shards`` is sized from the first `add`
    call by default. These, ``crowd`` and ``block_bytes`` affect performance but never the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        min_bytes: int = 200,
        depth: int | None = None,
        shards: int | None = None,
        crowd: int = HOT_SEED_THRESHOLD,
        block_bytes: int = BLOCK_BYTES,
    ):
        self.levels: list[Level] = []
        self._windows = ByteWindows(min_bytes, depth or max(min_bytes // 4, 1))
        self._shards = shards
        self._crowd = crowd
        self._block_bytes = block_bytes
        self._work = Workspace(spark, "suffix-index")
        self._additions: list[Corpus] = []
        self._matches: list[DataFrame] = []
        self._next_block, self._is_closed = 0, False

    def add(self, docs: DataFrame, batches: int = 1) -> "SuffixIndex":
        """Add documents to the index, distributed evenly across the given number of batches."""
        if self._is_closed:
            raise ValueError("A closed index takes no more documents")
        if batches < 1:
            raise ValueError("Documents must be added in at least one batch")
        corpus = pack(
            self._work, docs, self._block_bytes, self._next_block, self._shards
        )
        self._additions.append(corpus)
        self._shards, blocks = corpus.buckets, corpus.blocks
        self._next_block = (
            blocks.agg(F.max("block")).first()[0] or self._next_block
        ) + 1

        for batch_id in range(batches):
            batch_blocks = blocks.filter(
                pmod(xxhash64("block"), lit(batches)) == batch_id
            )
            with Workspace(docs.sparkSession, "suffix-batch") as scratch:
                self._insert(scratch, corpus._replace(blocks=batch_blocks))
        return self

    def close(self) -> "SuffixIndex":
        """Delete the levels, which are only needed to add documents. Matches are retained."""
        self._work.drop(*(level.stored for level in self.levels))
        self.levels, self._is_closed = [], True
        return self

    def deduplicated(self) -> DataFrame:
        """Return the documents with duplicate substrings removed. See `remove_repeated_bytes`."""
        if not self._additions:
            raise ValueError("No documents have been added")
        # In Spark 4.1, a union of bare scans reports their bucketing but does not preserve it.
        # Adding a filter to each scan preserves it.
        scans = (added.blocks.filter(isnotnull("block")) for added in self._additions)
        blocks = reduce(DataFrame.union, scans)
        corpus = Corpus(
            blocks, sum(added.size for added in self._additions), self._shards
        )
        matches = reduce(DataFrame.union, self._matches)
        result = remove_repeats(
            self._work,
            corpus,
            matches,
            self._windows,
            spare_first=False,
            crowd=self._crowd,
        )
        return result.withColumnRenamed("size", "n_bytes")

    def _insert(self, scratch: Workspace, batch: Corpus) -> None:
        entries = _build_suffix_array(scratch, batch, self._windows)
        if batch.needs_salt:
            # Shuffle only the first entry per suffix, so hot suffixes do not skew their shards.
            entries = scratch.store(entries)
            suffix_array = self._store(
                entries.filter("first").repartition(self._shards, "suffix")
            )
        else:
            entries = suffix_array = self._store(entries)
        unmatched_block = when(~col("matched"), col("block")).alias("block")
        level = Level(
            1,
            suffix_array.filter("first").select("suffix", unmatched_block),
            suffix_array,
        )

        matches = entries.filter("matched").select("suffix", "block", "copies")
        if self.levels:
            matches = matches.union(merge_scan(level, self.levels))
        seeds = matches.select(xxhash64("suffix").alias("seed"), "block", "copies")
        self._matches.append(self._work.store(seeds))

        while self.levels and self.levels[-1].batches == level.batches:
            older = self.levels.pop()
            merged = self._store(merge(older, level))
            self._work.drop(older.stored, level.stored)
            level = Level(2 * level.batches, merged, merged)
        self.levels.append(level)

    def _store(self, entries: DataFrame) -> DataFrame:
        return self._work.store_sorted(entries, "suffix", self._shards)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, batches: int = 3
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that occurs more than once.

    Texts are encoded as UTF-8, and nulls are treated as empty. All occurrences are removed,
    including overlapping ones and those within a single document, but a match never spans
    documents. IDs are ignored, so a duplicate row counts as a second occurrence. Duplicates are
    detected on the original input only, and the result does not depend on ``batches``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed
    ``spans`` (end exclusive) and ``kept``, which is binary because a span may split a character.
    """
    return (
        SuffixIndex(docs.sparkSession, min_bytes)
        .add(docs, batches)
        .close()
        .deduplicated()
    )


def merge_scan(new_level: Level, levels: list[Level]) -> DataFrame:
    """Sort-merge join a new level to the older levels and return newly matched occurrences."""
    joined = new_level.entries
    aliases = [f"level_{index}" for index in range(len(levels))]
    for alias, level in zip(aliases, levels):
        older = level.entries.select("suffix", struct("block").alias(alias))
        joined = joined.join(older.hint("merge"), "suffix", "left")
    pending_blocks = array_compact(
        array("block", *(f"{alias}.block" for alias in aliases))
    )
    return joined.filter(coalesce(*aliases).isNotNull()).select(
        "suffix",
        explode(pending_blocks).alias("block"),
        lit(1).cast("bigint").alias("copies"),
    )


def merge(older: Level, newer: Level) -> DataFrame:
    """Merge the entries of two levels that have already been compared by `merge_scan`."""
    left, right = (
        level.entries.select("suffix", struct("block").alias(alias))
        for alias, level in (("older", older), ("newer", newer))
    )
    in_single_level = col("older").isNull() | col("newer").isNull()
    block = when(in_single_level, coalesce("older.block", "newer.block")).alias("block")
    return left.join(right.hint("merge"), "suffix", "full").select("suffix", block)


def _build_suffix_array(
    workspace: Workspace, batch: Corpus, windows: ByteWindows
) -> DataFrame:
    """Build a batch's sparse suffix array, with one entry per distinct suffix and block."""

    def sample_suffixes(block: Block) -> Columns:
        anchors = windows.anchors(block.texts)
        _, first_indices, counts = np.unique(
            anchors.seed, return_index=True, return_counts=True
        )
        starts = anchors.position[first_indices]
        return {
            "suffix": list(anchors.slices(starts, starts + windows.seed_length)),
            "block": np.full(len(first_indices), block.number),
            "copies": counts,
        }

    entries = map_blocks(
        batch.blocks, sample_suffixes, "suffix binary, block bigint, copies bigint"
    )
    aggs = {"total": F.sum("copies"), "first_block": F.min("block")}
    return add_cross_block_aggregates(
        workspace, batch, entries, ["suffix"], batch.buckets, **aggs
    ).select(
        *entries.columns,
        (col("total") > 1).alias("matched"),
        (col("first_block") == col("block")).alias("first"),
    )
