"""Benchmark decontamination: detect n-gram overlap between a benchmark and training texts."""

import math
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    transform,
)

from clanlens.llm.arrays import (
    lengths_to_offsets,
    coverage_mask,
    to_list_array,
    find_sequence_indices,
    concat_ranges,
)
from clanlens.llm.expressions import alphanumeric_words
from clanlens.llm.texts import Columns, broadcast, select_documents, map_texts, text_id
from clanlens.llm.words import ALPHANUMERIC, split_words
from clanlens.llm.workspace import Workspace
from clanlens.llm.wu_manber import WuManber

BENCHMARK_BYTES_PER_PASS = 4 * 1024 * 1024

_WINDOWS_PER_PIECE = 1024
_FINDINGS_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    max_words_per_hit: int = 20,
    bytes_per_pass: int = BENCHMARK_BYTES_PER_PASS,
) -> DataFrame:
    """Flag the words of each text covered by a benchmark n-gram of ``window_size`` words.

    Words are alphanumeric runs, with ASCII letters lowercased. Items shorter than the window must
    match in full, and a null text has no words. A text is contaminated if it has at least one hit
    (matched word) per ``max_words_per_hit`` words. ``benchmark`` has ``item_id`` and ``text``; rows
    with the same id form one item. Items with a null id produce hits but are not in ``item_ids``.

    The benchmark size is computed first, and each pass broadcasts an index of about
    ``bytes_per_pass`` of it. Larger benchmarks take multiple passes. The texts are never shuffled.

    Returns one row per input row with ``doc_id``, ``text_id``, ``n_words``, ``hit_words``
    (zero-based positions), ``item_ids`` (sorted strings) and ``contaminated``.
    """
    if window_size < 1:
        raise ValueError("A window must have at least one word")
    chunks = _split_benchmark_items(benchmark, window_size)
    total_bytes = chunks.agg(F.sum(F.length("text"))).first()[0] or 1
    num_passes = math.ceil(total_bytes / bytes_per_pass)
    texts_df = select_documents(docs).select("doc_id", text_id(), "text")

    def search_shard(shard_id: int) -> tuple[Broadcast, DataFrame]:
        shard = chunks.filter(
            pmod(F.hash("item_id", "text"), lit(num_passes)) == shard_id
        ).toArrow()
        index = broadcast(docs.sparkSession, BenchmarkIndex(shard, window_size))
        return index, map_texts(
            texts_df, lambda texts: index.value.search(texts), _FINDINGS_SCHEMA
        )

    workspace = Workspace(docs.sparkSession, "decontamination")
    extra_findings = []
    for shard_id in range(1, num_passes):
        index, findings = search_shard(shard_id)
        extra_findings.append(
            workspace.store(
                findings.filter(size("hit_words") > 0).drop("doc_id").distinct()
            )
        )
        index.destroy()
    _, findings = search_shard(0)
    if extra_findings:
        findings = _combine(
            findings,
            workspace.store(_merge_findings(reduce(DataFrame.union, extra_findings))),
        )

    hit_count = size("hit_words").cast("bigint")
    contaminated = (hit_count > 0) & (hit_count * max_words_per_hit >= col("n_words"))
    return findings.withColumns(
        {"item_ids": sort_array("item_ids"), "contaminated": contaminated}
    )


class BenchmarkIndex:
    """An n-gram index of benchmark items, with one Wu-Manber searcher per n-gram length.

    Words are dictionary-encoded against the items' vocabulary, so word ids cannot collide.
    """

    def __init__(self, items: pa.Table, window_size: int):
        words = split_words(items["text"].to_pylist(), ALPHANUMERIC)
        encoded_words = words.column().dictionary_encode()
        self._vocabulary = encoded_words.dictionary
        word_ids = encoded_words.indices.to_numpy()
        encoded_items = items["item_id"].combine_chunks().dictionary_encode()
        self._item_ids = encoded_items.dictionary
        item_codes = encoded_items.indices.fill_null(-1).to_numpy()

        word_counts = np.diff(words.text_bounds)
        self._groups = []
        for length in np.unique(np.minimum(word_counts, window_size)).tolist():
            item_rows = np.flatnonzero(np.minimum(word_counts, window_size) == length)
            window_counts = word_counts[item_rows] - length + 1
            starts = concat_ranges(words.text_bounds[item_rows], window_counts)
            windows = np.lib.stride_tricks.sliding_window_view(word_ids, length)[starts]
            patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
            items_by_pattern = np.repeat(item_codes[item_rows], window_counts)[
                np.argsort(pattern_ids.ravel())
            ]
            item_offsets = lengths_to_offsets(np.bincount(pattern_ids.ravel()))
            self._groups.append((WuManber(patterns), items_by_pattern, item_offsets))

    def search(self, texts: list[bytes]) -> Columns:
        """Return the word count, hit positions and matched item ids for each text in a block."""
        words = split_words(texts, ALPHANUMERIC)
        offsets = words.text_bounds
        unknown_id = len(self._vocabulary)
        word_ids = (
            pc.index_in(words.column(), self._vocabulary)
            .fill_null(unknown_id)
            .to_numpy()
        )
        hit_mask = np.zeros(len(word_ids), bool)
        items_by_text = [set() for _ in texts]
        for searcher, items_by_pattern, item_offsets in self._groups:
            starts, pattern_ids = searcher.search(word_ids)
            text_indices = find_sequence_indices(offsets, starts)
            in_bounds = starts + searcher.length <= offsets[text_indices + 1]
            hit_mask |= coverage_mask(
                len(hit_mask), starts[in_bounds], starts[in_bounds] + searcher.length
            )
            for text_idx, pattern_id in np.unique(
                [text_indices[in_bounds], pattern_ids[in_bounds]], axis=1
            ).T.tolist():
                item_codes = items_by_pattern[
                    item_offsets[pattern_id] : item_offsets[pattern_id + 1]
                ]
                items_by_text[text_idx].update(item_codes[item_codes >= 0].tolist())

        positions = np.flatnonzero(hit_mask)
        relative_positions = pa.array(
            positions - offsets[find_sequence_indices(offsets, positions)], pa.int32()
        )
        matched_ids = self._item_ids.take(
            pa.array(list(chain(*items_by_text)), pa.int32())
        )
        return {
            "n_words": np.diff(offsets),
            "hit_words": to_list_array(
                np.searchsorted(positions, offsets), relative_positions
            ),
            "item_ids": to_list_array(
                lengths_to_offsets([len(items) for items in items_by_text]), matched_ids
            ),
        }


def _split_benchmark_items(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Drop items with no words and split long ones into overlapping chunks that keep all n-grams."""
    last_start = greatest(size("words") - window_size + 1, lit(1))
    chunks = transform(
        sequence(lit(1), last_start, lit(_WINDOWS_PER_PIECE)),
        lambda start: array_join(
            F.slice("words", start, _WINDOWS_PER_PIECE + window_size - 1), " "
        ),
    )
    item_id = col("item_id").cast("string").alias("item_id")
    return (
        benchmark.select(item_id, alphanumeric_words(col("text")).alias("words"))
        .select("item_id", explode(chunks).alias("text"))
        .filter(col("text") != "")
        .withColumn("text", col("text").cast("binary"))
        .distinct()
    )


def _merge_findings(findings: DataFrame) -> DataFrame:
    """Aggregate findings across passes. Each pass contributes at most one row per text."""
    return findings.groupBy("text_id").agg(
        flatten(collect_list("hit_words")).alias("more_hit_words"),
        flatten(collect_list("item_ids")).alias("more_item_ids"),
    )


def _combine(findings: DataFrame, extra_findings: DataFrame) -> DataFrame:
    merged_columns = {
        name: sort_array(array_union(name, coalesce(f"more_{name}", array())))
        for name in ("hit_words", "item_ids")
    }
    return (
        findings.join(extra_findings, "text_id", "left")
        .withColumns(merged_columns)
        .select(findings.columns)
    )
