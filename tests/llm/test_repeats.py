"""Tests for suffix-array and substring deduplication."""

import random

import hypothesis
import pytest
from hypothesis import strategies

from clanlens.llm.arrays import concat_ranges
from clanlens.llm.substring_dedup import remove_repeated_passages
from clanlens.llm.suffix_dedup import (
    SuffixIndex,
    merge,
    merge_scan,
    remove_repeated_bytes,
)
from clanlens.llm.winnowing import ByteWindows
from tests.llm import brute_force, made_up
from tests.llm.made_up import table
from tests.support import assert_rows, physical_plan


def docs_with_overlapping_repeats(symbols, separator):
    """Generate docs from a small alphabet to force overlapping repeats. A third share a passage."""
    rng = random.Random(7)

    def make_noise(length_limit):
        return rng.choices(symbols, k=rng.randrange(length_limit))

    passage = rng.choices(symbols, k=25)
    texts = [
        make_noise(30) + passage * (i % 3 == 0) + make_noise(30) for i in range(150)
    ]
    return [(rng.randrange(120), separator.join(text)) for text in texts]


@hypothesis.settings(deadline=None, database=None)
@hypothesis.given(
    strategies.lists(strategies.text("ab", max_size=60), min_size=1, max_size=6),
    strategies.integers(1, 12),
)
def test_each_window_has_one_content_defined_anchor(texts, seed_length):
    anchors = ByteWindows(12, seed_length).anchors([text.encode() for text in texts])
    starts = concat_ranges(anchors.start, anchors.windows)
    offsets = anchors.position.repeat(anchors.windows) - starts
    windows = list(anchors.slices(starts, starts + 12))

    assert windows == [
        ngram for text in texts for ngram in brute_force.ngrams(text.encode(), 12)
    ]
    assert len(set(zip(windows, offsets))) == len(set(windows))
    assert all(0 <= offset <= 12 - seed_length for offset in offsets)


@pytest.mark.parametrize(
    "docs", [made_up.edge_case_docs(), []], ids=["awkward", "empty"]
)
def test_remove_repeated_bytes_handles_edge_case_and_empty_inputs(spark, docs):
    result = remove_repeated_bytes(table(spark, docs), batches=2)
    assert_rows(result, brute_force.without_repeated_bytes(docs, 200))


@pytest.mark.parametrize(
    "docs", [made_up.edge_case_docs(), []], ids=["awkward", "empty"]
)
def test_remove_repeated_passages_handles_edge_case_and_empty_inputs(spark, docs):
    result = remove_repeated_passages(table(spark, docs))
    assert_rows(result, brute_force.without_repeated_passages(docs, 13))


def test_incremental_index_matches_single_pass_result(spark):
    docs = docs_with_overlapping_repeats("ab", "")
    index = SuffixIndex(
        spark, min_bytes=16, depth=9, shards=3, crowd=20, block_bytes=2000
    )
    level_sizes = []

    for start in range(0, 150, 30):
        index.add(table(spark, docs[start : start + 30]))
        level_sizes.append([level.batches for level in index.levels])

    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]]
    assert_rows(index.deduplicated(), brute_force.without_repeated_bytes(docs, 16))
    older, newer = index.levels
    for df in (merge_scan(newer, [older]), merge(older, newer)):
        assert "SortMergeJoin" in physical_plan(df) and "Exchange" not in physical_plan(
            df
        )


@pytest.mark.parametrize(("seed_words", "crowd"), [(3, 10**6), (4, 15), (9, 0)])
def test_passage_dedup_is_independent_of_seed_length_and_skew_threshold(
    spark, settings, seed_words, crowd
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    docs = docs_with_overlapping_repeats(["x", "X", "é"], " ")
    result = remove_repeated_passages(
        table(spark, docs), 9, seed_words, crowd, block_bytes=2000
    )
    assert_rows(result, brute_force.without_repeated_passages(docs, 9))


def test_keeps_passage_one_word_below_min_length(spark):
    passage = made_up.words(1, 13)
    texts = [passage, ["new", *passage[1:], "end"], ["new", *passage, "end"]]
    result = remove_repeated_passages(table(spark, enumerate(map(" ".join, texts))))
    assert_rows(result["doc_id", "spans"], [(0, []), (1, []), (2, [(1, 15)])])
