import random

import numpy as np
import pytest

from clanlens.llm import near_dedup
from clanlens.llm.components import connected_components
from clanlens.llm.near_dedup import find_near_duplicates
from clanlens.llm.sketching import bands_needed, compute_sketches
from clanlens.llm.workspace import Workspace
from clanlens.sources.tables import create_local_dataframe
from tests.llm import brute_force, made_up
from tests.llm.made_up import replace_words, make_prose, table
from tests.support import assert_rows

COLUMNS = ["doc_id", "n_shingles", "component_id"]


@pytest.mark.parametrize(
    "docs", [made_up.edge_case_docs(), []], ids=["awkward", "empty"]
)
def test_handles_edge_case_and_empty_inputs(spark, docs):
    assert_rows(
        find_near_duplicates(table(spark, docs))[COLUMNS],
        brute_force.near_duplicate_groups(docs, 0.8),
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{i}" for i in range(400)]
    spans = [
        (0, 24),
        (0, 21),
        (100, 124),
        (100, 120),
        (200, 300),
        (206, 306),
        (212, 312),
    ]
    docs = [(i, " ".join(words[start:end])) for i, (start, end) in enumerate(spans)]
    result = find_near_duplicates(table(spark, docs), 0.85)
    expected = [(i, group, i == group) for i, group in enumerate([0, 0, 2, 3, 4, 4, 4])]
    assert_rows(result["doc_id", "component_id", "kept"], expected)


def test_salting_preserves_matches_between_variants_without_original(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "_PARTNERS_PER_SALT", 20)
    variants = [
        replace_words(make_prose(1, 195), seed, 2 + seed % 2) for seed in range(200)
    ]
    docs = list(enumerate(variants + [make_prose(2)] * 100))
    expected = list(brute_force.near_duplicate_groups(docs, 0.85))

    result = find_near_duplicates(table(spark, docs), 0.85)

    assert 50 < len({group for _, _, group in expected}) < 190
    assert_rows(result[COLUMNS], expected)


def test_small_inputs_do_not_write_one_file_per_shuffle_partition(
    spark, settings, many_partitions, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    original_store = Workspace.store
    file_counts = []
    settings("spark.sql.shuffle.partitions", 3 * cores)
    docs = [(doc_id, make_prose(doc_id // 2, 20)) for doc_id in range(40 * cores)]

    def store_and_count_files(workspace, df):
        stored_df = original_store(workspace, df)
        file_counts.append(len(stored_df.inputFiles()))
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_and_count_files)

    result = find_near_duplicates(table(spark, docs).coalesce(1))

    assert_rows(result[COLUMNS], brute_force.near_duplicate_groups(docs, 0.8))
    assert max(file_counts) <= cores


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(0, 2**64, (200, size), np.uint64)
    third = size // 3
    set_sizes = np.full(200, 2 * size // 3)
    left = compute_sketches(elements[:, third:].ravel(), set_sizes, 128)
    right = compute_sketches(elements[:, :-third].ravel(), set_sizes, 128)

    estimates = (left == right).mean(axis=1)

    assert left.max() < 2**64 - 1
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(2 / 9 / 128)


def test_sketch_is_independent_of_other_sets_in_batch():
    elements = np.random.default_rng(1).integers(0, 2**64, 501, np.uint64)
    batch_sketches = compute_sketches(elements, np.array([500, 0, 1]), 64)
    assert (
        batch_sketches[0] == compute_sketches(elements[:500], np.array([500]), 64)
    ).all()
    assert (
        batch_sketches[2] == compute_sketches(elements[500:], np.array([1]), 64)
    ).all()


def test_band_count_is_minimal_for_target_false_negative_rate():
    bands = bands_needed(0.8, 6, 1e-6)
    assert (1 - 0.8**6) ** bands <= 1e-6 < (1 - 0.8**6) ** (bands - 1)


@pytest.mark.parametrize("links_per_task", [150, 10**6])
def test_connected_components_of_path_star_and_single_edge(spark, links_per_task):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((250, leaf) for leaf in range(200, 250)),
        (300, 301),
    ]
    with Workspace(spark, "test") as workspace:
        edges_df = create_local_dataframe(spark, edges, "a bigint, b bigint")
        labels = connected_components(workspace, edges_df, links_per_task).toPandas()
    components = sorted(sorted(nodes) for _, nodes in labels.groupby("component").node)
    assert components == [list(range(200)), list(range(200, 251)), [300, 301]]
