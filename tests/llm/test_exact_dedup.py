import pytest

from clanlens.llm.exact_dedup import content_defined_chunks, find_exact_duplicates
from tests.llm import brute_force, made_up
from tests.llm.made_up import table
from tests.support import assert_rows


@pytest.mark.parametrize(
    "docs", [made_up.edge_case_docs(), []], ids=["awkward", "empty"]
)
def test_handles_edge_case_and_empty_inputs(spark, docs):
    result = find_exact_duplicates(table(spark, docs))
    assert_rows(result.drop("text_id"), brute_force.exact_duplicate_groups(docs))


def test_keeps_longest_text_with_smallest_id_tiebreak(spark):
    docs = [(1, "éb"), (3, "é b"), (2, "éb\n"), (4, "é\u00a0b"), (5, "Éb")]
    result = find_exact_duplicates(table(spark, docs))[
        "doc_id", "keep_id", "group_size"
    ]
    assert_rows(result, [(1, 2, 3), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 5, 1)])


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark, many_partitions):
    docs = [(n, made_up.make_prose(0 if n % 3 == 0 else n % 70, 4)) for n in range(300)]
    result = find_exact_duplicates(
        table(spark, docs), chunk_bytes=16, fingerprint_bits=2
    )
    assert_rows(result.drop("text_id"), brute_force.exact_duplicate_groups(docs))


def test_insertion_changes_only_nearby_chunks():
    text = made_up.make_prose(1, 20_000).encode()
    before, after = (
        content_defined_chunks(data, 512) for data in (text, b"inserted" + text)
    )
    assert b"".join(before) == text and 400 < len(text) / len(before) < 650
    assert len(set(after) - set(before)) <= 2


def test_chunk_size_is_bounded_for_single_repeated_byte():
    for byte in (b"a", b"\0"):
        chunks = content_defined_chunks(byte * 10_000, 512)
        assert (
            b"".join(chunks) == byte * 10_000 and 128 <= max(map(len, chunks)) <= 2048
        )
