import random
import struct
import sys

import pytest
import tiktoken

from clanlens.llm.bpe import BytePairEncoding
from clanlens.llm.jobs import load_encoding
from clanlens.llm.merging import PieceEncoder, merge_pairs
from clanlens.llm.split_pattern import Splitter
from clanlens.sources.tables import create_local_dataframe
from tests.llm import brute_force, made_up
from tests.llm.made_up import table
from tests.support import assert_rows


@pytest.fixture(scope="module")
def encoding(spark):
    return load_encoding(spark)


def assert_round_trip(encoding, encoded_df, docs):
    assert_rows(encoded_df, brute_force.token_ids(docs))
    expected = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert_rows(encoding.decode(encoded_df)["doc_id", "decoded"], expected)


def test_handles_edge_case_and_empty_inputs(spark, encoding):
    extra_docs = [(None, made_up.make_prose(1, 9000))] * 4 + [
        (20, "ab" * 60_000),
        (21, "<|endoftext|>"),
    ]
    docs = made_up.edge_case_docs() + extra_docs
    assert_round_trip(encoding, encoding.encode(table(spark, docs)), docs)
    assert encoding.decode(encoding.encode(table(spark, []))).isEmpty()


@pytest.mark.parametrize(("chunk_chars", "overlap"), [(1, 0), (7, 3), (16, 24)])
def test_encoding_is_independent_of_chunk_boundaries(
    spark, encoding, chunk_chars, overlap
):
    rng = random.Random(chunk_chars)
    pieces = [*"'l \n\u20037é語😀!\u088f\U00011de0", "'ll", "'s", "re", "  ", "x" * 30]
    docs = [(n, "".join(rng.choices(pieces, k=rng.randrange(60)))) for n in range(150)]
    assert_round_trip(
        encoding, encoding.encode(table(spark, docs), chunk_chars, overlap), docs
    )


@pytest.mark.parametrize(("kind", "example"), [(r"\p{L}", "a"), (r"\p{N}", "7")])
def test_unicode_letter_and_number_classes_match_tiktoken(kind, example):
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "bytes", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    expected = set(bytes(reference.encode_ordinary("".join(characters))).decode())

    pieces = Splitter().split(example.join(characters))

    assert (
        set("".join(piece for piece in pieces if example in piece)) - {" "} == expected
    )


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4, b"aa": 5}
    assert merge_pairs(b"abc", ranks) == [0, 3]
    assert merge_pairs(b"aaa", ranks) == [5, 0]


def test_batch_encoding_matches_per_piece_encoding():
    rng = random.Random(3)

    def generate_pieces(count, max_length):
        return [
            "".join(rng.choices("ab\0", k=rng.randint(1, max_length)))
            for _ in range(count)
        ]

    tokens = [bytes([byte]) for byte in range(256)] + list(
        map(str.encode, generate_pieces(80, 5))
    )
    ranks = {token: rank for rank, token in enumerate(dict.fromkeys(tokens))}
    pieces = generate_pieces(2000, 60)

    batch_ids = PieceEncoder(ranks).encode([[piece] for piece in pieces])

    expected_ids = [merge_pairs(piece.encode(), ranks) for piece in pieces]
    assert batch_ids == [struct.pack(f"<{len(ids)}I", *ids) for ids in expected_ids]


def test_worker_buffers_bounded_number_of_pieces(spark, monkeypatch):
    class CountingEncoder:
        def encode(self, texts):
            return [struct.pack("<I", sum(map(len, texts)))] * len(texts)

    monkeypatch.setattr(
        "clanlens.llm.bpe.PieceEncoder", lambda ranks: CountingEncoder()
    )
    df = spark.range(300, numPartitions=1).selectExpr(
        "id doc_id", "repeat(' a', 5000) text"
    )

    batch_sizes = [
        struct.unpack("<I", row.ids)[0]
        for row in load_encoding(spark).encode(df).collect()
    ]

    assert len(batch_sizes) == 300 and max(batch_sizes) < 300_000


def test_invalid_token_ids_decode_to_null(spark, encoding):
    rows = [
        (1, None),
        (2, b"\0\0\0"),
        (3, struct.pack("<2I", 0, 999_999)),
        (4, bytes(8)),
    ]
    decoded_df = encoding.decode(
        create_local_dataframe(spark, rows, "doc_id bigint, ids binary")
    )
    assert_rows(decoded_df, [(1, b""), (2, None), (3, None), (4, b"!!")])


def test_vocabulary_must_cover_every_byte(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairEncoding(spark, {b"a": 0})
