"""Byte-level BPE encoding and decoding, with long texts distributed across tasks.

A regex pre-tokenizes each text into pieces, and BPE merges are applied within each piece. Long
texts are divided into overlapping chunks that are pre-tokenized in parallel. A chunk starts at an
arbitrary offset, so its first pieces may be wrong. The regex has no lookbehind, so a chunk matches
the full-text split from their first shared boundary onward. Chunks are stitched at that boundary.
"""

import base64
import hashlib
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    expr,
    length,
    lit,
    make_valid_utf8,
    spark_partition_id,
)

from clanlens.llm.arrays import lengths_to_offsets, to_list_array
from clanlens.llm.merging import ID_BYTES, PieceEncoder
from clanlens.llm.split_pattern import Splitter
from clanlens.llm.texts import (
    Columns,
    split_into_blocks,
    broadcast,
    select_documents,
    map_batches,
    map_texts,
)

MAX_VOCAB_SIZE = 1_000_000

# Text after a chunk can change its last two pieces: "'" and "l" may be part of "'ll".
_UNSTABLE_PIECES = 2
# Keep blocks small: as Python strings, pieces use many times the memory of the source text.
_ENCODE_BYTES = 512 * 1024
_CHUNK_SCHEMA = "doc_id bigint, row binary, start bigint, text string"
_SPLIT_SCHEMA = "text string, lengths binary"


class BytePairEncoding:
    """A byte-level BPE tokenizer that merges the lowest-ranked pair first."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if not all(0 <= rank < MAX_VOCAB_SIZE for rank in ranks.values()):
            raise ValueError(f"A vocabulary's ids must lie below {MAX_VOCAB_SIZE}")
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._splitter = broadcast(spark, Splitter())
        self._encoder = broadcast(spark, PieceEncoder(ranks))
        self._tokens = broadcast(spark, pa.array([*tokens, None], pa.binary()))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str) -> "BytePairEncoding":
        """Load a local rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            pairs = [line.split() for line in rank_file if line.strip()]
        return cls(spark, {base64.b64decode(token): int(rank) for token, rank in pairs})

    def encode(
        self, docs_df: DataFrame, chunk_chars: int = 32_768, overlap: int = 256
    ) -> DataFrame:
        """Encode documents as token ids, with no special-token handling.

        Texts that fit in one chunk are encoded without a shuffle. Longer texts are distributed as
        chunks of ``chunk_chars`` plus ``overlap`` characters; neither setting affects the ids.
        Returns ``doc_id``, ``ids`` (packed little-endian uint32) and ``n_tokens`` for each row.
        Null text produces no tokens.
        """
        if chunk_chars < 1 or overlap < 0:
            raise ValueError(
                "Chunks must have a positive length and no negative overlap"
            )
        splitter, encoder = self._splitter, self._encoder

        def encode_short_texts(texts: list[bytes]) -> Columns:
            pieces = [splitter.value.split(text.decode()) for text in texts]
            return {"ids": encoder.value.encode(pieces)}

        def encode_chunked_texts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[Columns]:
            chunks = (
                chunk
                for block in split_into_blocks(batches)
                for chunk in block.to_pylist()
            )
            for (_, doc_id), doc_chunks in groupby(chunks, itemgetter("row", "doc_id")):
                piece_batches = _stitch_chunks(
                    splitter.value, list(doc_chunks), chunk_chars
                )
                ids = b"".join(
                    encoder.value.encode([pieces])[0] for pieces in piece_batches
                )
                yield {"doc_id": [doc_id], "ids": [ids]}

        texts_df = select_documents(docs_df)
        is_short = length("text") <= chunk_chars + overlap
        short_df, long_df = (
            texts_df.filter(condition).withColumn("text", make_valid_utf8("text"))
            for condition in (is_short, ~is_short)
        )
        num_partitions = int(
            docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        chunks_df = _chunk_documents(long_df, chunk_chars, overlap).repartition(
            num_partitions, "row", "start"
        )
        split_df = map_texts(
            chunks_df, lambda texts: _split_chunks(splitter.value, texts), _SPLIT_SCHEMA
        )
        sorted_df = split_df.repartition(num_partitions, "row").sortWithinPartitions(
            "row", "start"
        )
        encoded_df = map_texts(
            short_df, encode_short_texts, "ids binary", block_bytes=_ENCODE_BYTES
        ).union(
            map_batches(sorted_df, encode_chunked_texts, "doc_id bigint, ids binary")
        )
        return encoded_df.withColumn("n_tokens", expr(f"length(ids) div {ID_BYTES}"))

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Replace ``ids`` with a ``decoded`` column of concatenated token bytes.

        Null ids decode to empty bytes. Truncated or out-of-vocabulary ids decode to null.
        """
        tokens = self._tokens

        def decode_batch(packed_ids: list[bytes]) -> Columns:
            unknown_id = len(tokens.value) - 1
            aligned_ids = [
                b"\xff" * ID_BYTES if len(row_ids) % ID_BYTES else row_ids
                for row_ids in packed_ids
            ]
            ids = np.minimum(np.frombuffer(b"".join(aligned_ids), "<u4"), unknown_id)
            offsets = lengths_to_offsets(
                [len(row_ids) // ID_BYTES for row_ids in aligned_ids]
            )
            return {
                "decoded": pc.binary_join(
                    to_list_array(offsets, tokens.value.take(ids)), b""
                )
            }

        ids_df = encoded_df.drop("decoded").withColumn("ids", coalesce("ids", lit(b"")))
        return map_texts(ids_df, decode_batch, "decoded binary", column="ids")


def _chunk_documents(docs_df: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split each document into overlapping chunks that share a ``row`` key.

    A per-partition occurrence count in the key distinguishes duplicate rows. Keys do not depend
    on row order, so a recomputed partition produces the same keys.
    """

    def generate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        occurrences = Counter()
        for block in split_into_blocks(batches):
            chunks = []
            for doc in block.to_pylist():
                text = doc["text"]
                digest = hashlib.sha256(
                    f"{doc['partition']} {doc['doc_id']} {text}".encode()
                ).digest()
                occurrences[digest] += 1
                chunks += [
                    (
                        doc["doc_id"],
                        b"%s%d" % (digest, occurrences[digest]),
                        start,
                        text[start : start + width],
                    )
                    for start in range(0, len(text), chunk_chars)
                ]
            yield dict(zip(("doc_id", "row", "start", "text"), zip(*chunks)))

    width = chunk_chars + overlap
    return map_batches(
        docs_df.withColumn("partition", spark_partition_id()),
        generate_chunks,
        _CHUNK_SCHEMA,
    )


def _split_chunks(splitter: Splitter, texts: list[bytes]) -> Columns:
    """Return each chunk's text and packed piece lengths, excluding unstable trailing pieces."""
    pieces_per_chunk = (
        splitter.split(text.decode())[:-_UNSTABLE_PIECES] for text in texts
    )
    lengths = [
        np.fromiter(map(len, pieces), "<u4").tobytes() for pieces in pieces_per_chunk
    ]
    return {"text": texts, "lengths": lengths}


def _stitch_chunks(
    splitter: Splitter, chunks: list[dict], chunk_chars: int
) -> Iterator[list[str]]:
    """Yield the pieces of the full-text split, one chunk at a time.

    If a piece extends past the overlap, split sequentially until the boundaries realign with a
    chunk's precomputed pieces.
    """
    text = "".join(chunk["text"][:chunk_chars] for chunk in chunks)
    pattern, position = splitter.pattern_for(text), 0
    for chunk in chunks:
        offsets = (
            lengths_to_offsets(np.frombuffer(chunk["lengths"], "<u4")) + chunk["start"]
        )
        while (
            position < offsets[-1]
            and offsets[np.searchsorted(offsets, position)] != position
        ):
            piece = pattern.match(text, position)[0]
            position += len(piece)
            yield [piece]
        aligned_offsets = offsets[offsets >= position].tolist()
        yield [
            text[start:end] for start, end in zip(aligned_offsets, aligned_offsets[1:])
        ]
        position = max(position, int(offsets[-1]))
    yield pattern.findall(text, position)
