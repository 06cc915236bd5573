"""Exact text deduplication using content-defined chunking.

Chunk boundaries depend only on content, so identical texts produce identical chunks. A chunk id is
its fingerprint plus a variant number that resolves fingerprint collisions. Chunk bytes are shuffled
once, to check for collisions. All later steps compare recipes (ordered lists of chunk ids), which
are about 1% of the size of the text.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from clanlens.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, to_list_array
from clanlens.llm.salting import salted_join
from clanlens.llm.texts import Columns, select_documents, map_texts, text_id
from clanlens.llm.words import WHITESPACE
from clanlens.llm.workspace import Workspace
from clanlens.operators.joins import filter_by_keys

_HASHED_BYTES = 8
_TILE_SIZE = 1 << 16


def find_exact_duplicates(
    docs: DataFrame, chunk_bytes: int = 2048, fingerprint_bits: int = 64
) -> DataFrame:
    """Group rows whose texts are identical after removing ASCII whitespace.

    Each group keeps the row with the most code points in its original text, breaking ties by
    smallest id. Null and blank texts form one group. Fully duplicated rows all count toward the
    group size, but only one copy is kept. Chunks average about ``chunk_bytes``. Neither that nor
    ``fingerprint_bits`` affects the result, because chunk ids are checked for collisions.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the id of the kept row),
    ``group_size``, ``kept``, ``text_sha256`` (of the text without whitespace) and ``text_id``.
    """

    def compute_fingerprint(chunk: Column) -> Column:
        return shiftright(xxhash64(chunk), 64 - fingerprint_bits)

    texts_df = select_documents(docs).select(
        "doc_id", text_id(), length("text").alias("length"), "text"
    )
    with Workspace(docs.sparkSession, "exact-dedup") as workspace:
        chunked_docs = workspace.store(
            map_texts(
                texts_df,
                lambda texts: _chunk_texts(texts, chunk_bytes),
                "text_sha256 string, chunks array<binary>",
            )
            .withColumn("fingerprints", transform("chunks", compute_fingerprint))
            .withColumn("row", monotonically_increasing_id())
        )
        recipes = workspace.store(_assign_chunk_ids(workspace, chunked_docs))
        workspace.drop(chunked_docs)

        sort_key = struct(
            -col("length"), col("doc_id").isNull(), "doc_id", "text_id", "row"
        )
        aggregates = count("*").alias("count"), F.min(sort_key).alias("top")
        groups = workspace.store(recipes.groupBy("recipe").agg(*aggregates))
        workspace.keep(recipes, groups)
    return salted_join(recipes, groups, ["recipe"], counts=groups).select(
        "doc_id",
        col("top.doc_id").alias("keep_id"),
        col("count").alias("group_size"),
        (col("row") == col("top.row")).alias("kept"),
        "text_sha256",
        "text_id",
    )


def _assign_chunk_ids(workspace: Workspace, chunked_docs: DataFrame) -> DataFrame:
    """Replace each row's chunks with collision-free chunk ids."""
    chunks = chunked_docs.select(
        "row", posexplode(arrays_zip("fingerprints", "chunks")).alias("place", "piece")
    ).select(
        "row",
        "place",
        col("piece.fingerprints").alias("fingerprint"),
        col("piece.chunks").alias("chunk"),
    )
    variant_window = Window.partitionBy("fingerprint").orderBy("chunk")
    collision_checks = chunks.groupBy("fingerprint").agg(
        (F.min("chunk") == F.max("chunk")).alias("same")
    )
    collisions = workspace.store(
        collision_checks.filter(~col("same")).select("fingerprint")
    )

    docs = chunked_docs.drop("chunks")
    if collisions.isEmpty():
        docs = docs.withColumn("variants", lit(None).cast("map<int, int>"))
    else:
        colliding_chunks = workspace.store(filter_by_keys(chunks, collisions))
        distinct_chunks = colliding_chunks.select("fingerprint", "chunk").distinct()
        variant_lookup = workspace.store(
            distinct_chunks.withColumn("variant", row_number().over(variant_window))
        )
        variants = map_from_entries(collect_list(struct("place", "variant")))
        resolved_chunks = salted_join(
            colliding_chunks, variant_lookup, ["fingerprint", "chunk"]
        )
        docs = docs.join(
            resolved_chunks.groupBy("row").agg(variants.alias("variants")),
            "row",
            "left",
        )

    def build_chunk_id(fingerprint: Column, position: Column) -> Column:
        variant = coalesce(try_element_at("variants", position), lit(1))
        return struct(fingerprint.alias("fingerprint"), variant.alias("variant"))

    recipe = transform("fingerprints", build_chunk_id)
    return docs.withColumn("recipe", recipe).drop("fingerprints", "variants")


def _chunk_texts(texts: list[bytes], chunk_bytes: int) -> Columns:
    normalised = [text.translate(None, WHITESPACE) for text in texts]
    chunks_by_text = [content_defined_chunks(text, chunk_bytes) for text in normalised]
    flat_chunks = pa.array(
        [chunk for chunks in chunks_by_text for chunk in chunks], pa.binary()
    )
    return {
        "text_sha256": [hashlib.sha256(text).hexdigest() for text in normalised],
        "chunks": to_list_array(
            lengths_to_offsets([len(chunks) for chunks in chunks_by_text]), flat_chunks
        ),
    }


def content_defined_chunks(text: bytes, chunk_bytes: int) -> list[bytes]:
    """Split after each 8-byte window with a low hash, so an edit only affects nearby chunks.

    These boundaries are at least ``chunk_bytes // 4`` apart. No chunk exceeds ``4 * chunk_bytes``.
    """
    min_size = max(chunk_bytes // 4, 1)
    max_size = 4 * chunk_bytes
    hash_threshold = np.uint64((2**64 - 1) // max(chunk_bytes - min_size, 1))
    ngrams = np.ndarray(max(len(text) - _HASHED_BYTES + 1, 0), "<u8", text, strides=1)
    boundaries = [
        offset + start + _HASHED_BYTES
        for start in range(0, len(ngrams), _TILE_SIZE)
        for offset in np.flatnonzero(
            ngrams[start : start + _TILE_SIZE] * GOLDEN_RATIO_64 <= hash_threshold
        ).tolist()
    ]
    chunks, start = [], 0
    for end in [*boundaries, len(text)]:
        if end - start >= min_size or end == len(text):
            chunks += [
                text[pos : min(pos + max_size, end)]
                for pos in range(start, end, max_size)
            ]
            start = end
    return chunks
