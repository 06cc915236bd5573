"""Corpus storage as numbered, compressed blocks of whole documents.

A block number and an offset identify any position in the corpus, independently of document ids.
Blocks are evenly sized and bucketed, so joining findings back to them has no key skew and
shuffles no text.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_list, monotonically_increasing_id, struct

from clanlens.llm.arrays import lengths_to_offsets, to_list_array
from clanlens.llm.salting import fits_one_task, with_group_aggregates
from clanlens.llm.texts import (
    BLOCK_BYTES,
    Columns,
    split_into_blocks,
    select_documents,
    map_batches,
)
from clanlens.llm.workspace import Workspace

_BLOCKS_PER_TASK = 8
_PACKED_SCHEMA = "doc_ids array<bigint>, sizes array<int>, data binary"


class Corpus(NamedTuple):
    """A stored table of blocks, with its block count and bucket count."""

    blocks: DataFrame
    size: int
    buckets: int

    @property
    def partitions(self) -> int:
        """Partition count needed to use every core and limit each task to a few blocks."""
        parallelism = self.blocks.sparkSession.sparkContext.defaultParallelism
        return max(
            math.ceil(self.size / _BLOCKS_PER_TASK), min(self.size, parallelism), 1
        )

    @property
    def needs_salt(self) -> bool:
        """Whether a key with one row per block would be too large for a single task."""
        return not fits_one_task(self.size)


class Block(NamedTuple):
    """An unpacked block, with the findings joined by `attach_findings` as arrays keyed by name."""

    number: int
    doc_ids: pa.Array
    texts: list[bytes]
    findings: dict[str, dict[str, np.ndarray]]


def pack(
    workspace: Workspace,
    docs_df: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    first_block_number: int = 0,
    num_buckets: int | None = None,
) -> Corpus:
    """Store documents as compressed, bucketed blocks.

    Block numbers are written to disk before bucketing so that task retries cannot change them.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in split_into_blocks(batches, block_bytes=block_bytes):
            texts = block["text"].to_pylist()
            yield {
                "doc_ids": to_list_array(np.array([0, len(texts)]), block["doc_id"]),
                "sizes": [[len(text) for text in texts]],
                "data": [pa.compress(b"".join(texts), "zstd", asbytes=True)],
            }

    binary_df = select_documents(docs_df).withColumn("text", col("text").cast("binary"))
    block_number = monotonically_increasing_id() + first_block_number
    numbered_df = workspace.store(
        map_batches(binary_df, compress, _PACKED_SCHEMA).withColumn(
            "block", block_number
        )
    )
    unbucketed = Corpus(numbered_df, numbered_df.count(), buckets=0)
    max_buckets = int(
        workspace.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    num_buckets = num_buckets or min(unbucketed.partitions, max_buckets)
    blocks_df = workspace.store_sorted(
        numbered_df.repartition(num_buckets, "block"), "block", num_buckets
    )
    workspace.drop(numbered_df)
    return Corpus(blocks_df, unbucketed.size, num_buckets)


def attach_findings(corpus: Corpus, **findings: DataFrame) -> DataFrame:
    """Left-join each named DataFrame on ``block``, collecting its rows into an array of structs."""
    blocks_df = corpus.blocks
    for name, findings_df in findings.items():
        collected_rows = collect_list(struct(*findings_df.drop("block").columns)).alias(
            name
        )
        grouped_df = (
            findings_df.repartition(corpus.buckets, "block")
            .groupBy("block")
            .agg(collected_rows)
        )
        blocks_df = blocks_df.join(grouped_df.hint("merge"), "block", "left")
    return blocks_df


def add_cross_block_aggregates(
    workspace: Workspace,
    corpus: Corpus,
    rows: DataFrame,
    keys: list[str],
    num_partitions: int,
    **aggregates: Column,
) -> DataFrame:
    """Add per-key aggregate columns to ``rows``, which must have at most one row per block and key.

    The block count therefore bounds the rows per key. For a small corpus, a single shuffle on the
    first key is enough and the result has ``num_partitions`` partitions. Otherwise the rows are
    pre-aggregated and salted.
    """
    if corpus.needs_salt:
        return with_group_aggregates(workspace, rows, keys, aggregates)
    window = Window.partitionBy(*keys)
    window_columns = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    return rows.repartition(num_partitions, keys[0]).withColumns(window_columns)


def map_blocks(
    blocks_df: DataFrame, func: Callable[[Block], Columns], schema: str
) -> DataFrame:
    """Apply a function to one unpacked block at a time."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for i in range(len(batch)):
                yield func(
                    _unpack_block({name: batch[name][i] for name in batch.schema.names})
                )

    return map_batches(blocks_df, process_batches, schema)


def _unpack_block(row: dict[str, pa.Scalar]) -> Block:
    offsets = lengths_to_offsets(row.pop("sizes").values.to_numpy()).tolist()
    data = pa.decompress(row.pop("data").as_buffer(), offsets[-1], "zstd", asbytes=True)
    texts = [data[start:end] for start, end in zip(offsets, offsets[1:])]
    block_number = row.pop("block").as_py()
    doc_ids = row.pop("doc_ids").values
    return Block(
        block_number,
        doc_ids,
        texts,
        {name: _structs_to_numpy(rows) for name, rows in row.items()},
    )


def _structs_to_numpy(rows: pa.ListScalar) -> dict[str, np.ndarray]:
    structs = rows.values if rows.is_valid else pa.array([], rows.type.value_type)
    return {
        field.name: column.to_numpy(zero_copy_only=False)
        for field, column in zip(structs.type, structs.flatten())
    }
