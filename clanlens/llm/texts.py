"""Helpers for content hashing and for passing texts and lookup tables to Python workers."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, substring, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clanlens.llm.arrays import lengths_to_offsets, run_start_mask

BLOCK_BYTES = 2 * 1024 * 1024

# Per-row overhead added to the text size, which limits a block of tiny texts to a few thousand rows.
_ROW_BYTES = 256
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]


def select_documents(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )


def text_id() -> Column:
    """Return a content hash of ``text``: the first 128 bits of its SHA-256 digest."""
    digest = sha2(coalesce(col("text").cast("string"), lit("")), 256)
    return unhex(substring(digest, 1, 32)).alias("text_id")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to array-likes."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def to_record_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            arrays = [
                pa.array(columns[field.name], field.type) for field in arrow_schema
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(to_record_batches, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[list[bytes]], Columns],
    schema: str,
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace a text column with the columns ``func`` derives from each block of encoded texts."""
    passthrough = df.drop(column).schema

    def process_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in split_into_blocks(batches, column, block_bytes):
            derived = func(block[column].to_pylist())
            yield {name: block[name] for name in passthrough.names} | derived

    binary_df = df.withColumn(column, col(column).cast("binary"))
    return map_batches(
        binary_df,
        process_blocks,
        ", ".join(filter(None, [passthrough.toDDL(), schema])),
    )


def split_into_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of at most ``block_bytes`` plus one text."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES
        starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(sizes)[:-1] // block_bytes)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about one block.

    Spark's default batch holds tens of megabytes of text, both off-heap in the executor and in the
    worker. The limit is read at execution time, so it does not apply to DataFrames evaluated after
    the context exits.
    """
    previous_limit = spark.conf.get(_MAX_BATCH_BYTES_CONF)
    spark.conf.set(_MAX_BATCH_BYTES_CONF, BLOCK_BYTES)
    try:
        yield
    finally:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, previous_limit)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
