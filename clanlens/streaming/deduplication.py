"""Streaming deduplication that handles arbitrarily late or repeated deliveries."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_by_id(stream: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on an integer id. Rows with the same id are assumed to be identical.

    Spark's streaming deduplication shuffles all rows with the same id to one task, so each Arrow
    batch is deduplicated first to limit skew from bursts of redeliveries. Select only the required
    columns beforehand, since every column is serialized through Arrow.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[id_column].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [id_column]
    )
