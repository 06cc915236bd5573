"""Cross-document substring deduplication using seed-and-extend matching."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rtrim

from clanlens.llm.blocks import Block, map_blocks, pack
from clanlens.llm.repeats import HOT_SEED_THRESHOLD, remove_repeats
from clanlens.llm.texts import BLOCK_BYTES, Columns
from clanlens.llm.winnowing import WordWindows
from clanlens.llm.workspace import Workspace


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    seed_words: int | None = None,
    crowd: int = HOT_SEED_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that also occur in a document with a smaller id.

    Documents are joined on winnowed anchors of ``seed_words`` words, by default half of
    ``min_words``. Matches are extended in both directions, and those that reach ``min_words`` are
    merged into maximal repeats. Winnowing finds every such repeat, so the last three parameters
    only affect performance. Matching uses the original input, not the text left after removal.

    Words are split on ASCII whitespace and compared exactly. Null text has no words. Rows with the
    same id are not deduplicated against each other, so repeats within a document are preserved.
    Null ids sort last: such rows are deduplicated against all rows with a non-null id, and never
    cause removals from other rows.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` (word offsets, end
    exclusive) and ``text`` (the remaining words joined by single spaces) for each row.
    """
    windows = WordWindows(min_words, seed_words or max(min_words // 2, 1))

    def count_seeds(block: Block) -> Columns:
        unique_seeds, counts = np.unique(
            windows.anchors(block.texts).seed, return_counts=True
        )
        return {
            "seed": unique_seeds,
            "block": np.full(len(unique_seeds), block.number),
            "copies": counts,
        }

    workspace = Workspace(docs.sparkSession, "substring-dedup")
    corpus = pack(workspace, docs, block_bytes)
    seeds = map_blocks(
        corpus.blocks, count_seeds, "seed bigint, block bigint, copies bigint"
    )
    return remove_repeats(
        workspace, corpus, seeds, windows, spare_first=True, crowd=crowd
    ).select(
        "doc_id",
        col("size").alias("n_words"),
        "n_removed",
        "spans",
        rtrim(col("kept").cast("string")).alias("text"),
    )
