"""Document filtering based on an operator's keep or drop decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, to_json

from clanlens.llm.texts import text_id
from clanlens.operators.joins import filter_by_keys
from clanlens.runtime import materialize

# Ids may be duplicated or null, so the join key combines the document id and the text id.
_JOIN_KEYS = ["doc_id", "text_id"]


def drop_rows(docs: DataFrame, rows_to_drop: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rows_to_drop``, preserving all columns.

    The documents are not shuffled as long as the measured size of ``rows_to_drop`` is small.
    """
    return filter_by_keys(
        _pack_with_join_keys(docs), rows_to_drop.select(_JOIN_KEYS).distinct(), "anti"
    ).select("row.*")


def deduplicate_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, preserving all columns.

    If several rows share the id and text of a kept document, only the row whose JSON
    representation sorts first is retained.
    """
    key_stats = decisions.groupBy(_JOIN_KEYS).agg(
        count("*").alias("rows"), F.max("kept").alias("kept")
    )
    dropped_or_duplicated = materialize(
        key_stats.filter(~col("kept") | (col("rows") > 1))
    )
    unique_docs = drop_rows(docs, dropped_or_duplicated)
    duplicate_keys = dropped_or_duplicated.filter("kept").select(_JOIN_KEYS)
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_groups = filter_by_keys(
        _pack_with_join_keys(docs), duplicate_keys
    ).groupBy(_JOIN_KEYS)
    return unique_docs.union(
        duplicate_groups.agg(min_by("row", to_json("row")).alias("row")).select("row.*")
    )


def _pack_with_join_keys(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside its join keys to avoid column name collisions."""
    doc_id = col("doc_id").cast("bigint").alias("doc_id")
    return docs.select(doc_id, text_id(), struct("*").alias("row"))
