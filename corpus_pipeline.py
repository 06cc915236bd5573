"""Pipeline that filters, deduplicates, decontaminates and tokenizes raw documents.

Each stage takes the session, the previous stage's output, and the data directory, which contains
``documents``, ``labels`` and ``benchmark``. Every stage but the last filters rows and leaves all
columns unchanged. Null text is treated as empty, ids may be duplicated or null, and empty input
produces empty output.

The stages share executors, whose Python workers are reused across jobs and retain the memory they
allocate. Each stage therefore completes its Python work before returning, using small batches and
one worker per task.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from clanlens.llm.decontamination import find_contamination
from clanlens.llm.exact_dedup import find_exact_duplicates
from clanlens.llm.jobs import (
    QUALITY_THRESHOLD,
    fit_quality_classifier,
    load_encoding,
    read,
)
from clanlens.llm.near_dedup import find_near_duplicates
from clanlens.llm.selection import drop_rows, deduplicate_documents
from clanlens.llm.texts import small_batches
from clanlens.llm.workspace import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled data and drop documents below the threshold."""
    with small_batches(spark):
        scores = fit_quality_classifier(spark, sf_dir).score(docs)
        return drop_rows(docs, scores.filter(col("score") < QUALITY_THRESHOLD))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    with small_batches(spark):
        return deduplicate_documents(docs, find_exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, similarity >= 0.8)."""
    with small_batches(spark):
        return deduplicate_documents(
            docs, find_near_duplicates(docs, similarity=0.8, shingle_words=5)
        )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    with small_batches(spark):
        contamination = find_contamination(docs, read(spark, sf_dir, "benchmark"))
        return drop_rows(docs, contamination.filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed ``token_ids``, with hashes of the ids and the decoded text.

    The ids are materialized before decoding, because encoding and decoding in one task would use
    two Python workers. The result is also materialized.
    """
    encoding = load_encoding(spark)
    with small_batches(spark), Workspace(spark, "corpus-tokens") as workspace:
        encoded = workspace.store(encoding.encode(docs)).withColumn(
            "token_ids", col("ids")
        )
        tokens = workspace.store(
            encoding.decode(encoded).select(
                "doc_id",
                "n_tokens",
                sha2("token_ids", 256).alias("ids_sha256"),
                sha2("decoded", 256).alias("decoded_sha256"),
                "token_ids",
            )
        )
        workspace.keep(tokens)
    return tokens


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("minhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_round_trip", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    *filter_stages, (_, final_stage) = STAGES
    with Workspace(spark, "corpus-pipeline") as workspace:
        docs = source = read(spark, sf_dir, "documents")
        for _, stage in filter_stages:
            previous, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            if previous is not source:
                workspace.drop(previous)
        return final_stage(spark, docs, sf_dir)
