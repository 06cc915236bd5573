"""Corpus jobs: each applies one operator to a table and returns a compact audit record per row.

A data directory contains ``documents.parquet`` (doc_id, text) and, for the jobs that need them,
``labels.parquet`` (doc_id, quality), ``benchmark.parquet`` (item_id, text) and ``pages.parquet``
(page_id, url). Texts and token ids are reported as digests, so that runs are cheap to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from clanlens.llm.bpe import BytePairEncoding
from clanlens.llm.decontamination import find_contamination
from clanlens.llm.exact_dedup import find_exact_duplicates
from clanlens.llm.expressions import literal_table
from clanlens.llm.license_scan import scan_licenses
from clanlens.llm.near_dedup import find_near_duplicates
from clanlens.llm.quality import QualityClassifier
from clanlens.llm.secret_scan import PATTERN_KINDS, scan_secrets
from clanlens.llm.substring_dedup import remove_repeated_passages
from clanlens.llm.suffix_dedup import remove_repeated_bytes
from clanlens.llm.url_filter import filter_urls
from clanlens.sources.tables import table_path

QUALITY_THRESHOLD = 0.7
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def suffix_array_dedup(
    spark: SparkSession, data_dir: str, min_bytes: int = 200
) -> DataFrame:
    """Remove long byte sequences that occur more than once and summarize each document."""
    return remove_repeated_bytes(read(spark, data_dir, "documents"), min_bytes).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _count("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by pattern and the spans of all its secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    def format_spans(spans: Column) -> Column:
        return array_join(transform(spans, format_span), ",")

    return scan_secrets(read(spark, data_dir, "documents")).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    return find_exact_duplicates(read(spark, data_dir, "documents")).drop("text_id")


def url_filter(
    spark: SparkSession, data_dir: str, rules: tuple = URL_RULES
) -> DataFrame:
    """Return each page's host, path and matching rule, and whether the page is allowed."""
    rules_df = literal_table(
        spark, rules, dict.fromkeys(["verdict", "host", "path"], "string")
    )
    return filter_urls(read(spark, data_dir, "pages"), rules_df)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and its highest notice containment score."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count("phrases").alias("n_base"),
        array_min("phrases.word").cast("bigint").alias("first_word"),
        array_max("phrases.word").cast("bigint").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's overlap with the benchmark and the items it matches."""
    docs, benchmark = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    encoding = load_encoding(spark, tokenizer_dir)
    encoded = encoding.encode(read(spark, data_dir, "documents"))
    return encoding.decode(encoded.withColumn("ids_sha256", sha2("ids", 256))).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("decoded", 256).alias("decoded_sha256")
    )


def minhash_near_dedup(
    spark: SparkSession, data_dir: str, similarity: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, identified by its smallest document id."""
    return find_near_duplicates(read(spark, data_dir, "documents"), similarity).drop(
        "text_id"
    )


def substring_dedup(
    spark: SparkSession, data_dir: str, min_words: int = 13
) -> DataFrame:
    """Remove passages that occur in an earlier document and summarize each document."""
    return remove_repeated_passages(
        read(spark, data_dir, "documents"), min_words
    ).select("doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, prediction and holdout flag."""
    scores = fit_quality_classifier(spark, data_dir).score(
        read(spark, data_dir, "documents")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train on the labels in ``data_dir``, excluding the 25% holdout set."""
    labels = read(spark, data_dir, "labels").filter(~_is_holdout())
    return QualityClassifier.fit(read(spark, data_dir, "documents"), labels)


def load_encoding(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairEncoding:
    """Load the multilingual BPE vocabulary from ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Name the folder that holds {RANK_FILE}, or set TOKENIZER_DIR"
        )
    return BytePairEncoding.from_file(spark, os.path.join(directory, RANK_FILE))


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _count(items: Column | str) -> Column:
    return size(items).cast("bigint")
