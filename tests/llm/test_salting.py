"""Force salting on small tables and compare with unsalted joins and brute-force references."""

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from clanlens.llm import near_dedup, salting
from clanlens.llm.exact_dedup import find_exact_duplicates
from clanlens.llm.salting import salted_join
from clanlens.llm.substring_dedup import remove_repeated_passages
from clanlens.llm.suffix_dedup import SuffixIndex
from tests.llm import brute_force, made_up
from tests.llm.made_up import replace_words, make_prose, table
from tests.support import assert_rows


@pytest.fixture
def tiny_salts(monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 3)
    monkeypatch.setattr(near_dedup, "_COMPARISONS_PER_SALT", 3)


def skewed_tables(spark):
    """Return a skewed table (a third of the keys are 0, some null) and a lookup of even keys."""
    key = expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 > 0 THEN id END")
    lookup_df = spark.range(0, 6000, 2).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    return spark.range(6000).withColumn("key", key), lookup_df


def skewed_docs():
    """Return edge cases plus many exact duplicates, near duplicates and texts sharing a passage."""
    texts = [make_prose(20)] * 20 + [
        replace_words(make_prose(21, 195), seed, 1 + seed % 4) for seed in range(30)
    ]
    texts += [
        f"{make_prose(seed, 9)} {make_prose(22, 40)} {make_prose(seed + 50, 9)}"
        for seed in range(30, 60)
    ]
    return made_up.edge_case_docs() + list(enumerate(texts, 100)) + [(None, None)] * 8


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df, lookup_df = skewed_tables(spark)
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how, rows_per_salt=10)
    assert_rows(joined_df, skewed_df.join(lookup_df, "key", how).collect())


def test_hot_key_is_spread_across_partitions_without_aqe(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_df = salted_join(*skewed_tables(spark), ["key"], rows_per_salt=20)
    joined_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert joined_pdf[joined_pdf.key == 0].task.value_counts().max() < 2000 / 4


def test_exact_duplicates(spark, tiny_salts):
    docs = skewed_docs()
    result = find_exact_duplicates(table(spark, docs), fingerprint_bits=2)
    assert_rows(result.drop("text_id"), brute_force.exact_duplicate_groups(docs))


def test_near_duplicates(spark, tiny_salts):
    docs = skewed_docs()
    result = near_dedup.find_near_duplicates(table(spark, docs), 0.85)
    assert_rows(
        result["doc_id", "n_shingles", "component_id"],
        brute_force.near_duplicate_groups(docs, 0.85),
    )


def test_repeated_passages(spark, tiny_salts, many_partitions):
    docs = skewed_docs()
    result = remove_repeated_passages(table(spark, docs), crowd=25, block_bytes=2000)
    assert_rows(result, brute_force.without_repeated_passages(docs, 13))


def test_repeated_bytes(spark, tiny_salts, many_partitions):
    docs = skewed_docs()
    index = SuffixIndex(spark, shards=3, crowd=25, block_bytes=2000).add(
        table(spark, docs), 2
    )
    assert_rows(index.deduplicated(), brute_force.without_repeated_bytes(docs, 200))
