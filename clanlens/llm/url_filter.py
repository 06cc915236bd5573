"""URL filtering with allow and block rules, without joining pages to rules."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    greatest,
    left,
    lit,
    pmod,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from clanlens.llm.bloom_cascade import BloomCascade
from clanlens.llm.expressions import array_literal, lower_ascii
from clanlens.runtime import materialize

RULES_PER_CASCADE = 500_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_MATCH_TYPE = "struct<length: int, host_length: int, rule: string, verdict: string>"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Assign each page the verdict of the longest rule matching its ``url``, or ``default``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block) columns. A rule matches URLs
    on its host or any subdomain whose path starts with the rule's path. Ties go to the longer
    host, and block takes precedence if a rule is listed with both verdicts. A null rule path is
    treated as empty, and rules without a host or a verdict are ignored.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    Lookups are exact because the Bloom filter cascade is built over every candidate key of every
    page. Each cascade encodes about ``rules_per_cascade`` rules, in at most 8 MB by default.
    Larger rule sets are applied in batches.

    Returns one row per input row with ``page_id``, ``host``, ``path``, ``rule`` (host and path, or
    null) and ``verdict``. IDs may be duplicated or null, and other columns are ignored.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    result = pages.select(
        "page_id",
        lower_ascii(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        lit(None).cast(_MATCH_TYPE).alias("match"),
    )
    rules = materialize(_build_rule_lookup(rules))
    n_batches = math.ceil(rules.count() / rules_per_cascade)
    for batch_id in range(n_batches):
        batch_rules = rules.filter(pmod(F.hash("key"), lit(n_batches)) == batch_id)
        result = _apply_rules(materialize(result) if batch_id else result, batch_rules)
    verdict = coalesce("match.verdict", lit(default)).alias("verdict")
    return result.select("page_id", "host", "path", "match.rule", verdict)


def _build_rule_lookup(rules: DataFrame) -> DataFrame:
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        col("verdict").isin("allow", "block")
        & ~host.contains("/")
        & path.rlike("^(/|$)")
    )
    error_msg = concat_ws(" ", lit("Malformed URL rule:"), "verdict", "host", "path")
    return (
        rules.filter((col("host") != "") & col("verdict").isNotNull())
        .groupBy(
            when(is_valid, concat(host, path))
            .otherwise(raise_error(error_msg))
            .alias("key"),
            size(split(host, r"\.")).alias("labels"),
            F.length(path).alias("path_length"),
        )
        .agg(bool_or(col("verdict") == "block").alias("blocks"))
    )


def _apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Update each page's ``match`` if one of these rules matches with higher precedence."""
    candidates = _candidate_keys(rules)
    keys = rules.select("key")
    rule_filter = BloomCascade.build(
        keys, pages.select(explode(candidates).alias("key"))
    )
    blocklist_filter = BloomCascade.build(rules.filter("blocks").select("key"), keys)

    def build_match(key: Column) -> Column:
        verdict = when(blocklist_filter.contains(key), "block").otherwise("allow")
        host = substring_index(key, "/", 1)
        return struct(F.length(key), F.length(host), key, verdict).cast(_MATCH_TYPE)

    best_match = array_max(
        transform(F.filter(candidates, rule_filter.contains), build_match)
    )
    return pages.withColumn("match", greatest("match", best_match))


def _candidate_keys(rules: DataFrame) -> Column:
    """Build lookup keys from a page's host suffixes and path prefixes, at the lengths rules use."""
    size_sets = rules.agg(collect_set("labels"), collect_set("path_length")).first()
    label_counts, path_lengths = (array_literal(sizes, "int") for sizes in size_sets)
    prefix_lengths = F.filter(path_lengths, lambda length: length <= F.length("path"))

    def build_domain_keys(n_labels: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -n_labels)
        return transform(
            prefix_lengths, lambda length: concat(domain, left("path", length))
        )

    return flatten(transform(label_counts, build_domain_keys))
