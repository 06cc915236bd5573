"""Detect licenses in texts using an exact set-similarity join against license notices.

A text block matches a notice if it contains a given fraction of the notice's distinct words. With
words sorted by ascending corpus frequency, a match must share a word with the notice's prefix. Only
prefix words are joined (prefix filtering), and length and positional filters prune most candidate
pairs before the sets are compared. Everything runs as Spark built-in functions.
"""

import math
import re
import zlib
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from clanlens.llm.expressions import alphanumeric_words, array_literal, literal_table
from clanlens.llm.texts import select_documents
from clanlens.llm.workspace import Workspace

# (label, phrase) pairs. A phrase matches only when its words appear consecutively.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# (label, standard license notice) pairs.
NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("gpl", "under the terms of the GNU General Public License"),
    ("gpl-2", "GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("all-rights-reserved", "All rights reserved"),
)

# The notices are broadcast to every executor, so their total size is capped.
MAX_NOTICE_BYTES = 4 * 1024 * 1024

LicenseTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    notices: LicenseTexts = NOTICES,
    phrases: LicenseTexts = PHRASES,
    containment: float = 0.9,
) -> DataFrame:
    """Find exact phrase matches and block-level license notice matches in each text.

    Words are alphanumeric runs, with ASCII letters lowercased. Blocks are twice as long as the
    longest notice and overlap by half, so every notice fits in one block regardless of line
    wrapping. ``containment`` is the minimum fraction of a notice's distinct words a block must have.

    Returns one row per input row with ``doc_id``, ``n_words``, ``phrases`` (zero-based start
    ``word``, ``label``) and ``notices`` (block start ``word``, ``label``, ``containment``). Both
    arrays are sorted, and empty for a null text. Rows are independent of each other.
    """
    if not 0 < containment <= 1:
        raise ValueError("The containment must lie above 0 and be at most 1")
    if sum(len(text.encode()) for _, text in notices) > MAX_NOTICE_BYTES:
        raise ValueError(
            f"Scan for at most {MAX_NOTICE_BYTES} bytes of notices at a time"
        )
    notices, phrases = _tokenize_license_texts(notices), _tokenize_license_texts(
        phrases
    )
    vocabulary = sorted({word for _, words in notices for word in words})
    word_to_token = {word: token for token, word in enumerate(vocabulary)}
    stride = max((len(words) for _, words in notices), default=1)

    # Scan the texts once, keeping only the words that occur in a notice.
    tokenized_docs = Workspace(docs.sparkSession, "license-scan").store(
        select_documents(docs)
        .select("doc_id", alphanumeric_words(col("text")).alias("words"))
        .select(
            "doc_id",
            F.size("words").cast("bigint").alias("n_words"),
            _find_phrase_positions(col("words"), phrases).alias("phrases"),
            _tokens(col("words"), word_to_token).alias("tokens"),
        )
        .withColumns(
            {
                "blocks": _token_blocks(col("tokens"), stride),
                "row": monotonically_increasing_id(),
            }
        )
        .drop("tokens")
    )
    blocks = tokenized_docs.select("row", posexplode("blocks").alias("block", "tokens"))
    templates = [
        (label, {word_to_token[word] for word in words}) for label, words in notices
    ]
    match = struct((col("block") * stride).alias("word"), "label", "containment")
    notice_matches = (
        containment_join(blocks, templates, containment)
        .groupBy("row")
        .agg(sort_array(collect_list(match)).alias("notices"))
    )
    return tokenized_docs.join(notice_matches, "row", "left").select(
        "doc_id", "n_words", "phrases", coalesce("notices", array()).alias("notices")
    )


def containment_join(
    blocks: DataFrame, templates: Sequence[tuple[str, set[int]]], threshold: float
) -> DataFrame:
    """Join each block to every template whose containment in ``tokens`` is at least ``threshold``.

    Token ids start at 0. A block's tokens must be distinct and occur in the templates. Returns one
    row per matching pair, with the blocks' other columns, ``label`` and ``containment``.
    """
    ranks = _ranks(blocks, max((max(tokens) + 1 for _, tokens in templates), default=0))
    template_ranks = [
        sorted(ranks[token] for token in tokens) for _, tokens in templates
    ]
    required_overlaps = [
        math.ceil(Fraction(str(threshold)) * len(tokens)) for tokens in template_ranks
    ]
    prefixes = [
        (rank, template_id, required_overlap, len(tokens) - pos)
        for template_id, (tokens, required_overlap) in enumerate(
            zip(template_ranks, required_overlaps)
        )
        for pos, rank in enumerate(tokens[: len(tokens) - required_overlap + 1])
    ]
    schema = dict.fromkeys(["rank", "template", "needed", "spare"], "int")
    prefix_index = literal_table(blocks.sparkSession, prefixes, schema)

    size = F.size("tokens")
    min_overlap = min(required_overlaps, default=1)
    rank_lookup = array_literal(ranks, "int")
    probes = (
        blocks.filter(size >= min_overlap)
        .withColumn(
            "tokens", sort_array(transform("tokens", lambda token: rank_lookup[token]))
        )
        .select(
            "*",
            posexplode(F.slice("tokens", 1, size - min_overlap + 1)).alias(
                "place", "rank"
            ),
        )
    )
    length_filter = size >= col("needed")
    positional_filter = least(size - col("place"), "spare") >= col("needed")
    template = array_literal(template_ranks, "array<int>")[col("template")]
    return (
        probes.join(broadcast(prefix_index), "rank")
        .filter(length_filter & positional_filter)
        .withColumn("shared", array_intersect("tokens", template))
        # Emit each pair only for its rarest shared token, which avoids a distinct().
        .filter(
            (F.size("shared") >= col("needed")) & (array_min("shared") == col("rank"))
        )
        .select(
            *blocks.drop("tokens").columns,
            array_literal([label for label, _ in templates], "string")[
                col("template")
            ].alias("label"),
            (F.size("shared") / F.size(template)).alias("containment"),
        )
    )


def _ranks(blocks: DataFrame, vocab_size: int) -> list[int]:
    """Return each token's rank by the number of blocks that contain it, rarest first."""
    counts = dict(blocks.select(explode("tokens")).groupBy("col").count().collect())
    order = sorted(range(vocab_size), key=lambda token: (counts.get(token, 0), token))
    return sorted(range(vocab_size), key=order.__getitem__)


def _tokenize_license_texts(license_texts: LicenseTexts) -> list[tuple[str, list[str]]]:
    """Tokenize license texts with the same rules as the documents."""
    word_pattern = re.compile(rb"[0-9a-z\x80-\xff]+")
    tokenized = [
        (label, [word.decode() for word in word_pattern.findall(text.encode().lower())])
        for label, text in license_texts
    ]
    if not all(words for _, words in tokenized):
        raise ValueError("Every phrase and notice needs at least one word")
    return tokenized


def _find_phrase_positions(
    words: Column, phrases: list[tuple[str, list[str]]]
) -> Column:
    def match_phrase(label: str, phrase: list[str]) -> Column:
        phrase_array = array_literal(phrase, "string")
        positions = F.filter(
            sequence(lit(0), F.size(words) - 1),
            lambda pos: (words[pos] == phrase[0])
            & (F.slice(words, pos + 1, len(phrase)) == phrase_array),
        )
        label_col = lit(label).alias("label")
        matches = transform(positions, lambda pos: struct(pos.alias("word"), label_col))
        has_all_words = reduce(and_, [array_contains(words, word) for word in phrase])
        return when(has_all_words, matches).otherwise(no_matches)

    no_matches = array_literal([], "struct<word: int, label: string>")
    return sort_array(
        concat(no_matches, *(match_phrase(*phrase) for phrase in phrases))
    )


def _tokens(words: Column, word_to_token: dict[str, int]) -> Column:
    """Map each word to its token id or null, using hash buckets as Spark map lookups are linear."""
    buckets = [{} for _ in range(len(word_to_token) + 1)]
    for word, token in word_to_token.items():
        buckets[zlib.crc32(word.encode()) % len(buckets)][word] = token
    hash_table = array_literal(buckets, "map<string, int>")

    def look_up_token(word: Column) -> Column:
        bucket = (crc32(word.cast("binary")) % len(buckets)).cast("int")
        return try_element_at(hash_table[bucket], word)

    return transform(words, look_up_token)


def _token_blocks(tokens: Column, stride: int) -> Column:
    """Return the distinct tokens of each overlapping block of ``2 * stride`` words."""
    starts = sequence(lit(1), greatest(F.size(tokens) - stride, lit(1)), lit(stride))
    return transform(
        starts,
        lambda start: array_distinct(array_compact(F.slice(tokens, start, 2 * stride))),
    )
