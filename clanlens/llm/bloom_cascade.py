"""Exact set membership as a column expression, using a Bloom filter cascade.

The first filter encodes the member keys. The second encodes the first filter's false positives
within a known universe, the third encodes the members that are false positives of the second, and
so on until a filter has no false positives. For any key in the universe, the first filter to reject
it determines membership exactly. Filters are built and probed with built-in functions only.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    explode,
    expr,
    forall,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clanlens.llm.expressions import array_literal
from clanlens.runtime import materialize

_WORD_BITS = 64
_LATER_HASHES = 7


@dataclass(frozen=True)
class BloomFilter:
    """A bit array, stored as 64-bit words, in which each key sets ``hashes`` bits."""

    words: Sequence[int]
    hashes: int
    salt: int

    @classmethod
    def build(
        cls, keys: DataFrame, num_keys: int, num_hashes: int, salt: int
    ) -> "BloomFilter":
        """Build a filter for ``num_keys`` keys with a false positive rate near ``2 ** -num_hashes``."""
        num_words = math.ceil(num_keys * num_hashes / math.log(2) / _WORD_BITS)
        words_df = (
            keys.withColumn("number", explode(_hash_indices(num_hashes)))
            .select(
                _bit_position(col("key"), col("number"), num_words, salt).alias("bit")
            )
            .groupBy(expr(f"bit div {_WORD_BITS}"))
            .agg(expr(f"bit_or(shiftleft(1L, int(bit % {_WORD_BITS})))"))
        )
        words = dict(words_df.collect())
        return cls([words.get(i, 0) for i in range(num_words)], num_hashes, salt)

    def passes(self, key: Column) -> Column:
        """Check whether the filter might contain a key. False positives are possible."""
        words = array_literal(self.words, "bigint")

        def is_bit_set(hash_index: Column) -> Column:
            bit = _bit_position(key, hash_index, len(self.words), self.salt)
            word = get(words, (bit / _WORD_BITS).cast("int"))
            return bit_get(word, (bit % _WORD_BITS).cast("int")) == 1

        return forall(_hash_indices(self.hashes), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filters that alternately encode member keys and false positives."""

    levels: Sequence[BloomFilter]

    @classmethod
    def build(cls, members_df: DataFrame, universe_df: DataFrame) -> "BloomCascade":
        """Build a cascade that distinguishes ``members_df`` from the rest of ``universe_df``.

        Both have one string column, ``key``. The universe may be very large and contain duplicates.
        It is scanned twice, and only keys that pass the first filter are shuffled. That filter is
        sized to produce fewer false positives than there are members, so the cascade stays under
        16 bytes per member regardless of universe size. Callers must limit the number of members.
        """
        encoded_df = materialize(members_df.distinct())
        num_keys = encoded_df.count()
        if not num_keys:
            return cls([])
        num_hashes = (
            math.ceil(math.log2(universe_df.count() / num_keys + 1)) + _LATER_HASHES
        )
        levels = [BloomFilter.build(encoded_df, num_keys, num_hashes, salt=0)]

        positives_df = universe_df.filter(levels[0].passes(col("key"))).select(
            "key", lit(False)
        )
        flagged_df = encoded_df.select("key", lit(True).alias("listed")).union(
            positives_df
        )
        non_members_df = (
            flagged_df.groupBy("key")
            .agg(F.max("listed").alias("listed"))
            .filter("NOT listed")
        )
        false_positives_df = materialize(non_members_df.select("key"))
        while num_keys := false_positives_df.count():
            levels.append(
                BloomFilter.build(
                    false_positives_df, num_keys, _LATER_HASHES, salt=len(levels)
                )
            )
            positives_df = encoded_df.filter(levels[-1].passes(col("key")))
            encoded_df = false_positives_df
            false_positives_df = materialize(positives_df)
        return cls(levels)

    def contains(self, key: Column) -> Column:
        """Check whether a key is a member. Exact for members and for keys in the universe."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.passes(key) & ~is_member
        return is_member


def _hash_indices(num_hashes: int) -> Column:
    return sequence(lit(1), lit(num_hashes))


def _bit_position(key: Column, hash_index: Column, num_words: int, salt: int) -> Column:
    return pmod(xxhash64(lit(salt), hash_index, key), lit(num_words * _WORD_BITS))
