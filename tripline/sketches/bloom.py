"""Bloom filters (Bloom, 1970), sharded so that a filter does not have to fit on one machine.

Each key is hashed to one shard that holds all of its bits, so a probe reads a single row of the
filter. Shards are large enough that skew raises the false-positive rate by only a few percent.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    inline,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from tripline.functions.vectors import constant_array
from tripline.operators.lookups import Lookup

SHARD_BITS = 2**17

SHARD_KEY_COLUMNS = ["bits", "hashes", "shard"]
WORD_KEY_COLUMNS = [*SHARD_KEY_COLUMNS, "word"]
FILTER_SCHEMA = "bits long, hashes int, shard long, words array<long>"


class BloomShape(NamedTuple):
    """A Bloom filter's size in bits and its number of hash functions."""

    bits: int
    hashes: int

    @classmethod
    def for_rate(cls, key_count: int, false_positive_rate: float) -> Self:
        """Return the smallest shape for `key_count` distinct keys at `false_positive_rate`."""
        return cls.for_bits(
            key_count,
            max(
                round(-key_count * math.log(false_positive_rate) / math.log(2) ** 2), 1
            ),
        )

    @classmethod
    def for_bits(cls, key_count: int, bits: int, max_hashes: float = math.inf) -> Self:
        """Return a shape of the given size with the optimal hash count, from 1 to `max_hashes`."""
        return cls(
            bits, min(max(round(bits / max(key_count, 1) * math.log(2)), 1), max_hashes)
        )

    def expected_rate(self, key_count: int) -> float:
        """Return the expected false-positive rate after inserting `key_count` distinct keys."""
        return (1 - (1 - 1 / self.bits) ** (self.hashes * key_count)) ** self.hashes


def _assign_shards(keys_df: DataFrame, shapes: Sequence[BloomShape]) -> DataFrame:
    """Replicate each row per shape, adding the `shard` of its `key` and the shard's size in bits."""
    shapes_array = constant_array(
        [shape._asdict() for shape in shapes], "struct<bits:long,hashes:int>"
    )
    shard_count_sql = f"((bits - 1) div {SHARD_BITS} + 1)"
    return (
        keys_df.select("*", inline(shapes_array))
        .withColumn("key_hash", xxhash64("bits", "key"))
        .withColumn("shard", expr(f"pmod(key_hash, {shard_count_sql})"))
        .withColumn("shard_bits", expr(f"(bits + shard) div {shard_count_sql}"))
    )


def _bit_position_sql(hash_index: int | str) -> str:
    return f"int(pmod(xxhash64(key_hash, {hash_index}), shard_bits))"


def compute_bitset_words(keys_df: DataFrame, shapes: Sequence[BloomShape]) -> DataFrame:
    """Compute the non-zero 64-bit words of the filters over `key`. Supports streaming input."""
    return (
        _assign_shards(keys_df, shapes)
        .withColumn("hash", explode(sequence(lit(1), "hashes")))
        .withColumn("place", expr(_bit_position_sql("hash")))
        .groupBy(*SHARD_KEY_COLUMNS, shiftright("place", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, place & 63))").alias("set_bits"))
    )


def assemble_filters(words_df: DataFrame) -> DataFrame:
    """Pack `compute_bitset_words` output into a `words` array per shard, without trailing zeros."""
    dense_words_sql = """flatten(transform(listed, (own, at) -> array_append(
        array_repeat(0L, own.word - coalesce(get(listed, at - 1).word, -1) - 1), own.set_bits)))"""
    sorted_words = sort_array(collect_list(struct("word", "set_bits"))).alias("listed")
    return (
        words_df.groupBy(SHARD_KEY_COLUMNS)
        .agg(sorted_words)
        .select(*SHARD_KEY_COLUMNS, expr(dense_words_sql).alias("words"))
    )


def build_filters(keys_df: DataFrame, shapes: Sequence[BloomShape]) -> DataFrame:
    """Build a Bloom filter over `key` for each shape, with one row per shard."""
    return assemble_filters(compute_bitset_words(keys_df, shapes))


def probe_filters(
    keys_df: DataFrame, filters: Lookup, shapes: Sequence[BloomShape]
) -> DataFrame:
    """Return each row once per shape with a `probably_seen` flag, which has no false negatives."""
    bit_check_template = (
        "(hashes < {0} OR getbit(get(words, shiftright({1}, 6)), {1} & 63) <=> 1Y)"
    )
    hash_indices = range(1, max((shape.hashes for shape in shapes), default=1) + 1)
    all_bits_set = expr(
        " AND ".join(
            bit_check_template.format(index, _bit_position_sql(index))
            for index in hash_indices
        )
    )
    joined_df = filters.attach(
        _assign_shards(keys_df, shapes), SHARD_KEY_COLUMNS, "left"
    )
    return joined_df.select(
        *keys_df.columns, "bits", "hashes", all_bits_set.alias("probably_seen")
    )
