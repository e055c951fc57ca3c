"""Bloom filter cascade for exact set membership tests as a plain column expression.

The first level holds the member keys. The second holds the first level's false positives within
the key universe, the third holds the members that are false positives of the second, and so on
until a level has no false positives (Larisch et al., 2017). The first level that rejects a key
determines its membership. Construction and lookups use only built-in Spark functions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.sources.storage import materialize, scratch_scope

_MIN_BITS = 1024


def _bit_index(key: Column, seed: int, probe: Column, num_bits: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), probe, key), F.lit(num_bits))


def _probe_indexes(num_probes: int) -> Column:
    return F.sequence(F.lit(1), F.lit(num_probes))


@dataclass(frozen=True)
class BloomFilter:
    """One cascade level. The seed makes its false positives independent of other levels."""

    bits: bytes
    probes: int
    seed: int

    @classmethod
    def build(
        cls, keys: DataFrame, num_keys: int, num_probes: int, seed: int
    ) -> "BloomFilter":
        """Build a filter of ``num_keys`` keys with a false positive rate near ``2 ** -num_probes``."""
        bits = bytearray(
            max(_MIN_BITS, math.ceil(num_keys * num_probes / math.log(2))) // 64 * 8 + 8
        )
        bit_index = _bit_index(F.col("key"), seed, F.col("probe"), 8 * len(bits))
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        words = (
            keys.select("key", F.explode(_probe_indexes(num_probes)).alias("probe"))
            .groupBy(F.shiftright(bit_index, 6))
            .agg(F.bit_or(bit_mask))
        )
        for word_index, word in words.collect():
            bits[8 * word_index : 8 * word_index + 8] = word.to_bytes(
                8, "little", signed=True
            )
        return cls(bytes(bits), num_probes, seed)

    def passes(self, key: Column) -> Column:
        """Test whether the filter might contain ``key``. There are no false negatives."""

        def is_bit_set(probe: Column) -> Column:
            bit_index = _bit_index(key, self.seed, probe, 8 * len(self.bits))
            byte_pos = (F.shiftright(bit_index, 3) + 1).cast("int")
            byte = F.substring(F.lit(self.bits), byte_pos, F.lit(1))
            return (
                F.getbit(
                    F.conv(F.hex(byte), 16, 10).cast("int"), (bit_index % 8).cast("int")
                )
                == 1
            )

        return F.forall(_probe_indexes(self.probes), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    """Bloom filter levels that give exact membership for keys within a fixed universe."""

    levels: Sequence[BloomFilter]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, max_bytes: int
    ) -> "BloomCascade | None":
        """Build a cascade from two ``key`` tables, or return None if it would exceed ``max_bytes``.

        Both may contain nulls and duplicates. The universe is scanned without a full shuffle: only
        keys that pass the first level are shuffled.
        """
        with scratch_scope(members.sparkSession):
            included = materialize(members.select("key").dropna().distinct())
            excluded = universe.select("key").dropna()
            num_included, num_excluded = included.count(), excluded.count()
            levels: list[BloomFilter] = []
            while num_included:
                # Size each level for at most one false positive per 16 keys it holds.
                num_probes = (
                    math.ceil(math.log2(max(num_excluded / num_included, 1))) + 4
                )
                required_bytes = num_included * num_probes / math.log(2) / 8
                if (
                    required_bytes + sum(len(level.bits) for level in levels)
                    > max_bytes
                ):
                    return None
                levels.append(
                    BloomFilter.build(
                        included, num_included, num_probes, seed=len(levels)
                    )
                )
                false_positives = excluded.filter(levels[-1].passes(F.col("key")))
                if len(levels) == 1:
                    false_positives = false_positives.distinct().join(
                        included, "key", "left_anti"
                    )
                included, excluded = materialize(false_positives), included
                num_included, num_excluded = included.count(), num_included
            return cls(levels)

    def contains(self, key: Column) -> Column:
        """Test whether a key from the universe is a member. Returns false for null."""
        is_member = F.when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            is_member = is_member.when(~level.passes(key), depth % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)
