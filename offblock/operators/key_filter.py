"""Prefilter a large table against a large set of keys without shuffling the table.

A key set too large to broadcast still fits in a bounded-size, split block Bloom filter. Each key
hashes to one block and sets one bit in each word of that block. There are no false negatives, but
the false positive rate grows as the filter fills up, so an exact comparison must follow.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

# With this many keys per block, the false positive rate is under 1%.
KEYS_PER_BLOCK = 16
# A block is a row of five numbers, so the broadcast stays within some tens of megabytes.
MAX_BLOCKS = 500_000

_WORDS = range(4)


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter over the ``count`` rows of ``keys``, with null-safe matching."""

    keys: DataFrame
    count: int

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, plus any false positives."""
        return self._sift(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the non-candidate rows, which are guaranteed not to match any key."""
        return self._sift(df, "left_anti")

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        words = [bit_or(_bit_mask(word)).alias(f"_word{word}") for word in _WORDS]
        block_index = pmod(
            "_hash", lit(min(self.count // KEYS_PER_BLOCK + 1, MAX_BLOCKS))
        )
        blocks = (
            self._hashed(self.keys).groupBy(block_index.alias("_block")).agg(*words)
        )
        bit_checks = [
            col(f"_word{word}").bitwiseAND(_bit_mask(word)) != 0 for word in _WORDS
        ]
        join_conditions = [block_index == col("_block"), *bit_checks]
        return (
            self._hashed(df).join(broadcast(blocks), join_conditions, how).drop("_hash")
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        # Cast to the key schema, as equal values of different types can hash differently.
        key_cols = [col(field.name).cast(field.dataType) for field in self.keys.schema]
        return df.withColumn("_hash", xxhash64(*key_cols))


def _bit_mask(word_index: int) -> Column:
    """Return a key's single-bit mask for one word of its block, using six upper hash bits."""
    return expr(f"shiftleft(1L, int(shiftright(_hash, {58 - 6 * word_index}) & 63))")
