"""Bloom filtering that prunes most feed rows at scan time, before they are shuffled by key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from labqc.sources.workspace import pin

WORDS_PER_BLOCK = 8
# This load gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# A block is an 80-byte row, so this caps the broadcast at 32 MB. More keys add false positives.
MAX_BLOCKS = 400_000


class KeyBloomFilter:
    """A split-block Bloom filter over ``keys``, which should be mostly distinct and may be null.

    It is stored as a table of blocks, and each key sets one bit in every word of its block. At two
    bytes per key, it can be broadcast even when the keys themselves are far too large.
    """

    def __init__(self, keys: DataFrame):
        self._types = dict(keys.dtypes)
        hashes = pin(keys.select(xxhash64(*keys.columns).alias("_key_hash")))
        self._block = pmod(
            "_key_hash", min(hashes.count() // KEYS_PER_BLOCK + 1, MAX_BLOCKS)
        )
        words = (
            bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit)).alias(word)
            for word, bit in _bloom_bits().items()
        )
        # Shuffle before aggregating, since a hash is far smaller than a partially filled block.
        partitioned = hashes.withColumn("_key_block", self._block).repartition(
            "_key_block"
        )
        self._blocks = pin(partitioned.groupBy("_key_block").agg(*words))

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives."""
        return self._join(rows, "semi") if self._hashes_alike(rows) else rows

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the complement of :meth:`candidates`: rows guaranteed to have no matching key."""
        return self._join(rows, "anti") if self._hashes_alike(rows) else rows.limit(0)

    def _hashes_alike(self, rows: DataFrame) -> bool:
        """Check that key types match and are uncollated; otherwise equal keys may hash apart."""
        is_collated = any("collate" in dtype for dtype in self._types.values())
        return dict(rows.select(*self._types).dtypes) == self._types and not is_collated

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        conditions = [self._block == col("_key_block")]
        conditions += [getbit(word, bit) == 1 for word, bit in _bloom_bits().items()]
        hashed = rows.withColumn("_key_hash", xxhash64(*self._types))
        return hashed.join(broadcast(self._blocks), conditions, how).drop("_key_hash")


def _bloom_bits() -> dict[str, Column]:
    """Return a key's bit position in each word, rehashed to be independent of the block index."""
    secondary_hash = xxhash64("_key_hash")
    return {
        f"_word_{n}": shiftright(secondary_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(WORDS_PER_BLOCK)
    }
