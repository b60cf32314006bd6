"""Shuffle-free pre-filtering of rows that cannot affect a join or aggregation.

The target keys are added to a fixed-size Bloom filter, which is broadcast. The false positive
rate grows with the number of keys, but there are no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.folders import materialize

_WORD_BITS = 20


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key definitely is not.

    The key column must have the same type in both DataFrames. Null is treated as a key value.
    """
    word_index, mask = _bloom_word_and_mask(key)
    bloom = materialize(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return tuple(
        df.join(F.broadcast(bloom), might_contain, how) for how in ("semi", "anti")
    )


def deduplicate_with_counts(df: DataFrame, key: str, count: str) -> DataFrame:
    """Deduplicate rows and add their ``count``. Most rows with a unique key skip the shuffle."""
    hashed = df.withColumn("_hash", F.xxhash64(key))
    duplicates = hashed.groupBy("_hash").count().filter(F.col("count") > 1)
    candidates, unique = (
        part.drop("_hash")
        for part in split_by_bloom_filter(hashed, duplicates, "_hash")
    )
    deduplicated = materialize(
        candidates.groupBy(*df.columns).agg(F.count("*").alias(count))
    )
    return deduplicated.union(unique.withColumn(count, F.lit(1).cast("long")))


def _bloom_word_and_mask(key: str) -> Sequence[Column]:
    """Return the index of the key's 64-bit word and a mask of its three bit positions."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    positions = [
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (0, 6, 12)
    ]
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", one, position) for position in positions
    )
    return F.shiftrightunsigned(key_hash, 64 - _WORD_BITS), bit1.bitwiseOR(
        bit2
    ).bitwiseOR(bit3)
