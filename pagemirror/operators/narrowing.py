"""Pre-filter rows by join key to reduce shuffle volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words. This caps the broadcast size regardless of the key count.
FILTER_WORDS = 2**20


def prefilter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose `on` columns match `keys`, plus false positives, without shuffling `df`.

    Uses a single-hash Bloom filter. The false positive rate per key is roughly the number of keys
    divided by 67 million bits. The join columns must have the same types on both sides.
    """
    return df.join(*_build_hash_filter(keys, on), "left_semi")


def split_by_key_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches (see `prefilter_by_keys`) and definite non-matches."""
    bitmap_df, is_bit_set = _build_hash_filter(keys, on)
    return df.join(bitmap_df, is_bit_set, "left_semi"), df.join(
        bitmap_df, is_bit_set, "left_anti"
    )


def _build_hash_filter(keys: DataFrame, on: Sequence[str]) -> tuple[DataFrame, Column]:
    key_hash = F.xxhash64(*on)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return F.broadcast(bitmap_df), is_bit_set
