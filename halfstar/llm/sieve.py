"""Bloom filter pre-filtering to reduce the shuffle in joins where few rows match.

Each lookup key sets one bit in a fixed-size bitmap, which is broadcast. A row whose bit is unset
cannot match. The false positive rate grows with the number of keys, but there are no false
negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import Lookup, join_lookups
from halfstar.storage.scratch import materialize

# Filter size in 64-bit words; takes at most 24 MB when broadcast.
BLOOM_FILTER_WORDS = 1 << 19


def apply_bloom_filter(
    df: DataFrame, lookup: Lookup, num_words: int = BLOOM_FILTER_WORDS
) -> DataFrame:
    """Keep rows whose key is in the lookup, plus some false positives. Key types must match."""
    key_hash = F.xxhash64(lookup.key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap = lookup.table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_marks")
    )
    might_match = (word_index == bitmap["_word"]) & (
        F.bit_get(bitmap["_marks"], bit_index) == 1
    )
    return df.join(F.broadcast(bitmap), might_match, "left_semi")


def attach_with_bloom_filter(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Inner-join a lookup, applying a Bloom filter first if it is too large to broadcast."""
    candidates = (
        df if lookup.fits_broadcast else materialize(apply_bloom_filter(df, lookup))
    )
    return join_lookups(candidates, lookup, how="inner")
