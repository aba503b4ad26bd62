"""Pre-filter rows that can't match a join key, to avoid shuffling them."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
)

# Maximum number of 64-bit words a filter broadcasts. At ten million keys, the false positive rate is about 5%.
MAX_WORDS = 1 << 20
# Offsets of the 6-bit groups in a hash. Each group selects one bit in the key's word.
_BIT_GROUPS = (40, 46, 52, 58)


class KeyBloomFilter:
    """A Bloom filter over a column of 64-bit key hashes, stored as a broadcast table of bounded size.

    It has no false negatives, but false positives increase with the number of keys, so an exact join must follow.
    """

    def __init__(self, hashes_df: DataFrame) -> None:
        word_index, mask = _get_word_and_mask(col(hashes_df.columns[0]))
        self._words = broadcast(
            hashes_df.groupBy(word_index.alias("_word")).agg(
                bit_or(mask).alias("_bits")
            )
        )

    def split(self, df: DataFrame, key_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key may be in the filter and all other rows, without shuffling either."""
        word_index, mask = _get_word_and_mask(key_hash)
        might_contain = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        return df.join(self._words, might_contain, "left_semi"), df.join(
            self._words, might_contain, "left_anti"
        )


def _get_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's word index and its bit mask within that word."""
    bit_positions = [
        shiftrightunsigned(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _BIT_GROUPS
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    ]
    return pmod(key_hash, lit(MAX_WORDS)), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )
