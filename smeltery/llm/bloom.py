"""A bounded-size Bloom filter for pruning rows that cannot match before a join.

Each key sets three bits of one 64-bit word. There are no false negatives; overfilling the filter
only raises its false positive rate.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, call_function, lit, shiftright

from smeltery.storage.scratch import materialize

MAX_WORDS = 1 << 22

# A hash's low bits select the word; the six bits at each of these offsets select a bit within it.
_BIT_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A filter of `size` words, stored as the index (`place`) and `bits` of each nonzero word."""

    words: DataFrame
    size: int

    @classmethod
    def of(cls, keys: DataFrame, hash_col: Column, keys_per_word: int = 4) -> Self:
        """Build a filter from a 64-bit hash of each row."""
        size = min(1 << (keys.count() // keys_per_word).bit_length(), MAX_WORDS)
        words = keys.groupBy(hash_col.bitwiseAND(size - 1).alias("place"))
        return cls(
            materialize(words.agg(bit_or(_bits(hash_col)).alias("bits")), "bloom"), size
        )

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        words = broadcast(self.words.toDF("_bloom_place", "_bloom_bits"))
        word_index, bits = (words[name] for name in words.columns)
        may_match = (word_index == hash_col.bitwiseAND(self.size - 1)) & (
            bits == bits.bitwiseOR(_bits(hash_col))
        )
        return df.join(words, may_match, "left_semi"), df.join(
            words, may_match, "left_anti"
        )

    def to_array(self) -> np.ndarray:
        """Collect the filter into a dense array of words for `may_contain`."""
        nonzero_words = self.words.toArrow()
        words = np.zeros(self.size, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return words.view(np.uint64)


def may_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the unsigned hashes that may be in the filter given by `words`."""
    word = words[hashes.view(np.int64) & (len(words) - 1)]
    present = np.uint64(1)
    for shift in _BIT_SHIFTS:
        present = present & word >> (hashes >> np.uint64(shift) & np.uint64(63))
    return present.astype(bool)


def _bits(hash_col: Column) -> Column:
    positions = (
        shiftright(hash_col, shift).bitwiseAND(63).cast("int") for shift in _BIT_SHIFTS
    )
    masks = (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions)
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
