"""A vectorised Bloom filter over 64-bit hashes that drops most unmatched keys before a shuffle.

It has no false negatives. Its size is capped at the broadcast limit, so as it fills up, more false
positives reach the exact count or join downstream.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from labtrail.storage.scratch import get_broadcast_limit

_KEYS_PER_WORD = 4
# Each word is collected to the driver together with its index.
_FETCHED_WORD_BYTES = 16
# A key's low bits select four bits within a word, and the remaining bits select the word.
_BIT_SHIFTS, _WORD_SHIFT = (0, 6, 12, 18), 24


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter that stores all bits for a key in a single 64-bit word."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Build a filter from the hashes in the `key` column of a materialized table."""
        max_words = get_broadcast_limit(df.sparkSession) // _FETCHED_WORD_BYTES
        words = np.zeros(max(min(df.count() // _KEYS_PER_WORD, max_words), 1), np.int64)
        word_index = expr(
            f"shiftrightunsigned(key, {_WORD_SHIFT}) % {len(words)} AS place"
        )
        bit_masks = (
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        nonzero_words = (
            df.groupBy(word_index)
            .agg(expr(f"bit_or({' | '.join(bit_masks)}) AS bits"))
            .toArrow()
        )
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys that may be present. False means definitely absent."""
        word_indices = (keys.view(np.uint64) >> np.uint64(_WORD_SHIFT)) % np.uint64(
            len(self.words)
        )
        words = self.words[word_indices.view(np.int64)]
        matches = np.ones(len(keys), np.int64)
        for shift in _BIT_SHIFTS:
            matches &= words >> (keys >> shift & 63)
        return matches.astype(bool)
