"""Detect repetition within each text of a block, using exact comparison."""

import numpy as np
import pandas as pd

from labtrail.llm.blocks import Spans, lengths_to_offsets


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Encode each pair of codes as one code, numbered from 0 in order of first appearance."""
    return pd.factorize((first.astype(np.int64) << 32) | second, size_hint=len(first))[
        0
    ]


def is_repeat(codes: np.ndarray) -> np.ndarray:
    """Return a mask of previously seen codes. `codes` must come from `factorize_pairs`."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def factorize_within_texts(spans: Spans) -> np.ndarray:
    """Return a code per span. Codes match exactly when spans are equal and in the same text."""
    return factorize_pairs(spans.owners, spans.distinct()[0])


def repeated_window_mask(words: Spans, codes: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the words covered by a `width`-word window that repeats within its text.

    `codes` must be `factorize_within_texts(words)`, so a window spanning two texts never repeats.
    """
    if len(words) < width:
        return np.zeros(len(words), bool)
    ngram_size = 1
    while ngram_size < width:
        step = min(ngram_size, width - ngram_size)
        codes = factorize_pairs(codes[:-step], codes[step:])
        ngram_size = ngram_size + step
    is_repeat_start = np.bincount(codes)[codes] > 1
    prefix_sums = lengths_to_offsets(np.pad(is_repeat_start, width - 1))
    return prefix_sums[width:] > prefix_sums[:-width]
