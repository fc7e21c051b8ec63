"""Split texts into passages and extract hashed words and text statistics as features."""

import string

import numpy as np

from labtrail.llm.blocks import TextBlock, lengths_to_offsets
from labtrail.llm.repetition import (
    factorize_within_texts,
    repeated_window_mask,
    is_repeat,
    factorize_pairs,
)

PASSAGE_WORDS = 64

# Byte classes to count: uppercase letters, digits, newlines, other control characters, leading
# bytes of non-ASCII characters, and one class per punctuation mark.
_BYTE_CLASSES = [
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b"\n",
    bytes([*range(0x0A), *range(0x0B, 0x20), 0x7F]),
    bytes(range(0xC0, 0x100)),
    *(mark.encode() for mark in string.punctuation),
]
_BYTE_TO_CLASS = np.array(
    [
        next(
            (n for n, byte_class in enumerate(_BYTE_CLASSES, 1) if byte in byte_class),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_SHORT_WORD_BYTES, _LONG_WORD_BYTES = 3, 24
_REPEAT_WINDOW = 5

FEATURE_COUNT = len(_BYTE_CLASSES) + 8
# Words are hashed to buckets starting at 1. Bucket 0 is reserved for padding short passages.
WORD_BUCKETS = 2**15
PASSAGE_DTYPE = np.dtype(
    [("features", "<f4", FEATURE_COUNT), ("words", "<u2", PASSAGE_WORDS)]
)


def extract_passage_features(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return one `PASSAGE_DTYPE` record per passage, and each text's offset into those records.

    Texts are split evenly into passages of at most `PASSAGE_WORDS` words. A text with no words
    produces one passage.
    """
    words = block.words()
    passage_counts = np.maximum(-(-words.per_text // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(passage_counts)
    text_indices = np.repeat(np.arange(len(block)), passage_counts)
    positions = np.arange(len(text_indices)) - offsets[text_indices]
    first_words = (
        words.offsets[text_indices]
        + positions * words.per_text[text_indices] // passage_counts[text_indices]
    )
    word_offsets = np.append(first_words, len(words))
    word_counts = np.diff(word_offsets)
    word_to_passage = np.repeat(np.arange(len(word_counts)), word_counts)
    inv_word_counts = 1 / np.maximum(word_counts, 1)

    def passage_mean(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[word_offsets]) * inv_word_counts

    def compute_class_rates(
        passage_indices: np.ndarray, classes: np.ndarray, num_classes: int
    ) -> np.ndarray:
        counts = np.bincount(
            passage_indices * num_classes + classes,
            minlength=len(word_counts) * num_classes,
        )
        return counts.reshape(-1, num_classes) * inv_word_counts[:, None]

    word_starts = np.append(words.starts, 0)[first_words]
    byte_offsets = np.where(positions == 0, block.offsets[text_indices], word_starts)
    byte_classes = _BYTE_TO_CLASS.take(block.data)
    byte_classes[block.offsets[1:] - 1] = 0
    byte_indices = np.flatnonzero(byte_classes)
    byte_to_passage = np.searchsorted(byte_offsets, byte_indices, "right") - 1
    class_rates = compute_class_rates(
        byte_to_passage, byte_classes[byte_indices] - 1, len(_BYTE_CLASSES)
    )

    codes = factorize_within_texts(words)
    feature_columns = [
        np.log1p(class_rates),
        np.log1p(class_rates[:, -len(string.punctuation) :].sum(axis=1)),
        word_counts / PASSAGE_WORDS,
        np.log1p(passage_mean(words.lengths)) / 2,
        passage_mean(words.lengths <= _SHORT_WORD_BYTES),
        passage_mean(words.lengths >= _LONG_WORD_BYTES),
        passage_mean(np.diff(codes, prepend=-1) == 0),
        passage_mean(is_repeat(factorize_pairs(word_to_passage, codes))),
        passage_mean(repeated_window_mask(words, codes, _REPEAT_WINDOW)),
    ]
    passages = np.zeros(len(word_counts), PASSAGE_DTYPE)
    passages["features"] = np.column_stack(feature_columns)
    is_word = np.arange(PASSAGE_WORDS) < word_counts[:, None]
    passages["words"][is_word] = words.hashes() % np.uint64(
        WORD_BUCKETS - 1
    ) + np.uint64(1)
    return passages, offsets
