"""Locally consistent parsing: merge words into symbols so that equal passages get equal symbols.

Each round compresses either runs of one symbol or pairs of a left and a right symbol. A symbol's
fingerprint is a 128-bit hash of its content, and its side in a round is one bit of a hash of that
fingerprint. All tasks therefore compute the same fingerprints without a shared dictionary.

Whether a symbol forms depends on a few words around it, its context. It is interior to a passage
that contains all of its context, and then forms in every copy of that passage. Based on Jeż,
"Recompression: a simple and powerful technique for word equations" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from labtrail.llm.blocks import mix64

# Pair rounds after each run round. Run compression widens every context, and text has few runs.
PAIR_ROUNDS = 8

# Odd multipliers, one for each 64-bit half of a fingerprint.
_WORD, _RUN, _PAIR = np.array(
    [
        [[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F]],
        [[0x165667B19E3779F9], [0x85EBCA77C2B2AE63]],
        [[0x27D4EB2F165667C5], [0xD6E8FEB86659FD93]],
    ],
    np.uint64,
)
_LENGTH_BITS = 8


@dataclass(frozen=True)
class ParseLevel:
    """The symbols of all texts at one level. Positions are word offsets across all texts."""

    # The two halves of each symbol's fingerprint, with shape (2, n_symbols).
    names: np.ndarray
    # The start position of each symbol, followed by the end position of the last.
    edges: np.ndarray
    # The bounds of each context. A context that depends on a text boundary extends past it.
    context_starts: np.ndarray
    context_ends: np.ndarray
    # The index of each symbol's first child in the previous level, followed by that level's size.
    parts: np.ndarray

    @property
    def new(self) -> np.ndarray:
        """The indices of the symbols created at this level by merging multiple children."""
        return np.flatnonzero(np.diff(self.parts) > 1)


def build_parse_levels(
    word_hashes: np.ndarray, offsets: np.ndarray
) -> Iterator[ParseLevel]:
    """Yield the word level, then one level per round until every text is a single symbol."""
    positions = np.arange(len(word_hashes) + 1, dtype=np.int32)
    is_boundary = np.zeros(len(positions), bool)
    is_boundary[offsets] = True
    n_texts = is_boundary.sum() - 1
    level = ParseLevel(
        mix64(word_hashes * _WORD), positions, positions[:-1], positions[1:], positions
    )
    for round_idx in count():
        yield level
        if level.names.shape[1] <= n_texts:
            return
        can_merge = ~is_boundary[level.edges[1:-1]]
        is_pair_round = round_idx % (PAIR_ROUNDS + 1)
        level = (
            _compress_pairs(level, can_merge, round_idx)
            if is_pair_round
            else _compress_runs(level, can_merge)
        )


def compute_anchors(levels: list[ParseLevel], size: int) -> np.ndarray:
    """Return a hash of the longest interior symbol of each sliding window of `size` words.

    Equal windows have equal anchors, and adjacent windows usually share one. The anchor is 0 if
    no multi-word symbol is interior. It is undefined for windows that cross a text boundary.
    """
    # Sparse table: row k holds the best candidate for 2^k windows. Two entries cover any range.
    n_words = len(levels[0].context_starts)
    sparse_table = np.zeros((size.bit_length(), n_words), np.uint64)
    for level in levels[1:]:
        merged = level.new
        first, last = (
            np.maximum(level.context_ends[merged] - size, 0),
            level.context_starts[merged],
        )
        merged, first, last = (
            values[first <= last] for values in (merged, first, last)
        )
        length = np.minimum(
            level.edges[merged + 1] - level.edges[merged], 2**_LENGTH_BITS - 1
        )
        candidate = (
            length.astype(np.uint64) << 64 - _LENGTH_BITS
            | level.names[0, merged] >> _LENGTH_BITS
        )
        row = np.frexp(last - first + 1)[1].astype(np.int64) - 1
        for start in (first, last + 1 - (1 << row)):
            np.maximum.at(sparse_table.ravel(), row * n_words + start, candidate)
    for row in reversed(range(len(sparse_table) - 1)):
        child_row = sparse_table[row]
        parent_row = sparse_table[row + 1]
        shift = 1 << row
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(child_row[shift:], parent_row[:-shift], out=child_row[shift:])
    return sparse_table[0]


def fingerprint_windows(
    word_hashes: np.ndarray, starts: np.ndarray, size: int
) -> np.ndarray:
    """Fingerprint the `size`-word window at each of `starts`, so that only equal windows match.

    Each round strips at most one run from each end of a window's interior. These runs make up the
    whole window, and are hashed to form its fingerprint.
    """
    fingerprints = np.zeros((2, len(starts)), np.uint64)
    active_windows = np.arange(len(starts))
    acc = fingerprints.copy()
    first = starts
    end = starts + size
    levels = build_parse_levels(word_hashes, np.array([0, len(word_hashes)]))
    prev_level = next(levels)
    while len(active_windows):
        # After the last level, the remaining symbol is stripped as if it were a run.
        level = next(levels, None) or _compress_runs(prev_level, np.zeros(0, bool))
        parents = np.repeat(
            np.arange(len(level.parts) - 1, dtype=np.int32), np.diff(level.parts)
        )
        head, tail = parents[first], parents[end - 1]
        head += level.context_starts[head] < starts
        tail += level.context_ends[tail] <= starts + size
        prefix_len = np.clip(level.parts[head], first, end) - first
        suffix_len = end - np.clip(level.parts[tail], first, end)
        acc = _hash_pair(
            acc, prev_level.names.take(first, 1) + prefix_len.astype(np.uint64) * _RUN
        )
        acc = _hash_pair(
            acc, prev_level.names.take(end - 1, 1) + suffix_len.astype(np.uint64) * _RUN
        )
        is_active, first, end, prev_level = head < tail, head, tail, level
        if not is_active.all():
            fingerprints[:, active_windows[~is_active]] = acc[:, ~is_active]
            state = (active_windows, acc, starts, first, end)
            active_windows, acc, starts, first, end = (
                x.compress(is_active, -1) for x in state
            )
    return fingerprints


def _compress_runs(level: ParseLevel, can_merge: np.ndarray) -> ParseLevel:
    is_equal = level.names[:, 1:] == level.names[:, :-1]
    child_offsets = _group_boundaries(can_merge & is_equal[0] & is_equal[1])
    fingerprints = level.names.take(child_offsets[:-1], 1)
    lengths = np.diff(child_offsets)
    runs = np.flatnonzero(lengths > 1)
    fingerprints[:, runs] = mix64(
        fingerprints[:, runs] + lengths[runs].astype(np.uint64) * _RUN
    )
    # A run's boundaries depend on both neighbours, so its context includes them.
    return _build_next_level(
        level, fingerprints, child_offsets, child_offsets[:-1] - 1, child_offsets[1:]
    )


def _compress_pairs(
    level: ParseLevel, can_merge: np.ndarray, round_idx: int
) -> ParseLevel:
    multiplier = mix64(np.array([round_idx], np.uint64)) | np.uint64(1)
    is_right = (level.names[0] * multiplier).view(np.int64) < 0
    child_offsets = _group_boundaries(can_merge & ~is_right[:-1] & is_right[1:])
    first = child_offsets[:-1]
    last = child_offsets[1:] - 1
    fingerprints = level.names.take(first, 1)
    pairs = np.flatnonzero(last > first)
    pair_hashes = _hash_pair(
        fingerprints.take(pairs, 1), level.names.take(last[pairs], 1)
    )
    fingerprints[0, pairs], fingerprints[1, pairs] = pair_hashes
    # An unpaired symbol's context includes the neighbour it could have paired with.
    return _build_next_level(
        level,
        fingerprints,
        child_offsets,
        first - is_right[first],
        last + ~is_right[last],
    )


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix64(left * _PAIR + right)


def _group_boundaries(merges_with_previous: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], ~merges_with_previous, [True]]))


def _build_next_level(
    level: ParseLevel,
    fingerprints: np.ndarray,
    child_offsets: np.ndarray,
    leftmost: np.ndarray,
    rightmost: np.ndarray,
) -> ParseLevel:
    """Build the next level, where each symbol depends on symbols `leftmost` to `rightmost`."""
    starts = level.context_starts.take(leftmost, mode="clip")
    ends = level.context_ends.take(rightmost, mode="clip")
    starts[0] -= leftmost[0] < 0
    ends[-1] += rightmost[-1] == child_offsets[-1]
    return ParseLevel(
        fingerprints, level.edges[child_offsets], starts, ends, child_offsets
    )
