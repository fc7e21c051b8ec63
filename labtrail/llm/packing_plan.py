"""Shortest-pack-first histogram packing (Krell et al., 2021).

The plan tracks counts of equal-length pieces and identically packed sequences, so its size depends
on the sequence length rather than the number of documents.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from heapq import heappop, heappush
from itertools import count
from typing import NamedTuple


class Slot(NamedTuple):
    """Placement of the pieces of `piece_length` with ranks in [`first_rank`, `end_rank`).

    Each piece contributes a segment of `length` tokens starting at index `skipped`. Segments fill
    sequences starting at `first_sequence`, `repeats` per sequence, contiguous from `first_offset`.
    """

    piece_length: int
    first_rank: int
    end_rank: int
    skipped: int
    length: int
    first_sequence: int
    repeats: int
    first_offset: int


def plan_slots(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> list[Slot]:
    """Assign the lengths in `histogram`, longest first, to the shortest packs they fit in.

    New packs are opened only while padding stays within the `max_padding` fraction, with a
    tolerance of one sequence. After that, a piece that fits in no pack is split: its prefix fills
    the shortest pack and the remainder is requeued with the shorter lengths.
    """
    total_tokens = sum(length * num_pieces for length, num_pieces in histogram.items())
    packer = _Packer(capacity, math.ceil(total_tokens / (capacity * (1 - max_padding))))
    for length, num_pieces in histogram.items():
        packer.enqueue(_SegmentGroup(length, 0, 0, length), num_pieces)
    packer.place_all()
    return list(packer.slots())


@dataclass(frozen=True)
class _SegmentGroup:
    """The same token range across equal-length pieces with consecutive ranks."""

    piece_length: int
    first_rank: int
    skipped: int
    length: int


# Layout shared by a set of packs: ordered (segment group, segments per pack) pairs.
_Pattern = tuple[tuple[_SegmentGroup, int], ...]


class _Packer:
    """Greedy packer with heaps of pending segments (longest first) and packs (shortest first)."""

    def __init__(self, capacity: int, max_packs: int):
        self._capacity = capacity
        self._unopened = max_packs
        self._lots: list[tuple[int, int, _SegmentGroup, int]] = []
        self._packs: list[tuple[int, int, _Pattern, int]] = []
        self._tie_break = count()

    def enqueue(self, group: _SegmentGroup, num_pieces: int) -> None:
        heappush(self._lots, (-group.length, next(self._tie_break), group, num_pieces))

    def place_all(self) -> None:
        while self._lots:
            _, _, group, num_pieces = heappop(self._lots)
            num_placed = 0
            while num_placed < num_pieces:
                if self._packs and self._packs[0][0] + group.length <= self._capacity:
                    num_placed += self._extend_shortest(group, num_pieces - num_placed)
                elif self._unopened:
                    num_placed += self._open(group, num_pieces - num_placed)
                else:
                    remaining = replace(group, first_rank=group.first_rank + num_placed)
                    num_placed += self._cut(remaining, num_pieces - num_placed)

    def slots(self) -> Iterator[Slot]:
        """Yield slots, assigning sequence ids and each segment group's ranks in pattern order."""
        next_rank: dict[_SegmentGroup, int] = {}
        sequence_id = 0
        for _, _, pattern, num_packs in sorted(self._packs, reverse=True):
            offset = 0
            for group, repeats in pattern:
                first_rank = next_rank.get(group, group.first_rank)
                next_rank[group] = end_rank = first_rank + num_packs * repeats
                yield Slot(
                    group.piece_length,
                    first_rank,
                    end_rank,
                    group.skipped,
                    group.length,
                    sequence_id,
                    repeats,
                    offset,
                )
                offset += group.length * repeats
            sequence_id += num_packs

    def _extend_shortest(self, group: _SegmentGroup, num_pieces: int) -> int:
        pack_length, _, pattern, num_packs = heappop(self._packs)
        num_placed = min(num_packs, num_pieces)
        if num_placed < num_packs:
            self._keep(pack_length, pattern, num_packs - num_placed)
        last_group, repeats = pattern[-1]
        extended = (
            (*pattern[:-1], (group, repeats + 1))
            if last_group is group
            else (*pattern, (group, 1))
        )
        self._keep(pack_length + group.length, extended, num_placed)
        return num_placed

    def _open(self, group: _SegmentGroup, num_pieces: int) -> int:
        repeats = min(self._capacity // group.length, num_pieces)
        num_packs = min(num_pieces // repeats, self._unopened)
        self._unopened -= num_packs
        self._keep(group.length * repeats, ((group, repeats),), num_packs)
        return num_packs * repeats

    def _cut(self, group: _SegmentGroup, num_pieces: int) -> int:
        available = self._capacity - self._packs[0][0]
        num_placed = self._extend_shortest(replace(group, length=available), num_pieces)
        self.enqueue(
            replace(
                group,
                skipped=group.skipped + available,
                length=group.length - available,
            ),
            num_placed,
        )
        return num_placed

    def _keep(self, pack_length: int, pattern: _Pattern, num_packs: int) -> None:
        heappush(self._packs, (pack_length, next(self._tie_break), pattern, num_packs))
