"""Pack a batch of texts into one byte array so a task can vectorize operations on their words."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash

# The maximum span length that `Spans.packed` stores without truncation.
PACKED_BYTES = 15

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, LF, vertical tab, form feed and CR."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters."""
    return (data | 0x20) - np.uint8(ord("a")) < 26


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_strings(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a newly built (unsliced) Arrow array."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


class TextBlock:
    """UTF-8 texts, each terminated by a line feed so no word or line crosses a text boundary."""

    def __init__(self, texts: Sequence[bytes]):
        self.texts = texts
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts])

    def __len__(self) -> int:
        return len(self.texts)

    @cached_property
    def buffer(self) -> bytes:
        """The concatenated texts, padded so a 16-byte read from any text position is in bounds."""
        return b"\n".join([*self.texts, bytes(16)])

    @cached_property
    def data(self) -> np.ndarray:
        """The concatenated texts as a byte array."""
        return np.frombuffer(self.buffer, np.uint8, self.offsets[-1])

    def words(self) -> "Spans":
        """Split the texts into word spans on ASCII whitespace."""
        return self.runs(~is_space(self.data))

    def runs(self, mask: np.ndarray) -> "Spans":
        """Return the maximal runs where `mask` is true. It must be false at line feeds."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        return Spans(self, boundaries[0::2].copy(), boundaries[1::2].copy())

    def cut(self, is_start: np.ndarray) -> "Spans":
        """Split each text into contiguous spans, starting a new one wherever `is_start` is true."""
        separators = self.offsets[1:] - 1
        is_boundary = is_start.copy()
        is_boundary[self.offsets[:-1]] = is_boundary[separators] = True
        boundaries = np.flatnonzero(is_boundary)
        indices = np.delete(
            np.arange(len(boundaries)), np.searchsorted(boundaries, separators)
        )
        return Spans(self, boundaries[indices], boundaries[indices + 1])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes in each text where `mask` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


@dataclass(frozen=True)
class Spans:
    """Sorted, non-empty, non-overlapping byte ranges of a block."""

    block: TextBlock
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray | slice) -> Self:
        return Spans(self.block, self.starts[index], self.ends[index])

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each span in bytes."""
        return self.ends - self.starts

    @cached_property
    def offsets(self) -> np.ndarray:
        """The index of each text's first span, followed by the total span count."""
        return np.searchsorted(self.starts, self.block.offsets)

    @cached_property
    def per_text(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.block)), self.per_text)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span integer values by text."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the bytes of each span as an Arrow binary array."""
        offsets = np.zeros(2 * len(self) + 1, np.int64)
        offsets[1::2], offsets[2::2] = self.starts, self.ends
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.block.buffer)]
        gaps_and_spans = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return gaps_and_spans.take(np.arange(1, len(offsets), 2))

    def distinct(self) -> tuple[np.ndarray, pa.LargeBinaryArray]:
        """Dictionary-encode the spans, returning an index per span and the distinct values."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def packed(self) -> tuple[np.ndarray, np.ndarray]:
        """Pack each span's bytes and length into two uint64s, losslessly up to `PACKED_BYTES`."""
        buffer = self.block.buffer
        unaligned_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
        low = unaligned_view[self.starts] & _LOW_BYTES[np.minimum(self.lengths, 8)]
        high = (
            unaligned_view[self.starts + 8]
            & _LOW_BYTES[np.clip(self.lengths - 8, 0, 7)]
        )
        high |= np.minimum(self.lengths, 255).astype(np.uint64) << np.uint64(56)
        return low, high

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents, stable across blocks."""
        low, high = self.packed()
        hashes = mix64(mix64(low) ^ high)
        is_long = self.lengths > PACKED_BYTES
        long_spans = self[is_long]
        buffer = self.block.buffer
        hashes[is_long] = [
            xxhash.xxh3_64_intdigest(buffer[start:end])
            for start, end in zip(long_spans.starts.tolist(), long_spans.ends.tolist())
        ]
        return hashes
