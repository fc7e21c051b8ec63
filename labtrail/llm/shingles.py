"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures.

Probability Jaccard (Moulton and Jiang, 2018) extends the Jaccard index to weights, and equals it
when no shingle repeats. Two ProbMinHash signatures (Ertl, 2019) agree in each slot with exactly
that probability.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import xxhash

from labtrail.llm.blocks import TextBlock, mix64, lengths_to_offsets

# The SplitMix64 state increment: 2**64 divided by the golden ratio.
_RNG_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
# How many of an arrival's 64 random bits select its slot. The rest determine its time.
_SLOT_BITS = 24
# As shingles are pruned, the rest draw several arrivals per pass to keep vectorization efficient.
_ARRIVALS_PER_PASS = 2**15
_MAX_DRAWS = 128


class ShingleBag(NamedTuple):
    """One text's distinct shingles as sorted 64-bit hashes, with their occurrence counts."""

    hashes: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class Shingles:
    """The concatenated shingle bags of all texts in a block."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, width: int) -> Self:
        """Build all `width`-word shingles. A shorter text, even an empty one, is one shingle."""
        words = block.words()
        padding = np.maximum(width - words.per_text, 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            hashes *= _RNG_INCREMENT
            hashes += padded[shift : shift + len(hashes)]
        boundaries = np.cumsum(words.per_text + padding)[:-1, None]
        hashes = mix64(
            np.delete(hashes, (boundaries - np.arange(1, width)).ravel())
        ).view(np.int64)

        offsets = lengths_to_offsets(words.per_text + padding - width + 1)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.append(True, hashes[1:] != hashes[:-1])
        is_first[offsets[:-1]] = True
        first_indices = np.flatnonzero(is_first)
        weights = np.diff(first_indices, append=len(hashes)).astype(np.int32)
        return cls(
            hashes[first_indices], weights, np.searchsorted(first_indices, offsets)
        )

    def digests(self) -> list[bytes]:
        """Return a 128-bit hash of each bag."""
        return [
            xxhash.xxh3_128_digest(
                self.hashes[a:b].tobytes() + self.weights[a:b].tobytes()
            )
            for a, b in pairwise(self.offsets.tolist())
        ]

    def signatures(self, size: int) -> np.ndarray:
        """Return each text's signature: the earliest-arriving shingle in each of `size` slots.

        A shingle's arrivals are a Poisson process seeded by its hash, with its weight as the rate.
        Each arrival picks a random slot. A shingle is pruned once its time exceeds all of its
        text's slot minima, as it can't update any. In a long text most need only one arrival.
        """
        n_texts = len(self.offsets) - 1
        min_times = np.full(n_texts * size, np.inf)
        slot_hashes = np.zeros(n_texts * size, np.uint64)
        seeds = self.hashes.view(np.uint64)
        rates = self.weights.astype(np.float64)
        text_ids = np.repeat(np.arange(n_texts), np.diff(self.offsets))
        elapsed = np.zeros(len(seeds))
        total_draws = 0
        while len(seeds):
            n_draws = min(max(_ARRIVALS_PER_PASS // len(seeds), 1), _MAX_DRAWS)
            steps = np.arange(
                total_draws + 1, total_draws + n_draws + 1, dtype=np.uint64
            )[:, None]
            waits, slots = _draw_arrivals(seeds + _RNG_INCREMENT * steps, size)
            waits[0] += elapsed
            unscaled_times = np.cumsum(waits, axis=0) if n_draws > 1 else waits
            times = unscaled_times / rates
            slots = (slots + text_ids * size).ravel()
            np.minimum.at(min_times, slots, times.ravel())
            min_indices = np.flatnonzero(times.ravel() == min_times[slots])
            slot_hashes[slots[min_indices]] = seeds[min_indices % len(seeds)]

            cutoffs = min_times.reshape(n_texts, size).max(axis=1)
            active = np.flatnonzero(times[-1] < cutoffs[text_ids])
            seeds = seeds[active]
            rates = rates[active]
            text_ids = text_ids[active]
            elapsed = unscaled_times[-1][active]
            total_draws = total_draws + n_draws
        return slot_hashes.reshape(n_texts, size)

    def buckets(self, n_bands: int, slots_per_band: int) -> np.ndarray:
        """Return an LSH bucket key per text and band, hashing the band's index and its slots."""
        slots = self.signatures(n_bands * slots_per_band).reshape(
            -1, n_bands, slots_per_band
        )
        keys = np.arange(n_bands, dtype=np.uint64)
        for slot in range(slots_per_band):
            keys = mix64(keys * _RNG_INCREMENT + slots[:, :, slot])
        return keys.view(np.int64)


def probability_jaccard(first: ShingleBag, second: ShingleBag) -> float:
    """Return the sum over shared shingles i of 1 / sum_j max(x[j] / x[i], y[j] / y[i])."""
    indices = np.searchsorted(second.hashes[:-1], first.hashes)
    is_shared = second.hashes[indices] == first.hashes
    x = first.weights[is_shared]
    y = second.weights[indices[is_shared]]
    # After sorting by x / y, the maximum is the y term for earlier j and the x term otherwise.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = first.weights.sum() - (np.cumsum(x) - x)
    y_prefix_sum = second.weights.sum() - y.sum() + (np.cumsum(y) - y)
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


def _draw_arrivals(states: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Draw an exponential waiting time and a slot in [0, `size`) for each RNG state."""
    bits = mix64(states)
    uniform = ((bits >> np.uint64(_SLOT_BITS)).view(np.int64) + 0.5) / 2 ** (
        64 - _SLOT_BITS
    )
    return (
        -np.log(uniform),
        (bits.view(np.int64) & (2**_SLOT_BITS - 1)) * size >> _SLOT_BITS,
    )
