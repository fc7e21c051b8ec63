"""Branch-and-bound top-k search over vectors in columnar layout (BOND).

Dimensions are scanned in descending order of the anchor's absolute values. The contribution of the
remaining dimensions is bounded by their min and max in the block, so rows can be pruned long before
they are fully scored. Based on de Vries, Mamoulis, Nes and Kersten, "Efficient k-NN search on
vertically decomposed data" (2002).
"""

from collections.abc import Sequence

import numpy as np

# Number of dimensions scanned between pruning steps.
DIMENSIONS_PER_STEP = 8
# Sentinel for an open-ended score range. No score or bound comes near it.
UNBOUNDED = 2**62


class VerticalBlock:
    """Integer vectors stored as one array per dimension. Score ties are broken by row order."""

    def __init__(self, columns: np.ndarray):
        self.columns = columns
        self.ranges = np.stack([columns.min(axis=1), columns.max(axis=1)]).astype(
            np.int64
        )
        self.values_read = 0

    def best(
        self,
        anchor: np.ndarray,
        is_candidate: np.ndarray,
        score_ranges: Sequence[tuple[int, int]],
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top `k` candidate rows and their scores for each inclusive score range."""
        weights = anchor[: len(self.columns)]
        order = np.argsort(-np.abs(weights), kind="stable")[: np.count_nonzero(weights)]
        weights = weights[order]
        ranges = self.ranges[:, order]
        if np.abs(ranges * weights.astype(float)).max(axis=0).sum() >= UNBOUNDED:
            raise OverflowError(
                "These vectors are so large that a score may not fit in 64 bits."
            )
        # Suffix sums give the min and max contribution of the remaining dimensions.
        gain_bounds = np.cumsum(np.sort(ranges * weights, axis=0)[:, ::-1], axis=1)[
            :, ::-1
        ]

        rows = np.flatnonzero(is_candidate)
        scores = np.zeros(len(rows), np.int64)
        for i, (dimension, weight) in enumerate(zip(order, weights)):
            if i % DIMENSIONS_PER_STEP == 0:
                mask = _top_k_candidate_mask(
                    scores, *gain_bounds[:, i].tolist(), score_ranges, k
                )
                if not mask.all():
                    rows, scores = rows[mask], scores[mask]
                if not len(rows):
                    break
            scores += weight * self.columns[dimension].take(rows).astype(np.int64)
            self.values_read += len(rows)
        return [
            _top_k_in_range(rows, scores, *score_range, k)
            for score_range in score_ranges
        ]


def _top_k_candidate_mask(
    scores: np.ndarray,
    min_gain: int,
    max_gain: int,
    ranges: Sequence[tuple[int, int]],
    k: int,
) -> np.ndarray:
    """Flag rows that can still reach a score range's top `k`, given bounds on the remaining gain."""
    mask = np.zeros(len(scores), bool)
    for low, high in ranges:
        # Only rows guaranteed to finish within the range can be used to prune others.
        guaranteed = scores[(scores >= low - min_gain) & (scores <= high - max_gain)]
        if len(guaranteed) >= k:
            low = int(np.partition(guaranteed, -k)[-k]) + min_gain
        mask |= (scores >= low - max_gain) & (scores <= high - min_gain)
    return mask


def _top_k_in_range(
    rows: np.ndarray, scores: np.ndarray, low: int, high: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    in_range = np.flatnonzero((scores >= low) & (scores <= high))
    top_k = in_range[np.argsort(-scores[in_range], kind="stable")[:k]]
    return rows[top_k], scores[top_k]
