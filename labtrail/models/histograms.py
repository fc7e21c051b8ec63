"""Build histograms by tree node, feature and bin for multiple trees in a single scan.

Each task aggregates its own partition, and the partial histograms are summed per tree. The amount
of data collected to the driver depends on the number of trees and features, not on the row count.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labtrail.models.binning import BINS
from labtrail.models.trees import Tree, assign_leaf_indices
from labtrail.operators.batches import Columns, map_batches
from labtrail.storage.scratch import get_broadcast_limit

# A histogram holds the row count, gradient sum and Hessian sum for each feature and bin.
_NUM_STATISTICS = 3
_SCHEMA = "tree int, sums binary"


class Derivatives(NamedTuple):
    """Indices of the rows sampled for a tree, with their weighted gradients and Hessians."""

    rows: np.ndarray
    gradients: np.ndarray
    hessians: np.ndarray


class BinnedRows(NamedTuple):
    """A block's `bins` by feature, and a `derivatives` function taking a tree key and row indices."""

    bins: np.ndarray
    derivatives: Callable[[int, np.ndarray], Derivatives]


class HistogramRequest(NamedTuple):
    """A partially grown tree that splits on bin indices, and the leaves to build histograms for."""

    tree: Tree
    leaves: Sequence[int]


@dataclass(frozen=True)
class HistogramSource:
    """A table with roughly `tasks` partitions, and a `read` function that decodes one partition."""

    table: DataFrame
    read: Callable[[Iterator[pa.RecordBatch]], Iterator[BinnedRows]]
    features: int
    tasks: int

    def histograms(
        self, requests: Mapping[int, HistogramRequest]
    ) -> dict[int, dict[int, np.ndarray]]:
        """Compute the histogram of each requested leaf, indexed by tree key and node ID."""
        shape = (_NUM_STATISTICS, self.features, BINS)
        totals = {
            key: np.zeros((len(request.leaves), *shape))
            for key, request in requests.items()
        }
        partials_df = map_batches(
            self.table, partial(_partial_histograms, self.read, requests), _SCHEMA
        )
        estimated_bytes = self.tasks * sum(sums.nbytes for sums in totals.values())
        if estimated_bytes > get_broadcast_limit(self.table.sparkSession):
            # Sum in a fixed order so that results are bit-for-bit reproducible across runs.
            partials_df = partials_df.selectExpr("*", "spark_partition_id() AS task")
            partials_df = partials_df.repartition(
                min(self.tasks, len(requests)), "tree"
            )
            partials_df = map_batches(
                partials_df.sortWithinPartitions("task"), _merge_histograms, _SCHEMA
            )
        for key, sums in _sum_histograms(partials_df.toArrow().to_batches()).items():
            totals[key] = sums.reshape(-1, *shape)
        return {
            key: dict(zip(requests[key].leaves, sums)) for key, sums in totals.items()
        }


class _FeatureBundle(NamedTuple):
    """A group of `features` with their bin counts, and each row's joint bin index."""

    features: dict[int, int]
    combinations: np.ndarray


def _partial_histograms(
    read: Callable,
    requests: Mapping[int, HistogramRequest],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    totals = {}
    for bins, compute_derivatives in read(batches):
        bundles = _bundle_features(bins)
        for key, (tree, leaves) in requests.items():
            leaf_indices = assign_leaf_indices(tree, bins, leaves)
            derivatives = compute_derivatives(
                key, np.flatnonzero(leaf_indices < len(leaves))
            )
            sums = _block_histograms(
                bundles, derivatives, leaf_indices[derivatives.rows], len(leaves)
            )
            totals[key] = totals.get(key, 0) + sums
    return _as_rows(totals)


def _bundle_features(bins: np.ndarray) -> list[_FeatureBundle]:
    """Bundle features in pairs (or more with few bins) to aggregate them for the cost of one."""
    bin_counts = (bins.max(axis=1).astype(int) + 1).tolist()
    groups = []
    for feature, num_bins in sorted(
        enumerate(bin_counts), key=itemgetter(1), reverse=True
    ):
        groups_with_capacity = (
            group for group in groups if math.prod(group.values()) * num_bins <= BINS**2
        )
        if (group := next(groups_with_capacity, None)) is None:
            groups.append(group := {})
        group[feature] = num_bins
    bundles = [
        _FeatureBundle(group, np.zeros(bins.shape[1], np.uint16)) for group in groups
    ]
    for features, joint_bins in bundles:
        for feature, num_bins in features.items():
            joint_bins *= num_bins
            joint_bins += bins[feature]
    return bundles


def _block_histograms(
    bundles: Sequence[_FeatureBundle],
    derivatives: Derivatives,
    leaf_indices: np.ndarray,
    num_leaves: int,
) -> np.ndarray:
    """Compute per-leaf histograms for one block of rows."""
    num_cells = num_leaves * BINS**2
    leaf_offsets = leaf_indices.astype(np.intp) * BINS**2
    sums = np.zeros(
        (
            _NUM_STATISTICS,
            num_leaves,
            sum(len(bundle.features) for bundle in bundles),
            BINS,
        )
    )
    cell_indices = np.empty_like(leaf_offsets)
    # Pack gradients and Hessians into complex numbers to accumulate both in one operation.
    packed_derivatives = derivatives.gradients + 1j * derivatives.hessians
    for features, joint_bins in bundles:
        np.add(leaf_offsets, joint_bins.take(derivatives.rows), out=cell_indices)
        np.add.at(
            totals := np.zeros(num_cells, complex), cell_indices, packed_derivatives
        )
        joint_histogram = np.array(
            [np.bincount(cell_indices, minlength=num_cells), totals.real, totals.imag]
        )
        remaining = joint_histogram.reshape(_NUM_STATISTICS, num_leaves, -1)[
            :, :, : math.prod(features.values())
        ]
        for feature, num_bins in features.items():
            remaining = remaining.reshape(_NUM_STATISTICS, num_leaves, num_bins, -1)
            sums[:, :, feature, :num_bins] = np.einsum("slab->sla", remaining)
            remaining = np.einsum("slab->slb", remaining)
    return sums.swapaxes(0, 1)


def _merge_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    return _as_rows(_sum_histograms(batches))


def _sum_histograms(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    totals = {}
    for batch in batches:
        for key, sums in zip(batch["tree"].to_pylist(), batch["sums"]):
            totals[key] = totals.get(key, 0) + np.frombuffer(sums.as_buffer())
    return totals


def _as_rows(totals: Mapping[int, np.ndarray]) -> Iterator[Columns]:
    return ({"tree": [key], "sums": [sums.tobytes()]} for key, sums in totals.items())
