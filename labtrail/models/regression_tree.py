"""Histogram-based, level-wise split finding for one boosting iteration.

Each node takes the split with the highest unregularized Newton gain. This matches MLlib's
regression tree with targets -g / h and weights h, as a parity test verifies. MLlib scans the data
separately for every tree, whereas here any number of trees share one pass per level. Only the
smaller child of a split is aggregated; its sibling's histogram is derived by subtraction from the
parent's.

Each node's candidate features are sampled with Spark's JVM sampler, which has no Python wrapper
and may change between Spark minor versions.
"""

import json
import math
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from labtrail.models.histograms import (
    BinnedRows,
    Derivatives,
    HistogramSource,
    HistogramRequest,
)
from labtrail.models.settings import Booster
from labtrail.models.trees import ROOT, Node, Tree, children

# Splits whose scores are within this relative tolerance are tied, and the first one is chosen.
# This makes the result independent of floating-point summation order.
_ROUNDING_TOLERANCE = 1e-12
_SAMPLE_CACHE_SIZE = 4096

# A tree's histograms, keyed by node ID.
Histograms = dict[int, np.ndarray]


class TreeLearner:
    """Fits one booster's trees on rows with `features` binned features each."""

    def __init__(self, spark: SparkSession, booster: Booster, features: int):
        self.booster, self._features = booster, features
        seen = max(1, math.ceil(booster.feature_share * features))
        self._draw = lru_cache(_SAMPLE_CACHE_SIZE)(
            _FeatureSampler(spark, features, seen).draw
        )

    def fit(self, data: DataFrame | Histograms, seed: int) -> Tree:
        """Fit an unpruned tree on rows with `bins`, a `target` and a positive `weight`.

        Takes one pass over the data per level, or none if `data` holds precomputed histograms from
        `gather_histograms`. `seed` controls the per-node feature sampling.
        """
        if isinstance(data, DataFrame):
            derivatives_df = data.selectExpr(
                "bins", "double(-target * weight)", "double(weight)"
            )
            source = HistogramSource(
                derivatives_df,
                _read_weighted_rows,
                self._features,
                derivatives_df.rdd.getNumPartitions(),
            )
            (data,) = gather_histograms(source, {0: (self, seed)}).values()
        return self.grown(data, seed)

    def grown(self, histograms: Histograms, seed: int) -> Tree:
        """Build the tree as deep as the available histograms allow."""
        tree, frontier, draw_counter = (
            {ROOT: _node_from_sums(histograms[ROOT][:, 0].sum(axis=1))},
            [ROOT],
            count(),
        )
        while frontier := [node_id for node_id in frontier if node_id in histograms]:
            child_ids = []
            for node_id in frontier:
                features = self._draw(seed, next(draw_counter))
                if split := self._best_split(histograms[node_id][:, features]):
                    feature_idx, split_bin, *child_nodes = split
                    tree[node_id] = tree[node_id]._replace(
                        feature=features[feature_idx], threshold=split_bin
                    )
                    tree.update(zip(children(node_id), child_nodes))
                    child_ids += children(node_id)
            frontier = child_ids[::-1]
        return tree

    def _best_split(self, histogram: np.ndarray) -> tuple[int, int, Node, Node] | None:
        """Return the best split's feature index, last left bin and children, or None if no gain."""
        cumulative = histogram.cumsum(axis=2)
        child_sums = (
            cumulative[:, :, :-1],
            cumulative[:, :, -1:] - cumulative[:, :, :-1],
        )
        min_rows = max(1, self.booster.min_leaf_rows)
        # Splits are ranked without regularization, so exclude leaves that L2 would shrink heavily.
        min_hessian = max(
            self.booster.min_child_hessian, self.booster.l2, np.finfo(float).tiny
        )
        scores = 0
        for counts, gradients, hessians in child_sums:
            is_valid = (counts >= min_rows) & (hessians >= min_hessian)
            default_scores = counts - np.inf
            scores = scores + np.divide(
                gradients**2, hessians, out=default_scores, where=is_valid
            )
        best_score, (_, gradient, hessian) = (
            scores.max() * (1 - _ROUNDING_TOLERANCE),
            cumulative[:, 0, -1],
        )
        if not best_score > 0 or best_score * hessian <= gradient**2:
            return None
        feature_idx, split_bin = divmod(
            int(np.argmax(scores >= best_score)), scores.shape[1]
        )
        return (
            feature_idx,
            split_bin,
            *(_node_from_sums(sums[:, feature_idx, split_bin]) for sums in child_sums),
        )


def gather_histograms(
    source: HistogramSource, learners: Mapping[int, tuple[TreeLearner, int]]
) -> dict[int, Histograms]:
    """Compute the histograms to `fit` one tree per (learner, seed) pair, in one pass per level."""
    histograms = source.histograms(
        dict.fromkeys(learners, HistogramRequest({ROOT: Node(0, 0.0, 0.0)}, [ROOT]))
    )
    for level in count(1):
        requests = {}
        for key, (learner, seed) in learners.items():
            tree = (
                learner.grown(histograms[key], seed)
                if level < learner.booster.depth
                else {}
            )
            split_ids = (
                n
                for n, node in tree.items()
                if node.is_split and n.bit_length() == level
            )
            if smaller_children := [
                min(children(n), key=lambda child: tree[child].students)
                for n in split_ids
            ]:
                requests[key] = HistogramRequest(tree, smaller_children)
        if not requests:
            return histograms
        for key, level_histograms in source.histograms(requests).items():
            for node_id, histogram in level_histograms.items():
                sibling = histograms[key][node_id // 2] - histogram
                # Zero out empty bins, where subtraction can leave floating-point residue.
                histograms[key] |= {
                    node_id: histogram,
                    node_id ^ 1: sibling * (sibling[0] > 0),
                }


class _FeatureSampler:
    """Samples `seen` of the `features` for each node, matching MLlib for the same seed."""

    def __init__(self, spark: SparkSession, features: int, seen: int):
        jvm = spark.sparkContext._jvm
        self._features = features
        self._seen = seen
        self._random = jvm.java.util.Random
        self._as_text = jvm.java.util.Arrays.toString
        self._sample = (
            jvm.org.apache.spark.util.random.SamplingUtils.reservoirSampleAndCount
        )
        self._all = getattr(jvm, "scala.collection.immutable.Range$Exclusive")(
            0, features, 1
        )
        self._whole = getattr(getattr(jvm, "scala.reflect.ClassTag$"), "MODULE$").Int()
        self._streams = lru_cache(_SAMPLE_CACHE_SIZE)(
            lambda seed: (self._random(seed), [])
        )

    def draw(self, seed: int, draw_idx: int) -> list[int]:
        """Sample a node's feature indices. `draw_idx` counts the earlier draws in the same tree."""
        if self._seen >= self._features:
            return list(range(self._features))
        rng, node_seeds = self._streams(seed)
        while len(node_seeds) <= draw_idx:
            node_seeds.append(rng.nextLong())
        sample = self._sample(
            self._all.iterator(), self._seen, node_seeds[draw_idx], self._whole
        )
        return json.loads(self._as_text(sample._1()))


def _read_weighted_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[BinnedRows]:
    def to_binned_rows(bins: pa.Array, *derivatives: pa.Array) -> BinnedRows:
        grad_hess = np.stack([column.to_numpy() for column in derivatives])
        bins_by_feature = (
            bins.flatten()
            .to_numpy()
            .reshape(len(bins), -1)
            .T.astype(np.uint8, order="C")
        )
        return BinnedRows(
            bins_by_feature, lambda _, rows: Derivatives(rows, *grad_hess[:, rows])
        )

    return (to_binned_rows(*batch.columns) for batch in filter(len, batches))


def _node_from_sums(sums: np.ndarray) -> Node:
    num_students, gradient_sum, hessian_sum = sums.tolist()
    return Node(round(num_students), gradient_sum, hessian_sum)
