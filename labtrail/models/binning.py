"""Quantile feature bins, computed once and shared by all models, folds and trees."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from labtrail.functions.literals import json_literal
from labtrail.models.training_set import TrainingSet
from labtrail.models.trees import Node, Tree
from labtrail.operators.frames import aggregate, derive
from labtrail.sources.layouts import STUDENT

BINS = 32
# Approximate number of students, sampled by key hash, used to compute the bin edges.
SAMPLE_STUDENTS = 10_000
# No edge is placed between values this close, so rounding error can't change a student's bin.
_RESOLUTION = 1e-6


@dataclass(frozen=True)
class Bins:
    """Ascending bin edges for each feature. A value equal to an edge falls in the lower bin."""

    edges: tuple[tuple[float, ...], ...]

    @classmethod
    def of(cls, training: TrainingSet, sample_students: int = SAMPLE_STUDENTS) -> Self:
        """Fit up to `BINS` roughly equal-frequency bins, with edges midway between adjacent values.

        The result is independent of labels, folds and the physical layout of the rows.
        """
        sample = training.rows.filter(
            f"pmod(xxhash64({STUDENT}), {training.students}L) < {int(sample_students)}"
        )
        exploded = sample.selectExpr("posexplode(feature_values) AS (feature, value)")
        quantized = derive(exploded, {"level": f"rint(value / {_RESOLUTION}D)"})
        window_spec = "PARTITION BY feature ORDER BY level"
        window_exprs = {
            "through": f"sum(tied) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
            "total": "sum(tied) OVER (PARTITION BY feature)",
            "next_level": f"lead(level) OVER ({window_spec})",
        }
        is_bin_end = f"through * {BINS} DIV total > (through - tied) * {BINS} DIV total"
        edges_df = (
            derive(
                aggregate(quantized, ["feature", "level"], {"tied": "count(*)"}),
                window_exprs,
            )
            .filter(f"{is_bin_end} AND next_level > level + 1 + abs(level) * 1e-9D")
            .selectExpr(
                "feature", f"(level / 2 + next_level / 2) * {_RESOLUTION}D AS edge"
            )
            .filter("abs(edge) < double('inf')")
        )
        edges = [[] for _ in training.features]
        for feature, edge in sorted(edges_df.collect()):
            edges[feature].append(edge)
        return cls(tuple(map(tuple, edges)))

    @property
    def numbers(self) -> str:
        """SQL expression that maps `feature_values` to zero-based bin indices by binary search."""
        strides = ", ".join(
            str(2**power) for power in reversed(range((BINS - 1).bit_length()))
        )
        step = "(bin, stride) -> IF(get(edges, bin + stride - 1) < value, bin + stride, bin)"
        search = f"(value, edges) -> aggregate(array({strides}), 0, {step})"
        edges = json_literal(self.edges, "array<array<double>>")
        return f"zip_with(feature_values, {edges}, {search})"

    def on_values(self, tree: Tree) -> Tree:
        """Convert a tree's split thresholds from bin indices to equivalent feature values."""

        def convert_split(split: Node) -> Node:
            return split._replace(
                threshold=self.edges[split.feature][int(split.threshold)]
            )

        return _map_splits(tree, convert_split)

    def on_bins(self, tree: Tree) -> Tree:
        """Invert `on_values`. Raises ValueError if the tree was fitted on different bins."""

        def convert_split(split: Node) -> Node:
            if split.threshold not in self.edges[split.feature]:
                raise ValueError(
                    "A model can only be continued on the students it began with."
                )
            return split._replace(
                threshold=self.edges[split.feature].index(split.threshold)
            )

        return _map_splits(tree, convert_split)


def _map_splits(tree: Tree, func: Callable[[Node], Node]) -> Tree:
    return {
        node_id: func(node) if node.is_split else node for node_id, node in tree.items()
    }
