"""Data structures and scoring for fitted trees.

A single model's trees are embedded in the query plan as a literal and traversed by a fixed SQL
expression. Multiple models are scored in batches with vectorized operations. In both cases, plan
depth is independent of the number of trees and no shuffle is needed.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from labtrail.functions.literals import double_literal, json_literal
from labtrail.operators.batches import prepare_workers
from labtrail.operators.frames import derive

ROOT = 1
# Schema of the `as_scoring_nodes` output. `left` is the array index of a split's left child.
TREE_NODES_TYPE = "array<array<struct<number: int, value: double, feature: int, threshold: double, left: int>>>"


class Node(NamedTuple):
    """A tree node with the count and weighted sums of the sampled students that reach it.

    `value` is its log-odds contribution as a leaf. `feature` is an index into `feature_values`.
    A split sends a row to its left child if that feature is at most `threshold`.
    """

    students: int
    gradient_sum: float
    hessian_sum: float
    value: float = 0.0
    feature: int | None = None
    threshold: float | None = None
    gain: float | None = None

    @property
    def is_split(self) -> bool:
        """Whether the node has children."""
        return self.feature is not None


# Nodes keyed by ID, starting at `ROOT`.
Tree = dict[int, Node]


def children(node_id: int) -> tuple[int, int]:
    """Return the IDs of a node's left and right children."""
    return 2 * node_id, 2 * node_id + 1


@dataclass(frozen=True)
class BoostedTrees:
    """A classifier whose log-odds are `base_value` plus one leaf value from each tree."""

    base_value: float
    trees: tuple[Tree, ...] = ()

    def __len__(self) -> int:
        return len(self.trees)

    def __iter__(self):
        return iter(self.trees)

    def first(self, num_trees: int) -> Self:
        """Return a copy truncated to the first `num_trees` trees."""
        return replace(self, trees=self.trees[:num_trees])

    def extended(self, trees: Iterable[Tree]) -> Self:
        """Return a copy with `trees` appended."""
        return replace(self, trees=(*self.trees, *trees))

    def splits(self) -> list[Node]:
        """Return the split nodes of all trees."""
        return [node for tree in self for node in tree.values() if node.is_split]

    def importances(self, num_features: int) -> list[float]:
        """Return each feature's fraction of the total split gain, or all zeros without splits."""
        gains = [0.0] * num_features
        for split in self.splits():
            gains[split.feature] += split.gain
        total = sum(gains) or 1.0
        return [gain / total for gain in gains]

    @property
    def probability(self) -> str:
        """The SQL expression for the probability of label 1, given `feature_values`."""
        base_expr = double_literal(self.base_value)
        return logistic(
            add_leaf_values(base_expr, self._routes, "feature_values", self._depth)
        )

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Compute the log-odds of label 1 from `values` of shape (features, students)."""
        margins = np.full(values.shape[1], float(self.base_value))
        for tree in self:
            leaf_indices = assign_leaf_indices(tree, values, list(tree))
            margins += np.array([node.value for node in tree.values()]).take(
                leaf_indices
            )
        return margins

    def with_probability(self, matrix_df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the probability of label 1."""
        return derive(matrix_df, {output_col: self.probability})

    @property
    def _routes(self) -> str:
        return json_literal(as_scoring_nodes(self), TREE_NODES_TYPE)

    @property
    def _depth(self) -> int:
        return max(map(max, self), default=ROOT).bit_length() - 1


def with_log_odds(
    matrix_df: DataFrame, models: Sequence[BoostedTrees], output_col: str
) -> DataFrame:
    """Add an array column with each model's log-odds for `feature_values`."""
    return with_array_column(
        matrix_df,
        lambda values: np.stack([m.log_odds(values) for m in models]),
        output_col,
    )


def with_array_column(
    matrix_df: DataFrame,
    func: Callable[..., np.ndarray],
    output_col: str,
    beside: Sequence[str] = (),
) -> DataFrame:
    """Add an array column by applying `func` to `feature_values` in an Arrow UDF.

    `func` takes and returns a matrix with one column per student. The columns named in `beside`
    are passed to it as additional arguments.
    """
    prepare_workers(matrix_df.sparkSession)

    def apply_func(feature_values: pa.Array, *extra_cols: pa.Array) -> pa.Array:
        values = (
            feature_values.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(feature_values), -1)
        )
        result = func(np.ascontiguousarray(values.T), *map(np.asarray, extra_cols))
        return pa.ListArray.from_arrays(
            np.arange(len(feature_values) + 1) * len(result), result.T.ravel()
        )

    return matrix_df.withColumn(
        output_col, arrow_udf(apply_func, "array<double>")("feature_values", *beside)
    )


def logistic(log_odds: str) -> str:
    """Build a SQL expression that converts log-odds to a probability."""
    return f"(1 / (1 + exp(-{log_odds})))"


def add_leaf_values(
    base_expr: str, trees_expr: str, values_expr: str, depth: int
) -> str:
    """Build SQL that adds each tree's leaf value to `base_expr`, always in tree order."""
    leaf_expr = _leaf_sql("tree", values_expr, depth)
    return f"aggregate({trees_expr}, {base_expr}, (total, tree) -> total + {leaf_expr}.value)"


def assign_leaf_indices(
    tree: Tree, values: np.ndarray, leaf_ids: Sequence[int]
) -> np.ndarray:
    """Return the index of each student's leaf in `leaf_ids`, or `len(leaf_ids)` if not listed.

    `values` has shape (features, students).
    """
    index_type = np.min_scalar_type(len(leaf_ids)).type
    index_by_id = {node_id: idx for idx, node_id in enumerate(leaf_ids)}
    leaf_indices = {}
    for node_id, node in sorted(tree.items(), reverse=True):
        if node.is_split:
            left, right = map(leaf_indices.pop, children(node_id))
            left_mask = (values[node.feature] <= node.threshold).view(np.uint8)
            leaf_indices[node_id] = right ^ (left ^ right) * left_mask
        else:
            leaf_indices[node_id] = index_type(index_by_id.get(node_id, len(leaf_ids)))
    return np.broadcast_to(leaf_indices[ROOT], values.shape[1])


def as_scoring_nodes(trees: Iterable[Tree]) -> list[list[dict]]:
    """Return the node fields needed for scoring, as JSON records matching `TREE_NODES_TYPE`."""
    scoring_nodes = []
    for tree in trees:
        index_by_id = {node_id: idx for idx, node_id in enumerate(sorted(tree))}
        scoring_nodes.append(
            [
                (
                    {
                        "feature": node.feature,
                        "threshold": node.threshold,
                        "left": index_by_id[2 * node_id],
                    }
                    if node.is_split
                    else {"number": node_id, "value": node.value}
                )
                for node_id, node in sorted(tree.items())
            ]
        )
    return scoring_nodes


def as_records(trees: Iterable[Tree]) -> list[list[dict]]:
    """Serialize trees to JSON-compatible records, including all node fields."""
    return [
        [{"node": n, **node._asdict()} for n, node in sorted(tree.items())]
        for tree in trees
    ]


def from_records(records: Sequence[Sequence[dict]]) -> tuple[Tree, ...]:
    """Deserialize trees from the output of `as_records`."""
    return tuple(
        {node["node"]: Node(*(node[name] for name in Node._fields)) for node in tree}
        for tree in records
    )


def _leaf_sql(tree_expr: str, values_expr: str, depth: int) -> str:
    child_expr = f"{tree_expr}[node.left + IF({values_expr}[node.feature] <= node.threshold, 0, 1)]"
    step_expr = f"(node, level) -> IF(node.left IS NULL, node, {child_expr})"
    return f"aggregate(array_repeat(0, {depth}), {tree_expr}[0], {step_expr})"
