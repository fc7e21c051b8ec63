"""Decompose the ensemble's log-odds of passing into per-feature contributions.

Along a student's decision path, the change in value from each node to its child is attributed to
the split feature. These contributions plus the root value sum to the leaf value. Contributions are
fixed for each leaf, so they are precomputed and looked up by the leaf each student reaches.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from labtrail.features.students import unpivot_matrix
from labtrail.functions.literals import double_literal
from labtrail.models.ensemble import Ensemble, scoring_matrix
from labtrail.models.trees import (
    ROOT,
    Tree,
    children,
    assign_leaf_indices,
    with_array_column,
)
from labtrail.sources.layouts import STUDENT


def explain_log(ensemble: Ensemble, log: DataFrame, as_of: datetime) -> DataFrame:
    """Run `explain_scores` for the students in a typed log."""
    return explain_scores(ensemble, scoring_matrix(log, ensemble.features, as_of))


def explain_scores(ensemble: Ensemble, matrix: DataFrame) -> DataFrame:
    """Return one row per student and feature in a scoring matrix, with its `contribution`.

    A student's contributions plus the shared `base_value` sum to `log_odds`, the blend of each
    model's log-odds averaged across folds. `probability` is the ensemble's final prediction.
    """
    num_folds = ensemble.settings.folds
    forests = [
        (model.booster.blend_weight / num_folds, model.trees)
        for model in ensemble.models
    ]
    trees = [(weight, tree) for weight, forest in forests for tree in forest]
    contributions_df = with_array_column(
        matrix, partial(_feature_contributions, trees), "moves"
    )
    scores = ensemble.score(
        contributions_df.selectExpr("*", "feature_values AS values")
    )
    explained_df = scores.selectExpr(
        STUDENT, "values AS feature_values", "moves", "probability"
    )
    base_margin = sum(weight * forest.base_value for weight, forest in forests)
    base_value = double_literal(
        base_margin + sum(weight * tree[ROOT].value for weight, tree in trees)
    )
    return unpivot_matrix(explained_df, ensemble.features).selectExpr(
        STUDENT,
        "feature",
        "feature_value",
        "moves[feature_index] AS contribution",
        f"{base_value} AS base_value",
        f"{base_value} + element_at(moves, -1) AS log_odds",
        "probability",
    )


def _feature_contributions(
    trees: Sequence[tuple[float, Tree]], values: np.ndarray
) -> np.ndarray:
    """Sum weighted tree contributions by feature and student, appending a row of totals."""
    contributions = np.zeros(values.shape)
    for weight, tree in trees:
        by_leaf = dict(_leaf_contributions(tree, ROOT, Counter()))
        leaf_indices = assign_leaf_indices(tree, values, list(by_leaf)).astype(np.intp)
        for feature in set().union(*by_leaf.values()):
            contributions[feature] += np.take(
                [weight * deltas[feature] for deltas in by_leaf.values()], leaf_indices
            )
    return np.vstack([contributions, sum(contributions)])


def _leaf_contributions(
    tree: Tree, node_id: int, path_contributions: Counter
) -> Iterator[tuple[int, Counter]]:
    """Yield the ID of each leaf in a subtree, with the per-feature contributions along its path."""
    node = tree[node_id]
    if not node.is_split:
        yield node_id, path_contributions
        return
    for child_id in children(node_id):
        child_contributions = path_contributions.copy()
        child_contributions[node.feature] += tree[child_id].value - node.value
        yield from _leaf_contributions(tree, child_id, child_contributions)
