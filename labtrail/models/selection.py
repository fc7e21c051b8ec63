"""Drop constant and redundant features, keeping those most correlated with the label."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from labtrail.models.moments import Moments

KEPT = "kept"
CONSTANT = "constant"
REDUNDANT = "redundant"
SELECTION_SCHEMA = (
    "feature STRING, feature_rank INT, label_correlation DOUBLE, status STRING,"
    " redundant_with STRING, pair_correlation DOUBLE"
)
_RANKING_DECIMALS = 6


class FeatureDecision(NamedTuple):
    """A feature's selection result. If redundant, it names the first correlated kept feature."""

    feature: str
    feature_rank: int
    label_correlation: float
    status: str
    redundant_with: str | None = None
    pair_correlation: float | None = None


def choose_features(
    matrix_df: DataFrame, features: Sequence[str], max_correlation: float = 0.95
) -> list[FeatureDecision]:
    """Select features greedily, in descending order of absolute correlation with the label.

    Ties are broken by name. A feature is redundant if its absolute Pearson correlation with an
    already selected feature exceeds `max_correlation`.
    """
    correlations = _correlation_matrix(matrix_df, len(features))
    label_corrs = correlations[-1].tolist()
    abs_label_corrs = [
        round(abs(correlation), _RANKING_DECIMALS) for correlation in label_corrs
    ]
    ranked_indices = sorted(
        range(len(features)), key=lambda idx: (-abs_label_corrs[idx], features[idx])
    )
    decisions, selected = [], []
    for rank, idx in enumerate(ranked_indices, 1):
        pair_corrs = correlations[idx].tolist()
        correlated_idx = next(
            (other for other in selected if abs(pair_corrs[other]) > max_correlation),
            None,
        )
        if not pair_corrs[idx]:
            outcome = (CONSTANT,)
        elif correlated_idx is not None:
            outcome = (REDUNDANT, features[correlated_idx], pair_corrs[correlated_idx])
        else:
            outcome = (KEPT,)
            selected.append(idx)
        decisions.append(
            FeatureDecision(features[idx], rank, label_corrs[idx], *outcome)
        )
    return decisions


def _correlation_matrix(matrix_df: DataFrame, num_features: int) -> np.ndarray:
    """Return the correlation matrix of the features and label (last). Constant columns get 0."""
    moments = Moments.of(matrix_df, "array_append(feature_values, double(label))")
    correlations = np.zeros((num_features + 1, num_features + 1))
    correlations[np.ix_(moments.places, moments.places)] = moments.correlations
    return correlations
