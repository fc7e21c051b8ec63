"""Histogram-based average precision estimates for score tables too large to sort."""

import numpy as np
from pyspark.sql import DataFrame

from labtrail.evaluation.ranking import ranking_metrics
from labtrail.operators.frames import aggregate, derive, local_table

_SCHEMA = (
    "students BIGINT, positives BIGINT, average_precision DOUBLE, error_bound DOUBLE"
)


def estimate_average_precision(
    scores: DataFrame, tolerance: float = 0.005, num_bins: int = 2**14
) -> DataFrame:
    """Return one row with `students`, `positives`, `average_precision` and its `error_bound`.

    A single pass counts students and positives in equal-width `score` bins between 0 and 1. Only
    the order within each bin is lost, so the best and worst orderings are guaranteed to bound the
    true value. Falls back to the exact computation if scores are so tightly clustered that the
    error bound exceeds `tolerance`.
    """
    histogram = aggregate(
        derive(scores, {"bin": f"width_bucket(score, 0, 1, {int(num_bins)})"}),
        ["bin"],
        {
            "size": "count(*)",
            "hits": "sum(label)",
            "is_tied": "min(score) <=> max(score)",
        },
    )
    bins_desc = histogram.toArrow().sort_by([("bin", "descending")])
    counts, positives, is_tied = (
        bins_desc[name].to_numpy() for name in ("size", "hits", "is_tied")
    )
    lower, upper = _average_precision_bounds(counts, positives, is_tied)
    if (upper - lower) / 2 > tolerance:
        return derive(ranking_metrics(scores), {"error_bound": "0D"}).drop("roc_auc")
    estimate = (
        int(counts.sum()),
        int(positives.sum()),
        (lower + upper) / 2,
        (upper - lower) / 2,
    )
    return local_table(scores.sparkSession, [estimate], _SCHEMA)


def _average_precision_bounds(
    counts: np.ndarray, positives: np.ndarray, is_tied: np.ndarray
) -> tuple[float, float]:
    """Return lower and upper bounds on average precision, given bins in descending score order."""
    has_positives = positives > 0
    selected = counts.cumsum()[has_positives]
    true_positives = positives.cumsum()[has_positives]
    counts, positives, is_tied = (
        counts[has_positives],
        positives[has_positives],
        is_tied[has_positives],
    )
    worst_case_precision = (true_positives - positives + 1) / (selected - positives + 1)
    best_case_precision = true_positives / (selected - counts + positives)
    lower, upper = (
        float(
            positives
            @ np.where(is_tied, true_positives / selected, precision)
            / max(positives.sum(), 1)
        )
        for precision in (worst_case_precision, best_case_precision)
    )
    return lower, upper
