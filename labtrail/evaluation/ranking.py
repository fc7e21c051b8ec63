"""Exact ranking metrics for a DataFrame with a `score` and a 0/1 `label`.

Rows with tied scores share one threshold. Spark's built-in `areaUnderPR` uses trapezoidal
integration over binned scores, which is not the same as average precision.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from labtrail.operators.frames import (
    aggregate,
    derive,
    aliased_columns,
    with_global_aggregates,
)
from labtrail.operators.groups import Groups, get_skew_threshold, apply_per_group
from labtrail.operators.scans import POSITION, RunningSum
from labtrail.storage.scratch import materialize

_WEIGHTED_PRECISION_SUM = "sum(tied_positives * (true_positives / selected))"
# Doubling keeps the concordant pair count integer-valued, so equal AUCs compare exactly equal.
_CONCORDANT_PAIRS_DOUBLED = (
    "sum(double(tied - tied_positives) * (2 * true_positives - tied_positives))"
)
_TOTAL_PAIRS = "(double(sum(tied_positives)) * sum(tied - tied_positives))"

_METRICS = {
    "students": "sum(tied)",
    "positives": "sum(tied_positives)",
    "average_precision": f"coalesce(try_divide({_WEIGHTED_PRECISION_SUM}, sum(tied_positives)), 0)",
    "roc_auc": f"try_divide({_CONCORDANT_PAIRS_DOUBLED}, 2 * {_TOTAL_PAIRS})",
}


def ranking_metrics(
    scores: DataFrame,
    by: Sequence[str] = (),
    weight: str = "1",
    largest_group: int | None = None,
) -> DataFrame:
    """Compute `students`, `positives`, `average_precision` and `roc_auc` for each `by` group.

    Average precision is 0 if there are no positives, and ROC-AUC is null unless both classes are
    present. `weight` is a SQL expression for the number of students each row represents. Pass
    `largest_group`, an upper bound on rows per group, to allow skipping skew detection.
    """
    return _aggregate_over_thresholds(
        scores, by, weight, lambda g: g.aggregate(_METRICS), largest_group
    )


def precision_recall_curve(scores: DataFrame) -> DataFrame:
    """Return precision and recall at each distinct score threshold, ranked highest first."""
    scores = materialize(scores.select("score", "label"))
    num_positives = scores.filter("label = 1").count()
    columns = {
        "threshold_rank": POSITION,
        "threshold": "score",
        "selected": "selected",
        "true_positives": "true_positives",
        "precision_at": "true_positives / selected",
        "recall_at": f"true_positives / {max(num_positives, 1)}",
    }
    return _aggregate_over_thresholds(
        scores, (), "1", lambda g: g.rows.select(*aliased_columns(columns))
    )


def average_precision_by_fold(
    scores: DataFrame, extra_aggregates: Mapping[str, str] | None = None
) -> DataFrame:
    """Return average precision per `fold`, with the pooled value and cross-fold mean and stddev.

    `extra_aggregates` adds SQL aggregates over the metric rows, including the pooled row, whose
    `fold` is null.
    """
    fold_and_pooled_scores = scores.selectExpr(
        "explode(array(fold, NULL)) AS fold", "score", "label"
    )
    metrics = ranking_metrics(fold_and_pooled_scores, ["fold"]).drop("roc_auc")
    fold_ap_expr = "IF(fold IS NULL, NULL, average_precision)"
    summary = {
        **(extra_aggregates or {}),
        "pooled_average_precision": "max(IF(fold IS NULL, average_precision, NULL))",
        "fold_mean": f"avg({fold_ap_expr})",
        "fold_std": f"stddev_pop({fold_ap_expr})",
    }
    return with_global_aggregates(metrics, summary).filter("fold IS NOT NULL")


def _aggregate_over_thresholds(
    scores: DataFrame,
    by: Sequence[str],
    weight: str,
    finalize: Callable[[Groups], DataFrame],
    largest_group: int | None = None,
) -> DataFrame:
    """Count the students at or above each distinct score per group, then apply `finalize`."""
    counts = {"tied": f"sum({weight})", "tied_positives": f"sum(label * {weight})"}
    thresholds = derive(
        aggregate(scores, [*by, "score"], counts), {"_descending": "-score"}
    )
    running_sums = {
        "selected": RunningSum("tied"),
        "true_positives": RunningSum("tied_positives"),
    }

    def compute(groups: Groups) -> DataFrame:
        return finalize(groups.ordered(["_descending"]).scan(running_sums))

    within_skew_threshold = (
        largest_group is not None
        and largest_group <= get_skew_threshold(scores.sparkSession)
    )
    if within_skew_threshold:
        return apply_per_group(thresholds, by, compute, largest_group)
    return apply_per_group(materialize(thresholds) if by else thresholds, by, compute)
