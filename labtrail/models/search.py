"""Tune a boosted classifier's hyperparameters with a cross-validated grid search."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame

from labtrail.models.cross_validation import cross_validate
from labtrail.models.settings import Booster, Settings
from labtrail.models.training_set import TrainingSet
from labtrail.operators.frames import derive, local_table, with_global_aggregates

_FIT_COLUMNS = (
    "model STRING, max_depth INT, min_split_gain DOUBLE, fold INT, tree_budget INT, trees INT,"
    " splits BIGINT, smallest_gain DOUBLE"
)
# A fixed summation order ensures that identical fold scores give bit-identical means.
_ALL_FOLDS_WINDOW = "PARTITION BY model ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def search_settings(
    training: TrainingSet,
    booster: Booster,
    settings: Settings,
    depths: Sequence[int],
    split_gains: Sequence[float],
) -> DataFrame:
    """Return the model size and average precision for each depth, minimum split gain and fold.

    `is_best` marks the combination with the highest `fold_mean`. Ties go to the simplest model:
    the lowest depth, then the highest minimum split gain.
    """
    grid = tuple(
        replace(
            booster, name=f"candidate_{idx}", depth=depth, min_split_gain=float(gain)
        )
        for idx, (depth, gain) in enumerate(dict.fromkeys(product(depths, split_gains)))
    )
    cv_result = cross_validate(training, replace(settings, boosters=grid))
    fit_stats = []
    for model in cv_result.models:
        num_trees = len(model.trees)
        gains = [split.gain for split in model.trees.splits()]
        fit_key = (
            model.booster.name,
            model.booster.depth,
            model.booster.min_split_gain,
            model.fold,
        )
        fit_stats.append(
            (*fit_key, booster.trees, num_trees, len(gains), min(gains, default=None))
        )

    fit_stats = local_table(training.spark, fit_stats, _FIT_COLUMNS)
    metrics_df = fit_stats.join(cv_result.metrics_by_fold(), ["model", "fold"], "left")
    metrics_df = derive(
        metrics_df, {"fold_mean": f"avg(average_precision) OVER ({_ALL_FOLDS_WINDOW})"}
    )
    best_model_expr = "max_by(model, struct(fold_mean, -max_depth, min_split_gain))"
    return with_global_aggregates(metrics_df, {"best": best_model_expr}).selectExpr(
        "max_depth",
        "min_split_gain",
        "fold",
        "coalesce(students, 0) AS students",
        "coalesce(positives, 0) AS positives",
        *fit_stats.columns[4:],
        "average_precision",
        "fold_mean",
        "model = best AS is_best",
    )
