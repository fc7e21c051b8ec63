"""Cross-validate the models and report their metrics and feature importances."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame

from labtrail.evaluation.ranking import average_precision_by_fold, ranking_metrics
from labtrail.features.baselines import Baselines
from labtrail.features.students import build_features
from labtrail.functions.literals import double_literal, string_literal
from labtrail.models.blending import with_blend
from labtrail.models.boosting import boost, init_models
from labtrail.models.fold_model import FoldModel
from labtrail.models.settings import Settings
from labtrail.models.training_set import TrainingSet, assign_folds
from labtrail.models.trees import BoostedTrees, logistic, with_array_column
from labtrail.operators.frames import aggregate, local_table, aliased_columns, with_rank
from labtrail.session import balanced_scans
from labtrail.sources.layouts import STUDENT
from labtrail.storage.scratch import materialize


@dataclass(frozen=True)
class CrossValidation:
    """The per-fold models fitted on a training set."""

    training: TrainingSet
    settings: Settings
    models: tuple[FoldModel, ...]

    @cached_property
    def held_out_scores(self) -> DataFrame:
        """Each student's `label` and `fold`, each model's held-out probability, and the `blend`."""
        branches = {column: [] for column in self.settings.blend_weights}
        for slot, model in enumerate(self.models):
            branch = f"WHEN {model.fold} THEN {logistic(f'log_odds[{slot}]')}"
            branches[model.booster.column].append(branch)
        score_exprs = {
            name: f"CASE fold {' '.join(cases)} END" for name, cases in branches.items()
        }
        predict = partial(
            _held_out_log_odds, [(model.fold, model.trees) for model in self.models]
        )
        log_odds_df = with_array_column(
            self.training.rows, predict, "log_odds", beside=["fold"]
        )
        scores = log_odds_df.select(
            STUDENT, "label", "fold", *aliased_columns(score_exprs)
        )
        return materialize(with_blend(scores, self.settings.blend_weights))

    def report(self) -> DataFrame:
        """Return the blend's per-fold and pooled average precision, along with the class balance."""
        # The pooled row has the largest counts.
        class_balance_aggs = {
            "train_students": "max(students)",
            "positive_rate": "max(positives) / max(students)",
        }
        scores = self.held_out_scores.withColumnRenamed("blend", "score")
        return average_precision_by_fold(scores, class_balance_aggs)

    def metrics_by_fold(self) -> DataFrame:
        """Return held-out `ranking_metrics` per `fold` and `model`, including the `blend`."""
        columns = {booster.name: booster.column for booster in self.settings.boosters}
        map_entries = (
            f"{string_literal(name)}, {column}" for name, column in columns.items()
        )
        scores = self.held_out_scores.selectExpr(
            "fold",
            "label",
            f"explode(map({', '.join(map_entries)}, 'blend', blend)) AS (model, score)",
        )
        return ranking_metrics(
            scores, ["model", "fold"], largest_group=self.training.students
        )

    def model_comparison(self) -> DataFrame:
        """Return held-out metric means and standard deviations across folds, per model and blend."""
        metric_aggs = {
            f"{metric}_{suffix}": f"{function}({metric})"
            for metric in ("average_precision", "roc_auc")
            for suffix, function in (("mean", "avg"), ("std", "stddev_pop"))
        }
        return aggregate(self.metrics_by_fold(), ["model"], metric_aggs)

    def validation_curves(self) -> DataFrame:
        """Return held-out ROC-AUC by number of trees for models that use early stopping."""
        points = []
        for model in (model for model in self.models if model.booster.patience):
            name = model.booster.name
            max_trees = model.booster.trees
            best_num_trees = len(model.trees)
            for num_trees, auc in enumerate(model.curve, start=1):
                points.append(
                    (
                        name,
                        model.fold,
                        num_trees,
                        max_trees,
                        auc,
                        num_trees == best_num_trees,
                    )
                )
        return local_table(
            self.training.spark,
            points,
            "model STRING, fold INT, trees INT, tree_budget INT, roc_auc DOUBLE, is_best BOOLEAN",
        )

    def feature_importance(self) -> DataFrame:
        """Rank features by their share of the total split gain.

        `importance` is the blend-weighted mean share across fits with at least one split, and sums
        to 1. `importance_std` is the share's standard deviation across fits, and `fits_using`
        counts the fits that split on the feature.
        """
        features = self.training.features
        gain_shares = [
            (feature, model.booster.blend_weight, share)
            for model in self.models
            for feature, share in zip(features, model.trees.importances(len(features)))
        ]
        total_weight = sum(
            model.booster.blend_weight for model in self.models if model.trees.splits()
        )
        importance_df = aggregate(
            local_table(
                self.training.spark,
                gain_shares,
                "feature STRING, weight DOUBLE, share DOUBLE",
            ),
            ["feature"],
            {
                "importance": f"sum(weight * share) / {double_literal(total_weight or 1)}",
                "importance_std": "stddev_pop(share)",
                "fits_using": "count_if(share > 0)",
            },
        )
        return with_rank(importance_df, ["-importance", "feature"], "importance_rank")


def build_training_set(
    log: DataFrame, results: DataFrame, settings: Settings, as_of: datetime
) -> tuple[TrainingSet, Baselines]:
    """Build student features, labels and folds from a typed log, and also return its medians."""
    with balanced_scans(log.sparkSession):
        feature_table = build_features(log, as_of=as_of, extras=settings.extras)
    folds = assign_folds(feature_table.rows, results, settings.folds, settings.seed)
    return TrainingSet.of(feature_table.rows, folds), feature_table.baselines


def cross_validate(training: TrainingSet, settings: Settings) -> CrossValidation:
    """Fit every configured model for each fold."""
    models = init_models(
        training, list(product(settings.boosters, range(settings.folds)))
    )
    return CrossValidation(training, settings, boost(training, models, settings.seed))


def _held_out_log_odds(
    models: Sequence[tuple[int, BoostedTrees]], values: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Return each model's log-odds for students in its held-out fold, and NaN for all others."""
    log_odds = np.full((len(models), len(folds)), np.nan)
    indices_by_fold = {fold: np.flatnonzero(folds == fold) for fold, _ in models}
    values_by_fold = {
        fold: values.take(indices, axis=1) for fold, indices in indices_by_fold.items()
    }
    for slot, (fold, trees) in enumerate(models):
        log_odds[slot, indices_by_fold[fold]] = trees.log_odds(values_by_fold[fold])
    return log_odds
