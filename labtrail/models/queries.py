"""Training and scoring queries over a data folder.

Each query that fits models takes `settings`, such as `STANDARD.with_budget(trees=200, rate=0.05)`.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from labtrail.concurrency import run_concurrently
from labtrail.features.extras import DERIVED_FEATURES
from labtrail.features.queries import AS_OF
from labtrail.features.students import (
    unpivot_matrix,
    to_feature_matrix,
    get_feature_names,
    list_model_features,
    build_student_features,
)
from labtrail.functions.literals import json_literal, quote_identifier
from labtrail.models import selection, training_set
from labtrail.models.calibration import IsotonicCalibration
from labtrail.models.components import PrincipalComponents
from labtrail.models.cross_validation import (
    CrossValidation,
    build_training_set,
    cross_validate,
)
from labtrail.models.explanation import explain_log
from labtrail.models.search import search_settings
from labtrail.models.settings import EXPLORATORY, LOW_PATIENCE, STANDARD, Settings
from labtrail.models.training_set import TrainingSet, assign_folds, with_labels
from labtrail.operators.frames import derive, local_table, union_tagged
from labtrail.sources.folder import COHORTS, DataFolder
from labtrail.sources.layouts import STUDENT
from labtrail.storage.scratch import materialize, measure, new_scratch_path
from labtrail.storage.versions import replace_table


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the train and test cohort sizes and the training pass rate."""
    data = DataFolder(spark, folder)
    return training_set.class_balance(
        data.log("train"), data.log("test"), data.results()
    )


def stratified_folds(
    spark: SparkSession, folder: str, settings: Settings = STANDARD
) -> DataFrame:
    """Label the training students and assign them to stratified folds (seven by default)."""
    data = DataFolder(spark, folder)
    return assign_folds(data.log(), data.results(), settings.folds, settings.seed)


def training_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training feature matrix in long format, with the student's label on each row."""
    data = DataFolder(spark, folder)
    features_df = build_student_features(data.log(), as_of=AS_OF)
    features = get_feature_names(features_df)
    return unpivot_matrix(
        with_labels(to_feature_matrix(features_df, features), data.results()), features
    )


def scoring_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test feature matrix in long format, aligned to the training features."""
    data = DataFolder(spark, folder)
    features = list_model_features(data.log("train"))
    features_df = build_student_features(data.log("test"), features, AS_OF)
    return unpivot_matrix(to_feature_matrix(features_df, features), features)


def out_of_fold_scores(
    spark: SparkSession, folder: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return each training student's out-of-fold probabilities from the three models."""
    return _cross_validate(spark, folder, settings).held_out_scores


def cross_validation_report(
    spark: SparkSession, folder: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return the blend's out-of-fold average precision, per fold and overall."""
    return _cross_validate(spark, folder, settings).report()


def model_comparison(
    spark: SparkSession, folder: str, settings: Settings = STANDARD
) -> DataFrame:
    """Compare each model's out-of-fold metrics with the blend's to see whether blending helps."""
    return _cross_validate(spark, folder, settings).model_comparison()


def boost_large_leaves(
    spark: SparkSession, folder: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return out-of-fold probabilities for the booster with large leaves and early stopping."""
    return _single_booster(spark, folder, settings.only("large_leaves"))


def boost_subsampled(
    spark: SparkSession, folder: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return out-of-fold probabilities for the most subsampled booster (no early stopping)."""
    return _single_booster(spark, folder, settings.only("subsampled"))


def boost_reweighted(
    spark: SparkSession, folder: str, settings: Settings = STANDARD
) -> DataFrame:
    """Return out-of-fold probabilities for the early-stopped booster with random row weights."""
    return _single_booster(spark, folder, settings.only("reweighted"))


def boosting_validation_curve(
    spark: SparkSession, folder: str, settings: Settings = EXPLORATORY
) -> DataFrame:
    """Return the early-stopped boosters' validation ROC-AUC per tree, to tune the tree budget."""
    settings = settings.only("large_leaves", "reweighted")
    return _cross_validate(spark, folder, settings).validation_curves()


def feature_importance(
    spark: SparkSession, folder: str, settings: Settings = STANDARD
) -> DataFrame:
    """Rank the features by importance across the fold models."""
    return _cross_validate(spark, folder, settings).feature_importance()


def extra_feature_trial(
    spark: SparkSession, folder: str, settings: Settings = STANDARD
) -> DataFrame:
    """Compare the blend's per-fold average precision with and without the 16 optional features."""
    extended = _training_set(spark, folder, replace(settings, extras=True))
    # The optional features come last, so the base matrix is a slice of the same materialized rows.
    features = extended.features[: -len(DERIVED_FEATURES)]
    slice_exprs = {"feature_values": f"slice(feature_values, 1, {len(features)})"}
    base = replace(extended, rows=derive(extended.rows, slice_exprs), features=features)

    def evaluate(training: TrainingSet) -> DataFrame:
        report_df = cross_validate(training, settings).report()
        count_expr = f"{len(training.features)} AS feature_count"
        return report_df.selectExpr(
            "fold", count_expr, "students", "positives", "average_precision"
        )

    reports = run_concurrently(
        spark, [partial(evaluate, base), partial(evaluate, extended)]
    )
    return union_tagged("feature_set", dict(zip(("base", "extended"), reports)))


def boosting_settings_search(
    spark: SparkSession,
    folder: str,
    settings: Settings = STANDARD,
    depths: Sequence[int] = (2, 4),
    split_gains: Sequence[float] = (0.0, 0.01),
) -> DataFrame:
    """Grid-search the depth and minimum split gain of the `large_leaves` booster."""
    (booster,) = settings.only("large_leaves").boosters
    training = _training_set(spark, folder, settings)
    return search_settings(training, booster, settings, depths, split_gains)


def select_features(
    spark: SparkSession,
    folder: str,
    max_correlation: float = 0.95,
    output: str | None = None,
) -> DataFrame:
    """Classify each feature as constant, redundant or kept.

    Overwrites `<output>/train` and `<output>/test` with each cohort's selected features.
    """
    data = DataFolder(spark, folder)
    output = output or new_scratch_path(spark, "selected-features")
    features_df = build_student_features(data.log("train"), as_of=AS_OF)
    features = get_feature_names(features_df)
    train = measure(with_labels(features_df, data.results()))
    matrix_df = to_feature_matrix(train.rows, features, keep=["label"])
    decisions = (
        selection.choose_features(matrix_df, features, max_correlation)
        if train.count
        else []
    )
    selected = [
        decision.feature for decision in decisions if decision.status == selection.KEPT
    ]
    test_df = replace_table(
        build_student_features(data.log("test"), selected, AS_OF), f"{output}/test"
    )
    replace_table(
        train.rows.select(*map(quote_identifier, test_df.columns), "label"),
        f"{output}/train",
    )
    return local_table(spark, decisions, selection.SELECTION_SCHEMA)


def principal_components(
    spark: SparkSession,
    folder: str,
    kept_variance: float = 0.95,
    output: str | None = None,
) -> DataFrame:
    """Project students onto the components that explain `kept_variance` of the training variance.

    Overwrites `<output>/train` and `<output>/test` with each cohort's projected coordinates.
    """
    data, output = DataFolder(spark, folder), output or new_scratch_path(
        spark, "components"
    )
    features_df = build_student_features(data.log("train"), as_of=AS_OF)
    features = get_feature_names(features_df)
    train_df = materialize(to_feature_matrix(features_df, features))
    test_df = to_feature_matrix(
        build_student_features(data.log("test"), features, AS_OF), features
    )
    pca = PrincipalComponents.fit(train_df, kept_variance)
    projected_dfs = {
        cohort: replace_table(pca.project(matrix_df), f"{output}/{cohort}")
        for cohort, matrix_df in zip(COHORTS, (train_df, test_df))
    }
    coordinates_expr = f"CAST(array({', '.join(pca.columns)}) AS ARRAY<DOUBLE>)"
    variance_ratios = json_literal(pca.variance_shares, "array<double>")
    exploded_df = union_tagged("cohort", projected_dfs).selectExpr(
        "*", f"posexplode({coordinates_expr})"
    )
    exprs = (
        "pos + 1 AS component",
        "col AS coordinate",
        f"{variance_ratios}[pos] AS variance_share",
    )
    return exploded_df.selectExpr("cohort", STUDENT, *exprs)


def _training_set(spark: SparkSession, folder: str, settings: Settings) -> TrainingSet:
    data = DataFolder(spark, folder)
    return build_training_set(data.parsed_log(), data.results(), settings, AS_OF)[0]


def _cross_validate(
    spark: SparkSession, folder: str, settings: Settings
) -> CrossValidation:
    return cross_validate(_training_set(spark, folder, settings), settings)


def _single_booster(spark: SparkSession, folder: str, settings: Settings) -> DataFrame:
    cv_result = _cross_validate(spark, folder, settings)
    (booster,) = cv_result.settings.boosters
    fold_tree_counts = ", ".join(
        f"{model.fold}, {len(model.trees)}" for model in cv_result.models
    )
    return cv_result.held_out_scores.selectExpr(
        STUDENT,
        "label",
        "fold",
        f"{booster.trees} AS tree_budget",
        f"map({fold_tree_counts})[fold] AS trees",
        f"{booster.column} AS probability",
    )
