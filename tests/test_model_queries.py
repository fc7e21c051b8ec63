"""Test model training queries on edge-case data using held-out performance metrics.

These tests use two folds. Fold assignment for arbitrary fold counts is tested separately.
"""

from dataclasses import replace
from threading import Barrier
from types import SimpleNamespace

import numpy as np
import pytest

from labtrail.features.extras import DERIVED_FEATURES
from labtrail.models import queries
from labtrail.models.settings import QUICK
from labtrail.models.training_set import TrainingSet
from tests.support import pairwise_auc, run_sql

pytestmark = pytest.mark.slow

MIN_AUC = 0.6


@pytest.fixture
def run(spark, cohort_folder):
    def run_query(query, **options):
        return (
            query(spark, cohort_folder, replace(QUICK, folds=2), **options)
            .toArrow()
            .to_pandas()
        )

    return run_query


@pytest.fixture(scope="module")
def passed(cohort_folder) -> set[str]:
    student_ids = run_sql(
        cohort_folder, "SELECT student_pid FROM results_train WHERE passed = 1"
    )
    return set(student_ids[0].to_pylist())


def students(folder, cohort):
    sql = f"SELECT DISTINCT student_pid FROM lab_reports_{cohort} WHERE student_pid IS NOT NULL"
    return sorted(run_sql(folder, sql)[0].to_pylist())


def test_stratified_folds(run, cohort_folder, passed):
    folds_pdf = run(queries.stratified_folds)
    assert sorted(folds_pdf.student_pid) == students(cohort_folder, "train")
    assert list(folds_pdf.label) == list(folds_pdf.student_pid.isin(passed))
    assert np.ptp(folds_pdf.groupby("fold").label.sum()) <= 1


@pytest.mark.parametrize(
    "query, score",
    [
        (queries.out_of_fold_scores, "blend"),
        (queries.boost_large_leaves, "probability"),
        (queries.boost_subsampled, "probability"),
        (queries.boost_reweighted, "probability"),
    ],
)
def test_held_out_scores_exceed_min_auc(run, cohort_folder, passed, query, score):
    scores_pdf = run(query)
    assert sorted(scores_pdf.student_pid) == students(cohort_folder, "train")
    assert (
        pairwise_auc(scores_pdf.student_pid.isin(passed), scores_pdf[score]) > MIN_AUC
    )


def test_extra_feature_trial(run):
    base_pdf, extended_pdf = (
        pdf for _, pdf in run(queries.extra_feature_trial).groupby("feature_set")
    )
    assert set(extended_pdf.feature_count) == set(base_pdf.feature_count + 16)
    assert sorted(extended_pdf.positives) == sorted(base_pdf.positives)
    for pdf in (base_pdf, extended_pdf):
        assert (pdf.average_precision > pdf.positives / pdf.students + 0.05).all()


def test_feature_sets_are_cross_validated_concurrently(spark, monkeypatch):
    features = ["grade_mean", *DERIVED_FEATURES]
    barrier = Barrier(2)
    df = spark.sql(f"SELECT array_repeat(0D, {len(features)}) AS feature_values")

    def fake_cross_validate(training, settings):
        barrier.wait(timeout=20)
        columns = (
            "0 fold",
            "size(feature_values) students",
            "0 positives",
            "0D average_precision",
        )
        return SimpleNamespace(report=lambda: training.rows.selectExpr(*columns))

    monkeypatch.setattr(
        queries, "_training_set", lambda *_: TrainingSet(df, features, 1)
    )
    monkeypatch.setattr(queries, "cross_validate", fake_cross_validate)
    result_df = queries.extra_feature_trial(spark, "unused")[
        "feature_set", "feature_count", "students"
    ]
    assert sorted(result_df.collect()) == [("base", 1, 1), ("extended", 17, 17)]
