"""Test label and stratified fold assignment."""

from collections import Counter

import pytest

from labtrail.models.training_set import TrainingSet, with_folds, with_labels
from labtrail.operators.frames import local_table
from tests.support import settings, count_shuffled_rows


def make_cohort(spark, passes, failures):
    return spark.range(passes + failures).selectExpr(
        "concat('s', id) AS student_pid", f"int(id < {passes}) AS label"
    )


def fold_size_range(folds):
    counts = Counter(folds)
    sizes = [counts[fold] for fold in range(7)]
    return max(sizes) - min(sizes)


def test_only_passing_students_get_positive_label(spark):
    students_df = local_table(spark, "abcde", "student_pid STRING")
    results = [
        ("a", 1),
        ("b", 0),
        ("c", None),
        ("e", 0),
        ("e", 1),
        ("absent", 1),
        (None, 1),
    ]
    labelled_df = with_labels(
        students_df, local_table(spark, results, "student_id STRING, passed INT")
    )
    assert sorted(labelled_df.collect()) == list(zip("abcde", [1, 0, 0, 0, 1]))


@pytest.mark.parametrize("passes, failures", [(670, 223), (10, 10), (13, 20), (3, 0)])
def test_folds_are_balanced_overall_and_per_label(spark, either_way, passes, failures):
    rows = with_folds(make_cohort(spark, passes, failures), 7, 42).collect()
    assert len(rows) == passes + failures
    assert {row.fold for row in rows} <= set(range(7))
    for labels in ({0}, {1}, {0, 1}):
        assert fold_size_range(row.fold for row in rows if row.label in labels) <= 1


def test_fold_assignment_depends_on_seed_not_partitioning(spark, request):
    students_df = make_cohort(spark, 200, 70)
    baseline = sorted(with_folds(students_df, 7, 42).collect())
    reseeded = sorted(with_folds(students_df, 7, 43).collect())
    assert sum(a != b for a, b in zip(baseline, reseeded)) > 200
    request.getfixturevalue("heavy")
    assert sorted(with_folds(students_df.repartition(5), 7, 42).collect()) == baseline


def test_rejects_single_fold(spark):
    with pytest.raises(ValueError, match="two folds"):
        with_folds(make_cohort(spark, 3, 3), 1, 42)


def test_features_and_folds_are_each_shuffled_once(spark):
    folds_df = make_cohort(spark, 600, 400).selectExpr("*", "0 AS fold")
    features_df = folds_df.selectExpr("student_pid", "double(label) AS grade_mean")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            count_shuffled_rows(spark, lambda: TrainingSet.of(features_df, folds_df))
            < 2.5 * 1000
        )
