"""Test ranking metrics, early stopping and blend weight search against brute-force references."""

import random
import statistics

import numpy as np
import pytest

from labtrail.evaluation.early_stopping import find_best_iterations
from labtrail.evaluation.estimates import estimate_average_precision
from labtrail.evaluation.ranking import (
    average_precision_by_fold,
    precision_recall_curve,
    ranking_metrics,
)
from labtrail.evaluation.weight_search import search_blend_weights
from labtrail.operators.frames import local_table
from tests.support import collect_by_key, pairwise_auc, reference_average_precision

SCORES_SCHEMA = "score DOUBLE, label INT"
TIED_SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1)]


def test_tied_scores_share_one_threshold(spark):
    row = ranking_metrics(local_table(spark, TIED_SCORES, SCORES_SCHEMA)).first()
    assert tuple(row) == pytest.approx((5, 3, 34 / 45, 3.5 / 6))


def test_metrics_without_positives(spark):
    row = ranking_metrics(
        local_table(spark, [(0.2, 0), (0.7, 0)], SCORES_SCHEMA)
    ).first()
    assert (row.average_precision, row.roc_auc) == (0, None)


def test_precision_recall_curve(spark, either_way):
    curve = sorted(
        precision_recall_curve(local_table(spark, TIED_SCORES, SCORES_SCHEMA)).collect()
    )
    assert [tuple(row) for row in curve] == [
        (1, 0.9, 1, 1, 1, 1 / 3),
        (2, 0.8, 3, 2, 2 / 3, 2 / 3),
        (3, 0.4, 4, 2, 1 / 2, 2 / 3),
        (4, 0.3, 5, 3, 3 / 5, 1),
    ]


def test_metrics_by_fold(spark, either_way):
    rng = np.random.default_rng(5)
    folds = rng.choice(3, 400, p=[0.8, 0.18, 0.02])
    labels = rng.integers(2, size=400)
    scores = (rng.integers(60, size=400) + 15 * labels) / 100
    records = zip(folds.tolist(), scores.tolist(), labels.tolist())
    df = local_table(spark, records, f"fold INT, {SCORES_SCHEMA}")
    metrics = collect_by_key(ranking_metrics(df, ["fold"]), "fold")
    report = collect_by_key(average_precision_by_fold(df), "fold")
    expected = [
        reference_average_precision(labels[folds == f], scores[folds == f])
        for f in range(3)
    ]
    assert set(report) == {0, 1, 2}
    for fold, row in report.items():
        mask = folds == fold
        assert metrics[fold].roc_auc == pytest.approx(
            pairwise_auc(labels[mask], scores[mask])
        )
        assert tuple(row)[1:] == pytest.approx(
            (
                mask.sum(),
                labels[mask].sum(),
                expected[fold],
                reference_average_precision(labels, scores),
                statistics.mean(expected),
                statistics.pstdev(expected),
            )
        )


@pytest.mark.parametrize("width, is_exact", [(1, False), (1e-9, True)])
def test_estimated_average_precision_is_within_error_bound(spark, width, is_exact):
    rng = np.random.default_rng(6)
    scores = rng.random(5000)
    labels = (rng.random(5000) < scores).astype(int)
    df = local_table(
        spark, zip((scores * width).tolist(), labels.tolist()), SCORES_SCHEMA
    )
    row = estimate_average_precision(df).first()
    error = abs(row.average_precision - reference_average_precision(labels, scores))
    assert (row.students, row.positives) == (5000, labels.sum())
    assert error - 1e-12 <= row.error_bound <= 0.005
    assert (row.error_bound == 0) == is_exact


def test_estimated_average_precision_on_empty_input(spark):
    assert tuple(
        estimate_average_precision(local_table(spark, [], SCORES_SCHEMA)).first()
    ) == (0, 0, 0, 0)


def reference_early_stopping(curve, patience):
    best_index = 0
    for index, auc in enumerate(curve):
        if auc is not None and auc > curve[best_index]:
            best_index = index
        if index - best_index >= patience:
            break
    return best_index + 1, curve[best_index], index + 1, curve[: index + 1]


def test_early_stopping(spark):
    rng = random.Random(8)
    curves = [[rng.randrange(10 + step) / 50 for step in range(30)] for _ in range(20)]
    curves += [[0.5] * 30, [None] * 30, [0.0]]
    points = [
        (run, i, auc)
        for run, curve in enumerate(curves)
        for i, auc in enumerate(curve, 1)
    ]
    df = local_table(spark, points, "run INT, iteration INT, roc_auc DOUBLE")
    actual = find_best_iterations(df, ["run"], [1, 4, 100]).collect()
    assert len(actual) == 3 * len(curves)
    for run, patience, *result in actual:
        assert tuple(result) == reference_early_stopping(curves[run], patience)


def test_weight_search(spark, either_way):
    rng = np.random.default_rng(9)
    labels = rng.integers(2, size=120)
    scores = rng.integers(6, size=(120, 3)) + labels[:, None] * [2, 1, 0]
    df = local_table(
        spark, np.c_[scores, labels].tolist(), "a INT, b INT, c INT, label INT"
    )
    actual = search_blend_weights(df, ["a", "b", "c"], steps=4).collect()
    expected = {
        row[:3]: reference_average_precision(labels, scores @ row[:3]) for row in actual
    }
    assert len(expected) == 15
    for row in actual:
        assert sum(row[:3]) == 4
        assert row.average_precision == pytest.approx(expected[row[:3]])
        assert row.is_best == (expected[row[:3]] == max(expected.values()))
