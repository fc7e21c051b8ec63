"""Test calibration against the closed-form solution for isotonic regression."""

import numpy as np
import pytest

from labtrail.models.calibration import IsotonicCalibration
from labtrail.operators.frames import local_table
from tests.support import column


def reference_isotonic_regression(scores, labels):
    """Compute the isotonic fit at each distinct score as the max-min of interval label means."""
    levels = np.unique(scores)

    def interval_mean(low, high):
        return labels[(low <= scores) & (scores <= high)].mean()

    return [
        max(
            min(interval_mean(low, high) for high in levels[i:])
            for low in levels[: i + 1]
        )
        for i in range(len(levels))
    ]


@pytest.mark.parametrize("students", [1, 400])
def test_calibration_matches_isotonic_fit_with_linear_interpolation(spark, students):
    rng = np.random.default_rng(4)
    scores = rng.integers(5, 45, students) / 50
    labels = 1 * (rng.random(students) < scores**2)
    scores_df = local_table(
        spark, zip(scores.tolist(), labels.tolist()), "blend DOUBLE, label INT"
    )
    calibration = IsotonicCalibration.fit(scores_df.repartition(5), "blend")
    score_grid = np.linspace(0, 1, 151)
    calibrated_df = calibration.apply(
        local_table(spark, zip(score_grid.tolist()), "blend DOUBLE")
    )
    expected = np.interp(
        score_grid, np.unique(scores), reference_isotonic_regression(scores, labels)
    )
    assert column(calibrated_df, "calibrated", "blend") == pytest.approx(expected)
