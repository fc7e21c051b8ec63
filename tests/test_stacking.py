"""Test model blending and logistic regression stacking."""

import numpy as np
import pytest

from labtrail.models.blending import average_over_folds, out_of_fold_predictions
from labtrail.operators.frames import local_table

HELD_OUT_SCHEMA = "a DOUBLE, b DOUBLE, c DOUBLE, label INT"


def test_computes_out_of_fold_predictions_and_fold_averages(spark):
    predictions_df = local_table(
        spark,
        [
            ("s", fold, model, 10 * i + fold)
            for fold in range(3)
            for i, model in enumerate("ab")
        ],
        "student_pid STRING, fold INT, model STRING, probability DOUBLE",
    )
    folds_df = local_table(spark, [("s", 2)], "student_pid STRING, fold INT")
    assert out_of_fold_predictions(predictions_df, folds_df, ["a", "b"]).collect() == [
        ("s", 2, 2, 12)
    ]
    assert average_over_folds(predictions_df, ["a", "b"]).collect() == [("s", 1, 11)]
