"""Blend predicted probabilities across models and folds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from labtrail.functions.literals import double_literal, quote_identifier, string_literal
from labtrail.operators.frames import aggregate, derive
from labtrail.sources.layouts import STUDENT


def weighted_sum_sql(weights: Mapping[str, float]) -> str:
    """Return a SQL expression for the weighted sum of the given columns."""
    return " + ".join(
        f"{double_literal(w)} * {quote_identifier(column)}"
        for column, w in weights.items()
    )


def with_blend(probabilities: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Add a `blend` column with the weighted sum of the model columns."""
    return derive(probabilities, {"blend": weighted_sum_sql(weights)})


def out_of_fold_predictions(
    predictions: DataFrame, folds: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Return each student's `fold` and one out-of-fold prediction column per model.

    `predictions` has a `probability` for each `student_pid`, `fold` and `model`. `folds` maps each
    student to their assigned `fold`.
    """
    out_of_fold_df = predictions.join(folds, [STUDENT, "fold"], "left_semi")
    return aggregate(out_of_fold_df, [STUDENT, "fold"], _mean_by_model(models))


def average_over_folds(predictions: DataFrame, models: Sequence[str]) -> DataFrame:
    """Average each student's predictions across folds, with one column per model."""
    return aggregate(predictions, [STUDENT], _mean_by_model(models))


def _mean_by_model(models: Sequence[str]) -> dict[str, str]:
    return {
        model: f"avg(IF(model = {string_literal(model)}, probability, NULL))"
        for model in models
    }
