"""Calibrate scores to observed pass rates with a monotonic transformation."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame

from labtrail.operators.frames import derive


@dataclass(frozen=True)
class IsotonicCalibration:
    """A non-decreasing mapping of scores that minimises squared error against the labels."""

    model: IsotonicRegressionModel

    @classmethod
    def fit(cls, held_out_df: DataFrame, score_column: str) -> Self:
        """Fit on exact out-of-fold scores and their 0/1 `label`.

        MLlib runs pool-adjacent-violators within each score range and only merges the pooled
        results centrally. Their pass rates are distinct fractions, so n students produce fewer
        than n^(2/3) pools.
        """
        estimator = IsotonicRegression(
            featuresCol=score_column, predictionCol="calibrated"
        )
        return cls(estimator.fit(held_out_df.select(score_column, "label")))

    def apply(self, scores: DataFrame) -> DataFrame:
        """Add `calibrated`, linearly interpolated within the fitted range and constant outside it."""
        clip_exprs = {"calibrated": "least(greatest(calibrated, 0), 1)"}
        return derive(self.model.transform(scores), clip_exprs)
