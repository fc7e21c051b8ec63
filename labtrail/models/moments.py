"""Compute the column means, standard deviations and correlations of a matrix."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from labtrail.functions.literals import double_literal
from labtrail.operators.frames import aggregate

# Columns whose range (max - min) is at most this tolerance are treated as constant.
CONSTANT_SPAN = 1e-9
_BY_COLUMN = {
    "low": "min(value)",
    "span": "max(value) - min(value)",
    "mean": "avg(value)",
    "deviation": "stddev_pop(value)",
}


@dataclass(frozen=True)
class Moments:
    """Population statistics for the non-constant columns, whose indices are in `places`."""

    places: list[int]
    means: np.ndarray
    deviations: np.ndarray
    correlations: np.ndarray

    @classmethod
    def of(cls, matrix: DataFrame, array_expr: str) -> Self:
        """Compute statistics over all rows for a SQL expression of type `array<double>`."""
        values_df = matrix.selectExpr(f"{array_expr} AS values")
        exploded_df = values_df.selectExpr("posexplode(values) AS (place, value)")
        stats_df = aggregate(exploded_df, ["place"], _BY_COLUMN)
        non_constant_stats = sorted(
            stats_df.filter(f"span > {CONSTANT_SPAN}").collect()
        )
        correlations = np.zeros((0, 0))
        if non_constant_stats:
            # MLlib treats very small variances as zero, so min-max scale each column to [0, 1] first.
            scaled_exprs = (
                f"(values[{row.place}] - {double_literal(row.low)}) / {double_literal(row.span)}"
                for row in non_constant_stats
            )
            vectors_df = values_df.select(
                array_to_vector(array(*map(expr, scaled_exprs))).alias("scaled")
            )
            correlations = Correlation.corr(vectors_df, "scaled").first()[0].toArray()
        means, stddevs = (
            np.array([row[stat] for row in non_constant_stats])
            for stat in ("mean", "deviation")
        )
        return cls(
            [row.place for row in non_constant_stats], means, stddevs, correlations
        )
