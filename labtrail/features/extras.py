"""Sixteen optional features derived from an existing feature table without rescanning the log."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from labtrail.functions.numbers import finite_or
from labtrail.operators.frames import derive


@dataclass(frozen=True)
class DerivedFeature:
    """A SQL expression template over existing features, referenced as `{0}`, `{1}`..."""

    formula: str
    inputs: tuple[str, ...]


INTERACTIONS = {
    "grade_eff_inter": DerivedFeature("{0} * {1}", ("grade_mean", "efficiency_score")),
    "grade_trend_inter": DerivedFeature("{0} * {1}", ("grade_mean", "grade_trend")),
    "volume_quality": DerivedFeature("{0} * {1}", ("grade_mean", "topic_count")),
    "consistent_high_performer": DerivedFeature(
        "{0} * {1}", ("grade_mean", "grade_consistency")
    ),
}
# Input features for the square and square root transforms.
POWER_INPUTS = (
    "grade_mean",
    "duration_minutes_mean",
    "efficiency_score",
    "grade_trend",
    "topic_count",
    "grade_momentum",
)
POWERS = {
    f"{feature}_{suffix}": DerivedFeature(formula, (feature,))
    for feature in POWER_INPUTS
    for suffix, formula in (("sq", "pow({0}, 2)"), ("sqrt", "sqrt(abs({0}))"))
}
DERIVED_FEATURES = INTERACTIONS | POWERS


def with_derived_features(
    df: DataFrame, features: Mapping[str, DerivedFeature] = DERIVED_FEATURES
) -> DataFrame:
    """Add derived `features` to a feature table, skipping any with missing input columns."""
    available_cols = set(df.columns)
    formulas = {
        name: finite_or(feature.formula.format(*feature.inputs), "0")
        for name, feature in features.items()
        if available_cols.issuperset(feature.inputs)
    }
    return derive(df, formulas)
