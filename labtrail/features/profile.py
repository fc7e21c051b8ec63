"""Log-wide statistics for the feature job, computed in a single pass."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

from labtrail.features.submissions import RAW_MINUTES
from labtrail.operators.holistic import VALUE, ValueDistribution
from labtrail.sources.layouts import STUDENT


@dataclass(frozen=True)
class LogProfile:
    """Lazily computed value counts of grades and durations per lab type.

    Timestamp parsing is skipped when `with_durations` is false.
    """

    log: DataFrame
    with_durations: bool = True

    @property
    def grades(self) -> ValueDistribution:
        """The distribution of grades."""
        return replace(self._values, counts=self._values.counts.filter("is_grade"))

    @property
    def durations(self) -> ValueDistribution:
        """The distribution of durations in minutes."""
        return replace(self._values, counts=self._values.counts.filter("NOT is_grade"))

    @property
    def students_grades(self) -> DataFrame:
        """The `lab_type` and `grade` pairs that occur in rows with a non-null student."""
        return self.grades.counts.filter("has_student").selectExpr(
            "lab_type", f"{VALUE} AS grade"
        )

    @cached_property
    def _values(self) -> ValueDistribution:
        pairs = (
            ["true, grade", f"false, {RAW_MINUTES}"]
            if self.with_durations
            else ["true, grade"]
        )
        stacked_df = self.log.selectExpr(
            "lab_type",
            f"{STUDENT} IS NOT NULL AS has_student",
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (is_grade, value)",
        )
        return ValueDistribution.of(
            stacked_df, ["lab_type", "has_student", "is_grade"], "value"
        )
