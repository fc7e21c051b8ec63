"""Row-level submission features: calendar columns and durations."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from labtrail.functions import times
from labtrail.functions.literals import double_literal
from labtrail.operators.frames import derive
from labtrail.operators.groups import lookup_join
from labtrail.operators.holistic import VALUE, ValueDistribution
from labtrail.storage.scratch import LookupTable, build_lookup_table

# Incomplete submissions fall back to their start time.
SUBMIT_TIME = "coalesce(completed_at, started_at)"
TIME_MISSING = "int(completed_at IS NULL)"
RAW_MINUTES = times.minutes_between("started_at", "completed_at")

CALENDAR_PARTS = {
    "hour_submit": times.calendar_part("hour", SUBMIT_TIME),
    "day_of_week": times.calendar_part("weekday", SUBMIT_TIME),
    "day_of_month": times.calendar_part("day", SUBMIT_TIME),
    "month_of_year": times.calendar_part("month", SUBMIT_TIME),
}
CALENDAR_FLAGS = {
    "is_night": times.is_night("hour_submit"),
    "is_weekend": times.is_weekend("day_of_week"),
    "is_business_hours": times.is_business_hours("hour_submit"),
}
CALENDAR_COLUMNS = (*CALENDAR_PARTS, *CALENDAR_FLAGS, "is_time_missing")


def with_calendar(log: DataFrame) -> DataFrame:
    """Add the calendar parts, the flags derived from them, and `is_time_missing`."""
    flags = {**CALENDAR_FLAGS, "is_time_missing": TIME_MISSING}
    return derive(derive(log, CALENDAR_PARTS), flags)


@dataclass(frozen=True)
class DurationMedians:
    """Medians for imputing missing durations: one per lab type, with a global fallback."""

    # Columns: `lab_type` and `median_minutes`.
    by_lab_type: LookupTable
    overall: float

    @classmethod
    def of(cls, durations: ValueDistribution) -> Self:
        """Compute exact median durations per `lab_type`, then `overall` after imputing with them."""
        by_lab_type = build_lookup_table(
            durations.medians(["lab_type"], "median_minutes").filter(
                "lab_type IS NOT NULL"
            )
        )
        imputed_df = derive(
            lookup_join(durations.counts, by_lab_type, ["lab_type"]),
            {VALUE: f"coalesce({VALUE}, median_minutes)"},
        )
        return cls(
            by_lab_type, ValueDistribution(imputed_df, durations.size).median() or 0.0
        )


def with_durations(log: DataFrame, medians: DurationMedians | None = None) -> DataFrame:
    """Add `raw_minutes`, which may be null or negative, and the imputed `duration_minutes`."""
    medians = medians or DurationMedians.of(
        ValueDistribution.of(log, ["lab_type"], RAW_MINUTES)
    )
    joined_df = lookup_join(
        derive(log, {"raw_minutes": RAW_MINUTES}), medians.by_lab_type, ["lab_type"]
    )
    imputed_expr = (
        f"coalesce(raw_minutes, median_minutes, {double_literal(medians.overall)})"
    )
    return derive(joined_df, {"duration_minutes": imputed_expr}).drop("median_minutes")
