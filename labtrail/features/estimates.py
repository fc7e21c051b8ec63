"""Sketch-based approximations of expensive statistics, using one pass and small per-group state."""

from datetime import datetime

from pyspark.sql import DataFrame

from labtrail.features.submissions import RAW_MINUTES
from labtrail.functions.literals import double_literal, time_literal
from labtrail.functions.sketches import approx_distinct_count, approx_median
from labtrail.functions.times import hours_between
from labtrail.operators.frames import aggregate, derive
from labtrail.sources.layouts import STUDENT
from labtrail.storage.scratch import materialize


def estimate_lab_type_medians(log: DataFrame) -> DataFrame:
    """Return the approximate median duration and grade per lab type, with exact non-null counts."""
    return aggregate(
        derive(log.filter("lab_type IS NOT NULL"), {"raw_minutes": RAW_MINUTES}),
        ["lab_type"],
        {
            "known_durations": "count(raw_minutes)",
            "grade_count": "count(grade)",
            "median_minutes": approx_median("raw_minutes"),
            "median_grade": approx_median("grade"),
        },
    )


def estimate_student_stats(log: DataFrame) -> DataFrame:
    """Estimate each student's median grade and distinct topic count, with exact non-null counts."""
    return aggregate(
        log.filter(f"{STUDENT} IS NOT NULL"),
        [STUDENT],
        {
            "grade_count": "count(grade)",
            "topic_count": "count(topic)",
            "grade_median": f"coalesce({approx_median('grade')}, 0)",
            "topic_nunique": approx_distinct_count("topic"),
        },
    )


def impute_recency_with_approx_median(log: DataFrame, as_of: datetime) -> DataFrame:
    """Compute recency per student, imputing the approximate median for those with no completions."""
    aggregates = {
        "known_hours": hours_between("max(completed_at)", time_literal(as_of))
    }
    # Sketches can be non-deterministic, so collect the median once and reuse it for every row.
    students = materialize(
        aggregate(log.filter(f"{STUDENT} IS NOT NULL"), [STUDENT], aggregates)
    )
    median_hours = students.selectExpr(approx_median("known_hours")).first()[0]
    imputed_expr = f"coalesce(known_hours, {double_literal(median_hours)}, 0)"
    return derive(students, {"time_since_last_hours": imputed_expr})
