"""Student feature definitions.

Statistics are SQL expressions over the typed log, the columns added by `with_calendar` and
`Baselines.apply`, the constant `as_of`, and any series they declare. Undefined features default
to 0.
"""

from labtrail.features.submissions import CALENDAR_FLAGS, TIME_MISSING
from labtrail.functions.statistics import (
    first_non_null,
    kurtosis,
    last_non_null,
    skewness,
    slope,
    low_cardinality_mode,
)
from labtrail.functions.times import hours_between
from labtrail.operators import series
from labtrail.operators.groups import DerivedStatistic, CountingAggregate
from labtrail.operators.holistic import DistinctCount, Median
from labtrail.operators.scans import POSITION
from labtrail.operators.summaries import Measure, make_measures

RECENCY = "time_since_last_hours"

_SPAN_HOURS = hours_between("min(started_at)", "max(completed_at)")
_IDLE_HOURS = hours_between("max(completed_at)", "max(as_of)")

GRADE_LEVEL = make_measures(
    {
        "grade_count": "count(grade)",
        "grade_mean": "avg(grade)",
        "grade_max": "max(grade)",
        "grade_min": "min(grade)",
        "grade_sum": "sum(grade)",
        "grade_std": "stddev_samp(grade)",
        "grade_median": Median("grade"),
    },
    inputs=("grade",),
) | make_measures(
    {
        "grade_first": first_non_null("grade", POSITION),
        "grade_last": last_non_null("grade", POSITION),
    },
    inputs=("grade",),
    ordered=True,
)

GRADE_SHAPE = make_measures(
    {"grade_skew": skewness("grade"), "grade_kurt": kurtosis("grade")},
    inputs=("grade",),
)

GRADE_DISPERSION = make_measures(
    {
        "grade_consistency": "1 / (coalesce(stddev_samp(grade), 0) + 0.1)",
        "performance_range": "max(grade) - min(grade)",
        "grade_cv": "try_divide(stddev_samp(grade), avg(grade) + 0.1)",
    },
    inputs=("grade",),
)

GRADE_STANDING = make_measures(
    {"grade_vs_median": "avg(grade) - max(median_grade)"},
    inputs=("grade", "median_grade"),
)

GRADE_TREND = make_measures(
    {
        "grade_trend": slope("grade", POSITION),
        "improvement_rate": f"{slope('grade', POSITION)} * count(grade)",
        "early_performance": first_non_null("grade", POSITION),
        "late_performance": last_non_null("grade", POSITION),
    },
    inputs=("grade",),
    ordered=True,
)

_LAST_THREE_GRADES = series.rolling("grade", 3)

GRADE_MOMENTUM = make_measures(
    {"grade_momentum": series.momentum("grade", 3)},
    inputs=("grade",),
    series=(_LAST_THREE_GRADES,),
)

ROLLING_GRADES = make_measures(
    {
        "grade_roll_mean_3_last": last_non_null("grade_roll_mean_3", POSITION),
        "grade_roll_mean_3_mean": "avg(grade_roll_mean_3)",
        "grade_roll_std_3_last": last_non_null("grade_roll_std_3", POSITION),
        "grade_roll_std_3_mean": "avg(grade_roll_std_3)",
    },
    inputs=("grade",),
    series=(_LAST_THREE_GRADES,),
) | make_measures(
    # The final running mean and count equal the overall mean and count.
    {
        "cumulative_avg_grade_last": "avg(grade)",
        "cumulative_submissions_last": "count(*)",
    },
    inputs=("grade",),
)

GRADE_CHANGES = make_measures(
    {
        "grade_diff_mean": "avg(grade_diff)",
        "grade_diff_std": "stddev_samp(grade_diff)",
        "grade_diff_min": "min(grade_diff)",
        "grade_diff_max": "max(grade_diff)",
        "grade_diff_pos_count": "sum(int(grade_diff > 0))",
        "grade_diff_neg_count": "sum(int(grade_diff < 0))",
        "grade_pct_change_mean": "avg(grade_pct_change)",
        "grade_pct_change_std": "stddev_samp(grade_pct_change)",
    },
    inputs=("grade",),
    series=(series.changes("grade"), series.relative_changes("grade")),
)

GRADE_STREAKS = make_measures(
    {
        "max_improvement_streak": "max(grade_rises)",
        "max_decline_streak": "max(grade_falls)",
    },
    inputs=("grade",),
    series=(series.streaks("grade"),),
)

DURATIONS = make_measures(
    {
        "duration_minutes_mean": "avg(duration_minutes)",
        "duration_minutes_sum": "sum(duration_minutes)",
        "duration_minutes_max": "max(duration_minutes)",
        "duration_minutes_min": "min(duration_minutes)",
        "duration_minutes_std": "stddev_samp(duration_minutes)",
        "duration_minutes_median": Median("duration_minutes"),
        "duration_minutes_skew": skewness("duration_minutes"),
        "efficiency_score": "try_divide(sum(grade), sum(duration_minutes) + 1e-6)",
    },
    inputs=("duration_minutes", "grade"),
)

PACE = make_measures(
    {
        "time_gap_hours_mean": "avg(completed_at_gap_hours)",
        "time_gap_hours_std": "stddev_samp(completed_at_gap_hours)",
        "time_gap_hours_max": "max(completed_at_gap_hours)",
        "time_gap_hours_min": "min(completed_at_gap_hours)",
    },
    inputs=("completed_at",),
    series=(series.time_gaps("completed_at"),),
) | make_measures(
    {
        "duration_diff_mean": "avg(duration_minutes_diff)",
        "duration_diff_std": "stddev_samp(duration_minutes_diff)",
    },
    inputs=("duration_minutes",),
    series=(series.changes("duration_minutes"),),
)

TOPICS = make_measures(
    {
        "topic_count": "count(topic)",
        "topic_nunique": DistinctCount("topic"),
        "intensity": DerivedStatistic(
            "{0} / ({1} + 1)", ("count(topic)", DistinctCount("topic"))
        ),
    },
    inputs=("topic",),
)

# Compute the flags inside the aggregates to keep them out of the shuffle and sort.
_FLAG_COUNTS = {name: f"sum({flag})" for name, flag in CALENDAR_FLAGS.items()}
_UNFINISHED_COUNT = f"sum({TIME_MISSING})"

WORK_HABITS = make_measures(
    {
        "is_night_sum": _FLAG_COUNTS["is_night"],
        "is_weekend_sum": _FLAG_COUNTS["is_weekend"],
        "is_time_missing_sum": _UNFINISHED_COUNT,
        "is_night_mean": f"{_FLAG_COUNTS['is_night']} / count(*)",
        "is_weekend_mean": f"{_FLAG_COUNTS['is_weekend']} / count(*)",
        "is_business_hours_mean": f"{_FLAG_COUNTS['is_business_hours']} / count(*)",
        "is_time_missing_mean": f"{_UNFINISHED_COUNT} / count(*)",
        "missing_time_rate": f"{_UNFINISHED_COUNT} / (count(topic) + 1)",
    },
    inputs=("hour_submit", "day_of_week", "completed_at", "topic"),
)

USUAL_TIMES = make_measures(
    {
        "hour_submit_mean": "avg(hour_submit)",
        "day_of_week_mean": "avg(day_of_week)",
        "hour_submit_mode": CountingAggregate(low_cardinality_mode("hour_submit")),
        "day_of_week_mode": CountingAggregate(low_cardinality_mode("day_of_week")),
    },
    inputs=("hour_submit", "day_of_week"),
)

ACTIVITY = make_measures(
    {
        "time_between_first_last_hours": _SPAN_HOURS,
        "avg_submission_rate_per_day": f"try_divide(count(grade), {_SPAN_HOURS} / 24 + 1)",
    },
    inputs=("started_at", "completed_at", "grade"),
) | make_measures(
    # Left null for students with no completed submission, then imputed with the median recency.
    {RECENCY: _IDLE_HOURS},
    inputs=("completed_at", "as_of"),
    zero_fill=False,
)

# The 68 features shared by all models, in feature matrix order. Per-lab-type features follow them.
MODEL_FEATURES = (
    GRADE_LEVEL
    | GRADE_SHAPE
    | GRADE_DISPERSION
    | GRADE_STANDING
    | GRADE_TREND
    | GRADE_MOMENTUM
    | ROLLING_GRADES
    | GRADE_CHANGES
    | GRADE_STREAKS
    | DURATIONS
    | PACE
    | TOPICS
    | WORK_HABITS
    | USUAL_TIMES
    | ACTIVITY
)

# Reporting columns, not used as model inputs. They stay null when undefined.
DESCRIPTORS = {
    "submissions": Measure("count(*)"),
    "first_started": Measure("min(started_at)", ("started_at",), zero_fill=False),
    "last_completed": Measure("max(completed_at)", ("completed_at",), zero_fill=False),
    "log_median": Measure("max(median_grade)", ("median_grade",), zero_fill=False),
    "last_lab_type": Measure(
        last_non_null("lab_type", "struct(completed_at IS NULL, completed_at, row_id)"),
        ("lab_type", "completed_at", "row_id"),
        zero_fill=False,
    ),
}
