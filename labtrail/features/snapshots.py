"""Point-in-time feature snapshots for training and testing early-warning models."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from labtrail.functions.numbers import finite_or
from labtrail.functions.times import hours_between
from labtrail.operators.frames import aggregate, aliased_columns
from labtrail.operators.groups import Groups, apply_per_group
from labtrail.operators.scans import POSITION
from labtrail.operators.series import full_frame_mean, rolling, with_series
from labtrail.sources.layouts import STUDENT, SUBMISSION_SORT_COLUMNS

_FULL_FRAME_MEAN = full_frame_mean("grade", 3)

# Column name -> (per-period aggregate expression, function that merges it across periods).
_PARTIAL_AGGREGATES = {
    "submissions": ("count(*)", "sum"),
    "grades": ("count(grade)", "sum"),
    "grade_sum": ("sum(grade)", "sum"),
    "weighted_sum": (f"sum(grade * {POSITION})", "sum"),
    "early_mean": (f"max(IF({POSITION} = 3, {_FULL_FRAME_MEAN}, NULL))", "max"),
    "recent_mean": (f"max_by({_FULL_FRAME_MEAN}, {POSITION})", "last"),
    "last_completed": ("max(completed_at)", "max"),
}
# Least-squares slope against positions 1 to n, whose mean and variance have closed forms.
_TREND = (
    "try_divide(weighted_sum - grade_sum * (submissions + 1) / 2,"
    " (pow(submissions, 3) - submissions) / 12)"
)


def build_feature_snapshots(log: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Build one row per snapshot date and student with a completed submission before that date.

    To avoid duplicating the log per date, each row is assigned to the period ending at the first
    snapshot that includes it. Snapshots are cumulative aggregates over a student's periods.
    """
    sorted_dates = sorted(set(dates))
    if not sorted_dates:
        raise ValueError("Name at least one snapshot date.")
    dates_array = "array(" + ", ".join(f"DATE '{day}'" for day in sorted_dates) + ")"
    cases = (
        f"WHEN completed_at < TIMESTAMP_NTZ '{day}' THEN {i}"
        for i, day in enumerate(sorted_dates)
    )
    period_expr = f"CASE {' '.join(cases)} END"

    def aggregate_by_period(groups: Groups) -> DataFrame:
        # Rows outside every snapshot sort last, so they don't affect earlier positions or windows.
        windowed = with_series(
            groups.ordered(SUBMISSION_SORT_COLUMNS), [rolling("grade", 3)]
        )
        included_df = windowed.derive({"period": period_expr}).rows.filter(
            "period IS NOT NULL"
        )
        return aggregate(
            included_df,
            [STUDENT, "period"],
            {k: sql for k, (sql, _) in _PARTIAL_AGGREGATES.items()},
        )

    grades_df = log.filter(f"{STUDENT} IS NOT NULL").select(
        STUDENT, *SUBMISSION_SORT_COLUMNS, "grade"
    )
    window = f"PARTITION BY {STUDENT} ORDER BY period"
    window_exprs = {
        name: f"{merge}({name}) OVER ({window})"
        for name, (_, merge) in _PARTIAL_AGGREGATES.items()
    }
    window_exprs["next_period"] = (
        f"lead(period, 1, {len(sorted_dates)}) OVER ({window})"
    )
    snapshots_df = (
        apply_per_group(grades_df, [STUDENT], aggregate_by_period)
        .select(STUDENT, "period", *aliased_columns(window_exprs))
        .selectExpr(
            "*",
            f"explode(slice({dates_array}, period + 1, next_period - period)) AS snapshot_date",
        )
    )
    snapshot_ts = "CAST(snapshot_date AS TIMESTAMP_NTZ)"
    features = {
        "grade_mean": finite_or("try_divide(grade_sum, grades)", "0"),
        "grade_trend": finite_or(f"IF(grades = submissions, {_TREND}, NULL)", "0"),
        "grade_momentum": finite_or(
            "IF(submissions > 3, recent_mean - early_mean, NULL)", "0"
        ),
        "time_since_last_hours": hours_between("last_completed", snapshot_ts),
    }
    return snapshots_df.select(
        "snapshot_date", STUDENT, "submissions", *aliased_columns(features)
    )
