"""Feature queries over a data folder. Queries read the training log unless noted otherwise."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from labtrail.concurrency import run_concurrently
from labtrail.features import catalog, estimates, extras
from labtrail.features.lab_types import list_lab_type_features
from labtrail.features.sequences import build_sequence_features
from labtrail.features.snapshots import build_feature_snapshots
from labtrail.features.students import (
    unpivot_matrix,
    to_feature_matrix,
    build_student_features,
)
from labtrail.features.submissions import (
    CALENDAR_FLAGS,
    CALENDAR_PARTS,
    with_calendar,
    with_durations,
)
from labtrail.functions import times
from labtrail.functions.literals import time_literal
from labtrail.operators import series
from labtrail.operators.frames import local_table, aliased_columns, union_tagged
from labtrail.operators.groups import Groups, apply_per_group
from labtrail.operators.order_statistics import exact_quantiles
from labtrail.operators.scans import POSITION
from labtrail.operators.summaries import aggregate_by_spec
from labtrail.sources.folder import COHORTS, DataFolder
from labtrail.sources.layouts import STUDENT, SUBMISSION_SORT_COLUMNS
from labtrail.sources.ordering import write_bucketed_log
from labtrail.storage.scratch import measure, new_scratch_path
from labtrail.storage.versions import replace_table

# The reporting term: the reference time for recency, and the Monday of each week.
AS_OF = datetime(2024, 7, 1)
TERM_MONDAYS = [date(2024, 1, 22) + timedelta(weeks=week) for week in range(18)]


def impute_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return submission durations, imputing nulls with the lab type median or the global median."""
    df = with_calendar(with_durations(DataFolder(spark, folder).log()))
    return df.select("row_id", "raw_minutes", "is_time_missing", "duration_minutes")


def calendar_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submission's calendar parts and its night, weekend and business-hours flags."""
    df = with_calendar(DataFolder(spark, folder).log())
    return df.select("row_id", *CALENDAR_PARTS, *CALENDAR_FLAGS)


def rolling_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's rolling grade mean (3 and 5 rows) and standard deviation (3 rows)."""
    windows = [series.rolling("grade", 3), series.rolling("grade", 5)]
    names = ("grade_roll_mean_3", "grade_roll_mean_5", "grade_roll_std_3")
    return _compute_per_submission(
        _grades(spark, folder), windows, {name: name for name in names}
    )


def cumulative_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return the student's cumulative submission count and mean grade at each submission."""
    return _compute_per_submission(
        _grades(spark, folder),
        [series.expanding_mean("grade")],
        {
            "cumulative_submissions": POSITION,
            "cumulative_avg_grade": "grade_mean_so_far",
        },
    )


def grade_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each submission's absolute and relative change from the student's previous grade."""
    return _compute_per_submission(
        _grades(spark, folder),
        [series.changes("grade"), series.relative_changes("grade")],
        {"grade_diff": "grade_diff", "grade_pct_change": "grade_pct_change"},
    )


def pace_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gap in hours and duration change between a student's consecutive submissions."""
    df = with_durations(DataFolder(spark, folder).log())
    return _compute_per_submission(
        df.select(STUDENT, *SUBMISSION_SORT_COLUMNS, "duration_minutes"),
        [series.time_gaps("completed_at"), series.changes("duration_minutes")],
        {
            "time_gap_hours": "completed_at_gap_hours",
            "duration_diff": "duration_minutes_diff",
        },
    )


def all_student_features(
    spark: SparkSession, folder: str, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the 68 features used by every model, with one row per student."""
    log = DataFolder(spark, folder, time_formats).log()
    return build_student_features(log, catalog.MODEL_FEATURES, AS_OF)


def bucketed_student_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write the log bucketed by student, and build the 68 features from it without a shuffle."""
    log = write_bucketed_log(
        DataFolder(spark, folder).log(), new_scratch_path(spark, "bucketed-log")
    )
    return build_student_features(log, catalog.MODEL_FEATURES, AS_OF)


def recency_quantiles(
    spark: SparkSession,
    folder: str,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Return exact percentiles of the hours since each student's last completion, per cohort.

    These show typical periods of inactivity, which helps decide when to send a reminder.
    """

    def compute_cohort_quantiles(cohort: str) -> list[tuple]:
        latest_df = build_student_features(
            DataFolder(spark, folder).log(cohort), ["last_completed"]
        )
        hours = times.hours_between("last_completed", time_literal(AS_OF))
        recency = measure(latest_df.selectExpr(f"{hours} AS hours"))
        probabilities = [percentile / 100 for percentile in percentiles]
        quantiles = exact_quantiles(recency.rows, "hours", probabilities, recency.count)
        return [(cohort, *pair) for pair in zip(percentiles, quantiles)]

    train, test = run_concurrently(
        spark, [partial(compute_cohort_quantiles, cohort) for cohort in COHORTS]
    )
    return local_table(
        spark, train + test, "cohort STRING, percentile INT, hours DOUBLE"
    )


def grade_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics of each student's grades, including the median, first and last."""
    return _compute_per_student(spark, folder, catalog.GRADE_LEVEL)


def grade_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's grade skewness and excess kurtosis, or 0 if any grade is missing."""
    return _compute_per_student(spark, folder, catalog.GRADE_SHAPE)


def grade_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's grade consistency, range and coefficient of variation."""
    return _compute_per_student(spark, folder, catalog.GRADE_DISPERSION)


def grade_vs_median(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each student's mean grade with the exact median of all submissions."""
    return _compute_per_student(spark, folder, ["log_median", *catalog.GRADE_STANDING])


def rolling_grade_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest and mean values of each student's rolling and cumulative grades."""
    return _compute_per_student(spark, folder, catalog.ROLLING_GRADES)


def grade_change_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's grade change statistics, with counts of increases and decreases."""
    return _compute_per_student(spark, folder, catalog.GRADE_CHANGES)


def grade_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the slope of each student's grades across submissions, with start and end values."""
    return _compute_per_student(spark, folder, catalog.GRADE_TREND)


def grade_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean of each student's last three grades minus the mean of their first three."""
    return _compute_per_student(spark, folder, ["submissions", *catalog.GRADE_MOMENTUM])


def grade_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's longest streaks of increasing and decreasing grades."""
    return _compute_per_student(spark, folder, catalog.GRADE_STREAKS)


def duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's duration statistics and grade points earned per minute."""
    return _compute_per_student(spark, folder, catalog.DURATIONS)


def topic_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's distinct topic count and how often they repeat topics."""
    return _compute_per_student(spark, folder, catalog.TOPICS)


def work_habit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's rates of night, weekend, business-hours and incomplete submissions."""
    return _compute_per_student(spark, folder, catalog.WORK_HABITS)


def usual_submit_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean and mode of each student's submission hour and weekday."""
    return _compute_per_student(spark, folder, catalog.USUAL_TIMES)


def pace_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-student statistics on gaps between completions and changes in duration."""
    return _compute_per_student(spark, folder, catalog.PACE)


def activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's activity span, daily activity rate and recency."""
    return _compute_per_student(
        spark, folder, ["first_started", "last_completed", *catalog.ACTIVITY]
    )


def last_lab_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lab type of each student's latest submission."""
    return _compute_per_student(spark, folder, ["last_lab_type"])


def lab_type_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Write each student's grade mean and count per lab type, and return them in long format."""
    log = DataFolder(spark, folder).log()
    features = list_lab_type_features(log)
    pivot_df = replace_table(
        build_student_features(log, features),
        new_scratch_path(spark, "lab-type-grades"),
    )
    return unpivot_matrix(to_feature_matrix(pivot_df, features), features).drop(
        "feature_index"
    )


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean grade times each of efficiency, trend, volume and consistency for both cohorts."""
    return _compute_per_cohort(spark, folder, extras.INTERACTIONS)


def power_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the squares and square roots of six key features for both cohorts."""
    return _compute_per_cohort(spark, folder, extras.POWERS)


def weekly_feature_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's main features as of the start of every week of the term."""
    return build_feature_snapshots(DataFolder(spark, folder).log(), TERM_MONDAYS)


def topic_aggregates_by_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Return each topic's grade statistics, distinct student count and most frequent lab type."""
    spec = {
        "grade": ["count", "mean", "std", "median"],
        STUDENT: ["nunique"],
        "lab_type": ["mode"],
    }
    return aggregate_by_spec(DataFolder(spark, folder).log(), ["topic"], spec)


def event_log_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sequence features for each user in the `events` table."""
    # Events may be exact duplicates. Breaking ties by file position lets long runs of them be split.
    tie_breaker = "xxhash64(_metadata.file_path, _metadata.row_index) AS place"
    events = DataFolder(spark, folder).table("events").selectExpr("*", tie_breaker)
    return build_sequence_features(
        events, "user_id", ["ts", "event_id", "value", "place"], "value"
    )


def approx_lab_type_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lab type's approximate median duration and grade."""
    return estimates.estimate_lab_type_medians(DataFolder(spark, folder).log())


def approx_student_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's approximate median grade and distinct topic count."""
    return estimates.estimate_student_stats(DataFolder(spark, folder).log())


def approx_recency_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Return each student's hours since last completion, imputed with the approximate median."""
    return estimates.impute_recency_with_approx_median(
        DataFolder(spark, folder).log(), AS_OF
    )


def _grades(spark: SparkSession, folder: str) -> DataFrame:
    return (
        DataFolder(spark, folder)
        .log()
        .select(STUDENT, *SUBMISSION_SORT_COLUMNS, "grade")
    )


def _compute_per_submission(
    log: DataFrame,
    series_specs: Sequence[series.Series],
    output_exprs: Mapping[str, str],
) -> DataFrame:
    def compute_series(groups: Groups) -> DataFrame:
        df = series.with_series(
            groups.ordered(SUBMISSION_SORT_COLUMNS), series_specs
        ).rows
        return df.select("row_id", STUDENT, *aliased_columns(output_exprs))

    return apply_per_group(
        log.filter(f"{STUDENT} IS NOT NULL"), [STUDENT], compute_series
    )


def _compute_per_student(
    spark: SparkSession, folder: str, features: Iterable[str], cohort: str = "train"
) -> DataFrame:
    return build_student_features(
        DataFolder(spark, folder).log(cohort), features, AS_OF
    )


def _compute_per_cohort(
    spark: SparkSession, folder: str, features: Collection[str]
) -> DataFrame:
    tasks = [
        partial(_compute_per_student, spark, folder, features, cohort)
        for cohort in COHORTS
    ]
    return union_tagged("cohort", dict(zip(COHORTS, run_concurrently(spark, tasks))))
