"""Test feature values on a small, hand-computed log and check the job's physical plan."""

import math
import re
import statistics
from datetime import datetime

import pytest

from labtrail.features import lab_types, queries
from labtrail.features.catalog import MODEL_FEATURES
from labtrail.features.extras import with_derived_features
from labtrail.features.sequences import build_sequence_features
from labtrail.features.students import (
    build_features,
    build_student_features,
)
from labtrail.features.submissions import with_durations
from labtrail.operators.frames import local_table
from labtrail.sources.folder import DataFolder
from tests.support import (
    assert_same_rows,
    close_to,
    column,
    get_physical_plan,
    settings,
)

AS_OF = datetime(2024, 4, 8)

# Synthetic submissions. 1 April 2024 is a Monday.
LOG_ROWS = [
    (1, "A", "01/04/2024 08:30", "01/04/2024 09:00", 4.0, "t1", "pre"),
    (2, "A", "02/04/2024 17:39", "02/04/2024 17:59", 6.0, "t1", "in"),
    (3, "A", "03/04/2024 21:00", "03/04/2024 22:00", 9.0, "t2", "in"),
    (4, "A", "06/04/2024 04:49", "06/04/2024 04:59", 9.0, "t2", "pre"),
    (5, "A", "07/04/2024 04:20", "07/04/2024 05:00", 0.0, "t3", "in"),
    (6, "A", "01/04/2024 18:00", "-", 5.0, "t3", "in"),
    (7, "B", "02/04/2024 10:00", "02/04/2024 10:20", 2.0, "t1", "pre"),
    (8, "B", "03/04/2024 10:00", "03/04/2024 10:50", None, "t1", "in"),
    (9, "B", "03/04/2024 10:10", "03/04/2024 10:50", 8.0, None, "pre"),
    (10, "B", "04/04/2024 10:00", "04/04/2024 13:00", 7.0, "t2", None),
    (11, "C", "-", "-", 10.0, "t1", "post"),
    (12, "D", "05/04/2024 12:00", "05/04/2024 11:50", 7.0, "t1", "pre"),
    (13, "D", "05/04/2024 13:00", "05/04/2024 13:30", 7.0, "t1", "pre"),
    (14, "D", "05/04/2024 14:00", "05/04/2024 14:36", 7.0, "t1", "pre"),
]
DURATIONS = [30, 20, 60, 10, 40, 45, 20, 50, 40, 180, 36, -10, 30, 36]
# Expected values for students A, B, C and D, in that order.
EXPECTED_FEATURES = {
    "grade_count": [6, 3, 1, 3],
    "grade_mean": [5.5, 5.666667, 10, 7],
    "grade_median": [5.5, 7, 10, 7],
    "grade_std": [3.391165, 3.21455, 0, 0],
    "grade_last": [5, 7, 10, 7],
    "grade_skew": [-0.471903, 0, 0, 0],
    "grade_kurt": [-0.785331, 0, 0, 0],
    "grade_trend": [-0.371429, 0, 0, 0],
    "grade_momentum": [-1.666667, 0, 0, 0],
    "grade_pct_change_mean": [0, 0.71875, 0, 0],
    "max_improvement_streak": [2, 0, 0, 0],
    "max_decline_streak": [1, 1, 0, 0],
    "hour_submit_mode": [4, 10, -1, 11],
    "intensity": [1.5, 1, 0.5, 1.5],
    "grade_consistency": [0.286437, 0.3017, 10, 10],
    "grade_vs_median": [-1.5, -1.333333, 3, 0],
    "time_since_last_hours": [19, 83, 57.4, 57.4],
    "time_between_first_last_hours": [140.5, 51, 0, 2.6],
    "avg_submission_rate_per_day": [0.87538, 0.96, 0, 2.706767],
    "avg_grade_pre": [6.5, 5, 0, 7],
    "count_in": [4, 0, 0, 0],
    "grade_first": [4, 2, 10, 7],
    "early_performance": [4, 2, 10, 7],
    "late_performance": [5, 7, 10, 7],
    "performance_range": [9, 6, 0, 0],
    "improvement_rate": [-2.228571, 0, 0, 0],
    "grade_cv": [0.605565, 0.557436, 0, 0],
    "efficiency_score": [33 / 205, 17 / 290, 10 / 36, 21 / 56],
    "missing_time_rate": [1 / 7, 0, 1 / 2, 0],
    "cumulative_submissions_last": [6, 4, 1, 3],
    "cumulative_avg_grade_last": [5.5, 5.666667, 10, 7],
    "duration_minutes_median": [35, 45, 36, 30],
    "topic_count": [6, 3, 1, 3],
    "topic_nunique": [3, 2, 1, 1],
    "day_of_week_mode": [0, 2, -1, 4],
}
_GAP_MINUTES = [[0, 1979, 1681, 3299, 1441, 0], [0, 1470, 0, 1570], [0], [0, 100, 66]]
_ROLLING_VARIANCES = [[0, 2, 19 / 3, 3, 27, 61 / 3], [0, 0, 18, 0.5], [0], [0, 0, 0]]
# The remaining features are simple aggregates of these ordered, per-student series.
EXPECTED_SERIES = {
    "grade": [[4, 6, 9, 9, 0, 5], [2, 8, 7], [10], [7, 7, 7]],
    "grade_diff": [[0, 2, 3, 0, -9, 5], [0, 0, 0, -1], [0], [0, 0, 0]],
    "grade_pct_change": [[0, 0.5, 0.5, 0, -1, 0], [0, 0, 3, -0.125], [0], [0, 0, 0]],
    "grade_roll_mean_3": [
        [4, 5, 19 / 3, 8, 6, 14 / 3],
        [2, 2, 5, 7.5],
        [10],
        [7, 7, 7],
    ],
    "grade_roll_std_3": [
        [variance**0.5 for variance in series] for series in _ROLLING_VARIANCES
    ],
    "duration_minutes": [
        DURATIONS[:6],
        DURATIONS[6:10],
        DURATIONS[10:11],
        DURATIONS[11:],
    ],
    "duration_diff": [[0, -10, 40, -50, 30, 5], [0, 30, -10, 140], [0], [0, 40, 6]],
    "time_gap_hours": [[minutes / 60 for minutes in series] for series in _GAP_MINUTES],
    "hour_submit": [[9, 17, 22, 4, 5, 18], [10, 10, 10, 13], [-1], [11, 13, 14]],
    "day_of_week": [[0, 1, 2, 5, 6, 0], [1, 2, 2, 3], [-1], [4, 4, 4]],
    "is_night": [[0, 0, 1, 1, 0, 0], [0] * 4, [1], [0] * 3],
    "is_weekend": [[0, 0, 0, 1, 1, 0], [0] * 4, [0], [0] * 3],
    "is_business_hours": [[1, 1, 0, 0, 0, 0], [1] * 4, [0], [1] * 3],
    "is_time_missing": [[0, 0, 0, 0, 0, 1], [0] * 4, [1], [0] * 3],
}


def reference_statistics(values):
    mean = statistics.mean(values)
    stddev = statistics.pstdev(values)
    return {
        "mean": mean,
        "sum": sum(values),
        "min": min(values),
        "max": max(values),
        "last": values[-1],
        "std": statistics.stdev(values) if stddev else 0,
        "skew": (
            statistics.mean(((x - mean) / stddev) ** 3 for x in values) if stddev else 0
        ),
        "pos_count": sum(value > 0 for value in values),
        "neg_count": sum(value < 0 for value in values),
    }


def test_sequence_features_support_generic_event_logs(spark):
    values = {1: [1, 2, 4, 3, 5], 2: [6, math.nan, 2], None: [9]}
    rows = [
        (user, time, value)
        for user, series in values.items()
        for time, value in enumerate(series)
    ]
    events_df = local_table(spark, reversed(rows), "user INT, time INT, value DOUBLE")
    first, second = sorted(
        build_sequence_features(events_df, "user", ["time"], "value").collect()
    )
    assert tuple(first) == close_to((1, 5, 3, 5, 0.9, 4 - 7 / 3, 2, 1))
    assert tuple(second) == (2, 3, 4, 2, 0, 0, 0, 0)


def test_lab_type_high_and_low_cardinality_paths_match(
    spark, odd_folder, either_way, monkeypatch
):
    log_df = DataFolder(spark, odd_folder).log()
    features = [
        "grade_median",
        *lab_types.list_lab_type_features(log_df),
        "count_absent",
    ]
    expected_df = build_student_features(log_df, features)
    monkeypatch.setattr(lab_types, "FEW_FEATURES", 0)
    assert build_student_features(log_df, features).dtypes == expected_df.dtypes
    assert_same_rows(build_student_features(log_df, features), expected_df)
    assert_same_rows(
        build_student_features(log_df, features[1:]), expected_df.drop("grade_median")
    )


def test_derived_features_skip_missing_input_columns(spark):
    df = local_table(spark, [(4.0, -0.25)], "grade_mean DOUBLE, grade_trend DOUBLE")
    assert with_derived_features(df).drop(*df.columns).first().asDict() == {
        "grade_trend_inter": -1,
        "grade_mean_sq": 16,
        "grade_mean_sqrt": 2,
        "grade_trend_sq": 0.0625,
        "grade_trend_sqrt": 0.5,
    }
    assert with_derived_features(spark.range(1)).columns == ["id"]


def test_full_feature_set_uses_one_shuffle_and_one_sort(spark, small_folder):
    log_df = DataFolder(spark, small_folder).log()
    plan = get_physical_plan(
        build_student_features(log_df, None, AS_OF, build_features(log_df).baselines)
    )
    assert len(re.findall(r"- Exchange ", plan)) == 1
    assert len(re.findall(r"- Sort ", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_simple_features_prune_columns_and_do_not_sort(spark, small_folder):
    plan = get_physical_plan(queries.grade_dispersion(spark, small_folder))
    assert "ReadSchema: struct<student_pid:string,grade:double>" in plan
    assert "PushedFilters: [IsNotNull(student_pid)]" in plan
    assert "Sort" not in plan
