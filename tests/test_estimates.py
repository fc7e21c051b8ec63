"""Test that sketch-based statistics stay within their documented error bounds."""

import numpy as np
import pandas as pd

from labtrail.features import queries
from labtrail.features.estimates import estimate_student_stats
from labtrail.sources.folder import DataFolder


def load_log(spark, folder) -> pd.DataFrame:
    pdf = DataFolder(spark, folder).log().toArrow().to_pandas()
    return pdf.assign(
        minutes=(pdf.completed_at - pdf.started_at).dt.total_seconds() / 60
    )


def assert_approximate_median(estimate, values, expected_if_empty):
    values = np.asarray(pd.Series(values).dropna())
    if not len(values):
        assert estimate == expected_if_empty
        return
    assert values.min() <= estimate <= values.max()
    assert (values < estimate - 1e-9).mean() <= 0.51
    assert (values > estimate + 1e-9).mean() <= 0.51


def test_lab_type_medians(spark, any_folder):
    groups = load_log(spark, any_folder).groupby("lab_type")
    actual = queries.approx_lab_type_medians(spark, any_folder).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        group = groups.get_group(row.lab_type)
        assert (row.known_durations, row.grade_count) == (
            group.minutes.count(),
            group.grade.count(),
        )
        assert_approximate_median(row.median_minutes, group.minutes, None)
        assert_approximate_median(row.median_grade, group.grade, None)


def test_student_stats(spark, any_folder):
    groups = load_log(spark, any_folder).groupby("student_pid")
    actual = queries.approx_student_stats(spark, any_folder).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        group = groups.get_group(row.student_pid)
        assert (row.grade_count, row.topic_count) == (
            group.grade.count(),
            group.topic.count(),
        )
        assert_approximate_median(row.grade_median, group.grade, 0)
        assert (
            abs(row.topic_nunique - group.topic.nunique())
            <= 0.05 * group.topic.nunique()
        )


def test_student_stats_for_skewed_key(spark):
    log_df = spark.range(600_000).selectExpr(
        "'shared' AS student_pid", "sqrt(id) AS grade", "string(id DIV 2) AS topic"
    )
    row = estimate_student_stats(log_df).first()
    assert_approximate_median(row.grade_median, np.sqrt(np.arange(600_000)), None)
    assert abs(row.topic_nunique - 300_000) <= 0.05 * 300_000


def test_imputes_missing_recency_with_approximate_median(spark, any_folder):
    last_completed_at = (
        load_log(spark, any_folder).groupby("student_pid").completed_at.max()
    )
    hours = (queries.AS_OF - last_completed_at).dt.total_seconds() / 3600
    actual = queries.approx_recency_fill(spark, any_folder).collect()
    assert len(actual) == len(hours)
    for row in actual:
        if pd.isna(hours[row.student_pid]):
            assert row.known_hours is None
            assert_approximate_median(row.time_since_last_hours, hours, 0)
        else:
            assert (
                row.known_hours == row.time_since_last_hours == hours[row.student_pid]
            )
