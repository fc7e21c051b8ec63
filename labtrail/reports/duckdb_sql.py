"""DuckDB SQL equivalents of this package's queries, used as references in the tests."""

from labtrail.features.catalog import MODEL_FEATURES
from labtrail.features.duckdb_sql import feature_matrix_sql
from labtrail.sources.duckdb_sql import BOTH_LOGS, TEST_LOG, TRAIN_LOG


def _log_quality_sql(cohort: str, log_sql: str) -> str:
    raw_table = f"lab_reports_{cohort}"
    return f"""
SELECT '{cohort}' AS cohort, count(*) AS submissions,
       count(*) FILTER (student_pid IS NULL) AS null_students,
       count(*) FILTER (started_at IS NULL) AS unknown_starts,
       count(*) FILTER (completed_at IS NULL) AS unknown_completions,
       count(*) FILTER (raw_minutes < 0) AS negative_durations,
       count(*) FILTER (grade IS NULL) AS missing_grades,
       count(*) FILTER (grade NOT BETWEEN 0 AND 10) AS grades_out_of_range,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM {raw_table}))
           AS repeated_rows,
       (SELECT coalesce(max(n), 0) FROM (SELECT count(student_pid) AS n FROM {raw_table}
           GROUP BY student_pid)) AS largest_student_rows
FROM {log_sql}"""


LOG_QUALITY_SQL = f"{_log_quality_sql('train', TRAIN_LOG)} UNION ALL {_log_quality_sql('test', TEST_LOG)}"

LAB_TYPE_MEDIANS_SQL = f"""
SELECT cohort, lab_type, count(*) AS submissions,
       count(*) - count(raw_minutes) AS unknown_durations,
       median(raw_minutes) AS median_minutes, median(grade) AS median_grade
FROM {BOTH_LOGS} WHERE lab_type IS NOT NULL GROUP BY ALL
"""

KEY_COVERAGE_SQL = """
WITH counted AS (
    SELECT student_pid, coalesce(a.n, 0) AS train_rows, coalesce(b.n, 0) AS test_rows,
           coalesce(c.n, 0) AS roster_rows, passed IS NOT NULL AS has_label
    FROM (SELECT student_pid, count(*) AS n FROM lab_reports_train GROUP BY ALL) a
    FULL JOIN (SELECT student_pid, count(*) AS n FROM lab_reports_test GROUP BY ALL) b
        USING (student_pid)
    FULL JOIN (SELECT student_id AS student_pid, count(*) AS n FROM roster GROUP BY ALL) c
        USING (student_pid)
    FULL JOIN results_train USING (student_pid))
SELECT *, train_rows > 0 AND NOT has_label AS label_defaulted,
       roster_rows > 0 AND test_rows = 0 AS score_filled,
       test_rows > 0 AND roster_rows = 0 AS score_dropped
FROM counted WHERE student_pid IS NOT NULL
"""

COHORT_FEATURE_SHIFT_SQL = f"""
SELECT feature, train_mean, train_std, test_mean, test_std, test_mean - train_mean AS mean_shift
FROM (SELECT feature, avg(feature_value) AS train_mean, stddev_samp(feature_value) AS train_std
      FROM {feature_matrix_sql(TRAIN_LOG)} GROUP BY ALL)
FULL JOIN (SELECT feature, avg(feature_value) AS test_mean, stddev_samp(feature_value) AS test_std
           FROM {feature_matrix_sql(TEST_LOG)} GROUP BY ALL) USING (feature)
FULL JOIN (SELECT unnest({list(MODEL_FEATURES)}) AS feature) USING (feature)
"""
