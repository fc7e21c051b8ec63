"""DuckDB reference SQL for testing this package's queries that don't involve model fitting."""

from labtrail.features.catalog import MODEL_FEATURES
from labtrail.features.duckdb_sql import feature_matrix_sql
from labtrail.sources.duckdb_sql import TEST_LOG, TRAIN_LOG

_FEATURE_INDEX = f"""(dense_rank() OVER (
    ORDER BY list_position({list(MODEL_FEATURES)}, feature) NULLS LAST, feature) - 1)::INT"""

TRAINING_MATRIX_SQL = f"""
SELECT student_pid, feature, {_FEATURE_INDEX} AS feature_index, feature_value,
       coalesce(passed = 1, false)::INT AS label
FROM {feature_matrix_sql(TRAIN_LOG)} LEFT JOIN results_train USING (student_pid)
"""

SCORING_MATRIX_SQL = f"""
SELECT student_pid, feature, {_FEATURE_INDEX} AS feature_index, feature_value
FROM {feature_matrix_sql(TEST_LOG)}
"""

CLASS_BALANCE_SQL = """
SELECT count(*) AS train_students,
       (SELECT count(DISTINCT student_pid) FROM lab_reports_test) AS test_students,
       count(*) FILTER (passed = 1) AS positives,
       count(*) FILTER (passed IS NULL) AS unlabelled,
       positives / nullif(train_students, 0) AS positive_rate
FROM (SELECT DISTINCT student_pid FROM lab_reports_train WHERE student_pid IS NOT NULL)
LEFT JOIN results_train USING (student_pid)
"""
