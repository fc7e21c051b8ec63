"""DuckDB SQL equivalents of this package's queries, used as references in the tests."""

_MONTHS = (
    "january february march april may june july august september october november december"
).replace(" ", "|")


def parse_timestamp_sql(column: str) -> str:
    """Return DuckDB SQL that parses a day-first timestamp string."""
    normalized = (
        rf"lower(trim(regexp_replace({column}, '[ \t\n\v\f\r]+', ' ', 'g'), ' '))"
    )
    numeric_pattern = r"\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?"
    month_name_pattern = rf"\d\d? ({_MONTHS}) \d{{4}} (0?[1-9]|1[0-2]):[0-5]\d [ap]m"
    return f"""CASE
        WHEN regexp_matches({normalized}, '[/ ]0000 ') THEN NULL
        WHEN regexp_full_match({normalized}, '{numeric_pattern}')
            THEN try_strptime({normalized}, ['%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S'])
        WHEN regexp_full_match({normalized}, '{month_name_pattern}') THEN try_strptime({normalized}, '%d %B %Y %I:%M %p')
    END"""


def typed_log_sql(
    table: str, started_col: str = "started", completed_col: str = "completed_on"
) -> str:
    """Return a DuckDB subquery that converts a raw log to a typed log and adds `raw_minutes`."""
    return f"""(
    SELECT *, date_diff('second', started_at, completed_at) / 60 AS raw_minutes
    FROM (SELECT * REPLACE (CASE WHEN isfinite(grade) THEN grade END AS grade),
                 {parse_timestamp_sql(started_col)} AS started_at,
                 {parse_timestamp_sql(completed_col)} AS completed_at
          FROM {table}))"""


TRAIN_LOG = typed_log_sql("lab_reports_train", "started_on", "completed")
TEST_LOG = typed_log_sql("lab_reports_test")
BOTH_LOGS = f"""(
    SELECT 'train' AS cohort, * FROM {TRAIN_LOG}
    UNION ALL BY NAME
    SELECT 'test' AS cohort, * FROM {TEST_LOG})"""

PARSED_TIMESTAMPS_SQL = (
    f"SELECT cohort, row_id, started_at, completed_at FROM {BOTH_LOGS}"
)

EVENT_ORDER_SQL = f"""
SELECT row_id, student_pid, completed_at,
       row_number() OVER (ORDER BY student_pid NULLS LAST, completed_at NULLS LAST, row_id)
           AS log_position,
       CASE WHEN student_pid IS NOT NULL THEN
           row_number() OVER (PARTITION BY student_pid ORDER BY completed_at NULLS LAST, row_id)
       END AS student_position
FROM {TRAIN_LOG}
"""

MERGED_LOG_SQL = """
SELECT row_id, student_pid, started, completed_on, grade, topic, lab_type, update_id
FROM (SELECT * FROM lab_reports_test UNION ALL BY NAME SELECT * FROM lab_report_updates)
QUALIFY row_number() OVER (
    PARTITION BY row_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
"""
