"""DuckDB SQL reference implementations of this package's queries, used as test oracles.

The SQL is a straightforward single-node version of each definition, using windows and lists over
each student's full history, so it is independent of the algorithms in the Spark code.
"""

from labtrail.features import catalog
from labtrail.features.extras import POWER_INPUTS
from labtrail.sources.duckdb_sql import BOTH_LOGS, TEST_LOG, TRAIN_LOG


def enriched_log_sql(log: str) -> str:
    """Return a DuckDB subquery that adds all derived per-row columns to a typed log."""
    return f"""(
WITH by_type AS (
    SELECT *, coalesce(completed_at, started_at) AS submitted,
           coalesce(raw_minutes, CASE WHEN lab_type IS NOT NULL
               THEN median(raw_minutes) OVER (PARTITION BY lab_type) END) AS type_filled
    FROM {log}),
dated AS (
    SELECT *, coalesce(type_filled, median(type_filled) OVER (), 0) AS duration_minutes,
           (completed_at IS NULL)::INT AS is_time_missing,
           coalesce(hour(submitted), -1)::INT AS hour_submit,
           coalesce(isodow(submitted) - 1, -1)::INT AS day_of_week,
           coalesce(day(submitted), -1)::INT AS day_of_month,
           coalesce(month(submitted), -1)::INT AS month_of_year,
           median(grade) OVER () AS log_median,
           row_number() OVER (PARTITION BY student_pid ORDER BY completed_at NULLS LAST, row_id)
               AS place
    FROM by_type),
filled AS (
    SELECT *, last_value(grade IGNORE NULLS) OVER (PARTITION BY student_pid ORDER BY place)
        AS carried
    FROM dated)
SELECT *,
       (hour_submit >= 22 OR hour_submit <= 4)::INT AS is_night,
       (day_of_week >= 5)::INT AS is_weekend,
       (hour_submit BETWEEN 9 AND 17)::INT AS is_business_hours,
       avg(grade) OVER (w ROWS 2 PRECEDING) AS grade_roll_mean_3,
       avg(grade) OVER (w ROWS 4 PRECEDING) AS grade_roll_mean_5,
       coalesce(stddev_samp(grade) OVER (w ROWS 2 PRECEDING), 0) AS grade_roll_std_3,
       avg(grade) OVER w AS cumulative_avg_grade,
       coalesce(grade - lag(grade) OVER w, 0) AS grade_diff,
       coalesce(carried / nullif(lag(carried) OVER w, 0) - 1, 0) AS grade_pct_change,
       coalesce(duration_minutes - lag(duration_minutes) OVER w, 0) AS duration_diff,
       coalesce(date_diff('second', lag(completed_at) OVER w, completed_at) / 3600, 0)
           AS time_gap_hours,
       count(*) OVER (PARTITION BY student_pid, hour_submit) AS same_hour,
       count(*) OVER (PARTITION BY student_pid, day_of_week) AS same_weekday
FROM filled
WINDOW w AS (PARTITION BY student_pid ORDER BY place))"""


def _standardized_moment_sql(column: str, power: int, offset: int = 0) -> str:
    moment = f"avg(pow({column} - {column}_centre, {power}))"
    denominator = f"pow(avg(pow({column} - {column}_centre, 2)), {power / 2})"
    is_defined = (
        f"count(*) > 2 AND count({column}) = count(*) AND count(DISTINCT {column}) > 1"
    )
    return f"CASE WHEN {is_defined} THEN {moment} / {denominator} - {offset} ELSE 0 END"


def _longest_run_sql(condition: str) -> str:
    match_mask = (
        f"string_agg(CASE WHEN {condition} THEN 'x' ELSE ' ' END, '' ORDER BY place)"
    )
    return f"length(list_max(string_split({match_mask}, ' ')))"


def _last_non_null_sql(column: str) -> str:
    return f"coalesce(last({column} ORDER BY place) FILTER ({column} IS NOT NULL), 0)"


def features(log: str) -> str:
    """Return a DuckDB subquery that computes all per-student features from a typed log."""
    return f"""(
WITH centred AS (
    SELECT *, avg(grade) OVER (PARTITION BY student_pid) AS grade_centre,
           avg(duration_minutes) OVER (PARTITION BY student_pid) AS duration_minutes_centre
    FROM {enriched_log_sql(log)} WHERE student_pid IS NOT NULL),
students AS (
    SELECT student_pid, count(*) AS submissions, any_value(log_median) AS log_median,
        list(grade ORDER BY place) AS grades,
        count(grade) AS grade_count,
        coalesce(avg(grade), 0) AS grade_mean,
        coalesce(max(grade), 0) AS grade_max,
        coalesce(min(grade), 0) AS grade_min,
        coalesce(sum(grade), 0) AS grade_sum,
        coalesce(stddev_samp(grade), 0) AS grade_std,
        coalesce(median(grade), 0) AS grade_median,
        coalesce(first(grade ORDER BY place) FILTER (grade IS NOT NULL), 0) AS grade_first,
        {_last_non_null_sql("grade")} AS grade_last,
        {_standardized_moment_sql("grade", 3)} AS grade_skew,
        {_standardized_moment_sql("grade", 4, 3)} AS grade_kurt,
        CASE WHEN count(*) > 1 AND count(grade) = count(*) THEN regr_slope(grade, place) ELSE 0 END
            AS grade_trend,
        {_last_non_null_sql("grade_roll_mean_3")} AS grade_roll_mean_3_last,
        coalesce(avg(grade_roll_mean_3), 0) AS grade_roll_mean_3_mean,
        {_last_non_null_sql("grade_roll_std_3")} AS grade_roll_std_3_last,
        avg(grade_roll_std_3) AS grade_roll_std_3_mean,
        {_last_non_null_sql("cumulative_avg_grade")} AS cumulative_avg_grade_last,
        max(place) AS cumulative_submissions_last,
        avg(grade_diff) AS grade_diff_mean,
        coalesce(stddev_samp(grade_diff), 0) AS grade_diff_std,
        min(grade_diff) AS grade_diff_min,
        max(grade_diff) AS grade_diff_max,
        count(*) FILTER (grade_diff > 0) AS grade_diff_pos_count,
        count(*) FILTER (grade_diff < 0) AS grade_diff_neg_count,
        avg(grade_pct_change) AS grade_pct_change_mean,
        coalesce(stddev_samp(grade_pct_change), 0) AS grade_pct_change_std,
        {_longest_run_sql("grade_diff > 0")} AS max_improvement_streak,
        {_longest_run_sql("grade_diff < 0")} AS max_decline_streak,
        avg(duration_minutes) AS duration_minutes_mean,
        sum(duration_minutes) AS duration_minutes_sum,
        max(duration_minutes) AS duration_minutes_max,
        min(duration_minutes) AS duration_minutes_min,
        coalesce(stddev_samp(duration_minutes), 0) AS duration_minutes_std,
        median(duration_minutes) AS duration_minutes_median,
        {_standardized_moment_sql("duration_minutes", 3)} AS duration_minutes_skew,
        avg(time_gap_hours) AS time_gap_hours_mean,
        coalesce(stddev_samp(time_gap_hours), 0) AS time_gap_hours_std,
        max(time_gap_hours) AS time_gap_hours_max,
        min(time_gap_hours) AS time_gap_hours_min,
        avg(duration_diff) AS duration_diff_mean,
        coalesce(stddev_samp(duration_diff), 0) AS duration_diff_std,
        count(topic) AS topic_count,
        count(DISTINCT topic) AS topic_nunique,
        sum(is_night)::BIGINT AS is_night_sum,
        sum(is_weekend)::BIGINT AS is_weekend_sum,
        sum(is_time_missing)::BIGINT AS is_time_missing_sum,
        avg(is_night) AS is_night_mean,
        avg(is_weekend) AS is_weekend_mean,
        avg(is_business_hours) AS is_business_hours_mean,
        avg(is_time_missing) AS is_time_missing_mean,
        avg(hour_submit) AS hour_submit_mean,
        avg(day_of_week) AS day_of_week_mean,
        first(hour_submit ORDER BY same_hour DESC, hour_submit) AS hour_submit_mode,
        first(day_of_week ORDER BY same_weekday DESC, day_of_week) AS day_of_week_mode,
        min(started_at) AS first_started,
        max(completed_at) AS last_completed,
        date_diff('second', min(started_at), max(completed_at)) / 3600 AS span,
        date_diff('second', max(completed_at), TIMESTAMP '2024-07-01') / 3600 AS known_hours,
        last(lab_type ORDER BY place) FILTER (lab_type IS NOT NULL) AS last_lab_type
    FROM centred GROUP BY student_pid)
SELECT *,
       1 / (grade_std + 0.1) AS grade_consistency,
       grade_max - grade_min AS performance_range,
       coalesce(grade_std / nullif(grade_mean + 0.1, 0), 0) AS grade_cv,
       CASE WHEN grade_count > 0 THEN grade_mean - log_median ELSE 0 END AS grade_vs_median,
       grade_trend * grade_count AS improvement_rate,
       grade_first AS early_performance,
       grade_last AS late_performance,
       CASE WHEN submissions < 4 THEN 0 ELSE coalesce((grades[-3] + grades[-2] + grades[-1]) / 3
           - (grades[1] + grades[2] + grades[3]) / 3, 0) END AS grade_momentum,
       coalesce(grade_sum / nullif(duration_minutes_sum + 1e-6, 0), 0) AS efficiency_score,
       topic_count / (topic_nunique + 1) AS intensity,
       is_time_missing_sum / (topic_count + 1) AS missing_time_rate,
       coalesce(span, 0) AS time_between_first_last_hours,
       coalesce(grade_count / nullif(span / 24 + 1, 0), 0) AS avg_submission_rate_per_day,
       coalesce(known_hours, median(known_hours) OVER (), 0) AS time_since_last_hours
FROM students)"""


def lab_type_features_sql(log: str) -> str:
    """Return a DuckDB subquery for `log`'s lab type features, using the training log's lab types."""
    return f"""(
WITH types AS (
    SELECT lab_type, count(grade) > 0 AS graded FROM {TRAIN_LOG}
    WHERE student_pid IS NOT NULL AND lab_type IS NOT NULL GROUP BY ALL),
observed AS (
    SELECT student_pid, lab_type, count(grade) AS n, avg(grade) AS mean FROM {log}
    WHERE student_pid IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT * FROM (SELECT DISTINCT student_pid FROM observed) JOIN types ON true
    LEFT JOIN observed USING (student_pid, lab_type))
SELECT student_pid, 'count_' || lab_type AS feature, coalesce(n, 0)::DOUBLE AS feature_value
FROM grid
UNION ALL
SELECT student_pid, 'avg_grade_' || lab_type, coalesce(mean, 0) FROM grid WHERE graded)"""


def feature_matrix_sql(log: str) -> str:
    """Return a DuckDB subquery with every model feature for `log`, in long format."""
    columns = ", ".join(f"{name}::DOUBLE AS {name}" for name in catalog.MODEL_FEATURES)
    return f"""(
SELECT * FROM (UNPIVOT (SELECT student_pid, {columns} FROM {features(log)})
    ON COLUMNS(* EXCLUDE (student_pid)) INTO NAME feature VALUE feature_value)
UNION ALL
SELECT * FROM {lab_type_features_sql(log)})"""


def _per_submission_sql(columns: str) -> str:
    subquery = enriched_log_sql(TRAIN_LOG)
    return f"SELECT row_id, student_pid, {columns} FROM {subquery} WHERE student_pid IS NOT NULL"


def _per_student_sql(*columns: str) -> str:
    return f"SELECT student_pid, {', '.join(columns)} FROM {features(TRAIN_LOG)}"


def _per_cohort_sql(columns: str) -> str:
    return f"""
SELECT 'train' AS cohort, student_pid, {columns} FROM {features(TRAIN_LOG)}
UNION ALL
SELECT 'test', student_pid, {columns} FROM {features(TEST_LOG)}"""


IMPUTED_DURATIONS_SQL = f"SELECT row_id, raw_minutes, is_time_missing, duration_minutes FROM {enriched_log_sql(TRAIN_LOG)}"
CALENDAR_FLAGS_SQL = f"""
SELECT row_id, hour_submit, day_of_week, day_of_month, month_of_year,
       is_night, is_weekend, is_business_hours
FROM {enriched_log_sql(TRAIN_LOG)}"""
ROLLING_GRADES_SQL = _per_submission_sql(
    "grade_roll_mean_3, grade_roll_mean_5, grade_roll_std_3"
)
CUMULATIVE_GRADES_SQL = _per_submission_sql(
    "place AS cumulative_submissions, cumulative_avg_grade"
)
GRADE_CHANGES_SQL = _per_submission_sql("grade_diff, grade_pct_change")
PACE_CHANGES_SQL = _per_submission_sql("time_gap_hours, duration_diff")

STUDENT_FEATURES_SQL = _per_student_sql(*catalog.MODEL_FEATURES)
GRADE_STATS_SQL = _per_student_sql(*catalog.GRADE_LEVEL)
GRADE_SHAPE_SQL = _per_student_sql(*catalog.GRADE_SHAPE)
GRADE_DISPERSION_SQL = _per_student_sql(*catalog.GRADE_DISPERSION)
GRADE_VS_MEDIAN_SQL = _per_student_sql("log_median", "grade_vs_median")
ROLLING_GRADE_SUMMARY_SQL = _per_student_sql(*catalog.ROLLING_GRADES)
GRADE_CHANGE_SUMMARY_SQL = _per_student_sql(*catalog.GRADE_CHANGES)
GRADE_TREND_SQL = _per_student_sql(*catalog.GRADE_TREND)
GRADE_MOMENTUM_SQL = _per_student_sql("submissions", "grade_momentum")
GRADE_STREAKS_SQL = _per_student_sql(*catalog.GRADE_STREAKS)
DURATION_STATS_SQL = _per_student_sql(*catalog.DURATIONS)
TOPIC_COVERAGE_SQL = _per_student_sql(*catalog.TOPICS)
WORK_HABIT_RATES_SQL = _per_student_sql(*catalog.WORK_HABITS)
USUAL_SUBMIT_TIMES_SQL = _per_student_sql(*catalog.USUAL_TIMES)
PACE_SUMMARY_SQL = _per_student_sql(*catalog.PACE)
ACTIVITY_SPAN_SQL = _per_student_sql(
    "first_started", "last_completed", *catalog.ACTIVITY
)
LAST_LAB_TYPE_SQL = _per_student_sql("last_lab_type")
LAB_TYPE_PIVOT_SQL = f"SELECT * FROM {lab_type_features_sql(TRAIN_LOG)}"

INTERACTION_FEATURES_SQL = _per_cohort_sql(
    """grade_mean * efficiency_score AS grade_eff_inter,
       grade_mean * grade_trend AS grade_trend_inter,
       grade_mean * topic_count AS volume_quality,
       grade_mean * grade_consistency AS consistent_high_performer"""
)
POWER_FEATURES_SQL = _per_cohort_sql(
    ", ".join(
        f"pow({name}, 2) AS {name}_sq, sqrt(abs({name})) AS {name}_sqrt"
        for name in POWER_INPUTS
    )
)

WEEKLY_SNAPSHOTS_SQL = f"""
WITH seen AS (
    SELECT monday, student_pid, count(*) AS submissions, count(grade) AS graded,
           coalesce(avg(grade), 0) AS grade_mean, regr_slope(grade, place) AS slope,
           list(grade ORDER BY place) AS grades, max(completed_at) AS latest
    FROM generate_series(TIMESTAMP '2024-01-22', TIMESTAMP '2024-05-20', INTERVAL 7 DAY) m(monday)
    JOIN {enriched_log_sql(TRAIN_LOG)} ON completed_at < monday
    WHERE student_pid IS NOT NULL GROUP BY ALL)
SELECT monday::DATE AS snapshot_date, student_pid, submissions, grade_mean,
       CASE WHEN submissions > 1 AND graded = submissions THEN slope ELSE 0 END AS grade_trend,
       CASE WHEN submissions < 4 THEN 0 ELSE coalesce((grades[-3] + grades[-2] + grades[-1]) / 3
           - (grades[1] + grades[2] + grades[3]) / 3, 0) END AS grade_momentum,
       date_diff('second', latest, monday) / 3600 AS time_since_last_hours
FROM seen
"""

TOPIC_PROFILE_SQL = f"""
SELECT topic, count(grade) AS grade_count, avg(grade) AS grade_mean,
       stddev_samp(grade) AS grade_std, median(grade) AS grade_median,
       count(DISTINCT student_pid) AS student_pid_nunique,
       first(lab_type ORDER BY alike DESC, lab_type) FILTER (lab_type IS NOT NULL) AS lab_type_mode
FROM (SELECT *, count(*) OVER (PARTITION BY topic, lab_type) AS alike FROM {TRAIN_LOG})
WHERE topic IS NOT NULL GROUP BY topic
"""

EVENT_LOG_FEATURES_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER w AS place, value - lag(value) OVER w AS step
    FROM (SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM events)
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY ts NULLS LAST, event_id, value NULLS LAST)),
users AS (
    SELECT user_id, count(*) AS event_count, coalesce(avg(value), 0) AS value_mean,
           {_last_non_null_sql("value")} AS value_last,
           CASE WHEN count(*) > 1 AND count(value) = count(*) THEN regr_slope(value, place)
               ELSE 0 END AS value_trend,
           list(value ORDER BY place) AS v,
           {_longest_run_sql("step > 0")} AS max_rise_streak,
           {_longest_run_sql("step < 0")} AS max_fall_streak
    FROM placed GROUP BY user_id)
SELECT user_id, event_count, value_mean, value_last, value_trend,
       CASE WHEN event_count < 4 THEN 0
           ELSE coalesce((v[-3] + v[-2] + v[-1] - v[1] - v[2] - v[3]) / 3, 0) END AS value_momentum,
       max_rise_streak, max_fall_streak
FROM users
"""

RECENCY_QUANTILES_SQL = f"""
WITH students AS (
    SELECT cohort, date_diff('second', max(completed_at), TIMESTAMP '2024-07-01') / 3600 AS hours
    FROM {BOTH_LOGS} WHERE student_pid IS NOT NULL GROUP BY cohort, student_pid)
SELECT cohort, unnest([10, 25, 50, 75, 90, 99]) AS percentile,
       unnest(quantile_cont(hours, [0.1, 0.25, 0.5, 0.75, 0.9, 0.99])) AS hours
FROM (VALUES ('train'), ('test')) AS cohorts(cohort) LEFT JOIN students USING (cohort)
GROUP BY cohort
"""
