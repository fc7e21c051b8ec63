"""Running totals maintained by Spark's streaming aggregation.

The state holds a few numbers per key, and each batch is partially aggregated before the shuffle,
so a hot key such as a shared account costs no more than any other.
"""

from pyspark.sql import DataFrame

from labtrail.features.students import build_student_features
from labtrail.features.submissions import SUBMIT_TIME, with_calendar
from labtrail.operators.frames import aggregate, derive
from labtrail.sources.layouts import STUDENT, to_typed_log
from labtrail.storage.incremental import KeyedTable
from labtrail.streaming.job import StreamJob

_GRADE_STATS_COLUMN_TYPES = {
    "submissions": "BIGINT",
    "grade_count": "BIGINT",
    "grade_mean": "DOUBLE",
    "grade_min": "DOUBLE",
    "grade_max": "DOUBLE",
    "grade_std": "DOUBLE",
    "is_time_missing_sum": "BIGINT",
    "last_completed": "TIMESTAMP_NTZ",
}


class GradeStats(StreamJob):
    """Maintains each student's grade statistics and latest completion time."""

    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return build_student_features(
            to_typed_log(stream_df), _GRADE_STATS_COLUMN_TYPES
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self._students.upsert(batch_df, version)

    def result(self) -> DataFrame:
        return self._students.read()

    @property
    def _students(self) -> KeyedTable:
        columns = ", ".join(
            f"{name} {dtype}" for name, dtype in _GRADE_STATS_COLUMN_TYPES.items()
        )
        return self._keyed_table("students", f"{STUDENT} STRING, {columns}", STUDENT)


class DailyActivity(StreamJob):
    """Maintains daily submission, night submission and distinct student counts, and mean grade.

    Streaming aggregations don't support distinct counts, so the job aggregates by date and student,
    then rolls those totals up again for the dates affected by each batch.
    """

    output_mode = "update"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        group_keys = {
            "activity_date": f"to_date({SUBMIT_TIME})",
            "is_student": f"{STUDENT} IS NOT NULL",
            STUDENT: f"coalesce({STUDENT}, '')",
        }
        agg_exprs = {
            "submissions": "count(*)",
            "night_submissions": "sum(is_night)",
            "grades": "count(grade)",
            "grade_sum": "sum(grade)",
        }
        return aggregate(
            derive(with_calendar(to_typed_log(stream_df)), group_keys),
            list(group_keys),
            agg_exprs,
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        dated_df = batch_df.filter("activity_date IS NOT NULL")
        self._student_days.upsert(dated_df, version)
        affected_dates = dated_df.select("activity_date").distinct()
        daily_df = aggregate(
            self._student_days.read(matching=affected_dates),
            ["activity_date"],
            {
                "submissions": "sum(submissions)",
                "night_submissions": "sum(night_submissions)",
                "students": "count_if(is_student)",
                "grade_mean": "try_divide(sum(grade_sum), sum(grades))",
            },
        )
        self._days.upsert(daily_df, version)

    def result(self) -> DataFrame:
        return self._days.read()

    @property
    def _student_days(self) -> KeyedTable:
        schema = (
            f"activity_date DATE, is_student BOOLEAN, {STUDENT} STRING,"
            " submissions BIGINT, night_submissions BIGINT, grades BIGINT, grade_sum DOUBLE"
        )
        return self._keyed_table(
            "student_days", schema, "activity_date", "is_student", STUDENT
        )

    @property
    def _days(self) -> KeyedTable:
        schema = (
            "activity_date DATE, submissions BIGINT, night_submissions BIGINT,"
            " students BIGINT, grade_mean DOUBLE"
        )
        return self._keyed_table("days", schema, "activity_date")
