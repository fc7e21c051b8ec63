"""Order-dependent features computed over an out-of-order stream."""

from pyspark.sql import DataFrame

from labtrail.functions.numbers import finite_or
from labtrail.operators.frames import aggregate, derive, union_all
from labtrail.sources.layouts import STUDENT, to_typed_log
from labtrail.storage.incremental import KeyedTable
from labtrail.streaming.job import StreamJob

FRAME = 3

# The field order sorts submissions by completion time (nulls last), then by row id.
_ENTRY_SQL = "struct(completed_at IS NULL AS unfinished, completed_at, row_id, grade)"
_ENTRY_TYPE = "STRUCT<unfinished BOOLEAN, completed_at TIMESTAMP_NTZ, row_id BIGINT, grade DOUBLE>"


class RecentPerformance(StreamJob):
    """Maintains each student's latest grade, recent mean and momentum.

    These depend only on a student's first three rows, last three rows and last graded row. A
    discarded row can never qualify again, so at most seven rows per student are stored.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        log_df = to_typed_log(stream_df).filter(f"{STUDENT} IS NOT NULL")
        return log_df.selectExpr(STUDENT, f"{_ENTRY_SQL} AS entry")

    def apply(self, batch_df: DataFrame, version: int) -> None:
        affected_students = batch_df.select(STUDENT).distinct()
        stored_df = self._students.read(before=version, matching=affected_students)
        candidates_df = select_boundary_entries(batch_df).union(
            stored_df.selectExpr(STUDENT, "explode(ends) AS entry")
        )
        merged_df = aggregate(
            candidates_df, [STUDENT], {"ends": "sort_array(collect_set(entry))"}
        )
        self._students.upsert(_with_performance_features(merged_df), version)

    def result(self) -> DataFrame:
        return self._students.read().drop("ends")

    @property
    def _students(self) -> KeyedTable:
        schema = (
            f"{STUDENT} STRING, grade_last DOUBLE, recent_mean DOUBLE, grade_momentum DOUBLE,"
            f" ends ARRAY<{_ENTRY_TYPE}>"
        )
        return self._keyed_table("students", schema, STUDENT)


def select_boundary_entries(entries_df: DataFrame) -> DataFrame:
    """Return each student's first and last `FRAME` entries and last graded entry.

    Spark also applies each window group limit before the shuffle.
    """

    def select_top_n(df: DataFrame, direction: str, n: int) -> DataFrame:
        row_number_sql = (
            f"row_number() OVER (PARTITION BY {STUDENT} ORDER BY entry {direction})"
        )
        return (
            derive(df, {"place": row_number_sql}).filter(f"place <= {n}").drop("place")
        )

    return union_all(
        [
            select_top_n(entries_df, "ASC", FRAME),
            select_top_n(entries_df, "DESC", FRAME),
            select_top_n(entries_df.filter("entry.grade IS NOT NULL"), "DESC", 1),
        ]
    )


def _with_performance_features(students_df: DataFrame) -> DataFrame:
    """Prune each student's sorted `ends` array to its boundary entries and compute the features."""
    frames_df = derive(
        students_df,
        {
            "early": f"slice(ends, 1, {FRAME})",
            "recent": f"slice(reverse(ends), 1, {FRAME})",
            "graded": "slice(filter(reverse(ends), entry -> entry.grade IS NOT NULL), 1, 1)",
        },
    )
    non_null_grades = "array_compact(recent.grade)"
    # A null grade makes the frame's sum null, which propagates to the momentum.
    momentum = f"({_array_sum_sql('recent.grade')} - {_array_sum_sql('early.grade')}) / {FRAME}"
    feature_exprs = {
        "grade_last": "coalesce(get(graded, 0).grade, 0)",
        "recent_mean": f"try_divide({_array_sum_sql(non_null_grades)}, size({non_null_grades}))",
        "grade_momentum": finite_or(f"IF(size(ends) > {FRAME}, {momentum}, NULL)", "0"),
        "ends": "array_distinct(concat(early, recent, graded))",
    }
    return derive(frames_df, feature_exprs).drop("early", "recent", "graded")


def _array_sum_sql(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, grade) -> total + grade)"
