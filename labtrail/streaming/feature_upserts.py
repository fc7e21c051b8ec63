"""Maintain a feature table from a change feed that can update or reassign earlier submissions."""

from pyspark.sql import DataFrame

from labtrail.features.students import build_student_features
from labtrail.sources.layouts import STUDENT, to_typed_log
from labtrail.sources.updates import StoredLog
from labtrail.storage.incremental import KeyedTable
from labtrail.storage.scratch import materialize
from labtrail.streaming.job import StreamJob

_FEATURE_COLUMN_TYPES = {
    "submissions": "BIGINT",
    "grade_count": "BIGINT",
    "grade_mean": "DOUBLE",
    "grade_max": "DOUBLE",
    "grade_last": "DOUBLE",
    "grade_trend": "DOUBLE",
}
# Submission columns required to compute the features above.
_GRADE_COLUMN_TYPES = {
    STUDENT: "STRING",
    "row_id": "BIGINT",
    "completed_at": "TIMESTAMP_NTZ",
    "grade": "DOUBLE",
}


class FeatureUpserts(StreamJob):
    """Applies a change feed to the stored log and upserts each student's grade features.

    Aggregates such as max and trend don't support retractions, so each batch is merged into the
    stored log and the affected students are recomputed. The log is bucketed by row and a copy of
    its grades by student, so a batch reads only the buckets for its own rows and students.
    """

    def initialise(self, raw_log: DataFrame) -> None:
        """Bootstrap the log, grade and feature tables, skipping any that already exist."""
        if not self._log.exists():
            self._log.store(raw_log)
        if self._grades.next_version() == 0:
            self._grades.replace(_extract_grades(self._log.read()))
        if self._students.next_version() == 0:
            self._students.replace(
                build_student_features(self._grades.read(), _FEATURE_COLUMN_TYPES)
            )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self._log.merge(batch_df, version)
        changed_ids = batch_df.select("row_id").distinct()
        join_keys = [STUDENT, "row_id"]
        current_df = materialize(_extract_grades(self._log.read(matching=changed_ids)))
        previous_df = (
            self._log.read(before=version, matching=changed_ids)
            .select(join_keys)
            .dropna()
        )
        # Reassigning a row also changes the features of its previous student.
        reassigned_df = materialize(
            previous_df.join(current_df, join_keys, "left_anti")
        )
        self._grades.upsert(current_df, version, reassigned_df)

        affected_students = materialize(
            current_df.select(STUDENT).union(reassigned_df.select(STUDENT)).distinct()
        )
        grades_df = materialize(self._grades.read(matching=affected_students))
        students_to_delete = affected_students.join(
            grades_df.select(STUDENT).distinct(), STUDENT, "left_anti"
        )
        self._students.upsert(
            build_student_features(grades_df, _FEATURE_COLUMN_TYPES),
            version,
            students_to_delete,
        )

    def result(self) -> DataFrame:
        return self._students.read()

    @property
    def _log(self) -> StoredLog:
        return StoredLog(self.spark, f"{self.location}/log")

    @property
    def _grades(self) -> KeyedTable:
        return self._keyed_table(
            "grades", _to_ddl(_GRADE_COLUMN_TYPES), STUDENT, "row_id"
        )

    @property
    def _students(self) -> KeyedTable:
        return self._keyed_table(
            "students", _to_ddl({STUDENT: "STRING"} | _FEATURE_COLUMN_TYPES), STUDENT
        )


def _extract_grades(raw_log: DataFrame) -> DataFrame:
    return (
        to_typed_log(raw_log)
        .filter(f"{STUDENT} IS NOT NULL")
        .select(*_GRADE_COLUMN_TYPES)
    )


def _to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
