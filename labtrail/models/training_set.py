"""Labels, stratified folds and the training feature matrix."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from labtrail.features.students import (
    to_feature_matrix,
    get_feature_names,
    materialize_matrix,
)
from labtrail.operators.frames import aggregate, derive, union_all
from labtrail.operators.groups import number_rows
from labtrail.sources.layouts import LABELS_LAYOUT, STUDENT, conform_to_layout
from labtrail.storage.files import read_json, write_json
from labtrail.storage.scratch import measure

# Tree building runs many short passes, so task startup would dominate with smaller partitions.
STUDENTS_PER_PARTITION = 20_000
# Partitions grow up to this size before their count is allowed to exceed the cluster's cores.
MAX_STUDENTS_PER_PARTITION = 200_000
# Scoring with all models at once does more work per student, so its tasks can be smaller.
STUDENTS_PER_FILE = 2_500
# Each pass reopens every file, so beyond this count files grow, up to MAX_STUDENTS_PER_PARTITION.
SMALL_FILES = 96
# Each task sends one histogram per tree node, so beyond this count partitions grow instead.
MAX_PARTITIONS = 20_000
MIN_STUDENTS = 2


def distinct_students(log_df: DataFrame) -> DataFrame:
    """Return the distinct non-null student IDs in a log."""
    return log_df.select(STUDENT).filter(f"{STUDENT} IS NOT NULL").distinct()


def deduplicate_results(results_df: DataFrame) -> DataFrame:
    """Return one row per student to avoid duplicate training rows. Any pass sets `passed`."""
    valid_df = conform_to_layout(results_df, LABELS_LAYOUT).filter(
        f"{STUDENT} IS NOT NULL AND passed IS NOT NULL"
    )
    return aggregate(valid_df, [STUDENT], {"passed": "bool_or(passed = 1)"})


def with_labels(students: DataFrame, results_df: DataFrame) -> DataFrame:
    """Add `label`: 1 for students who passed, otherwise 0, including those with no result."""
    joined_df = students.join(deduplicate_results(results_df), STUDENT, "left")
    return derive(joined_df, {"label": "int(passed IS TRUE)"}).drop("passed")


def with_folds(labelled_df: DataFrame, folds: int, seed: int) -> DataFrame:
    """Add a stratified `fold`. Fold sizes differ by at most one student, overall and per label.

    Students are ordered by a seeded hash of their key and assigned round-robin. The two labels
    cycle through the folds in opposite directions, which spreads their remainders evenly.
    """
    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    hashed = measure(
        derive(labelled_df, {"_draw": f"xxhash64({int(seed)}L, {STUDENT})"})
    )
    numbered_df = number_rows(
        hashed.rows, ["_draw", STUDENT], "_turn", ["label"], hashed.count
    )
    fold = f"int(pmod(IF(label = 1, -_turn, _turn - 1), {int(folds)}))"
    return derive(numbered_df, {"fold": fold}).drop("_draw", "_turn")


def assign_folds(
    log_df: DataFrame, results_df: DataFrame, folds: int, seed: int
) -> DataFrame:
    """Return the `label` and `fold` of each student in a log or its feature table."""
    return with_folds(with_labels(distinct_students(log_df), results_df), folds, seed)


def class_balance(
    train_log_df: DataFrame, test_log_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Return one row with both cohort sizes and the training cohort's label statistics."""
    students = union_all(
        [
            distinct_students(train_log_df)
            .join(deduplicate_results(results_df), STUDENT, "left")
            .selectExpr("true AS trains", "passed"),
            distinct_students(test_log_df).selectExpr(
                "false AS trains", "false AS passed"
            ),
        ]
    )
    agg_exprs = {
        "train_students": "count_if(trains)",
        "test_students": "count_if(NOT trains)",
        "positives": "count_if(passed)",
        "unlabelled": "count_if(passed IS NULL)",
        "positive_rate": "try_divide(count_if(passed), count_if(trains))",
    }
    return aggregate(students, [], agg_exprs)


@dataclass(frozen=True)
class TrainingSet:
    """A materialized table of `student_pid`, `label`, `fold` and `feature_values`."""

    rows: DataFrame
    features: list[str]
    students: int

    @classmethod
    def of(cls, features_df: DataFrame, folds: DataFrame) -> Self:
        """Join a feature table to the output of `assign_folds`.

        Rows are partitioned and sorted by key, so sums don't depend on the log's physical layout.
        """
        features = get_feature_names(features_df)
        students = folds.count()
        if students < MIN_STUDENTS:
            raise ValueError(
                f"Training needs at least two students, and the log has {students}."
            )
        num_small_files = min(
            _partition_count(students, STUDENTS_PER_FILE), SMALL_FILES
        )
        num_partitions = max(
            2, num_small_files, _partition_count(students, MAX_STUDENTS_PER_PARTITION)
        )
        # Co-partition both sides on the join key so the wide rows are shuffled only once.
        matrix_df = to_feature_matrix(features_df, features).repartition(
            num_partitions, STUDENT
        )
        joined_df = matrix_df.join(folds.repartition(num_partitions, STUDENT), STUDENT)
        return cls(
            materialize_matrix(joined_df.sortWithinPartitions(STUDENT)),
            features,
            students,
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def tree_partitions(self) -> int:
        """The number of partitions to use for a tree-building pass."""
        cores = self.spark.sparkContext.defaultParallelism
        waves = math.ceil(
            _partition_count(self.students, MAX_STUDENTS_PER_PARTITION) / cores
        )
        return min(
            _partition_count(self.students, STUDENTS_PER_PARTITION),
            max(2, waves * cores),
        )

    def held_out(self, fold: int) -> DataFrame:
        """Return the validation rows for a fold."""
        return self.rows.filter(f"fold = {fold}")

    def save(self, folder: str) -> None:
        """Write the training set to a new folder."""
        self.rows.write.parquet(f"{folder}/rows")
        metadata = {"features": self.features, "students": self.students}
        write_json(self.spark, f"{folder}/shape.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a training set written by `save`."""
        return cls(
            spark.read.parquet(f"{folder}/rows"),
            **read_json(spark, f"{folder}/shape.json"),
        )


def _partition_count(students: int, partition_size: int) -> int:
    return min(max(1, math.ceil(students / partition_size)), MAX_PARTITIONS)
