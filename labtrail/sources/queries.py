"""Queries that parse, sort and update the logs in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from labtrail.operators.frames import union_tagged
from labtrail.sources.folder import COHORTS, DataFolder
from labtrail.sources.layouts import STUDENT
from labtrail.sources.ordering import write_sorted_log
from labtrail.storage.scratch import new_scratch_path


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start and completion timestamps of every row in both logs; null if invalid."""
    data_folder = DataFolder(spark, folder)
    logs_df = union_tagged(
        "cohort", {cohort: data_folder.log(cohort) for cohort in COHORTS}
    )
    return logs_df.select("cohort", "row_id", "started_at", "completed_at")


def event_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training log sorted by student and completion time, and return row positions."""
    sorted_df = write_sorted_log(
        DataFolder(spark, folder).log(), new_scratch_path(spark, "ordered-log")
    )
    return sorted_df.select(
        "row_id", STUDENT, "completed_at", "log_position", "student_position"
    )
