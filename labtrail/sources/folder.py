"""The standard input tables, stored as Parquet under fixed names in one folder."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from labtrail.session import balanced_scans
from labtrail.sources.layouts import to_typed_log, with_parsed_times
from labtrail.storage.scratch import materialize

COHORTS = ("train", "test")


@dataclass(frozen=True)
class DataFolder:
    """A folder of `<table>.parquet` tables. `time_formats` lists extra log timestamp formats."""

    spark: SparkSession
    location: str
    time_formats: Sequence[str] = ()

    def table(self, name: str) -> DataFrame:
        """Read a table by name, without transforming it."""
        return self.spark.read.parquet(f"{self.location}/{name}.parquet")

    def raw_log(self, cohort: str = "train") -> DataFrame:
        """Read the `train` or `test` cohort's submissions, with timestamps still as strings."""
        return self.table(f"lab_reports_{cohort}")

    def log(self, cohort: str = "train") -> DataFrame:
        """Read a cohort's submissions as a typed log."""
        return to_typed_log(self.raw_log(cohort), time_formats=self.time_formats)

    def parsed_log(self, cohort: str = "train") -> DataFrame:
        """Like `log`, but materialized so that multi-pass jobs parse each timestamp only once."""
        parsed_df = with_parsed_times(self.raw_log(cohort), self.time_formats)
        with balanced_scans(self.spark):
            return materialize(to_typed_log(parsed_df))

    def results(self) -> DataFrame:
        """Read the training cohort's pass/fail labels."""
        return self.table("results_train")

    def roster(self) -> DataFrame:
        """Read the students to report on, with their roster positions."""
        return self.table("roster")

    def updates(self) -> DataFrame:
        """Read the new and updated rows for the test cohort's log."""
        return self.table("lab_report_updates")
