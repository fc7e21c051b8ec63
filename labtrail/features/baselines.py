"""Log-wide medians used as imputation values and comparison baselines for student features."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from labtrail.concurrency import run_concurrently
from labtrail.features.profile import LogProfile
from labtrail.features.submissions import DurationMedians, with_durations
from labtrail.functions.literals import double_literal
from labtrail.operators.frames import derive
from labtrail.storage.files import read_json, write_json
from labtrail.storage.scratch import build_lookup_table

BASELINE_COLUMNS = ("duration_minutes", "median_grade")


@dataclass(frozen=True)
class Baselines:
    """Log-wide medians. Once these are fixed, a student's features depend only on their own rows."""

    duration_minutes: DurationMedians | None = None
    median_grade: float | None = None
    median_recency_hours: float | None = None

    @classmethod
    def of(
        cls, profile: LogProfile, columns: Collection[str] = BASELINE_COLUMNS
    ) -> Self:
        """Compute the exact medians needed for `columns`, including rows with a null student id.

        The recency median is computed across students, so `build_features` adds it later.
        """
        tasks = {}
        if "duration_minutes" in columns:
            tasks["duration_minutes"] = partial(DurationMedians.of, profile.durations)
        if "median_grade" in columns:
            tasks["median_grade"] = profile.grades.median
        return cls(
            **dict(
                zip(tasks, run_concurrently(profile.log.sparkSession, tasks.values()))
            )
        )

    def apply(self, log: DataFrame) -> DataFrame:
        """Add `BASELINE_COLUMNS` to `log`, which may differ from the log the medians came from."""
        if self.duration_minutes:
            log = with_durations(log, self.duration_minutes)
        return derive(log, {"median_grade": double_literal(self.median_grade)})

    def save(self, path: str) -> None:
        """Write a complete set of medians to a new directory."""
        by_lab_type = self.duration_minutes.by_lab_type.rows
        by_lab_type.write.parquet(f"{path}/lab_types")
        overall = {
            "minutes": self.duration_minutes.overall,
            "grade": self.median_grade,
            "recency_hours": self.median_recency_hours,
        }
        write_json(by_lab_type.sparkSession, f"{path}/overall.json", overall)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load baselines written by `save`."""
        overall = read_json(spark, f"{path}/overall.json")
        by_lab_type = build_lookup_table(spark.read.parquet(f"{path}/lab_types"))
        durations = DurationMedians(by_lab_type, overall["minutes"])
        return cls(durations, overall["grade"], overall["recency_hours"])
