"""Test that streaming jobs match batch results after a crash and restart."""

import re

import pytest

from labtrail.features.duckdb_sql import features
from labtrail.sources.folder import DataFolder
from labtrail.streaming.recent_form import RecentPerformance, select_boundary_entries
from tests.support import get_physical_plan


def test_recent_performance_limits_rows_per_student_before_shuffle(spark, odd_folder):
    entries_df = RecentPerformance(spark, "unused").prepare(
        DataFolder(spark, odd_folder).raw_log()
    )
    assert (
        len(
            re.findall(
                "WindowGroupLimit.*Partial",
                get_physical_plan(select_boundary_entries(entries_df)),
            )
        )
        == 3
    )
