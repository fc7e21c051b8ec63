"""Test writing and reading a log bucketed by student."""

import re

import pyarrow.parquet as pq

from labtrail.features.queries import AS_OF
from labtrail.features.students import build_features, build_student_features
from labtrail.operators.groups import skew_flag_column, split_by_skew
from labtrail.sources.folder import DataFolder
from labtrail.sources.layouts import STUDENT, SUBMISSION_SORT_COLUMNS
from labtrail.sources.ordering import write_bucketed_log
from labtrail.storage.bucketed import read_bucketed_table
from tests.support import assert_same_rows, get_physical_plan

HEAVY_KEY_MARKER = skew_flag_column([STUDENT])


def test_student_features_need_no_shuffle_in_new_session(spark, small_folder, tmp_path):
    location = str(tmp_path / "the term's log")
    write_bucketed_log(DataFolder(spark, small_folder).log(), location, buckets=3)
    log_df = read_bucketed_table(spark.newSession(), location)
    plan = get_physical_plan(
        build_student_features(log_df, None, AS_OF, build_features(log_df).baselines)
    )
    assert "Bucketed: true" in plan and "Window" in plan
    assert not re.search("- Exchange ", plan)
    assert len(log_df.inputFiles()) == 3
    assert spark.catalog.listTables() == []


def test_skewed_keys_are_written_to_separate_files(spark, odd_folder, tmp_path, heavy):
    log_df = DataFolder(spark, odd_folder).log()
    write_bucketed_log(log_df.limit(5), str(tmp_path))
    bucketed_df = write_bucketed_log(log_df, str(tmp_path), buckets=2)
    assert_same_rows(bucketed_df.drop(HEAVY_KEY_MARKER), log_df)
    file_contents = [
        pq.read_table(path).to_pandas() for path in bucketed_df.inputFiles()
    ]
    assert all(pdf[HEAVY_KEY_MARKER].nunique() == 1 for pdf in file_contents)
    assert all(pdf[STUDENT].dropna().is_monotonic_increasing for pdf in file_contents)
    assert (
        sum(not pdf[HEAVY_KEY_MARKER].any() for pdf in file_contents)
        == 2
        < len(file_contents) - 2
    )

    non_skewed, skewed = split_by_skew(bucketed_df, [STUDENT])
    plan = get_physical_plan(non_skewed.ordered(SUBMISSION_SORT_COLUMNS).rows)
    assert "Exchange" not in plan
    assert re.search(rf"PushedFilters: \[[^]]*{HEAVY_KEY_MARKER}", plan)
    assert non_skewed.rows.groupBy(STUDENT).count().where("count > 12").isEmpty()
    assert skewed.rows.groupBy(STUDENT).count().where("count <= 12").isEmpty()
