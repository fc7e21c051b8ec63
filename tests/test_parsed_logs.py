"""Test that training queries parse logs up front, since the feature job makes multiple passes."""

import pytest

from labtrail.models import cross_validation, queries
from labtrail.sources.folder import DataFolder
from tests.support import assert_same_rows, get_physical_plan

QUERIES = [
    queries.cross_validation_report,
]


@pytest.mark.parametrize("query", QUERIES)
def test_training_uses_preparsed_log(spark, odd_folder, monkeypatch, query):
    def capture_log_and_abort(log_df, **options):
        raise InterruptedError(log_df)

    monkeypatch.setattr(cross_validation, "build_features", capture_log_and_abort)
    with pytest.raises(InterruptedError) as exc_info:
        query(spark, odd_folder)
    (log_df,) = exc_info.value.args
    assert "regexp" not in get_physical_plan(log_df)
    assert_same_rows(log_df, DataFolder(spark, odd_folder).log())
