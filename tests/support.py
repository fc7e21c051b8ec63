"""Shared test helpers."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in `folder` registered as a view."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return pa.table(connection.sql(sql))


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order, with a tolerance for floats."""
    actual = actual.toArrow()
    expected = expected if isinstance(expected, pa.Table) else expected.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: [repr(row[name]) for name in sort_columns],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatched = {
            c for c in actual_row if not _values_match(actual_row[c], expected_row[c])
        }
        assert not mismatched, f"{mismatched}: {actual_row} is not {expected_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect a small DataFrame into a dict of rows indexed by the `key` column."""
    return {row[key]: row for row in df.collect()}


def column(df: DataFrame, name: str, order_by: str) -> list:
    """Collect one column of a small DataFrame, sorted by the `order_by` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def close_to(expected):
    """Return an approximate matcher for values rounded to six decimal places."""
    return pytest.approx(expected, abs=1e-6)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    return df._jdf.queryExecution().executedPlan().toString()


def capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return the status store entry for each of its Spark stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of shuffle records written."""
    return sum(stage.shuffleWriteRecords() for stage in capture_stages(spark, action))


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC-AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    margins = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float((np.sign(margins).mean() + 1) / 2)


def reference_average_precision(
    labels: Sequence[int], scores: Sequence[float]
) -> float:
    """Compute average precision, using each positive example's score as a threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    precisions = [
        labels[scores >= threshold].mean() for threshold in scores[labels == 1]
    ]
    return float(np.mean(precisions)) if precisions else 0.0
