"""Test that training steps that scale with log size have low per-row cost and correct results."""

import random

import numpy as np
import pyarrow as pa
import pytest

from labtrail.functions.time_arrays import parse_day_first_array
from labtrail.models import histograms, queries, training_set
from labtrail.models.binning import BINS
from labtrail.operators.frames import local_table
from labtrail.operators.groups import SkewedGroups, CountingAggregate
from labtrail.sources import folder
from tests.support import assert_same_rows, get_physical_plan
from tests.test_functions import INVALID_TIMESTAMPS, VALID_TIMESTAMPS

MIN_PARTITIONS_CONFIG_KEY = "spark.sql.files.minPartitionNum"


def make_corrupted_timestamps(count):
    """Yield synthetic timestamp strings with random corruption. Many remain parseable."""
    rng = random.Random(1)
    tokens = ["", "00", "12", "pm", *"0123456789/: \t\n\v\f\r\x00\x1c\x85\xa0٧K+-.aPMz"]
    for text in rng.choices(
        [*VALID_TIMESTAMPS, "31/12/9999 23:59:59", "1 May 0001 1:00 AM"], k=count
    ):
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(text) + 1)
            text = (
                text[:offset] + rng.choice(tokens) + text[offset + rng.randrange(2) :]
            )
        yield text


def test_log_parsing_uses_arrow_udf_and_multiple_tasks_per_core(
    spark, odd_folder, monkeypatch
):
    def capture_plan_and_abort(df):
        raise InterruptedError(
            get_physical_plan(df), spark.conf.get(MIN_PARTITIONS_CONFIG_KEY, "0")
        )

    monkeypatch.setattr(folder, "materialize", capture_plan_and_abort)
    with pytest.raises(InterruptedError) as exc_info:
        queries.boost_reweighted(spark, odd_folder)
    plan, min_partitions = exc_info.value.args
    assert "regexp" not in plan and plan.count("ArrowEvalPython") == 1
    assert int(min_partitions) > spark.sparkContext.defaultParallelism
    assert spark.conf.get(MIN_PARTITIONS_CONFIG_KEY, None) is None


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_parses_sliced_arrow_arrays(kind):
    inputs = pa.array([*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS], kind)
    expected = [*VALID_TIMESTAMPS.values(), *[None] * len(INVALID_TIMESTAMPS)]
    for start in range(len(inputs) + 1):
        for array_slice in (slice(start, None), slice(start, start + 1)):
            assert (
                parse_day_first_array(inputs[array_slice]).to_pylist()
                == expected[array_slice]
            )


@pytest.mark.parametrize("formats", [(), ("yyyy-MM-dd HH:mm", "M/d/yyyy H:mm")])
def test_arrow_and_sql_timestamp_parsers_match(spark, tmp_path, formats):
    inputs = [*INVALID_TIMESTAMPS, *make_corrupted_timestamps(20_000)]
    rows = [
        (row_id, "a", text, inputs[-row_id], 1.0) for row_id, text in enumerate(inputs)
    ]
    schema = "row_id LONG, student_pid STRING, `Started on` STRING, completed STRING, grade DOUBLE"
    local_table(spark, rows, schema).write.parquet(
        f"{tmp_path}/lab_reports_train.parquet"
    )
    data_folder = folder.DataFolder(spark, str(tmp_path), formats)
    parsed_df = data_folder.parsed_log()
    assert parsed_df.dtypes == data_folder.log().dtypes
    assert 0.3 < parsed_df.filter("started_at IS NULL").count() / len(inputs) < 0.7
    assert_same_rows(parsed_df, data_folder.log())


def test_counting_aggregate_preserves_codegen_for_other_skewed_group_aggregates(spark):
    df = spark.range(7).selectExpr("IF(id < 4, 'a', NULL) AS key", "id % 3 AS x")
    aggregates = {"usual": CountingAggregate("mode(x, true)"), "mean": "avg(x)"}
    result_df = SkewedGroups(df, ("key",)).aggregate(aggregates)
    object_hash_nodes = [
        node
        for node in get_physical_plan(result_df).splitlines()
        if "ObjectHash" in node
    ]
    assert object_hash_nodes and not any("avg(" in node for node in object_hash_nodes)
    assert set(map(tuple, result_df.collect())) == {("a", 0, 0.75), (None, 0, 1.0)}


@pytest.mark.parametrize("largest, files", [(200_000, 4), (100, 10)])
def test_training_set_increases_file_size_before_file_count(
    spark, monkeypatch, largest, files
):
    monkeypatch.setattr(training_set, "STUDENTS_PER_FILE", 25)
    monkeypatch.setattr(training_set, "SMALL_FILES", 4)
    monkeypatch.setattr(training_set, "MAX_STUDENTS_PER_PARTITION", largest)
    folds_df = spark.range(1000).selectExpr(
        "string(id) AS student_pid", "1 AS label", "0 AS fold"
    )
    features_df = folds_df.selectExpr("student_pid", "7.5D AS grade_mean")
    training_df = training_set.TrainingSet.of(features_df, folds_df).rows
    assert (len(training_df.inputFiles()), training_df.count()) == (files, 1000)


@pytest.mark.parametrize("drawn_rows", [0, 700])
def test_histograms_bundle_low_cardinality_features(drawn_rows):
    rng = np.random.default_rng(1)
    bins_per_feature = (BINS, 2, 1, 4, BINS, 3, BINS)
    bins = np.stack(
        [
            rng.integers(num_bins, size=1000, dtype=np.uint8)
            for num_bins in bins_per_feature
        ]
    )
    row_indices = rng.permutation(1000)[:drawn_rows]
    node_indices = rng.integers(3, size=drawn_rows)
    sample = histograms.Derivatives(
        row_indices, rng.normal(size=len(row_indices)), rng.random(len(row_indices))
    )
    expected = np.zeros((3, 3, len(bins_per_feature), BINS))
    for node_index, row_index, *derivatives in zip(node_indices, *sample):
        for feature_index, bin_index in enumerate(bins[:, row_index]):
            expected[node_index, :, feature_index, bin_index] += (1, *derivatives)
    bundles = histograms._bundle_features(bins)
    assert len(bundles) == 2
    assert histograms._block_histograms(
        bundles, sample, node_indices, 3
    ) == pytest.approx(expected, abs=1e-10)
