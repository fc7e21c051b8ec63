"""Test that wide rows use whole-stage codegen and that session config is restored afterwards."""

import re
from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest

from labtrail.features.queries import AS_OF
from labtrail.features.students import build_features
from labtrail.models.training_set import TrainingSet
from labtrail.session import temporary_default
from labtrail.sources.folder import DataFolder
from labtrail.storage import scratch
from tests.support import get_physical_plan, settings

MAX_FIELDS_CONFIG_KEY = "spark.sql.codegen.maxFields"
HUGE_METHOD_LIMIT_CONFIG_KEY = "spark.sql.codegen.hugeMethodLimit"
AQE_DISABLED_CONFIG = {"spark.sql.adaptive.enabled": "false"}


def test_feature_aggregation_uses_whole_stage_codegen(spark, odd_folder, monkeypatch):
    plans, original_measure = [], scratch.measure

    def spy_measure(df):
        plans.append(get_physical_plan(df))
        return original_measure(df)

    monkeypatch.setattr(scratch, "measure", spy_measure)
    with settings(spark, AQE_DISABLED_CONFIG):
        build_features(DataFolder(spark, odd_folder).log(), as_of=AS_OF)
    (plan,) = plans
    assert (
        len(re.findall(r"\*\(\d+\) HashAggregate", plan))
        == plan.count("HashAggregate")
        == 2
    )
    assert spark.conf.get(MAX_FIELDS_CONFIG_KEY, None) is None


def test_temporary_default_persists_until_last_context_exits(spark):
    with pytest.raises(InterruptedError), ExitStack() as stack:
        with temporary_default(spark, MAX_FIELDS_CONFIG_KEY, 300):
            stack.enter_context(temporary_default(spark, MAX_FIELDS_CONFIG_KEY, 300))
        assert spark.conf.get(MAX_FIELDS_CONFIG_KEY) == "300"
        raise InterruptedError
    assert spark.conf.get(MAX_FIELDS_CONFIG_KEY, None) is None


def test_temporary_default_does_not_override_session_config(spark):
    with settings(spark, {MAX_FIELDS_CONFIG_KEY: "70"}):
        with temporary_default(spark, MAX_FIELDS_CONFIG_KEY, 300):
            assert spark.conf.get(MAX_FIELDS_CONFIG_KEY) == "70"
        assert spark.conf.get(MAX_FIELDS_CONFIG_KEY) == "70"


def test_training_set_write_limits_method_size_and_skips_dictionary_encoding(
    spark, monkeypatch
):
    method_limits = []
    original_materialize = scratch.materialize

    def spy_materialize(df, **options):
        method_limits.append(spark.conf.get(HUGE_METHOD_LIMIT_CONFIG_KEY))
        return original_materialize(df, **options)

    monkeypatch.setattr(scratch, "materialize", spy_materialize)
    folds_df = spark.range(200).selectExpr(
        "string(id) AS student_pid", "1 AS label", "0 AS fold"
    )
    df = TrainingSet.of(
        folds_df.selectExpr("student_pid", "7.5D AS grade_mean"), folds_df
    ).rows
    assert (method_limits, spark.conf.get(HUGE_METHOD_LIMIT_CONFIG_KEY, None)) == (
        ["8000"],
        None,
    )
    assert [row.feature_values for row in df.collect()] == [[7.5]] * 200
    metadata = pq.read_metadata(df.inputFiles()[0]).row_group(0).column(1)
    assert (
        metadata.path_in_schema.startswith("feature_values")
        and not metadata.has_dictionary_page
    )
