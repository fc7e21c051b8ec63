"""Test PCA against a singular value decomposition of the full feature matrix."""

import numpy as np
import pytest

from labtrail.models import queries
from labtrail.models.components import PrincipalComponents
from labtrail.models.duckdb_sql import SCORING_MATRIX_SQL, TRAINING_MATRIX_SQL
from labtrail.operators.frames import local_table
from labtrail.storage.versions import read_table
from tests.support import run_sql

MATRIX_SCHEMA = "student_pid STRING, feature_values ARRAY<DOUBLE>"


def pivot_by_student(long_pdf, columns, values):
    return long_pdf.pivot(index="student_pid", columns=columns, values=values)


def test_projects_both_cohorts_onto_training_components(spark, odd_folder, tmp_path):
    train, test = (
        pivot_by_student(
            run_sql(odd_folder, sql).to_pandas(), "feature", "feature_value"
        )
        for sql in (TRAINING_MATRIX_SQL, SCORING_MATRIX_SQL)
    )
    train = train.loc[:, train.max() - train.min() > 1e-9]
    means, stddevs = train.mean(), train.std(ddof=0)
    _, singular_values, axes = np.linalg.svd(
        (train - means) / stddevs, full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    axes = axes[: np.argmax(np.cumsum(variance_ratios) >= 0.95) + 1]
    axes = np.array([axis * np.sign(max(axis, key=abs)) for axis in axes])

    projected_df = queries.principal_components(spark, odd_folder, output=str(tmp_path))
    cohorts = dict(list(projected_df.toArrow().to_pandas().groupby("cohort")))
    for name, matrix in (("train", train), ("test", test[train.columns])):
        actual = cohorts[name]
        expected = ((matrix - means) / stddevs) @ axes.T
        assert np.allclose(
            pivot_by_student(actual, "component", "coordinate"), expected, atol=1e-7
        )
        assert np.allclose(actual.variance_share, variance_ratios[actual.component - 1])
        stored_df = read_table(spark, f"{tmp_path}/{name}")
        assert (stored_df.count(), len(stored_df.columns) - 1) == expected.shape


def test_collinear_features_produce_one_component(spark):
    matrix_df = local_table(
        spark, [("a", [1, 5, 30]), ("b", [3, 5, 50])], MATRIX_SCHEMA
    )
    pca = PrincipalComponents.fit(matrix_df)
    assert pca.variance_shares == pytest.approx([1])
    coordinates = dict(pca.project(matrix_df).collect())
    assert coordinates == pytest.approx({"a": -(2**0.5), "b": 2**0.5})


def test_constant_or_empty_input_produces_no_components(spark, empty_folder):
    assert (
        PrincipalComponents.fit(
            local_table(spark, [("a", [1, 2])], MATRIX_SCHEMA)
        ).columns
        == []
    )
    assert queries.principal_components(spark, empty_folder).collect() == []
