"""Test feature selection against correlations computed with NumPy."""

import numpy as np
import pytest

from labtrail.features.students import get_feature_names
from labtrail.models import queries
from labtrail.models.selection import choose_features
from labtrail.operators.frames import local_table
from labtrail.storage.versions import read_table


def test_ranks_features_and_flags_redundant_and_constant_ones(spark):
    rng = np.random.default_rng(0)
    label = rng.integers(0, 2, 200)
    signal = label + rng.normal(size=200)
    noise = rng.normal(size=200)
    columns = {
        "signal": signal,
        "Mirror": 1e9 - signal,
        "tiny": 1e-8 * (noise + label / 2),
        "flat": 5 + 1e-11 * noise,
    }
    rows = zip(np.array(list(columns.values())).T.tolist(), label.tolist())
    features_df = local_table(
        spark, rows, "feature_values ARRAY<DOUBLE>, label INT"
    ).repartition(3)
    strong_corr, weak_corr = (
        np.corrcoef(columns[name], label)[0, 1] for name in ("signal", "tiny")
    )
    assert choose_features(features_df, list(columns)) == [
        ("Mirror", 1, pytest.approx(-strong_corr), "kept", None, None),
        (
            "signal",
            2,
            pytest.approx(strong_corr),
            "redundant",
            "Mirror",
            pytest.approx(-1),
        ),
        ("tiny", 3, pytest.approx(weak_corr), "kept", None, None),
        ("flat", 4, 0, "constant", None, None),
    ]


def test_writes_selected_features_for_train_and_test_cohorts(
    spark, small_folder, tmp_path
):
    choices = queries.select_features(
        spark, small_folder, output=str(tmp_path)
    ).collect()
    selected = [choice for choice in choices if choice.status == "kept"]
    train_df, test_df = (
        read_table(spark, f"{tmp_path}/{cohort}") for cohort in ("train", "test")
    )
    assert (
        get_feature_names(test_df)
        == get_feature_names(train_df)[:-1]
        == [choice.feature for choice in selected]
    )
    correlations = np.corrcoef(train_df.drop("student_pid").toArrow().to_pandas().T)
    assert [choice.label_correlation for choice in selected] == pytest.approx(
        correlations[-1, :-1]
    )
    assert np.abs(np.triu(correlations[:-1, :-1], 1)).max() <= 0.95
    assert {choice.status for choice in choices} == {"kept", "constant", "redundant"}


def test_selects_no_features_for_empty_input(spark, empty_folder):
    assert queries.select_features(spark, empty_folder).collect() == []
