"""Test each boosting step on a synthetic feature matrix, using NumPy as a reference."""

from dataclasses import replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor

from labtrail.evaluation.early_stopping import find_best_iterations
from labtrail.features.queries import AS_OF
from labtrail.functions.literals import json_literal
from labtrail.models import boosting, held_out, training_set
from labtrail.models.binning import BINS, Bins
from labtrail.models.boosting import PARALLEL_FITS_SETTING, boost, init_models
from labtrail.models.cross_validation import cross_validate
from labtrail.models.draws import (
    SAMPLING_SPEC_TYPE,
    make_sampling_spec,
    sample_weight_sql,
)
from labtrail.models.fold_model import FoldModel
from labtrail.models.histograms import HistogramSource
from labtrail.models.penalties import regularise_tree
from labtrail.models.regression_tree import TreeLearner
from labtrail.models.settings import FULL, Booster
from labtrail.models.training_set import TrainingSet
from labtrail.models.trees import BoostedTrees, Node
from labtrail.operators.frames import derive, local_table
from labtrail.sources.folder import DataFolder
from labtrail.storage.files import read_json
from labtrail.storage.scratch import BROADCAST_CONFIG_KEY
from tests import support
from tests.support import pairwise_auc

pytestmark = pytest.mark.slow

STUDENTS, BUDGET = 1200, 7
SETTINGS = replace(FULL.with_budget(BUDGET, rate=1.2).with_patience(2), folds=2)
LARGE_LEAVES, SUBSAMPLED, REWEIGHTED = SETTINGS.boosters
# Increase the patience of LARGE_LEAVES so it resamples before early stopping can trigger.
SETTINGS = replace(
    SETTINGS, boosters=(replace(LARGE_LEAVES, patience=9), SUBSAMPLED, REWEIGHTED)
)


@pytest.fixture(scope="module")
def students() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    skill, effort = rng.normal(size=(2, STUDENTS))
    data = {
        "student_pid": [f"s{i:04d}" for i in range(STUDENTS)],
        "skill": skill,
        "effort": effort.round(),
        "noise": rng.exponential(1e9, STUDENTS),
        "rare": 1.0 * (np.arange(STUDENTS) % 100 == 0),
        "jitter": 0.3 + rng.integers(0, 2, STUDENTS) * 1e-15,
        "label": 1 * (1 + 2 * skill + effort + rng.logistic(0, 2.5, STUDENTS) > 0),
        "fold": rng.integers(0, 2, STUDENTS),
    }
    return pd.DataFrame(data)


@pytest.fixture(scope="module")
def training(spark, students) -> TrainingSet:
    df = spark.createDataFrame(pa.Table.from_pandas(students))
    return TrainingSet.of(
        df.drop("label", "fold"), df.select("student_pid", "label", "fold")
    )


@pytest.fixture(scope="module")
def validation(training):
    return cross_validate(training, SETTINGS)


@pytest.fixture(scope="module")
def weights(training) -> dict[tuple[str, int, int], np.ndarray]:
    """Return per-student sample weights, keyed by booster name, fold and tree number."""
    grid = list(product(SETTINGS.boosters, range(2), range(1, BUDGET + 1)))
    specs = json_literal(
        [make_sampling_spec(*args, SETTINGS.seed) for args in grid],
        f"array<{SAMPLING_SPEC_TYPE}>",
    )
    weights_sql = (
        f"transform({specs}, draw -> {sample_weight_sql('draw', 'student_pid')})"
    )
    rows = training.rows.orderBy("student_pid").selectExpr(weights_sql).collect()
    keys = [(booster.name, fold, tree) for booster, fold, tree in grid]
    return dict(zip(keys, np.array([row[0] for row in rows]).T))


@pytest.fixture
def fits(monkeypatch) -> list[int]:
    """Return a list that records the seed of each `TreeLearner.fit` call."""
    seeds, original_fit = [], TreeLearner.fit

    def spy_fit(self, rows, seed):
        seeds.append(seed)
        return original_fit(self, rows, seed)

    monkeypatch.setattr(TreeLearner, "fit", spy_fit)
    return seeds


def assert_same_models(actual_models, expected_models):
    for actual, expected in zip(actual_models, expected_models, strict=True):
        assert actual.curve == pytest.approx(expected.curve)
        for tree, expected_tree in zip(actual.grown, expected.grown, strict=True):
            assert tree == {
                node_id: pytest.approx(node) for node_id, node in expected_tree.items()
            }


@pytest.mark.parametrize(
    "limits, kept",
    [
        ({}, [1, 2, 3, 4, 5]),
        ({"min_child_hessian": 2.0}, [1, 2, 3]),
        ({"min_split_gain": 1.0}, [1]),
        ({"l1": 1.0}, [1]),
    ],
)
def test_split_below_threshold_is_pruned_with_its_subtree(limits, kept):
    node_sums = {
        1: (0.0, 8.0),
        2: (1.0, 4.0),
        3: (-1.0, 4.0),
        4: (4.0, 1.0),
        5: (-3.0, 3.0),
    }
    tree = {
        n: Node(9, *sums, feature=0 if n < 3 else None) for n, sums in node_sums.items()
    }
    pruned = regularise_tree(
        tree, Booster("made-up", trees=1, rate=1.0, blend_weight=1.0, **limits)
    )
    assert sorted(pruned) == kept
    assert all(
        node.is_split == (2 * node_id in pruned) for node_id, node in pruned.items()
    )


def test_sample_weights_follow_resampling_schedules(students, weights):
    train_mask = students.fold == 1

    def find_resample_rounds(name):
        samples = [weights[name, 0, tree] for tree in range(1, BUDGET + 1)]
        return [
            i for i in range(2, BUDGET + 1) if (samples[i - 1] != samples[i - 2]).any()
        ]

    assert find_resample_rounds("large_leaves") == [6]
    assert (
        find_resample_rounds("subsampled")
        == find_resample_rounds("reweighted")
        == list(range(2, BUDGET + 1))
    )
    assert not any(
        sample[students.fold == fold].any() for (_, fold, _), sample in weights.items()
    )
    for name, fraction in (("large_leaves", 0.75), ("subsampled", 0.7)):
        assert set(weights[name, 0, 1]) == {0, 1}
        assert weights[name, 0, 1][train_mask].mean() == pytest.approx(
            fraction, abs=0.05
        )
    squared_weights = weights["reweighted", 0, 1][train_mask] ** 2
    assert (squared_weights.mean(), squared_weights.std()) == pytest.approx(
        (1, 1), abs=0.15
    )


def test_training_stops_early_when_patience_is_exhausted(spark, training, validation):
    models = [m.with_budget(3000) for m in validation.models if m.booster == REWEIGHTED]
    for model in boost(training, models, SETTINGS.seed):
        # Append a perfect AUC, which would be selected if the search ran past the stopping point.
        points = enumerate([*model.curve, 1.0], start=1)
        curve_df = local_table(spark, points, "iteration INT, roc_auc DOUBLE")
        result = find_best_iterations(curve_df, [], [model.booster.patience]).first()
        assert len(model.trees) == result.best_iteration
        assert len(model.grown) == result.stop_iteration < 30


def test_resumed_training_matches_uninterrupted_run(
    spark, training, validation, tmp_path, fits
):
    specs = [
        (replace(model.booster, trees=3), model.fold) for model in validation.models
    ]
    restored_models = []
    for i, model in enumerate(
        boost(training, init_models(training, specs), SETTINGS.seed)
    ):
        model.save(spark, f"{tmp_path}/{i}")
        assert len(read_json(spark, f"{tmp_path}/{i}/model.json")["trees"]) == len(
            model.trees
        )
        restored_models.append(
            FoldModel.load(spark, f"{tmp_path}/{i}").with_budget(BUDGET)
        )
    assert_same_models(
        boost(training, restored_models, SETTINGS.seed), validation.models
    )
    assert len(fits) == sum(len(model.grown) for model in validation.models)


def test_model_is_independent_of_partitioning_and_other_models(
    training, validation, heavy
):
    repartitioned = replace(training, rows=training.rows.repartition(5))
    expected = validation.models[2].with_budget(2)
    models = init_models(repartitioned, [(expected.booster, expected.fold)])
    assert_same_models(boost(repartitioned, models, SETTINGS.seed), [expected])


def test_job_count_does_not_scale_with_model_count(spark, training):
    sc = spark.sparkContext
    booster = replace(REWEIGHTED, trees=2)

    def count_jobs(num_models: int) -> int:
        job_group = f"boosting-{num_models}"
        sc.setJobGroup(job_group, "")
        boost(
            training,
            init_models(training, [(booster, n % 2) for n in range(num_models)]),
            0,
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(6) <= count_jobs(1) + 2


def test_distributed_aggregation_produces_same_models(
    spark, training, validation, monkeypatch
):
    monkeypatch.setattr(training_set, "STUDENTS_PER_PARTITION", 400)
    monkeypatch.setattr(held_out, "STUDENTS_PER_RANGE", 100)
    expected = [model.with_budget(2) for model in validation.models]
    models = init_models(training, [(model.booster, model.fold) for model in expected])
    with support.settings(
        spark, {BROADCAST_CONFIG_KEY: "0", PARALLEL_FITS_SETTING: "4"}
    ):
        assert_same_models(boost(training, models, SETTINGS.seed), expected)


def test_rejects_resuming_on_different_training_data(training, validation):
    doubled_features = {
        "feature_values": "transform(feature_values, value -> 2 * value)"
    }
    modified_training = replace(training, rows=derive(training.rows, doubled_features))
    with pytest.raises(ValueError, match="began with"):
        boost(
            modified_training,
            [validation.models[2].with_budget(BUDGET + 1)],
            SETTINGS.seed,
        )


def test_single_class_and_empty_folds_produce_no_splits(training):
    one_class = replace(
        training, rows=derive(training.rows, {"label": "1", "fold": "0"})
    )
    models = boost(
        one_class,
        init_models(one_class, [(REWEIGHTED, 0), (REWEIGHTED, 1)]),
        SETTINGS.seed,
    )
    assert [model.grown.trees[0][1].students for model in models] == [0, STUDENTS]
    for model in models:
        assert (model.curve, len(model.trees), model.grown.splits()) == (
            (None,) * 3,
            1,
            [],
        )


def test_bins_are_equal_frequency_and_do_not_split_nearly_equal_values(
    training, students
):
    bins = Bins.of(training)
    edges = dict(zip(training.features, bins.edges))
    binned_rows = (
        training.rows.orderBy("student_pid").selectExpr(bins.numbers).collect()
    )
    for name, bin_indices in zip(
        training.features, np.array([row[0] for row in binned_rows]).T
    ):
        assert list(bin_indices) == list(np.searchsorted(edges[name], students[name]))
    assert (
        np.ptp(
            np.bincount(np.searchsorted(edges["skill"], students.skill), minlength=BINS)
        )
        <= 1
    )
    assert (edges["rare"], edges["jitter"]) == ((0.5,), ())
    sampled_bins = Bins.of(training, sample_students=300)
    assert sampled_bins != bins
    assert sampled_bins == Bins.of(
        replace(training, rows=training.rows.repartition(3)), 300
    )


def test_tree_learner_matches_decision_tree_regressor(spark, training):
    df = training.rows.selectExpr(
        f"{Bins.of(training).numbers} AS bins",
        "label + feature_values[0] AS target",
        "1.5D + sin(feature_values[2]) AS weight",
    )
    booster = Booster(
        "made-up", trees=1, rate=1.0, blend_weight=1.0, depth=3, min_leaf_rows=30
    )
    tree = regularise_tree(
        TreeLearner(spark, booster, len(training.features)).fit(df, 0), booster
    )
    vector_df = df.withColumn("features", array_to_vector("bins"))
    regressor = DecisionTreeRegressor(
        labelCol="target",
        weightCol="weight",
        maxDepth=3,
        minInstancesPerNode=30,
        maxBins=BINS,
    )
    expected = (
        regressor.fit(vector_df)
        .transform(vector_df)
        .groupBy("prediction")
        .count()
        .collect()
    )
    leaves = [
        (node.value, node.students) for node in tree.values() if not node.is_split
    ]
    assert np.allclose(sorted(leaves), sorted(expected))


@pytest.mark.parametrize("change", [{"trees": 0}, {"patience": 0}, {"l2": -1.0}])
def test_rejects_invalid_hyperparameters(change):
    with pytest.raises(ValueError):
        FULL.for_all(**change)


def test_models_share_histograms_until_min_split_gain_causes_divergence(
    training, monkeypatch
):
    request_counts = []
    original_histograms = HistogramSource.histograms

    def spy_histograms(self, requests):
        request_counts.append(len(requests))
        return original_histograms(self, requests)

    monkeypatch.setattr(HistogramSource, "histograms", spy_histograms)
    booster = replace(LARGE_LEAVES, trees=2, depth=1)
    grid = [
        (replace(booster, name=str(gain), min_split_gain=gain), 0)
        for gain in (0, 0.01, 1e9)
    ]
    models = init_models(training, grid)
    batched = boost(training, models, SETTINGS.seed)
    assert request_counts == [1, 2]
    assert [len(model.grown.splits()) for model in batched] == [2, 2, 0]
    assert_same_models(
        batched[1:], [boost(training, [m], SETTINGS.seed)[0] for m in models[1:]]
    )


def test_histogram_passes_read_cached_blocks_without_constant_margins(
    spark, training, monkeypatch
):
    tables = []
    margin_bytes = []
    original_histograms = HistogramSource.histograms

    def spy_histograms(self, requests):
        assert self.table.storageLevel.useMemory and self.table.storageLevel.useDisk
        tables.append(self.table)
        margin_bytes.append(sum(len(row.margins) for row in self.table.collect()))
        return original_histograms(self, requests)

    monkeypatch.setattr(HistogramSource, "histograms", spy_histograms)
    cross_validate(training, SETTINGS.only("subsampled").for_all(depth=1))
    assert margin_bytes == [0] * 6 + [2 * 8 * STUDENTS]
    assert not any(table.storageLevel.useMemory for table in tables)


def test_model_scores_only_its_held_out_fold(spark, validation):
    scored_count = spark.sparkContext.accumulator(0)

    class SpyBoostedTrees(BoostedTrees):
        def log_odds(self, values):
            scored_count.add(values.shape[1])
            return BoostedTrees.log_odds(self, values)

    models = tuple(
        replace(m, grown=SpyBoostedTrees(**vars(m.grown))) for m in validation.models
    )
    scores = replace(validation, models=models).held_out_scores.toArrow().to_pandas()
    assert scored_count.value == len(SETTINGS.boosters) * STUDENTS
    for model in validation.models:
        fold_scores = scores[scores.fold == model.fold]
        auc = pairwise_auc(fold_scores.label, fold_scores[model.booster.column])
        assert auc == pytest.approx(model.curve[len(model.trees) - 1])


def test_high_patience_evaluates_multiple_iterations_per_pass(
    training, students, monkeypatch
):
    batch_sizes = []

    def spy_held_out_areas(training, blocks, models):
        batch_sizes.append(len(models))
        return held_out.held_out_areas(training, blocks, models)

    monkeypatch.setattr(boosting, "held_out_areas", spy_held_out_areas)
    booster = replace(LARGE_LEAVES, trees=8, depth=1, patience=150)
    (model,) = boost(training, init_models(training, [(booster, 0)]), SETTINGS.seed)
    assert batch_sizes == [6, 2]
    fold_pdf = students[students.fold == 0]
    feature_values = fold_pdf[training.features].to_numpy().T
    margins = (
        model.grown.first(num_trees).log_odds(feature_values)
        for num_trees in range(1, 9)
    )
    assert model.curve == pytest.approx(
        [pairwise_auc(fold_pdf.label, m) for m in margins]
    )
