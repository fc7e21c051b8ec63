"""Train multiple classifiers in parallel with Newton boosting.

A single materialized table holds each student's feature bins and their margin (current log-odds)
for every model. Each boosting step scans it once per tree level, sharing the scan across all active
models. Held-out ROC-AUCs for several steps are also computed in one scan. No tree is fitted twice
or after early stopping has triggered.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa

from labtrail.models.binning import Bins
from labtrail.models.draws import (
    make_sampling_spec,
    compute_sample_weights,
    derive_seed,
)
from labtrail.models.fold_model import FoldModel
from labtrail.models.held_out import held_out_areas
from labtrail.models.histograms import BinnedRows, Derivatives, HistogramSource
from labtrail.models.penalties import regularise_tree
from labtrail.models.regression_tree import TreeLearner, gather_histograms
from labtrail.models.settings import Booster
from labtrail.models.student_blocks import (
    BLOCK_SCHEMA,
    Margin,
    StudentBlock,
    build_student_blocks,
    expit,
)
from labtrail.models.training_set import TrainingSet
from labtrail.models.trees import BoostedTrees, Tree
from labtrail.operators.batches import Columns, map_batches
from labtrail.storage.scratch import RollingTable, temporary_tables

# Maximum number of trees fitted per scan. Each task holds one level's histograms for all of them.
PARALLEL_FITS_SETTING = "spark.labtrail.parallelFits"
DEFAULT_PARALLEL_FITS = 32
# Each scan applies pending trees on top of the stored margins, until this many have accumulated.
_TREES_PER_WRITE = 6
# This lower bound keeps the Newton step finite when a predicted probability reaches 0 or 1.
_MIN_HESSIAN = 1e-12

Models = tuple[FoldModel, ...]


def init_models(training: TrainingSet, slots: Sequence[tuple[Booster, int]]) -> Models:
    """Create an empty model per booster and fold that predicts its training folds' pass rate."""
    counts = training.rows.groupBy("fold", "label").count().collect()

    def compute_base_value(held_out_fold: int) -> float:
        label_counts = [0.5, 0.5]
        for fold, label, count in counts:
            label_counts[label] += count if fold != held_out_fold else 0
        return math.log(label_counts[1] / label_counts[0])

    return tuple(
        FoldModel(booster, fold, BoostedTrees(compute_base_value(fold)))
        for booster, fold in slots
    )


def boost(
    training: TrainingSet,
    models: Sequence[FoldModel],
    seed: int,
    after_step: Callable[[Models], None] = lambda models: None,
) -> Models:
    """Train new or partially trained models to completion and return them in input order.

    Results are identical whether a model is trained alone or with others, in one call or several.
    `after_step` receives all models after each boosting step, at which point any of them can be
    checkpointed and resumed later.
    """
    models = tuple(models)
    if all(model.is_finished for model in models):
        return models
    with temporary_tables(training.spark), closing(
        _BoostingRun(training, models, seed)
    ) as run:
        while not all(model.is_finished for model in models):
            models = run.step(models)
            after_step(models)
    return models


class _BoostingRun:
    """State for a single `boost` call. A model's slot is its index in `models`."""

    def __init__(self, training: TrainingSet, models: Models, seed: int):
        self._training, self._seed = training, seed
        self._bins = Bins.of(training)
        self._table = RollingTable()
        self._learners = {
            booster: TreeLearner(training.spark, booster, len(training.features))
            for booster in {model.booster for model in models}
        }
        # Cache the blocks to decode them only once. Lost blocks are reloaded from the stored table.
        self._blocks = self._table.store(
            build_student_blocks(training, self._bins)
        ).cache()
        self._trees_stored = [0] * len(models)

    def close(self) -> None:
        """Unpersist the blocks cached on the executors."""
        self._blocks.unpersist()

    def step(self, models: Models) -> Models:
        """Evaluate pending trees if required, then fit the next tree for each active model."""
        max_pending = max(
            len(model.grown) - n for model, n in zip(models, self._trees_stored)
        )
        # Trees can't be evaluated individually once merged into the stored margins. Until then,
        # ROC-AUCs are only needed when a model is about to exhaust its tree budget or patience.
        if max_pending >= _TREES_PER_WRITE or not all(
            m.is_judged or m.may_grow for m in models
        ):
            models = self._judged(models)
        active_slots = [slot for slot, model in enumerate(models) if model.may_grow]
        if max_pending >= _TREES_PER_WRITE and active_slots:
            self._store_margins(models)
        trees = self._next_trees(models, self._margins(models), active_slots)
        return tuple(
            m.with_tree(trees[slot]) if slot in trees else m
            for slot, m in enumerate(models)
        )

    def _judged(self, models: Models) -> Models:
        """Extend every model's validation curve to its latest tree in a single scan."""
        updated, eval_points = list(models), []
        for model, margin, num_stored in zip(
            models, self._margins(models), self._trees_stored
        ):
            for num_trees in range(len(model.curve) + 1, len(model.grown) + 1):
                staged_margin = margin._replace(
                    later_trees=margin.later_trees[: num_trees - num_stored]
                )
                eval_points.append((model.with_budget(num_trees), staged_margin))
        for (_, margin), auc in zip(
            eval_points, held_out_areas(self._training, self._blocks, eval_points)
        ):
            updated[margin.slot] = updated[margin.slot].with_area(auc)
        return tuple(updated)

    def _margins(self, models: Models) -> list[Margin]:
        """Build a `Margin` for each model from its base value and pending trees."""
        return [
            Margin(
                slot,
                tuple(map(self._bins.on_bins, m.grown.trees[num_stored:])),
                m.grown.base_value,
            )
            for slot, (m, num_stored) in enumerate(zip(models, self._trees_stored))
        ]

    def _store_margins(self, models: Models) -> None:
        """Rewrite the table with all pending trees merged into its margins."""
        update = partial(_update_margins, self._margins(models))
        updated_df = map_batches(self._blocks, update, BLOCK_SCHEMA)
        stale_df, self._blocks = self._blocks, self._table.store(updated_df).cache()
        stale_df.unpersist()
        self._trees_stored = [len(model.grown) for model in models]

    def _next_trees(
        self, models: Models, margins: Sequence[Margin], slots: Sequence[int]
    ) -> dict[int, Tree]:
        fits, gradient_inputs, trees = {}, {}, {}
        for slot in slots:
            model = models[slot]
            booster = model.booster
            tree_number = len(model.grown) + 1
            fits[slot] = (
                self._learners[booster],
                derive_seed(self._seed + model.fold, tree_number),
            )
            gradient_inputs[slot] = (
                margins[slot],
                make_sampling_spec(booster, model.fold, tree_number, self._seed),
            )
        training = self._training
        source = HistogramSource(
            self._blocks,
            partial(_compute_derivatives, gradient_inputs),
            len(training.features),
            training.tree_partitions,
        )
        batch_size = int(
            training.spark.conf.get(PARALLEL_FITS_SETTING, str(DEFAULT_PARALLEL_FITS))
        )
        slot_groups = _group_by_shared_histograms(models, slots)
        for start in range(0, len(slot_groups), batch_size):
            batch_fits = {
                slot: fits[slot]
                for slot in list(slot_groups)[start : start + batch_size]
            }
            for first_slot, histograms in gather_histograms(source, batch_fits).items():
                for slot in slot_groups[first_slot]:
                    learner, seed = fits[slot]
                    tree = regularise_tree(
                        learner.fit(histograms, seed), models[slot].booster
                    )
                    trees[slot] = self._bins.on_values(tree)
        return trees


def _group_by_shared_histograms(
    models: Models, slots: Sequence[int]
) -> dict[int, list[int]]:
    """Group slots whose next trees have identical histograms, keyed by each group's first slot.

    `min_split_gain` only affects pruning after a tree is grown. Models that differ only in this
    setting therefore share derivatives until one prunes a split that the other keeps.
    """
    states, slot_groups = {}, {}
    for slot in slots:
        model = models[slot]
        state = (
            model.fold,
            replace(model.booster, name="", min_split_gain=0.0),
            model.grown,
        )
        first_slot = next(
            (other for other in slot_groups if states[other] == state), slot
        )
        states[slot] = state
        slot_groups.setdefault(first_slot, []).append(slot)
    return slot_groups


def _update_margins(
    margins: Sequence[Margin], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in StudentBlock.read(batches):
        yield replace(
            block, margins=np.stack([margin.of(block) for margin in margins])
        ).as_row()


def _compute_derivatives(
    turns: dict[int, tuple[Margin, dict]], batches: Iterator[pa.RecordBatch]
) -> Iterator[BinnedRows]:
    """Yield each block with its log-loss derivatives, using each slot's margin and sampling spec."""

    def compute_block_derivatives(
        block: StudentBlock, slot: int, row_indices: np.ndarray
    ) -> Derivatives:
        margin, sampling_spec = turns[slot]
        weights = compute_sample_weights(
            sampling_spec, block.keys[row_indices], block.folds[row_indices]
        )
        sampled_indices = np.flatnonzero(weights > 0)
        row_indices = row_indices[sampled_indices]
        weights = weights[sampled_indices]
        p = expit(margin.of(block, row_indices))
        hessians = np.maximum(p * (1 - p), _MIN_HESSIAN)
        return Derivatives(
            row_indices, weights * (p - block.labels[row_indices]), weights * hessians
        )

    for block in StudentBlock.read(batches):
        yield BinnedRows(block.bins, partial(compute_block_derivatives, block))
