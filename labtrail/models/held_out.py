"""Compute exact held-out ROC-AUC for multiple models during training, in one scan and one shuffle.

Each model's scores are bucketed into ranges, whose number scales with the student count, and equal
scores are pre-aggregated before the shuffle. Tasks count the concordant pairs within each range.
Concordant pairs across ranges are derived from the per-range totals.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labtrail.models.fold_model import FoldModel
from labtrail.models.student_blocks import Margin, StudentBlock, expit
from labtrail.models.training_set import TrainingSet
from labtrail.models.trees import BoostedTrees
from labtrail.operators.batches import Columns, map_batches

# Each model gets one score range per this many students, though it only scores its held-out fold.
STUDENTS_PER_RANGE = 200_000


def held_out_areas(
    training: TrainingSet, blocks: DataFrame, models: Sequence[tuple[FoldModel, Margin]]
) -> list[float | None]:
    """Return each model's ROC-AUC in order (ties count half), or None if its fold lacks a class."""
    if not models:
        return []
    num_ranges = math.ceil(training.students / STUDENTS_PER_RANGE)
    requests = [
        (margin, model.fold, _score_range_edges(model.grown, num_ranges))
        for model, margin in models
    ]
    scores = map_batches(
        blocks, partial(_score_held_out, requests), "model int, part int, counts binary"
    )
    num_partitions = min(num_ranges, training.tree_partitions)
    scores = scores.repartition(num_partitions, "model", "part").sortWithinPartitions(
        "model", "part"
    )
    schema = "model int, part int, negatives long, positives long, won long"
    range_totals = sorted(map_batches(scores, _range_totals, schema).collect())

    aucs = [None] * len(models)
    for model, model_totals in groupby(range_totals, itemgetter(0)):
        *_, negatives, positives, pair_scores = np.array(list(model_totals)).T
        cross_range_pairs = int(positives @ (negatives.cumsum() - negatives))
        if total_pairs := int(negatives.sum()) * int(positives.sum()):
            aucs[model] = (int(pair_scores.sum()) + 2 * cross_range_pairs) / (
                2 * total_pairs
            )
    return aucs


def _score_range_edges(trees: BoostedTrees, num_ranges: int) -> np.ndarray:
    """Return the inner edges of equal-width ranges spanning a model's possible scores."""
    node_values = [[node.value for node in tree.values()] for tree in trees]
    margin_bounds = trees.base_value + np.array(
        [sum(map(min, node_values)), sum(map(max, node_values))]
    )
    return np.linspace(*expit(margin_bounds), num_ranges + 1)[1:-1]


def _score_held_out(
    wanted: Sequence[tuple[Margin, int, np.ndarray]], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block in StudentBlock.read(batches):
        rows = []
        held_out = {
            fold: block.of_fold(fold) for fold in {request[1] for request in wanted}
        }
        for model_index, (margin, fold, edges) in enumerate(wanted):
            labels = held_out[fold].labels
            counts = _count_labels_by_score(
                expit(margin.of(held_out[fold])), 1 - labels, labels
            )
            range_ids, starts = np.unique(
                np.searchsorted(edges, counts[0]), return_index=True
            )
            for range_id, (start, end) in zip(
                range_ids.tolist(), pairwise([*starts, None])
            ):
                rows.append((model_index, range_id, counts[:, start:end].tobytes()))
        if rows:
            yield dict(zip(("model", "part", "counts"), zip(*rows)))


def _range_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield label counts per model and score range. `won` is 2 * concordant pairs + tied pairs."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (model_index, range_id), range_rows in groupby(
        rows, itemgetter("model", "part")
    ):
        counts = np.hstack(
            [np.frombuffer(row["counts"]).reshape(3, -1) for row in range_rows]
        )
        negatives, positives = _count_labels_by_score(*counts)[1:].astype(np.int64)
        yield {
            "model": [model_index],
            "part": [range_id],
            "negatives": [negatives.sum()],
            "positives": [positives.sum()],
            "won": [positives @ (2 * negatives.cumsum() - negatives)],
        }


def _count_labels_by_score(
    scores: np.ndarray, negatives: np.ndarray, positives: np.ndarray
) -> np.ndarray:
    """Return a three-row array of ascending distinct scores, negative counts and positive counts."""
    unique_scores, score_indices = np.unique(scores, return_inverse=True)
    return np.stack(
        [
            unique_scores,
            np.bincount(score_indices, negatives),
            np.bincount(score_indices, positives),
        ]
    )
