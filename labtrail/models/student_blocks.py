"""Training data for boosting, stored as one row of packed arrays per block of students.

Boosting scans the table several times per tree, so the per-student overhead must be minimal.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labtrail.models.binning import Bins
from labtrail.models.training_set import TrainingSet
from labtrail.models.trees import Tree, assign_leaf_indices
from labtrail.operators.batches import Columns, map_batches
from labtrail.sources.layouts import STUDENT

# Flush a block once it reaches this size. Arrow batches are not split, so it may be larger.
STUDENTS_PER_BLOCK = 65_000
_STUDENT_COLUMNS = ("key", "label", "fold")
_ARRAY_DTYPES = {
    "keys": np.uint64,
    "labels": np.uint8,
    "folds": np.int32,
    "bins": np.uint8,
    "margins": np.float64,
}
BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in _ARRAY_DTYPES)


@dataclass(frozen=True)
class StudentBlock:
    """A columnar block of students.

    `keys` are hashed student IDs. `bins` has one row per feature, and `margins` one row per model.
    """

    keys: np.ndarray
    labels: np.ndarray
    folds: np.ndarray
    bins: np.ndarray
    margins: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Self]:
        """Deserialize one block from each `BLOCK_SCHEMA` row."""
        for batch in batches:
            for row_idx in range(len(batch)):
                keys, labels, folds, *matrices = (
                    np.frombuffer(batch[name][row_idx].as_buffer(), dtype)
                    for name, dtype in _ARRAY_DTYPES.items()
                )
                yield cls(
                    keys, labels, folds, *(m.reshape(-1, len(keys)) for m in matrices)
                )

    def of_fold(self, fold: int) -> Self:
        """Return the block filtered to the students in `fold`."""
        row_indices = np.flatnonzero(self.folds == fold)
        return type(self)(
            *(getattr(self, name).take(row_indices, axis=-1) for name in _ARRAY_DTYPES)
        )

    def as_row(self) -> Columns:
        """Serialize the block to one `BLOCK_SCHEMA` row."""
        return {
            n: [np.asarray(getattr(self, n), dtype).tobytes()]
            for n, dtype in _ARRAY_DTYPES.items()
        }


class Margin(NamedTuple):
    """A model's log-odds: the margins stored at index `slot` plus the output of newer trees.

    `later_trees` split on bin indices. Until margins are stored, students start at `base_value`.
    """

    slot: int
    later_trees: tuple[Tree, ...] = ()
    base_value: float = 0.0

    def of(
        self, block: StudentBlock, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Compute the log-odds for the given rows of a block, adding leaf values in tree order."""
        base_margins = (
            block.margins[self.slot] if len(block.margins) else self.base_value
        )
        margins = np.broadcast_to(base_margins, len(block.keys))[rows]
        for tree in self.later_trees:
            leaf_indices = assign_leaf_indices(tree, block.bins, list(tree))[rows]
            margins = margins + np.array([node.value for node in tree.values()]).take(
                leaf_indices
            )
        return margins


def expit(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-log_odds))


def build_student_blocks(training: TrainingSet, bins: Bins) -> DataFrame:
    """Bin and pack all students into blocks, partitioned and sorted by key, with empty margins."""

    def bin_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            values = batch["feature_values"].flatten().to_numpy(zero_copy_only=False)
            bins_by_feature = map(
                np.searchsorted, bins.edges, values.reshape(len(batch), -1).T
            )
            bin_indices = np.stack(list(bins_by_feature), axis=1).astype(np.uint8)
            yield {name: batch[name] for name in _STUDENT_COLUMNS} | {
                "bins": list(map(bytes, bin_indices))
            }

    def build_block(batches: list[pa.RecordBatch]) -> Columns:
        rows = pa.concat_batches(batches)
        student_arrays = (rows[name].to_numpy() for name in _STUDENT_COLUMNS)
        bin_indices = np.frombuffer(b"".join(rows["bins"].to_pylist()), np.uint8)
        return StudentBlock(
            *student_arrays, bin_indices.reshape(len(rows), -1).T, np.empty(0)
        ).as_row()

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in filter(len, batches):
            buffer.append(batch)
            if sum(map(len, buffer)) >= STUDENTS_PER_BLOCK:
                yield build_block(buffer)
                buffer = []
        if buffer:
            yield build_block(buffer)

    key_expr = f"xxhash64({STUDENT}) AS key"
    df = training.rows.selectExpr(key_expr, "label", "fold", "feature_values")
    df = map_batches(df, bin_features, "key long, label int, fold int, bins binary")
    partitioned_df = df.repartition(
        training.tree_partitions, "key"
    ).sortWithinPartitions("key")
    return map_batches(partitioned_df, pack_blocks, BLOCK_SCHEMA)
