"""Mine hard negatives for contrastive training by exact search over labelled embeddings.

All vectors are quantised and materialized once in columnar blocks. Each anchor block is paired with
each vector block, `vertical_scan` finds the top k rows per pair, and Spark takes the global top k.
The search runs twice: for positives, then for negatives in the score window below each positive.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, pmod, row_number, xxhash64

from labtrail.llm.packed import LARGE_CELL_PARQUET_OPTIONS, pack, unpack
from labtrail.llm.vertical_scan import UNBOUNDED, VerticalBlock
from labtrail.llm.workers import Columns, map_cogroups, map_groups
from labtrail.storage.scratch import MeasuredTable, materialize, measure

# Approximate size limit per scan, applied separately to the vectors and the anchors.
BLOCK_BYTES = 16 * 2**20


@dataclass(frozen=True)
class MiningConfig:
    """The number of positives and negatives to select, and the score window for negatives."""

    positives: int = 5
    negatives: int = 5
    # Inclusive bounds on a negative's score, as percentages of its positive's score.
    percents: tuple[int, int] = (80, 100)
    # Each component x is quantised to floor(scale * x), so all scores are exact integers.
    scale: int = 256


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (anchor, positive, negative) triplets from `vec_id`, `label` and `embedding` columns.

    Rows are ranked by descending inner product with the anchor, with ties broken by smallest id.
    Positives are the top rows with the anchor's label, excluding the anchor itself. Each is paired
    with the top rows of other labels in its score window, with a 1-based `rank`. The window is
    empty if the positive scores below 0. `is_anchor` is a predicate on `vec_id` and `label`.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Short or
    empty vectors are zero-padded. Rows are deduplicated by id, keeping the first by label and
    vector. Empty input returns no rows. Raises an error if scores could exceed 62 bits.
    """
    if min(config.positives, config.negatives) < 1:
        raise ValueError("An anchor needs at least one positive and one negative.")
    vectors = measure(_quantise_embeddings(embeddings, config.scale))
    blocks = _Blocks.of(vectors)
    anchors = vectors.rows.filter(is_anchor).withColumnRenamed("vec_id", "anchor_id")

    unbounded_window_sql = f"array(struct(0L AS id, 0L AS score, {-UNBOUNDED}L AS low, {UNBOUNDED}L AS high))"
    positive_queries = anchors.withColumn("windows", expr(unbounded_window_sql))
    positives = blocks.best(positive_queries, config.positives, same_label=True)

    low, high = (
        f"CAST(score AS DECIMAL(20)) * {int(percent)} / 100"
        for percent in config.percents
    )
    low = f"greatest(ceil({low}), {-UNBOUNDED})"
    high = f"least(floor({high}), {UNBOUNDED})"
    window_sql = (
        f"struct(vec_id AS id, score, bigint({low}) AS low, bigint({high}) AS high)"
    )
    windows = positives.groupBy("anchor_id").agg(
        expr(f"collect_list({window_sql}) AS windows")
    )
    negatives = blocks.best(
        anchors.join(windows, "anchor_id"), config.negatives, same_label=False
    )
    return negatives.selectExpr(
        "anchor_id",
        "window_id AS positive_id",
        "rank",
        "vec_id AS negative_id",
        "window_score AS positive_score",
        "score AS negative_score",
    )


def _quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    key_exprs = ("bigint(vec_id) AS vec_id", "bigint(label) AS label")
    typed_df = embeddings.selectExpr(
        *key_exprs, "CAST(embedding AS ARRAY<DOUBLE>) AS x"
    )
    is_finite = "forall(x, value -> abs(value) < double('inf'))"
    vector_sql = f"transform(x, value -> floor({int(scale)} * value)) AS vector"
    valid_df = typed_df.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {is_finite}"
    )
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        expr("min(struct(label, x)) AS row")
    )
    return deduplicated_df.select("vec_id", "row.*").selectExpr(
        "vec_id", "label", vector_sql
    )


@dataclass(frozen=True)
class _Blocks:
    """A materialized table of up to `count` vector blocks, one per row, each sorted by id."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, vectors: MeasuredTable) -> "_Blocks":
        num_blocks = _block_count(vectors)
        bucketed_vectors = vectors.rows.withColumn(
            "block", pmod(xxhash64("vec_id"), lit(num_blocks))
        )
        schema = "block long, ids binary, labels binary, columns binary"
        blocks = map_groups(bucketed_vectors, ["block"], _pack_columnar_block, schema)
        return cls(materialize(blocks, **LARGE_CELL_PARQUET_OPTIONS), num_blocks)

    def best(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top `count` rows in each of the anchors' `windows`, with their `rank`."""
        anchors, parallelism = (
            measure(anchors),
            anchors.sparkSession.sparkContext.defaultParallelism,
        )
        # Split small anchor sets into more groups than their size requires, to use all cores.
        num_groups = max(_block_count(anchors), math.ceil(4 * parallelism / self.count))
        group_sql = f"pmod(xxhash64(anchor_id), {num_groups})"

        def explode_range_sql(stop: int, alias: str) -> str:
            return f"explode(sequence(0L, {stop - 1}L)) AS {alias}"

        candidates = map_cogroups(
            anchors.rows.selectExpr(
                "*", f"{group_sql} AS group", explode_range_sql(self.count, "block")
            ),
            self.rows.selectExpr("*", explode_range_sql(num_groups, "group")),
            ["group", "block"],
            lambda anchor_group, block: _scan(anchor_group, block, count, same_label),
            "anchor_id long, window_id long, window_score long, vec_id long, score long",
            tasks=num_groups * self.count,
        )
        rank_window = Window.partitionBy("anchor_id", "window_id").orderBy(
            desc("score"), "vec_id"
        )
        return candidates.withColumn("rank", row_number().over(rank_window)).filter(
            f"rank <= {count}"
        )


def _block_count(table: MeasuredTable) -> int:
    return max(1, math.ceil(table.size / BLOCK_BYTES))


def _pack_columnar_block(rows: pa.Table) -> Iterator[Columns]:
    rows = rows.sort_by("vec_id")
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    values = pc.list_flatten(rows["vector"]).to_numpy()
    min_dtype = np.min_scalar_type(
        min(int(values.min(initial=0)), ~int(values.max(initial=0)))
    )
    matrix = np.zeros((len(rows), lengths.max()), min_dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    yield {
        "block": rows["block"][:1].to_numpy(),
        "ids": [pack(rows["vec_id"].to_numpy())],
        "labels": [pack(rows["label"].to_numpy())],
        "columns": [pack(np.ascontiguousarray(matrix.T))],
    }


def _scan(
    anchors: pa.Table, stored: pa.Table, count: int, same_label: bool
) -> Iterator[Columns]:
    if not (len(anchors) and len(stored)):
        return
    ids, labels, columns = (
        unpack(stored[name][0]) for name in ("ids", "labels", "columns")
    )
    block, results = VerticalBlock(columns), []
    for anchor, vector in zip(
        anchors.drop_columns("vector").to_pylist(), anchors["vector"]
    ):
        anchor_id, windows = anchor["anchor_id"], anchor["windows"]
        is_candidate = ((labels == anchor["label"]) == same_label) & (ids != anchor_id)
        bounds = [(window["low"], window["high"]) for window in windows]
        top_hits = block.best(vector.values.to_numpy(), is_candidate, bounds, count)
        for window, (row_indices, scores) in zip(windows, top_hits):
            query_fields = (anchor_id, window["id"], window["score"])
            results += [(*query_fields, *hit) for hit in zip(ids[row_indices], scores)]
    column_names = ("anchor_id", "window_id", "window_score", "vec_id", "score")
    yield dict(
        zip(column_names, np.array(results, np.int64).reshape(-1, len(column_names)).T)
    )
