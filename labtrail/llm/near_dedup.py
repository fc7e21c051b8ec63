"""Near-duplicate clustering with ProbMinHash LSH banding and exact verification.

Texts with identical weighted shingles collapse into one node. Two nodes are linked if they share an
LSH bucket and their probability Jaccard similarity meets the threshold; clusters are the connected
components. Buckets of any size are resolved in two passes, without capping their size, enumerating
their pairs, or comparing a pair twice:

1. The first node of each bucket, its pivot, is compared with the others and then removed. A bucket
   is resolved if its remaining nodes are all in one cluster, as is typical for close duplicates.
2. The nodes of unresolved buckets are split into blocks and compared in tiles (see `tiling`). The
   similarity of two texts is at most 1 / (1/a + 1/b - 1), where a and b are the fractions of their
   weight on shingles that also occur in another cluster. This bound prunes texts that only have a
   passage in common before they are shuffled.

The worst case is a large bucket whose pairwise similarities are all just below the threshold.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    isnotnull,
    monotonically_increasing_id,
    nullif,
)

from labtrail.llm.blocks import TextBlock, to_list_array
from labtrail.llm.components import (
    merge_roots,
    connected_components,
    relabel_with_roots,
)
from labtrail.llm.documents import (
    document_key,
    sparse_inner_join,
    filter_kept_documents,
    matched,
    with_group_representatives,
)
from labtrail.llm.shingles import Shingles
from labtrail.llm.tiling import build_candidate_tiles, build_pivot_tiles
from labtrail.llm.verification import verified_links
from labtrail.llm.workers import Columns, map_texts
from labtrail.operators.groups import lookup_join
from labtrail.storage.scratch import (
    MeasuredTable,
    materialize,
    measure,
    materialize_result,
)

# Estimated size of a text in a tile: a hash and weight per shingle, plus bucket and pivot lists.
_SHINGLE_BYTES, _NODE_BYTES = 12, 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair exactly at the threshold shares no bucket with probability
    (1 - threshold**band_slots) ** bands, or 3 in a million by default. A task holds one block of
    shingles at a time: about `block_bytes`, or a single longer text. Block size only affects speed.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    block_bytes: int = 4 * 2**20


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size`, `kept` and `doc_key` for each input row.

    Each cluster is identified by its smallest id (nulls last), and only that row is kept. Duplicate
    rows all count toward the size, but only one is kept. Words are split on ASCII whitespace, and
    all shingles are used regardless of text length. Texts shorter than a shingle only match texts
    with the same words, so null, empty and blank texts form one cluster. The threshold is
    inclusive. Empty input returns no rows.
    """
    texts = docs.select(document_key().alias("doc_key"), "text")
    return materialize_result(
        docs.sparkSession, lambda: _cluster_near_duplicates(texts, config)
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by `find_near_duplicates`, with all input columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, config))


def _cluster_near_duplicates(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    signatures = materialize(_compute_signatures(texts, config))
    digest_groups = signatures.groupBy("digest").agg(
        F.min("row").alias("node"), count("*").alias("rows")
    )
    rows = lookup_join(
        signatures,
        measure(digest_groups.filter("rows > 1").drop("rows")).for_join,
        ["digest"],
    )
    rows = rows.withColumns(
        {"has_copies": isnotnull("node"), "node": coalesce("node", "row")}
    ).withColumn("group", col("node"))
    roots = _link_nodes(rows.filter("node = row"), texts, config)
    grouped = materialize(
        relabel_with_roots(rows.select("doc_key", "row", "group"), "group", roots)
    )
    return with_group_representatives(grouped).selectExpr(
        "doc_key.doc_id",
        "keep_id AS class_id",
        "group_size AS class_size",
        "kept",
        "doc_key",
    )


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each text's `doc_key`, shingle `digest` and `bytes`, LSH `buckets` and `row` id."""

    def compute_block_signatures(block: TextBlock) -> Columns:
        shingles = Shingles.of(block, config.shingle_words)
        buckets = shingles.buckets(config.bands, config.band_slots)
        offsets = np.arange(len(block) + 1) * config.bands
        return {
            "digest": shingles.digests(),
            "bytes": np.diff(shingles.offsets) * _SHINGLE_BYTES + _NODE_BYTES,
            "buckets": to_list_array(buckets.ravel(), offsets),
        }

    signatures = map_texts(
        texts,
        compute_block_signatures,
        "digest binary, bytes long, buckets array<long>",
    )
    return signatures.withColumn("row", monotonically_increasing_id())


def _link_nodes(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> MeasuredTable | None:
    """Resolve all buckets and return the component root of each node linked to a smaller node."""
    threshold = config.threshold
    block_bytes = config.block_bytes
    entries = nodes.selectExpr("explode(buckets) AS bucket", "node", "bytes")
    bucket_stats = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("pivot")
    )
    shared_buckets = measure(bucket_stats.filter("size > 1").drop("size"))
    if not shared_buckets.count:
        return None
    entries = materialize(sparse_inner_join(entries, shared_buckets, "bucket"))
    # A node has at most one entry per band, which bounds the size of the collected arrays.
    pivots = collect_set(nullif("pivot", "node")).alias("pivots")
    node_pivots = materialize(entries.groupBy("node", "bytes").agg(pivots))
    node_shingles = _materialize_shingles(
        nodes.join(node_pivots.select("node"), "node"), texts, config
    )

    tile_assignments = build_pivot_tiles(
        node_pivots.filter("size(pivots) > 0"), block_bytes
    )
    roots = connected_components(
        verified_links(tile_assignments, node_shingles, threshold)
    )

    entries = entries.filter(col("node") != col("pivot"))
    entries = relabel_with_roots(
        entries.selectExpr("bucket", "node", "node AS group"), "group", roots
    )
    unresolved_buckets = _find_unresolved_buckets(entries)
    if not unresolved_buckets.count:
        return roots
    candidates = (
        matched(entries, unresolved_buckets, "bucket")
        .groupBy("node", "group")
        .agg(collect_list("bucket").alias("keys"), F.min("first").alias("first"))
    )
    candidates, node_shingles = _with_shared_weight_ratio(
        materialize(candidates.join(node_pivots, "node")), node_shingles
    )
    tile_assignments = build_candidate_tiles(candidates, threshold, block_bytes)
    return merge_roots(
        roots,
        connected_components(
            verified_links(tile_assignments, node_shingles, threshold)
        ),
    )


def _materialize_shingles(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> MeasuredTable:
    """Materialize shingles for `nodes` only, since shingles are larger than the source texts."""

    def compute_block_shingles(block: TextBlock) -> Columns:
        shingles = Shingles.of(block, config.shingle_words)
        return {
            "hashes": to_list_array(shingles.hashes, shingles.offsets),
            "weights": to_list_array(shingles.weights, shingles.offsets),
        }

    node_keys = measure(nodes.select("doc_key", "node", "has_copies"))
    node_texts = measure(sparse_inner_join(texts, node_keys, "doc_key"))
    unique_texts = node_texts.rows
    # Duplicate rows share a join key, so the join can return several rows per node.
    if node_texts.count > node_keys.count:
        unique_texts = unique_texts.filter("NOT has_copies").union(
            unique_texts.filter("has_copies").distinct()
        )
    shingle_schema = "hashes array<long>, weights array<int>"
    return measure(
        map_texts(
            unique_texts.select("node", "text"), compute_block_shingles, shingle_schema
        )
    )


def _find_unresolved_buckets(entries: DataFrame) -> MeasuredTable:
    """Return the buckets that span multiple groups, each with its smallest node as `first`."""
    buckets = entries.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("several"), F.min("node").alias("first")
    )
    return measure(buckets.filter("several").drop("several"))


def _with_shared_weight_ratio(
    nodes: DataFrame, node_shingles: MeasuredTable
) -> tuple[DataFrame, MeasuredTable]:
    """Add `share`, the fraction of each node's weight on shingles that occur in other groups.

    Return the nodes that share any shingles, and the shingle table filtered to the input nodes.
    """
    node_shingles = measure(
        matched(node_shingles.rows, measure(nodes.select("node", "group")), "node")
    )
    total_weight_expr = "aggregate(weights, 0D, (sum, weight) -> sum + weight) AS total"
    shingles = node_shingles.rows.selectExpr("*", total_weight_expr).selectExpr(
        "node",
        "group",
        "total",
        "inline(arrays_zip(hashes, weights)) AS (shingle, weight)",
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("several")
    )
    shared_shingles = matched(
        shingles, measure(shingle_stats.filter("several").drop("several")), "shingle"
    )
    ratios = shared_shingles.groupBy("node").agg(
        expr("sum(weight) / max(total) AS share")
    )
    return nodes.join(ratios, "node"), MeasuredTable(
        node_shingles.rows.drop("group"), node_shingles.count, node_shingles.size
    )
