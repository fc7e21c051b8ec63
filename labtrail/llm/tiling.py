"""Partition near-duplicate candidates into bounded-size tiles, with each pair in a single tile.

Nodes with mostly the same candidates form a shard (the `lot` column), which is split into blocks by
byte size. Each node belongs to one block, so the tile in which two nodes are compared doesn't
depend on how many buckets they share.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from labtrail.llm.documents import matched
from labtrail.llm.verification import GUEST, HOST, PEER, SIMILARITY_TOLERANCE
from labtrail.operators.groups import lookup_join
from labtrail.storage.scratch import materialize, measure

# Target number of comparisons per first-pass block, which also bounds its number of pivots.
_REQUESTS_PER_BLOCK = 512
# For parallelism, even a small shard is split into up to this many blocks of this many nodes.
_SPREAD_BLOCKS, _SPREAD_NODES = 8, 128
# A class with at least this many nodes gets its own shard, which needs no internal comparisons.
_LARGE_CLASS_SIZE = 32
# In a family of related classes, only this many of the largest get their own shard, so that the
# shard count doesn't grow with bucket size. The rest share the family's blocks.
_SHARDS_PER_CLASS = 8


def build_pivot_tiles(requests: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles that compare each `node`, of size `bytes`, with its `pivots`.

    A node is shuffled once, to the build side. A pivot is replicated to the probe side of every
    block that requests it.
    """
    nodes = requests.withColumn("lot", array_min("pivots"))
    nodes = _assign_blocks(
        nodes, block_bytes, F.sum(size("pivots")) / _REQUESTS_PER_BLOCK
    )
    build_side = nodes.selectExpr(
        "block AS tile", f"{HOST} AS role", "node", "pivots AS keys"
    )
    pivots = nodes.selectExpr("block AS tile", "explode(pivots) AS node").distinct()
    probe_side = pivots.selectExpr(
        "tile", f"{GUEST} AS role", "node", "array(node) AS keys"
    )
    return build_side.union(probe_side).selectExpr(
        "*", "node AS group", "CAST(array() AS array<long>) AS met"
    )


def build_candidate_tiles(
    nodes: DataFrame, threshold: float, block_bytes: int
) -> DataFrame:
    """Build tiles covering all pairs that share a bucket, differ in group and might be similar.

    Each `node` has a `group`, a size in `bytes`, the `pivots` it was already compared with, its
    buckets as `keys`, the `first` node in any of them, and the `share` of its weight that also
    occurs in other groups. A tile is a pair of blocks. A node is replicated only to the tiles of
    shards in which it has a candidate.
    """
    nodes = materialize(nodes)
    classes = nodes.groupBy("group").agg(
        count("*").alias("count"), F.min("first").alias("first")
    )
    size_rank = expr(
        "row_number() OVER (PARTITION BY first ORDER BY count DESC, group)"
    )
    ranked = classes.filter(f"count >= {_LARGE_CLASS_SIZE}").withColumn(
        "place", size_rank
    )
    large_classes = measure(
        ranked.filter(f"place <= {_SHARDS_PER_CLASS}").select("group", "count")
    )
    # Nodes with too little overlap to match each other get a separate shard with no self-join.
    family_key = (
        f"xxhash64(first, {_similarity_bound_sql('share', 'share', threshold)})"
    )
    nodes = lookup_join(nodes, large_classes.for_join, ["group"])
    nodes = nodes.withColumn(
        "lot", expr(f"IF(count IS NULL, {family_key}, group)")
    ).drop("count")
    min_blocks = least(count("*") / _SPREAD_NODES, lit(_SPREAD_BLOCKS))
    nodes = materialize(_assign_blocks(nodes, block_bytes, min_blocks))

    blocks = (
        "transform(sequence(0L, other_parts - 1), part -> xxhash64(other_lot, part))"
    )
    node_shards = _find_candidate_shards(nodes, threshold).join(nodes, "node")
    return node_shards.selectExpr("*", f"explode({blocks}) AS other").selectExpr(
        "xxhash64(least(block, other), greatest(block, other)) AS tile",
        f"IF(block = other, {PEER}, IF(block < other, {HOST}, {GUEST})) AS role",
        "node",
        "group",
        "keys",
        "pivots AS met",
    )


def _assign_blocks(nodes: DataFrame, block_bytes: int, min_blocks: Column) -> DataFrame:
    """Hash nodes to a `block`. Each shard has `parts` blocks, at least the aggregate `min_blocks`."""
    num_blocks = ceil(greatest(F.sum("bytes") / block_bytes, min_blocks)).alias("parts")
    sized = matched(nodes, measure(nodes.groupBy("lot").agg(num_blocks)), "lot")
    block_index = pmod(xxhash64("node"), col("parts"))
    return sized.withColumn("block", xxhash64("lot", block_index))


def _find_candidate_shards(nodes: DataFrame, threshold: float) -> DataFrame:
    """Pair each `node` with every shard (`other_lot`) where it has a candidate, including its own.

    A node's buckets yield mostly the same shards, so these are deduplicated before being exploded.
    """
    entries = nodes.withColumn("bucket", explode("keys"))
    shard_cols = (col("lot").alias("other_lot"), col("parts").alias("other_parts"))
    stats = entries.groupBy("bucket", *shard_cols).agg(
        F.max("share").alias("best"),
        expr("IF(min(group) = max(group), min(group), NULL) AS only_group"),
    )
    summary = struct(
        struct("other_lot", "other_parts").alias("lot"), "best", "only_group"
    )
    buckets = stats.groupBy("bucket").agg(
        sort_array(collect_list(summary)).alias("offers")
    )
    entries = matched(
        entries.select("bucket", "node", "group", "share"), measure(buckets), "bucket"
    )
    can_match = f"NOT (o.only_group <=> group) AND {_similarity_bound_sql('share', 'o.best', threshold)}"
    shards = f"array_distinct(flatten(collect_set(filter(offers, o -> {can_match}).lot))) AS lots"
    return entries.groupBy("node").agg(expr(shards)).selectExpr("node", "inline(lots)")


def _similarity_bound_sql(share: str, other_share: str, threshold: float) -> str:
    """Return a SQL predicate for whether these shingle overlap fractions can reach `threshold`."""
    product = f"{share} * {other_share}"
    return f"({product} >= {threshold - SIMILARITY_TOLERANCE}D * ({share} + {other_share} - {product}))"
