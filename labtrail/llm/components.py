"""Connected components by hooking and pointer jumping, implemented with joins and aggregations.

Each iteration hooks every node to its smallest smaller neighbour and contracts the resulting trees.
Two iterations at least halve the nodes that still have an edge. No step collects adjacency lists.
Once the remaining edge count is at or below the skew threshold, one task finishes with union-find.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from labtrail.llm.workers import Columns, map_batches
from labtrail.operators.groups import get_skew_threshold, lookup_join
from labtrail.storage.scratch import LookupTable, MeasuredTable, measure


def connected_components(edges_df: DataFrame) -> MeasuredTable | None:
    """Map each `node` of the (`first`, `second`) edges to its `root`, or return None if no edges.

    The root of a component is its smallest node, and has no row of its own.
    """
    roots = None
    edges = measure(_normalize_edges(edges_df))
    while edges.count > get_skew_threshold(edges_df.sparkSession):
        parents = edges.rows.groupBy(col("first").alias("node")).agg(
            F.min("second").alias("root")
        )
        trees = _compress_paths(measure(parents))
        roots = merge_roots(roots, trees)
        contracted_df = relabel_with_roots(
            relabel_with_roots(edges.rows, "first", trees), "second", trees
        )
        edges = measure(_normalize_edges(contracted_df).distinct())
    if not edges.count:
        return roots
    final_roots = map_batches(
        edges.rows.coalesce(1), _union_find, "node long, root long"
    )
    return merge_roots(roots, measure(final_roots))


def relabel_with_roots(
    df: DataFrame, column: str, roots: MeasuredTable | None
) -> DataFrame:
    """Replace the nodes in `column` with their roots."""
    if roots is None:
        return df
    joined_df = _with_root(df, column, roots)
    return joined_df.withColumn(column, coalesce("next_root", column)).select(
        df.columns
    )


def merge_roots(
    old_roots: MeasuredTable | None, new_roots: MeasuredTable | None
) -> MeasuredTable | None:
    """Merge two node-to-root mappings, where `new_roots` remaps the roots in `old_roots`."""
    if old_roots is None or new_roots is None:
        return old_roots or new_roots
    return measure(
        relabel_with_roots(old_roots.rows, "root", new_roots).unionByName(
            new_roots.rows
        )
    )


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoint_exprs = (
        "greatest(first, second) AS first",
        "least(first, second) AS second",
    )
    return edges_df.filter("first <> second").selectExpr(*endpoint_exprs)


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(batch["first"].to_pylist(), batch["second"].to_pylist()):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
    yield {"node": list(parents), "root": list(map(find_root, parents))}


def _compress_paths(parents: MeasuredTable) -> MeasuredTable:
    """Point each node of a forest at its root, halving the depth with each join."""
    while (
        _with_root(parents.rows, "root", parents)
        .filter("next_root IS NOT NULL")
        .count()
    ):
        parents = measure(relabel_with_roots(parents.rows, "root", parents))
    return parents


def _with_root(df: DataFrame, column: str, roots: MeasuredTable) -> DataFrame:
    lookup = roots.for_join
    lookup_df = lookup.rows.select(
        col("node").alias(column), col("root").alias("next_root")
    )
    return lookup_join(df, LookupTable(lookup_df, lookup.is_broadcast), [column])
