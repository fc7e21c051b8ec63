"""Join narrow per-document results back to their wide source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    crc32,
    lit,
    struct,
    xxhash64,
)

from labtrail.llm.sieve import sift
from labtrail.operators.groups import lookup_join
from labtrail.storage.scratch import MeasuredTable, measure


def document_key() -> Column:
    """Build a key from the id and text hash to identify documents despite null or duplicate ids.

    The key is never null and sorts by id, nulls last. Only duplicate rows share a key.
    """
    return struct(
        col("doc_id").isNull().alias("lacks_id"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(coalesce("text", lit(""))).alias("content"),
    )


def is_held_out(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo `num_folds` equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def matched(rows: DataFrame, table: MeasuredTable, *keys: str) -> DataFrame:
    """Inner join to a table with one row per key, tolerating key skew in `rows`."""
    lookup = table.for_join
    if lookup.is_broadcast:
        return rows.join(lookup.rows, list(keys))
    joined_df = lookup_join(rows, lookup.rows.withColumn("_is_match", lit(True)), keys)
    return joined_df.filter("_is_match").drop("_is_match")


def sparse_inner_join(rows: DataFrame, table: MeasuredTable, key: str) -> DataFrame:
    """Like `matched`, for when few `rows` match. Drops most unmatched rows before any shuffle."""
    return matched(sift(rows, table, key).likely, table, key)


def sparse_left_join(rows: DataFrame, table: MeasuredTable, key: str) -> DataFrame:
    """Left join to a table that few `rows` match. Most unmatched rows skip the shuffle."""
    candidates, unmatched_df = sift(rows, table, key)
    return lookup_join(candidates, table.for_join, [key]).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def with_group_representatives(rows: DataFrame) -> DataFrame:
    """Pick a representative for each `group`: the first by `doc_key`, then by unique `row` number.

    Adds `keep_id` (the representative's id), `group_size` and `kept` (true for the representative).
    """
    sort_key = struct("doc_key", "row")
    groups = rows.groupBy("group").agg(
        F.min(sort_key).alias("keeper"), count("*").alias("group_size")
    )
    joined_df = lookup_join(
        rows, measure(groups.filter("group_size > 1")).for_join, ["group"]
    )
    representative = coalesce("keeper", sort_key)
    new_columns = {
        "keep_id": representative["doc_key"]["doc_id"],
        "group_size": coalesce("group_size", lit(1)),
        "kept": representative["row"] == col("row"),
    }
    return joined_df.withColumns(new_columns).drop("keeper")


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked as kept in `keep_flags`, with all their columns.

    `keep_flags` has `doc_key` and `kept` for each row. If only some rows of a key are kept, that
    key is deduplicated to one row. Only keys with dropped rows are joined.
    """
    keys_with_drops = measure(
        keep_flags.groupBy("doc_key")
        .agg(bool_or("kept").alias("keeps_one"), bool_and("kept").alias("keeps_all"))
        .filter("NOT keeps_all")
        .drop("keeps_all")
    )
    keyed_df = docs.select(document_key().alias("doc_key"), struct("*").alias("row"))
    joined_df = sparse_left_join(keyed_df, keys_with_drops, "doc_key")
    filtered_df = joined_df.filter("keeps_one IS NULL")
    if not keys_with_drops.rows.filter("keeps_one").isEmpty():
        filtered_df = filtered_df.union(
            joined_df.filter("keeps_one").dropDuplicates(["doc_key"])
        )
    return filtered_df.select("row.*")
