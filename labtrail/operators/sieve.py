"""A Bloom filter on a table's join keys that keeps most unmatched rows out of the join's shuffle.

The filter is a table of blocks of 64-bit words, with all bits for a key in a single word. It uses
at most two bytes per key, compared with about seventy for the keys themselves, and the broadcast
limit caps the number of blocks. False positives are resolved by the exact join.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from labtrail.storage.scratch import MeasuredTable, get_broadcast_limit, materialize

_WORD_BITS, _BLOCK_WORDS = 64, 512
_BLOCK_BITS = _WORD_BITS * _BLOCK_WORDS
# Bits per key. The false positive rate is 0.5% at the maximum and 40% at the minimum.
_FEWEST_BITS, _MOST_BITS = 2, 16
_MAX_PROBES = 5


class Sifted(NamedTuple):
    """Bloom filter result: rows whose key may be in a table, and rows whose key definitely is not."""

    likely: DataFrame
    others: DataFrame


def sift(df: DataFrame, key_table: MeasuredTable, key: str) -> Sifted:
    """Split `df` with a Bloom filter, without shuffling it.

    Every row, including duplicates and rows with null keys, appears in exactly one output. All
    rows are `likely` if `key_table` can be broadcast directly or has too many keys for the filter.
    """
    max_blocks = max(8 * get_broadcast_limit(df.sparkSession) // _BLOCK_BITS, 1)
    if (
        key_table.for_join.is_broadcast
        or key_table.count * _FEWEST_BITS > max_blocks * _BLOCK_BITS
    ):
        return Sifted(df, df.filter("false"))
    num_words = _BLOCK_WORDS * min(
        math.ceil(key_table.count * _MOST_BITS / _BLOCK_BITS), max_blocks
    )
    num_probes = min(
        round(math.log(2) * num_words * _WORD_BITS / key_table.count), _MAX_PROBES
    )

    # Cast to the table's key type, since equal numbers of different widths hash differently.
    key_hash = xxhash64(col(key).try_cast(key_table.rows.schema[key].dataType))
    word_index = f"pmod(_hash, {num_words})"
    bit_indices = (
        f"int(pmod(xxhash64(_hash, {probe}), {_WORD_BITS}))"
        for probe in range(num_probes)
    )
    mask = " | ".join(f"shiftleft(1L, {bit})" for bit in bit_indices)
    masks_df = key_table.rows.select(key_hash.alias("_hash")).selectExpr(
        word_index, mask
    )
    joined_df = df.withColumn("_hash", key_hash).join(
        broadcast(_blocks(masks_df, num_words)),
        expr(f"{word_index} DIV {_BLOCK_WORDS} = _block"),
        "left",
    )
    might_contain = expr(
        f"(({mask}) & ~_words[int({word_index} % {_BLOCK_WORDS})]) = 0"
    )
    splits = (joined_df.filter(might_contain), joined_df.filter(~might_contain))
    return Sifted(*(split_df.drop("_hash", "_block", "_words") for split_df in splits))


def _blocks(masks_df: DataFrame, num_words: int) -> DataFrame:
    """Build each `_block` and its `_words` array from (word index, bitmask) pairs."""
    zeros_df = masks_df.sparkSession.range(num_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    words_df = (
        zeros_df.union(masks_df).groupBy("word").agg(bit_or("bits").alias("bits"))
    )
    sorted_words = sort_array(collect_list(struct("word", "bits")))["bits"]
    block_index = expr(f"word DIV {_BLOCK_WORDS} AS _block")
    return materialize(words_df.groupBy(block_index).agg(sorted_words.alias("_words")))
