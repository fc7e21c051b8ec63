"""Compute exact counts of all frequent phrases by iteratively counting pairs.

Texts are split into words once and stored in blocks as arrays. Frequent words are assigned ids by
descending frequency. `pair_tiles` counts adjacent ids, and the frequent pairs are then ranked and
assigned their own ids. Two adjacent pairs overlap to form a trigram, so the same step counts
trigrams, and so on. Every subphrase of a frequent phrase is also frequent, so none is missed.

No word or phrase table is broadcast. Each block hash-partitions its distinct keys across shards,
which sum the counts and later return the ids of the frequent keys. This pre-aggregation avoids
skew: even the most frequent word in the corpus adds only one entry per block to its shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, monotonically_increasing_id, url_decode

from labtrail.llm.blocks import TextBlock, is_space
from labtrail.llm.packed import (
    LARGE_CELL_PARQUET_OPTIONS,
    pack,
    pack_narrow,
    unpack,
    unpack_all,
)
from labtrail.llm.pair_tiles import ID_BITS, count_pairs, encode_pair_keys
from labtrail.llm.workers import (
    Blocks,
    Columns,
    map_batches,
    map_blocks,
    map_cogroups,
    map_groups,
)
from labtrail.operators.groups import number_rows
from labtrail.storage.scratch import (
    MeasuredTable,
    RollingTable,
    measure,
    temporary_shuffles,
)

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
# A block is flushed at this many words. Also the approximate maximum number of entries per shard.
BLOCK_WORDS = 1_000_000

_IS_PHRASE_DELIMITER = np.isin(range(256), list(PHRASE_DELIMITERS))
_IS_WORD_BYTE = ~(_IS_PHRASE_DELIMITER | is_space(np.arange(256, dtype=np.uint8)))
# Sentinel that separates non-adjacent runs of ids and terminates each block.
_GAP = -1
_ENCODED_SCHEMA = "ids binary, words binary, totals map<string, long>"
_SHARD_COUNTS_SCHEMA = "block long, shard long, keys binary, counts binary"
_ID_LOOKUP_SCHEMA = "block long, keys binary, ids binary"
_REMAPPED_SCHEMA = "block long, ids binary"


@dataclass(frozen=True)
class PhraseCounts:
    """Result of `count_phrases`.

    `totals` holds the total word count `n` per `lang`. `words` holds the frequent words: `id`,
    `lang`, `word` and `count`. `phrases` holds one table per phrase length, starting at two words,
    with `id`, `count`, and the ids of the phrase without its last (`left`) or first (`right`) word.
    """

    totals: MeasuredTable
    words: DataFrame
    phrases: list[DataFrame]


def count_phrases(texts: DataFrame, min_count: int, max_words: int) -> PhraseCounts:
    """Count phrases of up to `max_words` words occurring at least `min_count` times in a `lang`."""
    spark = texts.sparkSession
    blocks_table = RollingTable()
    exchange_table = RollingTable()
    # URL-encode the language so it contains no whitespace and can prefix a word in its key.
    texts = texts.selectExpr("url_encode(lang) AS lang", "text")
    blocks = map_blocks(
        texts, partial(_encode_blocks, block_words=BLOCK_WORDS), _ENCODED_SCHEMA
    )
    blocks = blocks.withColumn("block", monotonically_increasing_id())
    blocks = blocks_table.store(blocks, **LARGE_CELL_PARQUET_OPTIONS)
    by_lang = blocks.select(explode("totals")).groupBy(url_decode("key").alias("lang"))
    totals = measure(by_lang.agg(F.sum("value").alias("n")))

    total_words = totals.rows.agg(F.sum("n")).first()[0] or 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(math.ceil(total_words / BLOCK_WORDS), partitions)
    ngram_tables = []
    with temporary_shuffles(spark):
        for length in range(1, max_words + 1):
            partial_counts = map_batches(
                blocks, partial(_shard_counts, shards=shards), _SHARD_COUNTS_SCHEMA
            )
            if length < max_words:
                partial_counts = exchange_table.store(
                    partial_counts, **LARGE_CELL_PARQUET_OPTIONS
                )
            schema = (
                f"shard long, key {'binary' if length == 1 else 'long'}, count long"
            )
            aggregate_counts = partial(_aggregate_frequent_keys, min_count=min_count)
            ngram_tables.append(
                _assign_ids_by_frequency(
                    map_groups(
                        partial_counts, ["shard"], aggregate_counts, schema, shards
                    )
                )
            )
            if length < max_words:
                lookup_keys = partial_counts.drop("counts")
                id_mappings = map_cogroups(
                    lookup_keys,
                    ngram_tables[-1],
                    ["shard"],
                    _lookup_frequent_ids,
                    _ID_LOOKUP_SCHEMA,
                    shards,
                )
                # Store the mappings to free the lookup keys and their shuffle before shuffling blocks.
                id_mappings = exchange_table.store(
                    id_mappings, **LARGE_CELL_PARQUET_OPTIONS
                )
                blocks = map_cogroups(
                    blocks,
                    id_mappings,
                    ["block"],
                    _remap_block_ids,
                    _REMAPPED_SCHEMA,
                    shards,
                )
                blocks = blocks_table.store(blocks, **LARGE_CELL_PARQUET_OPTIONS)

    lang_expr = "url_decode(split_part(string(key), ' ', 1))"
    word_expr = "split_part(string(key), ' ', 2)"
    words = ngram_tables[0].selectExpr(
        "id", "count", f"{lang_expr} AS lang", f"{word_expr} AS word"
    )
    phrase_exprs = (
        "id",
        "count",
        f"shiftright(key, {ID_BITS}) AS left",
        f"key % {2**ID_BITS} AS right",
    )
    return PhraseCounts(
        totals, words, [table.selectExpr(*phrase_exprs) for table in ngram_tables[1:]]
    )


def _assign_ids_by_frequency(frequent: DataFrame) -> DataFrame:
    """Assign a zero-based `id` in descending order of `count`."""
    stored = measure(frequent.withColumn("rarity", -col("count")))
    if stored.count > 2**ID_BITS:
        raise OverflowError(f"Over 2^{ID_BITS} phrases are frequent. Raise min_count.")
    numbered = number_rows(stored.rows, ["rarity", "key"], "id", at_most=stored.count)
    return numbered.selectExpr("shard", "key", "count", "id - 1 AS id")


def _encode_blocks(blocks: Blocks, block_words: int) -> Iterator[Columns]:
    """Dictionary-encode blocks as `ids` into a local `words` list, with `totals` per language."""
    parts, size = [], 0
    for block, batch in blocks:
        parts.append(_encode_block(block, batch["lang"]))
        size += len(parts[-1][0])
        if size >= block_words:
            yield _merge_encoded_parts(parts)
            parts, size = [], 0
    if size:
        yield _merge_encoded_parts(parts)


def _encode_block(block: TextBlock, langs: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return word codes with `_GAP` at phrase boundaries, and each code's language-word key."""
    block = TextBlock([text.lower() for text in block.texts])
    words = block.runs(_IS_WORD_BYTE.take(block.data))
    word_codes, vocabulary = words.distinct()
    langs = langs.cast(vocabulary.type).dictionary_encode()
    codes, unique_pairs = pd.factorize(
        encode_pair_keys(langs.indices.to_numpy()[words.owners], word_codes)
    )
    lang_indices, word_indices = np.divmod(unique_pairs, 2**ID_BITS)
    key_parts = (langs.dictionary.take(lang_indices), vocabulary.take(word_indices))
    keys = pc.binary_join_element_wise(*key_parts, pa.scalar(b" ", vocabulary.type))
    segment_ids = np.searchsorted(
        np.flatnonzero(_IS_PHRASE_DELIMITER.take(block.data)), words.starts
    )
    return (
        np.insert(codes, np.flatnonzero(np.diff(segment_ids, append=-1)) + 1, _GAP),
        keys,
    )


def _merge_encoded_parts(parts: list[tuple[np.ndarray, pa.Array]]) -> Columns:
    words = pa.concat_arrays([keys for _, keys in parts]).dictionary_encode()
    id_maps = np.split(
        words.indices.to_numpy(), np.cumsum([len(keys) for _, keys in parts])
    )
    ids = np.concatenate(
        [np.append(id_map, _GAP)[codes] for (codes, _), id_map in zip(parts, id_maps)]
    )
    langs = pc.list_element(
        pc.split_pattern(words.dictionary, " "), 0
    ).dictionary_encode()
    totals = np.bincount(langs.indices.to_numpy()[ids[ids != _GAP]])
    return {
        "ids": [pack(ids.astype(np.int32))],
        "words": [pack(words.dictionary.to_numpy(zero_copy_only=False))],
        "totals": [list(zip(langs.dictionary.to_pylist(), totals))],
    }


def _shard_counts(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[Columns]:
    """Count and hash-partition each block's words or pairs, with one row per non-empty shard."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        ids = unpack(block["ids"][0])
        if "words" in block.column_names:
            keys, counts = unpack(block["words"][0]), np.bincount(ids[ids != _GAP])
        else:
            keys = encode_pair_keys(ids[:-1], ids[1:])
            keys, counts = count_pairs(keys[keys >= 0])
        shard_ids = pd.util.hash_array(keys, categorize=False) % shards
        order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
        nonempty_shards, starts = np.unique(shard_ids[order], return_index=True)
        indices_by_shard = np.split(order, starts)[1:]
        yield {
            "block": np.full(len(nonempty_shards), block["block"][0].as_py()),
            "shard": nonempty_shards.astype(np.int64),
            "keys": [pack(keys[indices]) for indices in indices_by_shard],
            "counts": [pack_narrow(counts[indices]) for indices in indices_by_shard],
        }


def _aggregate_frequent_keys(dealt: pa.Table, min_count: int) -> Iterator[Columns]:
    """Sum a shard's partial counts and keep the keys that occur at least `min_count` times."""
    keys = unpack_all(dealt["keys"])
    counts = unpack_all(dealt["counts"])
    if keys.dtype == object:
        codes, keys = pd.factorize(keys)
        counts = np.bincount(codes, counts).astype(np.int64)
    else:
        keys, counts = count_pairs(keys, counts)
    is_frequent = counts >= min_count
    shard = np.full(is_frequent.sum(), dealt["shard"][0].as_py())
    yield {"shard": shard, "key": keys[is_frequent], "count": counts[is_frequent]}


def _lookup_frequent_ids(dealt: pa.Table, frequent: pa.Table) -> Iterator[Columns]:
    """Look up each block's keys in this shard and yield the frequent keys with their ids."""
    keys = frequent["key"].to_numpy()
    ids = frequent["id"].to_numpy()
    key_index = pd.Index(keys)
    indexers = (
        key_index.get_indexer(unpack(packed_keys)) for packed_keys in dealt["keys"]
    )
    matches = [indices[indices >= 0] for indices in indexers]
    yield {
        "block": dealt["block"].to_numpy(),
        "keys": [pack(keys[indices]) for indices in matches],
        "ids": [pack_narrow(ids[indices]) for indices in matches],
    }


def _remap_block_ids(block: pa.Table, answers: pa.Table) -> Iterator[Columns]:
    """Map each block position to the id of the frequent word or pair starting there, or `_GAP`."""
    key_index = pd.Index(unpack_all(answers["keys"]))
    ids = unpack(block["ids"][0])
    id_or_gap = np.append(unpack_all(answers["ids"]), _GAP)
    if "words" in block.column_names:
        ids = np.append(
            id_or_gap[key_index.get_indexer(unpack(block["words"][0]))], _GAP
        )[ids]
    else:
        ids = np.append(
            id_or_gap[key_index.get_indexer(encode_pair_keys(ids[:-1], ids[1:]))], _GAP
        )
    # Drop isolated ids, which cannot form a pair, and collapse consecutive gaps.
    is_id = ids != _GAP
    is_paired = is_id & (np.roll(is_id, 1) | np.roll(is_id, -1))
    ids = ids[is_paired | np.roll(is_paired, 1)]
    yield {"block": block["block"].to_numpy(), "ids": [pack(ids.astype(np.int32))]}
