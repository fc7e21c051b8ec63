"""Exact token counts using a two-tier map-side lookup. Pre-tokens are never shuffled.

The first tier is a fixed-size broadcast hash table with the token counts of frequent pre-tokens.
Misses fall back to the worker's local cache, and then to the tokenizer.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from labtrail.llm.blocks import PACKED_BYTES, Spans, TextBlock, mix64
from labtrail.llm.tokenizer_files import load_tokenizer
from labtrail.llm.vocabularies import ID_TYPE, Encoder, BroadcastEncoder
from labtrail.llm.workers import Blocks, Columns, map_blocks, map_texts

# Number of tasks that process the sample. Each proposes an equal share of the cache entries.
_SAMPLING_TASKS = 6


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    limit: int = 4096,
    table_slots: int = 2**19,
    sample_docs: int = 6_000,
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and an `over_limit` flag for each row.

    Texts are counted without truncation or added special tokens. A null or empty text has 0 bytes
    and tokens. Null and duplicate ids pass through, and empty input returns no rows.

    The broadcast table takes 17 bytes for each of `table_slots`. About `sample_docs` documents are
    sampled to populate it; the sample affects only the hit rate, never the counts.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    encoder = load_tokenizer(spark, tokenizer_file)
    cache = spark.sparkContext.broadcast(
        _build_count_cache(texts, encoder, table_slots, sample_docs)
    )

    def count_block(block: TextBlock) -> Columns:
        spans = encoder.get().pre_tokens(block)
        lengths = cache.value.find(spans)
        is_miss = lengths < 0
        codes, misses = spans[is_miss].distinct()
        lengths[is_miss] = _token_lengths(encoder.get(), misses.to_pylist())[codes]
        return {"n_bytes": np.diff(block.offsets) - 1, "n_tokens": spans.total(lengths)}

    counts = map_texts(texts, count_block, "n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", col("n_tokens") > limit)


class TokenCountCache:
    """Token counts of short pre-tokens. Slots store the full key, so there are no false hits."""

    def __init__(self, pre_tokens: Sequence[bytes], lengths: np.ndarray, slots: int):
        """Build a direct-mapped cache, keeping the first pre-token when slots collide."""
        self._first = np.zeros(slots, np.uint64)
        self._second = np.zeros(slots, np.uint64)
        self._lengths = np.zeros(slots, np.uint8)
        block = TextBlock(pre_tokens)
        first, second = Spans(block, block.offsets[:-1], block.offsets[1:] - 1).packed()
        used_slots, indices = np.unique(self._slots(first, second), return_index=True)
        self._first[used_slots], self._second[used_slots] = (
            first[indices],
            second[indices],
        )
        self._lengths[used_slots] = lengths[indices]

    def find(self, spans: Spans) -> np.ndarray:
        """Return the token count of each span, or -1 on a cache miss."""
        first, second = spans.packed()
        slots = self._slots(first, second)
        is_hit = (self._first[slots] == first) & (self._second[slots] == second)
        return np.where(is_hit, self._lengths[slots].astype(np.int64), -1)

    def _slots(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (mix64(mix64(first) ^ second) % np.uint64(len(self._lengths))).astype(
            np.int64
        )


def _build_count_cache(
    texts: DataFrame, encoder: BroadcastEncoder, slots: int, sample_docs: int
) -> TokenCountCache:
    top_k = max(1, slots // _SAMPLING_TASKS)

    def find_frequent(blocks: Blocks) -> Iterator[Columns]:
        counts = Counter()
        for block, _ in blocks:
            spans = encoder.get().pre_tokens(block)
            codes, distinct = spans[spans.lengths <= PACKED_BYTES].distinct()
            counts.update(dict(zip(distinct.to_pylist(), np.bincount(codes).tolist())))
            if len(counts) > 3 * top_k:
                counts = Counter(dict(counts.most_common(top_k)))
        top_counts = dict(counts.most_common(top_k))
        lengths = _token_lengths(encoder.get(), list(top_counts))
        yield {
            "pre_token": list(top_counts),
            "length": lengths,
            "uses": list(top_counts.values()),
        }

    fraction = min(1.0, sample_docs / max(texts.count(), 1))
    sample = texts.select("text").sample(fraction, seed=0).repartition(_SAMPLING_TASKS)
    frequent = map_blocks(
        sample, find_frequent, "pre_token binary, length long, uses long"
    ).toArrow()
    grouped = frequent.group_by(["pre_token", "length"], use_threads=False)
    ranked = grouped.aggregate([("uses", "sum")]).sort_by([("uses_sum", "descending")])
    return TokenCountCache(
        ranked["pre_token"].to_pylist(), ranked["length"].to_numpy(), slots
    )


def _token_lengths(encoder: Encoder, pre_tokens: Sequence[bytes]) -> np.ndarray:
    packed = encoder.encode_cached(pre_tokens)
    return np.fromiter(map(len, packed), np.int64, len(packed)) // ID_TYPE.itemsize
