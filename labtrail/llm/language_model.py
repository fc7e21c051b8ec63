"""Fit a probabilistic suffix tree on a corpus and use it to score texts.

All counts are exact and cover every training text. Each pass adds one level to the tree and counts
only n-grams whose prefix and suffix may both be frequent. The tree and vocabulary grow with the
corpus, so they are stored as tables. The most frequent n-grams are broadcast and the rest are
joined. The number broadcast affects performance only.

Tokens and n-grams are keyed by 64-bit hashes. Among ten billion, a few pairs are expected to
collide and share their counts.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from labtrail.llm.blocks import TextBlock, to_list_array, lengths_to_offsets
from labtrail.llm.key_filter import BloomFilter
from labtrail.llm.suffix_tree import (
    NgramLevel,
    SuffixTree,
    Tokens,
    TreeSettings,
    hash_ngrams,
    build_score_terms,
)
from labtrail.llm.workers import Blocks, Columns, map_blocks, map_texts
from labtrail.operators.groups import lookup_join
from labtrail.storage.scratch import (
    get_broadcast_limit,
    materialize,
    materialize_result,
    temporary_shuffles,
)

# Number of keys a task buffers and pre-aggregates before emitting their counts to Spark.
_MERGED_KEYS = 2**21
# N-gram counts are aggregated by key range, with one range per this many training tokens.
_RANGE_TOKENS = 2**18
# Memory footprint of a broadcast term, including its index entry.
_TERM_BYTES = 48


@dataclass(frozen=True)
class LanguageModel:
    """The suffix tree's totals and the table of terms from `build_score_terms`."""

    tree: SuffixTree
    terms: DataFrame


def fit_language_model(
    docs: DataFrame, settings: TreeSettings = TreeSettings()
) -> LanguageModel:
    """Fit on the full `text` of every row, including duplicates. Null text is treated as empty."""
    texts, tree = docs.select("text"), None

    def fit_tree() -> DataFrame:
        nonlocal tree
        vocabulary = materialize(_count_tokens(texts))
        totals = vocabulary.selectExpr("coalesce(sum(count), 0)", "count(*)").first()
        tree = SuffixTree(settings, *totals)
        level, levels = tree.root(vocabulary), []
        while len(levels) < settings.max_depth:
            ngram_counts = _count_frequent_ngrams(texts, tree, level)
            if ngram_counts.isEmpty():
                break
            level = tree.deepened(level, ngram_counts)
            levels.append(level)
        tree = replace(
            tree, states_by_depth=tuple(level.states.count() for level in levels)
        )
        return build_score_terms(vocabulary, levels)

    with temporary_shuffles(docs.sparkSession):
        terms = materialize_result(docs.sparkSession, fit_tree)
    return LanguageModel(tree, terms)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, with the log10 probability of its full text as `score`.

    `base_score` is the unigram score. Of the `n_tokens` tokens, `n_known` were seen among the
    `train_tokens`. `mean_depth` is the mean context length in tokens. Null or empty text consists
    of the end token only. Null and duplicate ids are preserved, and empty input returns no rows. A
    model fitted on an empty corpus maps every token to the single unknown token and scores 0.
    """
    tree = model.tree
    pseudocount = model.tree.settings.added_count
    max_order = len(tree.states_by_depth) + 1
    sc = docs.sparkSession.sparkContext
    with temporary_shuffles(docs.sparkSession):
        hot_terms, rare_terms = _split_hot_and_rare_terms(model.terms)
        hot_terms_broadcast = sc.broadcast(
            hot_terms.toArrow().to_pandas().set_index("key")
        )
        bloom_broadcast = sc.broadcast(BloomFilter.of(model.terms))

    def score_hot_terms(block: TextBlock) -> Columns:
        tokens = Tokens.of(block)
        hot_lookup = hot_terms_broadcast.value
        ngrams = list(tokens.runs(max_order))
        is_candidate = [
            tokens.has_run(n) & bloom_broadcast.value.may_hold(hashes)
            for n, hashes in enumerate(ngrams, 1)
        ]
        candidate_indices = np.flatnonzero(np.column_stack(is_candidate))
        keys = np.column_stack(ngrams).ravel()[candidate_indices]
        offsets = np.searchsorted(candidate_indices, tokens.offsets * max_order)
        term_indices = hot_lookup.index.get_indexer(keys)
        is_hot = term_indices >= 0
        doc_indices = np.repeat(np.arange(len(block)), np.diff(offsets))[is_hot]
        term_indices = term_indices[is_hot]
        is_token = hot_lookup["is_token"].to_numpy()[term_indices]
        counts = hot_lookup["count"].to_numpy()[term_indices[is_token]]
        return {
            "n_tokens": np.diff(tokens.offsets),
            "n_known": np.bincount(doc_indices[is_token], minlength=len(block)),
            "seen": np.bincount(
                doc_indices[is_token], np.log10(1 + counts / pseudocount), len(block)
            ),
            "gain": np.bincount(
                doc_indices, hot_lookup["gain"].to_numpy()[term_indices], len(block)
            ),
            "depth": np.bincount(
                doc_indices, hot_lookup["depth"].to_numpy()[term_indices], len(block)
            ),
            "rare": to_list_array(keys[~is_hot], lengths_to_offsets(~is_hot)[offsets]),
        }

    score_schema = "n_tokens long, n_known long, seen double, gain double, depth double"
    texts = docs.select("doc_id", "text")
    partial_scores = map_texts(
        texts, score_hot_terms, f"{score_schema}, rare array<long>"
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id())
    )
    rare_matches = lookup_join(
        partial_scores.select("row", explode("rare").alias("key")), rare_terms, ["key"]
    )
    aggregations = {
        "n_known": count_if("is_token"),
        "seen": F.sum(when(col("is_token"), log10(1 + col("count") / pseudocount))),
        "gain": F.sum("gain"),
        "depth": F.sum("depth"),
    }
    rare_scores = rare_matches.groupBy("row").agg(
        *(expr.alias(f"rare_{name}") for name, expr in aggregations.items())
    )
    totals = {name: col(name) + zeroifnull(f"rare_{name}") for name in aggregations}
    # Score every token as unknown first, then add `seen` to account for the training counts.
    base_score = totals["seen"] + col("n_tokens") * math.log10(
        pseudocount / tree.smoothed_total
    )
    joined_scores = partial_scores.drop("rare").join(rare_scores, "row", "left")
    return joined_scores.select(
        "doc_id",
        "n_tokens",
        totals["n_known"].alias("n_known"),
        lit(tree.train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + totals["gain"]).alias("score"),
        (totals["depth"] / col("n_tokens")).alias("mean_depth"),
    )


def _split_hot_and_rare_terms(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split terms into the most frequent ones that fit the broadcast limit and the remainder."""
    frequency_bucket = floor(8 * log2("count"))
    remaining_capacity = get_broadcast_limit(terms.sparkSession) // _TERM_BYTES
    for bucket_id, bucket_size in sorted(
        terms.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        remaining_capacity -= bucket_size
        if remaining_capacity < 0:
            return terms.where(frequency_bucket > bucket_id), terms.where(
                frequency_bucket <= bucket_id
            )
    return terms, terms.where("false")


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return the `count` of each token `key` across all texts."""

    def compute_partial_counts(blocks: Blocks) -> Iterator[Columns]:
        for keys in _batch_keys(blocks, lambda tokens: tokens.hashes):
            yield dict(zip(("key", "count"), np.unique(keys, return_counts=True)))

    partial_counts = map_blocks(texts, compute_partial_counts, "key long, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def _count_frequent_ngrams(
    texts: DataFrame, tree: SuffixTree, previous_level: NgramLevel
) -> DataFrame:
    """Return `key`, `context`, `suffix` and `count` for each frequent n-gram of the next order.

    Most n-grams occur once and a row for each would be costly, so they are shuffled as arrays
    grouped by key range.
    """
    length = previous_level.length
    min_count = tree.settings.min_count
    num_ranges = tree.train_tokens // _RANGE_TOKENS + 1
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(
        BloomFilter.of(previous_level.runs)
    )

    def find_candidates(tokens: Tokens) -> np.ndarray:
        *_, keys = tokens.runs(length)
        may_be_frequent = bloom_broadcast.value.may_hold(keys)
        end_indices = np.flatnonzero(
            tokens.has_run(length + 1) & may_be_frequent & np.roll(may_be_frequent, 1)
        )
        return np.stack([keys[end_indices - 1], keys[end_indices]])

    def compute_partial_counts(blocks: Blocks) -> Iterator[Columns]:
        for contexts, suffixes in _batch_keys(blocks, find_candidates):
            ngrams = _sum_ngram_counts(contexts, suffixes, np.ones_like(contexts))
            range_ids, sizes = np.unique(
                (ngrams.pop("key") >> 32) * num_ranges >> 32, return_counts=True
            )
            list_columns = {
                name: to_list_array(values, lengths_to_offsets(sizes))
                for name, values in ngrams.items()
            }
            yield {"range": range_ids, **list_columns}

    def merge_and_filter_counts(partial_counts: pa.Table) -> pa.Table:
        list_columns = partial_counts.select(["context", "suffix", "count"]).columns
        ngrams = pa.table(
            _sum_ngram_counts(
                *(
                    column.combine_chunks().flatten().to_numpy()
                    for column in list_columns
                )
            )
        )
        return ngrams.filter(ngrams["count"].to_numpy() >= min_count)

    partial_schema = (
        "range long, context array<long>, suffix array<long>, count array<long>"
    )
    grouped_by_range = map_blocks(
        texts, compute_partial_counts, partial_schema
    ).groupBy("range")
    output_schema = "key long, context long, suffix long, count long"
    ngram_counts = materialize(
        grouped_by_range.applyInArrow(merge_and_filter_counts, output_schema)
    )
    bloom_broadcast.unpersist()
    return ngram_counts


def _batch_keys(
    blocks: Blocks, extract_keys: Callable[[Tokens], np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield keys from several blocks at a time, concatenated along the last axis."""
    buffer = []
    for block, _ in blocks:
        buffer.append(extract_keys(Tokens.of(block)))
        if sum(keys.shape[-1] for keys in buffer) >= _MERGED_KEYS:
            batch, buffer = np.hstack(buffer), []
            yield batch
    if buffer:
        yield np.hstack(buffer)


def _sum_ngram_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> dict:
    """Return each distinct n-gram with its total count, sorted by key."""
    keys = hash_ngrams(contexts, suffixes)
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    first_indices = sort_order[group_starts]
    return {
        "key": keys[group_starts],
        "context": contexts[first_indices],
        "suffix": suffixes[first_indices],
        "count": np.add.reduceat(counts[sort_order], group_starts),
    }
