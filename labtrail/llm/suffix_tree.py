"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), stored as DataFrames.

The root is a smoothed unigram model. Every frequent n-gram is a candidate context, and becomes a
state only if its next-token distribution diverges from that of its longest suffix state. A state's
counts are smoothed towards that suffix. Infrequent successors back off to it, sharing the remaining
probability mass in proportion to the suffix's distribution.

A token's probability is thus its unigram probability times one factor per state on the path to the
longest matching state. Each factor belongs to one n-gram, so a text's log probability is a sum over
its n-grams.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    ln,
    log10,
    when,
    zeroifnull,
)

from labtrail.llm.blocks import TextBlock, mix64
from labtrail.operators.frames import union_all
from labtrail.operators.groups import lookup_join
from labtrail.storage.scratch import materialize

# End-of-text token. It also serves as the context of a text's first token.
END = 0
_CONTEXT_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TreeSettings:
    """Context selection and smoothing parameters.

    An n-gram is frequent if it occurs at least `min_count` times, regardless of corpus size. A
    state's divergence must be statistically significant and at least `min_divergence` nats.
    """

    max_depth: int = 3
    min_count: int = 5
    min_divergence: float = 0.02
    suffix_weight: float = 50.0
    added_count: float = 0.1


class Tokens(NamedTuple):
    """The 64-bit token hashes of a block, and each text's offset into them."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, block: TextBlock) -> Self:
        """Tokenize each text into ASCII-lowercased words followed by `END`."""
        words = TextBlock([text.lower() for text in block.texts]).words()
        hashes = np.insert(words.hashes().view(np.int64), words.offsets[1:], END)
        return cls(hashes, words.offsets + np.arange(len(block) + 1))

    def runs(self, max_length: int) -> Iterator[np.ndarray]:
        """Yield the key of the n-gram ending at each token, for each n. Mask with `has_run`."""
        keys = self.hashes
        yield keys
        for _ in range(1, max_length):
            keys = hash_ngrams(np.roll(keys, 1), keys)
            yield keys

    def has_run(self, length: int) -> np.ndarray:
        """Return a mask of tokens that end an n-gram of `length`, allowing one leading `END`."""
        starts = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        return np.arange(len(self.hashes)) - starts >= length - 2


def hash_ngrams(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Compute each n-gram's 64-bit hash from the hashes of its (n-1)-gram prefix and suffix."""
    scaled = (contexts.view(np.uint64) + np.uint64(1)) * _CONTEXT_FACTOR
    return mix64(scaled + suffixes.view(np.uint64)).view(np.int64)


class NgramLevel(NamedTuple):
    """The frequent n-grams of one length, and the divergence test results for their contexts.

    An n-gram has a `key`, a `suffix`, a `count`, the conditional `probability` of its last token,
    and its log10 `gain` over backoff. A context's log10 backoff weight, `gain_of_others`, is null
    unless it is a state. Its `depth` is the length of the longest state it ends in, and `below` is
    the depth of its suffix.
    """

    length: int
    runs: DataFrame
    contexts: DataFrame | None = None

    @property
    def states(self) -> DataFrame:
        """The contexts that passed the divergence test."""
        return self.contexts.filter("gain_of_others IS NOT NULL")


@dataclass(frozen=True)
class SuffixTree:
    """Holds a tree's summary statistics and builds its levels from frequent n-gram counts."""

    settings: TreeSettings
    train_tokens: int
    distinct_tokens: int
    # Number of contexts that passed the divergence test, by length starting at 1.
    states_by_depth: tuple[int, ...] = ()

    @property
    def smoothed_total(self) -> float:
        """The unigram denominator. All out-of-vocabulary tokens share one extra entry."""
        return self.train_tokens + self.settings.added_count * (
            self.distinct_tokens + 1
        )

    def root(self, vocabulary: DataFrame) -> NgramLevel:
        """Build the unigram level from the `key` and `count` of every token."""
        frequent = vocabulary.filter(col("count") >= self.settings.min_count)
        probability = (col("count") + self.settings.added_count) / self.smoothed_total
        return NgramLevel(1, frequent.withColumn("probability", probability))

    def deepened(self, previous: NgramLevel, ngram_counts: DataFrame) -> NgramLevel:
        """Build the next level from the `key`, `context`, `suffix` and `count` of its n-grams."""
        suffixes = previous.runs.selectExpr("key AS suffix", "probability AS expected")
        ngrams = materialize(lookup_join(ngram_counts, suffixes, ["suffix"]))
        level = NgramLevel(
            previous.length + 1, ngrams, materialize(self._tested(previous, ngrams))
        )

        weight = self.settings.suffix_weight
        expected = col("expected")
        smoothed = (col("count") + weight * expected) / (col("total") + weight)
        states = level.states.select("context", "total", "gain_of_others")
        scored_ngrams = lookup_join(ngrams, states, ["context"]).select(
            "key",
            "suffix",
            "count",
            coalesce(smoothed, expected).alias("probability"),
            zeroifnull(log10(smoothed / expected) - col("gain_of_others")).alias(
                "gain"
            ),
        )
        return level._replace(runs=materialize(scored_ngrams))

    def _tested(self, previous: NgramLevel, ngrams: DataFrame) -> DataFrame:
        """Run the divergence test on each context in `previous` with a successor in `ngrams`."""
        successors = ngrams.groupBy("context").agg(
            expr("count(*) AS successors"),
            expr("sum(count) AS listed"),
            expr("sum(expected) AS expected"),
            expr("sum(count * ln(count / expected)) AS surprise"),
        )
        totals = previous.runs.withColumnsRenamed({"key": "context", "count": "total"})
        contexts = successors.join(totals, "context")
        if previous.contexts is None:
            contexts = contexts.withColumn("below", lit(0))
        else:
            depths = previous.contexts.selectExpr("context AS suffix", "depth AS below")
            contexts = lookup_join(materialize(contexts), depths, ["suffix"])

        total = col("total")
        weight = self.settings.suffix_weight
        rare_count = total - col("listed")
        rare_mass = greatest(1 - col("expected"), lit(sys.float_info.epsilon))
        # The log-likelihood ratio, which equals the KL divergence times the total count.
        llr = col("surprise") - col("listed") * ln(total)
        llr += rare_count * ln(greatest(rare_count, lit(1)) / (total * rare_mass))
        # Bayesian information criterion penalty, with one parameter per frequent successor.
        bic_penalty = col("successors") * math.log(self.train_tokens) / 2
        is_state = (llr > bic_penalty) & (llr >= self.settings.min_divergence * total)
        backoff_weight = (rare_count / rare_mass + weight) / (total + weight)
        return contexts.select(
            "context",
            "total",
            "below",
            when(is_state, previous.length).otherwise(col("below")).alias("depth"),
            when(is_state, log10(backoff_weight)).alias("gain_of_others"),
        )


def build_score_terms(vocabulary: DataFrame, levels: Sequence[NgramLevel]) -> DataFrame:
    """Return the `key`, `count` and per-occurrence contribution of each n-gram used in scoring.

    An occurrence adds a log10 `gain` over the root, and adds `depth` to the next token's state
    length. `levels` excludes the root. Every vocabulary token is included and flagged `is_token`.
    """
    terms = [
        vocabulary.selectExpr(
            "key", "count", "true AS is_token", "0D AS gain", "0 AS depth"
        )
    ]
    for level in levels:
        ngram_cols = "key", "count", "false AS is_token", "gain", "0 AS depth"
        state_cols = (
            "context AS key",
            "total AS count",
            "false AS is_token",
            "gain_of_others AS gain",
        )
        terms.append(level.runs.filter("gain <> 0").selectExpr(*ngram_cols))
        terms.append(level.states.selectExpr(*state_cols, "depth - below AS depth"))
    return (
        union_all(terms)
        .groupBy("key")
        .agg(
            F.max("count").alias("count"),
            bool_or("is_token").alias("is_token"),
            F.sum("gain").alias("gain"),
            F.max("depth").alias("depth"),
        )
    )
