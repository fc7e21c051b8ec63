"""Heuristic quality filters for documents and for hosts with high failure rates.

Failures are aggregated per host. A beta prior fitted across all hosts shrinks each host's failure
rate towards the mean, so that a small host isn't rejected because of a few bad pages.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    lower,
    nullif,
    regexp_replace,
    struct,
    trim,
    try_parse_url,
    var_samp,
    when,
)

from labtrail.functions.literals import quote_identifier
from labtrail.llm.blocks import Spans, TextBlock
from labtrail.llm.documents import sparse_left_join
from labtrail.llm.repetition import (
    factorize_within_texts,
    repeated_window_mask,
    is_repeat,
)
from labtrail.llm.workers import Columns, map_texts, text_column
from labtrail.operators.groups import lookup_join
from labtrail.storage.scratch import materialize, measure

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# The characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
# Minimum and maximum prior strength, as a pseudo-count of documents. The cap lets a large host's
# own data outweigh the prior even when all other hosts have similar rates.
PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)

_IS_SYMBOL = np.isin(range(256), list(SYMBOLS))


@dataclass(frozen=True)
class QualityThresholds:
    """Rule thresholds. The first two reject a document; any violation counts against its host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_dup_lines_per_word: float = 0.05
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def fails_base(self, get_metric: Callable[[str], Column] = col) -> Column:
        """Return a predicate for documents that are too short or too repetitive."""
        n_words = get_metric("n_words")
        is_repetitive = (
            100 * get_metric("n_repeat_words") > self.max_repeat_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def fails_any(self) -> Column:
        """Return a predicate for documents whose metrics violate any rule."""
        n_words, (min_length, max_length) = col("n_words"), self.mean_word_length
        return (
            self.fails_base()
            | (col("n_symbols") > self.max_symbols_per_word * n_words)
            | (col("n_dup_lines") > self.max_dup_lines_per_word * n_words)
            | ~col("word_chars").between(min_length * n_words, max_length * n_words)
        )


def apply_quality_rules(
    docs: DataFrame,
    host_column: str | None = None,
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each input row's quality metrics, smoothed host failure rate and `kept` flag.

    `QUALITY_METRICS` counts words, their code points, `SYMBOLS`, non-blank lines that duplicate an
    earlier line, and words in 5-grams repeated within the text. A document is kept unless
    `base_failed` or `host_rejected` is true. `host_column` holds host names or URLs. It defaults
    to `source`; if that column is absent, every host is null.

    A null or empty text has all-zero metrics and fails. A document without a host is evaluated on
    its own, with a null `host_failure_rate`. Null and duplicate ids pass through, and each row
    counts towards its host. A rate equal to its threshold passes. Empty input returns no rows.
    """
    texts = docs.select("doc_id", _host_column(docs, host_column), "text")
    metrics = materialize(_with_metrics(texts))
    host_stats = measure(evaluate_hosts(metrics, rules).drop("documents", "failures"))
    is_rejected = coalesce("host_rejected", lit(False))
    return lookup_join(metrics, host_stats.for_join, ["host"]).select(
        "doc_id",
        *QUALITY_METRICS,
        rules.fails_base().alias("base_failed"),
        (~rules.fails_base() & ~is_rejected).alias("kept"),
        "host",
        "host_failure_rate",
        is_rejected.alias("host_rejected"),
    )


def filter_by_rules(
    docs: DataFrame,
    host_column: str | None = None,
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that `apply_quality_rules` keeps, with all their columns.

    Only the rejected hosts are joined back. The base rules are re-evaluated map-side, since
    joining per-document results would shuffle the texts of a large corpus.
    """
    host = _host_column(docs, host_column)
    host_stats = evaluate_hosts(_with_metrics(docs.select(host, "text")), rules)
    rejected = measure(
        host_stats.filter("host_rejected").select("host", "host_rejected")
    )
    flagged = sparse_left_join(
        docs.select(host, struct("*").alias("row")), rejected, "host"
    )
    accepted = flagged.filter("host_rejected IS NULL").select("row.*")
    schema = "n_words long, n_repeat_words long"
    metrics = text_column(
        docs.sparkSession, lambda block: _compute_base_metrics(block.words()), schema
    )
    return accepted.filter(~rules.fails_base(metrics.getField))


def extract_host(column: str) -> Column:
    """Return the URL's host, or else the value itself, lowercased and without a leading `www.`."""
    value = trim(col(quote_identifier(column)).cast("string"))
    url_host = when(value.contains("://"), try_parse_url(value, lit("HOST")))
    return nullif(
        regexp_replace(lower(coalesce(url_host, value)), r"^www\.", ""), lit("")
    )


def evaluate_hosts(
    metrics: DataFrame, rules: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return `documents`, `failures`, smoothed `host_failure_rate` and `host_rejected` per `host`.

    A host is rejected if both its raw and smoothed rates exceed the threshold. The prior can
    therefore prevent a rejection but never cause one, even in a mostly low-quality corpus.
    """
    host_counts = materialize(
        metrics.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("documents"), count_if(rules.fails_any()).alias("failures")
        )
    )
    mean, strength = fit_beta_prior(host_counts)
    smoothed_rate = (col("failures") + mean * strength) / (col("documents") + strength)
    min_rate = least(smoothed_rate, col("failures") / col("documents"))
    return host_counts.withColumns(
        {
            "host_failure_rate": smoothed_rate,
            "host_rejected": min_rate > rules.max_host_failure_rate,
        }
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to host failure rates by the method of moments; return (mean, strength).

    Hosts are weighted equally, so that one very large host doesn't dominate the prior.
    """
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    rate = col("failures") / col("documents")
    mean, variance, noise = host_counts.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    if not variance or noise == 1:
        return mean or 0.0, max_strength
    # The variance of the observed rates is that of the true rates plus binomial sampling noise.
    correlation = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return mean, min(max(strength, min_strength), max_strength)


def _host_column(docs: DataFrame, column: str | None) -> Column:
    if column is None and "source" not in docs.columns:
        return lit(None).cast("string").alias("host")
    return extract_host(column or "source").alias("host")


def _with_metrics(docs: DataFrame) -> DataFrame:
    return map_texts(
        docs, _compute_metrics, ", ".join(f"{name} long" for name in QUALITY_METRICS)
    )


def _compute_base_metrics(words: Spans) -> Columns:
    repeat_mask = repeated_window_mask(
        words, factorize_within_texts(words), REPEAT_WINDOW
    )
    return {"n_words": words.per_text, "n_repeat_words": words.total(repeat_mask)}


def _compute_metrics(block: TextBlock) -> Columns:
    words = block.words()
    lines = block.runs(block.data != ord("\n"))
    first_word, end_word = np.searchsorted(words.starts, [lines.starts, lines.ends])
    lines = lines[end_word > first_word]
    continuation_bytes = block.count(block.data & 0xC0 == 0x80)
    return {
        **_compute_base_metrics(words),
        "word_chars": words.total(words.lengths) - continuation_bytes,
        "n_symbols": block.count(_IS_SYMBOL.take(block.data)),
        "n_dup_lines": lines.total(is_repeat(factorize_within_texts(lines))),
    }
