from collections import Counter

import numpy as np
import pytest

from labtrail.llm import queries
from labtrail.llm.quality_rules import (
    QUALITY_METRICS,
    apply_quality_rules,
    fit_beta_prior,
    filter_by_rules,
    extract_host,
)
from labtrail.storage.scratch import materialize
from tests.llm import corpus
from tests.support import get_physical_plan

COLUMNS = ["doc_id", *QUALITY_METRICS, "base_failed"]


def reference_quality_metrics(doc_id, text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    num_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        num_symbols,
        num_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def make_rows_with_hosts():
    """Build rows for ten typical hosts, one large and one tiny low-quality host, and a null host."""
    hosts = [(f"site{i}.example", 30, 2 + i % 3) for i in range(10)]
    hosts += [("spam.example", 60, 54), ("tiny.example", 3, 2), (None, 20, 18)]
    pages = [
        (host, page < num_failures)
        for host, num_pages, num_failures in hosts
        for page in range(num_pages)
    ]
    return [
        (doc_id, "too short" if should_fail else corpus.generate_text(doc_id, 40), host)
        for doc_id, (host, should_fail) in enumerate(pages)
    ]


def test_metrics_match_reference(spark):
    filler = [f"w{i}" for i in range(40)]
    edge_cases = [
        "a a a a a",
        "a a a a a a",
        "x\n \nx\n \nx \n\nx\r\nx",
        "<b>#1</b> & 100% | $5 *",
        " ".join(filler[:9]),
        " ".join(filler[:10]),
        " ".join(["a b c d e", *filler, "a b c d e"]),
        " ".join(["a b c d e", *filler[1:], "a b\nc d e"]),
    ]
    rows = [*corpus.make_edge_case_rows(), *enumerate(edge_cases, 100)]
    results = apply_quality_rules(
        corpus.with_conflicting_columns(corpus.make_documents(spark, rows))
    ).collect()
    expected = corpus.sort_rows(reference_quality_metrics(*row) for row in rows)
    assert corpus.sort_rows(row[: len(COLUMNS)] for row in results) == expected
    assert all(row.kept != row.base_failed for row in results)


def test_report_includes_metrics_for_every_document(spark, small_folder, sample_texts):
    report_df = queries.quality_rules(spark, small_folder)
    assert report_df.columns[:8] == [*COLUMNS, "kept"]
    expected = corpus.sort_rows(
        reference_quality_metrics(*row) for row in sample_texts.items()
    )
    assert corpus.sort_rows(report_df.select(COLUMNS).collect()) == expected


def test_host_level_rejection_requires_sufficient_evidence(spark, nothing_is_small):
    results = apply_quality_rules(
        corpus.make_documents(spark, make_rows_with_hosts())
    ).collect()
    assert {row.host for row in results if not row.kept and not row.base_failed} == {
        "spam.example"
    }
    rates = {row.host: row.host_failure_rate for row in results}
    assert (
        rates["site0.example"]
        < rates["tiny.example"]
        < 0.5
        < rates["spam.example"]
        < 54 / 60
    )
    assert rates[None] is None


@pytest.mark.parametrize("plan", ["spark", "nothing_is_small"])
def test_filter_preserves_schema_and_duplicate_rows(spark, request, plan):
    request.getfixturevalue(plan)
    shared_text = corpus.generate_text(1)
    hosts = ["site1.example", "site1.example", "spam.example"]
    duplicate_rows = [
        *((-1, shared_text, host) for host in hosts),
        (None, shared_text, None),
    ]
    rows = make_rows_with_hosts() + duplicate_rows
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, rows))
    filtered_df = filter_by_rules(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected = [
        row for row in rows if row[1] != "too short" and row[2] != "spam.example"
    ]
    assert corpus.sort_rows(
        row[:3] for row in filtered_df.collect()
    ) == corpus.sort_rows(expected)


def test_filters_edge_case_rows_without_shuffling_text(odd_docs, nothing_is_small):
    filtered_df = filter_by_rules(materialize(odd_docs))
    assert "hashpartitioning" not in get_physical_plan(filtered_df)
    expected = [
        row
        for row in corpus.make_edge_case_rows()
        if not reference_quality_metrics(*row)[-1]
    ]
    assert corpus.sort_rows(
        row[:2] for row in filtered_df.collect()
    ) == corpus.sort_rows(expected)


def test_keeps_clean_documents_in_low_quality_corpus_with_or_without_source(spark):
    rows = [
        (
            doc_id,
            corpus.generate_text(doc_id) if doc_id < 40 else "junk",
            f"host{doc_id}",
        )
        for doc_id in range(100)
    ]
    docs = corpus.make_documents(spark, rows)
    for df in (docs, docs.drop("source")):
        assert sorted(row.doc_id for row in filter_by_rules(df).collect()) == list(
            range(40)
        )
        assert apply_quality_rules(df).filter("kept").count() == 40


def test_beta_prior_recovers_true_mean_and_concentration(spark):
    rng = np.random.default_rng(0)
    host_sizes = rng.integers(1, 60, 5_000)
    counts = zip(
        host_sizes.tolist(),
        rng.binomial(host_sizes, rng.beta(2, 8, len(host_sizes))).tolist(),
    )
    host_stats_df = spark.createDataFrame(list(counts), "documents long, failures long")
    assert fit_beta_prior(host_stats_df) == pytest.approx((0.2, 10), rel=0.15)


def test_extracts_normalized_host_from_source(spark):
    sources = [
        "https://WWW.Site.example:8080/a?b",
        " site.example",
        "",
        None,
        "no url://",
    ]
    docs = corpus.make_documents(
        spark, [(doc_id, "", source) for doc_id, source in enumerate(sources)]
    )
    hosts = [
        row[0]
        for row in docs.orderBy("doc_id").select(extract_host("source")).collect()
    ]
    assert hosts == ["site.example", "site.example", None, None, "no url://"]


def test_empty_input_returns_no_rows(no_docs):
    assert filter_by_rules(no_docs).collect() == []
