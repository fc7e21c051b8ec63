"""Test collocation extraction against a brute-force reference on synthetic texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from labtrail.llm import collocations, pair_tiles, phrase_counts, queries
from labtrail.llm.collocations import CollocationConfig, find_collocations
from labtrail.llm.duckdb_sql import COLLOCATIONS_SQL
from labtrail.operators.frames import local_table
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql


def brute_force_collocations(rows, config):
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        lang_counts = counts_by_lang["und" if lang is None else lang]
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, config.max_words + 1):
                lang_counts.update(zip(*(words[n:] for n in range(size))))
    for lang, counts in counts_by_lang.items():
        frequent = {
            words: count
            for words, count in counts.items()
            if len(words) > 1 and count >= config.min_count
        }
        absorbed = {
            subphrase
            for words, count in frequent.items()
            for subphrase in (
                words[i:j] for j in range(len(words) + 1) for i in range(j)
            )
            if subphrase != words
            and 100 * count >= config.absorbed_percent * counts[subphrase]
        }
        n_words = sum(count for words, count in counts.items() if len(words) == 1)
        scored = []
        for words in frequent.keys() - absorbed:
            count, splits = counts[words], [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            prefix_count, suffix_count = min(
                splits, key=lambda split: 10**6 * count * count // (split[0] * split[1])
            )
            scored.append(
                (
                    " ".join(words),
                    count,
                    prefix_count,
                    suffix_count,
                    n_words,
                    10**6 * count * count // (prefix_count * suffix_count),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        for rank, row in enumerate(scored[: config.per_language], start=1):
            yield lang, rank, *row


def make_multilingual_rows():
    rng = random.Random(2)
    parts = [
        "New York City",
        "new york",
        "ÉCOLE école",
        "a a a a",
        "so,",
        "x\ty",
        "z!",
        "🙂 ￿",
        "b",
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(90)]
    rows = [*make_edge_case_rows(), *enumerate(texts, start=100)]
    return [(*row, rng.choice(["en", "en", "de", "", None, "und"])) for row in rows]


def collect_collocations(spark, rows, config):
    docs_df = with_conflicting_columns(
        make_documents(spark, rows).withColumnRenamed("source", "lang")
    )
    return sorted(map(tuple, find_collocations(docs_df, config).collect()))


def test_edge_cases_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "BLOCK_WORDS", 3000)
    config = CollocationConfig(
        max_words=4, min_count=3, absorbed_percent=70, per_language=150
    )
    expected = sorted(brute_force_collocations(make_multilingual_rows(), config))
    assert collect_collocations(spark, make_multilingual_rows(), config) == expected
    assert {row[2].count(" ") for row in expected} == {1, 2, 3}


def test_large_corpus_plans_match_brute_force(spark, nothing_is_small):
    config = CollocationConfig(max_words=2, min_count=2)
    assert collect_collocations(spark, make_multilingual_rows(), config) == sorted(
        brute_force_collocations(make_multilingual_rows(), config)
    )


def test_report_matches_reference_sql(spark, small_folder):
    expected = run_sql(small_folder, COLLOCATIONS_SQL)
    assert_same_rows(queries.collocations(spark, small_folder), expected)
    assert len(expected) > 100


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " . "), (3, "one off")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert find_collocations(make_documents(spark, rows)).collect() == []


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**12
    prefix_count = 3 * 10**12 + 1
    suffix_count = 6 * 10**12
    schema = (
        "lang STRING, words ARRAY<STRING>, heads ARRAY<BIGINT>, tails ARRAY<BIGINT>"
    )
    phrases_df = local_table(
        spark,
        [("en", ["x", "y"], [prefix_count, count], [suffix_count, count])],
        schema,
    )
    assert collocations._score_phrases(phrases_df).first().score == 499_999


@pytest.mark.parametrize("weighted", [False, True])
def test_dense_and_sparse_tile_counts_match_reference(weighted):
    rng = np.random.default_rng(6)
    ids = np.minimum(rng.zipf(1.2, (2, 100_000)) - 1, 2**pair_tiles.ID_BITS - 1)
    ids[:, :30_000] = ids[:, :30_000] % 256 + [[256], [768]]
    keys = pair_tiles.encode_pair_keys(*ids)
    weights = rng.integers(1, 2 + 1000 * weighted, 100_000)
    expected = Counter()
    for key, weight in zip(keys, weights):
        expected[key] += weight
    actual = pair_tiles.count_pairs(keys, weights if weighted else None)
    assert sorted(zip(*actual)) == sorted(expected.items())
