import re
from collections import defaultdict
from hashlib import sha256

import pytest

from labtrail.llm import queries
from labtrail.llm.duckdb_sql import EXACT_DUPLICATES_SQL
from labtrail.llm.exact_dedup import (
    FingerprintConfig,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm import corpus
from tests.support import assert_same_rows, run_sql

LONG_TEXT = corpus.generate_text(7, 3_000)
ROWS = [
    *corpus.make_edge_case_rows(),
    (100, LONG_TEXT),
    (101, LONG_TEXT.replace(" ", " \t")),
    (101, LONG_TEXT.replace(" ", " \t")),
    (102, LONG_TEXT[:-1] + "!"),
    (103, "X" + LONG_TEXT[1:]),
    (104, "word" + " " * 100_000),
    (105, "word\n"),
    (None, "word "),
    (106, "Word"),
    *((doc_id, "a third of all rows") for doc_id in range(230, 200, -1)),
]


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, doc_ids in ids_by_text.items():
        doc_ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        for index, doc_id in enumerate(doc_ids):
            yield doc_id, doc_ids[0], len(doc_ids), index == 0, sha256(
                text.encode()
            ).hexdigest()


def assert_matches_brute_force(spark, config):
    docs_df = corpus.with_conflicting_columns(corpus.make_documents(spark, ROWS))
    actual = find_exact_duplicates(docs_df, config).drop("doc_key").collect()
    assert corpus.sort_rows(actual) == corpus.sort_rows(brute_force_dedup(ROWS))


def test_duplicate_groups_match_brute_force(spark):
    assert_matches_brute_force(spark, FingerprintConfig())


def test_resolves_fingerprint_collisions(spark):
    assert_matches_brute_force(spark, FingerprintConfig(chunk_bytes=1000, modulus=2))


def test_matches_brute_force_without_broadcast_joins(spark, nothing_is_small):
    assert_matches_brute_force(spark, FingerprintConfig(chunk_bytes=1000, modulus=3))


@pytest.mark.parametrize("size", [1, 7, 4096])
def test_chunk_terms_sum_to_full_fingerprint(size):
    text = LONG_TEXT.encode()
    default_config = FingerprintConfig()
    config = FingerprintConfig(chunk_bytes=size)
    terms = [
        config.term(text[offset : offset + size], offset)
        for offset in range(0, len(text), size)
    ]
    assert (
        sum(terms) % config.modulus
        == default_config.term(text, 0)
        != default_config.term(text[::-1], 0)
    )


def test_dedup_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = corpus.with_conflicting_columns(corpus.make_documents(spark, ROWS))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = [
        (row[0], row[4])
        for row in brute_force_dedup(deduped_df.select("doc_id", "text").collect())
    ]
    expected = [(row[0], row[4]) for row in brute_force_dedup(ROWS) if row[3]]
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)


def test_report_matches_reference_sql(spark, small_folder):
    expected = run_sql(small_folder, EXACT_DUPLICATES_SQL)
    assert_same_rows(queries.exact_duplicates(spark, small_folder), expected)


def test_empty_input_returns_no_rows(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []
