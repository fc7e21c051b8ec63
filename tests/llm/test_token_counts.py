import numpy as np
import pytest

from labtrail.llm import queries
from labtrail.llm.blocks import TextBlock
from labtrail.llm.token_counts import TokenCountCache, count_tokens
from labtrail.llm.vocabularies import tokenizer_path
from tests.llm import corpus
from tests.llm.test_vocabularies import load_reference_encoder
from tests.support import get_physical_plan


def expected_counts(rows, tokenizer_name, limit):
    counts = [
        (doc_id, text or "", len(load_reference_encoder(tokenizer_name)(text or "")))
        for doc_id, text in rows
    ]
    return corpus.sort_rows(
        (doc_id, len(text.encode()), n, n > limit) for doc_id, text, n in counts
    )


@pytest.mark.parametrize(
    "name, slots",
    [
        (queries.COUNTING_TOKENIZER, 2**16),
        (queries.PACKING_TOKENIZER, 7),
        (queries.BYTE_TOKENIZER, 1),
    ],
)
def test_counts_match_reference_tokenizer_for_any_cache_size(odd_docs, name, slots):
    counts_df = count_tokens(odd_docs, tokenizer_path(name), limit=1, table_slots=slots)
    assert corpus.sort_rows(counts_df.collect()) == expected_counts(
        corpus.make_edge_case_rows(), name, 1
    )


def test_report_counts_tokens_without_shuffle(spark, small_folder, sample_texts):
    report_df = queries.token_counts(spark, small_folder)
    assert report_df.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert "Exchange" not in get_physical_plan(report_df)
    expected = expected_counts(sample_texts.items(), queries.COUNTING_TOKENIZER, 4096)
    assert corpus.sort_rows(report_df.collect()) == expected


def test_cache_hit_requires_exact_byte_match():
    cache = TokenCountCache([b"ab", b"fifteen-bytes-x"], np.array([3, 5]), slots=1024)
    words = TextBlock([b"ab ab\x00 a fifteen-bytes-x fifteen-bytes-xy"]).words()
    assert cache.find(words).tolist() == [3, -1, -1, 5, -1]


def test_empty_input_returns_no_rows(no_docs):
    assert (
        count_tokens(no_docs, tokenizer_path(queries.COUNTING_TOKENIZER)).collect()
        == []
    )
