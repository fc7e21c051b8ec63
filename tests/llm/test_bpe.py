from hashlib import sha256

import pytest
import tokenizers

from labtrail.llm import bpe, queries
from labtrail.llm.vocabularies import tokenizer_path
from tests.llm import corpus
from tests.llm.test_vocabularies import load_reference_encoder


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.BYTE_TOKENIZER)


def reference_token_ids(text):
    return load_reference_encoder(queries.BYTE_TOKENIZER)(text or "")


def test_encode_matches_reference_and_round_trips(odd_docs, path):
    encoded_df = bpe.encode(odd_docs, path)
    rows = corpus.make_edge_case_rows()
    expected = [(doc_id, reference_token_ids(text)) for doc_id, text in rows]
    assert corpus.sort_rows(encoded_df.collect()) == corpus.sort_rows(expected)
    decoded = bpe.decode(encoded_df, path).collect()
    assert corpus.sort_rows(decoded) == corpus.sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_matches_reference_on_malformed_ids(spark, path):
    multibyte_ids = reference_token_ids("🙂é日")
    id_lists = [
        [],
        multibyte_ids[:1],
        multibyte_ids[1:],
        multibyte_ids[::-1],
        [50256, 64],
        [64, 60_000, 65],
    ]
    rows = [*enumerate(id_lists), (10, None), (11, [64, None, -5, 65])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    actual = dict(bpe.decode(encoded_df, path).collect())
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = [
        reference_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert actual == dict(enumerate(expected)) | {10: "", 11: "ab"}


def digests(text):
    ids = reference_token_ids(text)
    parts = (",".join(map(str, ids)), text or "")
    return len(ids), *(sha256(part.encode()).hexdigest() for part in parts)


def test_report_digests_match_reference_on_edge_cases(spark, tmp_path):
    corpus.make_documents(spark, corpus.make_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, *digests(text)) for doc_id, text in corpus.make_edge_case_rows()
    ]
    report_df = queries.bpe_round_trip(spark, str(tmp_path))
    assert corpus.sort_rows(report_df.collect()) == corpus.sort_rows(expected)


def test_report_contains_token_id_and_text_digests(spark, small_folder, sample_texts):
    report_df = queries.bpe_round_trip(spark, small_folder)
    assert report_df.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    expected = [(doc_id, *digests(text)) for doc_id, text in sample_texts.items()]
    assert corpus.sort_rows(report_df.collect()) == corpus.sort_rows(expected)


def test_empty_input_returns_no_rows(no_docs, path):
    assert bpe.decode(bpe.encode(no_docs, path), path).collect() == []
