import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from labtrail.llm import queries
from labtrail.llm.packing import assemble_sequences, pack_documents
from labtrail.llm.packing_plan import plan_slots
from labtrail.llm.vocabularies import tokenizer_path
from tests.llm import corpus
from tests.llm.test_vocabularies import load_reference_encoder


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.PACKING_TOKENIZER)


def reference_token_ids(text):
    return [
        *load_reference_encoder(queries.PACKING_TOKENIZER)(text or ""),
        queries.END_OF_DOCUMENT,
    ]


def validate_and_get_lengths(spans):
    """Assert that each key's spans are contiguous from 0 and return the total length per key."""
    end_offsets = defaultdict(int)
    for key, start, length in sorted(spans):
        assert start == end_offsets[key] and length > 0
        end_offsets[key] += length
    return dict(end_offsets)


def assert_well_packed(spans, capacity, max_padding):
    sequence_lengths = validate_and_get_lengths(spans)
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= math.ceil(
        sum(sequence_lengths.values()) / (capacity * (1 - max_padding))
    )


def assert_valid_manifest(pieces, texts):
    ids = {
        doc_id: np.array(reference_token_ids(text), "<u4")
        for doc_id, text in texts.items()
    }
    assert validate_and_get_lengths((p.doc_id, p.start, p.length) for p in pieces) == {
        k: len(ids[k]) for k in ids
    }
    for piece in pieces:
        assert piece.doc_tokens == len(ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert_well_packed(
        [(p.sequence_id, p.offset, p.length) for p in pieces], 4096, 0.002
    )


def expand_slots(slots):
    for slot in slots:
        for rank in range(slot.first_rank, slot.end_rank):
            sequence_index, repeat_index = divmod(rank - slot.first_rank, slot.repeats)
            offset = slot.first_offset + repeat_index * slot.length
            yield (
                ((slot.piece_length, rank), slot.skipped, slot.length),
                (slot.first_sequence + sequence_index, offset, slot.length),
            )


def test_plan_uses_shortest_pack_first():
    packs = defaultdict(list)
    for _, (sequence_id, _, length) in expand_slots(
        plan_slots({8: 1, 6: 2, 3: 1, 2: 1}, 10, 0.5)
    ):
        packs[sequence_id].append(length)
    assert sorted(packs.values()) == [[6, 2], [6, 3], [8]]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 32), st.integers(1, 40), min_size=1),
    st.sampled_from([0.0, 0.02, 0.6]),
)
def test_plan_assigns_each_token_exactly_once(histogram, max_padding):
    source_spans, target_spans = zip(
        *expand_slots(plan_slots(histogram, 32, max_padding))
    )
    expected_lengths = {
        (length, rank): length
        for length, count in histogram.items()
        for rank in range(count)
    }
    assert validate_and_get_lengths(source_spans) == expected_lengths
    assert_well_packed(target_spans, 32, max_padding)


def test_plan_size_is_bounded_for_large_corpus():
    weights = {length: 1 + 5000 // (length + 20) for length in range(1, 513)}
    histogram = {length: weight * 10**9 + length for length, weight in weights.items()}
    assert len(plan_slots(histogram, 512, 0.002)) < 20 * 512


def test_packs_edge_case_rows_without_losing_tokens(odd_docs, path):
    pieces_df = pack_documents(odd_docs, path, end_id=2, capacity=300)
    pieces = pieces_df.collect()
    assert_well_packed(
        [(p.sequence_id, p.offset, p.length) for p in pieces], 300, 0.002
    )
    actual_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    tokenized = [
        (doc_id, reference_token_ids(text))
        for doc_id, text in corpus.make_edge_case_rows()
    ]
    assert actual_tokens == Counter(
        (k, len(ids), *entry) for k, ids in tokenized for entry in enumerate(ids)
    )

    expected = np.full((max(piece.sequence_id for piece in pieces) + 1, 300), 7, "<u4")
    for piece in pieces:
        span = slice(piece.offset, piece.offset + piece.length)
        expected[piece.sequence_id, span] = np.frombuffer(piece.ids, "<u4")
    sequences = (
        assemble_sequences(pieces_df, pad_id=7, capacity=300)
        .orderBy("sequence_id")
        .collect()
    )
    assert b"".join(sequence.ids for sequence in sequences) == expected.tobytes()


def test_splits_equal_length_documents_to_meet_padding_limit(
    spark, path, nothing_is_small
):
    docs = corpus.make_documents(
        spark, [(doc_id, "the " * 59) for doc_id in range(200)]
    )
    pieces = pack_documents(docs, path, end_id=2, capacity=100).collect()
    assert validate_and_get_lengths(
        (p.doc_id, p.start, p.length) for p in pieces
    ) == dict.fromkeys(range(200), 60)
    assert_well_packed(
        [(p.sequence_id, p.offset, p.length) for p in pieces], 100, 0.002
    )


def test_manifest_is_independent_of_partitioning_and_with_ids_flag(
    spark, path, either_way
):
    rows = [
        (doc_id, "the " * 58 + "and or".split()[doc_id % 2]) for doc_id in range(120)
    ]
    rows += [
        (None, rows[0][1]),
        (None, rows[1][1]),
        rows[5],
        (5, None),
        (7, corpus.generate_text(7, 300)),
    ]

    def pack_rows(rows, num_partitions, with_ids):
        docs = corpus.make_documents(spark, rows, num_partitions)
        return pack_documents(
            docs, path, end_id=2, capacity=100, with_ids=with_ids
        ).collect()

    pieces_with_ids = pack_rows(rows, 1, True)
    manifest = pack_rows(rows[::-1], 7, False)
    assert any(piece.start for piece in manifest if piece.doc_tokens < 100)
    assert all(piece.ids_crc32 == zlib.crc32(piece.ids) for piece in pieces_with_ids)
    assert corpus.sort_rows(manifest) == corpus.sort_rows(
        piece[:-1] for piece in pieces_with_ids
    )


def test_sequence_with_power_of_two_length_is_not_padded(spark):
    rows = [(0, 0, 0, 3), (1, 0, 3, 5), (2, 1, 0, 7), (3, 2, 0, 16), (4, 3, 0, 1)]
    schema = "doc_id long, sequence_id long, offset long, length long, ids binary"
    pieces_df = spark.createDataFrame(
        [(*row, bytes(4 * row[-1])) for row in rows], schema
    )
    sequences = (
        assemble_sequences(pieces_df, capacity=16).orderBy("sequence_id").collect()
    )
    assert [len(sequence.ids) // 4 for sequence in sequences] == [8, 16, 16, 1]


def test_report_includes_checksum_per_piece(spark, small_folder, sample_texts):
    report_df = queries.packed_pieces(spark, small_folder)
    expected_columns = (
        "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    )
    assert report_df.dtypes == [(name, "bigint") for name in expected_columns]
    assert_valid_manifest(report_df.collect(), sample_texts)


def test_empty_input_returns_no_rows(no_docs, path):
    assert pack_documents(no_docs, path, end_id=2).collect() == []
    assert pack_documents(no_docs, path, end_id=2, with_ids=False).collect() == []
