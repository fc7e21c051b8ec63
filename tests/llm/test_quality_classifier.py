import math
import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from labtrail.llm import quality_classifier, queries
from labtrail.llm.attention import AttentionModel, Training
from labtrail.llm.blocks import TextBlock
from labtrail.llm.documents import is_held_out
from labtrail.llm.passages import (
    FEATURE_COUNT,
    PASSAGE_WORDS,
    WORD_BUCKETS,
    extract_passage_features,
)
from labtrail.llm.quality_classifier import (
    filter_by_quality,
    fit_quality_model,
    score_quality,
)
from tests.llm import corpus
from tests.support import get_physical_plan

CORRUPTED_PASSAGE_INDEX = 3


def make_labelled_text(key):
    """Generate a text of eight passages, corrupting one of them if `key` is odd."""
    passages = [
        corpus.generate_text(8 * key + index, PASSAGE_WORDS) for index in range(8)
    ]
    if key % 2:
        passages[CORRUPTED_PASSAGE_INDEX] = passages[CORRUPTED_PASSAGE_INDEX].replace(
            " ", "$$ "
        )
    return "\n".join(passages)


def make_advertising_text(key):
    """Generate text where every fifth word is ordinary-looking jargon, reversed if `key` is even."""
    jargon = [
        prefix + suffix
        for prefix in "fi go pu xe wy".split()
        for suffix in "m nax z".split()
    ]
    words = corpus.generate_text(key, 100).split(" ")
    for index in range(key % 5, len(words), 5):
        replacement = jargon[(key * 7 + index * index) % len(jargon)]
        words[index] = replacement if key % 2 else replacement[::-1]
    return " ".join(words)


def reference_passage_features(text):
    """Yield the features and words of each passage, computed in pure Python."""
    data = (text or "").encode()
    matches = list(re.finditer(rb"[^\x20\x09-\x0D]+", data))
    words = [match[0] for match in matches]
    num_passages = max(math.ceil(len(matches) / PASSAGE_WORDS), 1)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    for start, end in pairwise(
        index * len(words) // num_passages for index in range(num_passages + 1)
    ):
        end_byte = matches[end].start() if end < len(words) else None
        byte_counts = Counter(data[matches[start].start() if start else 0 : end_byte])
        passage_words, num_words = words[start:end], max(end - start, 1)
        byte_groups = [
            range(65, 91),
            range(48, 58),
            [10],
            {*range(32), 127} - {10},
            range(192, 256),
        ]
        byte_groups += [
            *([byte] for byte in string.punctuation.encode()),
            string.punctuation.encode(),
        ]
        features = [
            *(
                math.log1p(sum(byte_counts[byte] for byte in group) / num_words)
                for group in byte_groups
            ),
            len(passage_words) / PASSAGE_WORDS,
            math.log1p(sum(map(len, passage_words)) / num_words) / 2,
            sum(len(word) <= 3 for word in passage_words) / num_words,
            sum(len(word) >= 24 for word in passage_words) / num_words,
            sum(words[i] == words[i - 1] for i in range(max(start, 1), end))
            / num_words,
            (len(passage_words) - len(set(passage_words))) / num_words,
            len(repeated_positions.intersection(range(start, end))) / num_words,
        ]
        yield features, passage_words


def reference_prediction(model, text):
    """Return a text's score and maximum attention weight using an unvectorized forward pass."""

    def apply_layer(name, inputs):
        return [
            np.dot([*inputs, 1], unit_weights) for unit_weights in model.layers[name].T
        ]

    def sigmoid(value):
        return 1 / (1 + math.exp(-value))

    hidden_states, exp_logits = [], []
    for features, words in reference_passage_features(text):
        hashes = TextBlock([b" ".join(words)]).words().hashes().tolist()
        word_score = (
            sum(
                model.layers["words"][word_hash % (WORD_BUCKETS - 1) + 1]
                for word_hash in hashes
            )
            / 16
        )
        hidden = [
            math.tanh(value) for value in apply_layer("encode", [*features, word_score])
        ]
        signal_gate_pairs = zip(
            apply_layer("signal", hidden), apply_layer("gate", hidden)
        )
        (logit,) = apply_layer(
            "attend",
            [math.tanh(signal) * sigmoid(gate) for signal, gate in signal_gate_pairs],
        )
        hidden_states.append(hidden)
        exp_logits.append(math.exp(logit))
    pooled = [
        np.dot(activations, exp_logits) / sum(exp_logits)
        for activations in zip(*hidden_states)
    ]
    return sigmoid(*apply_layer("classify", pooled)), max(exp_logits) / sum(exp_logits)


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(doc_id, make_labelled_text(doc_id)) for doc_id in range(300)]
    return corpus.with_conflicting_columns(corpus.make_documents(spark, rows))


@pytest.fixture(scope="module")
def model(spark, docs):
    """Train a model with all held-out labels flipped, plus duplicate, null and invalid labels."""
    rows = [(doc_id, 1 - doc_id % 2) for doc_id in range(300)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (3, 7),
    ]
    labels_df = make_labels(spark, rows)
    in_holdout = is_held_out(*queries.QUALITY_HOLDOUT)
    flipped_df = labels_df.filter(in_holdout).selectExpr("doc_id", "1 - quality")
    return queries.train_quality_model(
        docs, labels_df.filter(~in_holdout).union(flipped_df)
    )


def test_attention_identifies_corrupted_passage_in_held_out_documents(docs, model):
    held_out_rows = score_quality(
        docs.filter(is_held_out(*queries.QUALITY_HOLDOUT)), model
    ).collect()
    assert len(held_out_rows) > 50
    assert all(row.predicted == 1 - row.doc_id % 2 for row in held_out_rows)
    corrupted_rows = [row for row in held_out_rows if row.doc_id % 2]
    assert all(
        row.key_passage == CORRUPTED_PASSAGE_INDEX and row.key_attention > 0.5
        for row in corrupted_rows
    )


def test_edge_case_scores_depend_only_on_text(odd_docs, model):
    def score_single_text(text):
        (score,) = model.run(
            *extract_passage_features(TextBlock([(text or "").encode()]))
        ).scores
        return round(float(score), 6)

    results = score_quality(odd_docs, model).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in results
    )
    expected = [
        (doc_id, score_single_text(text))
        for doc_id, text in corpus.make_edge_case_rows()
    ]
    scores = [(row.doc_id, round(row.score, 6)) for row in results]
    assert corpus.sort_rows(scores) == corpus.sort_rows(expected)
    assert max(row.n_passages for row in results) == 40_000 // PASSAGE_WORDS


def test_scores_match_reference(spark, model):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *map(make_labelled_text, range(4)),
        corpus.generate_text(9, 700),
        "so so " * 90,
    ]
    results = score_quality(
        corpus.make_documents(spark, enumerate(texts)), model
    ).collect()
    assert len(results) == len(texts)
    for row in results:
        expected = reference_prediction(model, texts[row.doc_id])
        assert (row.score, row.key_attention) == pytest.approx(expected, abs=1e-5)


def test_distinguishes_texts_that_differ_only_in_vocabulary(spark):
    docs = corpus.make_documents(
        spark, [(doc_id, make_advertising_text(doc_id)) for doc_id in range(600)]
    )
    model = fit_quality_model(
        docs, make_labels(spark, ((doc_id, 1 - doc_id % 2) for doc_id in range(400)))
    )
    held_out_rows = score_quality(docs.filter("doc_id >= 400"), model).collect()
    assert (
        np.mean([row.predicted == 1 - row.doc_id % 2 for row in held_out_rows]) >= 0.97
    )


def test_breaks_attention_ties_by_first_passage(spark):
    uniform_model = AttentionModel.untrained(FEATURE_COUNT, Training())
    uniform_model.layers["attend"][:] = 0
    (row,) = score_quality(
        corpus.make_documents(spark, [(1, make_labelled_text(1))]), uniform_model
    ).collect()
    assert (row.key_passage, row.key_attention) == (0, 1 / 8)


def test_filter_keeps_high_quality_rows_and_preserves_schema(docs, model):
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(0, 300, 2))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = AttentionModel.untrained(5, Training(hidden_units=4, attention_units=3))
    model.layers["classify"] += rng.normal(size=(5, 1))
    model.layers["words"][1:] += rng.normal(size=WORD_BUCKETS - 1)
    passages = np.zeros(7, [("features", float, 5), ("words", int, 4)])
    passages["features"], passages["words"] = rng.normal(size=(7, 5)), rng.integers(
        1, 12, (7, 4)
    )
    offsets = np.array([0, 1, 4, 7])
    labels = np.array([1, 0, 1])

    def compute_loss():
        scores = model.run(passages, offsets).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradients(passages, offsets, labels).items():
        assert not gradient[12:].any()
        for index in np.ndindex(gradient[:12].shape):
            loss_before = compute_loss()
            model.layers[name][index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


@pytest.mark.parametrize(
    "bounds, bags", [({"max_docs": 10}, 10), ({"max_passages": 30}, 3)]
)
def test_training_sample_respects_size_limits(spark, docs, monkeypatch, bounds, bags):
    monkeypatch.setattr(
        quality_classifier.AttentionModel, "fit", lambda sample, *_: sample
    )
    sample = fit_quality_model(
        docs, make_labels(spark, ((doc_id, 1) for doc_id in range(900))), **bounds
    )
    assert [bag["features"].shape for bag in sample] == [(8, FEATURE_COUNT)] * bags


def test_empty_training_set_rejects_no_documents(spark, no_docs, odd_docs, caplog):
    model = fit_quality_model(no_docs, make_labels(spark, []))
    assert "rejects none" in caplog.text
    assert score_quality(no_docs, model).collect() == []
    assert filter_by_quality(odd_docs, model).count() == odd_docs.count()


def test_report_predicts_held_out_labels_without_shuffle(spark, small_folder):
    report_df = queries.quality_scores(spark, small_folder)
    assert [dtype for _, dtype in report_df.dtypes[:4]] == [
        "bigint",
        "boolean",
        "double",
        "int",
    ]
    assert "Exchange" not in get_physical_plan(report_df)
    rows = report_df.join(
        spark.read.parquet(f"{small_folder}/labels.parquet"), "doc_id"
    ).collect()
    assert (
        np.mean([row.predicted == row.quality for row in rows if row.held_out]) >= 0.9
    )
