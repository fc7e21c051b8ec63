from collections import Counter

import numpy as np
import pytest

from labtrail.llm import shingles
from labtrail.llm.blocks import TextBlock
from labtrail.llm.shingles import ShingleBag, Shingles, probability_jaccard
from tests.llm import corpus

BASE_TEXT = corpus.generate_text(1, 60)
TEXT_PAIRS = [
    (BASE_TEXT, BASE_TEXT.replace(" ", "\t ")),
    (BASE_TEXT, BASE_TEXT + " " + corpus.generate_text(2, 20)),
    (
        BASE_TEXT,
        " ".join([BASE_TEXT, BASE_TEXT[:150], BASE_TEXT[:150], BASE_TEXT[:80]]),
    ),
    ("a " * 40 + BASE_TEXT, "a " * 12 + BASE_TEXT[:200]),
    ("one two", "one two three"),
    (BASE_TEXT, corpus.generate_text(3)),
]


def reference_shingle_counts(text):
    words = corpus.split_words(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def reference_similarity(x, y):
    """Compute probability Jaccard similarity directly from its definition."""
    weight_pair_counts = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(n * max(xj / xi, yj / yi) for (xj, yj), n in weight_pair_counts.items())
        for (xi, yi), count in weight_pair_counts.items()
        if xi and yi
    )


def make_shingles(*texts):
    return Shingles.of(TextBlock([(text or "").encode() for text in texts]), 5)


def test_weights_match_reference_shingle_counts():
    texts = [*corpus.EDGE_CASE_TEXTS, *(text for pair in TEXT_PAIRS for text in pair)]
    actual = make_shingles(*texts)
    weights = [
        sorted(doc_weights)
        for doc_weights in np.split(actual.weights, actual.offsets[1:-1])
    ]
    assert weights == [
        sorted(reference_shingle_counts(text).values()) for text in texts
    ]


@pytest.mark.parametrize("first, second", TEXT_PAIRS)
def test_exact_and_estimated_similarity_match_reference(first, second):
    expected = reference_similarity(
        reference_shingle_counts(first), reference_shingle_counts(second)
    )
    bags = [
        ShingleBag(shingled.hashes, shingled.weights)
        for shingled in map(make_shingles, (first, second))
    ]
    assert probability_jaccard(*bags) == pytest.approx(expected)
    first_signature, second_signature = make_shingles(first, second).signatures(4096)
    assert (first_signature == second_signature).mean() == pytest.approx(
        expected, abs=0.03
    )


@pytest.mark.parametrize(
    "text", ["short", TEXT_PAIRS[2][1], corpus.generate_text(4, 3_000)]
)
def test_early_stopping_does_not_change_signature(text):
    doc_shingles, num_slots = make_shingles(text), 16
    steps = np.arange(1, 601, dtype=np.uint64)[:, None]
    seeds = doc_shingles.hashes.view(np.uint64)
    interarrival_times, slots = shingles._draw_arrivals(
        seeds + shingles._RNG_INCREMENT * steps, num_slots
    )
    arrival_times = np.cumsum(interarrival_times, axis=0) / doc_shingles.weights
    first_arrival_indices = [
        np.where(slots == slot, arrival_times, np.inf).argmin()
        for slot in range(num_slots)
    ]
    batched_signature = make_shingles(
        corpus.generate_text(5, 50_000), text, ""
    ).signatures(num_slots)[1]
    assert (
        batched_signature.tolist()
        == seeds[np.array(first_arrival_indices) % len(seeds)].tolist()
    )
