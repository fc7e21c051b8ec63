"""Test hard negative mining against a brute-force ranking of synthetic embeddings."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from labtrail.llm import hard_negatives
from labtrail.llm.hard_negatives import MiningConfig, mine_hard_negatives
from labtrail.llm.vertical_scan import UNBOUNDED, VerticalBlock
from labtrail.operators.frames import local_table
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id BIGINT, label INT, embedding ARRAY<DOUBLE>"
ANCHOR_FILTER = "vec_id % 10 = 0"


def brute_force_hard_negatives(rows, config):
    vectors = {}
    valid_rows = (
        r
        for r in rows
        if None not in (*r, *(r[2] or ())) and all(map(math.isfinite, r[2]))
    )
    for vec_id, label, vector in sorted(valid_rows):
        vectors.setdefault(
            vec_id, (label, [math.floor(config.scale * x) for x in vector])
        )
    min_pct, max_pct = config.percents
    for anchor, (label, vector) in vectors.items():
        scores = {
            vec_id: sum(map(math.prod, zip(vector, v)))
            for vec_id, (_, v) in vectors.items()
        }
        ranked_ids = sorted(
            scores.keys() - {anchor}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        positives = [
            vec_id
            for vec_id in ranked_ids
            if vectors[vec_id][0] == label and anchor % 10 == 0
        ]
        for positive in positives[: config.positives]:
            pos_score = scores[positive]
            candidates = [
                vec_id
                for vec_id in ranked_ids
                if min_pct * pos_score <= 100 * scores[vec_id] <= max_pct * pos_score
            ]
            candidates = [
                vec_id for vec_id in candidates if vectors[vec_id][0] != label
            ]
            for rank, negative in enumerate(candidates[: config.negatives], start=1):
                yield anchor, positive, rank, negative, pos_score, scores[negative]


def make_edge_case_embeddings():
    rng = np.random.default_rng(3)
    centroids = rng.normal(0, 0.1, (4, 20))
    rows = [
        (n, n % 4, rng.normal(centroids[n % 4], 0.2).tolist()) for n in range(-20, 300)
    ]
    base_vector = rows[20][2]
    rows += [(n, n % 3, base_vector) for n in range(300, 450)]
    invalid_vectors = [
        None,
        [None, *base_vector],
        [math.nan, *base_vector],
        [math.inf],
        [-math.inf],
    ]
    edge_case_vectors = [
        [],
        [0.0] * 20,
        base_vector[:5],
        [*base_vector, 9.0],
        [1e5 * x for x in base_vector],
    ]
    rows += [
        (500 + 10 * n, 1, vector)
        for n, vector in enumerate(invalid_vectors + edge_case_vectors)
    ]
    rare_label_rows = [(700, 77, base_vector), (710, 78, [1.0]), (711, 78, [-1.0])]
    return (
        rows
        + rare_label_rows
        + [
            (None, 1, base_vector),
            (720, None, base_vector),
            rows[0],
            (10, 3, base_vector),
        ]
    )


@pytest.mark.parametrize(
    "mining, block_bytes",
    [(MiningConfig(), 2**24), (MiningConfig(2, 7, (50, 110), scale=8), 20_000)],
)
def test_mining_matches_brute_force(spark, monkeypatch, mining, block_bytes):
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", block_bytes)
    rows = make_edge_case_embeddings()
    embeddings_df = with_conflicting_columns(
        local_table(spark, rows, SCHEMA)
    ).selectExpr("*", "0 AS vector", "0 AS x")
    actual = mine_hard_negatives(embeddings_df, expr(ANCHOR_FILTER), mining).collect()
    assert sorted(map(tuple, actual)) == sorted(
        brute_force_hard_negatives(rows, mining)
    )
    assert len(actual) > 500


def test_empty_input_returns_no_rows(spark):
    assert (
        mine_hard_negatives(local_table(spark, [], SCHEMA), lit(True)).collect() == []
    )


def test_scan_prunes_most_values_when_few_dimensions_dominate():
    rng = np.random.default_rng(1)
    columns = rng.normal(0, 300 * 0.85 ** np.arange(64)[:, None], (64, 4000)).astype(
        np.int16
    )
    block = VerticalBlock(columns[::-1])
    anchor = columns[::-1, 0].astype(np.int64) | 1
    scores = anchor @ block.columns
    score_ranges = [(-UNBOUNDED, UNBOUNDED), (80_000, 100_000), (9, 3)]
    actual = block.best(anchor, np.ones(4000, bool), score_ranges, 5)
    for (low, high), (top_rows, top_scores) in zip(score_ranges, actual):
        expected = [
            row
            for row in np.argsort(-scores, kind="stable")
            if low <= scores[row] <= high
        ]
        assert (list(top_rows), list(top_scores)) == (
            expected[:5],
            list(scores[expected[:5]]),
        )
    assert block.values_read < columns.size / 4


def test_raises_on_score_overflow():
    block = VerticalBlock(np.full((2, 1), 2**40))
    with pytest.raises(OverflowError):
        block.best(np.full(2, 2**40), np.ones(1, bool), [(0, 1)], 1)
