"""Test scoring with synthetic decision trees."""

import math
import random

from labtrail.models.trees import BoostedTrees, Node, logistic, with_log_odds
from labtrail.operators.frames import local_table


def test_batch_scoring_matches_sql_exactly(spark):
    rng = random.Random(3)
    values = [-1.0, 0.0, 0.5, 2.0, math.inf, math.nan, None]

    def make_node(is_split):
        split = (rng.randrange(3), rng.choice(values[:4])) if is_split else ()
        return Node(1, 0.0, 1.0, rng.gauss(), *split)

    def make_tree(depth):
        return {
            node_id: make_node(node_id < 2**depth)
            for node_id in range(1, 2 ** (depth + 1))
        }

    depths_per_model = [(), (0,), (4, 1, 4), (9,)]
    models = [
        BoostedTrees(rng.gauss(), tuple(map(make_tree, depths)))
        for depths in depths_per_model
    ]
    rows = [(rng.choices(values, k=3),) for _ in range(200)]
    features_df = local_table(spark, rows, "feature_values ARRAY<DOUBLE>").coalesce(1)
    actual_expr = f"transform(log_odds, each -> {logistic('each')}) AS found"
    expected_expr = (
        f"array({', '.join(model.probability for model in models)}) AS expected"
    )
    scores = (
        with_log_odds(features_df, models, "log_odds")
        .selectExpr(actual_expr, expected_expr)
        .collect()
    )
    assert len(scores) == len(rows) and all(row.found == row.expected for row in scores)
    assert (
        with_log_odds(
            features_df.filter("size(feature_values) = 0"), models, "none"
        ).collect()
        == []
    )
