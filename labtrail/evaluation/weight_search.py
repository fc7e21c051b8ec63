"""Exhaustive grid search over blend weights."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from labtrail.evaluation.ranking import ranking_metrics
from labtrail.functions.literals import quote_identifier
from labtrail.operators.frames import (
    aggregate,
    derive,
    local_table,
    with_global_aggregates,
)

TIE_TOLERANCE = 1e-12


def search_blend_weights(
    scores: DataFrame, score_cols: Sequence[str], steps: int = 20
) -> DataFrame:
    """Compute average precision for every combination of blend weights that sums to `steps`.

    Returns one row per combination, with `w1`, `w2`... in `score_cols` order and the best rows
    flagged by `is_best`. Weights are integers, so integer scores blend exactly and keep their ties.
    """
    spark = scores.sparkSession
    weight_cols = [f"w{i}" for i in range(1, len(score_cols) + 1)]
    weight_grid = list(_shares(steps, len(score_cols)))
    grid_sql = ", ".join(
        f"struct({', '.join(map(str, weights))})" for weights in weight_grid
    )
    blend_expr = " + ".join(
        f"{weight} * {quote_identifier(score)}"
        for weight, score in zip(weight_cols, score_cols)
    )
    # Pre-aggregate students with identical scores and labels. AQE sizes tasks by their input, so
    # set the partition count explicitly before each row is exploded into hundreds.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    exploded = (
        aggregate(scores, [*score_cols, "label"], {"alike": "count(*)"})
        .repartition(num_partitions, *map(quote_identifier, score_cols))
        .selectExpr("*", f"inline(array({grid_sql})) AS ({', '.join(weight_cols)})")
    )
    metrics = ranking_metrics(
        derive(exploded, {"score": blend_expr}), weight_cols, weight="alike"
    )
    # Left join from the grid so every combination gets a row, even when the input is empty.
    grid_metrics = (
        local_table(
            spark, weight_grid, ", ".join(f"{weight} INT" for weight in weight_cols)
        )
        .join(metrics, weight_cols, "left")
        .selectExpr(*weight_cols, "coalesce(average_precision, 0) AS average_precision")
    )
    trials = with_global_aggregates(grid_metrics, {"highest": "max(average_precision)"})
    is_best = f"average_precision >= highest - {TIE_TOLERANCE}"
    return derive(trials, {"is_best": is_best}).drop("highest")


def _shares(total: int, num_parts: int) -> Iterator[tuple[int, ...]]:
    """Yield all tuples of `num_parts` non-negative integers that sum to `total`."""
    if num_parts == 1:
        yield (total,)
        return
    for first in range(total + 1):
        for rest in _shares(total - first, num_parts - 1):
            yield (first, *rest)
