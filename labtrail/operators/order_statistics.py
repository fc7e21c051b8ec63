"""Exact global quantiles of high-cardinality values, using distributed selection.

A quantile sketch picks pivots on both sides of each target rank, and exact counts determine which
interval contains the rank. The search recurses into that interval, a few thousandths of the
previous values, until it fits in one task. Only sketches, counts and the final candidate values
are shuffled or collected.
"""

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from labtrail.functions.literals import double_literal
from labtrail.operators.groups import get_skew_threshold

# Relative error of the quantile sketch used to pick pivots. It affects only performance.
SKETCH_ERROR = 0.001


def exact_median(
    rows: DataFrame, value: str, at_most: int | None = None
) -> float | None:
    """Return an expression's median, averaging the middle two values, or None if it has none."""
    return exact_quantiles(rows, value, [0.5], at_most)[0]


def exact_quantiles(
    rows: DataFrame,
    value: str,
    probabilities: Sequence[float],
    at_most: int | None = None,
) -> list[float | None]:
    """Return an expression's quantiles using linear interpolation, ignoring null and NaN.

    `rows` is read several times, or once if the row count bound `at_most` fits in one task.
    """
    if not all(0 <= probability <= 1 for probability in probabilities):
        raise ValueError("A quantile's share must lie between 0 and 1.")
    values = rows.selectExpr(f"double({value}) AS x").filter(
        "x IS NOT NULL AND NOT isnan(x)"
    )
    if at_most is not None and at_most <= get_skew_threshold(rows.sparkSession):
        percentile_expr = (
            f"percentile(x, array({', '.join(map(double_literal, probabilities))}))"
        )
        return values.selectExpr(percentile_expr).first()[0] or [None] * len(
            probabilities
        )
    count = values.count()
    if not count:
        return [None] * len(probabilities)
    positions = [probability * (count - 1) for probability in probabilities]
    by_rank = _select(
        values, count, {*map(math.floor, positions), *map(math.ceil, positions)}
    )
    return [
        _interpolate(by_rank[math.floor(p)], by_rank[math.ceil(p)], p % 1)
        for p in positions
    ]


def _interpolate(low: float, high: float, fraction: float) -> float:
    return low if low == high else (1 - fraction) * low + fraction * high


def _select(values: DataFrame, count: int, ranks: Collection[int]) -> dict[int, float]:
    """Return the `x` at each 0-based rank among the `count` values in ascending order."""
    if count <= get_skew_threshold(values.sparkSession):
        sorted_df = values.selectExpr("sort_array(collect_list(x)) AS xs")
        return dict(
            zip(ranks, sorted_df.selectExpr(*(f"xs[{rank}]" for rank in ranks)).first())
        )
    quantile_bounds = (
        rank / count + sign * 2 * SKETCH_ERROR for rank in ranks for sign in (-1, 1)
    )
    probabilities = [min(max(bound, 0.0), 1.0) for bound in quantile_bounds]
    pivots = sorted(set(values.approxQuantile("x", probabilities, SKETCH_ERROR)))
    # The pivots split the values into buckets: below the first, equal to it, above it, and so on.
    upper_bounds = [
        f"x {op} {double_literal(pivot)}" for pivot in pivots for op in ("<", "<=")
    ]
    cumulative_counts = [
        0,
        *values.selectExpr(*(f"count_if({bound})" for bound in upper_bounds)).first(),
        count,
    ]
    upper_bounds, by_rank = ["false", *upper_bounds, "true"], {}
    for bucket, (start, end) in enumerate(
        zip(cumulative_counts, cumulative_counts[1:])
    ):
        local_ranks = [rank - start for rank in ranks if start <= rank < end]
        if bucket % 2:
            by_rank |= {start + rank: pivots[bucket // 2] for rank in local_ranks}
        elif local_ranks:
            bucket_df = values.filter(
                f"NOT {upper_bounds[bucket]} AND {upper_bounds[bucket + 1]}"
            )
            by_rank |= {
                start + r: x
                for r, x in _select(bucket_df, end - start, local_ranks).items()
            }
    return by_rank
