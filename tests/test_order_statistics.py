"""Test that distributed selection returns the same quantiles as an in-memory reference."""

import numpy as np
import pytest

from labtrail.operators import order_statistics
from labtrail.operators.frames import local_table
from labtrail.operators.order_statistics import exact_quantiles

RNG = np.random.default_rng(8)
DISTRIBUTIONS = {
    "continuous": RNG.lognormal(size=3000),
    "mostly one value": np.r_[np.full(2000, 7.0), RNG.normal(7, 1, 1001)],
    "two values": np.repeat([-1.0, 1.0], 50),
    "one value": np.array([2.5]),
}
QUANTILES = [0, 0.5, 0.9, 1]


@pytest.mark.parametrize("kind", DISTRIBUTIONS)
def test_quantiles_are_exact(spark, heavy, monkeypatch, kind):
    # A large sketch error forces several passes to narrow the search range.
    monkeypatch.setattr(order_statistics, "SKETCH_ERROR", 0.02)
    values = [*DISTRIBUTIONS[kind].tolist(), None, float("nan")]
    df = local_table(spark, zip(values), "x DOUBLE")
    expected = np.quantile(DISTRIBUTIONS[kind], QUANTILES)
    assert exact_quantiles(df, "x", QUANTILES) == pytest.approx(expected, rel=1e-14)
    assert exact_quantiles(df, "x", QUANTILES, at_most=0) == pytest.approx(
        expected, rel=1e-14
    )


def test_selection_limits_values_collected_per_task(spark, heavy, monkeypatch):
    counts = []
    original_select = order_statistics._select

    def spy_select(values, count, ranks):
        counts.append(count)
        return original_select(values, count, ranks)

    monkeypatch.setattr(order_statistics, "_select", spy_select)
    assert exact_quantiles(spark.range(200_000), "id", [0.5]) == [99_999.5]
    assert len(counts) <= 3 and counts[1] < 2000


def test_rejects_quantile_probability_above_one(spark):
    with pytest.raises(ValueError, match="share"):
        exact_quantiles(spark.range(3), "id", [50])
