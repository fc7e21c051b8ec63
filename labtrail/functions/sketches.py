"""Single-pass approximations using small, mergeable sketches, for when exact results are costly."""

# The approximate median's relative rank error is at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1000
# 2 ** 14 registers give a standard error of 0.8%. Small sets use sparse mode and are nearly exact.
DISTINCT_PRECISION = 14


def approx_median(value: str) -> str:
    """Return the approximate median, which is always one of the non-null input values."""
    return f"percentile_approx({value}, 0.5D, {MEDIAN_ACCURACY})"


def approx_distinct_count(value: str) -> str:
    """Estimate the number of distinct non-null values using HyperLogLog."""
    # Hash first to support any data type and to count empty strings, which the sketch would skip.
    hashed = f"IF({value} IS NULL, NULL, xxhash64({value}))"
    return f"hll_sketch_estimate(hll_sketch_agg({hashed}, {DISTINCT_PRECISION}))"
