"""Aggregates with fixed-size state, which Spark partially aggregates before the shuffle."""


def first_non_null(value: str, order_by: str) -> str:
    """Return the non-null `value` with the smallest `order_by`."""
    return f"min_by({value}, IF({value} IS NULL, NULL, {order_by}))"


def last_non_null(value: str, order_by: str) -> str:
    """Return the non-null `value` with the largest `order_by`."""
    return f"max_by({value}, IF({value} IS NULL, NULL, {order_by}))"


def slope(value: str, position: str) -> str:
    """Return the least-squares slope of `value` against `position`, or null if any value is null."""
    return f"IF(count({value}) = count(*), regr_slope({value}, {position}), NULL)"


def skewness(value: str) -> str:
    """Return population skewness, or null for fewer than three rows, any nulls or constant values."""
    return f"IF({_has_higher_moments(value)}, skewness({value}), NULL)"


def kurtosis(value: str) -> str:
    """Return population excess kurtosis, or null under the same conditions as `skewness`."""
    return f"IF({_has_higher_moments(value)}, kurtosis({value}), NULL)"


def low_cardinality_mode(value: str) -> str:
    """Return the mode of a low-cardinality column, such as hour. Ties go to the smallest value."""
    return f"mode({value}, true)"


def _has_higher_moments(value: str) -> str:
    # Merged moments of a constant series contain floating-point error, so compare min and max.
    return (
        f"count(*) >= 3 AND count({value}) = count(*) AND min({value}) < max({value})"
    )
