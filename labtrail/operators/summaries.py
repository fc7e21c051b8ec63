"""Reduce each group of a log to one row of declared statistics, in a single aggregation."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from labtrail.functions import statistics
from labtrail.functions.literals import quote_identifier
from labtrail.functions.numbers import finite_or
from labtrail.operators.groups import (
    Groups,
    Statistic,
    skew_flag_column,
    apply_per_group,
)
from labtrail.operators.holistic import DistinctCount, Median, Mode
from labtrail.operators.scans import POSITION
from labtrail.operators.series import Series, with_series


@dataclass(frozen=True)
class Measure:
    """The definition of one output column of `summarise`.

    `statistic` is computed over the columns in `inputs` and those added by `series`. Set `ordered`
    if it reads `POSITION`. With `zero_fill`, an undefined or infinite result becomes 0.
    """

    statistic: Statistic
    inputs: tuple[str, ...] = ()
    series: tuple[Series, ...] = ()
    ordered: bool = False
    zero_fill: bool = True


def make_measures(
    definitions: Mapping[str, Statistic], **shared_options
) -> dict[str, Measure]:
    """Create one measure per statistic, all with the same options."""
    return {
        name: Measure(statistic, **shared_options)
        for name, statistic in definitions.items()
    }


def summarise(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    order: Sequence[str] = (),
) -> DataFrame:
    """Compute `measures`, returning one row per group. Rows with a null key are dropped.

    Only the required columns are shuffled, and groups are sorted only if a measure needs ordering.
    """
    series = [spec for measure in measures.values() for spec in measure.series]
    is_ordered = bool(series) or any(measure.ordered for measure in measures.values())
    if is_ordered and not order:
        raise ValueError(
            "These statistics depend on the order of the rows; name it in `order`."
        )
    input_columns = [
        column for measure in measures.values() for column in measure.inputs
    ]
    skew_flags = {skew_flag_column(keys)}.intersection(df.columns)
    columns = dict.fromkeys(
        [*keys, *(order if is_ordered else ()), *input_columns, *skew_flags]
    )
    df = df.filter(" AND ".join(f"{quote_identifier(key)} IS NOT NULL" for key in keys))
    df = df.selectExpr(*map(quote_identifier, columns))

    def compute_measures(groups: Groups) -> DataFrame:
        if is_ordered:
            groups = with_series(groups.ordered(order), series)
        return groups.aggregate(
            {name: measure.statistic for name, measure in measures.items()}
        )

    # Fixed-size aggregates are partially aggregated before the shuffle and need no skew handling.
    is_mergeable = all(
        isinstance(measure.statistic, str) for measure in measures.values()
    )
    if is_mergeable and not is_ordered:
        result_df = compute_measures(Groups(df, tuple(keys)))
    else:
        result_df = apply_per_group(df, keys, compute_measures)
    return _fill_with_zero(
        result_df, {name for name, measure in measures.items() if measure.zero_fill}
    )


def _fill_with_zero(df: DataFrame, columns: Collection[str]) -> DataFrame:
    def build_fill_expr(column: str, dtype: str) -> str:
        return (
            finite_or(column, "0")
            if dtype in ("double", "float")
            else f"coalesce({column}, 0)"
        )

    return df.selectExpr(
        *(
            (
                f"{build_fill_expr(quote_identifier(name), dtype)} AS {quote_identifier(name)}"
                if name in columns
                else quote_identifier(name)
            )
            for name, dtype in df.dtypes
        )
    )


StatisticBuilder = Callable[[str], Statistic]

_UNORDERED_STATISTICS: dict[str, StatisticBuilder] = {
    "count": "count({})".format,
    "sum": "coalesce(sum({}), 0)".format,
    "mean": "avg({})".format,
    "min": "min({})".format,
    "max": "max({})".format,
    "std": "stddev_samp({})".format,
    "skew": statistics.skewness,
    "kurt": statistics.kurtosis,
    "pos_count": "count_if({} > 0)".format,
    "neg_count": "count_if({} < 0)".format,
    "median": Median,
    "nunique": DistinctCount,
    "mode": Mode,
}
_ORDERED_STATISTICS: dict[str, StatisticBuilder] = {
    "first": lambda value: statistics.first_non_null(value, POSITION),
    "last": lambda value: statistics.last_non_null(value, POSITION),
    "trend": lambda value: statistics.slope(value, POSITION),
}


def aggregate_by_spec(
    df: DataFrame,
    keys: Sequence[str],
    spec: Mapping[str, Sequence[str]],
    order: Sequence[str] = (),
    custom: Mapping[str, StatisticBuilder] | None = None,
) -> DataFrame:
    """Aggregate by a mapping of columns to statistics, naming each output `<column>_<statistic>`.

    Supports count, sum, mean, min, max, std, skew, kurt, pos_count, neg_count, median, nunique and
    mode, plus first, last and trend when `order` is given. `custom` adds more statistics, as
    functions from a column to a SQL aggregate. Undefined results remain null.
    """
    builders = {**_UNORDERED_STATISTICS, **_ORDERED_STATISTICS, **(custom or {})}
    unknown = {name for names in spec.values() for name in names} - builders.keys()
    if unknown:
        raise ValueError(
            f"Unknown statistics {sorted(unknown)}; choose from {sorted(builders)}."
        )
    measures = {
        f"{column}_{name}": Measure(
            builders[name](quote_identifier(column)),
            inputs=(column,),
            ordered=name in _ORDERED_STATISTICS,
            zero_fill=False,
        )
        for column, names in spec.items()
        for name in names
    }
    return summarise(df, keys, measures, order)
