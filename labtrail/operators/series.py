"""Time series features over ordered groups: rolling windows, differences, time gaps and streaks.

Each function defines output columns named after its input column. `with_series` adds any number
of them with a single sort and computes shared lags only once.
"""

from collections import ChainMap
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import zip_longest

from labtrail.functions.literals import quote_identifier
from labtrail.functions.times import hours_between
from labtrail.operators.groups import Groups
from labtrail.operators.scans import POSITION, LastNonNull, Lag, RunningSum, Scan


@dataclass(frozen=True)
class Series:
    """SQL `columns` over the results of staged `scans`. Each stage may reference earlier stages."""

    columns: Mapping[str, str]
    scans: tuple[Mapping[str, Scan], ...]


def with_series(groups: Groups, series: Iterable[Series]) -> Groups:
    """Add the columns of all `series` to ordered groups."""
    series = list(series)
    for scans in zip_longest(*(spec.scans for spec in series), fillvalue={}):
        groups = groups.scan(ChainMap(*scans))
    return groups.derive(ChainMap(*(spec.columns for spec in series)))


def rolling(column: str, size: int) -> Series:
    """Define `<column>_roll_{count,mean,std}_<size>` over a window ending at the current row.

    Nulls count towards the window size but are excluded from the statistics. The mean of no values
    is null, and the sample standard deviation of fewer than two is 0.
    """
    if size < 2:
        raise ValueError("A rolling frame needs at least two rows.")
    lags = _lag_scans(column, size - 1)
    frame = [quote_identifier(name) for name in (column, *lags)]
    count = " + ".join(f"int({value} IS NOT NULL)" for value in frame)
    mean = f"try_divide({' + '.join(f'coalesce({value}, 0D)' for value in frame)}, {count})"
    sum_squares = " + ".join(
        f"coalesce(pow({value} - {mean}, 2), 0)" for value in frame
    )
    has_variance = f"least({', '.join(frame)}) < greatest({', '.join(frame)})"
    columns = {
        f"{column}_roll_count_{size}": count,
        f"{column}_roll_mean_{size}": mean,
        f"{column}_roll_std_{size}": f"IF({has_variance}, sqrt(({sum_squares}) / ({count} - 1)), 0)",
    }
    return Series(columns, (lags,))


def full_frame_mean(column: str, size: int) -> str:
    """Build SQL for the `rolling` mean, or null unless the window has `size` non-null values."""
    count, mean = (
        quote_identifier(f"{column}_roll_{name}_{size}") for name in ("count", "mean")
    )
    return f"IF({count} = {size}, {mean}, NULL)"


def momentum(column: str, size: int) -> str:
    """Build a SQL aggregate for the `rolling` mean of the last `size` rows minus that of the first.

    The result is null unless the group has more than `size` rows and neither window has nulls.
    """
    mean = full_frame_mean(column, size)
    first_mean = f"max(IF({POSITION} = {size}, {mean}, NULL))"
    return f"IF(count(*) > {size}, max_by({mean}, {POSITION}) - {first_mean}, NULL)"


def expanding_mean(column: str) -> Series:
    """Define the cumulative mean `<column>_mean_so_far`, null until the first non-null value."""
    total = f"_{column}_total"
    count = f"_{column}_count"
    running_sums = {
        total: RunningSum(f"coalesce({quote_identifier(column)}, 0D)"),
        count: RunningSum(f"int({quote_identifier(column)} IS NOT NULL)"),
    }
    mean = f"try_divide({quote_identifier(total)}, {quote_identifier(count)})"
    return Series({f"{column}_mean_so_far": mean}, (running_sums,))


def changes(column: str) -> Series:
    """Define `<column>_diff`, the difference from the previous row; 0 if either value is null."""
    diff = f"coalesce({quote_identifier(column)} - {_lag_column(column)}, 0)"
    return Series({f"{column}_diff": diff}, (_lag_scans(column, 1),))


def relative_changes(column: str, fill_forward: bool = True) -> Series:
    """Define `<column>_pct_change`, the fractional change from the previous value; 0 if undefined.

    With `fill_forward`, compare against the last non-null value.
    """
    scans = (
        {f"_{column}_known": LastNonNull(quote_identifier(column))}
        if fill_forward
        else _lag_scans(column, 1)
    )
    (previous_column,) = scans
    pct_change = f"coalesce(try_divide({quote_identifier(column)}, {quote_identifier(previous_column)}) - 1, 0)"
    return Series({f"{column}_pct_change": pct_change}, (scans,))


def time_gaps(column: str) -> Series:
    """Define `<column>_gap_hours`, the hours since the previous row; 0 if either time is null."""
    gap = f"coalesce({hours_between(_lag_column(column), quote_identifier(column))}, 0)"
    return Series({f"{column}_gap_hours": gap}, (_lag_scans(column, 1),))


def streaks(column: str) -> Series:
    """Define `<column>_rises` and `<column>_falls`, the current increase and decrease run lengths.

    An unchanged value, or a null in the current or previous row, resets both streaks.
    """
    start_scans, lengths = {}, {}
    for name, comparison in ((f"{column}_rises", ">"), (f"{column}_falls", "<")):
        extends_streak = (
            f"{quote_identifier(column)} {comparison} {_lag_column(column)}"
        )
        start_column = f"_{name}_since"
        start_scans[start_column] = LastNonNull(
            f"IF({extends_streak}, NULL, {POSITION})"
        )
        lengths[name] = (
            f"IF({extends_streak}, {POSITION} - {quote_identifier(start_column)}, 0)"
        )
    return Series(lengths, (_lag_scans(column, 1), start_scans))


def _lag_scans(column: str, max_lag: int) -> dict[str, Scan]:
    offsets = range(1, max_lag + 1)
    return {
        f"_{column}_lag_{offset}": Lag(quote_identifier(column), offset)
        for offset in offsets
    }


def _lag_column(column: str) -> str:
    (name,) = _lag_scans(column, 1)
    return quote_identifier(name)
