"""Sequence features for any keyed event log, not just lab submissions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from labtrail.functions.literals import quote_identifier
from labtrail.functions.numbers import finite_or_null
from labtrail.functions.statistics import last_non_null, slope
from labtrail.operators import series
from labtrail.operators.frames import derive
from labtrail.operators.scans import POSITION
from labtrail.operators.summaries import make_measures, summarise


def build_sequence_features(
    events: DataFrame,
    key_col: str,
    order_by: Sequence[str],
    value_col: str,
    window_size: int = 3,
) -> DataFrame:
    """Compute the event count, mean, last value, trend, momentum and streaks per non-null key.

    `order_by` lists the time column and its tie-breakers. NaN and infinity are treated as null.
    Momentum compares the first and last `window_size` rows. Undefined features default to 0.
    """
    quoted_col = quote_identifier(value_col)
    measures = make_measures(
        {
            "event_count": "count(*)",
            f"{value_col}_mean": f"avg({quoted_col})",
            f"{value_col}_last": last_non_null(quoted_col, POSITION),
            f"{value_col}_trend": slope(quoted_col, POSITION),
            f"{value_col}_momentum": series.momentum(value_col, window_size),
            "max_rise_streak": f"max({quote_identifier(f'{value_col}_rises')})",
            "max_fall_streak": f"max({quote_identifier(f'{value_col}_falls')})",
        },
        inputs=(value_col,),
        series=(series.rolling(value_col, window_size), series.streaks(value_col)),
    )
    return summarise(
        derive(events, {value_col: finite_or_null(f"double({quoted_col})")}),
        [key_col],
        measures,
        order_by,
    )
