"""Vectorized `parse_day_first` for Arrow arrays, which avoids rewriting each string in ISO format.

Both implementations accept the same two formats, and a test checks that they agree.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from labtrail.functions.times import MONTHS, NUMERIC_PATTERN, MONTH_NAME_PATTERN

# One array each for year, month, day, hour, minute and second.
_DateTimeParts = tuple[np.ndarray, ...]


def parse_day_first_array(texts: pa.Array) -> pa.Array:
    """Parse an array of day-first strings into timestamps, with null for invalid values."""
    timestamps = np.full(len(texts), "NaT", "datetime64[us]")
    for regex, parse_parts in (
        (NUMERIC_PATTERN, _parse_numeric_parts),
        (MONTH_NAME_PATTERN, _parse_month_name_parts),
    ):
        # Arrow's regex engine has no lookahead, and its `\s` doesn't match the vertical tab.
        pattern = rf"\A\s*{regex}\s*\z".replace("(?!0000)", "").replace(
            r"\s", "[[:space:]]"
        )
        is_match = pc.match_substring_regex(texts, pattern).fill_null(False)
        if is_match.true_count:
            parts = parse_parts(pc.ascii_trim_whitespace(texts.filter(is_match)))
            timestamps[is_match.to_numpy(zero_copy_only=False)] = (
                _timestamps_from_parts(*parts)
            )
    return pa.array(timestamps)


def _parse_numeric_parts(texts: pa.Array) -> _DateTimeParts:
    numbers = _DigitRuns(texts)
    second = np.where(numbers.counts > 5, numbers.short(5), 0)
    return numbers.year(2), *map(numbers.short, (1, 0, 3, 4)), second


def _parse_month_name_parts(texts: pa.Array) -> _DateTimeParts:
    numbers = _DigitRuns(texts)
    lower = pc.ascii_lower(texts)
    month_names = pc.list_element(pc.ascii_split_whitespace(lower, max_splits=2), 1)
    month = (
        pc.index_in(month_names, pa.array(MONTHS.split(","))).fill_null(-1).to_numpy()
        + 1
    )
    hour = numbers.short(2) % 12 + 12 * pc.ends_with(lower, "pm").to_numpy(
        zero_copy_only=False
    )
    return (
        numbers.year(1),
        month,
        numbers.short(0),
        hour,
        numbers.short(3),
        np.zeros_like(hour),
    )


class _DigitRuns:
    """Runs of consecutive digits in a string array, indexed from 0 within each string."""

    def __init__(self, texts: pa.Array):
        padded = pc.binary_replace_slice(texts, 0, 0, " ")
        lengths = pc.binary_length(padded).to_numpy()
        self._digits = np.frombuffer(
            padded.buffers()[2], np.uint8, lengths.sum()
        ) - ord("0")
        is_digit = np.append(self._digits < 10, False)
        self._ends = np.flatnonzero(is_digit[:-1] > is_digit[1:])
        self._firsts = self._ends.searchsorted(lengths.cumsum() - lengths)
        self.counts = np.diff(self._firsts, append=len(self._ends))

    def short(self, run_index: int) -> np.ndarray:
        """Parse the one- or two-digit number at `run_index` in each string."""
        return self._ending_at(self._ends.take(self._firsts + run_index, mode="clip"))

    def year(self, run_index: int) -> np.ndarray:
        """Parse the four-digit number at `run_index` in each string."""
        end_offsets = self._ends.take(self._firsts + run_index)
        return 100 * self._ending_at(end_offsets - 2) + self._ending_at(end_offsets)

    def _ending_at(self, end_offsets: np.ndarray) -> np.ndarray:
        tens = self._digits.take(end_offsets - 1)
        return (10 * (tens * (tens < 10)) + self._digits.take(end_offsets)).astype(
            np.int64
        )


def _timestamps_from_parts(*parts: np.ndarray) -> np.ndarray:
    """Build timestamps from their components, with NaT for invalid dates or times."""
    year, month, day, hour, minute, second = parts
    months = (12 * (year - 1970) + month - 1).astype("datetime64[M]")
    dates = months.astype("datetime64[D]") + (day - 1)
    is_valid_date = (
        (year > 0) & (month > 0) & (month <= 12) & (day > 0) & (dates < months + 1)
    )
    is_valid_time = (hour < 24) & (minute < 60) & (second < 60)
    timestamps = dates + (3600 * hour + 60 * minute + second).astype("timedelta64[s]")
    return np.where(is_valid_date & is_valid_time, timestamps, np.datetime64("NaT"))
