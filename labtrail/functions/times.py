"""SQL expressions for timestamp parsing, time differences and calendar parts.

All timestamps are TIMESTAMP_NTZ. Nothing here depends on the session time zone, so DST transitions
never drop or shift a value. This rules out `timestamp_diff` and casts from zoned timestamps.
"""

import re
from collections.abc import Sequence

from labtrail.functions.literals import string_literal

MONTHS = "january,february,march,april,may,june,july,august,september,october,november,december"

# The two default formats, "7/3/2024 21:05[:09]" and "7 March 2024 9:05 PM". Both capture the day,
# month, year and time. Other input matches the template's catch-all branch and captures nothing.
NUMERIC_PATTERN = r"(\d\d?)/(\d\d?)/(?!0000)(\d{4})\s+(\d\d?:\d\d(?::\d\d)?)"
MONTH_NAME_PATTERN = (
    r"(\d\d?)\s+([A-Za-z]+)\s+(?!0000)(\d{4})\s+((?:0?[1-9]|1[0-2]):\d\d)\s+[APap][Mm]"
)
_FULL_MATCH_TEMPLATE = r"(?s)\A(?:\s*{}\s*|.*)\z"

# Custom format field -> (timestamp component, regex).
_FORMAT_FIELDS = {
    "yyyy": ("year", r"(?!0000)\d{4}"),
    "MM": ("month", r"\d\d"),
    "M": ("month", r"\d\d?"),
    "dd": ("day", r"\d\d"),
    "d": ("day", r"\d\d?"),
    "HH": ("hour", r"\d\d"),
    "H": ("hour", r"\d\d?"),
    "mm": ("minute", r"\d\d"),
    "ss": ("second", r"\d\d"),
    "SSS": ("fraction", r"\d{1,9}"),
}
# Timestamp components in ISO order, each mapped to its leading separator.
_ISO_SEPARATORS = dict(
    year="", month="-", day="-", hour=" ", minute=":", second=":", fraction="."
)

UNKNOWN = -1


def parse_time(text: str, formats: Sequence[str] = ()) -> str:
    """Parse a timestamp with `parse_day_first`, falling back to each of `formats` in order."""
    return f"coalesce({', '.join(_parse_attempts(text, formats))})"


def detect_time_format(text: str, formats: Sequence[str] = ()) -> str:
    """Return the format `parse_time` uses: 0 for the defaults, 1-based for `formats`, else null."""
    cases = (
        f"WHEN {parsed} IS NOT NULL THEN {i}"
        for i, parsed in enumerate(_parse_attempts(text, formats))
    )
    return f"CASE {' '.join(cases)} END"


def parse_with_format(text: str, pattern: str) -> str:
    """Parse a timestamp with a pattern such as `yyyy-MM-dd'T'HH:mm:ss`, returning null if invalid.

    The fields are yyyy, MM or M, dd or d, and optionally HH or H, mm, ss and SSS. Other letters must
    be single-quoted. Whitespace and invalid times are handled as in `parse_day_first`. Spark's
    built-in patterns depend on the session time zone and raise errors on some malformed input.
    """
    regex_parts, fields = [], []
    for token, _ in re.findall(r"('[^']*'|([A-Za-z])\2*|\s+|.)", pattern.strip()):
        if token in _FORMAT_FIELDS:
            fields.append(_FORMAT_FIELDS[token][0])
            regex_parts.append(f"({_FORMAT_FIELDS[token][1]})")
        elif token.isascii() and token.isalpha():
            raise ValueError(
                f"The time format {pattern!r} has the unknown field {token!r}."
            )
        else:
            regex_parts.append(
                r"\s+" if token.isspace() else re.escape(token.strip("'"))
            )
    if not {"year", "month", "day"} <= set(fields):
        raise ValueError(f"The time format {pattern!r} lacks a year, a month or a day.")
    iso_replacement = "".join(
        separator + (f"${fields.index(field) + 1}" if field in fields else "00")
        for field, separator in _ISO_SEPARATORS.items()
    )
    full_regex = string_literal(_FULL_MATCH_TEMPLATE.format("".join(regex_parts)))
    return f"try_cast(regexp_replace({text}, {full_regex}, '{iso_replacement}') AS TIMESTAMP_NTZ)"


def parse_day_first(text: str) -> str:
    """Parse a day-first timestamp string, detecting the format per value.

    Surrounding and repeated whitespace is ignored. Date-only values, trailing text and invalid
    dates or times yield null, never an error. Both formats are rewritten in ISO order and cast,
    which is several times faster than parsing with a datetime pattern.
    """

    def rewrite_and_cast(regex: str, iso_replacement: str) -> str:
        pattern = f"r'{_FULL_MATCH_TEMPLATE.format(regex)}'"
        return f"try_cast(regexp_replace({text}, {pattern}, {iso_replacement}) AS TIMESTAMP_NTZ)"

    month = f"find_in_set(lower(regexp_extract({text}, '[A-Za-z]+', 0)), '{MONTHS}')"
    numeric_ts = rewrite_and_cast(NUMERIC_PATTERN, "'$3-$2-$1 $4'")
    twelve_hour_ts = rewrite_and_cast(
        MONTH_NAME_PATTERN, f"concat('$3-', {month}, '-$1 $4')"
    )
    # Convert to 24-hour time: treat hour 12 as 0, then add 12 hours for PM.
    half_days = f"int(contains(lower({text}), 'pm')) - int(contains({text}, '12:'))"
    month_name_ts = f"timestampadd(HOUR, 12 * ({half_days}), {twelve_hour_ts})"
    return f"IF(contains({text}, '/'), {numeric_ts}, IF(contains({text}, ':'), {month_name_ts}, NULL))"


def seconds_between(start: str, end: str) -> str:
    """Return fractional seconds from `start` to `end`, negative if `end` is earlier."""
    return f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)"


def minutes_between(start: str, end: str) -> str:
    """Return fractional minutes from `start` to `end`."""
    return f"({seconds_between(start, end)} / 60)"


def hours_between(start: str, end: str) -> str:
    """Return fractional hours from `start` to `end`."""
    return f"({seconds_between(start, end)} / 3600)"


def calendar_part(part: str, timestamp: str) -> str:
    """Extract the `hour`, `weekday` (Monday is 0), `day` or `month`, or -1 for a null timestamp."""
    return f"coalesce({part}({timestamp}), {UNKNOWN})"


def is_night(hour: str, start_hour: int = 22, end_hour: int = 4) -> str:
    """Return 1 overnight from `start_hour` through `end_hour`. Unknown hours (-1) count as night."""
    return f"int({hour} >= {start_hour} OR {hour} <= {end_hour})"


def is_weekend(weekday: str) -> str:
    """Return 1 for Saturday and Sunday."""
    return f"int({weekday} >= 5)"


def is_business_hours(hour: str, start_hour: int = 9, end_hour: int = 17) -> str:
    """Return 1 from `start_hour` to `end_hour` inclusive, on any day of the week."""
    return f"int({hour} >= {start_hour} AND {hour} <= {end_hour})"


def _parse_attempts(text: str, formats: Sequence[str]) -> list[str]:
    return [
        parse_day_first(text),
        *(parse_with_format(text, pattern) for pattern in formats),
    ]
