"""Prefix scans: values that depend on the preceding rows in a group.

If a group fits in one task, a scan is a window function (`within`). If the group is split into
consecutive segments, each segment is reduced to a small `summary`, the summaries of preceding
segments produce a `carry`, and `combine` merges that with the segment-local window value.
"""

from dataclasses import dataclass
from typing import Protocol

# A row's 1-based position in its group, and the position of the last row in its segment.
POSITION = "_position"
SEGMENT_END = "_segment_end"

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class Scan(Protocol):
    """The four SQL expressions defining a scan. `window` is a PARTITION BY and ORDER BY clause."""

    def within(self, window: str) -> str: ...

    def summary(self) -> str: ...

    def carry(self, summary: str, window: str) -> str: ...

    def combine(self, local_value: str, carry: str) -> str: ...


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of a non-null `value`, including the current row."""

    value: str

    def within(self, window: str) -> str:
        return f"sum({self.value}) OVER ({window} ROWS UNBOUNDED PRECEDING)"

    def summary(self) -> str:
        return f"sum({self.value})"

    def carry(self, summary: str, window: str) -> str:
        return f"sum({summary}) OVER ({window} {_PRECEDING_FRAME})"

    def combine(self, local_value: str, carry: str) -> str:
        return f"{local_value} + coalesce({carry}, 0)"


@dataclass(frozen=True)
class LastNonNull:
    """The last non-null `value` before the current row, with unbounded lookback."""

    value: str

    def within(self, window: str) -> str:
        return f"last({self.value}, true) OVER ({window} {_PRECEDING_FRAME})"

    def summary(self) -> str:
        return f"max_by({self.value}, IF({self.value} IS NULL, NULL, {POSITION}))"

    def carry(self, summary: str, window: str) -> str:
        return LastNonNull(summary).within(window)

    def combine(self, local_value: str, carry: str) -> str:
        return f"coalesce({local_value}, {carry})"


@dataclass(frozen=True)
class Lag:
    """The `value` from `offset` rows before the current row."""

    value: str
    offset: int = 1

    def within(self, window: str) -> str:
        return f"lag({self.value}, {self.offset}) OVER ({window})"

    def summary(self) -> str:
        # Collect the segment's last `offset` values, each keyed by the position that reads it.
        target_position = f"{POSITION} + {self.offset}"
        entry = f"named_struct('reader', {target_position}, 'value', {self.value})"
        return f"collect_list(IF({target_position} > {SEGMENT_END}, {entry}, NULL))"

    def carry(self, summary: str, window: str) -> str:
        # Segments are never empty, so a value comes from at most `offset` segments back.
        frame = f"ROWS BETWEEN {self.offset} PRECEDING AND 1 PRECEDING"
        return f"flatten(collect_list({summary}) OVER ({window} {frame}))"

    def combine(self, local_value: str, carry: str) -> str:
        index = f"int(array_position({carry}.reader, {POSITION})) - 1"
        return f"coalesce({local_value}, get({carry}, {index}).value)"
