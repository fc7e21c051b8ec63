"""Skew-tolerant window functions and exact aggregates over groups.

A window or an exact median processes a whole group in one task. `apply_per_group` first detects
the groups that are too large for that, then runs the same computation on two splits:

- `Groups` handles regular groups with one shuffle by key and plain windows and aggregates.
- `SkewedGroups` range-partitions large groups into consecutive segments. Windows run per segment,
  and state from earlier segments is carried forward through a table with one row per segment.

Both paths return the same results, so how a group is classified affects only performance.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from labtrail.functions.literals import quote_identifier
from labtrail.operators.frames import (
    aggregate,
    derive,
    null_safe_left_join,
    aliased_columns,
    union_all,
)
from labtrail.operators.scans import POSITION, SEGMENT_END, RunningSum, Scan
from labtrail.operators.sieve import sift
from labtrail.storage.scratch import (
    LookupTable,
    build_lookup_table,
    materialize,
    measure,
)

SKEW_THRESHOLD_SETTING = "spark.labtrail.heavyGroupRows"
DEFAULT_SKEW_THRESHOLD = 50_000
MAX_LISTED_GROUPS = 2_000
# Constant grouping key used to treat a whole table as one group.
GLOBAL_GROUP_KEY = "_table"

# Group sizes are estimated by sampling; a group at the threshold yields about this many rows.
# The probability of missing a group of twice that size is below one in a billion.
_SAMPLES_AT_THRESHOLD = 64
# Windows hash-partition the segments, so having many per task keeps the tasks balanced.
_SEGMENTS_PER_RANGE = 16
_SEGMENT = "_segment"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


class HolisticAggregate(Protocol):
    """An aggregate of SQL `value` whose state grows with the group, such as an exact median."""

    value: str

    def in_one_task(self, over: str = "") -> str:
        """Return the single-task SQL aggregate, or its window form if given an OVER clause."""

    @classmethod
    def across_tasks(
        cls, rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Self]
    ) -> list[DataFrame]:
        """Return DataFrames of `aggregates` by key, without collecting any group into one task."""


@dataclass(frozen=True)
class CountingAggregate:
    """A SQL aggregate that counts low-cardinality values. Partial counts merge across tasks."""

    sql: str

    def in_one_task(self, over: str = "") -> str:
        """See `HolisticAggregate.in_one_task`."""
        return f"{self.sql} {over}"


@dataclass(frozen=True)
class DerivedStatistic:
    """An expression over other statistics, holistic or not, referenced in `sql` as `{0}`, `{1}`..."""

    sql: str
    operands: tuple[str | HolisticAggregate, ...]

    def in_one_task(self) -> str:
        """Return the SQL aggregate for groups that fit in one task."""
        return self.sql.format(*map(single_task_sql, self.operands))


Statistic = str | HolisticAggregate | CountingAggregate | DerivedStatistic


def single_task_sql(statistic: Statistic) -> str:
    """Return a statistic's SQL aggregate for groups that fit in one task."""
    return statistic if isinstance(statistic, str) else statistic.in_one_task()


@dataclass(frozen=True)
class Groups:
    """Grouped rows where each group fits in one task."""

    rows: DataFrame
    keys: tuple[str, ...]
    window: str | None = None

    def ordered(self, order: Sequence[str]) -> Self:
        """Sort each group by the `order` columns, ascending with nulls last, and add `POSITION`."""
        window = _window_spec(self.keys, order)
        rows = derive(self.rows, {POSITION: f"bigint(row_number() OVER ({window}))"})
        return replace(self, rows=rows, window=window)

    def derive(self, expressions: Mapping[str, str]) -> Self:
        """Add columns that depend only on the current row."""
        return replace(self, rows=derive(self.rows, expressions))

    def scan(self, scans: Mapping[str, Scan]) -> Self:
        """Add columns that depend on preceding rows. Call `ordered` first."""
        return self.derive(
            {name: scan.within(self.window) for name, scan in scans.items()}
        )

    def attach(self, lookup_df: DataFrame) -> Self:
        """Left-join a lookup table with at most one row per key. Null keys never match."""
        return replace(self, rows=self.rows.join(lookup_df, list(self.keys), "left"))

    def aggregate(self, statistics: Mapping[str, Statistic]) -> DataFrame:
        """Return one row per group, with the keys followed by the statistics.

        Ordered groups reuse their existing window for counting and holistic aggregates. Computing
        these in the `groupBy` would sort all rows again and serialise their values.
        """
        aliases: dict[HolisticAggregate | CountingAggregate, str] = {}

        def to_sql(statistic: Statistic) -> str:
            if isinstance(statistic, str) or self.window is None:
                return single_task_sql(statistic)
            if isinstance(statistic, DerivedStatistic):
                return statistic.sql.format(*map(to_sql, statistic.operands))
            return f"max({aliases.setdefault(statistic, f'_statistic_{len(aliases)}')})"

        expressions = {
            name: to_sql(statistic) for name, statistic in statistics.items()
        }
        over_clause = f"OVER ({self.window} {_UNBOUNDED_FRAME})"
        window_exprs = {
            alias: statistic.in_one_task(over_clause)
            for statistic, alias in aliases.items()
        }
        return aggregate(derive(self.rows, window_exprs), self.keys, expressions)


@dataclass(frozen=True)
class SkewedGroups(Groups):
    """Grouped rows where each group is distributed across many tasks.

    Group-wide windows run only over segment summaries, a fixed number per shuffle partition.
    """

    # Set by `ordered`: the materialized columns that can be read without a join.
    stored: DataFrame | None = None

    def ordered(self, order: Sequence[str]) -> Self:
        """See `Groups.ordered`. Tied rows are sorted in one task, so `order` should be unique."""
        sort_columns = [
            asc_nulls_last(quote_identifier(column)) for column in (*self.keys, *order)
        ]
        sorted_df = self.rows.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        # Spark resamples range boundaries on every execution, so materialize to keep them stable.
        id_exprs = {
            "_range": "spark_partition_id()",
            "_id": "monotonically_increasing_id()",
        }
        stored_df = materialize(derive(sorted_df, id_exprs))

        # A chunk is one group's rows within one range partition. Its row ids are consecutive.
        chunk_keys = (*self.keys, "_range")
        chunks_df = derive(
            aggregate(
                stored_df, chunk_keys, {"_size": "count(*)", "_last_id": "max(_id)"}
            ),
            {"_end": RunningSum("_size").within(_window_spec(self.keys, ["_range"]))},
        )
        # Split each chunk into segments from the end. A segment is identified by its last row's id.
        to_chunk_end = "(_last_id - _id)"
        to_segment_end = f"{to_chunk_end} % ceil(_size / {_SEGMENTS_PER_RANGE})"
        rows = derive(
            null_safe_left_join(
                stored_df, build_lookup_table(chunks_df).rows, chunk_keys
            ),
            {
                POSITION: f"_end - {to_chunk_end}",
                SEGMENT_END: f"_end - {to_chunk_end} + {to_segment_end}",
                _SEGMENT: f"_id + {to_segment_end}",
            },
        ).drop(*id_exprs, "_size", "_last_id", "_end")
        return replace(
            self,
            rows=rows,
            window=_window_spec([_SEGMENT], [POSITION]),
            stored=stored_df,
        )

    def derive(self, expressions: Mapping[str, str]) -> Self:
        """See `Groups.derive`."""
        stored_df = None if self.stored is None else self.stored.drop(*expressions)
        return replace(super().derive(expressions), stored=stored_df)

    def scan(self, scans: Mapping[str, Scan]) -> Self:
        """See `Groups.scan`. All scans in a call share one extra pass for segment summaries."""
        scans_by_alias = {
            f"_carry_{index}": scan for index, scan in enumerate(scans.values())
        }
        summaries = {alias: scan.summary() for alias, scan in scans_by_alias.items()}
        carry_window = _window_spec(self.keys, [_SEGMENT])
        carries = {
            alias: scan.carry(alias, carry_window)
            for alias, scan in scans_by_alias.items()
        }
        segments_df = derive(
            aggregate(self.rows, (*self.keys, _SEGMENT), summaries), carries
        )
        # Join the carry values after the window to keep them out of its shuffle.
        windowed_df = super().scan(scans).rows
        rows = windowed_df.join(
            build_lookup_table(segments_df.drop(*self.keys)).rows, _SEGMENT, "left"
        )
        combined_exprs = {
            name: scan.combine(quote_identifier(name), alias)
            for name, (alias, scan) in zip(scans, scans_by_alias.items())
        }
        return replace(self, rows=derive(rows, combined_exprs).drop(*scans_by_alias))

    def attach(self, lookup_df: DataFrame) -> Self:
        """See `Groups.attach`. Prefilter the lookup for broadcast to avoid shuffling skewed rows."""
        skewed_keys_df = aggregate(self.rows, self.keys, {})
        filtered_lookup = build_lookup_table(
            lookup_df.join(skewed_keys_df, list(self.keys), "left_semi")
        )
        return super().attach(filtered_lookup.rows)

    def aggregate(self, statistics: Mapping[str, Statistic]) -> DataFrame:
        """See `Groups.aggregate`. Holistic aggregates of one type share passes over the data."""
        aliases: dict[str | HolisticAggregate | CountingAggregate, str] = {}

        def to_sql(statistic: Statistic) -> str:
            if isinstance(statistic, DerivedStatistic):
                return statistic.sql.format(*map(to_sql, statistic.operands))
            return aliases.setdefault(statistic, f"_statistic_{len(aliases)}")

        output_exprs = {
            name: to_sql(statistic) for name, statistic in statistics.items()
        }
        by_type: dict[type, dict] = defaultdict(dict)
        for statistic, alias in aliases.items():
            by_type[type(statistic)][alias] = statistic
        result_df = aggregate(self.rows, self.keys, by_type.pop(str, {}))
        # Counting aggregates disable codegen for the whole aggregation, so run them separately.
        if counting_exprs := {
            alias: agg.sql for alias, agg in by_type.pop(CountingAggregate, {}).items()
        }:
            result_df = null_safe_left_join(
                result_df, aggregate(self.rows, self.keys, counting_exprs), self.keys
            )
        for agg_type, aggregates in by_type.items():
            for agg_df in agg_type.across_tasks(
                self._rows_for(aggregates.values()), self.keys, aggregates
            ):
                result_df = null_safe_left_join(result_df, agg_df, self.keys)
        return result_df.select(
            *map(quote_identifier, self.keys), *aliased_columns(output_exprs)
        )

    def _rows_for(self, statistics: Iterable[HolisticAggregate]) -> DataFrame:
        stored_columns = () if self.stored is None else self.stored.columns
        is_stored = all(
            statistic.value.strip("`") in stored_columns for statistic in statistics
        )
        return self.stored if is_stored else self.rows


def split_by_skew(
    rows: DataFrame, keys: Sequence[str], at_most: int | None = None
) -> list[Groups]:
    """Return the regular groups of `rows`, followed by the skewed groups if there are any.

    `rows` is read more than once, so materialize it first if it is expensive to compute. Skew
    detection is skipped if `at_most`, an upper bound on group size, is within the threshold, or
    if the rows already have a `skew_flag_column`.
    """
    keys = tuple(keys)
    threshold = get_skew_threshold(rows.sparkSession)
    if at_most is not None and at_most <= threshold:
        return [Groups(rows, keys)]
    if skew_flag_column(keys) in rows.columns:
        is_flagged = col(quote_identifier(skew_flag_column(keys)))
        splits = [
            Groups(rows.filter(~is_flagged), keys),
            SkewedGroups(rows.filter(is_flagged), keys),
        ]
        return splits[:1] if splits[1].rows.isEmpty() else splits
    # Identify groups by key hash. A collision only causes a regular group to be treated as skewed.
    key_hash = f"xxhash64({', '.join(map(quote_identifier, keys))})"
    fraction = min(1.0, _SAMPLES_AT_THRESHOLD / threshold)
    sample_df = (
        rows.select(*map(quote_identifier, keys))
        .sample(fraction, 0)
        .selectExpr(f"{key_hash} AS _group")
    )
    skewed_keys_df = (
        sample_df.groupBy("_group").count().filter(f"count > {fraction * threshold}")
    )
    largest_groups = skewed_keys_df.orderBy(desc("count")).take(MAX_LISTED_GROUPS)
    if not largest_groups:
        return [Groups(rows, keys)]
    # Unlike a join, a filter is pushed down to the scan, so neither split parses the other's rows.
    is_listed = (
        f"{key_hash} IN ({', '.join(str(row['_group']) for row in largest_groups)})"
    )
    unlisted_df = rows.filter(f"NOT {is_listed}")
    listed_df = rows.filter(is_listed)
    if len(largest_groups) < MAX_LISTED_GROUPS:
        return [Groups(unlisted_df, keys), SkewedGroups(listed_df, keys)]
    # Each remaining skewed group is a tiny fraction of the rows, so this join stays balanced.
    skewed_keys_df = materialize(skewed_keys_df)
    is_skewed = expr(f"{key_hash} = _group")
    return [
        Groups(unlisted_df.join(skewed_keys_df, is_skewed, "left_anti"), keys),
        SkewedGroups(
            unlisted_df.join(skewed_keys_df, is_skewed, "left_semi").union(listed_df),
            keys,
        ),
    ]


def skew_flag_column(keys: Sequence[str]) -> str:
    """Return the name of the optional stored column that flags rows in skewed groups."""
    return "_".join(["_is_heavy", *keys])


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is distributed across multiple tasks."""
    return int(spark.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD)))


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[Groups], DataFrame],
    at_most: int | None = None,
) -> DataFrame:
    """Apply `transform` to each split from `split_by_skew`. Empty `keys` means one global group."""
    if not keys:
        rows = derive(rows, {GLOBAL_GROUP_KEY: "0"})
    if keys or at_most is not None:
        splits = split_by_skew(rows, keys or [GLOBAL_GROUP_KEY], at_most)
    else:
        splits = [SkewedGroups(rows, (GLOBAL_GROUP_KEY,))]
    helper_columns = (POSITION, _SEGMENT, SEGMENT_END, GLOBAL_GROUP_KEY)
    return union_all(transform(groups).drop(*helper_columns) for groups in splits)


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    name: str,
    keys: Sequence[str] = (),
    at_most: int | None = None,
) -> DataFrame:
    """Add consecutive 1-based row numbers within each group, or across the whole table."""

    def add_row_number(groups: Groups) -> DataFrame:
        return groups.ordered(order).derive({name: POSITION}).rows

    return apply_per_group(rows, keys, add_row_number, at_most)


def lookup_join(
    rows: DataFrame, lookup: DataFrame | LookupTable, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table of any size with one row per key, handling key skew in `rows`."""
    if isinstance(lookup, LookupTable):
        if lookup.is_broadcast:
            return rows.join(lookup.rows, list(keys), "left")
        lookup = lookup.rows
    return apply_per_group(rows, keys, lambda groups: groups.attach(lookup).rows)


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in a table of distinct `keys`, handling key skew in `rows`.

    Most unmatched rows are dropped before the shuffle, even if `keys` is too large to broadcast.
    """
    key_table = measure(derive(keys, {"_is_wanted": "true"}))
    joined_df = lookup_join(
        sift(rows, key_table, keys.columns[0]).likely, key_table.for_join, keys.columns
    )
    return joined_df.filter("_is_wanted").select(*map(quote_identifier, rows.columns))


def _window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    ordering = ", ".join(f"{quote_identifier(column)} NULLS LAST" for column in order)
    return f"PARTITION BY {', '.join(map(quote_identifier, keys))} ORDER BY {ordering}"
