"""Exact medians, distinct counts and modes for groups of any size.

Each distributed implementation first counts rows by group and value. Shuffling on both spreads a
skewed group across partitions, and partial aggregation reduces frequent values before the shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from labtrail.functions.literals import quote_identifier
from labtrail.operators.frames import aggregate, derive, null_safe_left_join, union_all
from labtrail.operators.groups import GLOBAL_GROUP_KEY, Groups, split_by_skew
from labtrail.operators.scans import RunningSum
from labtrail.storage.scratch import build_lookup_table, measure

VALUE = "_value"
COUNT = "_count"


def value_counts(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the row `COUNT` for each group and `VALUE`, including nulls."""
    values_df = rows.selectExpr(*map(quote_identifier, keys), f"{value} AS {VALUE}")
    return aggregate(values_df, [*keys, VALUE], {COUNT: "count(*)"})


@dataclass(frozen=True)
class ValueDistribution:
    """Materialized `value_counts` with `size` rows, reusable for computing exact medians.

    Medians ignore nulls and average the two middle values.
    """

    counts: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], value: str) -> Self:
        """Count the values of an expression in each group, in one pass over `rows`."""
        counts = measure(value_counts(rows, keys, value))
        return cls(counts.rows, counts.count)

    def medians(self, keys: Sequence[str], name: str) -> DataFrame:
        """Return the median of each group that has a non-null value."""
        non_null_df = self.counts.filter(f"{VALUE} IS NOT NULL")
        regular, *skewed = split_by_skew(non_null_df, keys, at_most=self.size)
        regular_medians_df = regular.aggregate(
            {name: f"percentile({VALUE}, 0.5D, {COUNT})"}
        )
        return union_all(
            [regular_medians_df, *(_median_by_rank(groups, name) for groups in skewed)]
        )

    def median(self) -> float | None:
        """Return the global median across all groups, or None if there are no non-null values."""
        global_distribution = replace(
            self, counts=derive(self.counts, {GLOBAL_GROUP_KEY: "0"})
        )
        rows = global_distribution.medians([GLOBAL_GROUP_KEY], "median").collect()
        return rows[0]["median"] if rows else None


def _median_by_rank(counts: Groups, name: str) -> DataFrame:
    ranked = counts.ordered([VALUE]).scan({"_rank": RunningSum(COUNT)})
    lower = f"double(min(IF(2 * _rank >= _total, {VALUE}, NULL)))"
    upper = f"double(min(IF(2 * _rank > _total, {VALUE}, NULL)))"
    totals = build_lookup_table(counts.aggregate({"_total": f"sum({COUNT})"}))
    joined_df = null_safe_left_join(ranked.rows, totals.rows, counts.keys)
    return aggregate(joined_df, counts.keys, {name: f"{lower} / 2 + {upper} / 2"})


@dataclass(frozen=True)
class Median:
    """The exact median of the non-null values, averaging the two middle ones."""

    value: str

    def in_one_task(self, over: str = "") -> str:
        return f"percentile({self.value}, 0.5D) {over}"

    @classmethod
    def across_tasks(
        cls, rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Self]
    ) -> list[DataFrame]:
        stack_args = ", ".join(
            f"'{name}', double({agg.value})" for name, agg in aggregates.items()
        )
        stacked_df = rows.selectExpr(
            *map(quote_identifier, keys),
            f"stack({len(aggregates)}, {stack_args}) AS (_of, _x)",
        )
        medians_df = ValueDistribution.of(stacked_df, [*keys, "_of"], "_x").medians(
            [*keys, "_of"], "_x"
        )
        return [
            aggregate(
                medians_df,
                keys,
                {n: f"max(IF(_of = '{n}', _x, NULL))" for n in aggregates},
            )
        ]


@dataclass(frozen=True)
class DistinctCount:
    """The exact number of distinct non-null values."""

    value: str

    def in_one_task(self, over: str = "") -> str:
        # count(DISTINCT) would force the query's other aggregates to group by the value first.
        return f"bigint(size(collect_set({self.value}) {over}))"

    @classmethod
    def across_tasks(
        cls, rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Self]
    ) -> list[DataFrame]:
        return [
            aggregate(
                value_counts(rows, keys, agg.value), keys, {name: f"count({VALUE})"}
            )
            for name, agg in aggregates.items()
        ]


@dataclass(frozen=True)
class Mode:
    """The most frequent non-null value. Ties resolve to the smallest value."""

    value: str

    def in_one_task(self, over: str = "") -> str:
        return f"mode({self.value}, true) {over}"

    @classmethod
    def across_tasks(
        cls, rows: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Self]
    ) -> list[DataFrame]:
        mode_expr = (
            f"min_by({VALUE}, IF({VALUE} IS NULL, NULL, struct(-{COUNT}, {VALUE})))"
        )
        return [
            aggregate(value_counts(rows, keys, agg.value), keys, {name: mode_expr})
            for name, agg in aggregates.items()
        ]
