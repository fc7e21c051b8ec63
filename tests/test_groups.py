"""Test that per-group operators return the same results with and without skew splitting."""

import random
import statistics
from collections import Counter
from itertools import accumulate

import pytest

from labtrail.operators import groups as groups_module
from labtrail.operators import series
from labtrail.operators.frames import local_table
from labtrail.operators.groups import (
    SkewedGroups,
    lookup_join,
    number_rows,
    apply_per_group,
    split_by_skew,
)
from labtrail.operators.order_statistics import exact_median
from labtrail.operators.scans import POSITION, LastNonNull, Lag, RunningSum
from labtrail.operators.summaries import aggregate_by_spec
from labtrail.storage import scratch
from tests.support import collect_by_key, column, get_physical_plan

GROUP_SIZES = {"huge": 300, None: 40, "just heavy": 13, "light": 9, "single": 1}


@pytest.fixture(scope="module")
def sequences() -> dict:
    rng = random.Random(3)
    values = {
        key: [rng.choice([None, *map(float, range(-3, 60))]) for _ in range(size)]
        for key, size in GROUP_SIZES.items()
    }
    # These nulls span several segments, so the last non-null value must propagate across them all.
    values["huge"][50:200] = [None] * 150
    return values


@pytest.fixture
def rows(spark, sequences):
    records = [
        (key, 10 * i, v)
        for key, values in sequences.items()
        for i, v in enumerate(values)
    ]
    random.Random(4).shuffle(records)
    return local_table(spark, records, "key STRING, time INT, value DOUBLE")


def assert_scans_match_reference(df, sequences):
    scans = {
        "total": RunningSum("coalesce(value, 0)"),
        "known": LastNonNull("value"),
        "back_1": Lag("value"),
        "back_4": Lag("value", 4),
    }

    def apply_scans(groups):
        return groups.ordered(["time"]).scan(scans).derive({"place": POSITION}).rows

    actual = apply_per_group(df, ["key"], apply_scans).collect()
    for key, values in sequences.items():
        group_rows = sorted(
            (row for row in actual if row.key == key), key=lambda row: row.time
        )
        last_non_null = accumulate(
            [None, *values], lambda last, value: last if value is None else value
        )
        assert [row.place for row in group_rows] == list(range(1, len(values) + 1))
        assert [row.total for row in group_rows] == list(
            accumulate(value or 0 for value in values)
        )
        assert [row.known for row in group_rows] == list(last_non_null)[:-1]
        assert [row.back_1 for row in group_rows] == [None, *values][:-1]
        assert [row.back_4 for row in group_rows] == ([None] * 4 + values)[:-4]


def test_scans_match_python_reference(rows, sequences, either_way):
    assert_scans_match_reference(rows, sequences)


def test_scans_match_reference_above_key_list_and_broadcast_limits(
    rows, sequences, heavy, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(groups_module, "MAX_LISTED_GROUPS", 1)
    assert_scans_match_reference(rows, sequences)
    _, skewed = split_by_skew(rows, ["key"])
    assert {row.key for row in skewed.rows.collect()} == {"huge", None, "just heavy"}


def test_lag_supports_offset_larger_than_segment(spark, heavy):
    df = spark.range(9).selectExpr("id", "id * id AS square")
    scans = {"b": Lag("square", 5)}
    lagged_df = apply_per_group(
        df, [], lambda groups: groups.ordered(["id"]).scan(scans).rows
    )
    assert column(lagged_df, "b", "id") == [None] * 5 + [0, 1, 4, 9]


def test_streaks_span_segment_boundaries(spark, heavy):
    df = spark.range(100).selectExpr(
        "0 AS key", "id", "double(IF(id < 95, id, -id)) AS x"
    )
    streaks_df = apply_per_group(
        df,
        ["key"],
        lambda g: series.with_series(g.ordered(["id"]), [series.streaks("x")]).rows,
    )
    assert tuple(streaks_df.selectExpr("max(x_rises)", "max(x_falls)").first()) == (
        94,
        5,
    )


@pytest.mark.parametrize(
    "fill_forward, expected", [(True, [0, 0, 3]), (False, [0, 0, 0])]
)
def test_relative_changes_handle_nulls(spark, fill_forward, expected):
    df = local_table(spark, enumerate([2.0, None, 8.0]), "id INT, x DOUBLE")
    steps = [series.relative_changes("x", fill_forward)]
    changes_df = apply_per_group(
        df, [], lambda g: series.with_series(g.ordered(["id"]), steps).rows
    )
    assert column(changes_df, "x_pct_change", "id") == expected


def test_only_skewed_groups_are_split(rows, heavy):
    regular, skewed = split_by_skew(rows, ["key"])
    assert isinstance(skewed, SkewedGroups)
    assert {row.key for row in regular.rows.collect()} == {"light", "single"}


def test_sampling_detects_skewed_group_at_default_threshold(spark):
    df = spark.range(450_000).selectExpr("IF(id < 150000, -1, id DIV 20) AS key")
    _, skewed = split_by_skew(df, ["key"])
    assert skewed.rows.count() == 150_000


def test_skewed_group_with_tied_times_is_distributed_across_partitions(spark, heavy):
    df = spark.range(8000).selectExpr("'one' AS key", "0 AS time", "id")
    _, skewed = split_by_skew(df, ["key"])
    totals_df = skewed.ordered(["time", "id"]).scan({"total": RunningSum("id")}).rows
    partition_sizes = Counter(
        row[1]
        for row in totals_df.selectExpr("total", "spark_partition_id()").collect()
    )
    assert len(partition_sizes) == 8
    assert max(partition_sizes.values()) < 8000 / 3


def test_global_row_numbering_avoids_single_partition(spark, heavy):
    numbered_df = number_rows(
        spark.range(500).selectExpr("-id AS rank"), ["rank"], "line"
    )
    assert numbered_df.columns == ["rank", "line"]
    assert column(numbered_df, "line", "rank") == list(range(1, 501))
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_lookup_join_preserves_all_left_rows(spark, rows, either_way):
    lookup_df = local_table(
        spark, [("huge", 1), (None, 2), ("light", 3)], "key STRING, code INT"
    )
    code_counts = Counter(
        row.code for row in lookup_join(rows, lookup_df, ["key"]).collect()
    )
    assert code_counts == {1: 300, 3: 9, None: 54}


@pytest.mark.parametrize("size", [0, 1, 2, 101, 200])
def test_exact_median(spark, either_way, size):
    rng = random.Random(size)
    values = [rng.choice([5.0, rng.gauss(5, 100), rng.random()]) for _ in range(size)]
    df = local_table(spark, [(value,) for value in [*values, None]], "x DOUBLE")
    assert exact_median(df, "x") == (statistics.median(values) if values else None)


def test_aggregate_by_spec(rows, sequences, either_way):
    agg_names = [
        "count",
        "median",
        "nunique",
        "mode",
        "first",
        "last",
        "neg_count",
        "span",
    ]
    custom_aggs = {"span": lambda value: f"max({value}) - min({value})"}
    actual = collect_by_key(
        aggregate_by_spec(rows, ["key"], {"value": agg_names}, ["time"], custom_aggs),
        "key",
    )
    assert set(actual) == set(sequences) - {None}
    for key, row in actual.items():
        non_null_values = [value for value in sequences[key] if value is not None]
        assert [row[f"value_{name}"] for name in agg_names] == [
            len(non_null_values),
            statistics.median(non_null_values),
            len(set(non_null_values)),
            min(statistics.multimode(non_null_values)),
            non_null_values[0],
            non_null_values[-1],
            sum(value < 0 for value in non_null_values),
            max(non_null_values) - min(non_null_values),
        ]


@pytest.mark.parametrize("statistic, message", [("typo", "Unknown"), ("last", "order")])
def test_rejects_invalid_aggregation_spec(rows, statistic, message):
    with pytest.raises(ValueError, match=message):
        aggregate_by_spec(rows, ["key"], {"value": [statistic]})
