"""Test SQL expression builders against expected values."""

import math
import random
from datetime import datetime, timedelta

import pytest

from labtrail.features.lab_types import encode_column_name, decode_column_name
from labtrail.functions.literals import double_literal, string_literal
from labtrail.functions.numbers import (
    parse_binary_label,
    finite_or_null,
    parse_plain_decimal,
)
from labtrail.functions.times import hours_between, parse_day_first, parse_with_format
from labtrail.operators.frames import local_table
from tests.support import column, settings

VALID_TIMESTAMPS = {
    "7/3/2024 21:05": datetime(2024, 3, 7, 21, 5),
    "07/03/2024 21:05:09": datetime(2024, 3, 7, 21, 5, 9),
    " 7 \t mARCH 2024  9:05 pm\r\n": datetime(2024, 3, 7, 21, 5),
    "12 September 2012 12:12 AM": datetime(2012, 9, 12, 0, 12),
    "31 December 2024 12:00 PM": datetime(2024, 12, 31, 12),
    "12 April 2012 01:12 am": datetime(2012, 4, 12, 1, 12),
    "29/2/2024 0:00": datetime(2024, 2, 29),
    "10/3/2024 2:30": datetime(2024, 3, 10, 2, 30),
    "10 March 2024 2:30 AM": datetime(2024, 3, 10, 2, 30),
}
# Synthetic, deliberately invalid inputs.
INVALID_TIMESTAMPS = [
    None,
    "",
    "-",
    "7/3/2024",
    "7/3/24 21:05",
    "29/2/2023 0:00",
    "7/13/2024 1:00",
    "0/3/2024 1:00",
    "7/3/0000 1:00",
    "7/3/2024 24:00",
    "7/3/2024 1:60",
    "7/3/2024 1:00:60",
    "7/3/2024 1:5",
    "7/3/2024 9:05 PM",
    "7/3/2024 21:05 (late)",
    "7/3/2024\u00a021:05",
    "7/3/2024 21:05\u2028",
    "\u0667/3/2024 21:05",
    "2024-03-07 21:05",
    "2024-03-07 21:05 Europe/Paris",
    "7 Mar 2024 9:05 PM",
    "31 April 2024 9:05 PM",
    "7 March 2024 0:05 AM",
    "7 March 2024 13:05 PM",
    "7 March 2024 9:05PM",
    "7 March 2024 9:05:09 PM",
    "7 March 2024 21:05",
]


def evaluate_expression(spark, build_expr, values, data_type="STRING"):
    df = local_table(spark, enumerate(values), f"place INT, x {data_type}").repartition(
        2
    )
    return column(df.selectExpr("place", f"{build_expr('x')} AS y"), "y", "place")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_day_first_returns_timestamp_or_null(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = evaluate_expression(
            spark, parse_day_first, [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]
        )
    assert dict(
        zip([*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS], parsed)
    ) == VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)


@pytest.mark.parametrize("form", ["%d/%m/%Y %H:%M", "%d %B %Y %I:%M %p"])
def test_formatted_timestamps_round_trip(spark, form):
    rng = random.Random(1)
    timestamps = [
        datetime(1500, 1, 1) + timedelta(minutes=rng.randrange(10**9))
        for _ in range(2000)
    ]
    assert (
        evaluate_expression(
            spark, parse_day_first, [ts.strftime(form) for ts in timestamps]
        )
        == timestamps
    )


def test_hours_between_ignores_dst_and_preserves_fractional_seconds(spark):
    hours_expr = hours_between(
        "TIMESTAMP_NTZ '2024-03-10'", "TIMESTAMP_NTZ '2024-03-10 02:30:00.36'"
    )
    assert spark.sql(f"SELECT {hours_expr}").first()[0] == pytest.approx(2.5001)


def test_non_finite_values_become_null(spark):
    values = [1.5, -0.0, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, finite_or_null, values, "DOUBLE") == [
        1.5,
        0,
        None,
        None,
        None,
        None,
    ]


def test_parse_plain_decimal(spark):
    inputs = [
        "7.50",
        "-1",
        "007",
        "7,50",
        "1e1",
        " 7",
        "7\n",
        ".5",
        "5.",
        "+5",
        "NaN",
        "7d",
    ]
    assert (
        evaluate_expression(spark, parse_plain_decimal, inputs)
        == [7.5, -1, 7] + [None] * 9
    )


def test_parse_binary_label(spark):
    inputs = ["1", "1.0", "01", "0", "-0.00", "2", "-1", "0.5", "yes", "1 "]
    assert (
        evaluate_expression(spark, parse_binary_label, inputs)
        == [1, 1, 1, 0, 0] + [None] * 5
    )


@pytest.mark.parametrize(
    "text", ["", "it's", "a\\b", "${env:HOME}", "`", "\U0001f600", "5%41"]
)
def test_string_literals_and_encoded_column_names_round_trip(spark, text):
    assert spark.sql(f"SELECT {string_literal(text)}").first()[0] == text
    assert decode_column_name(encode_column_name(f"count_{text}")) == f"count_{text}"


def test_encoded_column_names_avoid_case_insensitive_collisions():
    assert (
        encode_column_name("count_Prelab").lower()
        != encode_column_name("count_prelab").lower()
    )


@pytest.mark.parametrize("value", [0.1 + 0.2, -5e-324, math.inf, None])
def test_double_literals_are_exact(spark, value):
    assert spark.sql(f"SELECT {double_literal(value)}").first()[0] == value


def test_custom_format_requires_full_match_and_valid_timestamp(spark):
    cases = {
        " 2024-03-10T2:30:09.25\n": datetime(2024, 3, 10, 2, 30, 9, 250_000),
        "2024-03-10T02:30:09x25": None,
        "2024-3-10T02:30:09.25": None,
        "2023-02-29T02:30:09.25": None,
        "2024-03-10T24:00:00.0": None,
        "0000-03-10T02:30:09.25": None,
        "2024-03-10T02:30:09.25Z": None,
    }
    df = local_table(spark, enumerate(cases), "place INT, text STRING")
    timestamp_expr = parse_with_format("text", "yyyy-MM-dd'T'H:mm:ss.SSS")
    assert column(
        df.selectExpr("place", f"{timestamp_expr} AS time"), "time", "place"
    ) == [*cases.values()]


@pytest.mark.parametrize("pattern", ["yyyy-MM", "yy-MM-dd", "yyyy-MM-ddTHH"])
def test_rejects_unsupported_timestamp_format(pattern):
    with pytest.raises(ValueError, match="time format"):
        parse_with_format("text", pattern)
