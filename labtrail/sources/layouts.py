"""Input schemas: the required columns of each input and their accepted source names."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr

from labtrail.functions.literals import quote_identifier
from labtrail.functions.numbers import (
    parse_binary_label,
    finite_or_null,
    parse_plain_decimal,
)
from labtrail.functions.time_arrays import parse_day_first_array
from labtrail.functions.times import parse_with_format, parse_time
from labtrail.operators.batches import prepare_workers

STUDENT = "student_pid"
# A student's submissions are sorted by completion time (nulls last), then by source row order.
SUBMISSION_SORT_COLUMNS = ("completed_at", "row_id")

# Strings treated as null in a CSV field.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")


class MissingColumnsError(ValueError):
    """Raised when an input is missing a required column."""


@dataclass(frozen=True)
class Field:
    """One column of a typed input.

    `headers` are its names in CSV exports and `aliases` its alternative names in tables, each in
    order of preference. A required field has a `role`, which labels it in reports; an optional one
    defaults to the SQL value `absent` when missing. `parse` builds SQL to parse a string as `type`.
    """

    name: str
    headers: tuple[str, ...]
    aliases: tuple[str, ...] = ()
    role: str | None = None
    absent: str = "NULL"
    type: str = "string"
    parse: Callable[[str], str] = str

    def find(self, columns: Sequence[str]) -> str | None:
        """Return the source column that matches this field, or None."""
        candidates = (self.name, *self.aliases, *self.headers)
        return next((name for name in candidates if name in columns), None)


Layout = tuple[Field, ...]

_TIMESTAMP_FIELD_OPTIONS = {"type": "timestamp_ntz", "parse": parse_time}

LOG_LAYOUT: Layout = (
    Field(STUDENT, ("student_pid",), role="student"),
    Field(
        "started_at",
        ("Started on", "Started"),
        ("started_on", "started"),
        "start",
        **_TIMESTAMP_FIELD_OPTIONS,
    ),
    Field(
        "completed_at",
        ("Completed", "Completed on"),
        ("completed", "completed_on"),
        "completion",
        **_TIMESTAMP_FIELD_OPTIONS,
    ),
    Field(
        "grade",
        ("Grade/10.00",),
        role="grade",
        type="double",
        parse=parse_plain_decimal,
    ),
    Field("topic", ("topic",), absent="'0'"),
    Field("lab_type", ("labType",)),
)
TYPED_LOG_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in LOG_LAYOUT)
LABELS_LAYOUT: Layout = (
    Field(STUDENT, ("student_pid", "student_id"), role="student"),
    Field("passed", ("Pass",), role="label", type="int", parse=parse_binary_label),
)
ROSTER_LAYOUT: Layout = (Field("student_id", ("student_id",), role="student"),)


def with_time_formats(layout: Layout, formats: Sequence[str]) -> Layout:
    """Return a copy of the layout that passes additional timestamp formats to `parse_time`."""
    parser = partial(parse_time, formats=formats)
    return tuple(
        replace(f, parse=parser) if f.parse is parse_time else f for f in layout
    )


def require_columns(
    columns: Sequence[str], layout: Layout, keep: Sequence[str] = ()
) -> None:
    """Raise `MissingColumnsError` if `columns` lacks a `keep` column or a required field."""
    missing = [column for column in keep if column not in columns] + [
        " or ".join(field.headers)
        for field in layout
        if field.role and not field.find(columns)
    ]
    if missing:
        raise MissingColumnsError(
            f"Missing columns: {'; '.join(missing)}. Found {list(columns)}."
        )


def conform_to_layout(
    df: DataFrame, layout: Layout, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, then the layout's fields with their canonical names and types."""
    require_columns(df.columns, layout, keep)
    dtypes = dict(df.dtypes)
    source_cols = {field: field.find(df.columns) for field in layout}

    def cast_field(field: Field, source_col: str | None) -> str:
        if source_col is None:
            return f"CAST({field.absent} AS {field.type})"
        if dtypes[source_col] == "string":
            return field.parse(quote_identifier(source_col))
        return f"try_cast({quote_identifier(source_col)} AS {field.type})"

    field_exprs = (
        f"{cast_field(field, source_col)} AS {field.name}"
        for field, source_col in source_cols.items()
    )
    return df.selectExpr(*keep, *field_exprs)


def to_typed_log(
    raw_df: DataFrame,
    keep: Sequence[str] = ("row_id",),
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Convert a submission log to the typed schema: timestamps parsed, grades finite or null.

    Either header name of each timestamp column is accepted. Without a topic column all rows share
    one topic, and without a lab type column `lab_type` is null. An already typed log is unchanged.
    `time_formats` are tried in order on timestamps that match neither of the two default formats.
    """
    log_df = conform_to_layout(
        raw_df, with_time_formats(LOG_LAYOUT, time_formats), keep
    )
    return log_df.selectExpr(
        *(
            f"{finite_or_null(name)} AS {name}" if name == "grade" else name
            for name in log_df.columns
        )
    )


def with_parsed_times(df: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse a log's timestamps like `to_typed_log`, but with a vectorized Arrow UDF.

    This is cheaper for jobs that read every timestamp, but requires Python workers.
    """
    prepare_workers(df.sparkSession)
    parse_udf = arrow_udf(parse_day_first_array, _TIMESTAMP_FIELD_OPTIONS["type"])
    dtypes = dict(df.dtypes)
    for source_col in [
        field.find(df.columns) for field in LOG_LAYOUT if field.parse is parse_time
    ]:
        if dtypes.get(source_col) == "string":
            fallbacks = (
                expr(parse_with_format(quote_identifier(source_col), pattern))
                for pattern in time_formats
            )
            df = df.withColumn(
                source_col,
                coalesce(parse_udf(quote_identifier(source_col)), *fallbacks),
            )
    return df
