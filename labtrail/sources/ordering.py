"""Ordering the typed log by student, then by completion time."""

from pyspark.sql import DataFrame

from labtrail.operators.frames import aggregate
from labtrail.operators.groups import Groups, apply_per_group
from labtrail.operators.scans import POSITION, RunningSum
from labtrail.sources.layouts import STUDENT, SUBMISSION_SORT_COLUMNS
from labtrail.storage.bucketed import replace_bucketed_table
from labtrail.storage.scratch import materialize
from labtrail.storage.versions import replace_table


def with_positions(log_df: DataFrame) -> DataFrame:
    """Add the 1-based row numbers `log_position` and `student_position`.

    Rows with a null student sort last and have a null `student_position`. Global offsets come from
    a cumulative sum over one row per student, rather than over the full log.
    """
    counts_df = aggregate(
        log_df.filter(f"{STUDENT} IS NOT NULL"), [STUDENT], {"submissions": "count(*)"}
    )
    offsets_df = materialize(apply_per_group(counts_df, [], _with_cumulative_row_count))
    non_null_count = offsets_df.selectExpr("coalesce(max(rows_through), 0)").first()[0]
    position_exprs = {
        "log_position": f"coalesce(rows_through - submissions, {non_null_count}) + {POSITION}",
        "student_position": f"IF({STUDENT} IS NULL, NULL, {POSITION})",
    }

    def add_positions(groups: Groups) -> DataFrame:
        return (
            groups.ordered(SUBMISSION_SORT_COLUMNS)
            .attach(offsets_df)
            .derive(position_exprs)
            .rows
        )

    return apply_per_group(log_df, [STUDENT], add_positions).select(
        *log_df.columns, *position_exprs
    )


def write_sorted_log(log_df: DataFrame, location: str) -> DataFrame:
    """Replace the table at `location` with the log, sorted within and across its files."""
    return replace_table(with_positions(log_df).orderBy("log_position"), location)


def write_bucketed_log(
    log_df: DataFrame, location: str, buckets: int | None = None
) -> DataFrame:
    """Replace the table at `location` with a typed log, bucketed by student in submission order.

    Use this when features are built from a log more than once: timestamps are already parsed,
    skewed student keys are flagged, and the remaining rows need no further shuffle.
    """
    return replace_bucketed_table(
        log_df, location, STUDENT, SUBMISSION_SORT_COLUMNS, buckets
    )


def _with_cumulative_row_count(students: Groups) -> DataFrame:
    return (
        students.ordered([STUDENT])
        .scan({"rows_through": RunningSum("submissions")})
        .rows
    )
