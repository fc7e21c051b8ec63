"""Dynamic features: each student's grade statistics, pivoted by lab type."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from labtrail.functions.literals import json_literal, string_literal
from labtrail.functions.numbers import finite_or
from labtrail.operators.frames import aggregate, derive
from labtrail.operators.summaries import Measure
from labtrail.sources.layouts import STUDENT

MEAN_PREFIX = "avg_grade_"
COUNT_PREFIX = "count_"
PIVOT_MAX_VALUES_KEY = "spark.sql.pivotMaxValues"
# Maximum number of features to compute as conditional aggregates. Each adds a comparison per row.
FEW_FEATURES = 48


def list_lab_type_features(log: DataFrame) -> list[str]:
    """List feature names: a mean per graded lab type, followed by a count for every lab type.

    Each feature becomes a column, so exceeding `spark.sql.pivotMaxValues` lab types raises
    ValueError.
    """
    return list_features_from_grades(log.filter(f"{STUDENT} IS NOT NULL"))


def list_features_from_grades(grades: DataFrame) -> list[str]:
    """List the same features as `list_lab_type_features`, from `lab_type` and `grade` columns.

    The input must already exclude rows with a null student.
    """
    limit = int(grades.sparkSession.conf.get(PIVOT_MAX_VALUES_KEY))
    valid_df = grades.filter("lab_type IS NOT NULL")
    counts = (
        aggregate(valid_df, ["lab_type"], {"grades": "count(grade)"})
        .limit(limit + 1)
        .collect()
    )
    if len(counts) > limit:
        raise ValueError(
            f"The log has more than {limit} lab types. Raise {PIVOT_MAX_VALUES_KEY}."
        )
    mean_features = sorted(
        MEAN_PREFIX + row["lab_type"] for row in counts if row["grades"]
    )
    return mean_features + sorted(COUNT_PREFIX + row["lab_type"] for row in counts)


def is_lab_type_feature(feature: str) -> bool:
    """Return whether the name has a lab type feature prefix."""
    return feature.startswith((MEAN_PREFIX, COUNT_PREFIX))


def conditional_measure(feature: str) -> Measure:
    """Build a lab type feature as a conditional aggregate, run in one pass with other features."""
    # Unlike `avg`, sum / count lets Spark reuse the aggregate from the lab type's count feature.
    agg_template = "try_divide(sum({0}), count({0}))"
    prefix = MEAN_PREFIX
    if not feature.startswith(prefix):
        agg_template = "count({0})"
        prefix = COUNT_PREFIX
    grade_expr = (
        f"IF(lab_type = {string_literal(feature.removeprefix(prefix))}, grade, NULL)"
    )
    return Measure(agg_template.format(grade_expr), inputs=("lab_type", "grade"))


def pivot_lab_types(
    students_df: DataFrame, log: DataFrame, features: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Add mean and count arrays, and return the DataFrame and each feature's lookup expression.

    The log is grouped by student and lab type, so the cost is independent of the number of types.
    Spark generates far less code for array indexing than for map lookups.
    """
    graded_df = log.filter(
        f"{STUDENT} IS NOT NULL AND lab_type IS NOT NULL AND grade IS NOT NULL"
    )
    stats_agg = {"cell": "named_struct('mean', avg(grade), 'count', count(*))"}
    map_agg = {"_by_lab_type": "map_from_entries(collect_list(struct(lab_type, cell)))"}
    stats_df = aggregate(
        aggregate(graded_df, [STUDENT, "lab_type"], stats_agg), [STUDENT], map_agg
    )
    array_exprs, feature_exprs = {}, {}
    for prefix, field in ((MEAN_PREFIX, "mean"), (COUNT_PREFIX, "count")):
        names = [feature for feature in features if feature.startswith(prefix)]
        types = json_literal(
            [feature.removeprefix(prefix) for feature in names], "array<string>"
        )
        values = f"transform({types}, type -> _by_lab_type[type].{field})"
        array_exprs[f"_{field}s"] = (
            f"transform({values}, value -> {finite_or('value', '0')})"
        )
        feature_exprs |= {
            feature: f"get(_{field}s, {i})" for i, feature in enumerate(names)
        }
    return (
        derive(students_df.join(stats_df, STUDENT, "left"), array_exprs),
        feature_exprs,
    )


def encode_column_name(feature: str) -> str:
    """Encode a feature name as a column name.

    Spark column names are case-insensitive, but `Prelab` and `prelab` are distinct lab types, so
    everything except lowercase letters, digits and underscores is percent-encoded: `count_%50relab`.
    """
    return re.sub(
        r"[^a-z0-9_]", lambda match: "%" + match[0].encode().hex("%"), feature
    )


def decode_column_name(column: str) -> str:
    """Decode a column name produced by `encode_column_name`."""
    return unquote(column)
