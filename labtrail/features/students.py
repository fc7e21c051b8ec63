"""Build the per-student feature table with one shuffle and one sort of the log.

The log is scanned three times: to profile it, to sample its keys, and to build the table.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from labtrail.features import lab_types
from labtrail.features.baselines import Baselines
from labtrail.features.catalog import DESCRIPTORS, MODEL_FEATURES, RECENCY
from labtrail.features.extras import DERIVED_FEATURES, with_derived_features
from labtrail.features.lab_types import (
    encode_column_name,
    decode_column_name,
    is_lab_type_feature,
)
from labtrail.features.profile import LogProfile
from labtrail.features.submissions import CALENDAR_COLUMNS, with_calendar
from labtrail.functions.literals import (
    double_literal,
    json_literal,
    quote_identifier,
    time_literal,
)
from labtrail.operators.frames import derive
from labtrail.operators.order_statistics import exact_median
from labtrail.operators.summaries import Measure, summarise
from labtrail.session import temporary_default
from labtrail.sources.layouts import STUDENT, SUBMISSION_SORT_COLUMNS
from labtrail.storage import scratch

# By default, whole-stage codegen skips aggregates with over 100 buffer fields.
# The full feature set needs more.
_CODEGEN_MAX_FIELDS = ("spark.sql.codegen.maxFields", 500)
# The JVM won't JIT-compile larger methods. With this limit Spark generates several smaller ones.
_CODEGEN_HUGE_METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", 8000)


@dataclass(frozen=True)
class FeatureTable:
    """Student features and the baseline medians used to compute them."""

    rows: DataFrame
    baselines: Baselines


def list_model_features(log: DataFrame, extras: bool = False) -> list[str]:
    """List model inputs: 68 fixed features, up to two per lab type, and derived ones if `extras`."""
    return _with_fixed_features(lab_types.list_lab_type_features(log), extras)


def build_student_features(
    log: DataFrame,
    features: Iterable[str] | None = None,
    as_of: datetime | None = None,
    baselines: Baselines | None = None,
) -> DataFrame:
    """Aggregate a typed log into one row per non-null student, with one column per feature.

    `features` defaults to `list_model_features(log)`. Pass another log's feature list to match its
    schema: lab types missing from this log are filled with 0, and unlisted lab types are dropped.
    Only the requested features and their dependencies are computed.

    Recency is relative to `as_of` (default: now). `baselines` are computed from the log if omitted.
    """
    return build_features(log, features, as_of, baselines).rows


def build_features(
    log: DataFrame,
    features: Iterable[str] | None = None,
    as_of: datetime | None = None,
    baselines: Baselines | None = None,
    extras: bool = False,
) -> FeatureTable:
    """Build the same table as `build_student_features`, and also return the baselines used.

    `extras` adds the derived features to the default `features`.
    """
    profile = LogProfile(log) if features is None else None
    if profile:
        discovered_features = lab_types.list_features_from_grades(
            profile.students_grades
        )
        features = _with_fixed_features(discovered_features, extras)
    features = list(dict.fromkeys(features))
    lab_type_features = list(filter(is_lab_type_feature, features))
    formulas = {
        name: DERIVED_FEATURES[name] for name in features if name in DERIVED_FEATURES
    }
    base_features = [
        name
        for name in features
        if not is_lab_type_feature(name) and name not in formulas
    ]
    base_features += [name for formula in formulas.values() for name in formula.inputs]
    measures = {name: _resolve_measure(name) for name in base_features}
    feature_exprs = {}
    if len(lab_type_features) <= lab_types.FEW_FEATURES:
        feature_exprs = {
            name: f"_lab_type_{i}" for i, name in enumerate(lab_type_features)
        }
        measures |= {
            feature_exprs[name]: lab_types.conditional_measure(name)
            for name in lab_type_features
        }

    input_cols = {column for measure in measures.values() for column in measure.inputs}
    profile = profile or LogProfile(
        log, with_durations="duration_minutes" in input_cols
    )
    resolved_baselines = baselines or Baselines.of(profile, input_cols)
    submissions_df = _with_submission_columns(
        resolved_baselines.apply(log), input_cols, as_of or datetime.now()
    )
    df = summarise(submissions_df, [STUDENT], measures, SUBMISSION_SORT_COLUMNS)
    if RECENCY in measures:
        if baselines is None:
            with temporary_default(log.sparkSession, *_CODEGEN_MAX_FIELDS):
                materialized = scratch.measure(df)
            df = materialized.rows
            resolved_baselines = replace(
                resolved_baselines,
                median_recency_hours=exact_median(df, RECENCY, materialized.count),
            )
        median = double_literal(resolved_baselines.median_recency_hours)
        df = derive(df, {RECENCY: f"coalesce({RECENCY}, {median}, 0)"})
    if len(lab_type_features) > lab_types.FEW_FEATURES:
        df, feature_exprs = lab_types.pivot_lab_types(df, log, lab_type_features)
    columns = (
        f"{feature_exprs.get(name, name)} AS {quote_identifier(encode_column_name(name))}"
        for name in features
    )
    return FeatureTable(
        with_derived_features(df, formulas).selectExpr(STUDENT, *columns),
        resolved_baselines,
    )


def get_feature_names(df: DataFrame) -> list[str]:
    """Return a feature table's decoded feature names, in column order."""
    return [decode_column_name(column) for column in df.columns if column != STUDENT]


def to_feature_matrix(
    df: DataFrame, features: Iterable[str], keep: Iterable[str] = ()
) -> DataFrame:
    """Assemble `features`, in order, into a `feature_values` array. Missing or null values are 0."""
    existing_cols = set(df.columns)
    values = (
        quote_identifier(name) if name in existing_cols else "NULL"
        for name in map(encode_column_name, features)
    )
    filled = (f"coalesce(double({value}), 0D)" for value in values)
    array_expr = f"CAST(array({', '.join(filled)}) AS ARRAY<DOUBLE>)"
    return df.selectExpr(STUDENT, *keep, f"{array_expr} AS feature_values")


def materialize_matrix(matrix: DataFrame) -> DataFrame:
    """Materialize a feature matrix with Parquet dictionary encoding disabled.

    All features share one column, whose cardinality is too high to benefit from a dictionary.
    """
    with temporary_default(matrix.sparkSession, *_CODEGEN_HUGE_METHOD_LIMIT):
        return scratch.materialize(matrix, **{"parquet.enable.dictionary": "false"})


def unpivot_matrix(matrix: DataFrame, features: Iterable[str]) -> DataFrame:
    """Unpivot a feature matrix to one row per student and feature, preserving other columns."""
    names = json_literal(list(features), "array<string>")
    other_cols = [
        column for column in matrix.columns if column not in (STUDENT, "feature_values")
    ]
    exploded_df = matrix.selectExpr(
        STUDENT,
        "posexplode(feature_values) AS (feature_index, feature_value)",
        *other_cols,
    )
    return exploded_df.selectExpr(
        STUDENT,
        f"{names}[feature_index] AS feature",
        "feature_index",
        "feature_value",
        *other_cols,
    )


def _with_fixed_features(lab_type_features: list[str], extras: bool) -> list[str]:
    return [*MODEL_FEATURES, *lab_type_features, *(DERIVED_FEATURES if extras else ())]


def _with_submission_columns(
    log: DataFrame, input_cols: set[str], as_of: datetime
) -> DataFrame:
    """Add the row-level calendar and `as_of` columns if `input_cols` requires them."""
    if input_cols.intersection(CALENDAR_COLUMNS):
        log = with_calendar(log)
    return derive(log, {"as_of": time_literal(as_of)}) if "as_of" in input_cols else log


def _resolve_measure(feature: str) -> Measure:
    measure = MODEL_FEATURES.get(feature) or DESCRIPTORS.get(feature)
    if measure is None:
        raise ValueError(f"There is no feature called {feature!r}.")
    return measure
