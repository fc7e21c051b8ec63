"""Rescore and republish a roster after log updates, and report the probability changes."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from labtrail.concurrency import run_concurrently
from labtrail.models.ensemble import Ensemble, scoring_matrix
from labtrail.reports.roster import align_to_roster, publish_roster
from labtrail.sources.layouts import to_typed_log
from labtrail.sources.updates import StoredLog
from labtrail.storage.scratch import materialize, new_scratch_path

_SUMMARY_COLUMNS = ("submissions", "grade_mean")


def rescore_roster(
    ensemble: Ensemble,
    raw_log: DataFrame,
    updates: DataFrame,
    roster: DataFrame,
    output_path: str,
    as_of: datetime,
) -> DataFrame:
    """Score a log before and after merging `updates`, and overwrite a CSV file with the new scores.

    Returns one row per roster row: its `line_no` in the file, the student's submissions, mean grade
    and probability `_before` and `_after`, and the `probability_change`. Each log version uses its
    own medians and its own mean for unscored rows, so probabilities can also change for students
    with no updates.
    """
    spark = raw_log.sparkSession

    def score_log(log: DataFrame) -> DataFrame:
        features_df = scoring_matrix(
            to_typed_log(log), ensemble.features, as_of, keep=_SUMMARY_COLUMNS
        )
        return ensemble.score(features_df)

    def merge_updates() -> DataFrame:
        log = StoredLog(spark, new_scratch_path(spark, "stored-log"))
        log.store(raw_log)
        log.merge(updates)
        return materialize(to_typed_log(log.read()))

    publish = partial(
        publish_roster, location=output_path, single_file=True, keep=_SUMMARY_COLUMNS
    )
    before_df, after_df = run_concurrently(
        spark,
        [
            lambda: align_to_roster(score_log(raw_log), roster, _SUMMARY_COLUMNS).alias(
                "before"
            ),
            lambda: publish(score_log(merge_updates()), roster).alias("after"),
        ],
    )
    aliases = ("before", "after")
    return after_df.join(before_df, "roster_pos").selectExpr(
        "roster_pos",
        "line_no",
        "after.student_id",
        *(
            f"coalesce({alias}.submissions, 0) AS submissions_{alias}"
            for alias in aliases
        ),
        *(f"{alias}.grade_mean AS grade_mean_{alias}" for alias in aliases),
        *(f"{alias}.probability AS probability_{alias}" for alias in aliases),
        "after.probability - before.probability AS probability_change",
    )
