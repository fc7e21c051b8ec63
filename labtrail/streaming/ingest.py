"""Ingest every change to the log into a typed, append-only history table."""

from pyspark.sql import DataFrame

from labtrail.sources.layouts import TYPED_LOG_SCHEMA, to_typed_log
from labtrail.storage.incremental import AppendTable
from labtrail.streaming.job import StreamJob

# Number of consecutive ids that share a bucket, so that a batch rewrites only a few buckets.
IDS_PER_RUN = 100_000


class UpdateHistory(StreamJob):
    """Appends each update exactly once, even with repeated or late redelivery.

    Updates are deduplicated against the target table, so there is no streaming state to grow.
    """

    def apply(self, batch_df: DataFrame, version: int) -> None:
        # Ids increase over time, so filtering on the batch's id range skips most stored files.
        min_id, max_id = batch_df.selectExpr("min(update_id)", "max(update_id)").first()
        if min_id is None:
            return
        existing_df = self._table.read().filter(
            f"update_id >= {min_id} AND update_id <= {max_id}"
        )
        new_df = batch_df.dropDuplicates(["update_id"]).join(
            existing_df, "update_id", "left_anti"
        )
        self._table.append(
            to_typed_log(new_df, keep=["update_id", "changed_at", "row_id"]), version
        )

    def result(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> AppendTable:
        schema = f"update_id BIGINT, changed_at TIMESTAMP_NTZ, row_id BIGINT, {TYPED_LOG_SCHEMA}"
        bucket_options = {"lookup_by": "update_id", "run_length": IDS_PER_RUN}
        return AppendTable(
            self.spark, f"{self.location}/updates", schema, **bucket_options
        )
