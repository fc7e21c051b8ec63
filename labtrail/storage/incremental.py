"""Incremental Parquet tables with exactly-once appends and upserts.

A write may specify its version, such as a streaming batch ID. Writing an already committed version
is a no-op, which makes batch replays idempotent.

Each table is partitioned by a hash `bucket` of its lookup column. A write rewrites the affected
buckets into a new version, along with a manifest recording which version holds each bucket.
"""

from collections.abc import Collection
from dataclasses import KW_ONLY, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from labtrail.operators.frames import local_table, union_all
from labtrail.operators.groups import semi_join
from labtrail.operators.sieve import sift
from labtrail.storage.files import read_json, write_json
from labtrail.storage.scratch import materialize, measure, temporary_tables
from labtrail.storage.versions import (
    CHANGES,
    SNAPSHOT,
    list_committed_versions,
    get_latest_version,
    new_version,
    get_next_version_number,
)

# Bucket count for new tables. Ideally much larger than the number of keys in a batch.
BUCKETS_CONFIG_KEY = "spark.labtrail.tableBuckets"
DEFAULT_BUCKETS = 32
# Each upsert may add a file per bucket, so the affected buckets are compacted at this interval.
_UPSERTS_PER_COMPACTION = 8
_BUCKET_LOCATIONS_FILE = "_homes.json"


@dataclass(frozen=True)
class _Table:
    """A versioned table. `schema` is a DDL string and `lookup_by` the column for bucket pruning.

    For increasing integer keys, `run_length` keeps that many consecutive values in one bucket.
    """

    spark: SparkSession
    location: str
    schema: str
    _: KW_ONLY
    lookup_by: str
    run_length: int | None = None

    def next_version(self) -> int:
        """Return the last committed version number plus one, or 0 for a new table."""
        return get_next_version_number(self.spark, self.location)

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version `before`.

        If given, `matching` holds the distinct `lookup_by` values to filter by, pruning eagerly.
        """
        if matching is not None:
            return semi_join(self.read_buckets(matching, before), matching)
        manifest = self._homes(before)
        return self._scan(manifest, range(len(manifest)))

    def read_buckets(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read all rows in the buckets for the `lookup_by` values in `keys_df`, without a join."""
        manifest = self._homes(before)
        return self._scan(manifest, self._buckets_of(keys_df, len(manifest)))

    def superseded_folders(self) -> list[str]:
        """List the version folders no longer needed for reads or for replaying the last write."""
        versions = list_committed_versions(self.spark, self.location)
        referenced = {
            folder
            for version in versions[-2:]
            for folder in self._homes(version.number + 1)
        }
        return [
            v.folder
            for v in versions[:-2]
            if v.folder.rpartition("/")[2] not in referenced
        ]

    def _homes(self, before: int | None = None) -> list[str | None]:
        """Read the manifest: the version folder that last wrote each bucket, or None."""
        latest = get_latest_version(self.spark, self.location, before)
        return (
            read_json(self.spark, f"{latest.folder}/{_BUCKET_LOCATIONS_FILE}")
            if latest
            else self._blank()
        )

    def _blank(self) -> list[None]:
        return [None] * int(
            self.spark.conf.get(BUCKETS_CONFIG_KEY, str(DEFAULT_BUCKETS))
        )

    def _scan(self, manifest: list[str | None], buckets: Collection[int]) -> DataFrame:
        scans = [local_table(self.spark, [], self.schema)]
        for folder in sorted({manifest[bucket] for bucket in buckets} - {None}):
            reader = self.spark.read.schema(f"{self.schema}, bucket BIGINT")
            bucket_filter = col("bucket").isin(
                [bucket for bucket in buckets if manifest[bucket] == folder]
            )
            scans.append(
                reader.parquet(f"{self.location}/{folder}")
                .filter(bucket_filter)
                .drop("bucket")
            )
        return union_all(scans)

    def _write(
        self,
        rows: DataFrame,
        version: int,
        manifest: list[str | None],
        buckets: Collection[int],
        prepartitioned_df: DataFrame | None = None,
    ) -> None:
        """Commit a version that overwrites `buckets` with `rows` and `prepartitioned_df`.

        `prepartitioned_df` is read directly from the existing bucket files, so it needs no shuffle.
        """
        is_snapshot = not any(
            entry for bucket, entry in enumerate(manifest) if bucket not in buckets
        )
        kind = SNAPSHOT if is_snapshot else CHANGES
        with new_version(self.spark, self.location, kind, version) as folder:
            # Rebalancing spreads a skewed bucket over several tasks.
            output_df = rows.withColumn("bucket", self._bucket(len(manifest))).hint(
                "rebalance", "bucket"
            )
            if prepartitioned_df is not None:
                output_df = output_df.unionByName(
                    prepartitioned_df.withColumn("bucket", self._bucket(len(manifest)))
                )
            output_df.write.partitionBy("bucket").parquet(folder, compression="zstd")
            folder_name = folder.rpartition("/")[2]
            manifest = [
                folder_name if bucket in buckets else entry
                for bucket, entry in enumerate(manifest)
            ]
            write_json(self.spark, f"{folder}/{_BUCKET_LOCATIONS_FILE}", manifest)

    def _buckets_of(self, rows: DataFrame, num_buckets: int) -> set[int]:
        return {
            bucket
            for (bucket,) in rows.select(self._bucket(num_buckets)).distinct().collect()
        }

    def _bucket(self, num_buckets: int) -> Column:
        value = col(self.lookup_by).cast(
            StructType.fromDDL(self.schema)[self.lookup_by].dataType
        )
        if self.run_length:
            value -= value % self.run_length
        return pmod(xxhash64(value), lit(num_buckets))


class AppendTable(_Table):
    """An append-only table."""

    def append(
        self, rows: DataFrame, version: int, is_materialized: bool = False
    ) -> None:
        """Append `rows` as `version`. They are read twice, so are materialized first if needed."""
        if version >= self.next_version():
            with temporary_tables(self.spark):
                manifest, rows = self._homes(), (
                    rows if is_materialized else materialize(rows)
                )
                affected_buckets = self._buckets_of(rows, len(manifest))
                self._write(
                    self._scan(manifest, affected_buckets).unionByName(rows),
                    version,
                    manifest,
                    affected_buckets,
                )


@dataclass(frozen=True)
class KeyedTable(_Table):
    """A table with one row per non-null key. `lookup_by` must be one of the key columns."""

    keys: tuple[str, ...]

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, using the bucket count configured for new tables."""
        manifest = self._blank()
        self._write(rows, self.next_version(), manifest, range(len(manifest)))

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        deletes_df: DataFrame | None = None,
    ) -> None:
        """Upsert `rows` and delete the keys in `deletes_df`. Each key may appear only once."""
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version:
            return
        with temporary_tables(self.spark):
            manifest, rows, keys = self._homes(), materialize(rows), list(self.keys)
            changed_keys = (
                rows[keys] if deletes_df is None else rows[keys].union(deletes_df[keys])
            )
            changed_keys = measure(changed_keys.withColumn("_key", self._key_hash))
            affected_buckets = self._buckets_of(changed_keys.rows, len(manifest))
            existing_df = self._scan(manifest, affected_buckets)
            if changed_keys.for_join.is_broadcast:
                unchanged_df = existing_df.join(
                    changed_keys.for_join.rows, keys, "left_anti"
                )
            else:
                splits = sift(
                    existing_df.withColumn("_key", self._key_hash), changed_keys, "_key"
                )
                candidates_df, unchanged_df = (df.drop("_key") for df in splits)
                rows = candidates_df.join(
                    changed_keys.rows, keys, "left_anti"
                ).unionByName(rows)
            if version % _UPSERTS_PER_COMPACTION == 0:
                rows, unchanged_df = unchanged_df.unionByName(rows), None
            self._write(rows, version, manifest, affected_buckets, unchanged_df)

    @property
    def _key_hash(self) -> Column:
        schema = StructType.fromDDL(self.schema)
        return xxhash64(*(col(key).cast(schema[key].dataType) for key in self.keys))
