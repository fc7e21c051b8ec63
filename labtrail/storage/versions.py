"""Versioned outputs that a rerun replaces atomically.

Every write goes to a new, numbered subfolder and becomes visible only once its commit marker is
written. A failed write therefore leaves the previous version current, even on object stores, and
nothing at a caller's location is ever deleted. Each location supports one writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from labtrail.storage.files import get_hadoop_path, glob_paths, write_text

COMMIT_MARKER = "_COMMITTED"
SNAPSHOT = "snapshot"
CHANGES = "changes"

_VERSION_FOLDER_GLOB = "v[0-9]*-*-*"


@dataclass(frozen=True)
class Version:
    """A committed write: either the full output (`snapshot`) or an incremental one (`changes`)."""

    number: int
    kind: str
    folder: str


def list_committed_versions(spark: SparkSession, location: str) -> list[Version]:
    """Return the committed versions at a location, oldest first."""
    markers = glob_paths(spark, f"{location}/{_VERSION_FOLDER_GLOB}/{COMMIT_MARKER}")
    return [_parse_version(marker.rpartition("/")[0]) for marker in markers]


def get_latest_version(
    spark: SparkSession, location: str, before: int | None = None
) -> Version | None:
    """Return the latest committed version, or None if there is none.

    If `before` is given, only lower version numbers are considered. Folders older than the match
    are not opened.
    """
    file_system, pattern = get_hadoop_path(spark, f"{location}/{_VERSION_FOLDER_GLOB}")
    for status in reversed(file_system.globStatus(pattern) or ()):
        version = _parse_version(status.getPath().toString())
        is_before_cutoff = before is None or version.number < before
        if is_before_cutoff and file_system.exists(
            status.getPath().suffix(f"/{COMMIT_MARKER}")
        ):
            return version
    return None


def get_next_version_number(spark: SparkSession, location: str) -> int:
    """Return the latest committed version number plus one, or 0 if there is none."""
    latest = get_latest_version(spark, location)
    return latest.number + 1 if latest else 0


@contextmanager
def new_version(
    spark: SparkSession, location: str, kind: str = SNAPSHOT, number: int | None = None
) -> Iterator[str]:
    """Yield a folder to write to, and commit it if the block exits without an error."""
    if number is None:
        number = get_next_version_number(spark, location)
    folder = f"{location}/v{number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
    yield folder
    write_text(spark, f"{folder}/{COMMIT_MARKER}", "")


def get_current_folder(spark: SparkSession, location: str) -> str:
    """Return the folder of the latest committed version at a location."""
    latest = get_latest_version(spark, location)
    if latest is None:
        raise FileNotFoundError(f"Nothing has been written to {location}.")
    return latest.folder


def list_superseded_folders(spark: SparkSession, location: str) -> list[str]:
    """Return the folders superseded by the latest snapshot, for a retention job to clean up."""
    versions = list_committed_versions(spark, location)
    latest = max(
        (version.number for version in versions if version.kind == SNAPSHOT), default=0
    )
    return [version.folder for version in versions if version.number < latest]


def replace_table(df: DataFrame, location: str) -> DataFrame:
    """Write `df` as a new snapshot at a location and return it read back from storage."""
    with new_version(df.sparkSession, location) as folder:
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest snapshot that `replace_table` wrote to a location."""
    return spark.read.parquet(get_current_folder(spark, location))


def _parse_version(folder: str) -> Version:
    number, kind, _ = folder.rpartition("/v")[2].split("-")
    return Version(int(number), kind, folder)
