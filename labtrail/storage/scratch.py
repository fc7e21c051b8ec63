"""Intermediate tables, stored in the cluster's shared checkpoint folder.

A materialized table truncates lineage and survives executor loss. Each application creates its own
subfolder, which is deleted when the application exits.
"""

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from labtrail.functions.literals import quote_identifier
from labtrail.storage.files import get_hadoop_path

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"
BROADCAST_CONFIG_KEY = "spark.labtrail.maxBroadcastBytes"
MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20
# Per-row hash table overhead, excluding the values themselves.
_ROW_OVERHEAD_BYTES = 24
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], str] = {}
_folder_lock = threading.Lock()
_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "block_folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_CONFIG_KEY} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="labtrail-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str = "table") -> str:
    """Return a unique path scoped to the enclosing `temporary_tables`, or else the application."""
    return f"{_scoped_scratch_folder.get() or get_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Streaming jobs need this for every batch."""
    folder = new_scratch_path(spark, "block")
    token = _scoped_scratch_folder.set(folder)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        file_system, path = get_hadoop_path(spark, folder)
        file_system.delete(path, True)


@contextmanager
def temporary_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, unless the session configures it explicitly."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, True)
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONFIG_KEY)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Write `rows` to a scratch table with the given Parquet options and read it back."""
    return _write(rows, new_scratch_path(rows.sparkSession), options)


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `job` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with temporary_tables(spark):
        return _write(job(), path, {})


class RollingTable:
    """Materialized state for an iterative job. Each write replaces the previous table."""

    def __init__(self) -> None:
        self._path: str | None = None

    def store(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize `rows`, which may read the previous table, then delete that table."""
        previous_path, self._path = self._path, new_scratch_path(rows.sparkSession)
        materialized_df = _write(rows, self._path, options)
        if previous_path:
            file_system, path = get_hadoop_path(rows.sparkSession, previous_path)
            file_system.delete(path, True)
        return materialized_df


@dataclass(frozen=True)
class LookupTable:
    """A precomputed join input, and whether it is small enough to be broadcast."""

    rows: DataFrame
    is_broadcast: bool


@dataclass(frozen=True)
class MeasuredTable:
    """A materialized table with its row count and estimated in-memory size. See `measure`."""

    rows: DataFrame
    count: int
    size: int

    @property
    def for_join(self) -> LookupTable:
        """The table as a join input: broadcast if within the size limit, otherwise shuffled."""
        can_broadcast = self.size <= get_broadcast_limit(self.rows.sparkSession)
        return LookupTable(
            broadcast(self.rows) if can_broadcast else self.rows, can_broadcast
        )


def measure(rows: DataFrame) -> MeasuredTable:
    """Materialize `rows`, collecting the row count and estimated size during the write."""
    observation = Observation()
    size_expr = expr(f"coalesce(sum({_row_size_sql(rows)}), 0) AS size")
    materialized_df = materialize(
        rows.observe(observation, expr("count(*) AS count"), size_expr)
    )
    return MeasuredTable(materialized_df, **observation.get)


def build_lookup_table(rows: DataFrame) -> LookupTable:
    """Compute a table that is usually small, and broadcast it if it fits the size limit.

    A small table of narrow rows is collected to the driver without being written. Executors null
    out any row larger than its share of the limit, so the collected data never exceeds the limit.
    """
    max_row_bytes = get_broadcast_limit(rows.sparkSession) // MAX_BROADCAST_ROWS
    is_narrow = expr(f"{_row_size_sql(rows)} <= {max_row_bytes}")
    masked_cols = [
        when(is_narrow, rows[quote_identifier(name)]).alias(name)
        for name in rows.columns
    ]
    head = rows.select(is_narrow.alias("_is_narrow"), *masked_cols).limit(
        MAX_BROADCAST_ROWS + 1
    )
    head = head.toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return LookupTable(materialize(rows), is_broadcast=False)
    if not head.column(0).to_numpy().all():
        return measure(rows).for_join
    collected_df = rows.sparkSession.createDataFrame(head.remove_column(0), rows.schema)
    return LookupTable(broadcast(collected_df), is_broadcast=True)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(MAX_BROADCAST_BYTES)))


def get_application_folder(spark: SparkSession) -> str:
    """Get or create this application's subfolder of the shared checkpoint folder."""
    with _folder_lock:
        checkpoint_folder = get_checkpoint_folder(spark)
        key = (spark.sparkContext.applicationId, checkpoint_folder)
        if key not in _application_folders:
            folder = f"{checkpoint_folder.rstrip('/')}/labtrail-{uuid.uuid4().hex}"
            file_system, path = get_hadoop_path(spark, folder)
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)
            _application_folders[key] = folder
        return _application_folders[key]


def _write(rows: DataFrame, path: str, options: dict[str, str]) -> DataFrame:
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _row_size_sql(rows: DataFrame) -> str:
    field_sizes = [
        _value_size_sql(quote_identifier(field.name), field.dataType)
        for field in rows.schema
    ]
    return " + ".join([f"{_ROW_OVERHEAD_BYTES}L", *field_sizes])


def _value_size_sql(value: str, kind: DataType) -> str:
    """Return SQL that estimates a value's in-memory size in bytes."""
    if isinstance(kind, StringType | BinaryType):
        return f"8 + coalesce(octet_length({value}), 0)"
    if isinstance(kind, StructType):
        field_sizes = [
            _value_size_sql(f"{value}.{quote_identifier(field.name)}", field.dataType)
            for field in kind
        ]
        return " + ".join(["16", *field_sizes])
    if isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        return _value_size_sql(f"map_entries({value})", ArrayType(entry_type))
    if isinstance(kind, ArrayType):
        merge_lambda = (
            f"(_total, _item) -> _total + {_value_size_sql('_item', kind.elementType)}"
        )
        return f"16 + coalesce(aggregate({value}, 0L, {merge_lambda}), 0)"
    return "8"
