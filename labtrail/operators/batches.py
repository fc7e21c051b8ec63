"""Run this package's vectorized code on Arrow batches in Spark tasks."""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import labtrail
from labtrail.storage.files import write_bytes
from labtrail.storage.scratch import get_application_folder

# Keep batches small, as the transfer to Python copies them several times. Spark's default is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

Columns = Mapping[str, Any]

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run `mapInArrow` with a labtrail function that yields mappings of column name to values."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def apply_func(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(apply_func, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to workers and set a small Arrow batch size unless one is configured."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _ship_package(spark: SparkSession) -> None:
    """Ship labtrail once per application so Python workers can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(labtrail.__file__).parent
    with _shipping_lock:
        # If the package isn't a directory, it came from an archive spark-submit already shipped.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        archive_path = (
            f"{get_application_folder(spark)}/labtrail-{uuid.uuid4().hex}.zip"
        )
        write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)
        _shipped_app_ids.add(sc.applicationId)
