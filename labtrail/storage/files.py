"""Small-file I/O and file listing on any file system that Spark can access."""

import json
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import Any

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

_COPY_BUFFER_BYTES = 2**20


def get_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for a location. PySpark has no wrapper for these."""
    sc = spark.sparkContext
    path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = get_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def list_scanned_files(df: DataFrame) -> DataFrame:
    """Return the `file_path` of each input file Spark lists for `df`, including empty files."""
    spark = df.sparkSession
    to_scala_seq = (
        spark.sparkContext._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray
    )
    return _paths_to_dataframe(spark, to_scala_seq(df._jdf.inputFiles()))


def list_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_path` of each non-empty file in `folder` that Spark skips as hidden."""
    file_system, pattern = get_hadoop_path(spark, f"{folder}/[_.]*")
    statuses = [
        status for status in file_system.globStatus(pattern) or () if status.isFile()
    ]
    paths = [
        status.getPath().toUri().toString() for status in statuses if status.getLen()
    ]
    return _paths_to_dataframe(spark, paths)


def get_total_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size of all files at or below the paths that match a glob pattern."""
    file_system, path = get_hadoop_path(spark, pattern)
    matches = file_system.globStatus(path) or ()
    return sum(
        file_system.getContentSummary(match.getPath()).getLength() for match in matches
    )


def write_bytes(
    spark: SparkSession, location: str, content: bytes, replace: bool = False
) -> None:
    """Write bytes to a file. Fail if it already exists, unless `replace` is set."""
    file_system, path = get_hadoop_path(spark, location)
    stream = file_system.create(path, replace)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a new UTF-8 file."""
    write_bytes(spark, location, text.encode())


def overwrite_text(spark: SparkSession, location: str, text: str) -> None:
    """Overwrite a small UTF-8 file."""
    write_bytes(spark, location, text.encode(), replace=True)


def write_json(spark: SparkSession, location: str, content: Any) -> None:
    """Write a new JSON file."""
    write_text(spark, location, json.dumps(content, indent=2))


def concatenate_files(
    spark: SparkSession, header: bytes, part_files: Sequence[str], location: str
) -> None:
    """Write `header` followed by `part_files` to `location`, overwriting any existing file.

    The bytes are streamed, never parsed or held in memory. They go to a temporary file next to the
    target, which is renamed once complete. If the file system can't rename onto an existing file,
    the temporary file is copied over the target instead.
    """
    file_system, target = get_hadoop_path(spark, location)
    if file_system.isDirectory(target):
        raise IsADirectoryError(f"{location} is a folder, so it can't become a file.")
    checksum_fs_class = "org.apache.hadoop.fs.ChecksumFileSystem"
    if is_instance_of(spark.sparkContext._gateway, file_system, checksum_fs_class):
        # Use the raw file system to avoid writing a hidden .crc file next to the target.
        file_system = file_system.getRawFileSystem()
    copy_bytes = spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes

    def write_concatenated(
        path: Any, prefix: bytes, sources: Sequence[tuple[Any, Any]]
    ) -> None:
        with closing(file_system.create(path, True)) as output_stream:
            output_stream.write(bytearray(prefix))
            for source_fs, source_path in sources:
                with closing(source_fs.open(source_path)) as input_stream:
                    copy_bytes(input_stream, output_stream, _COPY_BUFFER_BYTES)

    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    try:
        write_concatenated(
            temp_path, header, [get_hadoop_path(spark, part) for part in part_files]
        )
        if not _try_rename(file_system, temp_path, target):
            write_concatenated(target, b"", [(file_system, temp_path)])
    finally:
        file_system.delete(temp_path, False)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file into memory."""
    file_system, path = get_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a JSON file written by `write_json`."""
    return json.loads(read_bytes(spark, location))


def _try_rename(file_system: Any, source: Any, target: Any) -> bool:
    """Try to rename a file. If the target exists, some file systems return False, others raise."""
    try:
        return file_system.rename(source, target)
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in error.java_exception.getClass().getName():
            raise
        return False


def _paths_to_dataframe(spark: SparkSession, paths: Any) -> DataFrame:
    """Convert paths to a DataFrame, avoiding a Python round trip if they are already in the JVM."""
    encoder = spark.sparkContext._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    )
    # Normalize URIs without a host: listings use "file:///a", while scanned rows use "file:/a".
    return paths_df.selectExpr("replace(value, ':///', ':/') AS file_path")
