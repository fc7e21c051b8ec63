"""Tables bucketed by a key, so that later windows and aggregations on it avoid a shuffle.

Each bucket is processed by one task, which would defeat skew handling. Rows with skewed keys are
therefore flagged and written to separate files. `operators.groups` uses the flag instead of
sampling keys, and Parquet statistics let its skewed and regular branches skip each other's files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from labtrail.functions.literals import quote_identifier
from labtrail.operators.frames import derive
from labtrail.operators.groups import skew_flag_column, split_by_skew
from labtrail.storage.files import read_json, write_json
from labtrail.storage.versions import get_current_folder, new_version

_LAYOUT_FILE = "_buckets.json"


def replace_bucketed_table(
    df: DataFrame,
    location: str,
    key: str,
    sort_cols: Sequence[str],
    num_buckets: int | None = None,
) -> DataFrame:
    """Replace and return the table at `location`, with each file sorted by `key` and `sort_cols`.

    `num_buckets` defaults to the session's shuffle partitions. `df` is read up to four times.
    """
    spark = df.sparkSession
    skew_flag = skew_flag_column([key])
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    regular, *skewed = split_by_skew(df.drop(skew_flag), [key])
    partitioned_df = derive(regular.rows, {skew_flag: "false"}).repartition(
        num_buckets, quote_identifier(key)
    )
    for groups in skewed:
        skewed_df = groups.rows.repartitionByRange(
            *map(quote_identifier, (key, *sort_cols))
        )
        partitioned_df = partitioned_df.union(derive(skewed_df, {skew_flag: "true"}))
    with new_version(spark, location) as folder, _temporary_table_name(
        spark
    ) as table_name:
        writer = partitioned_df.write.bucketBy(num_buckets, key).sortBy(key, *sort_cols)
        writer.saveAsTable(table_name, format="parquet", path=folder)
        schema_ddl = partitioned_df.schema.toNullable().toDDL()
        layout = {
            "columns": schema_ddl,
            "key": key,
            "order": list(sort_cols),
            "buckets": num_buckets,
        }
        write_json(spark, f"{folder}/{_LAYOUT_FILE}", layout)
    return read_bucketed_table(spark, location)


def read_bucketed_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest version written by `replace_bucketed_table` in any session."""
    folder = get_current_folder(spark, location)
    layout = read_json(spark, f"{folder}/{_LAYOUT_FILE}")
    key = quote_identifier(layout["key"])
    sort_cols = map(quote_identifier, layout["order"])
    escaped_path = folder.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({layout['columns']}) USING parquet"
            f" CLUSTERED BY ({key}) SORTED BY ({', '.join([key, *sort_cols])})"
            f" INTO {int(layout['buckets'])} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name. Spark reads bucket specs only from its catalog."""
    table_name = f"labtrail_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # Dropping an external table removes its catalog entry but keeps its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
