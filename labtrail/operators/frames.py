"""Helpers for building DataFrame plans from SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labtrail.functions.literals import quote_identifier


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow so executors need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def aliased_columns(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased columns."""
    return [
        expr(f"{sql} AS {quote_identifier(name)}") for name, sql in expressions.items()
    ]


def derive(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from a mapping of names to SQL expressions."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate(
    df: DataFrame, keys: Sequence[str], statistics: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and compute `statistics`, a mapping of names to SQL aggregates."""
    if not statistics:
        return df.select(*map(quote_identifier, keys)).distinct()
    return df.groupBy(*map(quote_identifier, keys)).agg(*aliased_columns(statistics))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(tag_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a `tag_column` that holds the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(tag_column), "*") for name, df in dfs.items()
    )


def null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join on `keys` with null-safe equality, matching how `groupBy` compares keys."""
    key_aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quote_identifier(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(key_aliases), expr(condition), "left"
    )
    return joined_df.drop(*key_aliases.values())


def with_global_aggregates(
    report_df: DataFrame, statistics: Mapping[str, str]
) -> DataFrame:
    """Append aggregates computed over the whole report to every row.

    Use only for reports whose row count is bounded by a parameter, such as one row per fold.
    """
    aggregated_df = aggregate(
        report_df, [], {"_rows": "collect_list(struct(*))", **statistics}
    )
    return aggregated_df.selectExpr("inline(_rows)", *map(quote_identifier, statistics))


def with_rank(report_df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Prepend a 1-based row number, sorting ascending by the SQL expressions in `order`.

    Use only for reports whose row count is bounded by a parameter; otherwise use `number_rows`.
    """
    sorted_entries = (
        f"sort_array(collect_list(struct({', '.join(order)}, struct(*) AS entry)))"
    )
    ranked_df = report_df.selectExpr(f"posexplode({sorted_entries})")
    return ranked_df.selectExpr(f"pos + 1 AS {quote_identifier(name)}", "col.entry.*")
