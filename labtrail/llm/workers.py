"""Apply vectorized functions to a DataFrame's texts, one small block at a time."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from labtrail.llm.blocks import TextBlock
from labtrail.operators.batches import Columns, map_batches, prepare_workers

# Processing a block takes tens of times its size in memory. Oversized texts are never split.
BLOCK_BYTES = 2**20
# Per-row overhead added to the size, so that blocks of tiny texts are bounded too.
_ROW_BYTES = 256

Blocks = Iterator[tuple[TextBlock, pa.RecordBatch]]


def map_texts(
    df: DataFrame,
    func: Callable[[TextBlock], Columns],
    added_fields: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace `text` with the columns that `func` computes per text, declared in `added_fields`."""
    passthrough_schema = df.drop("text").schema

    def add_columns(blocks: Blocks) -> Iterator[Columns]:
        for block, batch in blocks:
            yield {name: batch[name] for name in passthrough_schema.names} | dict(
                func(block)
            )

    schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(added_fields).fields
    )
    return map_blocks(df, add_columns, schema, block_bytes)


def text_column(
    spark: SparkSession, func: Callable[[TextBlock], Columns], fields: str
) -> Column:
    """Apply `func` to `text` and return a struct of `fields`. Other columns stay in the JVM."""
    prepare_workers(spark)
    schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(schema)

    def compute_structs(texts: pa.Array) -> pa.Array:
        blocks = _blocks([pa.record_batch({"text": texts})], BLOCK_BYTES)
        results = [
            pa.RecordBatch.from_pydict(func(block), arrow_schema) for block, _ in blocks
        ]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return arrow_udf(compute_structs, schema)(_text_bytes())


def map_blocks(
    df: DataFrame,
    func: Callable[[Blocks], Iterable[Columns]],
    schema: str | StructType,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each partition, passed as `text` blocks paired with their record batches."""
    binary_df = df.withColumn("text", _text_bytes())
    return map_batches(
        binary_df, lambda batches: func(_blocks(batches, block_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Run `applyInArrow` with `map_batches`-style output. The caller must bound the group size."""
    build_table = _make_table_builder(df.sparkSession, schema)
    return _group_by_keys(df, keys, tasks).applyInArrow(
        lambda group: build_table(func(group)), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Like `map_groups`, but cogroups two DataFrames. Either side of a group may be empty."""
    build_table = _make_table_builder(left.sparkSession, schema)
    groups = _group_by_keys(left, keys, tasks).cogroup(
        _group_by_keys(right, keys, tasks)
    )
    return groups.applyInArrow(lambda lhs, rhs: build_table(func(lhs, rhs)), schema)


def split_batch(
    batch: pa.RecordBatch, sizes: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of at most `limit` bytes, not counting each slice's last row."""
    sizes = sizes.astype(np.int64) + _ROW_BYTES
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def _group_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None
) -> GroupedData:
    return (df.repartition(tasks, *keys) if tasks else df).groupBy(*keys)


def _make_table_builder(
    spark: SparkSession, schema: str
) -> Callable[[Iterable[Columns]], pa.Table]:
    prepare_workers(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_table(results: Iterable[Columns]) -> pa.Table:
        batches = [
            pa.RecordBatch.from_pydict(columns, arrow_schema) for columns in results
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    return build_table


def _text_bytes() -> Column:
    return coalesce(col("text").cast("binary"), lit(b""))


def _blocks(batches: Iterable[pa.RecordBatch], block_bytes: int) -> Blocks:
    for batch in batches:
        for chunk in split_batch(
            batch, pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield TextBlock(chunk["text"].to_pylist()), chunk
