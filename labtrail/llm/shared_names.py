"""Find spans whose fingerprint occurs in multiple documents, using one shuffle and no join.

Each task first compares its fingerprints locally. A span that matches an earlier document there is
already a known duplicate, so its partition key is salted by document. Only the earliest spans are
partitioned by fingerprint alone, which limits skew: a hot key gets at most one document per chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from labtrail.llm.workers import Columns, map_batches
from labtrail.operators.frames import derive

# SQL expression for a document's sort key. Null ids sort last.
DOC_ORDER_SQL = f"coalesce(doc_key.doc_id, {2**63 - 1}L)"
# Approximate number of spans that a task compares at a time.
SPANS_PER_CHUNK = 300_000

_FINGERPRINT_COLUMNS = ("high", "low")


def find_shared_spans(spans: DataFrame) -> DataFrame:
    """Return the spans (`doc_key`, `start`, `end`) whose fingerprint occurs under multiple ids.

    `first` is less than a row's `DOC_ORDER_SQL` exactly when an earlier document has its
    fingerprint (`high`, `low`). Overlapping spans of one fingerprint and document may be merged.
    """
    order_exprs = (f"{DOC_ORDER_SQL} AS {alias}" for alias in ("first", "last"))
    projected = spans.selectExpr(
        "doc_key", "start", "end", *_FINGERPRINT_COLUMNS, *order_exprs
    )
    combined = map_batches(
        projected,
        lambda batches: map(_match_fingerprints, _chunk_batches(batches)),
        projected.schema,
    )
    over_clause = f"OVER (PARTITION BY high, low, IF(first < {DOC_ORDER_SQL}, hash(doc_key), NULL))"
    order_bounds = {
        "first": f"min(first) {over_clause}",
        "last": f"max(last) {over_clause}",
    }
    return derive(combined, order_bounds).filter("first < last")


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= SPANS_PER_CHUNK:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _match_fingerprints(chunk: pa.RecordBatch) -> Columns:
    # The sort is stable, so spans with the same fingerprint and document stay adjacent and ordered.
    chunk = chunk.take(
        np.lexsort([chunk[name].to_numpy() for name in _FINGERPRINT_COLUMNS])
    )
    starts, ends, doc_orders = (
        chunk[name].to_numpy() for name in ("start", "end", "first")
    )
    is_group_start = ~_equals_previous_row(
        *(chunk[name].to_numpy() for name in _FINGERPRINT_COLUMNS)
    )
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    # Merge overlapping spans, or periodic text would emit the same fingerprint every few words.
    is_continuation = ~is_group_start & _equals_previous_row(
        doc_orders, chunk["doc_key"].field("content").to_numpy()
    )
    is_continuation[1:] &= (starts[:-1] <= starts[1:]) & (starts[1:] < ends[:-1])
    first_rows = np.flatnonzero(~is_continuation)
    return dict(zip(chunk.column_names, chunk.take(first_rows).columns)) | {
        "end": np.maximum.reduceat(ends, first_rows),
        "first": np.minimum.reduceat(doc_orders, group_starts)[group_ids[first_rows]],
        "last": np.maximum.reduceat(doc_orders, group_starts)[group_ids[first_rows]],
    }


def _equals_previous_row(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that equal the previous row in every column."""
    return np.r_[
        False, np.logical_and.reduce([column[1:] == column[:-1] for column in columns])
    ]
