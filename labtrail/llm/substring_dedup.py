"""Deduplicate long passages, keeping each only in the first document that contains it.

Texts are parsed by `recompression`, then three passes find fingerprints shared across documents:

1. Match symbols at least one window long. A symbol found in an earlier document is removed whole,
   which resolves exact copies and the interior of long duplicates with a few rows each.
2. Match the anchors of the remaining windows. A window is unique if no other document has its
   anchor.
3. Match the fingerprints of the remaining candidate windows, to find exact duplicate boundaries.

Each pass shuffles fingerprints once, and `shared_names` limits skew however common one of them is.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from labtrail.functions.literals import let
from labtrail.llm import recompression
from labtrail.llm.blocks import Spans, to_list_array, lengths_to_offsets
from labtrail.llm.documents import sparse_left_join, document_key, sparse_inner_join
from labtrail.llm.shared_names import DOC_ORDER_SQL, find_shared_spans
from labtrail.llm.workers import Blocks, Columns, map_blocks
from labtrail.storage.scratch import (
    MeasuredTable,
    materialize,
    measure,
    materialize_result,
    temporary_shuffles,
)

WINDOW_WORDS = 50
# All levels of a parse together use about 300 bytes per word.
PART_WORDS = 2**18

# Word spans within a text, each with both halves of a fingerprint. An anchor needs only one half.
_FINGERPRINT_SPANS_TYPE = "array<struct<start: int, end: int, high: long, low: long>>"
_ANCHOR_SPANS_TYPE = "array<struct<start: int, end: int, high: long>>"
# Hashes are too high-cardinality for dictionary encoding, and readers buffer a whole row group.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 * 2**20),
}


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, part_words: int = PART_WORDS
) -> DataFrame:
    """Return `n_words`, `n_removed`, the `removed` spans and deduplicated `text` per input row.

    Words are split on ASCII whitespace. A word is removed if it is within `window` consecutive
    words that also occur in a document with a smaller id, even if they are removed there too.
    Repeats within one document are kept. Spans are zero-based word ranges [`start`, `end`). The
    remaining words are joined with single spaces.

    A null or empty text has no words. Rows with equal ids, including duplicate rows, are not
    deduplicated against each other, and null ids sort last. Empty input returns no rows.
    Very long texts are parsed in overlapping parts of `part_words`, which doesn't affect results.
    """
    if min(window, part_words) < 1:
        raise ValueError("A window and a part have at least one word.")
    spark = docs.sparkSession
    texts = docs.select(document_key().alias("doc_key"), "text")
    with temporary_shuffles(spark):
        duplicates = measure(
            materialize_result(
                spark, partial(_find_duplicate_spans, texts, window, part_words)
            )
        )
    removed_field = "removed array<struct<start: int, end: int>>"
    schema = f"doc_id long, n_words long, n_removed long, {removed_field}, text binary"
    deduped = map_blocks(
        sparse_left_join(texts, duplicates, "doc_key"), _remove_spans, schema
    )
    return deduped.withColumn("text", col("text").cast("string"))


def _find_duplicate_spans(texts: DataFrame, window: int, part_words: int) -> DataFrame:
    """Return the `spans` of each `doc_key` that also occur in an earlier document."""
    parse_fn = partial(_parse_parts, window=window, part_words=part_words)
    parsed = map_blocks(
        texts,
        parse_fn,
        _schema_with_doc_key(
            texts, f"long {_FINGERPRINT_SPANS_TYPE}, anchors {_ANCHOR_SPANS_TYPE}"
        ),
    )
    parsed = materialize(parsed, **_PARQUET_OPTIONS)
    dup_symbols = _outermost_symbols(
        _find_later_occurrences(parsed.selectExpr("doc_key", "inline(long)"))
    )

    # A window's first occurrence is never inside a duplicate symbol, so it is never filtered out.
    first = "get(anchors, 0)"
    last = "try_element_at(anchors, -1)"
    overlapping = (
        f"filter(spans, span -> span.end > {first}.start AND span.start < {last}.end)"
    )
    is_covered = "exists(near, span -> span.start <= each.start AND each.end <= span.end) IS TRUE"
    uncovered = let("near", overlapping, f"filter(anchors, each -> NOT ({is_covered}))")
    anchors = sparse_left_join(parsed.drop("long"), dup_symbols, "doc_key")
    candidates = find_shared_spans(
        anchors.selectExpr("doc_key", f"inline({uncovered})", "0L AS low")
    )
    candidates = measure(_merge_spans(candidates, overlap=window - 1))

    fingerprint_fn = partial(_fingerprint_span_windows, window=window)
    windows_field = f"windows {_FINGERPRINT_SPANS_TYPE}"
    fingerprints = map_blocks(
        sparse_inner_join(texts, candidates, "doc_key"),
        fingerprint_fn,
        _schema_with_doc_key(texts, windows_field),
    )
    fingerprints = materialize(fingerprints, **_PARQUET_OPTIONS).selectExpr(
        "doc_key", "inline(windows)"
    )
    dup_windows = _find_later_occurrences(fingerprints)
    return _merge_spans(
        dup_windows.union(dup_symbols.rows.selectExpr("doc_key", "inline(spans)")),
        overlap=0,
    )


def _schema_with_doc_key(texts: DataFrame, fields: str) -> str:
    return f"doc_key {texts.schema['doc_key'].dataType.simpleString()}, {fields}"


def _find_later_occurrences(spans: DataFrame) -> DataFrame:
    return (
        find_shared_spans(spans)
        .filter(f"first < {DOC_ORDER_SQL}")
        .select("doc_key", "start", "end")
    )


def _outermost_symbols(symbols: DataFrame) -> MeasuredTable:
    """Return the outermost symbols by merging overlaps, since symbols are nested or disjoint."""
    return measure(_merge_spans(symbols, overlap=1))


def _merge_spans(spans: DataFrame, overlap: int) -> DataFrame:
    """Collect each document's `spans`, merging those that overlap by at least `overlap` words."""
    window_spec = "PARTITION BY doc_key ORDER BY start, end DESC ROWS BETWEEN UNBOUNDED PRECEDING AND"
    prev_max_end = f"max(end) OVER ({window_spec} 1 PRECEDING) AS reach"
    is_span_start = f"reach IS NULL OR start > reach - {overlap}"
    span_starts = f"sort_array(collect_list(IF({is_span_start}, struct(start, reach), NULL))) AS openings"
    grouped = spans.selectExpr("doc_key", "start", "end", prev_max_end).groupBy(
        "doc_key"
    )
    merged_span = (
        "struct(each.start, coalesce(get(openings, place + 1).reach, last_end) AS end)"
    )
    return grouped.agg(expr(span_starts), F.max("end").alias("last_end")).selectExpr(
        "doc_key", f"transform(openings, (each, place) -> {merged_span}) AS spans"
    )


def _parse_parts(blocks: Blocks, window: int, part_words: int) -> Iterator[Columns]:
    """Parse blocks in parts, emitting a row per text and part. Each window is in only one part."""
    for block, batch in blocks:
        words = block.words()
        for offset in range(0, len(words), part_words):
            part = words[offset : offset + part_words + window - 1]
            levels = list(recompression.build_parse_levels(part.hashes(), part.offsets))
            starts, ends, high, low = _find_long_symbols(levels, window, part_words)
            long_symbols = _to_text_spans(
                words, offset + starts, offset + ends, high=high, low=low
            )
            starts, ends, high = _find_anchor_spans(part, levels, window)
            anchors = _to_text_spans(words, offset + starts, offset + ends, high=high)
            columns = {
                "doc_key": batch["doc_key"],
                "long": long_symbols,
                "anchors": anchors,
            }
            yield {
                name: values.filter(part.per_text >= window)
                for name, values in columns.items()
            }


def _find_long_symbols(
    levels: list[recompression.ParseLevel], window: int, max_end: int
) -> list[np.ndarray]:
    """Return the starts, ends and fingerprint halves of symbols at least `window` words long.

    Symbols ending after `max_end` are skipped, as they could partially overlap the next part's.
    """
    long_symbols = []
    for level in levels:
        merged = level.new
        ends = level.edges[merged + 1]
        merged = merged[(ends - level.edges[merged] >= window) & (ends <= max_end)]
        long_symbols.append(
            (
                level.edges[merged],
                level.edges[merged + 1],
                *level.names[:, merged].view(np.int64),
            )
        )
    columns = list(map(np.concatenate, zip(*long_symbols)))
    order = np.argsort(columns[0])
    return [values[order] for values in columns]


def _find_anchor_spans(
    words: Spans, levels: list[recompression.ParseLevel], window: int
) -> list[np.ndarray]:
    """Return the start, end and anchor of each run of consecutive windows that share an anchor."""
    positions = _concat_ranges(words.offsets[:-1], words.offsets[1:] - window + 1)
    anchors = recompression.compute_anchors(levels, window)[positions].view(np.int64)
    is_first = np.diff(words.owners[positions], prepend=-1) > 0
    is_first[1:] |= anchors[1:] != anchors[:-1]
    return [
        positions[is_first],
        positions[np.roll(is_first, -1)] + window,
        anchors[is_first],
    ]


def _fingerprint_span_windows(blocks: Blocks, window: int) -> Iterator[Columns]:
    """Yield all `windows` within each text's `spans`, with their fingerprints."""
    for block, batch in blocks:
        words = block.words()
        starts, ends = _to_block_spans(words, batch["spans"])
        positions = _concat_ranges(starts, ends)
        offsets = lengths_to_offsets(ends - starts)
        window_starts = _concat_ranges(offsets[:-1], offsets[1:] - window + 1)
        fingerprints = recompression.fingerprint_windows(
            words[positions].hashes(), window_starts, window
        )
        high, low = fingerprints.view(np.int64)
        windows = _to_text_spans(
            words,
            positions[window_starts],
            positions[window_starts] + window,
            high=high,
            low=low,
        )
        yield {"doc_key": batch["doc_key"], "windows": windows}


def _remove_spans(blocks: Blocks) -> Iterator[Columns]:
    for block, batch in blocks:
        words = block.words()
        keep_mask = np.ones(len(words), bool)
        keep_mask[_concat_ranges(*_to_block_spans(words, batch["spans"]))] = False
        kept_words = words[keep_mask]
        space = pa.scalar(b" ", pa.large_binary())
        yield {
            "doc_id": batch["doc_key"].field("doc_id"),
            "n_words": words.per_text,
            "n_removed": words.per_text - kept_words.per_text,
            "removed": _to_text_spans(words, *_to_block_spans(words, batch["spans"])),
            "text": pc.binary_join(
                to_list_array(kept_words.to_arrow(), kept_words.offsets), space
            ),
        }


def _concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges [start, end)."""
    lengths = np.maximum(ends - starts, 0)
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _to_text_spans(
    words: Spans, starts: np.ndarray, ends: np.ndarray, **fields
) -> pa.ListArray:
    """Convert block-relative word spans, sorted by start, to one text-relative list per text."""
    offsets = np.searchsorted(starts, words.offsets)
    text_offsets = np.repeat(words.offsets[:-1], np.diff(offsets))
    bounds = [
        (positions - text_offsets).astype(np.int32) for positions in (starts, ends)
    ]
    spans = pa.StructArray.from_arrays(
        [*bounds, *fields.values()], ["start", "end", *fields]
    )
    return to_list_array(spans, offsets)


def _to_block_spans(words: Spans, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Invert `_to_text_spans`, treating null lists as empty."""
    text_offsets = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, ends = (
        text_offsets + field.to_numpy() for field in spans.flatten().flatten()
    )
    return starts, ends
