"""Pack tokenized documents into fixed-length training sequences with little padding.

Texts are tokenized once and split into pieces no longer than one sequence. `packing_plan` builds a
plan from the histogram of piece lengths, and each piece is assigned a slot by its rank among pieces
of the same length. Ranking shuffles only a few metadata columns per piece, not the token ids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
)

from labtrail.llm.packing_plan import Slot, plan_slots
from labtrail.llm.sieve import sift
from labtrail.llm.tokenizer_files import load_tokenizer
from labtrail.llm.vocabularies import ENCODING_BLOCK_BYTES, ID_TYPE, BroadcastEncoder
from labtrail.llm.workers import Blocks, Columns, map_blocks
from labtrail.operators.groups import number_rows
from labtrail.storage.scratch import (
    MeasuredTable,
    build_lookup_table,
    materialize,
    measure,
)

_MANIFEST_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PLACEMENT_COLUMNS = ("piece", "skipped", "length", "sequence_id", "offset")
# The `piece` id depends on partitioning, but only breaks ties between otherwise identical pieces.
_TIE_BREAK_COLUMNS = ("doc_id", "start", "doc_tokens", "ids_crc32", "piece")
# Half the bytes of 32-bit token ids are zero. Zstd compresses them away; the default codec doesn't.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    max_padding: float = 0.002,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of `capacity` tokens.

    A document is encoded as its token ids followed by `end_id`, `doc_tokens` in total. A piece
    covers `length` tokens from index `start`; `ids` stores them as little-endian uint32, with
    checksum `ids_crc32`. The piece is placed at `offset` in `sequence_id`, both zero-based and
    contiguous. Documents are split only if they exceed a sequence, or if padding would otherwise
    exceed the `max_padding` fraction by more than one sequence. If `with_ids` is false, only the
    manifest is returned, which avoids joining all token ids.

    A null or empty text is encoded as just `end_id`. Rows with null or duplicate ids are packed
    too. Pieces of equal length are ordered by id (nulls last), then by start and content, so the
    result is independent of partitioning. Empty input returns no rows.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "The capacity must be positive and the padding a share below 1."
        )
    encoder = load_tokenizer(docs.sparkSession, tokenizer_file)
    pieces = materialize(
        _split_into_pieces(docs, encoder, end_id, capacity), **_WRITE_OPTIONS
    )
    placements = _assign_slots(pieces.drop("ids"), capacity, max_padding)
    if with_ids:
        return _with_ids(pieces, measure(placements.select(*_PLACEMENT_COLUMNS)))
    placements = materialize(placements)
    unsplit_manifest = placements.filter("length = piece_length").select(
        *_MANIFEST_COLUMNS
    )
    splits = measure(
        placements.filter("length < piece_length").select(*_PLACEMENT_COLUMNS)
    )
    if not splits.count:
        return unsplit_manifest
    return unsplit_manifest.union(
        _with_ids(sift(pieces, splits, "piece").likely, splits).drop("ids")
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, capacity: int = 4096
) -> DataFrame:
    """Return one row per `sequence_id`, with padded `ids` and its pieces' `doc_ids` and `lengths`.

    A sequence is padded to `capacity` unless its length is already a power of two.
    """
    sorted_pieces = array_sort(
        collect_list(struct("offset", "length", "doc_id", "ids"))
    )
    concatenated_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array([pad_id], ID_TYPE).tobytes())
    target_bytes = expr(
        f"int(IF(bit_count(filled) = 1, filled, {capacity}) * {ID_TYPE.itemsize})"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("filled"))
        .select(
            "sequence_id",
            rpad(concatenated_ids, target_bytes, padding).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _split_into_pieces(
    docs: DataFrame, encoder: BroadcastEncoder, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into pieces of `capacity` tokens plus a remainder."""

    def tokenize_and_split(blocks: Blocks) -> Iterator[Columns]:
        for block, batch in blocks:
            ids, offsets = encoder.get().encode(block)
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            doc_indices = np.repeat(np.arange(len(block)), -(-doc_lengths // capacity))
            starts = (
                np.arange(len(doc_indices)) - np.searchsorted(doc_indices, doc_indices)
            ) * capacity
            lengths = np.minimum(doc_lengths[doc_indices] - starts, capacity)
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "piece_length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": [
                    piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])
                ],
            }

    texts = docs.select(col("doc_id").cast("long"), "text")
    schema = "doc_id long, start long, piece_length long, doc_tokens long, ids binary"
    pieces = map_blocks(texts, tokenize_and_split, schema, ENCODING_BLOCK_BYTES)
    return pieces.withColumns(
        {"ids_crc32": crc32("ids"), "piece": monotonically_increasing_id()}
    )


def _assign_slots(pieces: DataFrame, capacity: int, max_padding: float) -> DataFrame:
    """Assign a sequence and offset to each piece, or to each segment if the piece is split."""
    # Safe to collect: the histogram has at most `capacity` rows.
    histogram = dict(sorted(pieces.groupBy("piece_length").count().collect()))
    slots = _build_slot_table(
        pieces.sparkSession, plan_slots(histogram, capacity, max_padding)
    )
    max_count = max(histogram.values(), default=0)
    numbered = number_rows(
        pieces, _TIE_BREAK_COLUMNS, "number", ["piece_length"], at_most=max_count
    )
    joined = numbered.withColumn("rank", col("number") - 1).join(slots, "piece_length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        *pieces.columns,
        "skipped",
        "length",
        "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )


def _with_ids(pieces: DataFrame, placements: MeasuredTable) -> DataFrame:
    """Return the manifest rows for `placements`, each with its slice of the piece's token ids."""
    id_bytes = ID_TYPE.itemsize
    ids_slice = expr(
        f"substring(ids, int({id_bytes} * skipped + 1), int({id_bytes} * length))"
    )
    return (
        pieces.join(placements.for_join.rows, "piece")
        .withColumns({"start": col("start") + col("skipped"), "ids": ids_slice})
        .withColumn("ids_crc32", crc32("ids"))
        .select(*_MANIFEST_COLUMNS, "ids")
    )


def _build_slot_table(spark: SparkSession, slots: list[Slot]) -> DataFrame:
    """Convert the plan to a lookup table, broadcast if its measured size is small enough."""
    columns = np.array(slots, np.int64).reshape(-1, len(Slot._fields)).T
    return build_lookup_table(
        spark.createDataFrame(pa.table(dict(zip(Slot._fields, columns))))
    ).rows
