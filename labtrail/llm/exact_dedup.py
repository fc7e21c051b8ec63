"""Exact deduplication using composable polynomial fingerprints, verified byte for byte.

The fingerprint of the bytes b[0], b[1], ... is the sum of b[i] * BASE**i modulo a prime. Each chunk
contributes its own fingerprint multiplied by BASE**(its byte offset). This lets separate tasks hash
the chunks of a very large document, and a regular aggregation sum the results.

Only documents with the same length and fingerprint are read again. Their chunks are aggregated on
the raw bytes, so each task shuffles one copy of a chunk regardless of how many it reads.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    struct,
)

from labtrail.llm.documents import (
    document_key,
    sparse_inner_join,
    filter_kept_documents,
    matched,
    with_group_representatives,
)
from labtrail.llm.workers import Blocks, Columns, map_blocks
from labtrail.operators.groups import lookup_join
from labtrail.storage.scratch import (
    MeasuredTable,
    materialize,
    measure,
    materialize_result,
)

_HASH_BASE = 0x1B873593CC9E2D51
# Split powers into low and high halves so their dot products with a chunk's bytes fit in 64 bits.
_HALF_BITS = 31
_MAX_CHUNK_BYTES = 2**23


@dataclass(frozen=True)
class FingerprintConfig:
    """Chunk size and hash modulus. Both affect performance only, never which texts match."""

    chunk_bytes: int = 2**16
    modulus: int = 2**61 - 1

    def __post_init__(self) -> None:
        if not (
            0 < self.chunk_bytes <= _MAX_CHUNK_BYTES
            and 1 < self.modulus <= 4**_HALF_BITS
        ):
            raise ValueError("The chunk size or the modulus is out of range.")

    def term(self, chunk: bytes, byte_offset: int) -> int:
        """Return a chunk's contribution to its document's fingerprint."""
        values = np.frombuffer(chunk, np.uint8).astype(np.int64)
        low, high = (
            int(values @ half[: len(values)]) for half in _compute_base_powers(self)
        )
        return (
            ((high << _HALF_BITS) + low)
            * pow(_HASH_BASE, byte_offset, self.modulus)
            % self.modulus
        )


def normalise_whitespace(text: str | Column) -> Column:
    """Collapse ASCII whitespace to single spaces and return UTF-8 bytes. Null becomes empty."""
    # Skip single spaces, since those no-op replacements would dominate the cost.
    pattern = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
    return regexp_replace(coalesce(text, lit("")), pattern, " ").cast("binary")


def find_exact_duplicates(
    docs: DataFrame, method: FingerprintConfig = FingerprintConfig()
) -> DataFrame:
    """Return each input row's duplicate group, comparing texts after `normalise_whitespace`.

    The columns are `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the normalised
    text, for manifests) and `doc_key`. Exactly one row per group is kept: the one with the smallest
    id, with nulls last. Identical rows are counted individually, and only one of them is kept.
    Null and empty texts match each other but not whitespace. Empty input returns no rows.
    """
    texts = docs.select("doc_id", "text")
    return materialize_result(
        docs.sparkSession, lambda: _group_duplicates(texts, method)
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, with all their original columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def _group_duplicates(texts: DataFrame, method: FingerprintConfig) -> DataFrame:
    fingerprints = materialize(_compute_fingerprints(texts, method))
    candidate_groups = measure(
        fingerprints.groupBy("n_bytes", "fingerprint")
        .agg(F.min("row").alias("candidate"), count("*").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    tagged_docs = materialize(
        lookup_join(fingerprints, candidate_groups.for_join, ["n_bytes", "fingerprint"])
    )
    return with_group_representatives(
        _verify_candidates(texts, tagged_docs, method)
    ).select(
        "doc_key.doc_id", "keep_id", "group_size", "kept", "text_sha256", "doc_key"
    )


def _compute_fingerprints(texts: DataFrame, method: FingerprintConfig) -> DataFrame:
    """Return `doc_key`, `n_bytes`, `fingerprint`, `text_sha256` and a unique `row` id per row."""

    def compute_terms(blocks: Blocks) -> Iterator[Columns]:
        for block, batch in blocks:
            terms = list(map(method.term, block.texts, batch["place"].to_pylist()))
            yield {name: batch[name] for name in batch.schema.names} | {"term": terms}

    def hash_chunks(chunks: DataFrame) -> DataFrame:
        schema = chunks.drop("text").withColumn("term", lit(None).cast("long")).schema
        return map_blocks(chunks, compute_terms, schema)

    is_long = coalesce(octet_length("text"), lit(0)) > method.chunk_bytes
    short_doc_hashes = hash_chunks(
        _with_length_and_hash(texts.filter(~is_long)).withColumn("place", lit(0))
    )
    long_doc_chunks = _split_into_chunks(
        _with_length_and_hash(texts.filter(is_long)), method
    ).repartition(_get_shuffle_partitions(texts))
    # Identical rows share a key. Sum their terms once and count the copies by their first chunks.
    doc_columns = ("doc_key", "n_bytes", "text_sha256")
    term_sum = F.sum(col("term").cast("decimal(38, 0)")) % method.modulus
    long_doc_hashes = (
        hash_chunks(long_doc_chunks)
        .groupBy(*doc_columns, "place", "term")
        .count()
        .groupBy(*doc_columns)
        .agg(
            term_sum.cast("long").alias("term"),
            F.max("count").cast("int").alias("copies"),
        )
        .select(*doc_columns, explode(array_repeat("term", "copies")).alias("term"))
    )
    fingerprints = (
        short_doc_hashes.select(*long_doc_hashes.columns)
        .union(long_doc_hashes)
        .withColumnRenamed("term", "fingerprint")
    )
    return fingerprints.withColumn("row", monotonically_increasing_id())


def _verify_candidates(
    texts: DataFrame, tagged_docs: DataFrame, method: FingerprintConfig
) -> DataFrame:
    """Compare rows that share a `candidate` id and assign identical texts to the same `group`."""
    candidates = (
        tagged_docs.filter("candidate IS NOT NULL")
        .select("doc_key", "candidate")
        .distinct()
    )
    keyed_texts = texts.select(document_key().alias("doc_key"), "text")
    candidate_texts = sparse_inner_join(keyed_texts, measure(candidates), "doc_key")
    chunks = _split_into_chunks(
        candidate_texts.withColumn("text", normalise_whitespace("text")), method
    )
    versions = chunks.select("candidate", "place", "text").distinct()
    mismatches = measure(
        versions.groupBy("candidate", "place").count().filter("count > 1")
    )
    group_id = coalesce("candidate", "row")
    if not mismatches.count:
        return tagged_docs.withColumn("group", group_id)
    docs_with_versions = lookup_join(
        tagged_docs, _find_chunk_versions(chunks, mismatches).for_join, ["doc_key"]
    )
    return materialize(
        docs_with_versions.withColumn("group", struct(group_id, "versions"))
    )


def _find_chunk_versions(chunks: DataFrame, mismatches: MeasuredTable) -> MeasuredTable:
    """Return the version ids of the mismatched chunks in each document with a hash collision."""
    join_keys = ["candidate", "place", "text"]
    mismatched_chunks = materialize(matched(chunks, mismatches, "candidate", "place"))
    versions = mismatched_chunks.select(*join_keys).distinct()
    version_lookup = measure(
        versions.withColumn("version", monotonically_increasing_id())
    )
    version_ids = array_sort(collect_set("version")).alias("versions")
    return measure(
        lookup_join(mismatched_chunks, version_lookup.for_join, join_keys)
        .groupBy("doc_key")
        .agg(version_ids)
    )


def _with_length_and_hash(texts: DataFrame) -> DataFrame:
    normalised = texts.select(
        document_key().alias("doc_key"), normalise_whitespace("text").alias("text")
    )
    return normalised.withColumns(
        {"n_bytes": length("text"), "text_sha256": sha2("text", 256)}
    )


def _split_into_chunks(df: DataFrame, method: FingerprintConfig) -> DataFrame:
    """Explode the bytes in `text` into one row per chunk, with its byte offset in `place`."""
    chunk_size = method.chunk_bytes
    offsets_sql = f"sequence(0, greatest(length(text) - 1, 0), {chunk_size})"
    chunk_sql = f"named_struct('place', place, 'text', substring(text, place + 1, {chunk_size}))"
    chunks = expr(f"inline(transform({offsets_sql}, place -> {chunk_sql}))")
    return df.select(*df.drop("text").columns, chunks)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@lru_cache(maxsize=1)
def _compute_base_powers(method: FingerprintConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return the low and high halves of the base powers needed to hash one chunk."""
    factors = repeat(_HASH_BASE, method.chunk_bytes - 1)
    powers = accumulate(
        factors, lambda power, base: power * base % method.modulus, initial=1
    )
    powers = np.fromiter(powers, np.int64)
    return powers & (2**_HALF_BITS - 1), powers >> _HALF_BITS
