"""Predefined corpus reports, each taking a SparkSession and a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2, size

from labtrail.llm import bpe
from labtrail.llm.attention import AttentionModel
from labtrail.llm.chat import format_chats
from labtrail.llm.collocations import find_collocations
from labtrail.llm.documents import is_held_out
from labtrail.llm.exact_dedup import find_exact_duplicates
from labtrail.llm.language_model import fit_language_model, score_texts
from labtrail.llm.licenses import fit_license_model, scan_licenses
from labtrail.llm.near_dedup import find_near_duplicates
from labtrail.llm.packing import pack_documents
from labtrail.llm.quality_classifier import fit_quality_model, score_quality
from labtrail.llm.quality_rules import apply_quality_rules
from labtrail.llm.substring_dedup import remove_repeated_passages
from labtrail.llm.token_counts import count_tokens
from labtrail.llm.vocabularies import tokenizer_path
from labtrail.sources.folder import DataFolder

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
# Tokenizer file names, relative to TOKENIZER_DIR.
COUNTING_TOKENIZER = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
# (number of folds, fold held out of training) for each model.
QUALITY_HOLDOUT = (4, 2)
LANGUAGE_HOLDOUT = (10, 0)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents longer than a training sequence."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER)
    return count_tokens(_read_documents(spark, folder), tokenizer, SEQUENCE_TOKENS)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained copy."""
    return find_near_duplicates(_read_documents(spark, folder)).drop("doc_key")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document segment's position in the packed sequences and its token ids' CRC-32."""
    return pack_for_training(_read_documents(spark, folder), with_ids=False)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    docs = _read_documents(spark, folder)
    scores = score_quality(
        docs, train_quality_model(docs, DataFolder(spark, folder).table("labels"))
    )
    return _with_held_out(scores, QUALITY_HOLDOUT)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the license notices in each document."""
    docs = _read_documents(spark, folder)
    return scan_licenses(docs, fit_license_model(docs))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as ChatML after a minimum-cost repair of its roles."""
    return format_chats(DataFolder(spark, folder).table("conversations"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical up to whitespace, and identify the retained copy."""
    return find_exact_duplicates(_read_documents(spark, folder)).drop("doc_key")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded text."""
    encoded = bpe.round_trip(
        _read_documents(spark, folder), tokenizer_path(BYTE_TOKENIZER)
    )
    # to_json writes a single string, whereas a cast would allocate a string object for every id.
    ids_csv = expr("substring_index(substring(to_json(ids), 2), ']', 1)")
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the rules."""
    return apply_quality_rules(_read_documents(spark, folder))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained on 90% of the corpus."""
    docs = _read_documents(spark, folder)
    model = fit_language_model(docs.filter(~is_held_out(*LANGUAGE_HOLDOUT)))
    return _with_held_out(score_texts(docs, model), LANGUAGE_HOLDOUT)


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 bigrams and trigrams per language by association strength."""
    return find_collocations(_read_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's removed word count and text digest after substring deduplication."""
    deduped = remove_repeated_passages(_read_documents(spark, folder))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Train the quality classifier, excluding the labels of the held-out fold."""
    return fit_quality_model(docs, labels.filter(~is_held_out(*QUALITY_HOLDOUT)))


def pack_for_training(docs: DataFrame, with_ids: bool = True) -> DataFrame:
    """Run `pack_documents` with the default tokenizer and sequence length."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER)
    return pack_documents(
        docs, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS, with_ids=with_ids
    )


def _with_held_out(scores: DataFrame, holdout: tuple[int, int]) -> DataFrame:
    return scores.select(
        "doc_id", is_held_out(*holdout).alias("held_out"), *scores.columns[1:]
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return DataFolder(spark, folder).table("documents")
