"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last filter rows and preserve the input schema. Text is never truncated, regardless of length,
and every stage accepts an empty DataFrame.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from labtrail.llm.exact_dedup import drop_exact_duplicates
from labtrail.llm.near_dedup import drop_near_duplicates
from labtrail.llm.quality_classifier import filter_by_quality
from labtrail.llm.quality_rules import filter_by_rules
from labtrail.llm.queries import pack_for_training, train_quality_model
from labtrail.sources.folder import DataFolder
from labtrail.storage.scratch import materialize_result


def filter_by_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train the quality classifier on the `labels` table and keep the documents it accepts.

    Null or empty text is scored as a passage with no words, and duplicate rows get the same result.
    If there are no usable labels, all rows are kept and a warning is logged.
    """
    return filter_by_quality(
        docs, train_quality_model(docs, DataFolder(spark, sf_dir).table("labels"))
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop very short or repetitive documents, and sources where most documents fail the rules.

    Null or empty text counts as too short, and duplicate rows get the same result.
    """
    return filter_by_rules(docs)


def deduplicate_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are reduced to one.
    """
    return drop_exact_duplicates(docs)


def deduplicate_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null, empty and blank texts form one cluster. Null ids and identical rows are handled as in
    `deduplicate_exact`.
    """
    return drop_near_duplicates(docs)


def tokenize_and_pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence.

    Every row is packed; null or empty text yields only the EOS token. Length ties are broken by id.
    """
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", filter_by_quality_classifier),
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", deduplicate_exact),
    ("near_dedup", deduplicate_near),
    ("packing", tokenize_and_pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor only requires rerunning that executor's tasks.
    """
    docs = DataFolder(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
