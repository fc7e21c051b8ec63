"""Score document quality with an attention model over all of a document's passages.

The model is fitted on a bounded sample of labelled documents, with passage features extracted in
Spark. Scoring is map-side and reads only the text column.
"""

import logging
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, xxhash64

from labtrail.llm.attention import AttentionModel, Training
from labtrail.llm.blocks import TextBlock
from labtrail.llm.documents import matched
from labtrail.llm.passages import FEATURE_COUNT, PASSAGE_DTYPE, extract_passage_features
from labtrail.llm.workers import Columns, map_texts, text_column
from labtrail.storage.scratch import materialize, measure

ACCEPTANCE_THRESHOLD = 0.7
# Prior used when there are no training examples, so that no text is rejected without evidence.
_PRIOR_LOG_ODDS = 3.0

logger = logging.getLogger(__name__)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 8_000,
    max_passages: int = 200_000,
    max_doc_passages: int = 2_000,
    training_config: Training = Training(),
) -> AttentionModel:
    """Fit a quality model on `labels`, which has `doc_id` and a `quality` of 1 (good) or 0.

    Samples at most `max_docs` whole labelled documents, with at most `max_passages` passages in
    total and `max_doc_passages` per document. Other label values and null ids are ignored, and
    labels for the same id are averaged. If there are no training examples, a warning is logged and
    every text scores 0.95.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1))
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = measure(matched_labels.orderBy(xxhash64("doc_id")).limit(max_docs))
    labelled = matched(docs.select("doc_id", "text"), sampled_labels, "doc_id")
    examples = labelled.select(
        xxhash64("doc_id", "text").alias("draw"), "label", "text"
    )
    encoded = map_texts(examples, _encode, "passages long, features binary")
    encoded = materialize(
        encoded.filter(f"passages <= {max_doc_passages}").dropDuplicates(["draw"])
    )

    passage_counts = encoded.select("draw", "passages").orderBy("draw").take(max_docs)
    selected_keys = ", ".join(
        map(str, _select_within_budget(passage_counts, max_passages))
    )
    if not selected_keys:
        logger.warning(
            "No document has a usable quality label, so the classifier rejects none."
        )
        return AttentionModel.untrained(FEATURE_COUNT, training_config, _PRIOR_LOG_ODDS)
    sample = encoded.filter(f"draw IN ({selected_keys})").toArrow().sort_by("draw")
    doc_features = [
        np.frombuffer(features, PASSAGE_DTYPE)
        for features in sample["features"].to_pylist()
    ]
    return AttentionModel.fit(doc_features, sample["label"].to_numpy(), training_config)


def score_quality(
    docs: DataFrame, model: AttentionModel, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Return each row's `doc_id`, `score` in [0, 1], and `predicted` (1 if score >= `threshold`).

    `n_passages` is the passage count, `key_passage` is the zero-based index of the passage with the
    highest attention weight (the first on ties), and `key_attention` is that weight. A null or
    empty text is scored as one passage with no words, and long texts are not truncated. Null and
    duplicate ids pass through. Empty input returns no rows.
    """
    scored = docs.select(
        "doc_id", _prediction_column(docs.sparkSession, model).alias("verdict")
    )
    return scored.select(
        "doc_id",
        "verdict.score",
        (col("verdict.score") >= threshold).cast("int").alias("predicted"),
        "verdict.n_passages",
        "verdict.key_passage",
        "verdict.key_attention",
    )


def filter_by_quality(
    docs: DataFrame, model: AttentionModel, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Return the rows scoring at least `threshold`, with all input columns. Requires no shuffle."""
    return docs.filter(
        _prediction_column(docs.sparkSession, model)["score"] >= threshold
    )


def _encode(block: TextBlock) -> Columns:
    features, offsets = extract_passage_features(block)
    serialized = [
        doc_features.tobytes() for doc_features in np.split(features, offsets[1:-1])
    ]
    return {"passages": np.diff(offsets), "features": serialized}


def _select_within_budget(
    passage_counts: list[tuple[int, int]], budget: int
) -> Iterator[int]:
    """Greedily yield the keys of examples that fit the remaining passage budget, in input order."""
    for sample_key, num_passages in passage_counts:
        if num_passages <= budget:
            budget -= num_passages
            yield sample_key


def _prediction_column(spark: SparkSession, model: AttentionModel) -> Column:
    def predict(block: TextBlock) -> Columns:
        features, offsets = extract_passage_features(block)
        result = model.run(features, offsets)
        attention_by_doc = np.split(result.attention[:, 0], offsets[1:-1])
        return {
            "score": result.scores,
            "n_passages": np.diff(offsets),
            "key_passage": [weights.argmax() for weights in attention_by_doc],
            "key_attention": [weights.max() for weights in attention_by_doc],
        }

    schema = "score double, n_passages long, key_passage long, key_attention double"
    return text_column(spark, predict, schema)
