"""Detect licence notices with a trained paragraph classifier and confirm them against templates.

A multinomial logistic regression over binary unigram and bigram features assigns each paragraph to
a licence family or to `UNKNOWN`. The `UNKNOWN` probability is calibrated by Platt scaling on fully
held-out phrasings. A paragraph is scored once for each family whose terms it contains, ignoring
negated clauses and n-grams used only by other families, so it can match several licences. A
prediction is confirmed if the paragraph has most of the n-grams of one of its family's templates.

Training uses Spark ML. Inference is one SQL expression over each text, with the model inlined as
literals, so it needs no shuffle and runs no Python on the executors.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, lit, min_by, pmod

from labtrail.functions.literals import (
    double_literal,
    json_literal,
    let,
    string_literal,
)
from labtrail.llm.license_templates import (
    NEGATION_PATTERN,
    FAMILIES,
    STOP_WORDS,
    HARD_NEGATIVES,
    PHRASINGS,
    LicenseFamily,
)
from labtrail.storage.scratch import materialize

UNKNOWN = "unknown"
# Minimum fraction of a template's n-grams that a paragraph must contain to confirm a prediction.
CONFIRMATION_THRESHOLD = 0.75

# A paragraph ends at a blank line or a line break after a sentence. Wrapped lines are not split.
_PARAGRAPHS = (
    r"split(coalesce(text, ''), r'\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))')"
)
_WORDS = r"split(lower({}), r'[^\p{{L}}\p{{N}}]+')"
_EXAMPLES_PER_CLASS = 240
# One-in-N rates for dropping words from an example and holding out phrasings for calibration.
_WORD_DROPOUT, _HELD_OUT = 10, 4
# The training set is small, so more tasks would only slow down the optimizer's many iterations.
_TRAINING_TASKS = 2


@dataclass(frozen=True)
class LicenseModel:
    """A fitted classifier whose size depends only on the templates. Class 0 is `UNKNOWN`."""

    classes: Sequence[str]
    # The n-grams of each template, grouped by class, and the full n-gram vocabulary.
    templates: Sequence[Sequence[Sequence[str]]]
    vocabulary: Sequence[str]
    # For each class, its distinguishing n-grams and the n-grams used only by other families.
    terms: Sequence[Sequence[str]]
    foreign: Sequence[Sequence[str]]
    # Per-class weights for each n-gram, and the slope and intercept of the calibration.
    weights: Sequence[Sequence[float]] = ()
    intercepts: Sequence[float] = ()
    calibration: tuple[float, float] = (1.0, 0.0)

    def ngrams(self, words: str) -> str:
        """Return SQL for the distinct in-vocabulary n-grams of an array of words."""
        # Every vocabulary bigram contains a vocabulary unigram, so only build bigrams around those.
        is_in_vocabulary = _is_in_sql(
            "word", (ngram for ngram in self.vocabulary if " " not in ngram)
        )
        candidate_ngrams = _ngrams_sql(words, is_in_vocabulary)
        return f"filter({candidate_ngrams}, ngram -> {_is_in_sql('ngram', self.vocabulary)})"

    def logits(self, ngrams: str) -> str:
        """Return SQL for the array of per-class logits."""
        weights_by_ngram = dict(zip(self.vocabulary, self.weights))
        weights = json_literal(weights_by_ngram, "map<string, array<double>>")
        add_weights = f"(sums, ngram) -> zip_with(sums, {weights}[ngram], (sum, weight) -> sum + weight)"
        return f"aggregate({ngrams}, {json_literal(self.intercepts, 'array<double>')}, {add_weights})"

    def family_total(self, logits: str) -> str:
        """Return SQL for the combined logit (log-sum-exp) of all licence families."""
        family_logits = f"slice({logits}, 2, {len(self.classes) - 1})"
        shifted_exp_sum = (
            f"aggregate({family_logits}, 0D, (sum, logit) -> sum + exp(logit - top))"
        )
        return let("top", f"array_max({family_logits})", f"top + ln({shifted_exp_sum})")

    def unknown_probability(self, logits: str) -> str:
        """Return SQL for the calibrated probability that a paragraph is not a known notice."""
        slope, intercept = map(double_literal, self.calibration)
        margin = f"{logits}[0] - {self.family_total(logits)}"
        return f"1 / (1 + exp(-{slope} * ({margin}) - {intercept}))"

    def similarity(self, ngrams: str, label: str | None = None) -> str:
        """Return SQL for the highest n-gram coverage of any template, optionally for one class."""
        templates = json_literal(self.templates, "array<array<array<string>>>")
        selected_templates = (
            f"{templates}[{label}]" if label else f"flatten({templates})"
        )
        coverage = f"size(array_intersect(template, {ngrams})) / size(template)"
        return f"coalesce(array_max(transform({selected_templates}, template -> {coverage})), 0D)"

    def named_classes(self, ngrams: str) -> str:
        """Return SQL for the indices of the classes that have a term in `ngrams`."""
        terms = json_literal(self.terms, "array<array<string>>")
        label_if_matched = (
            f"(terms, label) -> IF(arrays_overlap(terms, {ngrams}), label, 0)"
        )
        return f"array_remove(transform({terms}, {label_if_matched}), 0)"

    def finding(self, paragraph_index: str, ngrams: str) -> str:
        """Return SQL for a struct of a paragraph's scores for the family at index `label`."""
        family_ngrams = f"array_except({ngrams}, {json_literal(self.foreign, 'array<array<string>>')}[label])"
        logits = "logits"
        conditional_probability = f"exp({logits}[label] - {self.family_total(logits)})"
        fields = (
            f"'paragraph', {paragraph_index},"
            f" 'family', {json_literal(self.classes, 'array<string>')}[label],"
            f" 'probability', (1 - {self.unknown_probability(logits)}) * {conditional_probability},"
            f" 'template_share', {self.similarity(ngrams, 'label')}"
        )
        return let(logits, self.logits(family_ngrams), f"named_struct({fields})")


def fit_license_model(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = FAMILIES,
    sample_docs: int = 500,
    max_paragraphs: int = 3_000,
) -> LicenseModel:
    """Fit a classifier that separates notices of `families` from each other and prose in `docs`.

    Each family's examples are its phrasings with word dropout, half of them mixed with other prose.
    `UNKNOWN` examples are hard negatives plus at most `max_paragraphs` paragraphs that match no
    template, sampled from about `sample_docs` documents. The corpus may be empty.
    """
    spark = docs.sparkSession
    training_texts = [HARD_NEGATIVES] + [
        [phrasing.format(name) for name in names for phrasing in PHRASINGS]
        + [*notices] * 4
        for _, names, notices in families.values()
    ]
    template_texts = [(), *(names + notices for _, names, notices in families.values())]
    template_ngrams = _extract_template_ngrams(spark, template_texts)
    training_ngrams = _extract_template_ngrams(spark, training_texts)
    class_vocabularies = [
        {ngram for ngrams in group for ngram in ngrams} for group in training_ngrams
    ]
    terms = [(), *(family.terms for family in families.values())]
    other_family_ngrams = [
        sorted(set().union(*class_vocabularies[1:]) - class_vocabulary)
        for class_vocabulary in class_vocabularies
    ]
    vocabulary = sorted(set().union(*class_vocabularies))
    model = LicenseModel(
        [UNKNOWN, *families], template_ngrams, vocabulary, terms, other_family_ngrams
    )

    prose = materialize(_sample_prose(docs, model, sample_docs, max_paragraphs))
    examples = _augment_notices(
        spark, training_texts, template_texts, model, prose, max_paragraphs
    ).unionByName(
        prose.selectExpr(
            "0 AS label", "ngrams", "xxhash64(slot) AS draw", _held_out_sql("slot")
        )
    )
    sorted_examples = examples.repartition(
        _TRAINING_TASKS, "draw"
    ).sortWithinPartitions("draw")
    examples = materialize(sorted_examples).coalesce(_TRAINING_TASKS)
    return _calibrate_model(
        _fit_classifier(model, examples.filter("NOT held_out")),
        examples.filter("held_out"),
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_probability: float = 0.5
) -> DataFrame:
    """Classify every paragraph of each text and return one row per input row.

    `findings` lists each `paragraph` (0-based) and `family` that scores at least `min_probability`,
    with its `template_share`. `licenses` holds the confirmed families in alphabetical order.
    `license` is the most likely of them, with its `probability`; ties go to the earliest finding.

    Text with no confirmed notice, including null or empty text, is `UNKNOWN` with a null
    probability. Null and duplicate ids are preserved, and empty input returns no rows.
    """
    is_term = _is_in_sql("ngram", chain(*model.terms))
    has_term = f"exists({model.ngrams(_WORDS.format('paragraph'))}, ngram -> {is_term})"
    non_negated_ngrams = model.ngrams(
        _WORDS.format(
            f"regexp_replace(paragraph, {string_literal(NEGATION_PATTERN)}, '')"
        )
    )
    family_findings = f"transform({model.named_classes('said')}, label -> {model.finding('n', 'said')})"
    classify_paragraph = f"(paragraph, n) -> IF({has_term}, {let('said', non_negated_ngrams, family_findings)}, array())"
    all_findings = f"flatten(transform({_PARAGRAPHS}, {classify_paragraph}))"
    sort_key = "f -> named_struct('doubt', -f.probability, 'finding', f)"
    meets_threshold = f"f -> f.probability >= {double_literal(min_probability)}"
    return (
        docs.selectExpr(
            "doc_id", f"filter({all_findings}, {meets_threshold}) AS findings"
        )
        .selectExpr(
            "*",
            f"filter(findings, f -> f.template_share >= {CONFIRMATION_THRESHOLD}) AS sure",
        )
        .selectExpr("*", f"array_min(transform(sure, {sort_key})).finding AS best")
        .selectExpr(
            "doc_id",
            f"coalesce(best.family, '{UNKNOWN}') AS license",
            "best.probability",
            "array_sort(array_distinct(sure.family)) AS licenses",
            "findings",
        )
    )


def _extract_template_ngrams(
    spark: SparkSession, text_groups: Sequence[Sequence[str]]
) -> list[list[list[str]]]:
    """Extract the n-grams of each text in each group, using the same SQL as inference."""
    ngrams = _ngrams_sql(
        _WORDS.format("text"), f"NOT {_is_in_sql('word', ['', *sorted(STOP_WORDS)])}"
    )
    complete_ngrams = f"filter({ngrams}, ngram -> ngram = trim(ngram))"
    texts = json_literal(text_groups, "array<array<string>>")
    ngrams_by_group = (
        f"transform({texts}, texts -> transform(texts, text -> {complete_ngrams}))"
    )
    return spark.sql(f"SELECT {ngrams_by_group}").first()[0]


def _sample_prose(
    docs: DataFrame, model: LicenseModel, sample_docs: int, num_slots: int
) -> DataFrame:
    """Return the `ngrams` of sampled paragraphs that match no template, at most one per `slot`."""
    sample = docs.select("text").sample(
        min(1.0, sample_docs / max(docs.count(), 1)), seed=0
    )
    paragraphs = sample.selectExpr(f"explode({_PARAGRAPHS}) AS paragraph").selectExpr(
        "xxhash64(paragraph) AS draw",
        f"{model.ngrams(_WORDS.format('paragraph'))} AS ngrams",
    )
    sampled_paragraphs = paragraphs.groupBy(
        pmod("draw", lit(num_slots)).alias("slot")
    ).agg(min_by("ngrams", "draw").alias("ngrams"))
    return sampled_paragraphs.filter(
        f"{model.similarity('ngrams')} < {CONFIRMATION_THRESHOLD}"
    )


def _augment_notices(
    spark: SparkSession,
    training_texts: Sequence[Sequence[str]],
    template_texts: Sequence[Sequence[str]],
    model: LicenseModel,
    prose: DataFrame,
    num_slots: int,
) -> DataFrame:
    """Augment each class's texts, dropping variants that no longer match their family's templates.

    All variants of a text share the same `held_out` flag. `template_texts` are never held out.
    """
    class_texts = f"{json_literal(training_texts, 'array<array<string>>')}[label]"
    text = let("own", class_texts, "own[int(id % size(own))]")
    dropout_filter = f"(word, place) -> pmod(xxhash64(id, place), {_WORD_DROPOUT}) > 0"
    augmented = (
        spark.range(
            0, len(training_texts) * _EXAMPLES_PER_CLASS, numPartitions=_TRAINING_TASKS
        )
        .selectExpr("id", f"int(id DIV {_EXAMPLES_PER_CLASS}) AS label")
        .selectExpr(
            "label",
            f"{model.ngrams(f'filter({_WORDS.format(text)}, {dropout_filter})')} AS notice",
            "xxhash64(id, 'example') AS draw",
            f"NOT {_is_in_sql(text, chain(*template_texts))} AND {_held_out_sql(text)}",
            f"pmod(xxhash64(id), {2 * num_slots}) AS slot",
        )
        .filter(
            f"label = 0 OR {model.similarity('notice', 'label')} >= {CONFIRMATION_THRESHOLD}"
        )
    )
    return augmented.join(prose, "slot", "left").selectExpr(
        "label",
        "array_union(notice, coalesce(ngrams, array())) AS ngrams",
        "draw",
        "held_out",
    )


def _held_out_sql(value: str) -> str:
    return f"pmod(xxhash64({value}), {_HELD_OUT}) = 0 AS held_out"


def _fit_classifier(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    vectorizer = CountVectorizerModel.from_vocabulary(
        model.vocabulary, "ngrams", "features"
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40, tol=1e-4
    )
    classifier = estimator.fit(vectorizer.transform(examples))
    weights = classifier.coefficientMatrix.toArray().T.round(4).tolist()
    return replace(
        model, weights=weights, intercepts=classifier.interceptVector.toArray().tolist()
    )


def _calibrate_model(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    margin = let(
        "logits", model.logits("ngrams"), f"logits[0] - {model.family_total('logits')}"
    )
    margins = examples.select(
        expr("int(label = 0) AS label"),
        array_to_vector(array(expr(margin))).alias("features"),
    )
    calibrator = LogisticRegression(regParam=1e-3, maxIter=20, tol=1e-4).fit(margins)
    return replace(
        model, calibration=(float(calibrator.coefficients[0]), calibrator.intercept)
    )


def _ngrams_sql(words: str, predicate: str) -> str:
    """Return SQL for each `word` matching `predicate` and its bigrams, without duplicates."""
    word_ngrams = "word, get(words, place - 1) || ' ' || word, word || ' ' || get(words, place + 1)"
    ngrams_by_word = f"transform(words, (word, place) -> IF({predicate}, array({word_ngrams}), array()))"
    return let("words", words, f"array_distinct(flatten({ngrams_by_word}))")


def _is_in_sql(value: str, texts: Iterable[str]) -> str:
    return f"{value} IN ({', '.join(map(string_literal, texts))})"
