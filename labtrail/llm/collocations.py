"""Find collocations: phrases of strongly associated words, such as names and fixed expressions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from labtrail.llm.phrase_counts import count_phrases
from labtrail.operators.frames import union_all
from labtrail.operators.groups import SkewedGroups, lookup_join
from labtrail.operators.scans import POSITION
from labtrail.storage.scratch import LookupTable, MeasuredTable, materialize, measure

UNKNOWN_LANGUAGE = "und"
# The score of a phrase whose parts only occur together.
MAX_SCORE = 1_000_000


@dataclass(frozen=True)
class CollocationConfig:
    """Candidate phrase thresholds and the per-language result limit."""

    max_words: int = 3
    min_count: int = 10
    # Drop a phrase if one longer candidate covers at least this percentage of its occurrences.
    absorbed_percent: int = 50
    per_language: int = 2000


def find_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top-scoring phrases for each `lang`, with a 1-based `rank`.

    ASCII letters are lowercased. Words are split on spaces and tabs, and a phrase never crosses any
    of the `PHRASE_DELIMITERS`. `a` is the phrase count, including overlaps, and `n` is its
    language's word count. Each two-way split has part counts `l` and `r`, giving the exact `score`
    floor(10^6 a^2 / (l r)). The lowest-scoring split is used, or the earliest on a tie. Phrases
    with equal scores are ordered by `a` descending, then by their UTF-8 bytes.

    A null or empty text has no words. `lang` defaults to `und` if it is null or the column is
    missing. Ids are ignored, so duplicate rows are each counted. Empty input gives empty output.
    """
    if config.max_words < 2 or config.min_count < 1:
        raise ValueError("A phrase has at least two words and occurs at least once.")
    lang = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    texts = docs.select(coalesce(lang, lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    counts = count_phrases(texts, config.min_count, config.max_words)

    unigram_exprs = (
        "array(string(word)) AS words",
        "array(count) AS heads",
        "array(count) AS tails",
    )
    expanded = measure(counts.words.selectExpr("id", "lang", *unigram_exprs))
    candidates = []
    for phrases, longer_phrases in zip(counts.phrases, [*counts.phrases[1:], None]):
        expanded = measure(_expand_phrases(phrases, expanded))
        candidates.append(
            _score_phrases(
                _drop_subsumed_phrases(
                    expanded.rows, longer_phrases, config.absorbed_percent
                )
            )
        )

    scored_df = materialize(union_all(candidates))
    scored_df = scored_df.selectExpr("*", "-score AS weakness", "-a AS rarity")
    # `lang` has low cardinality, so distribute each language's ranking across many tasks.
    ordered = SkewedGroups(scored_df, ("lang",)).ordered(
        ["weakness", "rarity", "phrase"]
    )
    ranked_df = ordered.derive({"rank": POSITION}).rows
    top_df = ranked_df.filter(col("rank") <= config.per_language)
    top_df = lookup_join(top_df, counts.totals.for_join, ["lang"])
    return top_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _expand_phrases(phrases: DataFrame, shorter_phrases: MeasuredTable) -> DataFrame:
    """Look up each phrase's `lang`, `words`, prefix counts (`heads`) and suffix counts (`tails`)."""
    lookup = shorter_phrases.for_join
    right_exprs = ("element_at(words, -1) AS word", "tails")
    left_exprs = ("lang", "words", "heads")
    for join_key, exprs in (("right", right_exprs), ("left", left_exprs)):
        lookup_df = lookup.rows.selectExpr(f"id AS {join_key}", *exprs)
        phrases = lookup_join(
            phrases, LookupTable(lookup_df, lookup.is_broadcast), [join_key]
        ).drop(join_key)
    return phrases.selectExpr(
        "id",
        "lang",
        "array_append(words, word) AS words",
        "array_append(heads, count) AS heads",
        "array_append(tails, count) AS tails",
    )


def _drop_subsumed_phrases(
    phrases: DataFrame, longer_phrases: DataFrame | None, percent: int
) -> DataFrame:
    """Drop phrases with at least `percent` percent of their occurrences inside one longer phrase.

    Checking phrases one word longer is enough, since no phrase is more frequent than its parts.
    """
    if longer_phrases is None:
        return phrases
    subphrases = longer_phrases.selectExpr("explode(array(left, right)) AS id", "count")
    max_counts = measure(subphrases.groupBy("id").agg(F.max("count").alias("within")))
    not_subsumed = (
        f"within IS NULL OR 100 * within < {int(percent)} * element_at(heads, -1)"
    )
    return lookup_join(phrases, max_counts.for_join, ["id"]).filter(not_subsumed)


def _score_phrases(phrases: DataFrame) -> DataFrame:
    left_count = "heads[cut - 1]"
    right_count = "tails[size(words) - cut - 1]"
    to_decimal = "CAST({} AS DECIMAL(38))".format
    score = f"{to_decimal('a')} * a * {MAX_SCORE} DIV ({to_decimal(left_count)} * {right_count})"
    score_split = (
        f"cut -> struct({score} AS score, cut, {left_count} AS l, {right_count} AS r)"
    )
    min_split = f"inline(array(array_min(transform(sequence(1, size(words) - 1), {score_split}))))"
    counts_df = phrases.selectExpr("*", "element_at(heads, -1) AS a")
    return counts_df.selectExpr(
        "lang", "array_join(words, ' ') AS phrase", "a", min_split
    ).drop("cut")
