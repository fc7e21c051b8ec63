import pytest
from pyspark.sql.functions import expr

from labtrail.llm.documents import (
    document_key,
    sparse_inner_join,
    filter_kept_documents,
)
from labtrail.llm.sieve import sift
from labtrail.storage.scratch import BROADCAST_CONFIG_KEY, materialize, measure
from tests.llm import corpus
from tests.support import get_physical_plan, settings

ROWS, FILTER_BYTES = 200_000, 2**13


@pytest.mark.parametrize("step, most_mistaken", [(50, 0.01), (20, 0.08), (7, 0.4)])
def test_filter_has_no_false_negatives_and_bounded_false_positive_rate(
    spark, step, most_mistaken
):
    key_table = measure(spark.range(0, ROWS, step))
    with settings(spark, {BROADCAST_CONFIG_KEY: str(FILTER_BYTES)}):
        candidates_df, unmatched_df = sift(
            spark.range(ROWS).selectExpr("int(id) AS id"), key_table, "id"
        )
    assert candidates_df.filter(f"id % {step} = 0").count() == key_table.count
    assert candidates_df.count() + unmatched_df.count() == ROWS
    assert candidates_df.count() - key_table.count < most_mistaken * (
        ROWS - key_table.count
    )
    assert "hashpartitioning" not in get_physical_plan(
        candidates_df
    ) + get_physical_plan(unmatched_df)


@pytest.mark.parametrize("keys", [0, 10, ROWS])
def test_skips_filter_for_very_few_or_very_many_keys(spark, keys):
    with settings(spark, {BROADCAST_CONFIG_KEY: str(FILTER_BYTES)}):
        candidates_df, unmatched_df = sift(
            spark.range(100), measure(spark.range(keys)), "id"
        )
    assert (candidates_df.count(), unmatched_df.count()) == (100, 0)
    assert "Join" not in get_physical_plan(candidates_df)


def test_each_edge_case_row_appears_in_exactly_one_output(
    spark, odd_docs, nothing_is_small
):
    candidates_df, unmatched_df = sift(
        odd_docs, measure(spark.range(0, 60, 5).toDF("doc_id")), "doc_id"
    )
    assert candidates_df.dtypes == unmatched_df.dtypes == odd_docs.dtypes
    assert corpus.sort_rows(
        candidates_df.union(unmatched_df).collect()
    ) == corpus.sort_rows(odd_docs.collect())


def test_sparse_join_and_document_filter_match_where_clause(odd_docs, nothing_is_small):
    is_selected = expr("coalesce(doc_id % 2 = 0, true)")
    keyed_df = odd_docs.select(document_key().alias("doc_key"), "doc_id", "text")
    keep_flags_df = materialize(keyed_df.select("doc_key", is_selected.alias("kept")))
    expected = corpus.sort_rows(odd_docs.filter(is_selected).collect())
    assert (
        corpus.sort_rows(filter_kept_documents(odd_docs, keep_flags_df).collect())
        == expected
    )
    joined_df = sparse_inner_join(
        keyed_df, measure(keep_flags_df.filter("kept").distinct()), "doc_key"
    )
    assert corpus.sort_rows(joined_df.select("doc_id", "text").collect()) == [
        r[:2] for r in expected
    ]
