import pytest

import corpus_pipeline
from labtrail.storage.scratch import materialize
from tests.llm import corpus
from tests.llm.test_near_dedup import apply_random_edits
from tests.llm.test_packing import assert_valid_manifest

CLEAN_DOCS = {
    doc_id: corpus.generate_text(doc_id, 20 + 7 * doc_id) for doc_id in range(80)
}
CLEAN_DOCS |= {80: corpus.generate_text(80, 30_000), None: corpus.generate_text(81)}
# Documents each stage should remove. The quality classifier's texts are deliberately corrupted.
BAD_DOCS_BY_STAGE = {
    "quality_classifier": {
        doc_id: corpus.generate_text(doc_id).replace(" ", "## ")
        for doc_id in range(100, 140)
    },
    "quality_rules": {
        doc_id: corpus.generate_text(doc_id, 9) for doc_id in range(200, 210)
    }
    | {210: "", 211: None},
    "exact_dedup": {300: CLEAN_DOCS[30].replace(" ", "  "), 31: CLEAN_DOCS[31]},
    "near_dedup": {
        400: apply_random_edits(CLEAN_DOCS[70], 2, seed=0),
        401: CLEAN_DOCS[71] + " ka lo",
    },
}


def write_data_folder(spark, data_dir, rows):
    corpus.with_conflicting_columns(corpus.make_documents(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id not in BAD_DOCS_BY_STAGE["quality_classifier"]))
        for doc_id, _ in rows
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_stages_drop_expected_documents_and_pack_the_rest(spark, tmp_path):
    rows = [
        *CLEAN_DOCS.items(),
        *(row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs.items()),
    ]
    data_dir = write_data_folder(spark, tmp_path, rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(BAD_DOCS_BY_STAGE)
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, data_dir))
        for row in BAD_DOCS_BY_STAGE[name].items():
            rows.remove(row)
        assert filtered_df.dtypes == docs.dtypes
        assert corpus.sort_rows(
            row[:2] for row in filtered_df.collect()
        ) == corpus.sort_rows(rows), name
        docs = filtered_df
    pieces = pack_stage(spark, docs, data_dir).fillna({"doc_id": -1}).collect()
    assert_valid_manifest(
        pieces,
        {-1 if doc_id is None else doc_id: text for doc_id, text in CLEAN_DOCS.items()},
    )


@pytest.mark.slow
def test_end_to_end_run_packs_only_clean_documents(spark, tmp_path):
    clean_docs = {doc_id: CLEAN_DOCS[doc_id] for doc_id in range(80)}
    rows = [
        *clean_docs.items(),
        *(row for bad_docs in BAD_DOCS_BY_STAGE.values() for row in bad_docs.items()),
    ]
    pieces_df = corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, rows))
    assert_valid_manifest(pieces_df.collect(), clean_docs)


def test_dedup_and_packing_stages_handle_null_and_blank_texts(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, None),
        (4, CLEAN_DOCS[4]),
        (4, CLEAN_DOCS[4]),
    ]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, rows))
    for _, stage in corpus_pipeline.STAGES[2:]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
    assert_valid_manifest(docs.collect(), {1: None, 4: CLEAN_DOCS[4]})


@pytest.mark.slow
def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )
