import re
from dataclasses import replace

import numpy as np
import pytest

from labtrail.llm.licenses import UNKNOWN, fit_license_model, scan_licenses
from tests.llm import corpus
from tests.support import collect_by_key, get_physical_plan

# Synthetic notices and negative examples, worded differently from the training data.
HELD_OUT_NOTICES = {
    "Our parser ships under the MIT license; see COPYING.": "mit",
    "Use of this tool is governed by the Apache License,\nVersion 2.0.": "apache",
    "Covered by the GNU General Public License, version 3.": "gpl",
    "Linking is allowed by the GNU Lesser General Public License.": "lgpl",
    "The server falls under the GNU Affero General Public License v3.": "agpl",
    "// spdx-license-identifier: bsd-3-clause": "bsd",
    "Subject to the Mozilla Public License 2.0": "mpl",
    "Photo by A. Nobody, CC BY 4.0": "cc-by",
    "Figures: CC BY-NC 4.0.": "cc-by-nc",
    "Content is shared under CC BY-SA 3.0 unless noted.": "cc-by-sa",
    "Copyright 2021 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "The data are released under CC0 1.0.": "public-domain",
    "She lost her license under a new rule.": UNKNOWN,
    "Wir fahren mit dem Zug.": UNKNOWN,
    "The general public was not told about version 3.": UNKNOWN,
    "Licensed under the Example Widget Agreement.": UNKNOWN,
    "All tables are reserved tonight.": UNKNOWN,
}
CC_NOTICE_TEMPLATE = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
# Synthetic notices with similar, multiple or negated license families.
EDGE_CASE_NOTICES = {
    CC_NOTICE_TEMPLATE.format(""): ["cc-by"],
    CC_NOTICE_TEMPLATE.format("-NonCommercial"): ["cc-by-nc"],
    CC_NOTICE_TEMPLATE.format("-NonCommercial-NoDerivatives"): ["cc-by-nc"],
    CC_NOTICE_TEMPLATE.format("-NoDerivatives"): ["cc-by-nd"],
    CC_NOTICE_TEMPLATE.format("-ShareAlike"): ["cc-by-sa"],
    "Dual licensed under the MIT License and the GNU General Public License.": [
        "gpl",
        "mit",
    ],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["apache", "mit"],
    "Text under CC BY 4.0, pictures under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
    "License: MIT": ["mit"],
    "This file is not licensed under the MIT License.": [],
    "It isn't released under CC BY 4.0 but under the Mozilla Public License.": ["mpl"],
}
SAMPLE_NOTICES = {
    "MIT License": "mit",
    "Apache License": "apache",
    "GNU General Public": "gpl",
    "CC BY-NC": "cc-by-nc",
    "All rights reserved": "proprietary",
}


@pytest.fixture(scope="module")
def sample_docs(spark, small_folder):
    return spark.read.parquet(f"{small_folder}/documents.parquet")


@pytest.fixture(scope="module")
def model(sample_docs):
    return fit_license_model(sample_docs)


def test_classifies_held_out_notices(spark, model):
    texts = [
        f"{corpus.generate_text(1, 30)}.\n{notice}\n\n{corpus.generate_text(2)}"
        for notice in HELD_OUT_NOTICES
    ]
    results = collect_by_key(
        scan_licenses(corpus.make_documents(spark, enumerate(texts)), model), "doc_id"
    )
    assert {
        notice: results[doc_id].license
        for doc_id, notice in enumerate(HELD_OUT_NOTICES)
    } == HELD_OUT_NOTICES


def test_handles_similar_multiple_and_negated_licenses(spark, model):
    results = collect_by_key(
        scan_licenses(
            corpus.make_documents(spark, enumerate(EDGE_CASE_NOTICES)), model
        ),
        "doc_id",
    )
    assert {
        notice: results[doc_id].licenses
        for doc_id, notice in enumerate(EDGE_CASE_NOTICES)
    } == EDGE_CASE_NOTICES


def reference_license_matches(model, text):
    words = re.findall(r"[^\W_]+", text.lower())
    ngrams = {*words, *map(" ".join, zip(words, words[1:]))}.intersection(
        model.vocabulary
    )
    for label, family in enumerate(model.classes):
        if ngrams.intersection(model.terms[label]):
            is_present = np.isin(
                model.vocabulary, list(ngrams.difference(model.foreign[label]))
            )
            odds = np.exp(is_present @ np.array(model.weights) + model.intercepts)
            slope, intercept = model.calibration
            notice_probability = 1 / (
                1 + np.exp(slope * np.log(odds[0] / odds[1:].sum()) + intercept)
            )
            coverage = max(
                len(ngrams.intersection(template)) / len(template)
                for template in model.templates[label]
            )
            yield pytest.approx(
                (0, family, notice_probability * odds[label] / odds[1:].sum(), coverage)
            )


def test_findings_match_reference_and_are_calibrated(spark, model):
    texts = [*HELD_OUT_NOTICES, *list(EDGE_CASE_NOTICES)[:-2]]
    results = collect_by_key(
        scan_licenses(corpus.make_documents(spark, enumerate(texts)), model, 0),
        "doc_id",
    )
    for doc_id, text in enumerate(texts):
        assert list(map(tuple, results[doc_id].findings)) == list(
            reference_license_matches(model, text)
        )
    errors = [
        finding.probability - (finding.family == family)
        for doc_id, family in enumerate(HELD_OUT_NOTICES.values())
        for finding in results[doc_id].findings
    ]
    assert np.mean(np.square(errors)) < 0.05


def test_detects_sample_notices_without_shuffle_or_python_udfs(
    sample_docs, sample_texts, model
):
    licenses_df = scan_licenses(sample_docs, model)
    assert not re.search("Exchange|Python|Pandas|Arrow", get_physical_plan(licenses_df))
    expected = {
        doc_id: sorted(
            family for notice, family in SAMPLE_NOTICES.items() if notice in text
        )
        for doc_id, text in sample_texts.items()
    }
    assert any(expected.values())
    assert {row.doc_id: row.licenses for row in licenses_df.collect()} == expected


def test_reports_all_notices_in_long_document(spark, model):
    text = (
        "All rights reserved.\n"
        + "Lorem ipsum.\n" * 20_000
        + "Released under the MIT License."
    )
    (row,) = scan_licenses(corpus.make_documents(spark, [(1, text)]), model).collect()
    assert [(f.paragraph, f.family) for f in row.findings] == [
        (0, "proprietary"),
        (20_001, "mit"),
    ]
    assert row.licenses == ["mit", "proprietary"]
    assert row.probability == max(finding.probability for finding in row.findings) > 0.9


def test_breaks_probability_ties_by_earliest_notice(spark, model):
    zeros = [0.0] * len(model.classes)
    uniform_model = replace(
        model, weights=[zeros] * len(model.vocabulary), intercepts=zeros
    )
    # Synthetic notices, tested in both orders.
    notices = [
        "Released under the MIT License.",
        "Licensed under the Apache License, Version 2.0.",
    ]
    docs = corpus.make_documents(
        spark, enumerate(["\n".join(notices), "\n".join(reversed(notices))])
    )
    results = collect_by_key(
        scan_licenses(docs, uniform_model, min_probability=0), "doc_id"
    )
    for row in results.values():
        assert row.licenses == ["apache", "mit"]
        assert {finding.probability for finding in row.findings} == {row.probability}
    assert [results[0].license, results[1].license] == ["mit", "apache"]


def test_license_is_unknown_without_template_match(spark, model):
    docs = corpus.make_documents(
        spark, [(1, "This work is licensed under the GNU Affero terms.")]
    )
    (row,) = scan_licenses(docs, model, min_probability=0.2).collect()
    assert ([finding.family for finding in row.findings], row.license) == (
        ["agpl"],
        UNKNOWN,
    )


def test_edge_case_rows_have_unknown_license(odd_docs, model):
    expected = [
        (doc_id, UNKNOWN, None, [], []) for doc_id, _ in corpus.make_edge_case_rows()
    ]
    assert corpus.sort_rows(
        scan_licenses(odd_docs, model).collect()
    ) == corpus.sort_rows(expected)


def test_fit_and_scan_handle_empty_input(no_docs):
    assert scan_licenses(no_docs, fit_license_model(no_docs)).collect() == []
