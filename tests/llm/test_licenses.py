"""License detection generalizes to unseen wordings and classifies superficially similar text as unknown."""

import re
import textwrap
from dataclasses import replace
from importlib import resources
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from brinkwatch.llm import licenses
from tests.llm.support import documents, sort_rows, edge_case_documents, make_prose
from tests.support import tuples

HELD_OUT = {
    '# Licensed under the Apache\n# License, Version 2.0 (the "License");\n# see the notice': "apache",
    "Our little parser is RELEASED UNDER THE MIT LICENCE, enjoy.": "mit",
    "You can share it under the terms of the GNU General Public\nLicense, either version 3 or later.": "gpl",
    "The library is distributed under the GNU Lesser General Public License v2.1.": "lgpl",
    "// SPDX-License-Identifier: AGPL-3.0-or-later": "agpl",
    "Photos are available under a CC BY-SA 4.0 licence unless noted.": "cc-by-sa",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
    "© 2019 Example Ltd. All Rights Reserved.": "proprietary",
    "Licensed under GPL v3.": "gpl",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "Released under LGPLv3.": "lgpl",
    "This file is not licensed under the MIT License.": "unknown",
    "It is no longer released under the GPL 2.0 but available under the Apache License.": "apache",
    "Licensed under the Frobnicator Shared Source License.": "unknown",
    "He lost his driving license and reserved all the seats on the bus.": "unknown",
    "A general and the public met an Apache elder at MIT.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    return licenses.fit_license_model(spark)


def test_classifies_holdout_notices_embedded_in_documents(spark, model):
    rows = [
        (doc_id, f"{make_prose(doc_id, 80)}.\n{notice}\n\n{make_prose(1, 50)}")
        for doc_id, notice in enumerate(HELD_OUT)
    ]
    result_df = licenses.scan_licenses(documents(spark, rows), model)
    assert tuples(result_df, "doc_id", "license") == list(enumerate(HELD_OUT.values()))


def test_detects_license_family_per_paragraph(spark, model):
    text = "All rights reserved.\nNothing.\nReleased under the MIT License.\nThe GNU General Public License is long."
    docs_df = documents(spark, [(1, text)])
    actual = tuples(
        licenses.find_notices(docs_df, model), "paragraph", "family", "confirmed"
    )
    assert actual == [(0, "proprietary", True), (2, "mit", True), (3, "gpl", False)]
    summary = licenses.scan_licenses(docs_df, model).first()
    assert (summary.families, summary.n_notices, summary.n_unconfirmed) == (
        ["mit", "proprietary"],
        2,
        1,
    )


def test_detects_all_licenses_in_spdx_expression(spark, model):
    expressions = [
        "MIT OR Apache-2.0",
        "(GPL-2.0 WITH Linux-syscall-note OR BSD-3-Clause) AND MIT",
    ]
    docs_df = documents(
        spark,
        enumerate(
            f"// SPDX-License-Identifier: {expression}" for expression in expressions
        ),
    )
    actual = licenses.scan_licenses(docs_df, model).orderBy("doc_id").collect()
    assert [row.families for row in actual] == [
        ["apache", "mit"],
        ["bsd", "gpl", "mit"],
    ]


def assert_detected_licenses(spark, model, labeled_texts):
    result_df = licenses.scan_licenses(
        documents(spark, enumerate(text for _, text in labeled_texts)), model
    )
    assert tuples(result_df, "doc_id", "license") == list(
        enumerate(family for family, _ in labeled_texts)
    )


def test_classifies_full_license_texts_regardless_of_wrapping(spark, model):
    family_dirs = resources.files("brinkwatch.llm").joinpath("license_texts").iterdir()
    texts = [
        (family_dir.name, file.read_text())
        for family_dir in family_dirs
        for file in family_dir.iterdir()
    ]

    def format_as_comment(text):
        return "\n#\n".join(
            textwrap.indent(textwrap.fill(part, 57), "# ")
            for part in text.split("\n\n")
        )

    assert_detected_licenses(
        spark,
        model,
        texts + [(family, format_as_comment(text)) for family, text in texts],
    )


def test_classifies_unseen_license_versions(spark, model):
    versions = {"gfdl": "GFDL-1.2", "gpl": "GPL-1", "lgpl": "LGPL-2"}
    files = {
        family: Path("/usr/share/common-licenses", name)
        for family, name in versions.items()
    }
    if not all(file.exists() for file in files.values()):
        pytest.skip("This system does not ship the older licence texts")
    assert_detected_licenses(
        spark, model, [(family, file.read_text()) for family, file in files.items()]
    )


def test_calibration_and_training_sets_are_disjoint(spark):
    examples = licenses.split_examples(spark).collect()
    train_rows, holdout_rows = (
        [row for row in examples if row.held_out == is_holdout]
        for is_holdout in (False, True)
    )
    assert not {row.wording for row in train_rows} & {
        row.wording for row in holdout_rows
    }
    assert not {tuple(row.words) for row in train_rows} & {
        tuple(row.words) for row in holdout_rows
    }
    assert len({row.wording for row in holdout_rows if row.family == "unknown"}) > 10


def reference_notices(model, paragraph):
    words = [
        word
        for word in re.findall(r"[a-z]+|\d+", paragraph.lower())
        if word not in ("the", "a", "an", "version")
    ]
    ngrams = {*words, *map(" ".join, pairwise(words))}
    features = {
        index for index, ngram in enumerate(model.vocabulary) if ngram in ngrams
    }
    odds = np.exp(
        model.intercepts
        + sum(
            weights for index, weights in enumerate(model.weights) if index in features
        )
    )
    for family, family_odds, templates in list(
        zip(model.families, odds, model.templates)
    )[1:]:
        yield family, family_odds / odds.sum(), max(
            len(features.intersection(bigrams)) / len(bigrams) for bigrams in templates
        )


def test_probabilities_and_template_scores_match_reference(spark, model):
    paragraphs = [
        "The library is distributed under the GNU General Public License, version 2.",
        "You may copy and distribute the work, and the Licensor offers no warranty.",
        "Available under a Creative Commons license to the general public.",
    ]
    actual = licenses.find_notices(
        documents(spark, [(1, "\n".join(paragraphs))]), model, min_probability=0
    )
    expected = [
        (index, *row)
        for index, text in enumerate(paragraphs)
        for row in reference_notices(model, text)
    ]
    actual = tuples(actual, "paragraph", "family", "probability", "similarity")
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2:] for row in actual] == [
        pytest.approx(row[2:], abs=1e-3) for row in expected
    ]


def test_ties_resolve_to_alphabetically_last_family(spark, model):
    uniform_model = replace(
        model, weights=0 * model.weights, intercepts=0 * model.intercepts
    )
    docs_df = documents(
        spark,
        enumerate(["License: MPL.\nLicense: GPL.", "License: GPL.\nLicense: MPL."]),
    )
    assert (
        tuples(
            licenses.scan_licenses(docs_df, uniform_model, min_probability=0), "license"
        )
        == [("mpl",)] * 2
    )


def test_handles_edge_case_documents(spark, model):
    licensed_rows = [
        (None, f"{make_prose(1, 30_000)}.\nReleased under the MIT License.")
    ] * 2
    result_df = licenses.scan_licenses(
        documents(spark, edge_case_documents() + licensed_rows), model
    )
    expected = [(doc_id, "unknown", 0) for doc_id, _ in edge_case_documents()] + [
        (None, "mit", 1)
    ] * 2
    assert sort_rows(
        result_df.select("doc_id", "license", "n_notices").collect()
    ) == sort_rows(expected)
