"""Tests for license detection. The notices are synthetic and use phrasing that the model was not trained on."""

import re
import textwrap

import numpy as np
import pytest

from fairway.llm import licenses
from fairway.llm.licenses import find_license_statements, train_license_model
from tests.llm.conftest import generate_prose, with_clashing_columns
from tests.support import assert_same_rows, get_executed_plan, records

TEXTS_SCHEMA = "doc_id long, text string"

NOTICES = {
    "This project is open source and provided under the MIT licence.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and docs": "MIT",
    '# Licensed to you under the Apache License, Version 2.0 (the "License");': "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Foo is free software, covered by the GNU General Public License as published by its stewards.": "GPL",
    "You may link to this library under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is offered under the GNU AFFERO GENERAL PUBLIC LICENSE.": "AGPL",
    "These files fall under the Mozilla Public License.": "MPL",
    "Photo by A. Person, shared under CC BY 4.0": "CC-BY",
    "User contributions are licensed under cc by-sa.": "CC-BY-SA",
    "Content on this site: Creative Commons Attribution-NonCommercial 4.0 licence.": "CC-BY-NC",
    "The authors have dedicated this data set to the public domain.": "public-domain",
    "© 2019 Example Shipping Ltd. All Rights Reserved.": "proprietary",
    "Licensed under the Frobnitz Community License, version 7.": "unknown",
    "This model is distributed under the terms of the Acme Research License Agreement.": "unknown",
    "He lost his pilot's license after the storm.": None,
    "Sie kam mit dem Schiff und ging mit dem Wind.": None,
    "The general spoke in public about version 3 of the plan.": None,
    "We reserved a table under the trees for all of us.": None,
    "Connect to 10.0.2.1 on port 4.": None,
}

OFFICIAL_NOTICES = {
    f"This work is licensed under a Creative Commons Attribution{elements} 4.0 International License.": family
    for elements, family in [
        ("", "CC-BY"),
        ("-ShareAlike", "CC-BY-SA"),
        ("-NoDerivatives", "CC-BY-ND"),
        ("-NonCommercial", "CC-BY-NC"),
        ("-NonCommercial-ShareAlike", "CC-BY-NC"),
        ("-NonCommercial-NoDerivatives", "CC-BY-NC"),
    ]
}
MULTI_LICENSE_AND_NEGATED_NOTICES = {
    "You may use this under the MIT License or the GNU General Public License.": [
        "MIT",
        "GPL",
    ],
    "// SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache", "MIT"],
    "Dual licensed under the MIT and GPL licenses.": ["MIT", "GPL"],
    "Offered under the Mozilla Public License or, at your option, the GNU LGPL.": [
        "MPL",
        "LGPL",
    ],
    "License: BSD-3-Clause\nLicense: CC BY-NC 4.0": ["BSD", "CC-BY-NC"],
    "This file is not licensed under the MIT License.": [],
    "The data isn't available under CC BY 4.0 or the Apache License.": [],
    "It is no longer released under the GNU GPL but under the Apache License 2.0.": [
        "Apache"
    ],
    "The tool is licensed under the BSD License, not the GPL.": ["BSD"],
    "She worked under a professor at Harvard and MIT.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(spark)


def test_classifies_unseen_notices_and_ignores_prose(spark, model):
    statements = find_license_statements(
        spark.createDataFrame(enumerate(NOTICES), TEXTS_SCHEMA), model
    )

    families = {row.doc_id: row.family for row in statements.collect()}
    assert {
        text: families.get(doc_id) for doc_id, text in enumerate(NOTICES)
    } == NOTICES


def detect_license_families(spark, model, texts):
    statements = find_license_statements(
        spark.createDataFrame(enumerate(texts), TEXTS_SCHEMA), model
    )
    statements = statements.orderBy("statement").collect()
    return {
        text: [row.family for row in statements if row.doc_id == doc_id]
        for doc_id, text in enumerate(texts)
    }


def test_classifies_official_notices_regardless_of_line_wrapping(spark, model):
    expected = {
        textwrap.fill(text, width): [family]
        for text, family in OFFICIAL_NOTICES.items()
        for width in (20, 60, 200)
    }

    assert detect_license_families(spark, model, expected) == expected


def test_detects_multiple_licenses_and_ignores_negated_mentions(spark, model):
    assert (
        detect_license_families(spark, model, MULTI_LICENSE_AND_NEGATED_NOTICES)
        == MULTI_LICENSE_AND_NEGATED_NOTICES
    )


def test_family_is_unknown_when_more_specific_template_contradicts_prediction(
    spark, model
):
    biased_model = model._replace(
        intercepts=[100.0 * (label == "CC-BY") for label in model.labels]
    )

    assert (
        list(detect_license_families(spark, biased_model, OFFICIAL_NOTICES).values())
        == [["CC-BY"]] + [["unknown"]] * 5
    )


def test_predictions_match_python_reference(spark, model, chance):
    weights = {row.gram: np.array(row.weights) for row in model.weights.collect()}
    templates = [
        (name, text)
        for table in (licenses.LICENSE_NAMES, licenses.LICENSE_EXCERPTS)
        for name in table
        for text in table[name]
    ]

    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
        return {*words, *map(" ".join, zip(words, words[1:]))}

    def score_templates(ngrams):
        for family, text in templates:
            template_ngrams = extract_ngrams(re.sub(licenses.VERSION_PATTERN, "", text))
            template_ngrams = {
                ngram
                for ngram in template_ngrams
                if set(ngram.split()) - set(licenses.STOP_WORDS)
            }
            if family != "unknown":
                yield len(template_ngrams & ngrams) / len(template_ngrams), len(
                    template_ngrams
                ), text, family, template_ngrams & ngrams

    def predict(doc_id, text):
        ngrams = extract_ngrams(text) & weights.keys()
        exp_logits = np.exp(
            sum(map(weights.get, ngrams), np.array(model.intercepts))
            / model.temperature
        )
        probability, predicted = max(
            zip((exp_logits[1:] / exp_logits.sum()).tolist(), model.labels[1:])
        )
        similarity, *_, overlap = max(
            (match for match in score_templates(ngrams) if match[3] == predicted),
            default=(0, set()),
        )
        conflicts = [
            match
            for match in score_templates(ngrams)
            if match[3] != predicted and match[0] >= similarity and match[4] > overlap
        ]
        is_confirmed = (
            probability >= model.confidence and similarity >= 0.6 and not conflicts
        )
        if ngrams and exp_logits[0] / exp_logits.sum() < 0.5:
            yield doc_id, predicted, probability, (
                predicted if is_confirmed else "unknown"
            )

    words = re.findall(r"\w+", " ".join([*NOTICES, *OFFICIAL_NOTICES]).lower())
    texts = [
        *NOTICES,
        *OFFICIAL_NOTICES,
        *(" ".join(words[i : i + chance.randint(2, 20)]) for i in range(len(words))),
    ]

    statements = find_license_statements(
        spark.createDataFrame(enumerate(texts), TEXTS_SCHEMA), model
    )

    expected = [
        prediction
        for doc_id, text in enumerate(texts)
        for prediction in predict(doc_id, text)
    ]
    assert_same_rows(
        statements.select("doc_id", "predicted", "probability", "family"), expected
    )


def test_prediction_must_meet_confidence_and_similarity_thresholds(spark, model):
    documents = spark.createDataFrame(
        [(1, "Released under the Apache License.")], TEXTS_SCHEMA
    )

    def predict(model, min_similarity):
        row = find_license_statements(documents, model, min_similarity).first()
        return row.predicted, row.family

    assert 0 < model.confidence < 0.9
    assert predict(model, 0.3) == ("Apache", "Apache")
    baseline = find_license_statements(documents, model).first()
    assert predict(
        model._replace(confidence=baseline.probability), baseline.similarity
    ) == ("Apache", "Apache")
    assert (
        predict(model, 1.01)
        == predict(model._replace(confidence=1.01), 0.3)
        == ("Apache", "unknown")
    )


def test_finds_statements_anywhere_in_long_and_duplicate_documents(
    spark, model, chance
):
    long_text = "\n".join(
        [
            *(generate_prose(chance, 50) for _ in range(500)),
            generate_prose(chance, 5_000) + " License: MPL-2.0",
        ]
    )
    rows = [
        (1, long_text),
        *[(2, "Intro\n\nAll rights reserved.\nLicensed under CC BY-ND 4.0.")] * 2,
    ]

    statements = find_license_statements(
        spark.createDataFrame([*rows, (None, "License: GPLv3")], TEXTS_SCHEMA), model
    )

    assert sorted(
        ((row.family, row.doc_id, row.paragraph) for row in statements.collect())
    ) == [
        ("CC-BY-ND", 2, 3),
        ("GPL", None, 0),
        ("MPL", 1, 500),
        ("proprietary", 2, 2),
    ]


def test_scans_sample_data_correctly_without_python_udfs(
    spark, sample_dir, model, monkeypatch
):
    monkeypatch.setattr(licenses, "train_license_model", lambda _: model)
    keywords = {
        "MIT Lic": "MIT",
        "Apache": "Apache",
        "GNU": "GPL",
        "CC BY-NC": "CC-BY-NC",
        "All rights": "proprietary",
    }
    expected = {
        row["doc_id"]: next(
            (family for keyword, family in keywords.items() if keyword in row["text"]),
            "none",
        )
        for row in records(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    }

    result_df = licenses.license_scan(spark, sample_dir)

    assert not re.search("Python|Arrow|UDF|ExistingRDD", get_executed_plan(result_df))
    assert {row.doc_id: row.license for row in result_df.collect()} == expected


def test_license_grant_overrides_reserved_rights_and_all_rows_are_classified(
    spark, model, tmp_path, monkeypatch
):
    monkeypatch.setattr(licenses, "train_license_model", lambda _: model)
    rows = [
        *[(1, "All rights reserved.\nAll rights reserved.\nLicense: BSD-2-Clause")] * 2,
        (2, ""),
        (None, None),
    ]
    with_clashing_columns(spark.createDataFrame(rows, TEXTS_SCHEMA)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    result_df = licenses.license_scan(spark, str(tmp_path)).select(
        "doc_id", "license", "families", "n_statements"
    )

    assert_same_rows(
        result_df,
        [
            *[(1, "BSD", ["BSD", "proprietary"], 3)] * 2,
            (2, "none", [], 0),
            (None, "none", [], 0),
        ],
    )


def test_finds_no_statements_in_edge_case_rows_or_empty_input(
    odd_documents, no_documents, model
):
    assert find_license_statements(odd_documents, model).isEmpty()
    assert find_license_statements(no_documents, model).isEmpty()


def test_learns_new_phrasing_from_labeled_paragraphs(spark):
    examples = [
        (f"Hak cipta dilindungi undang-undang {i}", "proprietary") for i in range(20)
    ]
    labeled_df = spark.createDataFrame(
        [*examples, (None, "MIT"), ("x", None), ("x", "?")], "text string, label string"
    )

    custom_model = train_license_model(spark, labeled_df)

    statements = find_license_statements(
        spark.createDataFrame(
            [(1, "Hak cipta dilindungi undang-undang.")], TEXTS_SCHEMA
        ),
        custom_model,
    )
    assert [(row.predicted, row.family) for row in statements.collect()] == [
        ("proprietary", "unknown")
    ]
