"""Tests for the license scanner, using synthetic notices and prose held out from training."""

import pytest

from closebook.functions.frames import create_local_df
from closebook.llm.license_training import train_license_model
from closebook.llm.licenses import find_notices, scan_licenses
from closebook.llm.queries import document_licenses
from tests.comparing import values
from tests.llm.corpora import make_documents_df, generate_text, read_corpus_texts

HELD_OUT_EXAMPLES = {
    "Our plug-in may be used under the MIT license.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated"
    ' documentation files (the "Software"), to deal\nin the Software without restriction, including': "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");': "Apache",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
    "Tallyho comes under the GNU General Public License, version 2.": "GPL",
    "The bindings are covered by the GNU Lesser General Public License.": "LGPL",
    "We publish the server under the GNU Affero General Public License.": "AGPL",
    "Distributed under a BSD 3-Clause license.": "BSD",
    "The files are subject to the Mozilla Public License 2.0.": "MPL",
    "Photo by A. Nybody, CC BY 2.0.": "CC-BY",
    "Map data is shared under CC BY-SA 2.5.": "CC-BY-SA",
    "Slides: CC-BY-NC-SA 4.0": "CC-BY-NC",
    "The icons are offered under CC0.": "public-domain",
    "© 2031 Example Press. All Rights Reserved.": "proprietary",
    "Licensed under the Frobnitz Community License 1.2.": "unknown",
    "Released under the Sleepy Otter Public License.": "unknown",
    "His fishing license expired in June.": "none",
    "The general opened the park to the public.": "none",
    "We reserved a table and read about human rights.": "none",
    "Kommst du mit? Das Update auf Version 2.0 ist da.": "none",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(spark)


def test_classifies_known_licenses_unknown_licenses_and_plain_prose(spark, model):
    actual = values(
        scan_licenses(
            make_documents_df(spark, list(enumerate(HELD_OUT_EXAMPLES))), model
        ),
        "doc_id",
        "license",
    )
    assert (
        dict(zip(HELD_OUT_EXAMPLES, (family for _, family in actual), strict=True))
        == HELD_OUT_EXAMPLES
    )


def test_classifies_each_template_as_its_own_family(spark, model):
    docs = make_documents_df(
        spark,
        [(doc_id, template.text) for doc_id, template in enumerate(model.templates)],
    )
    actual = [
        family for _, family in values(scan_licenses(docs, model), "doc_id", "license")
    ]
    assert actual == [template.family for template in model.templates]


def test_prediction_without_template_match_is_unknown(spark, model):
    docs = make_documents_df(
        spark, [(1, "Redistribution in source and binary forms, with modification")]
    )
    assert values(find_notices(docs, model), "predicted", "family") == [
        ("BSD", "unknown")
    ]


def test_handles_edge_case_rows_and_notices_at_end_of_long_document(
    spark, model, choices
):
    paragraphs = "".join(f"{generate_text(choices, 30)}.\n" for _ in range(5000))
    rows = [
        (1, f"{paragraphs}Released under the MIT License.\n\nAll rights reserved."),
        (2, None),
        (3, ""),
    ]
    rows += [(4, "All rights reserved.")] * 2 + [(None, "License: CC BY-ND 4.0")]
    licenses_df = scan_licenses(
        make_documents_df(spark, rows, "license", "paragraph", "words"), model
    )
    assert values(
        licenses_df, "doc_id", "license", "families", "notices.paragraph"
    ) == [
        (None, "CC-BY-ND", ["CC-BY-ND"], [0]),
        (1, "MIT", ["MIT", "proprietary"], [5000, 5001]),
        (2, "none", [], []),
        (3, "none", [], []),
        (4, "proprietary", ["proprietary"], [0]),
    ]


def test_training_on_labelled_paragraphs_corrects_false_positive(spark, model):
    texts = [
        f"Pilots are licensed under the Aviation License Act, section {section}."
        for section in range(10, 40)
    ]
    docs = make_documents_df(
        spark, [(1, "Crews are licensed under the Aviation License Act.")]
    )
    retrained_model = train_license_model(
        spark,
        create_local_df(
            spark, [(text, "none") for text in texts], "text string, label string"
        ),
    )
    assert values(scan_licenses(docs, model), "license") == ["unknown"]
    assert values(scan_licenses(docs, retrained_model), "license") == ["none"]


def test_detects_license_families_in_sample_corpus(spark, sample_data):
    keywords = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "rights reserved",
    }
    texts = read_corpus_texts(sample_data / "sf0.01")
    expected = [
        (doc_id, [family for family, keyword in keywords.items() if keyword in text])
        for doc_id, text in texts
    ]
    assert values(
        document_licenses(spark, str(sample_data / "sf0.01")), "doc_id", "families"
    ) == sorted(expected)
