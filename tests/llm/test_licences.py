"""Tests for licence detection on wording outside the training set. All notices and copyright holders are synthetic."""

import pytest

from tests.llm.corpus import (
    assert_rows_equal,
    create_documents_df,
    make_edge_case_documents,
    outcome,
    generate_text,
)
from tests.support import collect_tuples
from wardlake.llm import scan_licences, train_licence_model
from wardlake.llm.frames import read_table

UNSEEN_NOTICES = {
    "This tool is open source, released under the MIT licence - enjoy!": ["MIT"],
    "Copyright 2031 Example Ltd. ALL RIGHTS RESERVED.": ["proprietary"],
    "// Our code is licensed under the Apache License 2.0.": ["Apache"],
    "Photo by A. Person, licensed under CC BY-SA 4.0": ["CC-BY-SA"],
    "The data set is licensed under CC BY 4.0 by its authors.": ["CC-BY"],
    "it under the terms of the GNU Lesser General Public License as published by": [
        "LGPL"
    ],
    "it under the terms of the GNU General Public License as published by": ["GPL"],
    "# SPDX-License-Identifier: MPL-2.0": ["MPL"],
    "Released under the MIT License.\n\nImages: all rights reserved.": [
        "MIT",
        "proprietary",
    ],
    "An Apache helicopter flew over the public gardens.": [],
    "After MIT she got a pilot's license.": [],
    "This font is licensed under the Imaginary Foundry Terms.": [],
    "The rights of the general public were reserved for later debate.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(spark)


def test_scan_handles_unseen_notices_and_edge_cases(distributed, model):
    rows = [
        (
            i,
            f"{generate_text(i, 40)}\n{text}\n{generate_text(i + 50, 40)}",
            UNSEEN_NOTICES[text],
        )
        for i, text in enumerate(UNSEEN_NOTICES)
    ]
    rows += [
        rows[0],
        (None, *rows[1][1:]),
        (70, f"{generate_text(70, 50_000)}\nAll rights reserved.", ["proprietary"]),
    ]
    rows += [(doc_id, text, []) for doc_id, text in make_edge_case_documents()]
    scanned_df = scan_licences(
        create_documents_df(distributed, [row[:2] for row in rows]), model
    )
    actual = outcome(scanned_df, "doc_id", "licences", "notices")
    assert_rows_equal(
        [row[:2] for row in actual],
        [(doc_id, families) for doc_id, _, families in rows],
    )
    assert all(
        model.threshold <= notice["probability"] <= 1
        for _, _, notices in actual
        for notice in notices
    )


def test_prediction_without_matching_template_is_not_confirmed(spark, model):
    scanned_df = scan_licences(
        create_documents_df(
            spark, [(1, "We weighed the MIT License against several other options.")]
        ),
        model,
    )
    [(licences, [notice])] = outcome(scanned_df, "licences", "notices")
    assert (licences, notice["family"], notice["confirmed"]) == ([], "MIT", False)


def test_empty_input_returns_no_rows(spark, model):
    assert outcome(scan_licences(create_documents_df(spark, []), model)) == []


def test_detects_exactly_the_licences_in_sample_data(spark, sample_dir, model):
    markers = {
        "Apache": "Apache",
        "CC-BY-NC": "BY-NC",
        "GPL": "GNU",
        "MIT": "MIT License",
        "proprietary": "All rights",
    }
    rows = collect_tuples(
        scan_licences(read_table(spark, sample_dir, "documents"), model),
        "text",
        "licences",
    )
    assert any(licences for _, licences in rows)
    assert all(
        licences == [family for family, marker in markers.items() if marker in text]
        for text, licences in rows
    )
