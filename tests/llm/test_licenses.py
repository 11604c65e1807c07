"""Tests for detecting license statements without false positives on similar wording."""

import pytest

from clicksieve.llm.corpus import read_table
from clicksieve.llm.licenses import LicenseClassifier, license_report
from tests.build import make_df
from tests.compare import collect_rows
from tests.llm.texts import (
    DOCS_SCHEMA,
    make_df_with_colliding_columns,
    generate_text,
    check_and_drop_colliding_columns,
)

# Synthetic phrases that do not appear in the training data.
HELD_OUT = {
    "Our tools are offered under the Apache Licence (version 2).": "Apache",
    "You may copy this library under the GNU Lesser General\nPublic License, v2.1.": "LGPL",
    "The server comes to you under the GNU Affero General Public License.": "AGPL",
    "Covered by version 2 of the GNU General Public License, or any later one.": "GPL",
    "(c) 2019 Someone. All rights reserved. Shared under the MIT license.": "MIT",
    "Photo: CC BY-SA 2.5": "CC-BY-SA",
    "Photo: CC BY 2.5": "CC-BY",
    "Reuse is allowed under a Creative Commons Attribution-NonCommercial licence.": "CC-BY-NC",
    "This module falls under the Mozilla Public License 1.1.": "MPL",
    "# Redistribution and use in source and binary forms, with or without\n# modification, "
    "are permitted provided that these conditions are met": "BSD",
    "© Example Press Ltd – ALL RIGHTS RESERVED": "proprietary",
    "He lost his license under the new rules, and the table was reserved.": None,
    "The general public may visit MIT.": None,
    "Licensed under the Made-Up Widget Agreement.": None,
    "A patchy web server, run by the Apache people.": None,
}


@pytest.fixture(scope="module")
def classifier(spark):
    return LicenseClassifier.fit(
        make_df(spark, DOCS_SCHEMA, [(n, generate_text(n, 40)) for n in range(50)])
    )


def confirmed(row):
    return [
        (match["paragraph"], match["family"])
        for match in row["licenses"]
        if match["confirmed"]
    ]


def test_classifies_held_out_phrases(spark, classifier):
    rows = check_and_drop_colliding_columns(
        classifier.scan(
            make_df_with_colliding_columns(
                spark, DOCS_SCHEMA, list(enumerate(HELD_OUT))
            )
        )
    )
    assert {row["text"]: dict(confirmed(row)).get(0) for row in rows} == HELD_OUT


def test_scan_handles_edge_cases_and_licenses_at_end_of_long_text(spark, classifier):
    long_text = ".\n".join(generate_text(seed, 100) for seed in range(1_000))
    two_license_text = f"{long_text}.\nReleased under the MIT License.\r\n\r\n{long_text} All rights reserved"
    docs = make_df_with_colliding_columns(
        spark,
        DOCS_SCHEMA,
        [
            (1, None),
            (1, ""),
            (None, two_license_text),
            (None, two_license_text),
            (2, long_text),
        ],
    )
    expected = [(1_000, "MIT"), (2_000, "proprietary")]
    assert list(
        map(confirmed, check_and_drop_colliding_columns(classifier.scan(docs)))
    ) == [[], [], expected, expected, []]


def test_fit_on_empty_corpus_still_detects_licenses(spark):
    empty_df = make_df(spark, DOCS_SCHEMA, [])
    classifier = LicenseClassifier.fit(empty_df)
    assert classifier.scan(empty_df).isEmpty()
    (row,) = classifier.scan(
        make_df(spark, DOCS_SCHEMA, [(1, "Under the MIT License.")])
    ).collect()
    assert confirmed(row) == [(0, "MIT")]


def test_license_report_on_sample_dataset(spark, small_shop):
    keywords = {"Apache": "Apache", "CC-BY-NC": "BY-NC", "GPL": "GNU", "MIT": "MIT L"}
    keywords["proprietary"] = "rights reserved"
    texts = dict(
        collect_rows(
            read_table(spark, small_shop, "documents").select("doc_id", "text")
        )
    )
    rows = license_report(spark, small_shop).collect()
    assert len(rows) == len(texts) and {row.family for row in rows} == {
        *keywords,
        "unknown",
    }
    for row in rows:
        assert row.families == [
            family
            for family, keyword in keywords.items()
            if keyword in texts[row.doc_id]
        ]
        assert row.family == "unknown" or row.probability > 0.9
