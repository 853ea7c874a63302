"""Test license detection on synthetic notices that are absent from the training data."""

import re

import pytest

from bridgeflow.llm import queries
from bridgeflow.llm.license_notices import UNKNOWN, generate_labelled_paragraphs
from bridgeflow.llm.licenses import train_license_classifier
from tests.compare import get_executed_plan, values
from tests.llm.samples import (
    assert_preserves_extra_columns,
    documents,
    collect_ordered_by_doc_id,
    make_edge_case_rows,
    generate_text,
    make_documents,
)

LICENSE_NOTICES = {
    "Our widget comes with the MIT licence, so do what you like.": ("mit", "MIT"),
    "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this "
    'software and associated documentation files (the\n# "Software"), to deal in the Software '
    "without restriction, including": ("mit", "MIT"),
    "WE PUBLISH THE CODE UNDER THE APACHE LICENSE 2.0!": ("apache", "Apache-2.0"),
    "The kernel module falls under GPLv2.": ("gpl", "GPL-2.0"),
    "See the GNU General Public License for more details.": ("gpl", None),
    "Covered by the GNU Lesser General Public License, version 2.1.": (
        "lgpl",
        "LGPL-2.1",
    ),
    "The server is offered under the GNU Affero General Public License v3.": (
        "agpl",
        "AGPL-3.0",
    ),
    "These files: Mozilla Public License 2.0": ("mpl", "MPL-2.0"),
    "Shipped under a BSD 3-Clause license.": ("bsd", "BSD-3-Clause"),
    "Map data: CC BY 4.0": ("cc-by", "CC-BY-4.0"),
    "https://creativecommons.org/licenses/by-sa/3.0/": ("cc-by-sa", "CC-BY-SA-3.0"),
    "Slides are CC BY-NC-SA 4.0.": ("cc-by-nc", "CC-BY-NC-SA-4.0"),
    "Creative Commons Attribution-NoDerivatives applies.": ("cc-by-nd", None),
    "I waive my rights through CC0.": ("public-domain", "CC0-1.0"),
    "© 1999 Nobody GmbH. Alle Rechte vorbehalten.": ("proprietary", None),
    "All rights reserved.\nReleased under the MIT License.": ("mit", "MIT"),
    "Code: MIT License.\n\nPictures: CC BY-NC 4.0.": ("cc-by-nc", "CC-BY-NC-4.0"),
}
NON_MATCHING_TEXTS = [
    "A professor at MIT lost a fishing license.",
    "Licensed under the Frobnicator Community License, Version 2.0.",
    "The general public may license version 3 of the patent.",
    "Tables can be reserved, and all guests have rights.",
    "Apache helicopters were released under the treaty.",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_license_classifier(spark)


def test_classifies_unseen_notices(spark, classifier):
    result = classifier.scan(
        make_documents(spark, [*LICENSE_NOTICES, *NON_MATCHING_TEXTS])
    )
    predictions = collect_ordered_by_doc_id(result, "struct(license_family, spdx_id)")
    assert predictions == [
        *LICENSE_NOTICES.values(),
        *[(UNKNOWN, None)] * len(NON_MATCHING_TEXTS),
    ]


def test_probabilities_are_calibrated_on_held_out_paragraphs(spark, classifier):
    families, paragraphs = zip(*generate_labelled_paragraphs(40, seed=1), strict=True)
    notices = collect_ordered_by_doc_id(
        classifier.scan(make_documents(spark, list(paragraphs))), "get(notices, 0)"
    )
    correct = [
        f == (n.family if n else UNKNOWN)
        for n, f in zip(notices, families, strict=True)
    ]
    assert sum(correct) / len(correct) > 0.95
    residuals = [
        n["probability"] - hit for n, hit in zip(notices, correct, strict=True) if n
    ]
    assert abs(sum(residuals) / len(residuals)) < 0.06


def test_prediction_without_template_match_leaves_license_unknown(spark, classifier):
    (row,) = classifier.scan(
        make_documents(spark, ["Licensed under the Mozilla License."])
    ).collect()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("mpl", False)
    ]
    assert row.license_family == UNKNOWN


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark, classifier):
    rows = [
        *make_edge_case_rows(),
        (5, f"{generate_text(5, 40_000)}.\nReleased under the MIT License."),
    ]
    result = classifier.scan(documents(spark, rows).selectExpr("*", "1 AS notices"))
    assert result.count() == len(rows)
    assert values(result.filter("size(notices) > 0"), "doc_id", "license_family") == [
        (5, "mit")
    ]
    assert_preserves_extra_columns(result)
    assert classifier.scan(make_documents(spark, [])).isEmpty()


def test_query_detects_sample_notices_without_python_udfs_or_shuffle(spark, data_dir):
    phrases = {"cc-by-nc": "cc by nc", "gpl": "gnu general public license"}
    phrases |= {"apache": "apache license", "mit": "mit license"}
    phrases |= {"proprietary": "all rights reserved", UNKNOWN: ""}
    input_dir, expected = data_dir / "sf0.01", []
    for row in spark.read.parquet(f"{input_dir}/documents.parquet").collect():
        text = " ".join(re.findall(r"\w+", row.text.lower()))
        expected.append(
            (
                row.doc_id,
                next(family for family, phrase in phrases.items() if phrase in text),
            )
        )
    result = queries.document_licenses(spark, str(input_dir))
    assert sorted(values(result, "doc_id", "license_family")) == sorted(expected)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result))
