"""Test licence detection using synthetic notices based on the wording of public licences."""

from cartilha.llm.license_rules import LICENSES, RULES, SENTENCE_PATTERNS
from cartilha.llm.licenses import scan_licenses
from cartilha.llm.queries import document_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    collect_by_id,
    make_documents,
    with_conflicting_columns,
)

GRANT_CLAUSE = "Redistribution and use in source and binary\nforms, with or without modification, is fine."
SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BINARY_CLAUSE = (
    "2. Redistributions in binary form must reproduce the above copyright notice."
)
NON_ENDORSEMENT_CLAUSE = (
    "3. No name may be used to endorse or promote products derived from this software "
    "without specific prior written permission."
)
WARRANTY_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY NOBODY "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
)

EXPECTED_LICENSES = {
    " ".join([GRANT_CLAUSE, SOURCE_CLAUSE, BINARY_CLAUSE, WARRANTY_DISCLAIMER]): (
        ["BSD-2-Clause"],
        "permissive",
    ),
    "\n".join(
        [
            GRANT_CLAUSE,
            SOURCE_CLAUSE,
            BINARY_CLAUSE,
            NON_ENDORSEMENT_CLAUSE,
            WARRANTY_DISCLAIMER,
        ]
    ): (["BSD-3-Clause"], "permissive"),
    " ".join([GRANT_CLAUSE, BINARY_CLAUSE, SOURCE_CLAUSE, WARRANTY_DISCLAIMER]): (
        [],
        "unknown",
    ),
    " ".join(
        [
            GRANT_CLAUSE,
            SOURCE_CLAUSE,
            BINARY_CLAUSE,
            "You owe us a cake.",
            WARRANTY_DISCLAIMER,
        ]
    ): ([], "unknown"),
    "Licensed under the Apache Licence, Version 2.0.": (["Apache-2.0"], "permissive"),
    "SPDX-License-Identifier: MIT\n\nReleased under GPL v3.": (
        ["GPL-3.0", "MIT"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.": (
        ["CC-BY-NC-4.0"],
        "restricted",
    ),
    "Some prose. " * 20_000 + "All rights reserved.": (["Proprietary"], "reserved"),
    "This is not licensed under the MIT license.": ([], "unknown"),
    "They studied at MIT under a tree.": ([], "none"),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
}


def test_detects_licenses_by_sentence_sequence(spark):
    docs = with_conflicting_columns(
        make_documents(spark, 2 * list(EXPECTED_LICENSES)), "licenses", "license_terms"
    )
    result = collect_by_id(scan_licenses(docs))
    assert len(result) == 2 * len(EXPECTED_LICENSES)
    for row in result.values():
        assert (row.licenses, row.license_terms, row.extra) == (
            *EXPECTED_LICENSES[row.text],
            "mine",
        )
    assert result[2].license_sentences == [
        "bsd-grant",
        "bsd-binary",
        "bsd-source",
        "as-is",
    ]


def test_rules_reference_known_licenses_and_sentence_patterns():
    assert all(
        name in LICENSES and set(rule) <= set(SENTENCE_PATTERNS) for name, rule in RULES
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).collect() == []


def test_query_detects_generated_notices_without_python_udfs(spark, generated):
    scanned = document_licenses(spark, generated)
    assert_no_python_udfs(scanned)
    docs = spark.read.parquet(str(generated / "documents.parquet"))
    docs_with_notices = docs.filter(
        docs.text.rlike("(?i)licen[sc]e|rights reserved")
    ).select("doc_id")
    assert (
        set(collect_by_id(scanned.filter("license_terms != 'none'")))
        == set(collect_by_id(docs_with_notices))
        != set()
    )
