"""Tests for license detection on common notice wordings. Copyright holders are fictional."""

import pytest

from marketlake.llm.license_rules import RULES, SENTENCE_PATTERNS
from marketlake.llm.licenses import scan_licenses
from tests.llm.samples import EDGE_CASE_DOCUMENT_TEXTS, generate_text, table

BSD_CLAUSES = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are"
    " permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. Neither the name of Acme Inc. nor the names of its contributors may be used to endorse or"
    " promote products derived from this software.",
]
COPYRIGHT_NOTICE = "Copyright (c) 2001 Acme Inc. and others. All rights reserved.\n"
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this.\n\n",
    "The above copyright notice and this permission notice shall be included in all copies.\n\n",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
)
GNU_NOTICE_TEMPLATE = (
    "# This program is free software; you can redistribute it and/or modify it under the\n"
    "# terms of the GNU {}General Public License as published by the Free Software Foundation;\n"
    "# either version {} of the License, or (at your option) any later version."
)
CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    (
        "no stop\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("LICENCED UNDER CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Available under Creative Commons Attribution-ShareAlike.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    ("// SPDX-License-Identifier: LGPL-2.1", ["LGPL-2.1"], "weak-copyleft"),
    (
        "Subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    ("Dual licensed under MIT or GPLv2.", ["GPL-2.0", "MIT"], "copyleft"),
    (COPYRIGHT_NOTICE, ["All-Rights-Reserved"], "proprietary"),
    (COPYRIGHT_NOTICE + "\n".join(BSD_CLAUSES), ["BSD-3-Clause"], "permissive"),
    (COPYRIGHT_NOTICE + "\n".join(BSD_CLAUSES[:3]), ["BSD-2-Clause"], "permissive"),
    ("\n".join([BSD_CLAUSES[0], BSD_CLAUSES[2], BSD_CLAUSES[1]]), [], "unknown"),
    ("\n".join([*BSD_CLAUSES[:2], "Pay us first.", BSD_CLAUSES[2]]), [], "unknown"),
    ("".join(MIT), ["MIT"], "permissive"),
    (MIT[0] + MIT[2], ["MIT-0"], "permissive"),
    (GNU_NOTICE_TEMPLATE.format("", 2), ["GPL-2.0-or-later"], "copyleft"),
    (
        GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1),
        ["LGPL-2.1-or-later"],
        "weak-copyleft",
    ),
    ("This is not released under the MIT License.", [], "unknown"),
    ("Licensed under the Acme Community License.", [], "unknown"),
    (
        "She compared the MIT License with the GPL. Her driving licence expired.",
        [],
        "none",
    ),
    (
        f"{generate_text(0, 200_000)}. Released under the ISC license. " * 2,
        ["ISC"],
        "permissive",
    ),
    *((text, [], "none") for text in EDGE_CASE_DOCUMENT_TEXTS),
]


@pytest.fixture(scope="module")
def scanned(spark):
    documents_df = table(
        spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)]
    )
    return scan_licenses(documents_df).orderBy("doc_id").collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_expected_licenses_and_terms(scanned, number):
    assert (scanned[number].licenses, scanned[number].terms) == CASES[number][1:]


def test_preserves_sentence_order_for_null_and_duplicate_ids(spark):
    rows = scan_licenses(table(spark, [(None, "".join(MIT))] * 2)).collect()
    expected_sentence_ids = ["mit-permission", "mit-condition", "no-warranty"]
    assert [row.sentence_ids for row in rows] == [expected_sentence_ids] * 2


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        name.rstrip("?") for rule in RULES for name in rule.sentences.split()
    } <= set(SENTENCE_PATTERNS)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, [])).collect() == []
