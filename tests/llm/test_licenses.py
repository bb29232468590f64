"""Tests for license detection. The notices and copyright holders are synthetic."""

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, read_table_rows
from wordahead.llm import jobs
from wordahead.llm.license_rules import RULES, SENTENCE_PATTERNS
from wordahead.llm.licenses import scan_licenses

MIT = [
    "Permission is hereby granted, free of charge, to any person\n * obtaining a copy of it.",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
BSD = [
    "Copyright (c) 1999 Example, Inc. All rights reserved.",
    "Redistribution and use in source and binary forms are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. No name may be used to endorse or promote products derived from this software\n"
    "without specific prior written permission.",
    "THIS SOFTWARE IS PROVIDED BY EXAMPLE, INC. AND CONTRIBUTORS ``AS IS''.",
]
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "All-Rights-Reserved",
}
CASES = {
    **{
        f"{generate_text(1, 30_000)}\n{notice}\nMore.": [name]
        for notice, name in NOTICES.items()
    },
    "\n * ".join(MIT): ["MIT"],
    " ".join(reversed(MIT)): [],
    " ".join([*MIT[:2], "No permission is given for use on Sundays.", MIT[2]]): [],
    "\n# ".join(BSD): ["BSD-3-Clause"],
    "\r\n".join(BSD[:4] + BSD[5:]): ["BSD-2-Clause"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
    "This is free software: you can redistribute it and/or modify it under the terms of the GNU\n"
    "Lesser General Public License as published by the Free Software Foundation; either version\n"
    "2.1 of the License, or (at your option) any later version.": ["LGPL-2.1-or-later"],
    "distributed under GPLv3": ["GPL-3.0"],
    "Distributed under the GNU GPL.": ["GPL"],
    "This is subject to the terms of the Mozilla Public License, v. 2.0. Fine.": [
        "MPL-2.0"
    ],
    "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Licence.": [
        "CC-BY-NC-SA-3.0"
    ],
    "Licenced under the MIT licence. Published under CC BY. Released under MIT.": [
        "CC-BY",
        "MIT",
    ],
    "This is not licensed under the MIT License.": [],
    "Available under Mitchell's desk. She studied the MIT License at MIT.": [],
}


def test_detects_notices_and_license_texts(spark):
    rows = [*enumerate(CASES), (None, MIT[0]), (None, MIT[0])]
    scanned_df = scan_licenses(documents(spark, rows))
    expected = [
        (
            doc_id,
            CASES.get(text, []),
            "identified" if CASES.get(text) else "unknown",
            "mine",
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        scanned_df.select("doc_id", "licenses", "license_status", "ids"), expected
    )


def test_status_is_none_without_legal_text(spark):
    scanned_df = scan_licenses(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    expected = [([], [], "none")] * len(EDGE_CASE_TEXTS)
    assert_same_rows(
        scanned_df.select("licenses", "sentence_ids", "license_status"), expected
    )


def test_detected_licenses_match_notices_in_sample_documents(spark, sample_tables):
    expected = [
        (
            row["doc_id"],
            sorted(
                name for notice, name in NOTICES.items() if notice in str(row["text"])
            ),
        )
        for row in read_table_rows(sample_tables, "documents")
    ]
    assert_same_rows(
        jobs.license_scan(spark, sample_tables).select("doc_id", "licenses"), expected
    )


def test_rules_reference_only_defined_sentence_patterns():
    assert {
        sentence_id for _, sentence_ids in RULES for sentence_id in sentence_ids
    } <= set(SENTENCE_PATTERNS)
