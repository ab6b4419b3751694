"""Tests for license detection. Notices quote public licenses with fictional copyright holders."""

from gradatlas.llm.license_rules import CATEGORIES, LICENSE_RULES, SENTENCE_PATTERNS
from gradatlas.llm.licenses import scan_licenses
from gradatlas.llm.queries import run_license_scan
from tests.llm.corpus import documents, add_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan, read_records

BSD_CLAUSES = [
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that the following conditions are met:\n",
    " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n",
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n",
    " * 3. Neither the name of Example Inc. nor the names of its contributors may be used to\n"
    " *    endorse or promote products derived from this software without written permission.\n",
]
MIT = """Copyright (c) 2020 A. Person. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies.
"""
GPL = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version."""

CASES = {
    None: ((), "none"),
    "": ((), "none"),
    "She studied at MIT under a kind professor.": ((), "none"),
    "This is not licensed under the MIT License.": ((), "unknown"),
    "Released under a licence of our own.": ((), "unknown"),
    "ALL RIGHTS RESERVED": (("LicenseRef-All-Rights-Reserved",), "reserved"),
    MIT: (("MIT",), "permissive"),
    GPL: (("GPL-2.0-or-later",), "copyleft"),
    "".join(BSD_CLAUSES): (("BSD-3-Clause",), "permissive"),
    "".join(BSD_CLAUSES[:3]): (("BSD-2-Clause",), "permissive"),
    "".join([BSD_CLAUSES[0], BSD_CLAUSES[2], BSD_CLAUSES[1]]): ((), "unknown"),
    "This form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ("MPL-2.0",),
        "copyleft",
    ),
    "// SPDX-License-Identifier: Apache-2.0 OR MIT\nint x;": (
        ("Apache-2.0", "MIT"),
        "permissive",
    ),
    "Distributed under the LGPLv2.1": (("LGPL-2.1-only",), "copyleft"),
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 Licence.": (
        ("CC-BY-NC-SA-4.0",),
        "noncommercial",
    ),
    "Released under the MIT License. " * 2
    + "Plain words. " * 200_000
    + "License: CC BY-SA 3.0": (
        ("MIT", "CC-BY-SA-3.0"),
        "copyleft",
    ),
}


def test_rules_reference_only_known_sentence_patterns_and_categories():
    for rule in LICENSE_RULES:
        assert rule.category in CATEGORIES
        assert {
            name.removesuffix("?") for name in rule.sentences.split()
        } <= SENTENCE_PATTERNS.keys()


def test_detects_licenses_without_shuffle_or_python_udf(spark):
    rows = [*enumerate(CASES), (None, MIT), (None, MIT)]
    result_df = scan_licenses(add_conflicting_columns(documents(spark, rows)))
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)
    expected = [(doc_id, *CASES[text], "extra") for doc_id, text in rows]
    assert_rows_equal(
        result_df.select("doc_id", "licenses", "license_category", "rules"), expected
    )


def test_identifies_license_sentences_in_order(spark):
    result_df = scan_licenses(
        documents(spark, [(1, MIT + "Ask us for another license.")])
    )
    expected = ("copyright", "reserved", "mit_grant", "mit_notice", "unknown")
    assert_rows_equal(result_df.select("license_sentences"), [(expected,)])


def test_detects_licenses_in_sample_data(spark, tables):
    license_by_notice = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    expected = [
        (
            row["doc_id"],
            tuple(
                name
                for notice, name in license_by_notice.items()
                if notice in row["text"]
            ),
        )
        for row in read_records(tables, "documents")
    ]
    assert_rows_equal(
        run_license_scan(spark, tables).select("doc_id", "licenses"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(scan_licenses(documents(spark, [])), [])
