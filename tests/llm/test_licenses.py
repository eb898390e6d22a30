"""Tests for license detection on realistic notices. Copyright holders are fictional and license texts are abridged."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from spinledger.llm import licenses
from spinledger.llm.clues import extract_required_literals
from spinledger.llm.license_rules import (
    LICENSE_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    SYNONYMS,
    LicenseRule,
)
from spinledger.llm.licenses import scan_licenses
from tests.llm.corpus import assert_native_plan, documents, generate_text
from tests.support.rows import assert_rows

BSD = """/* Copyright (c) 2020 Example Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_THIRD_CLAUSE = """ * 3. The name of the author may not be used to endorse or promote products
 *    derived from this software without specific prior written permission."""
BSD_ADVERTISING_CLAUSE = """ * 3. All advertising materials mentioning features or use of this software
 *    must display the following acknowledgement: This product includes software by Example Inc.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES."""
ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies"
MIT = """Permission is hereby granted, free of charge, to any person obtaining
a copy of this software, to deal in the Software without restriction.
"""
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies.\n"
GPL_HEADER = """# This program is free software: you can redistribute it and/or modify it under the terms of the
# GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1."""
COPYRIGHT_NOTICES = (
    "Copyright 2019 Example Inc. All rights reserved.\nCopyright The Example Authors.\n"
)

CASES = [
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    ("junk.*** \nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "non_commercial"),
    ("RELEASED UNDER THE MIT LICENCE", ["MIT"], "permissive"),
    (
        "All rights reserved.\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("All rights reserved.", ["all-rights-reserved"], "proprietary"),
    (
        "Available under a Creative Commons Attribution-ShareAlike 3.0 licence.",
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    (
        "This form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "Released under the MIT License. Parts are distributed under GPLv2.",
        ["GPL-2.0", "MIT"],
        "copyleft",
    ),
    (BSD, ["BSD-2-Clause"], "permissive"),
    (BSD + BSD_THIRD_CLAUSE, ["BSD-3-Clause"], "permissive"),
    (BSD + BSD_ADVERTISING_CLAUSE + BSD_THIRD_CLAUSE, ["BSD-4-Clause"], "permissive"),
    (ISC.format(ISC_NOTICE), ["ISC"], "permissive"),
    (ISC.format(""), ["0BSD"], "permissive"),
    ("SPDX-License-Identifier: MIT-0", ["MIT-0"], "permissive"),
    (
        MIT + 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
        ["MIT-0"],
        "permissive",
    ),
    ("Photos are licensed under CC BY-NC.", ["CC-BY-NC"], "non_commercial"),
    (
        "Published under a Creative Commons Attribution-NoDerivs licence.",
        ["CC-BY-ND"],
        "no_derivatives",
    ),
    ("Released under the CDDL.", ["CDDL"], "copyleft"),
    ("Licensed under CC BY-NC-SA 2.5", ["CC-BY-NC-SA-2.5"], "non_commercial"),
    (
        "Text is available under the GNU Free Documentation License.",
        ["GFDL"],
        "copyleft",
    ),
    (
        "Use of this software is governed by the Business Source License 1.1.",
        ["BUSL-1.1"],
        "proprietary",
    ),
    (
        "  GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nPreamble",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007",
        ["LGPL-3.0"],
        "copyleft",
    ),
    (
        "Apache License\nVersion 2.0, January 2004\n\n1. Definitions.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "We compared the Apache License, Version 2.0 with the Mozilla Public License 2.0.",
        [],
        None,
    ),
    (GPL_HEADER, ["LGPL-2.1"], "copyleft"),
    (MIT + MIT_NOTICE, ["MIT"], "permissive"),
    (MIT_NOTICE + MIT, [], None),
    (MIT + "No permission is given to competitors. " + MIT_NOTICE, [], None),
    (
        "This is not licensed under the MIT License. She studied at MIT and has a driving licence.",
        [],
        None,
    ),
    (
        generate_text(0, 50_000) + " All rights reserved." * 500,
        ["all-rights-reserved"],
        "proprietary",
    ),
    ("Published under Apache 2.0.", ["Apache-2.0"], "permissive"),
    ("This code is available under MIT.", ["MIT"], "permissive"),
    ("This file isn't licensed under the MIT License.", [], None),
    ("Nothing here is released under the MIT License.", [], None),
    ("No part of this work is released into the public domain.", [], None),
    (
        "It is not currently licensed under MIT or Apache 2.0, and it is not BSD licensed.",
        [],
        None,
    ),
    (
        "Not licensed under the GPL but released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("It is no toy and is not only available under MIT.", ["MIT"], "permissive"),
    (
        COPYRIGHT_NOTICES + "Licensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    (COPYRIGHT_NOTICES * 2000, ["all-rights-reserved"], "proprietary"),
    ("Licensed under the BSD license.", ["BSD"], "permissive"),
    ("This project is MIT licensed.", ["MIT"], "permissive"),
    ("Photo: CC BY-SA 4.0", ["CC-BY-SA-4.0"], "copyleft"),
    (
        "See https://creativecommons.org/licenses/by-nc/4.0/ for terms",
        ["CC-BY-NC-4.0"],
        "non_commercial",
    ),
    ("Name: example\nLicense: MIT", ["MIT"], "permissive"),
    (
        "GNU Free Documentation License\n Version 1.3, 3 November 2008",
        ["GFDL"],
        "copyleft",
    ),
    (None, [], None),
    ("", [], None),
]


def match_rule_names(text):
    """Yield the names of matching patterns by checking every sentence against every pattern."""
    for sentence in re.split(
        licenses._SENTENCE_END_PATTERN, (text or "").lower(), flags=re.ASCII
    ):
        normalized = re.sub(licenses._NON_WORD_PATTERN, " ", sentence).strip()
        for synonym in SYNONYMS:
            normalized = re.sub(*synonym, normalized)
        matches = {
            name: re.search(rf"\b(?:{pattern})(?!\S)", normalized)
            for name, pattern in SENTENCE_PATTERNS.items()
        }
        matched_names = [
            name
            for _, name in sorted(
                (match.start(), name) for name, match in matches.items() if match
            )
        ]
        yield from matched_names or ["unknown"] * any(
            keyword in sentence for keyword in LICENSE_KEYWORDS
        )


def resolve_licenses(names):
    def find_match_end(rule, pos):
        for step in rule.sentences.split():
            start = pos
            alternatives = step.rstrip("?*").split("|")
            while (
                names[pos:]
                and names[pos] in alternatives
                and (pos == start or step.endswith("*"))
            ):
                pos += 1
            if pos == start and step[-1] not in "?*":
                return None
        return pos

    matched_rules, pos = set(), 0
    while pos < len(names):
        rule, pos = next(
            ((rule, end) for rule in RULES if (end := find_match_end(rule, pos))),
            (None, pos + 1),
        )
        matched_rules.add(rule)
    return list(
        dict.fromkeys(
            rule.license for rule in RULES if rule in matched_rules and rule.license
        )
    )


def test_mixed_and_truncated_notices_match_brute_force(spark):
    rng = Random(0)
    notices = [text for text, *_ in CASES if text and len(text) < 1000]
    fragments = (
        notices
        + [" ".join(text.split(" ")[rng.randrange(4) :][:9]) for text in notices]
        + [generate_text(0, 20)]
    )
    rows = [
        (n, rng.choice([" ", "\n", ". "]).join(rng.choices(fragments, k=n % 5)))
        for n in range(400)
    ]
    result = scan_licenses(documents(spark, rows)).select(
        "doc_id", "license_sentences", "licenses"
    )
    assert_rows(
        result,
        [
            (doc_id, names, resolve_licenses(names))
            for doc_id, text in rows
            for names in [list(match_rule_names(text))]
        ],
    )


@pytest.mark.parametrize(
    ("pattern", "words"),
    [
        (r"\bfree (?:software|culture)s? now", ["culture", "software"]),
        (r"(?<!nevertheless )colou?r(?: scheme)?|x[a-z]{0,3}yz", ["colo", "yz"]),
        (r"long words|[0-9]+", [""]),
        (r"(?i)shout", [""]),
        (r"\x61bc", [""]),
    ],
)
def test_extract_required_literals(pattern, words):
    assert extract_required_literals([pattern]) == words


def test_detects_notices_and_ignores_mentions(spark):
    cases_with_ids = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    result = scan_licenses(
        documents(
            spark, [(doc_id, case[0]) for doc_id, case in cases_with_ids]
        ).withColumn("licenses", F.lit(1))
    )
    expected = [(doc_id, *case[1:], "mine") for doc_id, case in cases_with_ids]
    assert_rows(result.select("doc_id", "licenses", "license_category", "id"), expected)
    assert_native_plan(result)


def test_custom_sentence_patterns_and_rules(spark):
    custom_options = {
        "sentences": {
            "internal": "licensed for internal use",
            "ask": "ask for permission",
            "staff": "staff only",
        },
        "rules": [LicenseRule("in-house", "proprietary", "internal ask?")],
    }
    notice = "No warranty. Licensed for internal use; ask for permission. Staff only."
    result = scan_licenses(documents(spark, [(1, notice)]), **custom_options)
    assert_rows(
        result.select("license", "license_sentences"),
        [("in-house", ["unknown", "internal", "ask", "staff"])],
    )
    assert scan_licenses(documents(spark, []), **custom_options).collect() == []
