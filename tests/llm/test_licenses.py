"""Tests for detecting license notices in source files and web pages. Copyright holders are fictional."""

import random
import re

import pytest

from driftmap.llm.license_rules import INCIDENTAL_MENTIONS, LICENSE_RULES, UNKNOWN
from driftmap.llm.licenses import scan_licenses
from tests.llm import corpus

BSD = """/* Copyright (c) 2019 Example Works. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice,
 *    this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation.
"""
BSD_NO_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Works nor the names of its contributors may be
 *    used to endorse or promote products derived from this software."""
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND. '
GPL = """// This program is free software; you can redistribute it and/or modify it under
// the terms of the GNU General Public License as published by the Free Software
// Foundation; either version 2 of the License, or (at your option) any later version."""
LGPL_TEXT = "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nOr convey it under the GNU GPL."
MPL_TEXT = "MOZILLA PUBLIC LICENSE\nVersion 1.1\n\n1. Definitions. Copyright (C) ____. All Rights Reserved."
PSF_TEXT = "PYTHON SOFTWARE FOUNDATION LICENSE VERSION 2\n---\n\nIts notice, All Rights Reserved, stays."
UNRATED_SPDX_HEADER = (
    "/* SPDX-License-Identifier: (Made-Up-1.2 WITH Some-exception) AND MIT */"
)
TIED_SPDX_HEADER = "SPDX-License-Identifier: MIT OR Zlib OR ISC"

CASES = {
    BSD: ["BSD-2-Clause"],
    BSD + BSD_NO_ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_GRANT + WARRANTY_DISCLAIMER: ["MIT-0"],
    MIT_NOTICE + MIT_GRANT: [],
    GPL: ["GPL-2.0-or-later"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Available under GPLv3+ or under the LGPL v2.1": [
        "GPL-3.0-or-later",
        "LGPL-2.1-only",
    ],
    "SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
    "// SPDX-License-Identifier: MIT\nint main() {}": ["MIT"],
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": ["MIT", "GPL-3.0-only"],
    "// SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR Apache-2.0 OR MIT\nint x;": [
        "GPL-2.0-or-later",
        "Apache-2.0",
        "MIT",
    ],
    "Dual licensed under the MIT and GPL licenses.": ["MIT", "GPL"],
    "Use it under either the Artistic License 2.0 or a BSD license.": [
        "Artistic-2.0",
        "BSD",
    ],
    "This is not licensed under the MIT or GPL licenses.": [],
    "The study ran under MIT and Example College rules.": [],
    "SPDX-License-Identifier: MIT-0": ["MIT-0"],
    "See https://creativecommons.org/licenses/by-nc-sa/2.5/ for the terms.": [
        "CC-BY-NC-SA-2.5"
    ],
    "Terms: https://opensource.org/licenses/BSD-3-Clause": ["BSD-3-Clause"],
    "under the terms of the GNU Free Documentation License, Version 1.3 or any later version": [
        "GFDL-1.3-or-later"
    ],
    "This font is licensed under the SIL Open Font License, Version 1.1.": ["OFL-1.1"],
    "Use of it is governed by the Business Source License 1.1.": ["BUSL-1.1"],
    "Licensed under the Apache Licence, Version 2.0.": ["Apache-2.0"],
    "It is subject to the terms of the Mozilla Public License, v. 2.0. If not, ask.": [
        "MPL-2.0"
    ],
    "LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!": ["CC-BY-NC-4.0"],
    "under a Creative Commons Attribution-ShareAlike 3.0 Unported License": [
        "CC-BY-SA-3.0"
    ],
    "some words\nAll rights reserved.": ["All-Rights-Reserved"],
    "This is not licensed under the MIT License.": [],
    "This project is not under the MIT license.": [],
    "This code may not be used under the GPL.": [],
    "You can't copy or distribute this file under the terms of the GPL or the LGPL.": [],
    "It is neither under the GPL nor under the MIT license.": [],
    "This package is not MIT licensed.": [],
    "It is not released under the GPL but under the MIT license.": ["MIT"],
    "It may not be used except under the GPL.": ["GPL"],
    "Do not edit\nLicensed under the GPL": ["GPL"],
    "This package is MIT licensed.": ["MIT"],
    "MIT licensed the patent to a company.": [],
    "The licence of this package is MIT.": ["MIT"],
    "SPDX-License-Identifier: Python-2.0": ["Python-2.0"],
    "It runs under Python 2.0 without a license.": [],
    UNRATED_SPDX_HEADER: ["Made-Up-1.2", "MIT"],
    LGPL_TEXT: ["LGPL-3.0-only"],
    MPL_TEXT: ["MPL-1.1"],
    PSF_TEXT: ["PSF-2.0"],
    'The "Artistic License"\n\nPreamble': ["Artistic"],
    TIED_SPDX_HEADER: ["MIT", "Zlib", "ISC"],
    "She studied at MIT and has a driving license. The apache flew under the bridge.": [],
    "Plain words. " * 50_000 + "Released under the MIT License.": ["MIT"],
    "Released under the MIT License\nImages are under CC BY-ND\nText under the MIT license": [
        "MIT",
        "CC-BY-ND",
    ],
    "": [],
    None: [],
}


@pytest.fixture(scope="module")
def results(spark):
    return sorted(
        scan_licenses(corpus.documents(spark, list(enumerate(CASES)))).collect()
    )


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_in_notice(results, number):
    assert results[number].licenses == list(CASES.values())[number]


def test_reports_sentence_ids_and_strictest_license(results):
    assert results[0].sentence_ids == [
        "copyright",
        "all_rights",
        "bsd_grant",
        "bsd_source",
        "bsd_binary",
    ]
    assert [(row.license, row.category) for row in results[-3:]] == [
        ("CC-BY-ND", "restricted"),
        *[(None, None)] * 2,
    ]


def test_unrated_license_outranks_permissive_and_ties_break_by_name_descending(results):
    strictest = [
        results[list(CASES).index(text)][2:4]
        for text in (UNRATED_SPDX_HEADER, TIED_SPDX_HEADER)
    ]
    assert strictest == [("Made-Up-1.2", "unrated"), ("Zlib", "permissive")]


def reference_match_licenses(sentence_ids):
    """Return the licenses matching the sentence IDs, using one linear scan per rule."""
    for context, mention_pattern in INCIDENTAL_MENTIONS.items():
        if re.search(context, " ".join(sentence_ids)):
            adjacent_pairs = zip([None, *sentence_ids], sentence_ids)
            sentence_ids = [
                current
                for previous, current in adjacent_pairs
                if previous == "title" or not re.fullmatch(mention_pattern, current)
            ]
    unmatched, matches = dict(enumerate(sentence_ids)), {}
    for rule in LICENSE_RULES:
        optional_prefix = [] if rule.sentences == "all_rights" else ["all_rights?"]
        for start in list(unmatched):
            cursor = start
            for step in [*optional_prefix, *rule.sentences.split()]:
                next_index = next(
                    (
                        index
                        for index in (cursor, cursor + 1)
                        if unmatched.get(index) != UNKNOWN
                    ),
                    cursor + 2,
                )
                if unmatched.get(next_index) == step.rstrip("?"):
                    cursor = next_index + 1
                elif not step.endswith("?"):
                    break
            else:
                matches[start] = rule.license
                unmatched = {
                    index: sentence_id
                    for index, sentence_id in unmatched.items()
                    if not start <= index < cursor
                }
    return list(dict.fromkeys(matches[start] for start in sorted(matches)))


def test_scan_matches_reference_on_mixed_notices(spark):
    rng = random.Random(4)
    # Exclude SPDX tags, since their identifiers are reported without matching a rule.
    notices = [
        text for text in CASES if text and len(text) < 1000 and "SPDX" not in text
    ]
    texts = ["\n\n".join(rng.sample(notices, 3)) for _ in range(150)]
    for row in scan_licenses(corpus.documents(spark, list(enumerate(texts)))).collect():
        assert row.licenses == reference_match_licenses(row.sentence_ids)


def test_scan_preserves_rows_without_python_udfs_or_shuffles(spark, capsys):
    scanned_df = scan_licenses(
        corpus.documents(spark, [(None, GPL), (1, GPL), (1, GPL)])
    )
    assert [row.doc_id for row in scanned_df.collect()] == [None, 1, 1]
    scanned_df.explain()
    assert not re.search("EvalPython|Pandas|InArrow|Exchange", capsys.readouterr().out)
    assert scan_licenses(corpus.documents(spark, [])).collect() == []
