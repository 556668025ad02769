import re

from growthlens.llm.licenses import parse_rules, scan_licenses, load_default_rules
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import assert_rows

LICENSE_STATEMENTS = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": [
        "apache-2.0-with-llvm-exception"
    ],
    "See the GNU Lesser General Public License, version 2.1.": ["lgpl-2.1"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa"],
    "Use it under the MIT\n * License or the Apache License, Version 2.0": [
        "apache-2.0",
        "mit",
    ],
    "This part is not licensed under the MIT License.": [],
    "Tous droits réservés.": ["all-rights-reserved"],
    "A summit license, and the MIT licensee.": [],
    "": [],
    None: [],
}


def test_most_specific_license_match_takes_precedence(frame):
    scanned = scan_licenses(frame(DOCS_SCHEMA, list(enumerate(LICENSE_STATEMENTS))))
    assert_rows(
        scanned.select("doc_id", "labels"), enumerate(LICENSE_STATEMENTS.values())
    )


def test_applies_rule_priority_containment_order_and_keyword_prefilter(frame):
    rules = parse_rules("""
        [high 0.9]
        strong b b c
        [low 0.5]
        overlapped d c d
        long e e f g
        twin e e f g
        inside f f
        crossing h g h
        gated missing a
        """)
    (row,) = scan_licenses(
        frame(DOCS_SCHEMA, [(1, "a b c d e f g h")]), rules
    ).collect()
    retained_matches = [
        (hit.label, hit.first_word, hit.n_words) for hit in row.detections if hit.kept
    ]
    assert retained_matches == [("strong", 1, 2), ("long", 4, 3), ("crossing", 6, 2)]
    assert len(row.detections) == 6
    assert row.score == 0.9


def test_every_keyword_appears_in_its_rule_pattern():
    for rule in load_default_rules():
        re.compile(rule.pattern.encode())
        assert set(rule.keywords) <= {
            w.encode() for w in re.findall(r"\w+", rule.pattern)
        }, rule
