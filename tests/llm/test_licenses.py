"""Licence detection tests. The notices below are synthetic, based on public licence wording."""

from __future__ import annotations

import re
import textwrap
from pathlib import Path

import pytest
import regex

from epitally.llm import license_rules
from epitally.llm.license_rules import CATEGORIES, KEY_PHRASES, RULES, SENTENCES
from epitally.llm.licenses import NORMALISATION, SENTENCE_END, TAG_LINE, scan_licenses
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    make_edge_case_docs,
    random_text,
)
from tests.support import get_physical_plan

COPYRIGHT_HEADER = "Copyright (c) 2020 Example Inc. All rights reserved."
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright notice.",
    "3. All advertising materials mentioning features or use of this software must display the "
    "following acknowledgement: made by Example.",
    "4. Neither the name of Example nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED. '
    "IN NO EVENT SHALL THE COPYRIGHT HOLDER BE LIABLE FOR ANY DAMAGES.",
]
MIT = [
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software, subject to the following conditions:",
    "The above copyright notice and this permission notice shall be included in all copies.",
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.',
]
GPL = (
    "This program is free software; you can redistribute it and/or modify it under the terms of "
    "the GNU {}General Public License as published by the Free Software Foundation; either "
    "version {} of the License, or (at your option) any later version."
)
APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
    "except in compliance with the License. Software distributed under the License is distributed "
    'on an "AS IS" BASIS. See the License for the specific language governing permissions and '
    "limitations under the License."
)
# Licence texts installed on Debian-based systems, with their expected classifications.
SYSTEM_FOLDER = Path("/usr/share/common-licenses")
FULL_TEXTS = {
    "Apache-2.0": (["Apache-2.0"], "permissive"),
    "BSD": (["BSD-3-Clause"], "permissive"),
    "CC0-1.0": (["CC0-1.0"], "public_domain"),
    "GPL-2": (["GPL-2.0-only"], "copyleft"),
    "GPL-3": (["GPL-3.0-only"], "copyleft"),
    "LGPL-2": (["LGPL-2.0-only"], "weak_copyleft"),
    "LGPL-2.1": (["LGPL-2.1-only"], "weak_copyleft"),
    "LGPL-3": (["LGPL-3.0-only"], "weak_copyleft"),
    "MPL-2.0": (["MPL-2.0"], "weak_copyleft"),
    "Artistic": ([], "unknown"),
    "GFDL-1.3": ([], "unknown"),
}
PATTERNS = {
    name: regex.compile(rf"\b(?:{pattern})\b") for name, pattern in SENTENCES.items()
}


def as_comment(*sentences):
    return textwrap.indent(
        textwrap.fill(" ".join([COPYRIGHT_HEADER, *sentences]), 50), " * "
    )


CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "Released under MIT.": (["MIT"], "permissive"),
    "Distributed under Apache 2.0.": (["Apache-2.0"], "permissive"),
    "Available under MPL 2.0.": (["MPL-2.0"], "weak_copyleft"),
    "a | b\nLicensed under the Apache License, Version 2.0.\nx": (
        ["Apache-2.0"],
        "permissive",
    ),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC"], "restricted"),
    "Licenced under CC BY-NC-SA 4.0": (["CC-BY-NC-SA"], "restricted"),
    "Available under Creative Commons Attribution-ShareAlike.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "weak_copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "# SPDX-License-Identifier: MIT\nimport os": (["MIT"], "permissive"),
    "This text is released into the public domain.": (
        ["Public-Domain"],
        "public_domain",
    ),
    COPYRIGHT_HEADER: (["All-Rights-Reserved"], "proprietary"),
    "Licensed under CC BY 4.0. Photos: all rights reserved.": (
        ["All-Rights-Reserved", "CC-BY"],
        "proprietary",
    ),
    as_comment(GPL.format("", 3)): (["GPL-3.0-or-later"], "copyleft"),
    as_comment(GPL.format("Lesser ", 2.1)): (["LGPL-2.1-or-later"], "weak_copyleft"),
    as_comment(*BSD): (["BSD-4-Clause"], "permissive"),
    as_comment(*BSD[:3], *BSD[4:]): (["BSD-3-Clause"], "permissive"),
    as_comment(*BSD[:3], BSD[5], *MIT): (["BSD-2-Clause", "MIT"], "permissive"),
    " ".join([BSD[0], BSD[2], BSD[1], BSD[5]]): ([], "unknown"),
    " ".join([*MIT[:2], "Sale needs our permission.", MIT[2]]): ([], "unknown"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": (
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    "/* SPDX-License-Identifier: GPL-2.0+ */": (["GPL-2.0-or-later"], "copyleft"),
    "SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note) OR BSD-3-Clause\na or b": (
        ["BSD-3-Clause", "GPL-2.0-only"],
        "copyleft",
    ),
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": (
        ["Apache-2.0"],
        "permissive",
    ),
    "SPDX-License-Identifier: LicenseRef-Ours AND MIT": (["MIT"], "unknown"),
    "Dual licensed under the MIT and GPL v3 licenses.": (
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    "Released under the MIT, ISC and GPL licenses.": (
        ["GPL", "ISC", "MIT"],
        "copyleft",
    ),
    "Licensed under the MIT and Example Corp licenses.": (["MIT"], "unknown"),
    "The research was covered by MIT Technology Review.": ([], "none"),
    "The book was published under MIT Press.": ([], "none"),
    "She asked her mother for permission to go out.": ([], "none"),
    "You may copy my homework.": ([], "none"),
    "He is a licensed plumber.": ([], "none"),
    "Reproduction without written permission is prohibited.": ([], "unknown"),
    " ".join(["Copyright (c) The Authors. All rights reserved.", *BSD[:3], BSD[5]]): (
        ["BSD-2-Clause"],
        "permissive",
    ),
    as_comment(APACHE): (["Apache-2.0"], "permissive"),
    "She studied at MIT and got a driving license.": ([], "none"),
    f"{random_text(1, 200_000)}. Released under the ISC license": (
        ["ISC"],
        "permissive",
    ),
}

# Minimal text matching each variant of every known sentence pattern.
MINIMAL_NOTICES = [
    "Copyright 2020",
    "(c) 2020",
    "© 2020",
    "[C] 2020",
    "All rights reserved",
    "Placed in the public domain",
    "Permission is hereby granted free of charge to any person obtaining a copy",
    "The above copyright notice and this permission notice shall be included in all",
    "Permission to use copy modify and distribute this software for any purpose with or without "
    "fee is hereby granted provided that",
    "Redistribution and use in source and binary forms with or without modification",
    "Redistributions of source code must retain the above copyright notice",
    "Redistributions in binary form must reproduce the above copyright notice",
    "All advertising materials mentioning features or use of this software must",
    "Be used to endorse or promote products derived from this software without",
    "Permission is granted to anyone to use this software for any purpose",
    "The origin of this software must not be misrepresented",
    "Altered source versions must be plainly marked as such",
    "Software is provided as is",
    "On an as is basis",
    "Without any warranty",
    "In no event will be liable",
    "You may not use this file except in compliance with the license",
    "SPDX license identifier other",
    *KEY_PHRASES.values(),
]
GRANT_PHRASES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "Published under",
    "Provided under",
    "Modify it under",
    "Subject to",
    "Governed by",
    "Covered by",
    "License",
    "SPDX license identifier",
]
LICENSE_NAMES = [
    "MIT",
    "ISC",
    "zlib",
    "new BSD",
    "simplified BSD",
    "Apache 2",
    "BSL 1",
    "MPL 2",
    "EPL 2",
    "Unlicense",
    "CC zero",
    "GPL",
    "LGPL",
    "AGPL",
    *(f"CC BY {terms}" for terms in ("", "SA", "ND", "NC", "NC SA", "NC ND")),
    *(
        f"{name} {suffix}"
        for name in (
            "GPL 1",
            "GPL 2",
            "GPL 3",
            "LGPL 2",
            "LGPL 2.1",
            "LGPL 3",
            "AGPL 3",
        )
        for suffix in ("", "or later")
    ),
]


def reference_identifiers(text):
    """Yield identifiers by matching every sentence against every pattern, with no keyword prefilter."""
    for sentence in regex.split(
        SENTENCE_END, regex.sub(TAG_LINE, r"\1. ", text.lower())
    ):
        for pattern, replacement in NORMALISATION:
            sentence = regex.sub(pattern, replacement.replace("$", "\\"), sentence)
        matches = {name: pattern.search(sentence) for name, pattern in PATTERNS.items()}
        if sorted_matches := sorted(
            (match.start(), name) for name, match in matches.items() if match
        ):
            yield from (name for _, name in sorted_matches)
        elif regex.search(license_rules.TERMS_WORDING, sentence):
            yield "unknown"
        elif regex.search(license_rules.LEGAL_WORDING, sentence):
            yield "unclear"


def reference_classification(identifiers):
    """Return the licences and category by scanning the identifier list for each rule."""

    def find_match_end(pattern, pos):
        for token in pattern.split():
            if token == "...":
                while remaining[pos] in license_rules.FILLERS:
                    pos += 1
            elif remaining[pos] == token.rstrip("?"):
                pos += 1
            elif not token.endswith("?"):
                return None
        return pos

    remaining = [*identifiers, "end"]
    matched_rules = []
    for rule in RULES:
        for start in range(len(remaining)):
            with_preamble = f"{license_rules.PREAMBLE} {rule.sentences}"
            if end := find_match_end(with_preamble, start) or find_match_end(
                rule.sentences, start
            ):
                remaining[start:end] = ["taken"] * (end - start)
                matched_rules.append(rule)
    categories = ["none", *(rule.category for rule in matched_rules)]
    categories += [
        "unknown" for name in remaining if name.endswith(("unknown", "_grant"))
    ]
    return sorted({rule.license for rule in matched_rules}), max(
        categories, key=CATEGORIES.index
    )


def assert_classifications(spark, expected):
    rows = (
        scan_licenses(make_corpus(spark, enumerate(expected)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.licenses, row.license_category) for row in rows] == list(
        expected.values()
    )
    for row in rows:
        assert reference_classification(row.license_sentences) == expected[row.text]
        if len(row.text) < 100_000:
            assert row.license_sentences == list(reference_identifiers(row.text))


def test_keyword_prefilter_keeps_all_known_sentences(spark):
    texts = [
        *MINIMAL_NOTICES,
        *(f"{grant} {name}" for grant in GRANT_PHRASES for name in LICENSE_NAMES),
    ]
    texts = [
        re.sub("( (to|by) (MIT|ISC|zlib))$", r"\1 license", text) for text in texts
    ]
    texts += [text.replace(" ", "\n * ") for text in texts]
    rows = scan_licenses(make_corpus(spark, enumerate(texts))).collect()
    skipped = [row.text for row in rows if not SENTENCES.keys() & row.license_sentences]
    assert not skipped, f"{len(skipped)} of {len(rows)} skipped"
    assert {name for row in rows for name in row.license_sentences} == SENTENCES.keys()


def test_classifies_notices_and_full_texts(spark):
    assert_classifications(spark, CASES)


@pytest.mark.skipif(
    not SYSTEM_FOLDER.is_dir(), reason="This system has no licence texts"
)
def test_classifies_full_concatenated_and_truncated_system_licenses(spark):
    texts = {
        name: (SYSTEM_FOLDER / name).read_text(encoding="utf-8") for name in FULL_TEXTS
    }
    expected = {
        texts[name]: classification for name, classification in FULL_TEXTS.items()
    }
    expected[texts["Apache-2.0"] + texts["GPL-3"]] = (
        ["Apache-2.0", "GPL-3.0-only"],
        "copyleft",
    )
    expected[texts["GPL-2"].split("END OF TERMS")[0]] = FULL_TEXTS["GPL-2"]
    expected[textwrap.indent(texts["MPL-2.0"], "# ")] = FULL_TEXTS["MPL-2.0"]
    expected[texts["Apache-2.0"][:5000]] = ([], "unknown")
    assert_classifications(spark, expected)


def test_output_overwrites_existing_columns(spark):
    columns = ("licenses", "license_category", "license_sentences")
    docs = spark.range(1).selectExpr(
        "'License: MIT' AS text", *[f"0 AS {name}" for name in columns]
    )
    assert scan_licenses(docs).first()[1:] == (["MIT"], "permissive", ["under_MIT"])


def test_edge_cases_have_no_license_and_plan_has_no_shuffle_or_python_udf(spark):
    result = scan_licenses(make_corpus(spark, make_edge_case_docs()))
    classifications = result.select(
        "license_sentences", "licenses", "license_category"
    ).collect()
    assert classifications == [([], [], "none")] * len(make_edge_case_docs())
    assert_extra_columns_preserved(result)
    plan = get_physical_plan(
        scan_licenses(spark.range(3).selectExpr("string(id) AS text"))
    )
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)


def test_rules_use_known_sentences_and_categories():
    for rule in RULES:
        assert rule.category in CATEGORIES
        assert {name.rstrip("?") for name in rule.sentences.split()} <= {
            *SENTENCES,
            "...",
        }


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_corpus(spark, [])).collect() == []
