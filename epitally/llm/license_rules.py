"""Licence sentence patterns, and rules defining the sentence sequence of each licence.

Sentence patterns are Java regular expressions over normalised text: lower case, American spelling,
and single spaces in place of all punctuation except the dots in version numbers. Each licence name
that a sentence grants is prefixed with an underscore. The patterns quote the public licence texts
and their standard notices.
"""

from __future__ import annotations

from typing import NamedTuple

UNKNOWN = "unknown"
UNCLEAR = "unclear"
GAP = "..."

# Ordered from least to most restrictive.
CATEGORIES = (
    "none",
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    UNKNOWN,
    "restricted",
    "proprietary",
)

# Prefilter: every known sentence contains one of these stems or matches DATED_COPYRIGHT_PATTERN.
# Both are checked before normalisation, so each pattern needs a stem within a single word.
KEYWORDS = (
    "licen",
    "©",
    "(c)",
    "reserved",
    "permission",
    "warrant",
    "liable",
    "acknowledg",
    "misrepresent",
    "notice",
    "domain",
    "commons",
    "cc0",
    "cc by",
    "cc-by",
    "gpl",
    "under",
    "subject",
    "governed",
    "covered",
    "advertising",
    "endorse",
    "altered",
    "provided",
    "basis",
    "copy",
    "modify",
    "distribut",
    "reproduc",
    "hereby",
)
DATED_COPYRIGHT_PATTERN = r"c[^\p{L}\p{N}]+\d{4}"

# An unrecognised sentence is UNKNOWN if it states licence terms. If it only uses legal vocabulary,
# it is UNCLEAR, which interrupts a rule match but has no effect on its own.
_ACTS = "(?:copy|modify|distribute|redistribute|reproduce)"
_WORKS = "(?:software|program|package|library|code|work|content|material|document)"
TERMS_WORDING = (
    r"\b(?:licensed under|under (?!(?:the|this|that) license)(?:\S+ ){1,8}license"
    r"|hereby grant.{0,100}(?:license|permission|right)|permission is (?:hereby )?granted"
    rf"|(?:permission to(?: use)?|you may(?: not)?) {_ACTS} .{{0,60}}\b{_WORKS}"
    r"|(?:redistribut|reproduc)\w+ .{0,80}(?:prohibited|not permitted|written permission))"
)
LEGAL_WORDING = (
    r"\b(?:licensed|license (?:is|to|for)|under .{0,60}license|permission|redistribut)"
)


class Rule(NamedTuple):
    """A licence and its ordered sentence identifiers.

    ``?`` marks an optional sentence, and ``...`` matches any number of sentences in ``FILLERS``.
    """

    license: str
    category: str
    sentences: str


def _version_pattern(version: str) -> str:
    return rf" ?(?:version |v ?)?{version}(?:\.0)?(?![.\d])"


def _gnu_pattern(
    prefix: str, acronym: str, version: str | None, allow_later: bool = False
) -> str:
    name = f"(?:gnu )?(?:{prefix}general public license|{acronym})"
    publisher = "(?: as published by the free software foundation)?"
    if version is None:
        return rf"{name}(?!{publisher}(?: either)? ?(?:version |v ?)?\d)"
    or_later = rf"(?: of the license)?{publisher} or (?:at your option )?(?:any )?later"
    suffix = f"{or_later}(?: version)?" if allow_later else f"(?!{or_later})"
    return f"{name}{publisher}(?: either)?{_version_pattern(version)}{suffix}"


def _creative_commons_pattern(*terms: str) -> str:
    term_patterns = {
        "nc": "(?:nc|non ?commercial)",
        "sa": "(?:sa|share ?alike)",
        "nd": "(?:nd|no ?deriv(?:ative)?s)",
    }
    required_terms = "".join(f" {term_patterns[term]}" for term in terms)
    any_term = "|".join(term_patterns.values())
    return rf"(?:cc|creative commons) (?:by|attribution){required_terms}(?! (?:{any_term})\b)"


# The name prefix, acronym, category and versions of each GNU licence.
_GNU = [
    ("", "gpl", "copyleft", ("1.0", "2.0", "3.0")),
    ("(?:lesser|library) ", "lgpl", "weak_copyleft", ("2.0", "2.1", "3.0")),
    ("affero ", "agpl", "copyleft", ("3.0",)),
]
# Maps each licence to its category and the pattern for its name in a notice or an SPDX tag.
_NAMES = {
    "MIT": ("permissive", "mit|expat"),
    "ISC": ("permissive", "isc"),
    "Zlib": ("permissive", "zlib"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD-3-Clause": ("permissive", "bsd 3 clause|3 clause bsd|(?:new|modified) bsd"),
    "Apache-2.0": (
        "permissive",
        f"apache(?: software)?(?: license)?{_version_pattern('2')}",
    ),
    "BSL-1.0": ("permissive", f"boost software license|bsl{_version_pattern('1')}"),
    "MPL-2.0": (
        "weak_copyleft",
        f"(?:mozilla public license|mpl){_version_pattern('2')}",
    ),
    "EPL-2.0": (
        "weak_copyleft",
        f"(?:eclipse public license|epl){_version_pattern('2')}",
    ),
    "Unlicense": ("public_domain", "unlicense"),
    "CC0-1.0": ("public_domain", "(?:creative commons )?(?:cc0|cc zero)"),
    "CC-BY": ("permissive", _creative_commons_pattern()),
    "CC-BY-SA": ("copyleft", _creative_commons_pattern("sa")),
    "CC-BY-ND": ("restricted", _creative_commons_pattern("nd")),
    "CC-BY-NC": ("restricted", _creative_commons_pattern("nc")),
    "CC-BY-NC-SA": ("restricted", _creative_commons_pattern("nc", "sa")),
    "CC-BY-NC-ND": ("restricted", _creative_commons_pattern("nc", "nd")),
    **{
        f"{acronym.upper()}-{version}-{'or-later' if allow_later else 'only'}": (
            category,
            _gnu_pattern(
                prefix,
                acronym,
                version.removesuffix(".0").replace(".", r"\."),
                allow_later,
            ),
        )
        for prefix, acronym, category, versions in _GNU
        for version in versions
        for allow_later in (False, True)
    },
    **{
        acronym.upper(): (category, _gnu_pattern(prefix, acronym, None))
        for prefix, acronym, category, _ in _GNU
    },
}
_ANY_NAME = "|".join(pattern for _, pattern in _NAMES.values())
_TERMS_OF = (
    "(?:either |both )?(?:the terms (?:and conditions )?of )?(?:either )?(?:the |an? )?"
)
_SPDX_TAG = "spdx license identifier"
# These also name an institute, a consortium and two libraries, so they need licence context.
_AMBIGUOUS = r"(?:mit|isc|zlib|expat)\b"
_GRANT = (
    r"\b(?<!\bnot |\bnever |\bno longer |n t )(?:"
    rf"(?:licensed under|^license|{_SPDX_TAG}) {_TERMS_OF}"
    rf"|(?:released|distributed|available|published|provided|modify it) under {_TERMS_OF}"
    rf"(?!{_AMBIGUOUS}(?! license| and | or | see | (?:{_ANY_NAME})|$))"
    rf"|(?:subject to|governed by|covered by) {_TERMS_OF}(?!{_AMBIGUOUS}(?!.{{0,40}} license)))"
)
_BETWEEN_NAMES = (
    r"\G(?!\A)(?: (?:only|licenses?|and|or|the|an?|under|terms|of|at your option|alternatively"
    r"|version|v?[\d.]+|international|with(?: \S+){1,4}? exception)){0,12}? "
    rf"|\b(?:and|or) (?<={_SPDX_TAG} .{{1,300}})"
)
# Captures a grant phrase or list separator (group 1) and the licence name after it (group 2).
GRANTED_NAME = rf"({_GRANT}|{_BETWEEN_NAMES})({_ANY_NAME})\b"

# Long licences are identified by these key phrases, which span each text from title to end.
KEY_PHRASES = {
    "apache_title": "apache license version 2.0 january 2004",
    "apache_grant": "irrevocable copyright license to reproduce prepare derivative works of",
    "apache_copies": "recipients of the work or derivative works a copy of this license",
    "apache_end": "by reason of your accepting any such warranty or additional liability",
    "gpl2_title": "gnu general public license version 2 june 1991",
    "gpl3_title": "gnu general public license version 3 29 june 2007",
    "agpl3_title": "gnu affero general public license version 3 19 november 2007",
    "lgpl2_title": "gnu library general public license version 2 june 1991",
    "lgpl21_title": "gnu lesser general public license version 2.1 february 1999",
    "lgpl3_title": "gnu lesser general public license version 3 29 june 2007",
    "gnu_verbatim": "permitted to copy and distribute verbatim copies of this license document",
    "gnu2_share": "at no charge to all third parties under the terms of this license",
    "gnu3_grant": "all rights granted under this license are granted for the term of copyright",
    "gnu3_share": "you must license the entire work as a whole under this license",
    "gnu_onward_grant": "the recipient automatically receives a license from the original",
    "gnu_end": "as permitted above be liable to you for damages including any general special",
    "gnu_appendix": "attach the following notices to the",
    "lgpl3_grant": "the terms and conditions of version 3 of the gnu general public license",
    "lgpl3_end": "can decide whether future versions of the gnu lesser general public license",
    "mpl_source": "means source code form to which the initial contributor has attached the notice",
    "mpl_grant": "hereby grants you a world wide royalty free non exclusive license",
    "mpl_share": "or to which you contribute must be under the terms of this license",
    "mpl_end": "exhibit a source code form license notice",
    "cc0_title": "cc0 1.0 universal",
    "cc0_grant": "waives abandons and surrenders all of affirmer s copyright and related rights",
    "cc0_fallback": "public license fallback",
    "cc0_end": "creative commons is not a party to this document",
}

SENTENCES = {
    "copyright": r"copyright (?:c|\d{4})|^c \d{4}|^copyright",
    "rights_reserved": "all rights reserved",
    "public_domain": "(?<!not )(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all",
    "isc_grant": (
        "permission to use copy modify and(?: or)? distribute this software for any purpose "
        "with or without fee is hereby granted provided that"
    ),
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked as such",
    "as_is": "software is provided (?:by .{0,120})?as is|on an as is basis|without any warranty",
    "no_liability": "in no event (?:shall|will) .{0,120}be (?:held )?liable",
    "compliance": "you may not use this file except in compliance with the license",
    "unlisted_grant": (
        rf"{_SPDX_TAG}(?: .{{1,300}}? (?:and|or))? (?!_|later\b)\w+"
        r"|_\w+ (?:and|or) (?!later\b)[^_]{1,40} licenses"
    ),
    **KEY_PHRASES,
    **{f"under_{name}": f"_(?:{pattern})" for name, (_, pattern) in _NAMES.items()},
}

# Sentences allowed between the key phrases of a long licence. Excludes grants of other licences.
FILLERS = (
    UNKNOWN,
    UNCLEAR,
    "copyright",
    "as_is",
    "no_liability",
    "under_GPL",
    "under_LGPL",
)

_GNU2_TERMS = "... gnu_verbatim ... gnu2_share ... gnu_onward_grant ... gnu_end"
_GNU3_TERMS = (
    "... gnu_verbatim ... gnu3_grant ... gnu3_share ... gnu_onward_grant ... gnu_end"
)
_GNU_TEXTS = [
    ("GPL-2.0", "copyleft", f"gpl2_title {_GNU2_TERMS}"),
    ("GPL-3.0", "copyleft", f"gpl3_title {_GNU3_TERMS}"),
    ("AGPL-3.0", "copyleft", f"agpl3_title {_GNU3_TERMS}"),
    ("LGPL-2.0", "weak_copyleft", f"lgpl2_title {_GNU2_TERMS}"),
    ("LGPL-2.1", "weak_copyleft", f"lgpl21_title {_GNU2_TERMS}"),
]

# Each rule consumes the sentences it matches, so longer rules precede the rules they contain.
RULES = (
    # The notice in the appendix of a GNU licence is only an example, and grants no later version.
    *(
        Rule(f"{name}-only", category, f"{terms}{appendix}")
        for name, category, terms in _GNU_TEXTS
        for appendix in (f" ... gnu_appendix ... under_{name}-or-later", "")
    ),
    Rule(
        "LGPL-3.0-only",
        "weak_copyleft",
        "lgpl3_title ... gnu_verbatim ... lgpl3_grant ... lgpl3_end",
    ),
    Rule(
        "Apache-2.0",
        "permissive",
        "apache_title ... apache_grant ... apache_copies ... apache_end",
    ),
    Rule(
        "MPL-2.0", "weak_copyleft", "mpl_source ... mpl_grant ... mpl_share ... mpl_end"
    ),
    Rule(
        "CC0-1.0",
        "public_domain",
        "cc0_title ... under_CC0-1.0 ... cc0_grant ... cc0_fallback ... cc0_end",
    ),
    Rule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement as_is no_liability?",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_endorsement as_is no_liability?",
    ),
    Rule(
        "BSD-2-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary as_is no_liability?",
    ),
    Rule("MIT", "permissive", "mit_grant mit_notice as_is no_liability?"),
    Rule("ISC", "permissive", "isc_grant as_is no_liability?"),
    Rule(
        "Zlib", "permissive", "as_is no_liability zlib_grant zlib_origin zlib_altered"
    ),
    *(
        Rule(name, category, f"under_{name} compliance? as_is?")
        for name, (category, _) in _NAMES.items()
    ),
    Rule("Public-Domain", "public_domain", "public_domain as_is? no_liability?"),
    Rule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)

# A copyright line with "all rights reserved" often directly precedes a licence grant.
PREAMBLE = "copyright rights_reserved?"
