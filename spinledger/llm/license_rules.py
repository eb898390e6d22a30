"""Sentence patterns and sequence rules for identifying common licenses."""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license, its category, and the sequence of sentences that identifies it.

    Sentence names are space-separated. ``a|b`` matches either name, a trailing ``?`` makes a step optional, and ``*``
    matches zero or more. A rule without a license consumes its sentences without reporting a match.
    """

    license: str | None
    category: str | None
    sentences: str


# Categories ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)

# An unrecognized sentence counts as legal wording if its lowercased text contains one of these keywords.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights",
    "warrant",
    "permission",
    "released under",
    "distributed under",
    "redistribut",
    "advertising materials",
    "liable",
    "domain",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
)

_GRANT_VERB_PATTERN = (
    r"(?:licensed|released|distributed|published|available|provided|offered|modify it)"
)
_DEDICATION_PATTERN = (
    r"(?:released|placed|dedicated)(?: \S++){0,3} (?:in|into|to) the public domain"
)

# Matches a negation before a verb: "is not", "isn't", or a negative subject like "nothing here is".
_NEGATION_PATTERN = (
    r"\b(?:(?:not|never|cannot|no longer|(?:is|are|was|were|has|have|ca|wo)n t)"
    r"|(?:nothing|none|neither|no)(?: (?!(?:and|but|it|so|is|are)\b)\S++){0,8} (?:is|are|was|were|be|been))"
    r"(?: (?:be|been|being|yet|(?!only)[a-z]++(?<=ly)))*+"
)

# Normalizing replacements, applied in order after a sentence is reduced to lowercase words and numbers.
SYNONYMS = (
    (r"licenc", "licens"),
    (
        rf"{_NEGATION_PATTERN} (?:{_GRANT_VERB_PATTERN} under|subject to|governed by|{_DEDICATION_PATTERN})\b",
        "nogrant",
    ),
    (
        rf"{_NEGATION_PATTERN}(?: (?!(?:only|and|but|is|are)\b)\S++){{1,4}} licensed\b(?! under)",
        "nogrant",
    ),
    (r"\bcreativecommons org licenses\b", "licensed under cc"),
    (r"\bcreativecommons org publicdomain zero\b", "licensed under cc0"),
    (r"\b(?:gnu )?affero (?:general public license|gpl)", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) (?:general public license|gpl)", "lgpl"),
    (r"\b(?:gnu )?general public license", "gpl"),
    (r"\bgnu (?=[al]?gpl)", ""),
    (r"(?: version | v ?|(?<=gpl)v?)(?=[0-9])", " "),
    (r"\bcreative commons(?: cc\b)?", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r"\.0\b", ""),
)

# The combinations of Creative Commons terms, each with its category.
_CC_VARIANTS = (
    ("by nc nd", "non_commercial"),
    ("by nc sa", "non_commercial"),
    ("by nc", "non_commercial"),
    ("by nd", "no_derivatives"),
    ("by sa", "copyleft"),
    ("by", "permissive"),
)
# Maps an identifier's version suffix to the pattern that follows the terms in a sentence. Many notices omit it.
_CC_VERSIONS = {
    "-4.0": " 4",
    "-3.0": " 3",
    "-2.5": r" 2\.5",
    "-2.0": " 2",
    "": r"(?! (?:nc|nd|sa|[234])\b)",
}

# Licenses that a single sentence can grant, as (SPDX identifier, category, normalized name pattern).
NAMED_LICENSES = (
    ("AGPL-3.0", "copyleft", r"agpl[a-z ]{0,70} 3"),
    ("LGPL-3.0", "copyleft", r"lgpl[a-z ]{0,70} 3"),
    ("LGPL-2.1", "copyleft", r"lgpl[a-z ]{0,70} 2\.1"),
    ("GPL-3.0", "copyleft", r"gpl[a-z ]{0,70} 3"),
    ("GPL-2.0", "copyleft", r"gpl[a-z ]{0,70} 2"),
    ("AGPL", "copyleft", r"agpl(?![a-z ]{0,70} 3\b)"),
    ("LGPL", "copyleft", r"lgpl(?![a-z ]{0,70} (?:3|2\.1)\b)"),
    ("GPL", "copyleft", r"gpl(?![a-z ]{0,70} [23]\b)"),
    ("MPL-2.0", "copyleft", r"(?:mozilla public license|mpl) 2"),
    ("EPL-2.0", "copyleft", r"(?:eclipse public license|epl) 2"),
    ("EPL-1.0", "copyleft", r"(?:eclipse public license|epl) 1"),
    ("EUPL-1.2", "copyleft", r"(?:european union public license|eupl) 1\.2"),
    ("CDDL", "copyleft", r"common development and distribution license|cddl"),
    ("GFDL", "copyleft", r"gnu (?:free documentation license|fdl)|gfdl"),
    ("ODbL-1.0", "copyleft", r"(?:open data commons )?open database license|odbl"),
    ("SSPL-1.0", "copyleft", r"server side public license|sspl"),
    ("BUSL-1.1", "proprietary", r"business source license|busl"),
    ("Apache-2.0", "permissive", r"apache(?: software)?(?: license)? 2"),
    ("Apache", "permissive", r"apache(?: software)?+(?: license\b)?+(?! 2\b)"),
    ("MIT", "permissive", r"mit(?! (?:0|no by)\b)"),
    ("MIT-0", "permissive", r"mit (?:0|no by)"),
    ("BSD-4-Clause", "permissive", r"bsd 4 clause|(?:4 clause|original) bsd"),
    ("BSD-3-Clause", "permissive", r"bsd 3 clause|(?:3 clause|new|modified) bsd"),
    ("BSD-2-Clause", "permissive", r"bsd 2 clause|(?:2 clause|simplified) bsd"),
    ("0BSD", "permissive", r"0bsd|bsd zero clause|zero clause bsd"),
    (
        "BSD",
        "permissive",
        r"(?<!clause )(?<!original )(?<!new )(?<!ified )bsd(?! (?:[234]|zero) clause)(?: style)?",
    ),
    ("ISC", "permissive", r"isc"),
    ("BSL-1.0", "permissive", r"boost software license|bsl 1"),
    ("Zlib", "permissive", r"zlib"),
    ("Unlicense", "public_domain", r"unlicense"),
    ("CC0-1.0", "public_domain", r"(?:cc )?cc0|cc zero"),
    *(
        (
            f"CC-{terms}{version}".upper().replace(" ", "-"),
            category,
            f"cc {terms}{version_pattern}",
        )
        for terms, category in _CC_VARIANTS
        for version, version_pattern in _CC_VERSIONS.items()
    ),
)

# Titles of licenses that are copied in full into a standalone file, which has no grant sentence.
TITLE_PATTERNS = {
    "AGPL-3.0": r"agpl 3 19 november 2007",
    "LGPL-3.0": r"lgpl 3 29 june 2007",
    "LGPL-2.1": r"lgpl 2\.1 february 1999",
    "GPL-3.0": r"gpl 3 29 june 2007",
    "GPL-2.0": r"gpl 2 june 1991",
    "GFDL": r"gnu free documentation license 1\.[123](?: 3)? (?:march|november) 200[028]",
    "MPL-2.0": r"^mozilla public license 2$",
    "Apache-2.0": r"apache license 2 january 2004",
    "BSL-1.0": r"boost software license 1 august 17th 2003",
}

# Wording that must precede a license name for the sentence to count as a grant rather than a mention.
_GRANT_PATTERN = (
    rf"(?:{_GRANT_VERB_PATTERN} under|subject to|governed by|spdx license identifier|^license)"
    r"(?: the terms(?: and conditions)? of)?(?: either| both)?(?:(?: \S++){1,6}? (?:or|and))?(?: the| an?)?"
)
# Image credits state their Creative Commons terms without a grant verb.
_CREDIT_PATTERN = r"(?:photo|image|picture|figure|credit)s?(?: \S++){0,8}?(?= cc0?\b)"

# Patterns matched against normalized sentences. The phrases come from the published license texts.
SENTENCE_PATTERNS = {
    **{
        f"grants:{spdx}": rf"(?:{_GRANT_PATTERN}|{_CREDIT_PATTERN}) (?:{name})|(?:{name}) licensed"
        for spdx, _, name in NAMED_LICENSES
    },
    **{f"title:{identifier}": title for identifier, title in TITLE_PATTERNS.items()},
    "copyright": r"^copyright|copyright (?:c )?[0-9]{4}",
    "reserved": r"all rights reserved",
    "denial": r"nogrant",
    "dedication": _DEDICATION_PATTERN,
    "no_copying": r"(?:may not be|no part of .{0,60} may be) (?:copied|reproduced).{0,200} without .{0,40}permission",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice .{0,40}shall be included",
    "isc_permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "isc_notice": r"the above copyright notice and this permission notice appear in all copies",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software without",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "unencumbered": r"this is free and unencumbered software",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "license_copy": r"you (?:may obtain|should have received) a copy of the",
    "see_license": r"see the (?:license|[al]?gpl) for (?:the specific language|more details)",
    "no_warranty": r"(?:provided .{0,60}|distributed on an )as is|without any warranty",
    "no_liability": r"in no event (?:shall|will) .{0,80} be (?:held )?liable",
}

_COPYRIGHT_NOTICES = "copyright|reserved*"

# Earlier rules take precedence and consume their sentences, so BSD-3-Clause is not also reported as BSD-2-Clause.
# A license also consumes the copyright and "all rights reserved" notices immediately before it.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_COPYRIGHT_NOTICES} bsd_permission bsd_source bsd_binary bsd_advertising",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        f"{_COPYRIGHT_NOTICES} bsd_permission bsd_source bsd_binary bsd_endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        f"{_COPYRIGHT_NOTICES} bsd_permission bsd_source bsd_binary",
    ),
    LicenseRule("MIT", "permissive", f"{_COPYRIGHT_NOTICES} mit_permission mit_notice"),
    LicenseRule(
        "MIT-0", "permissive", f"{_COPYRIGHT_NOTICES} mit_permission no_warranty"
    ),
    LicenseRule("ISC", "permissive", f"{_COPYRIGHT_NOTICES} isc_permission isc_notice"),
    LicenseRule(
        "0BSD", "permissive", f"{_COPYRIGHT_NOTICES} isc_permission no_warranty"
    ),
    LicenseRule(
        "Zlib",
        "permissive",
        f"{_COPYRIGHT_NOTICES} no_warranty no_liability zlib_permission",
    ),
    LicenseRule("Unlicense", "public_domain", "unencumbered dedication"),
    *(
        LicenseRule(identifier, category, f"{_COPYRIGHT_NOTICES} grants:{identifier}")
        for identifier, category, _ in NAMED_LICENSES
    ),
    *(
        LicenseRule(identifier, category, f"title:{identifier}")
        for identifier, category, _ in NAMED_LICENSES
        if identifier in TITLE_PATTERNS
    ),
    LicenseRule("public-domain", "public_domain", "dedication"),
    LicenseRule(
        "all-rights-reserved",
        "proprietary",
        f"reserved|no_copying {_COPYRIGHT_NOTICES}",
    ),
    LicenseRule(None, None, "copyright copyright*"),
)
