"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Sentence patterns match normalised text: lowercased, with "licence" spelled "license", "v2" expanded to
"version 2", and all punctuation except dots in version numbers replaced by single spaces.
"""

from __future__ import annotations

from typing import NamedTuple

# Category for SPDX identifiers not covered by any rule.
UNRATED = "unrated"

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    UNRATED,
    "restricted",
    "proprietary",
)

# Identifier for licence-related sentences that match no known pattern.
UNKNOWN = "unknown"


class LicenseRule(NamedTuple):
    """A rule that maps a sequence of sentence identifiers to an SPDX licence name.

    A trailing ``?`` marks an identifier as optional. Unknown sentences may appear between identifiers.
    """

    license: str
    category: str
    sentences: str


_GRANT_KEYWORDS = "under|subject to|governed by|covered by|license|identifier"
_GRANT_PREFIX = (
    f"(?:{_GRANT_KEYWORDS}) (?:(?:the )?terms of )?(?:either |both )?(?:the |an? )?"
)
_FSF_CLAUSE = r"(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either| only)?"

_GNU_FAMILIES = {
    "AGPL": (r"(?:gnu )?(?:affero general public license|agpl)", "copyleft", ["3.0"]),
    "LGPL": (
        r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        "weak_copyleft",
        ["2.1", "2.0", "3.0"],
    ),
    "GPL": (
        r"(?:gnu )?(?:general public license|gpl)",
        "copyleft",
        ["1.0", "2.0", "3.0"],
    ),
    "GFDL": (
        r"(?:gnu )?(?:free documentation license|gfdl)",
        "copyleft",
        ["1.1", "1.2", "1.3"],
    ),
}

# Other versioned licence families, as (name pattern, category, versions).
_VERSIONED_FAMILIES = {
    "AFL": ("academic free|afl", "permissive", ["2.1", "3.0"]),
    "Apache": ("apache(?: software)?", "permissive", ["1.1", "2.0"]),
    "Artistic": ("artistic", "weak_copyleft", ["1.0", "2.0"]),
    "BUSL": ("business source|busl", "restricted", ["1.1"]),
    "CDDL": (
        "common development and distribution|cddl",
        "weak_copyleft",
        ["1.0", "1.1"],
    ),
    "Elastic": ("elastic", "restricted", ["2.0"]),
    "EPL": ("eclipse public|epl", "weak_copyleft", ["1.0", "2.0"]),
    "EUPL": ("european union public|eupl", "copyleft", ["1.1", "1.2"]),
    "MPL": ("mozilla public|mpl", "weak_copyleft", ["1.1", "2.0"]),
    "ODbL": ("(?:open data commons )?open database|odbl", "copyleft", ["1.0"]),
    "ODC-By": ("open data commons attribution|odc by", "permissive", ["1.0"]),
    "OFL": ("(?:sil )?(?:open font|ofl)", "weak_copyleft", ["1.1"]),
    "PSF": ("python software foundation|psf", "permissive", ["2.0"]),
    "Python": ("(?<=identifier )python", "permissive", ["2.0"]),
    "SSPL": ("server side public|sspl", "restricted", ["1.0"]),
}

# Permissive licences whose names are ambiguous without context.
_SHORT_NAMES = ("MIT", "ISC", "Zlib", "PostgreSQL", "BSD", "Apache")

_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "ND": r"(?:nd|no ?deriv\w+)",
    "SA": "(?:sa|share ?alike)",
}
_CC_VARIANTS = {
    "CC-BY-NC-ND": "restricted",
    "CC-BY-NC-SA": "restricted",
    "CC-BY-NC": "restricted",
    "CC-BY-ND": "restricted",
    "CC-BY-SA": "copyleft",
    "CC-BY": "permissive",
}


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf" (?:license )?(?:version )?{major}" + (
        r"(?:\.0)?" if minor == "0" else rf"\.{minor}"
    )


def _short_name_pattern(name: str) -> str:
    """Build a regex matching ``name`` only before "license", at sentence end, or as an SPDX identifier."""
    return f"{name}(?: licenses?|$|(?<=identifier {name}))"


def _creative_commons_pattern(variant: str) -> str:
    terms = "".join(f" {_CC_TERMS[term]}" for term in variant.split("-")[2:])
    return f"(?:cc by|creative commons (?:attribution|by)){terms}"


# Licences granted by name in a single sentence, as (name pattern, category).
# Order matters: each name must precede any shorter name that is a prefix of it.
_NAMED_LICENSES = {
    **{
        f"{family}-{version}-only": (
            pattern + _FSF_CLAUSE + _version_pattern(version),
            category,
        )
        for family, (pattern, category, versions) in _GNU_FAMILIES.items()
        for version in versions
    },
    **{
        family: (pattern, category)
        for family, (pattern, category, _) in _GNU_FAMILIES.items()
    },
    **{
        variant
        + suffix: (
            _creative_commons_pattern(variant)
            + (_version_pattern(suffix[1:]) if suffix else ""),
            category,
        )
        for variant, category in _CC_VARIANTS.items()
        for suffix in ("-1.0", "-2.0", "-2.5", "-3.0", "-4.0", "")
    },
    "CC0-1.0": ("(?:cc0|creative commons (?:cc0|zero))", "public_domain"),
    **{
        f"{family}-{version}": (f"(?:{pattern}){_version_pattern(version)}", category)
        for family, (pattern, category, versions) in _VERSIONED_FAMILIES.items()
        for version in versions
    },
    "Artistic": ("artistic license", "weak_copyleft"),
    "MIT-0": ("mit (?:0|no attribution)", "permissive"),
    "0BSD": ("(?:0bsd|zero clause bsd)", "permissive"),
    "BSD-2-Clause": ("(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive"),
    "BSD-3-Clause": (
        "(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
        "permissive",
    ),
    "BSD-4-Clause": ("(?:bsd 4 clause|4 clause bsd)", "permissive"),
    "BSL-1.0": (r"(?:boost software license|bsl 1\.0)", "permissive"),
    "Unlicense": ("unlicense", "public_domain"),
    "WTFPL": ("wtfpl", "permissive"),
    **{
        name: (_short_name_pattern(name.lower()), "permissive") for name in _SHORT_NAMES
    },
}

# Match a granted licence name (group 1) and the "and" or "or" linking it to the next name in a list.
_KNOWN_LICENSE = f"(?:{'|'.join([*(pattern for pattern, _ in _NAMED_LICENSES.values()), *map(str.lower, _SHORT_NAMES)])})"
_NON_FINAL_LICENSE_NAME = (
    rf"((?:\G(?!^)|(?<!\S){_GRANT_PREFIX}){_KNOWN_LICENSE}"
    r"(?: license)?(?: only| or later)?(?: with(?: \S+){1,4}?)?)"
    rf" (?:and or|and|or) (?:the |an? )?(?={_KNOWN_LICENSE}(?!\S))"
)

# Negation scope extends to a grant across auxiliaries, adverbs and participles, or verbs and their object.
# Any other word, such as "but" or "except", ends the scope.
_NEGATION = r"not|never|no longer|cannot|\w+n t|neither|nor|(?:no part|none|nothing)(?: \S+){0,5}? (?:is|are|may)"
_USAGE_VERBS = "use|copy|modify|(?:re)?distribute|(?:re|sub)?license|release|publish|offer|provide|share"
_FILLER_WORDS = (
    r"(?: (?:be|been|being|to|yet|or|and|for|use|made|available|falls?|(?!only)\w+ly|\w+ed))*?"
    rf"(?:(?: (?:or )?(?:{_USAGE_VERBS}))+ (?:it|them|(?:the|this|these|our|any)(?: \S+){{0,2}}?))?"
)
_LICENSE_LIST = rf"{_KNOWN_LICENSE}(?: licenses?)?(?: (?:and|n?or) (?:under )?(?:the |an? )?{_KNOWN_LICENSE}(?: licenses?)?)*"
_DATE_SUFFIX = (
    r"(?: \d\d?)? (?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]* \d{4}"
)
_LICENSE_TITLE = rf"^(?=(?:\S+ ){{1,5}}license)(?:the )?({_KNOWN_LICENSE})(?: license)?(?={_DATE_SUFFIX}|$)"

# Rewrites that normalise other grant phrasings to "identifier <name>" and remove negated grants.
REWRITE_RULES = (
    (r"creativecommons org licenses ", "identifier cc "),
    (r"creativecommons org publicdomain zero", "identifier cc0"),
    (r"(?:opensource|spdx) org licenses? ", "identifier "),
    (_LICENSE_TITLE, "titled terms identifier $1"),
    (
        rf"(^|\b(?:is|are|an?|dual|not|\w+n t) )({_KNOWN_LICENSE}) licensed\b(?! (?:the|its|an?) )",
        "$1identifier $2",
    ),
    (
        rf"\blicense(?: (?:of|for)(?: \S+){{1,4}}?)? is (?:the |an? )?(?={_KNOWN_LICENSE}(?!\S))",
        "identifier ",
    ),
    (
        rf"\b(?:{_NEGATION}){_FILLER_WORDS} {_GRANT_PREFIX}{_LICENSE_LIST}(?!\S)",
        "denied terms",
    ),
    (_NON_FINAL_LICENSE_NAME, "$1 license identifier "),
)


def _grant_identifier(name: str) -> str:
    return "under_" + name.removesuffix("-only").lower().replace("-", "_").replace(
        ".", "_"
    )


# Maps each sentence identifier to a pattern for that sentence's distinguishing phrase.
SENTENCE_PATTERNS = {
    "denial": "denied terms",
    "title": "^titled terms",
    **{
        _grant_identifier(name): _GRANT_PREFIX + pattern
        for name, (pattern, _) in _NAMED_LICENSES.items()
    },
    "or_later": r"or (?:at your option )?(?:any )?later",
    "gnu_hope": "distributed in the hope that it will be useful but without any warranty",
    "gnu_copy": r"you should have received a copy of the gnu (?:\w+ )?general public license",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "under the license is distributed on an as is basis without warranties",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "copyright notice and this permission notice shall be included in all copies",
    "isc_grant": "modify and (?:or )?distribute this software for any purpose with or without fee",
    "isc_notice": "copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the (?:above )?copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "as_is": r"software is provided (?:by (?:\w+ ){1,8}?)?as is",
    "public_domain": r"(?:(?:released|placed|dedicated) (?:in|into|to)|this \w+ is in) the public domain",
    "no_copying": r"unauthori[sz]ed (?:copying|reproduction|distribution) (?:\S+ ){0,12}?prohibited",
    "all_rights": (
        "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
    ),
    "copyright": r"copyright (?:c )?\d{4}",
}

# Every known sentence contains a word stem from CUES. LEGAL_CUES flags unknown sentences as legal text.
CUES = (
    r"licen|right|under\b|subject|governed|covered|permi|warrant|redistrib|software|domain|unauthori"
    "|rechte|droits|derechos"
)
LEGAL_CUES = r"\blicens|\bcopyright"

# Incidental mentions within a licence's full text. When a text's identifiers match a key, identifiers
# matching the value are ignored unless they belong to a title.
INCIDENTAL_MENTIONS = {
    r"title under_[al]?gpl": r"under_[al]?gpl\w*",
    r"title under_gfdl": r"under_(?:gfdl|cc_by_sa)\w*",
    r"title under_(?:mpl|psf)": r"under_gpl|public_domain",
    r"title under_artistic": r"public_domain",
    r"title|(?:bsd|isc|mit|zlib|unlicense)_grant": r"all_rights",
}

# Rules are applied in order. A sentence consumed by one rule cannot match a later rule.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice"),
    LicenseRule("MIT-0", "permissive", "mit_grant as_is"),
    LicenseRule("ISC", "permissive", "isc_grant isc_notice"),
    LicenseRule("0BSD", "permissive", "isc_grant as_is"),
    LicenseRule("Zlib", "permissive", "as_is? zlib_grant zlib_origin"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant"),
    *(
        LicenseRule(
            name.replace("-only", "-or-later"),
            category,
            f"{_grant_identifier(name)} or_later",
        )
        for name, (_, category) in _NAMED_LICENSES.items()
        if name.endswith("-only")
    ),
    *(
        LicenseRule(name, category, _grant_identifier(name))
        for name, (_, category) in _NAMED_LICENSES.items()
    ),
    LicenseRule(
        "Apache-2.0", "permissive", "apache_compliance apache_copy? apache_as_is"
    ),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "no_copying"),
    LicenseRule("All-Rights-Reserved", "proprietary", "all_rights"),
)
