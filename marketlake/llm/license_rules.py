"""Sentence patterns for licence detection, and rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lowercased, with the American spelling `license`,
and with each run of non-alphanumeric characters replaced by one space, so `2.0` becomes `2 0`.
"""

from __future__ import annotations

from dataclasses import dataclass

# Licence categories, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


@dataclass(frozen=True)
class Rule:
    """A rule mapping an ordered sentence sequence to a licence, named by SPDX id where available.

    `sentences` is a space-separated list of sentence ids. A trailing `?` marks an id as optional.
    """

    license: str
    terms: str
    sentences: str


def _grant_pattern(name_pattern: str) -> str:
    """Build a regex that matches a grant of the named licence rather than just a mention of it."""
    verbs = "licensed|released|distributed|available|published|provided|modify it"
    grant = f"({verbs}) (.{{0,80}} )?under"
    label = "license identifier|^license|governed by|subject to the terms of"
    return rf"\b({grant}|{label}) (.{{0,120}} )?({name_pattern})\b"


def _version_pattern(version: str) -> str:
    return f"( license)?( as published by the free software foundation)?( version| ?v)? ?{version}"


_GPL = "(?<!lesser |library |affero )(general public license|gpl)"
_LGPL = "((lesser|library) general public license|lgpl)"
_AGPL = "(affero general public license|agpl)"
_ANY_VERSION = f"(?!{_version_pattern('[1-3]')})"
_BY = "(cc by|creative commons attribution)"
_NC = "(nc|non ?commercial)"
_SA = "(sa|share ?alike)"
_ND = "(nd|no ?deriv(ative)?s)"

# Creative Commons licences, mapped to (terms, name pattern).
_CC_LICENSES = {
    "CC-BY": ("permissive", _BY),
    "CC-BY-SA": ("copyleft", f"{_BY} {_SA}"),
    "CC-BY-ND": ("restricted", f"{_BY} {_ND}"),
    "CC-BY-NC": ("restricted", f"{_BY} {_NC}"),
    "CC-BY-NC-SA": ("restricted", f"{_BY} {_NC} {_SA}"),
    "CC-BY-NC-ND": ("restricted", f"{_BY} {_NC} {_ND}"),
}
_CC_VERSIONS = {
    "-4.0": _version_pattern("4 0"),
    "-3.0": _version_pattern("3 0"),
    "": rf"(?! ({_NC}|{_SA}|{_ND})\b|{_version_pattern('[34] 0')})",
}

# Licences that a single sentence can grant by name, mapped to (terms, name pattern).
_LICENSE_NAMES = {
    "MIT": ("permissive", "mit( style)? license|mit(?= or | and |$)"),
    "ISC": ("permissive", "isc( license)?"),
    "Apache-2.0": ("permissive", f"apache( software)?{_version_pattern('2')}"),
    "BSD-3-Clause": ("permissive", "bsd 3 clause|(3 clause|new|modified) bsd"),
    "BSD-2-Clause": ("permissive", "bsd 2 clause|(2 clause|simplified) bsd"),
    "BSL-1.0": ("permissive", "boost software license|bsl 1 0"),
    "MPL-2.0": (
        "weak-copyleft",
        f"(mozilla public license|mpl){_version_pattern('2')}",
    ),
    "EPL-2.0": (
        "weak-copyleft",
        f"(eclipse public license|epl){_version_pattern('2')}",
    ),
    "LGPL-2.1": ("weak-copyleft", _LGPL + _version_pattern("2 1")),
    "LGPL-3.0": ("weak-copyleft", _LGPL + _version_pattern("3")),
    "LGPL": ("weak-copyleft", _LGPL + _ANY_VERSION),
    "GPL-2.0": ("copyleft", _GPL + _version_pattern("2")),
    "GPL-3.0": ("copyleft", _GPL + _version_pattern("3")),
    "GPL": ("copyleft", _GPL + _ANY_VERSION),
    "AGPL-3.0": ("copyleft", _AGPL + _version_pattern("3")),
    "AGPL": ("copyleft", _AGPL + _ANY_VERSION),
    "CC0-1.0": ("public-domain", "cc0|creative commons zero"),
    "Unlicense": ("public-domain", "unlicense"),
    **{
        name + suffix: (terms, name_pattern + version_pattern)
        for name, (terms, name_pattern) in _CC_LICENSES.items()
        for suffix, version_pattern in _CC_VERSIONS.items()
    },
}

# Patterns by sentence id: distinctive phrases from standard licence notices, and grants by name.
SENTENCE_PATTERNS = {
    "copyright": r"\bcopyright( c)? [0-9]{4}\b",
    "rights-reserved": r"\ball rights reserved\b",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-condition": "above copyright notice and this permission notice shall be included in all",
    "no-warranty": "the software is provided as is without warranty of any kind",
    "isc-permission": "permission to use copy modify and( or)? distribute this software for any"
    " purpose with or without fee is hereby granted provided that",
    "bsd-permission": "redistribution and use in source and binary forms with or without",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "advertising materials mentioning features or use of this software must",
    "bsd-acknowledgement": "this product includes software developed by",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "gnu-free-software": "is free software$",
    "gnu-2-or-later": "either version 2 of the license or at your option any later version",
    "gnu-2.1-or-later": "either version 2 1 of the license or at your option any later version",
    "gnu-3-or-later": "either version 3 of the license or at your option any later version",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "public-domain": "(?<!unencumbered software )(released|placed|dedicated) (in|into|to) the"
    " public domain",
    **{
        f"under-{name}": _grant_pattern(pattern)
        for name, (_, pattern) in _LICENSE_NAMES.items()
    },
}

# Prefilter: every known sentence contains one of these keywords, so other sentences are skipped.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "reserved",
    "permission",
    "software",
    "distribut",
    "domain",
    "released",
    "available",
    "published",
    "provided",
    "governed",
    "terms",
    "modify",
)

# Patterns for negated grants and for generic licensing language in unrecognised sentences.
NEGATION_PATTERN = r"\b(not|never|no longer|isn t)( be| been)? (licensed|released|distributed|available) under"
LICENSING_PATTERN = r"\b(licensed (under|to)|license (identifier|agreement)|under (the|a|an) .{0,80}license)\b"

# The first matching rule consumes its sentences, so longer notices must precede those they contain.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        "rights-reserved? bsd-permission bsd-source bsd-binary bsd-advertising"
        " bsd-acknowledgement? bsd-endorsement",
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        "rights-reserved? bsd-permission bsd-source bsd-binary bsd-endorsement",
    ),
    Rule(
        "BSD-2-Clause",
        "permissive",
        "rights-reserved? bsd-permission bsd-source bsd-binary",
    ),
    Rule(
        "MIT",
        "permissive",
        "rights-reserved? mit-permission mit-condition no-warranty?",
    ),
    Rule("MIT-0", "permissive", "rights-reserved? mit-permission no-warranty"),
    Rule("ISC", "permissive", "rights-reserved? isc-permission"),
    *(
        Rule(
            f"{name}-{float(version)}-or-later",
            _LICENSE_NAMES[name][0],
            f"rights-reserved? gnu-free-software? under-{name} gnu-{version}-or-later",
        )
        for name, version in (
            ("GPL", 2),
            ("GPL", 3),
            ("LGPL", 2.1),
            ("LGPL", 3),
            ("AGPL", 3),
        )
    ),
    Rule("Unlicense", "public-domain", "unencumbered"),
    *(
        Rule(name, terms, f"rights-reserved? gnu-free-software? under-{name}")
        for name, (terms, _) in _LICENSE_NAMES.items()
    ),
    Rule("Public-Domain", "public-domain", "public-domain"),
    Rule("All-Rights-Reserved", "proprietary", "rights-reserved"),
)
