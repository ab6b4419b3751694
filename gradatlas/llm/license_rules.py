"""Sentence patterns for public licences, and rules that map sentence sequences to licences.

Patterns match normalised text: lowercased, with each run of non-alphanumeric characters replaced
by one space, and with "licence" spelled "license". Licences are named by their SPDX identifiers.
"""

from typing import NamedTuple

# Only sentences that contain one of these keywords are matched against the patterns.
LEGAL_KEYWORDS = (
    *"licen copyright © rights permission redistribut warrant advertising domain commons".split(),
    *("under", "subject to", "governed by"),
)

UNKNOWN = "unknown"

# Ordered from most to least restrictive.
CATEGORIES = (
    "reserved noncommercial no_derivatives copyleft permissive public_domain".split()
)

_GRANT_PATTERN = (
    "(?<!not )(?<!never )(?<!no longer )"
    "(?:(?:licensed|released|distributed|available|published|provided) (?:to you )?under"
    "|modify it under|subject to|governed by|license identifier|^license) "
)
# Matches the text before the licence name, or before the second name in a dual-licence grant.
_LEAD_IN_PATTERN = (
    "(?:(?:[^ ]+ ){1,12}(?:or|and) )?(?:either )?(?:the terms of )?(?:the |an? )?"
)

# Patterns for the sentences in licence texts and headers, keyed by sentence ID.
_CLAUSE_PATTERNS = {
    "copyright": "copyright (?:c )?(?:[0-9]{4})",
    "reserved": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included",
    "mit_as_is": "the software is provided as is without warranty of any kind",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "isc_notice": "the above copyright notice and this permission notice appear in all copies",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including",
    "boost_grant": "permission is hereby granted free of charge to any person or organization",
    "unlicense": "free and unencumbered software released into the public domain",
    "dedication": "(?<!not )(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    "or_later": "(?:any later version|or later)",
}

# Sentences that impose no terms of use on their own.
INFORMATIONAL_CLAUSES = ("copyright", "or_later")

# Each licence's category and the pattern that matches its name in a grant sentence.
_VERSION_PREFIX_PATTERN = (
    "(?:(?:as published by the free software foundation )?(?:either )?version |v ?)?"
)
_BASE_LICENSES = {
    "MIT": ("permissive", "(?:mit|expat)"),
    "ISC": ("permissive", "isc"),
    "Zlib": ("permissive", "zlib"),
    "BSL-1.0": ("permissive", "(?:boost software license|bsl 1 0)"),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "BSD-3-Clause": ("permissive", "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    "Apache-2.0": (
        "permissive",
        f"apache (?:software )?(?:license )?{_VERSION_PREFIX_PATTERN}2",
    ),
    "MPL-2.0": (
        "copyleft",
        f"(?:mozilla public license|mpl) ?{_VERSION_PREFIX_PATTERN}2",
    ),
    "EPL-1.0": (
        "copyleft",
        f"(?:eclipse public license|epl) ?{_VERSION_PREFIX_PATTERN}1",
    ),
    "EPL-2.0": (
        "copyleft",
        f"(?:eclipse public license|epl) ?{_VERSION_PREFIX_PATTERN}2",
    ),
    "CC0-1.0": ("public_domain", "(?:creative commons )?(?:cc0|cc zero|zero v1)"),
    "Unlicense": ("public_domain", "unlicense"),
}
_GNU_FAMILIES = {
    "GPL": ("general public", ("2.0", "3.0")),
    "LGPL": ("(?:lesser|library) general public", ("2.1", "3.0")),
    "AGPL": ("affero general public", ("3.0",)),
    "GFDL": ("free documentation", ("1.2", "1.3")),
}
_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
    "SA": "(?:sa|share ?alike)",
}
_CC_KINDS = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "noncommercial",
    "BY-NC-SA": "noncommercial",
    "BY-NC-ND": "noncommercial",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


class LicenseRule(NamedTuple):
    """Maps the consecutive IDs in ``sentences`` to a licence. An ID ending in ``?`` is optional."""

    license: str
    category: str
    sentences: str


def _build_gnu_patterns() -> dict[str, str]:
    return {
        f"{family}-{version}": (
            f"(?:gnu )?(?:{title} license (?:{family.lower()} )?|{family.lower()} ?){_VERSION_PREFIX_PATTERN}"
            + version.removesuffix(".0").replace(".", " ")
        )
        for family, (title, versions) in _GNU_FAMILIES.items()
        for version in versions
    }


def _build_cc_licenses() -> dict[str, tuple[str, str]]:
    licenses = {}
    for kind, category in _CC_KINDS.items():
        terms_pattern = "".join(f"{_CC_TERMS[term]} " for term in kind.split("-")[1:])
        for version in _CC_VERSIONS:
            version_pattern = (
                f"(?:license )?{_VERSION_PREFIX_PATTERN}{version.replace('.', ' ')}"
            )
            pattern = f"(?:creative commons |cc ){{1,2}}(?:by|attribution) {terms_pattern}{version_pattern}"
            licenses[f"CC-{kind}-{version}"] = (category, pattern)
    return licenses


_BSD_CLAUSES = "bsd_grant bsd_source bsd_binary"
_GNU_PATTERNS = _build_gnu_patterns()
_NAMED_LICENSES = _BASE_LICENSES | _build_cc_licenses()

SENTENCE_PATTERNS = _CLAUSE_PATTERNS | {
    f"grants_{name}": _GRANT_PATTERN + _LEAD_IN_PATTERN + pattern
    for name, pattern in (
        _GNU_PATTERNS | {name: entry[1] for name, entry in _NAMED_LICENSES.items()}
    ).items()
}

# Order matters: if several rules match at the same position, the first consumes the sentences.
LICENSE_RULES = (
    LicenseRule("MIT", "permissive", "mit_grant mit_notice mit_as_is?"),
    LicenseRule("MIT-0", "permissive", "mit_grant mit_as_is"),
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD_CLAUSES} bsd_advertising bsd_endorsement"
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_CLAUSES} bsd_endorsement"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("ISC", "permissive", "isc_grant isc_notice"),
    LicenseRule("0BSD", "permissive", "isc_grant"),
    LicenseRule("Zlib", "permissive", "zlib_grant"),
    LicenseRule("BSL-1.0", "permissive", "boost_grant"),
    LicenseRule("Unlicense", "public_domain", "unlicense dedication"),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", f"grants_{name} or_later")
        for name in _GNU_PATTERNS
    ),
    *(
        LicenseRule(f"{name}-only", "copyleft", f"grants_{name}")
        for name in _GNU_PATTERNS
    ),
    *(
        LicenseRule(name, category, f"grants_{name}")
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "dedication"),
)

# Many licences start with "All rights reserved", so this applies only if no other rule matches.
FALLBACK_RULE = LicenseRule("LicenseRef-All-Rights-Reserved", "reserved", "reserved")
