"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns are regular expressions over normalised text: lower-case letters and digits, with words
separated by single spaces. Licences are named by their SPDX identifiers, without "-only" or "-or-later".
"""

from typing import NamedTuple


class LicenceRule(NamedTuple):
    """A rule that identifies a licence by a sequence of consecutive sentence ids."""

    licence: str
    terms: str
    sentences: tuple[str, ...]


# Ordered from most to least restrictive.
TERMS_BY_RESTRICTIVENESS = (
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
    "reserved",
)

# Keyword prefilter: every rule has a sentence containing one of these stems, so texts with none are skipped.
LEGAL_STEMS = (
    "licen",
    "permi",
    "right",
    "redistribut",
    "under",
    "subject",
    "domain",
    "warrant",
    "liab",
    "software",
)

_GRANT = (
    r"(?:(?:.* (?:is|are) )?(?:licensed|released|distributed|published|(?:made )?available) under"
    r"|.* you can redistribute it and or modify it under"
    r"|this source code form is subject to"
    r"|spdx license identifier|license)"
    r" (?:the terms of )?(?:the |an? )?"
)
_PUBLISHER = r"(?: as published by the free software foundation)?(?: either)?"

# Creative Commons licence elements, mapping each abbreviation to a pattern for its full name.
_CC_ELEMENTS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:ative)?s",
    "SA": "share ?alike",
}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0", "1.0")
_CC_KINDS = {
    "BY-NC-ND": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC": "non-commercial",
    "BY-ND": "no-derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}


def _creative_commons_pattern(kind: str) -> str:
    elements = " ".join(
        f"(?:{element.lower()}|{_CC_ELEMENTS[element]})" for element in kind.split("-")
    )
    return f"(?:cc|creative commons) {elements}"


# Licences granted by name, as (family, terms, name pattern, versions). Longer names must precede their prefixes.
_NAMED_LICENCES = (
    *(
        (f"CC-{kind}", terms, _creative_commons_pattern(kind), _CC_VERSIONS)
        for kind, terms in _CC_KINDS.items()
    ),
    (
        "AGPL",
        "copyleft",
        rf"(?:gnu )?(?:affero general public license|agpl){_PUBLISHER}",
        ("3.0",),
    ),
    (
        "LGPL",
        "copyleft",
        rf"(?:gnu )?(?:(?:lesser|library) general public license|lgpl){_PUBLISHER}",
        ("3.0", "2.1", "2.0"),
    ),
    (
        "GPL",
        "copyleft",
        rf"(?:gnu )?(?:general public license|gpl){_PUBLISHER}",
        ("3.0", "2.0"),
    ),
    (
        "GFDL",
        "copyleft",
        r"(?:gnu )?(?:free documentation license|gfdl)",
        ("1.3", "1.2"),
    ),
    ("MPL", "copyleft", r"(?:mozilla public license|mpl)", ("2.0", "1.1")),
    ("EPL", "copyleft", r"(?:eclipse public license|epl)", ("2.0", "1.0")),
    ("EUPL", "copyleft", r"(?:european union public license|eupl)", ("1.2", "1.1")),
    (
        "CDDL",
        "copyleft",
        r"(?:common development and distribution license|cddl)",
        ("1.1", "1.0"),
    ),
    (
        "ODbL",
        "copyleft",
        r"(?:(?:open data commons )?open database license(?: odbl)?|odbl)",
        ("1.0",),
    ),
    ("OFL", "copyleft", r"(?:sil )?(?:open font license|ofl)", ("1.1",)),
    ("Artistic", "permissive", r"artistic(?: license)?", ("2.0", "1.0")),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1 0)", ()),
    ("Zlib", "permissive", r"zlib", ()),
    ("Apache", "permissive", r"apache(?: software)?(?: license)?", ("2.0", "1.1")),
    (
        "BSD-3-Clause",
        "permissive",
        r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
        (),
    ),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)", ()),
    ("BSD-4-Clause", "permissive", r"(?:bsd 4 clause|(?:4 clause|original) bsd)", ()),
    ("0BSD", "permissive", r"(?:0bsd|bsd zero clause|zero clause bsd)", ()),
    ("MIT-0", "permissive", r"mit (?:0|no attribution)", ()),
    ("MIT", "permissive", r"mit", ()),
    ("ISC", "permissive", r"isc", ()),
    ("CC0-1.0", "public-domain", r"(?:cc ?0|creative commons (?:zero|cc0))", ()),
    ("Unlicense", "public-domain", r"unlicense", ()),
)

# Patterns for sentences of licences quoted in full (matched by prefix), plus the "all rights reserved" notice.
_VERBATIM_SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software .*",
    "mit-notice": r"the above copyright notice and this permission notice .*shall be included in all copies.*",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted .*",
    "bsd-source": r"redistributions of source code must retain the above copyright notice.*",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice.*",
    "bsd-advertise": r"all advertising materials mentioning features or use of this software must display .*",
    "bsd-endorse": r"(?:neither )?the names? of .* used to endorse or promote products derived from this software.*",
    "isc-grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or .*",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial .*",
    "zlib-origin": r"the origin of this software must not be misrepresented.*",
    "boost-grant": r"permission is hereby granted free of charge to any person or organization obtaining a copy .*",
    "boost-notice": r"the copyright notices in the software and this entire statement .*",
    "as-is": r"th(?:e|is) software is provided (?:by .* )?as is\b.*",
    "no-liability": r"in no event shall .* be liable for any .*",
    "dedication": r"this is free and unencumbered software released into the public domain",
    "rights-reserved": r"(?:(?:copyright|c|\d{4}) (?:.* )?)?all rights reserved",
}

_VERBATIM_RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertise"),
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"),
    ),
    LicenceRule(
        "BSD-2-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary", "as-is")
    ),
    LicenceRule("MIT", "permissive", ("mit-grant", "mit-notice")),
    LicenceRule("MIT-0", "permissive", ("mit-grant", "as-is")),
    LicenceRule("ISC", "permissive", ("isc-grant", "as-is")),
    LicenceRule("Zlib", "permissive", ("zlib-grant", "zlib-origin")),
    LicenceRule("BSL-1.0", "permissive", ("boost-grant", "boost-notice")),
    LicenceRule("Unlicense", "public-domain", ("dedication",)),
    LicenceRule("All-Rights-Reserved", "reserved", ("rights-reserved",)),
)


def _build_grant_patterns() -> list[tuple[str, str, str]]:
    """Return a (licence, terms, sentence pattern) tuple for each licence that can be granted by name."""
    grants = []
    for family, terms, name_pattern, versions in _NAMED_LICENCES:
        for version in versions:
            version_pattern = version.replace(".0", r"(?: 0|(?! \d\b))").replace(
                ".", " "
            )
            grants.append(
                (
                    f"{family}-{version}",
                    terms,
                    rf"{_GRANT}{name_pattern} ?(?:version |v ?)?{version_pattern}\b.*",
                )
            )
        grants.append((family, terms, rf"{_GRANT}{name_pattern}\b.*"))
    return grants


# Order matters: a sentence gets the id of the first pattern it matches.
SENTENCE_PATTERNS = _VERBATIM_SENTENCES | {
    f"grant-{licence}": pattern for licence, _, pattern in _build_grant_patterns()
}

_NAMED_RULES = tuple(
    LicenceRule(licence, terms, (f"grant-{licence}",))
    for licence, terms, _ in _build_grant_patterns()
)
RULES = tuple(
    sorted(
        _VERBATIM_RULES + _NAMED_RULES,
        key=lambda rule: TERMS_BY_RESTRICTIVENESS.index(rule.terms),
    )
)
