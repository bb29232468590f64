"""Regex patterns for known licence sentences, and rules that map sequences of them to licences.

Patterns are written for normalised sentences: lower case, single spaces in place of punctuation
(so "2.0" becomes "2 0"), "license" for "licence", and "version 3" for "v3".
"""

# Prefilter: only sentences containing one of these stems are matched. Every pattern below has one.
LEGAL_KEYWORD_STEMS = (
    "licen",
    "right",
    "permi",
    "warrant",
    "redistribut",
    "free software",
    "public domain",
    "liable",
    "released",
    "distributed",
    "published",
    "available",
    "provided",
    "advertising",
    "©",
)

_LICENSED_UNDER = (
    r"(?<!not )(?<!never )(?<!longer )(?<!n t )"
    r"(?:(?:licensed|released|distributed|published|available|provided)(?: to you)? under"
    r"|redistribute it and or modify it under|subject to(?=.{0,60} license)"
    r"|^license|spdx license identifier)"
    r"(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: either)?(?: version)?"
_GPL = _LICENSED_UNDER + r"(?:gnu )?(?:general public license(?: gpl)?|gpl)"
_LGPL = (
    _LICENSED_UNDER
    + r"(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)"
)
_AGPL = _LICENSED_UNDER + r"(?:gnu )?(?:affero general public license(?: agpl)?|agpl)"
_CC_BY = _LICENSED_UNDER + r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)"
_SA = r" (?:sa|share ?alike)"
_ND = r" (?:nd|no ?deriv\w+)"
_NO_CC_MODIFIERS = rf"(?!(?:{_NC}|{_SA}|{_ND})\b)"

# Notices that name a licence explicitly. Each key is both the sentence id and the licence id.
NOTICES = {
    "MIT": _LICENSED_UNDER + r"(?:mit|expat)",
    "ISC": _LICENSED_UNDER + r"isc",
    "Apache-2.0": _LICENSED_UNDER + rf"apache(?: software)?{_VERSION} 2",
    "MPL-2.0": _LICENSED_UNDER + rf"(?:mozilla public|mpl){_VERSION} 2",
    "BSD-2-Clause": _LICENSED_UNDER + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": _LICENSED_UNDER
    + r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "GPL-2.0": rf"{_GPL}{_VERSION} 2",
    "GPL-3.0": rf"{_GPL}{_VERSION} 3",
    "GPL": rf"{_GPL}(?!(?: gpl)?{_VERSION} [23])",
    "LGPL-2.1": rf"{_LGPL}{_VERSION} 2 1",
    "LGPL-3.0": rf"{_LGPL}{_VERSION} 3",
    "AGPL-3.0": rf"{_AGPL}{_VERSION} 3",
    "CC0-1.0": _LICENSED_UNDER + r"(?:cc0|creative commons (?:cc0|zero))",
    "CC-BY": _CC_BY + _NO_CC_MODIFIERS,
    "CC-BY-SA": _CC_BY + _SA,
    "CC-BY-ND": _CC_BY + _ND,
    "CC-BY-NC": _CC_BY + _NC + _NO_CC_MODIFIERS,
    "CC-BY-NC-SA": _CC_BY + _NC + _SA,
    "CC-BY-NC-ND": _CC_BY + _NC + _ND,
    "Unlicense": _LICENSED_UNDER
    + r"unlicense|free and unencumbered software(?= released)",
    "Public-Domain": r"(?<!not )(?:released into|placed in(?:to)?|dedicated to) the public domain",
    "All-Rights-Reserved": r"all rights reserved",
}

# Sentences and clauses that do not identify a licence on their own.
CLAUSES = {
    "copyright": r"(?:copyright(?: c)?|©) [12]\d{3}",
    "or_later": r"or (?:at your option )?any later version|(?<=\d )or later",
    "cc_3": r"(?:by|nc|sa|nd|attribution|\w*commercial|\w*alike|\w*deriv\w+)(?: version)? 3 0",
    "cc_4": r"(?:by|nc|sa|nd|attribution|\w*commercial|\w*alike|\w*deriv\w+)(?: version)? 4 0",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": r"the above copyright notice and this permission notice shall be included",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any "
    r"purpose with or without fee",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib_liability": r"in no event will the authors be held liable",
    "bsd_grant": r"redistribution and use in source and binary forms",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features",
    "bsd_endorsement": r"to endorse or promote products derived from this software without "
    r"specific prior written permission",
    "as_is": r"software is provided(?: by .{1,80}?)? as is",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "gnu_no_warranty": r"distributed in the hope that it will be useful",
}

SENTENCE_PATTERNS = NOTICES | CLAUSES

_BSD_CLAUSES = ("bsd_grant", "bsd_source", "bsd_binary")
_GNU_LICENSES = ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
_CC_LICENSES = [name for name in NOTICES if name.startswith("CC-BY")]

# (licence, consecutive sentence ids). A match consumes its sentences, so longer rules come first.
RULES: list[tuple[str, tuple[str, ...]]] = [
    *(
        (name, (*preamble, *_BSD_CLAUSES, *clauses, "as_is"))
        for name, clauses in (
            ("BSD-4-Clause", ("bsd_advertising", "bsd_endorsement")),
            ("BSD-3-Clause", ("bsd_endorsement",)),
            ("BSD-2-Clause", ()),
        )
        for preamble in (("All-Rights-Reserved",), ())
    ),
    ("MIT", ("mit_grant", "mit_condition", "as_is")),
    ("ISC", ("isc_grant", "as_is")),
    ("Zlib", ("as_is", "zlib_liability", "zlib_grant")),
    ("Unlicense", ("Unlicense", "Public-Domain")),
    *((f"{name}-or-later", (name, "or_later")) for name in _GNU_LICENSES),
    *(
        (f"{name}-{major}.0", (name, f"cc_{major}"))
        for name in _CC_LICENSES
        for major in (3, 4)
    ),
    *((name, (name,)) for name in NOTICES),
]
