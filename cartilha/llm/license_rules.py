"""Sentence patterns and sequence rules for detecting common licences.

Patterns are regular expressions over normalised sentences: lower-cased, with ``licence`` spelled
``license`` and each run of non-alphanumeric characters collapsed to a single space.
"""

# Licence categories, from most to least restrictive. "All rights reserved" has the lowest
# precedence because it also appears at the top of texts that go on to grant a licence.
RESTRICTED, COPYLEFT, PERMISSIVE, RESERVED = TERMS = (
    "restricted",
    "copyleft",
    "permissive",
    "reserved",
)

# Keywords that mark a sentence as legal text, even if it matches no known pattern.
LEGAL_WORDS = ("licen", "permission", "redistribut", "warrant")
# Prefilter: every known sentence contains one of these, so other sentences skip pattern matching.
CUE_WORDS = (*LEGAL_WORDS, "under", "reserved", "domain", "advertising")

_VERSION = " ?(?:license )?(?:version |v ?)?"
_CC = "(?:cc|creative commons) (?:by|attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"
_SA = "(?:sa|share ?alike)"

# Licence name -> (category, pattern for its name in a one-sentence notice).
LICENSES = {
    "MIT": (PERMISSIVE, "mit"),
    "ISC": (PERMISSIVE, "isc"),
    "BSD-2-Clause": (PERMISSIVE, "bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD-3-Clause": (PERMISSIVE, "bsd 3 clause|3 clause bsd|new bsd"),
    "BSD-4-Clause": (PERMISSIVE, "bsd 4 clause|4 clause bsd"),
    "Apache-2.0": (PERMISSIVE, f"apache{_VERSION}2"),
    "Unlicense": (PERMISSIVE, "unlicense"),
    "CC0-1.0": (PERMISSIVE, "cc0|creative commons (?:zero|cc0)"),
    "CC-BY-4.0": (PERMISSIVE, f"{_CC} 4 0"),
    "CC-BY-SA-4.0": (COPYLEFT, f"{_CC} {_SA} 4 0"),
    "MPL-2.0": (COPYLEFT, f"(?:mpl|mozilla public){_VERSION}2"),
    "GPL-2.0": (COPYLEFT, f"(?:gnu )?(?:gpl|general public){_VERSION}2"),
    "GPL-3.0": (COPYLEFT, f"(?:gnu )?(?:gpl|general public){_VERSION}3"),
    "LGPL-2.1": (COPYLEFT, f"(?:gnu )?(?:lgpl|lesser general public){_VERSION}2 1"),
    "LGPL-3.0": (COPYLEFT, f"(?:gnu )?(?:lgpl|lesser general public){_VERSION}3"),
    "AGPL-3.0": (COPYLEFT, f"(?:gnu )?(?:agpl|affero general public){_VERSION}3"),
    "CC-BY-NC-4.0": (RESTRICTED, f"{_CC} {_NC} 4 0"),
    "CC-BY-ND-4.0": (RESTRICTED, f"{_CC} {_ND} 4 0"),
    "CC-BY-NC-SA-4.0": (RESTRICTED, f"{_CC} {_NC} {_SA} 4 0"),
    "CC-BY-NC-ND-4.0": (RESTRICTED, f"{_CC} {_NC} {_ND} 4 0"),
    "Proprietary": (RESERVED, "proprietary"),
}

_NOTICE = (
    "(?:(?<!not )(?:licensed|released|distributed|published|available|provided) under"
    "(?: the terms of)?(?: the| an?)?|spdx license identifier|^license) "
)
_GNU_GRANT = (
    "you can redistribute it and or modify it under the terms of the gnu {}general public license "
    "as published by the free software foundation (?:either )?version {}"
)

# Sentence identifier -> pattern that matches the sentence.
SENTENCE_PATTERNS = {
    **{
        f"notice:{name}": f"{_NOTICE}(?:{pattern})"
        for name, (_, pattern) in LICENSES.items()
    },
    "rights-reserved": "all rights reserved",
    "as-is": "software is provided (?:by [a-z0-9 ]{1,100} )?as is [a-z0-9 ]{0,60}warrant(?:y|ies)",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-keep-notice": "and this permission notice shall be included in all copies",
    "isc-grant": (
        "permission to use copy modify and (?:or )?distribute this software for any purpose "
        "with or without fee is hereby granted"
    ),
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": (
        "be used to endorse or promote products derived from this software "
        "without specific prior written permission"
    ),
    "gpl2-grant": _GNU_GRANT.format("", "2"),
    "gpl3-grant": _GNU_GRANT.format("", "3"),
    "lgpl2-grant": _GNU_GRANT.format("lesser ", "2 1"),
    "lgpl3-grant": _GNU_GRANT.format("lesser ", "3"),
    "agpl3-grant": _GNU_GRANT.format("affero ", "3"),
    "gnu-no-warranty": "distributed in the hope that it will be useful but without any warranty",
    "asf-grant": "licenses this file to you under the apache license version 2 0",
    "mpl-grant": "is subject to the terms of the mozilla public license v 2 0",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
}

# A rule matches when its sentences appear consecutively and in order.
RULES = [
    *[(name, [f"notice:{name}"]) for name in LICENSES],
    ("Proprietary", ["rights-reserved"]),
    ("MIT", ["mit-grant", "mit-keep-notice", "as-is"]),
    ("ISC", ["isc-grant", "as-is"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "as-is"]),
    (
        "BSD-3-Clause",
        ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement", "as-is"],
    ),
    (
        "BSD-4-Clause",
        [
            "bsd-grant",
            "bsd-source",
            "bsd-binary",
            "bsd-advertising",
            "bsd-endorsement",
            "as-is",
        ],
    ),
    ("GPL-2.0", ["gpl2-grant", "gnu-no-warranty"]),
    ("GPL-3.0", ["gpl3-grant", "gnu-no-warranty"]),
    ("LGPL-2.1", ["lgpl2-grant", "gnu-no-warranty"]),
    ("LGPL-3.0", ["lgpl3-grant", "gnu-no-warranty"]),
    ("AGPL-3.0", ["agpl3-grant", "gnu-no-warranty"]),
    ("Apache-2.0", ["asf-grant"]),
    ("MPL-2.0", ["mpl-grant"]),
    ("Unlicense", ["unlicense-release"]),
]
