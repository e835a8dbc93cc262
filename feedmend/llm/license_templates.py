"""Templates for common license notices, labeled with SPDX identifiers where available."""

from itertools import product
from typing import NamedTuple

# License categories, from least to most restrictive. An unknown license may impose any restriction.
TERMS = (
    "public-domain",
    "permissive",
    "share-alike",
    "non-commercial",
    "no-derivatives",
    "unknown",
    "reserved",
)
(
    PUBLIC_DOMAIN,
    PERMISSIVE,
    SHARE_ALIKE,
    NON_COMMERCIAL,
    NO_DERIVATIVES,
    UNKNOWN,
    RESERVED,
) = TERMS


class LicenseTemplate(NamedTuple):
    license: str
    terms: str
    wording: str


# This template matches only the tag. The licenses come from the SPDX expression that follows it.
SPDX_TAG = LicenseTemplate("SPDX", UNKNOWN, "SPDX-License-Identifier")

# Every template contains one of these keywords (case-insensitive). Only the text around them is scanned.
CUES = (
    "licen",
    "reserved",
    "permission",
    "permitted",
    "domain",
    "cc by",
    "cc-by",
    "cc0",
    "commons",
    "gpl",
)

# Adding, removing or replacing one of these words, or any word with a digit, changes which license a notice declares.
DECISIVE_WORDS = frozenset(
    "not no never neither without lesser affero library "
    "mit isc bsd apache boost eclipse mozilla gnu gpl lgpl agpl mpl "
    "nc nd sa noncommercial noderivatives noderivs sharealike".split()
)

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met"
)

# BSD-2-Clause omits the last clause.
_BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.",
)
_BSD_DISCLAIMER = "THIS SOFTWARE IS PROVIDED"

_SOFTWARE = {
    ("MIT", PERMISSIVE): [
        "under the MIT License",
        "under the terms of the MIT License",
        "The MIT License (MIT)",
        "MIT License Copyright",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    ("MIT-0", PUBLIC_DOMAIN): ["under the MIT No Attribution License"],
    ("0BSD", PUBLIC_DOMAIN): ["BSD Zero Clause License"],
    ("ISC", PERMISSIVE): [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    ("Zlib", PERMISSIVE): [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions"
    ],
    ("BSL-1.0", PERMISSIVE): ["under the Boost Software License, Version 1.0"],
    ("BSD", PERMISSIVE): [_BSD_CONDITIONS],
    ("BSD-2-Clause", PERMISSIVE): ["under the BSD 2-Clause License"],
    ("BSD-3-Clause", PERMISSIVE): ["under the BSD 3-Clause License"],
    ("Apache-2.0", PERMISSIVE): [
        "under the Apache License, Version 2.0",
        "under the Apache License 2.0",
        "Apache License, Version 2.0",
    ],
    ("MPL-2.0", SHARE_ALIKE): [
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "under the Mozilla Public License, Version 2.0",
        "Mozilla Public License Version 2.0",
    ],
    ("EPL-2.0", SHARE_ALIKE): ["under the terms of the Eclipse Public License 2.0"],
    ("GFDL-1.3", SHARE_ALIKE): [
        "under the terms of the GNU Free Documentation License, Version 1.3"
    ],
    ("Unlicense", PUBLIC_DOMAIN): [
        "This is free and unencumbered software released into the public domain"
    ],
    ("CC0-1.0", PUBLIC_DOMAIN): ["under CC0 1.0", "CC0 1.0 Universal"],
}

# Identifier, name and version as written in notices.
_GNU = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# Code, name and terms.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", SHARE_ALIKE),
    ("BY-NC", "Attribution-NonCommercial", NON_COMMERCIAL),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", NON_COMMERCIAL),
    ("BY-ND", "Attribution-NoDerivatives", NO_DERIVATIVES),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", NO_DERIVATIVES),
)

# Maps each version to its spelling of "NoDerivatives".
_CREATIVE_COMMONS_VERSIONS = {
    "2.0": "NoDerivs",
    "2.5": "NoDerivs",
    "3.0": "NoDerivs",
    "4.0": "NoDerivatives",
}


def _bsd_wordings(n_clauses: int) -> list[str]:
    """Return the BSD license text up to the start of its disclaimer, in numbered and bulleted variants."""
    clauses = _BSD_CLAUSES[:n_clauses]
    numbered = [f"{number}. {clause}" for number, clause in enumerate(clauses, start=1)]
    return [
        " ".join([f"{_BSD_CONDITIONS}:", *variant, _BSD_DISCLAIMER])
        for variant in (numbered, clauses)
    ]


def _templates() -> tuple[LicenseTemplate, ...]:
    wordings = dict(_SOFTWARE)
    for identifier, name, version in _GNU:
        wordings[identifier, SHARE_ALIKE] = [
            f"under the {name}, version {version}",
            f"under the terms of the {name} as published by the Free Software Foundation, either version {version}",
            f"{name} Version {version}",
            f"{name} v{version}",
            *(f"{prefix} {identifier}" for prefix in ("under", "under the", "GNU")),
        ]
    for n_clauses in (2, 3):
        bsd_key = f"BSD-{n_clauses}-Clause", PERMISSIVE
        wordings[bsd_key] = [*wordings[bsd_key], *_bsd_wordings(n_clauses)]
    for (code, name, terms), (version, spelling) in product(
        _CREATIVE_COMMONS, _CREATIVE_COMMONS_VERSIONS.items()
    ):
        title = f"Creative Commons {name.replace('NoDerivatives', spelling)} {version}"
        wordings[f"CC-{code}-{version}", terms] = [f"under CC {code} {version}", title]
    templates = [
        LicenseTemplate(identifier, terms, wording)
        for (identifier, terms), variants in wordings.items()
        for wording in [*variants, f"License: {identifier}"]
    ]
    short_forms = [
        LicenseTemplate(license_id, terms, f"licensed under {license_id}")
        for license_id, terms in _SOFTWARE
    ]
    return (
        *templates,
        *short_forms,
        SPDX_TAG,
        LicenseTemplate("All-Rights-Reserved", RESERVED, "All rights reserved"),
    )


TEMPLATES = _templates()
