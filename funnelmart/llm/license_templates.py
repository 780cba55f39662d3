"""Default templates for license scanning, labelled with their SPDX identifiers."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

# License categories, from most to least restrictive. An unrecognized license can't be assumed to
# grant any rights.
CATEGORIES = (
    "reserved",
    "unknown",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
)
# SPDX identifier prefixes for each category. The first match takes precedence.
FAMILIES = (
    ("reserved", "NONE|UNLICENSED|LicenseRef-Proprietary"),
    ("non-commercial", "CC-BY-NC|PolyForm-Noncommercial"),
    ("no-derivatives", "CC-BY-ND"),
    (
        "copyleft",
        "AGPL|CC-BY-SA|CDDL|EPL|EUPL|GFDL|GPL|LGPL|MPL|MS-RL|ODbL|OFL|OSL|SSPL",
    ),
    (
        "permissive",
        "0BSD|AFL|Apache|BSD|BSL|CC-BY|ISC|MIT|NCSA|PostgreSQL|PSF|Python|X11|Zlib",
    ),
    ("public-domain", "CC0|CC-PDDC|PDDL|Unlicense"),
)
# Boilerplate that follows most copyright statements, with or without a subsequent license grant.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice and the minimum fraction of its words that a text must contain, in order.

    The ``required`` phrases distinguish it from similar licenses and must appear verbatim. A
    ``vague`` template, such as an unversioned name, has the lowest precedence in its category.
    """

    license: str
    category: str
    text: str
    min_coverage: float = 0.8
    required: tuple[str, ...] = ()
    vague: bool = False


# Each license's category and the names used for it in notices. Names can differ by a single word,
# so they must match in full.
_LICENSE_NAMES = {
    ALL_RIGHTS_RESERVED: ("reserved", "All rights reserved"),
    "MIT": ("permissive", "MIT License"),
    "ISC": ("permissive", "ISC License"),
    "BSD-2-Clause": (
        "permissive",
        "BSD 2-Clause",
        "2-Clause BSD",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause", "3-Clause BSD", "New BSD License"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache 2.0 License"),
    "MPL-2.0": ("copyleft", "Mozilla Public License 2.0"),
    "CC0-1.0": ("public-domain", "CC0 1.0"),
    "Unlicense": ("public-domain", "The Unlicense"),
}

# GNU licenses: short name, qualifier before "Public License" in the full name, and versions.
_GNU_LICENSES = (
    ("GPL", "General", ("1.0", "2.0", "3.0")),
    ("LGPL", "Library General", ("2.0",)),
    ("LGPL", "Lesser General", ("2.0", "2.1", "3.0")),
    ("AGPL", "Affero General", ("3.0",)),
)

# Creative Commons licenses (short name, full name, category) and their versions.
_CC_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no-derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non-commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non-commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non-commercial"),
)
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Maps variant spellings to the ones used in the templates.
CANONICAL_SPELLINGS = {"licence": "license", "noderivs": "noderivatives"}

# Commonly quoted license grants and file headers.
_BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_GNU_NOTICE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""
_LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
    or without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.""",
    "BSD-2-Clause": _BSD_TEXT,
    "BSD-3-Clause": f"""{_BSD_TEXT} Neither the name of the copyright holder nor the names of its
    contributors may be used to endorse or promote products derived from this software without
    specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
    this file except in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
    2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
    is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
    source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
    any means.""",
}

# Phrases that a match must contain to distinguish these licenses from similar ones.
_REQUIRED_PHRASES = {
    "BSD-3-Clause": ("endorse or promote",),
    "Apache-2.0": ("Apache License, Version 2.0",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0",),
}


def _versioned_templates(
    family: str, category: str, names: tuple[str, ...], versions: tuple[str, ...]
) -> Iterator[LicenseTemplate]:
    for version in versions:
        yield from (
            LicenseTemplate(f"{family}-{version}", category, f"{n} {version}", 1.0)
            for n in names
        )


def _gnu_templates() -> Iterator[LicenseTemplate]:
    for short_name, qualifier, versions in _GNU_LICENSES:
        full_name = f"GNU {qualifier} Public License"
        yield from _versioned_templates(
            short_name,
            "copyleft",
            (full_name, f"GNU {short_name}", short_name),
            versions,
        )
        yield from (
            LicenseTemplate(short_name, "copyleft", n, 1.0, vague=True)
            for n in (full_name, f"GNU {short_name}")
        )
        for version in versions:
            spdx_id = f"{short_name}-{version}"
            required = (full_name, version)
            yield LicenseTemplate(spdx_id, "copyleft", f"{short_name}v{version}", 1.0)
            yield LicenseTemplate(
                spdx_id,
                "copyleft",
                _GNU_NOTICE.format(qualifier, version),
                0.65,
                required,
            )


def _cc_templates() -> Iterator[LicenseTemplate]:
    for short_name, full_name, category in _CC_LICENSES:
        family, spaced_name = f"CC-{short_name}", re.sub(
            "(?<=[a-z])(?=[A-Z])", " ", full_name
        )
        names = (
            *(
                f"Creative Commons {form}"
                for form in (full_name, spaced_name, short_name)
            ),
            f"CC {short_name}",
        )
        url = f"creativecommons.org/licenses/{short_name}/"
        yield from _versioned_templates(family, category, (*names, url), _CC_VERSIONS)
        # Without a version, "cc by" is too common a phrase to indicate a license.
        yield from (
            LicenseTemplate(family, category, n, 1.0, vague=True)
            for n in names
            if n != "CC BY"
        )


def _build_templates() -> Iterator[LicenseTemplate]:
    for spdx_id, (category, *names) in _LICENSE_NAMES.items():
        yield from (LicenseTemplate(spdx_id, category, name, 1.0) for name in names)
    for spdx_id, text in _LICENSE_TEXTS.items():
        yield LicenseTemplate(
            spdx_id,
            _LICENSE_NAMES[spdx_id][0],
            text,
            required=_REQUIRED_PHRASES.get(spdx_id, ()),
        )
    yield from _gnu_templates()
    yield from _cc_templates()


TEMPLATES = tuple(dict.fromkeys(_build_templates()))
