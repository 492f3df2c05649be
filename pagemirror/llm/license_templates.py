"""Templates for common license notices and grant clauses, in the markup compiled by `licenses`.

They match the statements that declare a document's license, not the full license texts.
"""

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern that identifies the license `label`. Multiple templates may share a label."""

    label: str
    markup: str


def _optional(markup: str) -> str:
    return f"<<beginOptional>>{markup}<<endOptional>>"


def _variable(name: str, word_range: str) -> str:
    return f'<<var;name="{name}";words="{word_range}">>'


def _one_of(name: str, *alternatives: str) -> str:
    return f'<<var;name="{name}";match="{"|".join(alternatives)}">>'


# Standalone names and phrases that suggest a license regardless of context.
MENTIONS = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

_LICENSE = _one_of("spelling", "License", "Licence")
_GRANT_VERB = _one_of(
    "verb", "licensed", "licenced", "released", "distributed", "available"
)
_LICENSED_UNDER = f"{_GRANT_VERB} under {_optional('the terms of')} {_optional(_one_of('article', 'the', 'a'))}"
_VERSION = _optional(_one_of("version", "version", "v"))
_AS_PUBLISHED = _optional(
    f"as published by the Free Software Foundation, {_optional('either')}"
)

# GNU licenses as (label, name, version).
_GNU = (
    ("gpl-2.0", "General Public", "2"),
    ("gpl-3.0", "General Public", "3"),
    ("lgpl-2.1", "Lesser General Public", "2.1"),
    ("lgpl-3.0", "Lesser General Public", "3"),
    ("agpl-3.0", "Affero General Public", "3"),
)

# Creative Commons licenses with conditions beyond attribution, as (abbreviation, full name).
_NO_DERIVATIVES = _one_of("spelling", "NoDerivatives", "NoDerivs")
_CREATIVE_COMMONS = (
    ("SA", "ShareAlike"),
    ("ND", _NO_DERIVATIVES),
    ("NC", "NonCommercial"),
    ("NC-SA", "NonCommercial-ShareAlike"),
    ("NC-ND", f"NonCommercial-{_NO_DERIVATIVES}"),
)

# SPDX license identifiers as they appear in source files.
_IDENTIFIERS = (
    "MIT Apache-2.0 BSD-2-Clause BSD-3-Clause ISC MPL-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0"
    " AGPL-3.0 CC0-1.0 Unlicense"
).split()

_BULLET = _variable("bullet", "0,1")
_BSD_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    f" provided that the following conditions are met: {_BULLET} Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following disclaimer."
    f" {_BULLET} Redistributions in binary form must reproduce the above copyright notice, this"
    " list of conditions and the following disclaimer in the documentation and/or other materials"
    " provided with the distribution."
)

NOTICES = (
    Template("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of"
        f" {_variable('work', '1,12')} to deal in the {_one_of('work', 'Software', 'Materials')}"
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies",
    ),
    Template(
        "apache-2.0", f"{_LICENSED_UNDER} Apache {_optional(_LICENSE)} {_VERSION} 2.0"
    ),
    Template(
        "bsd-2-clause",
        f'{_BSD_CLAUSES} THIS SOFTWARE IS PROVIDED {_variable("holder", "0,12")} "AS IS"',
    ),
    Template(
        "bsd-3-clause",
        f"{_BSD_CLAUSES} {_BULLET} Neither the name of {_variable('holder', '1,12')} nor the names"
        " of its contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission.",
    ),
    Template(
        "isc",
        f"Permission to use, copy, modify, and {_optional('/or')} distribute this software for any"
        " purpose with or without fee is hereby granted, provided that the above copyright notice"
        " and this permission notice appear in all copies.",
    ),
    Template(
        "mpl-2.0",
        f"{_one_of('grant', 'subject to', 'under')} {_optional('the terms of')} the Mozilla Public"
        f" {_LICENSE}, {_VERSION} 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template(
        "cc0-1.0",
        f"{_LICENSED_UNDER} {_optional('Creative Commons')} CC0 {_optional('1.0')}",
    ),
    Template("cc-by", f"{_LICENSED_UNDER} Creative Commons Attribution"),
    Template(
        "reserved",
        f"Copyright {_variable('year and holder', '1,12')} All rights reserved",
    ),
    *(
        Template(
            label,
            f"{_LICENSED_UNDER} GNU {name} {_LICENSE} {_AS_PUBLISHED} {_VERSION} {version}",
        )
        for label, name, version in _GNU
    ),
    *(
        Template(f"cc-by-{abbreviation.lower()}", f"{_LICENSED_UNDER} {name}")
        for abbreviation, full_name in _CREATIVE_COMMONS
        for name in (
            f"CC BY-{abbreviation}",
            f"Creative Commons Attribution-{full_name}",
        )
    ),
    *(
        Template(spdx_id.lower(), f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id in _IDENTIFIERS
    ),
)
