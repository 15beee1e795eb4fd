"""Templates for common license texts and notices, labelled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The reference text of a license or license notice. A license may have several templates."""

    license: str
    text: str


# License names as they appear in one-sentence notices, keyed by SPDX identifier.
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}

# The operative paragraphs of the short licenses, and the standard file headers of the long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, f"{verb} under {name}")
        for spdx_id, names in LICENSE_NAMES.items()
        for name in names
        for verb in ("Licensed", "Released")
    ),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD_2),
    LicenseTemplate("BSD-3-Clause", _BSD_3),
    LicenseTemplate("Apache-2.0", _APACHE),
    LicenseTemplate("MPL-2.0", _MPL),
    LicenseTemplate("GPL-2.0-or-later", _GNU.format(kind="General", version="2")),
    LicenseTemplate("GPL-3.0-or-later", _GNU.format(kind="General", version="3")),
    LicenseTemplate(
        "LGPL-2.1-or-later", _GNU.format(kind="Lesser General", version="2.1")
    ),
    LicenseTemplate(
        "LGPL-3.0-or-later", _GNU.format(kind="Lesser General", version="3")
    ),
    LicenseTemplate(
        "AGPL-3.0-or-later", _GNU.format(kind="Affero General", version="3")
    ),
    LicenseTemplate("Unlicense", _UNLICENSE),
)

# Every template contains at least one of these stems. Only the text around them is scanned.
CUE_KEYWORDS = (
    "licens",
    "licenc",
    "released",
    "copyright",
    "reserved",
    "permission",
    "redistribut",
)

# Adding or omitting one of these words changes which license a statement grants, or negates it.
DISCRIMINATIVE_WORDS = frozenset(
    "not no never mit isc apache bsd mozilla gnu lesser affero cc cc0 nc nd sa attribution "
    "noncommercial noderivatives sharealike rights reserved".split()
)
