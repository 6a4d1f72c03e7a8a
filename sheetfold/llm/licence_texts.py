"""Reference texts of public licences and common licence notices, keyed by SPDX identifier."""

from importlib.resources import files
from itertools import product

_ISC_DISCLAIMER = """
The software is provided "as is" and the author disclaims all warranties with regard to this
software including all implied warranties of merchantability and fitness. In no event shall the
author be liable for any special, direct, indirect, or consequential damages or any damages
whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence
or other tortious action, arising out of or in connection with the use or performance of this
software.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and
fitness for a particular purpose are disclaimed. In no event shall the copyright holder or
contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential
damages (including, but not limited to, procurement of substitute goods or services; loss of use,
data, or profits; or business interruption) however caused and on any theory of liability, whether
in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of
the use of this software, even if advised of the possibility of such damage.
"""

# Full texts of licences that have no title line. The rest are in the ``licence_files`` directory.
LICENCES = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
The software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and
noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages
or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in
connection with the software or the use or other dealings in the software.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""
    + _ISC_DISCLAIMER,
    "0BSD": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted."""
    + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
}

# Opening paragraphs of the standard header notices for longer licences.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify it
under the terms of the GNU General Public License as published by the Free Software Foundation;
either version 2 of the License, or (at your option) any later version.""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify it
under the terms of the GNU General Public License as published by the Free Software Foundation,
either version 3 of the License, or (at your option) any later version.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.""",
}

# Licence names and aliases used in titles and one-line notices.
NAMES = {
    "0BSD": ["BSD Zero Clause", "0BSD"],
    "AGPL-3.0-only": [
        "GNU Affero General Public License version 3",
        "AGPL 3.0",
        "AGPLv3",
    ],
    "Apache-2.0": ["Apache License version 2.0", "Apache License 2.0", "Apache 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause", "Simplified BSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "New BSD"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "CC0"],
    "GPL-2.0-only": ["GNU General Public License version 2", "GPL 2.0", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License version 3", "GPL 3.0", "GPLv3"],
    "ISC": ["ISC"],
    "LGPL-2.1-only": ["GNU Lesser General Public License version 2.1", "LGPL 2.1"],
    "LGPL-3.0-only": [
        "GNU Lesser General Public License version 3",
        "LGPL 3.0",
        "LGPLv3",
    ],
    "MIT": ["MIT", "MIT License (MIT)"],
    "MPL-2.0": [
        "Mozilla Public License version 2.0",
        "Mozilla Public License 2.0",
        "MPL 2.0",
    ],
    "Unlicense": ["Unlicense"],
} | {
    f"CC-{code}-{version}": [
        f"CC {code} {version}",
        f"Creative Commons {terms} {version}",
    ]
    for code, terms in {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
    for version in ("3.0", "4.0")
}
# Phrases that precede the licence name in a one-line notice.
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def load_packaged_licences() -> dict[str, str]:
    """Load the full licence texts bundled as package resources."""
    paths = sorted(
        (files("sheetfold.llm") / "licence_files").iterdir(), key=lambda path: path.name
    )
    return {
        path.name.removesuffix(".txt"): path.read_text(encoding="utf-8")
        for path in paths
    }


def get_known_licence_texts() -> list[tuple[str, str]]:
    """Return an (identifier, text) pair for every known variant of a licence or its notice."""
    texts = [
        *LICENCES.items(),
        *HEADERS.items(),
        (RIGHTS_RESERVED, "All rights reserved."),
    ]
    texts += load_packaged_licences().items()
    texts += [
        (licence, f"SPDX-License-Identifier: {licence}") for licence in NAMES | HEADERS
    ]
    for licence, names in NAMES.items():
        titles = [
            " ".join(parts) for parts in product(("", "the"), names, ("", "license"))
        ]
        texts += [
            (licence, " ".join(parts)) for parts in product(_SUBJECTS, _VERBS, titles)
        ]
        if licence in LICENCES:
            texts += [(licence, f"{title}\n{LICENCES[licence]}") for title in titles]
    return texts
