"""Standard license texts and one-line statements used to identify common licenses in documents."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. 3. This notice may not be removed or altered from any source distribution."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

NOTICES = {
    "MIT": _MIT,
    "ISC": _ISC,
    "BSD-2-Clause": _BSD_TWO_CLAUSES,
    "BSD-3-Clause": f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}",
    "Apache-2.0": _APACHE,
    "MPL-2.0": _MOZILLA,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **{
        key: _GNU.format(name=name, version=version)
        for key, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-4.0": f"This work is licensed under a Creative Commons {name} 4.0 International License."
        for terms, name in _CREATIVE_COMMONS.items()
    },
}

FULL_TEXTS = {
    "ISC": f"{_ISC} {_ISC_DISCLAIMER}",
    "BSD-2-Clause": f"{_BSD_TWO_CLAUSES} {_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}",
    "Zlib": _ZLIB,
}

# Required phrases that distinguish a notice or full text from that of a near-identical license or version.
_KEY_PHRASES = {
    "MIT": ["permission notice shall be included"],
    "ISC": ["permission notice appear"],
    "BSD-3-Clause": ["endorse or promote"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "MPL-2.0": ["License, v. 2.0"],
    **{
        key: [f"the {name}", f"version {version} of"]
        for key, (name, version) in _GNU_LICENSES.items()
    },
    **{
        f"CC-{terms}-4.0": [f"Commons {name} 4.0"]
        for terms, name in _CREATIVE_COMMONS.items()
    },
}

# A statement is a prefix plus a license name. Omitting the verb covers "licensed", "released" and "distributed".
_STATEMENT_PREFIXES = ("under", "under the", "under a", "terms of the")

_TEMPLATE_SCHEMA = "struct<template_id: string, license: string, text: string, key_phrases: array<string>>"


def build_common_templates(spark: SparkSession) -> DataFrame:
    """Build templates for license notices, full texts, SPDX tags and statements. The last two require an exact match.

    A statement with a missing or unlisted version maps to the license family, such as ``GPL``.
    """
    exact_phrases = [
        (key, f"{prefix} {name}")
        for key, names in _iter_license_aliases()
        for name in names
        for prefix in _STATEMENT_PREFIXES
    ]
    exact_phrases += [
        (key, f"SPDX-License-Identifier: {key}")
        for key in (*NOTICES, "Zlib", "MIT-0", "0BSD", "CC0-1.0")
    ]
    exact_phrases.append(("All-Rights-Reserved", "All rights reserved"))
    rows = [(f"{key}/{text}", key, text, [text]) for key, text in exact_phrases]
    for kind, texts in {"notice": NOTICES, "text": FULL_TEXTS}.items():
        rows += [
            (f"{key}/{kind}", key, text, _KEY_PHRASES.get(key, []))
            for key, text in texts.items()
        ]
    rows_json = json.dumps(
        [
            dict(zip(("template_id", "license", "text", "key_phrases"), row))
            for row in rows
        ]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), f"array<{_TEMPLATE_SCHEMA}>"))
    )


def _iter_license_aliases() -> Iterator[tuple[str, list[str]]]:
    """Yield each license or license family with its common aliases."""
    for key in ("MIT", "MIT-0", "ISC", "Zlib", "BSD", "Apache"):
        yield key, [f"{key} License"]
    for n_clauses in (2, 3):
        yield f"BSD-{n_clauses}-Clause", [
            f"BSD {n_clauses}-Clause License",
            f"{n_clauses}-Clause BSD License",
        ]
    yield "Apache-2.0", [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache License v2.0",
        "Apache 2.0",
    ]
    yield "MPL", ["Mozilla Public License"]
    yield "MPL-2.0", [
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
        "MPL 2.0",
    ]
    for family, name in {
        key.partition("-")[0]: name for key, (name, _) in _GNU_LICENSES.items()
    }.items():
        yield family, [name, family, f"GNU {family}"]
    for key, (name, version) in _GNU_LICENSES.items():
        family, spdx_version = key.split("-")
        short_names = [key, f"{family}v{version}", f"{family} v{version}"]
        full_names = [
            f"{name} {prefix}{number}"
            for prefix in ("version ", "v")
            for number in sorted({version, spdx_version})
        ]
        yield key, [
            *full_names,
            *short_names,
            *(f"GNU {short_name}" for short_name in short_names),
        ]
    for terms, name in _CREATIVE_COMMONS.items():
        yield f"CC-{terms}", [f"CC {terms}", f"Creative Commons {name}"]
        yield f"CC-{terms}-4.0", [f"CC {terms} 4.0", f"Creative Commons {name} 4.0"]
