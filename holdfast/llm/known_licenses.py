"""Built-in license catalog: full texts or digests, standard headers and one-line notices."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from holdfast.runtime import local_table

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)

# SPDX identifier -> (category, name, version).
_LICENSES = {
    "0BSD": ("permissive", "BSD Zero Clause License", None),
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License", "3.0"),
    "Apache-2.0": ("permissive", "Apache License", "2.0"),
    "Artistic-1.0-Perl": ("permissive", "Perl Artistic License", None),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", None),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", None),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution", "4.0"),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial",
        "4.0",
    ),
    "CC-BY-SA-4.0": ("copyleft", "Creative Commons Attribution-ShareAlike", "4.0"),
    "CC0-1.0": ("public_domain", "Creative Commons Zero", "1.0"),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License", "1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License", "1.3"),
    "GPL-1.0": ("copyleft", "GNU General Public License", "1.0"),
    "GPL-2.0": ("copyleft", "GNU General Public License", "2.0"),
    "GPL-3.0": ("copyleft", "GNU General Public License", "3.0"),
    "ISC": ("permissive", "ISC License", None),
    "LGPL-2.0": ("copyleft", "GNU Library General Public License", "2.0"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License", "3.0"),
    "MIT": ("permissive", "MIT License", None),
    "MPL-1.1": ("copyleft", "Mozilla Public License", "1.1"),
    "MPL-2.0": ("copyleft", "Mozilla Public License", "2.0"),
    "Unlicense": ("public_domain", "Unlicense", None),
}

# Digests computed by `scan_licenses` for the long licenses, as shipped by Debian. Where a license
# has two entries, the second excludes the appendix that follows its terms and conditions.
DIGESTS = (
    ("Apache-2.0", "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2"),
    ("Apache-2.0", "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "adb25dc8d6e34f9bcaa2b17100b978782d6f5df74fee9c6f0c335bb8d43c4fdf"),
    ("GFDL-1.2", "a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9"),
    ("GFDL-1.3", "45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103"),
    ("GPL-1.0", "841e66f7614bf678ee540fc193654edc5fe67379e7645340d6e08b56e246b926"),
    ("GPL-1.0", "b22d0014afa3d8206ec00cbd7a0f9e8e23f9791a5f46503216030214cb375911"),
    ("GPL-2.0", "5fc8d1eb79e6808272a01e6e9ae6b8d734050881e58db56a51c96db3926d9367"),
    ("GPL-2.0", "3f4f55ef8c3c9732171ec35fe19de593a34a9657aabe4e69a32242e85e18b370"),
    ("GPL-3.0", "b689a527ff3330ae8fefb6c4db95a9e7c8268acb7d9938fae86558fb2dfd560e"),
    ("GPL-3.0", "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903"),
    ("LGPL-2.0", "9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4"),
    ("LGPL-2.0", "8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674"),
    ("LGPL-2.1", "c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce"),
    ("LGPL-2.1", "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9"),
    ("LGPL-3.0", "a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98"),
    ("MPL-1.1", "53c8158fd9e5836e06dd3720254f8992253d1b60fdcc6326be976d618adef4f3"),
    ("MPL-2.0", "8634c42508452655a2ebcde0805ce2f94498dba6c0d3d4c998a10575633b395d"),
)

# Published text of the short licenses and the standard file headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

{}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GNU_HEADER = """This {} is free software: you can redistribute it and/or modify it under the terms
of the {} as published by the Free Software Foundation, either version {} of the License, or (at
your option) any later version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v.2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "0BSD": _ISC.format(""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "ISC": _ISC.format(_ISC_CONDITION),
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA_HEADER,
}


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return one row per known `text` or `digest`, with its `license_id` and `terms`."""
    rows = [
        {"license_id": license_id, "terms": category, "text": text}
        for license_id, (category, name, version) in _LICENSES.items()
        for text in (
            *_generate_license_texts(license_id, name, version),
            *_generate_license_notices(license_id, name, version),
        )
    ]
    proprietary_row = {
        "license_id": "NONE",
        "terms": "proprietary",
        "text": "All rights reserved.",
    }
    rows += [
        {"license_id": license_id, "terms": _LICENSES[license_id][0], "digest": digest}
        for license_id, digest in DIGESTS
    ]
    schema = "license_id string, terms string, text string, digest string"
    return local_table(spark, [*rows, proprietary_row], schema)


def _generate_license_texts(
    license_id: str, name: str, version: str | None
) -> Iterator[str]:
    if text := LICENSE_TEXTS.get(license_id):
        yield from (
            f"{title}\n{text}" for title in ("", name, f"The {name} ({license_id})")
        )
        # A unique first paragraph is enough to identify a license embedded in a longer text.
        first_paragraph = text.split("\n\n")[0]
        if (
            sum(other.startswith(first_paragraph) for other in LICENSE_TEXTS.values())
            == 1
        ):
            yield first_paragraph
    if name.endswith("General Public License"):
        for software_type in ("program", "library"):
            yield _GNU_HEADER.format(software_type, name, version.removesuffix(".0"))


def _generate_license_notices(
    license_id: str, name: str, version: str | None
) -> Iterator[str]:
    aliases = [license_id, f"the {license_id} license"]
    if version:
        versions = dict.fromkeys([version, version.removesuffix(".0")])
        aliases += [
            f"the {name}{sep} {v}" for sep in ("", ", version", " v") for v in versions
        ]
        aliases += [f"a {name} {version} International License"] * name.startswith(
            "Creative"
        )
    else:
        aliases.append(f"the {name}")
    yield f"SPDX-License-Identifier: {license_id}"
    for subject in ("", "This work is ", "This project is ", "This software is "):
        for verb in ("licensed", "released", "distributed"):
            yield from (f"{subject}{verb} under {alias}." for alias in aliases)
