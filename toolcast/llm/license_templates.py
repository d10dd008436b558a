"""Templates for common public license texts and notices, labelled with their SPDX identifiers.

Square brackets mark required phrases that distinguish licenses. A match must contain each phrase's words consecutively.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference `wording` for a `license`. `form` is the template type, such as full text, header or notice."""

    license: str
    form: str
    wording: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above [copyright notice] and this permission notice appear in all copies. THE
SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to
[endorse or promote] products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
either express or implied. See the License for the specific language governing permissions and limitations under
the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]. If a
copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
[{name}] as published by the Free Software Foundation, either [version {version}] of the License, or (at your
option) [any later version]."""

# Abbreviation, name and version of the GNU licenses.
_GNU_LICENSES = [
    ("GPL", "GNU General Public License", "2"),
    ("GPL", "GNU General Public License", "3"),
    ("LGPL", "GNU Lesser General Public License", "2.1"),
    ("LGPL", "GNU Lesser General Public License", "3"),
    ("AGPL", "GNU Affero General Public License", "3"),
]

# Creative Commons license terms, their valid combinations and the supported versions.
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CODES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_VERSIONS = ["3.0", "4.0"]


def _build_gnu_templates(
    abbreviation: str, name: str, version: str
) -> list[LicenseTemplate]:
    spdx_id = f"{abbreviation}-{float(version)}"
    return [
        LicenseTemplate(
            f"{spdx_id}-only",
            "notice",
            f"Licensed under the [{name}], version [{version}].",
        ),
        LicenseTemplate(
            f"{spdx_id}-or-later",
            "notice",
            f"Licensed under the [{name}], version [{version} or later].",
        ),
        LicenseTemplate(
            f"{spdx_id}-or-later",
            "header",
            _GNU_HEADER.format(name=name, version=version),
        ),
    ]


def _build_cc_templates(code: str, version: str) -> list[LicenseTemplate]:
    spdx_id = f"CC-{code}-{version}"
    terms = "-".join(_CC_TERMS[term] for term in code.split("-"))
    if version == "3.0":
        terms = terms.replace("NoDerivatives", "NoDerivs")
    return [
        LicenseTemplate(spdx_id, "notice", f"Licensed under [CC {code} {version}]."),
        LicenseTemplate(
            spdx_id,
            "notice",
            f"Licensed under a [Creative Commons {terms} {version}] License.",
        ),
        LicenseTemplate(
            spdx_id, "link", f"[creativecommons.org/licenses/{code}/{version}]"
        ),
    ]


TEMPLATES = (
    LicenseTemplate("MIT", "text", _MIT),
    LicenseTemplate("MIT", "notice", "Released under the [MIT] License."),
    LicenseTemplate("ISC", "text", _ISC),
    LicenseTemplate("ISC", "notice", "Released under the [ISC] License."),
    LicenseTemplate("BSD-2-Clause", "text", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate(
        "BSD-2-Clause", "notice", "Released under the [BSD 2-Clause] License."
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "text",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ),
    LicenseTemplate(
        "BSD-3-Clause", "notice", "Released under the [BSD 3-Clause] License."
    ),
    LicenseTemplate("Apache-2.0", "header", _APACHE_HEADER),
    LicenseTemplate(
        "Apache-2.0", "notice", "Licensed under the [Apache] License, Version [2.0]."
    ),
    LicenseTemplate("MPL-2.0", "header", _MOZILLA_HEADER),
    LicenseTemplate(
        "MPL-2.0",
        "notice",
        "Licensed under the [Mozilla Public License], version [2.0].",
    ),
    LicenseTemplate(
        "Unlicense",
        "header",
        "This is free and [unencumbered] software released into the public domain.",
    ),
    LicenseTemplate("CC0-1.0", "notice", "Licensed under [CC0 1.0]."),
    LicenseTemplate("CC0-1.0", "link", "[creativecommons.org/publicdomain/zero/1.0]"),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "notice", "[All rights reserved]."
    ),
    *(template for entry in _GNU_LICENSES for template in _build_gnu_templates(*entry)),
    *(
        template
        for code in _CC_CODES
        for version in _CC_VERSIONS
        for template in _build_cc_templates(code, version)
    ),
)
