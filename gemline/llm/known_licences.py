"""Licence texts and notices by SPDX identifier, as they are usually found in documents.

Whole texts of the longer licences are files in the folder ``licences``, named by
identifier and, where there are several, version of the text.
"""

from __future__ import annotations

import re
from importlib import resources

#: What stands between the terms of a licence and advice on how to apply them.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
#: Titles that some copies of a licence have above its text.
_TITLES = {
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License", "The ISC License"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License", "The zlib License"],
}


def _versions(name: str, text: str) -> list[str]:
    """A whole text as copies have it: with or without advice, numbers of clauses, title and reserved rights."""
    found = [text]
    if _END_OF_TERMS in text:
        terms = text[: text.index(_END_OF_TERMS)]
        found += [terms, terms + _END_OF_TERMS]
    if name.startswith("BSD"):
        found.append(re.sub(r"(?m)^\s*\d\. ", "", text))
    if name in _TITLES:
        found += [f"All rights reserved.\n{version}" for version in found]
        found += [f"{title}\n{version}" for title in _TITLES[name] for version in found]
    return found


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_NOTICES: dict[str, list[str]] = {
    "0BSD": [f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}"],
    "Apache-2.0": [
        _APACHE_NOTICE,
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "Released under the GNU General Public License, version 3."],
    "ISC": _versions(
        "ISC",
        f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n\n"
        f"{_ISC_DISCLAIMER}",
    ),
    "MIT": [*_versions("MIT", _MIT), "Released under the MIT License.", "Licensed under the MIT License."],
}


def _with_whole_texts() -> dict[str, list[str]]:
    found = {name: list(texts) for name, texts in _NOTICES.items()}
    for file in sorted(resources.files("gemline.llm").joinpath("licences").iterdir(), key=lambda file: file.name):
        name = file.name.removesuffix(".txt").split("_")[0]
        found.setdefault(name, []).extend(_versions(name, file.read_text("utf-8")))
    return found


TEXTS = _with_whole_texts()
