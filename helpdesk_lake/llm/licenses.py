"""Find license notices and license texts by conditional compression.

Word pairs shared with a license template show where a text may repeat it, across line breaks and
comment marks. Such a passage counts if it compresses much better with the template as the
compressor's dictionary and if few words differ; of overlapping passages the one that repeats most stays.
"""

from __future__ import annotations

import difflib
import re
from bisect import bisect_left
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helpdesk_lake.llm.rows import append
from helpdesk_lake.session import Inputs

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_REST = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_BSD_REST = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""


def _gnu(name: str, version: str, date: str) -> str:
    """Notice, file headers and title of a GNU license."""
    free = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU"
    by = "as published by the Free Software Foundation"
    return "\n\n".join([
        f"This work is licensed under the GNU {name} Public License, version {version}.",
        f"{free} {name} Public License {by}, either version {version} of the License, or (at your option) any later version.",
        f"{free} {name} Public License version {version} {by}.",
        f"GNU {name} Public License Version {version}, {date}"])


def _creative(short: str, name: str) -> str:
    return f"Licensed under CC {short} 4.0.\n\nCreative Commons {name} 4.0 International"


#: Wordings of each license, with an empty line between them: short notices, file headers and license texts.
#: Of texts over several pages it is the title.
TEMPLATES = {
    "Apache-2.0": f"Licensed under the Apache License, Version 2.0.\n\n{_APACHE}\n\nApache License Version 2.0, January 2004",
    "MIT": f"Released under the MIT License.\n\nLicensed under the MIT License.\n\n{_MIT}\n\n{_MIT} {_MIT_REST}",
    "BSD-2-Clause": f"Released under the 2-Clause BSD License.\n\n{_BSD_2}\n\n{_BSD_2} {_BSD_REST}",
    "BSD-3-Clause": f"Released under the 3-Clause BSD License.\n\n{_BSD_3}\n\n{_BSD_3} {_BSD_REST}",
    "ISC": f"Released under the ISC License.\n\n{_ISC}",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.\n\n"
               "Mozilla Public License Version 2.0",
    "GPL-2.0": _gnu("General", "2", "June 1991"),
    "GPL-3.0": _gnu("General", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser General", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero General", "3", "19 November 2007"),
    "CC-BY-4.0": _creative("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.\n\nCC0 1.0 Universal",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "proprietary": "Copyright. All rights reserved.",
}
#: Lower-case words of which every notice has one.
CUES = ("licen", "copyright", "public domain", "rights reserved", "hereby granted", "permission is hereby",
        "redistribution and use", "creative commons", "cc0")
#: Words, such as names of holders, that may stand between "All rights reserved." and the license it belongs to.
APART = 20
FINDINGS = ("licenses array<struct<license:string,start:int,end:int,reduction:double,"
            "missing:array<string>,added:array<string>>>")
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_ID = r"\(*[a-z0-9]+(?:[.-][a-z0-9]+)*\+?\)*"
_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)", re.I)
_SENTENCE_END = re.compile(r"[.!?](?:\s|\Z)|\n[^\w\n]*\n")
_LINE_BREAK = re.compile(r"\s*\n[\s*#/;%>-]*")


@dataclass
class Template:
    name: str
    words: list[str]
    naming: set[str]
    compressor: zstandard.ZstdCompressor

    @classmethod
    def of(cls, name: str, text: str) -> Template:
        text = _LINE_BREAK.sub(" ", text).lower()
        known = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words = _WORD.findall(text)
        # "Released under the License." names none, so words such as MIT must not be missing.
        naming = {part for part in name.lower().split("-") if part.isalpha()} & set(words)
        return cls(name, words, naming, zstandard.ZstdCompressor(level=19, dict_data=known))

    def reduction(self, passage: str, plain: zstandard.ZstdCompressor) -> float:
        """Share by which the template as dictionary lowers the compressed size."""
        raw = _LINE_BREAK.sub(" ", passage).lower().encode()
        return 1 - len(self.compressor.compress(raw)) / len(plain.compress(raw))


class Templates:
    """Templates with an index of their word pairs."""

    def __init__(self, texts: dict[str, str]):
        self.all = [Template.of(name, text) for name, wordings in texts.items() for text in wordings.split("\n\n")]
        self.names = {name.lower(): name for name in texts}
        self.pairs = defaultdict(list)
        for number, template in enumerate(self.all):
            for place, pair in enumerate(zip(template.words, template.words[1:], strict=False)):
                self.pairs[pair].append((number, place))


def differences(template: list[str], passage: list[str]) -> tuple[list[str], list[str]]:
    """Words that the passage lacks, and words that it adds within the template's wording."""
    missing, added = [], []
    for kind, a, b, c, d in difflib.SequenceMatcher(None, template, passage, autojunk=False).get_opcodes():
        if kind != "equal":
            missing += template[a:b]
            if 0 < a and b < len(template) or kind == "replace":
                added += passage[c:d]
    return missing, added


def alike(hits: list[tuple[int, int]], size: int, most_changed: float) -> list[list[tuple[int, int]]]:
    """Groups of shared word pairs (place in text, in template) that are enough for a passage like the template."""
    least, shift = max(1, size - 1 - int(2 * most_changed * size)), int(most_changed * size)
    hits = sorted(hits, key=lambda hit: (hit[0] - hit[1], hit))
    stops, stop = [], 0
    for place, own in hits:
        while stop < len(hits) and hits[stop][0] - hits[stop][1] <= place - own + shift:
            stop += 1
        stops.append(stop)
    found, used = [], bytearray(len(hits))
    for first in sorted(range(len(hits)), key=lambda k: k - stops[k]):
        stop = stops[first]
        if stop - first >= least and not used[first] and not used[stop - 1]:
            used[first:stop] = b"\1" * (stop - first)
            found.append(sorted(hits[first:stop]))
    return found


def scan(text: str, templates: Templates, plain: zstandard.ZstdCompressor, least: float, most_changed: float) -> list[dict]:
    """License notices of one text; positions are characters."""
    lowered = text.lower()
    if not any(cue in lowered for cue in CUES):
        return []
    spots = list(_WORD.finditer(text))
    words = [spot[0].lower() for spot in spots]
    shared = defaultdict(list)
    for place, pair in enumerate(zip(words, words[1:], strict=False)):
        for number, own in templates.pairs.get(pair, ()):
            shared[number].append((place, own))

    def between(word: int) -> str:
        """Text from the word before to this one."""
        return text[spots[word - 1].end():spots[word].start()]

    matches = []
    for number, hits in shared.items():
        template = templates.all[number]
        size = len(template.words)
        for group in alike(hits, size, most_changed):
            # Words beyond the shared ones belong to the passage up to where its sentence or first line begins or ends.
            (first, own), (last, final) = group[0], group[-1]
            low, high = first, last + 2
            while low > max(0, first - own) and "\n" not in between(low) and not _SENTENCE_END.search(between(low)):
                low -= 1
            while high < min(len(words), last + size - final) and not _SENTENCE_END.search(between(high)):
                high += 1
            missing, added = differences(template.words, words[low:high])
            changed = len(missing) + len(added)
            if changed > most_changed * size or template.naming & set(missing):
                continue
            start, end = spots[low].start(), spots[high - 1].end()
            end += text[end:end + 1] in (".", "!", "?")
            reduction = template.reduction(text[start:end], plain)
            if reduction >= least:
                matches.append((size - len(missing) - changed, reduction, template.name, low, high, dict(
                    license=template.name, start=start, end=end, reduction=reduction, missing=missing, added=added)))
    found, taken = [], bytearray(len(words))
    for *_, low, high, finding in sorted(matches, key=lambda m: (-m[0], -m[1], m[2], m[3])):
        if not any(taken[low:high]):
            taken[low:high] = b"\1" * (high - low)
            found.append((low, high, finding))
    for tag in _TAG.finditer(text):
        low, high = (bisect_left(spots, at, key=re.Match.start) for at in tag.span())
        found += [(low, high, finding) for finding in _tagged(tag, templates, plain)]
    licensed = bytearray(len(words))
    for low, high, finding in found:
        if finding["license"] != "proprietary":
            low, high = max(0, low - APART), min(len(words), high + APART)
            licensed[low:high] = b"\1" * (high - low)
    return sorted((finding for low, high, finding in found if finding["license"] != "proprietary" or not any(licensed[low:high])),
                  key=lambda f: (f["start"], f["license"]))


def _tagged(tag: re.Match, templates: Templates, plain: zstandard.ZstdCompressor) -> list[dict]:
    """One finding for each license that an SPDX tag names, whether or not it has a template."""
    found = {}
    for name in re.split(r"\s+(?:AND|OR)\s+", re.sub(r"\s+WITH\s+[^\s)]+", "", tag[1], flags=re.I), flags=re.I):
        name = re.sub(r"(?:-only|-or-later|\+)$", "", name.strip("()"), flags=re.I)
        name = templates.names.get(name.lower(), name)
        found[name] = dict(license=name, start=tag.start(), end=tag.end(), missing=[], added=[], reduction=Template.of(
            name, f"SPDX-License-Identifier: {name}").reduction(tag[0], plain))
    return list(found.values())


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, least: float = 0.3,
                  most_changed: float = 0.25) -> DataFrame:
    """`docs` with `licenses`, the license notices in their `text`.

    A notice is a passage whose compressed size falls by the share `least` or more with a template
    as dictionary and whose wording differs from it in at most the share `most_changed` of the
    template's words, or an SPDX tag. "All rights reserved." next to another license is part of
    that one. Each finding has the license, its place in characters, the reduction, and the words
    missing and added. Null and empty texts have none. An earlier column `licenses` is replaced.
    """
    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        known = Templates(templates)
        plain = zstandard.ZstdCompressor(level=19)
        found = [scan(text.as_py() or "", known, plain, least, most_changed) for text in batch.column("text")]
        return [pa.array(found, _ARROW)]

    return append(docs, run, FINDINGS)


_ARROW = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                             ("reduction", pa.float64()), ("missing", pa.list_(pa.string())),
                             ("added", pa.list_(pa.string()))]))


def license_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    docs = Inputs(spark, folder).table("documents").select("doc_id", "source", "text")
    return find_licenses(docs).select("doc_id", "source", F.inline("licenses"))
