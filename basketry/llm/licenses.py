"""License notices in texts, found by conditional compression.

A block of text that says what a known notice says compresses much better when
the compressor has already seen that notice. Word pairs around telling words
lead to places where a notice could stand. Each place, about as long as the
notice, is compressed with the template as the dictionary, and the templates are
ranked by the bytes they save. Each is confirmed, or turned down, by the exact
differences in wording, so notices that follow each other are all found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.tables import read_table

_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
    " following conditions are met:"
)
_BSD_CONDITIONS = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
    " following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ENDORSEMENT = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,'
    " INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE"
    " DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,"
    " SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR"
    " SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,"
    " WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF"
    " THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
#: Notices by SPDX identifier, as authors are told to put them into their works, and common short forms.
TEMPLATES: list[tuple[str, str]] = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with'
        " the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by"
        ' applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,'
        " WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language"
        " governing permissions and limitations under the License.",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without limitation the'
        " rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to"
        " permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright"
        " notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later"
        " version.",
    ),
    ("GPL-2.0-or-later", "This work is licensed under the GNU General Public License, version 2 or later."),
    ("GPL-3.0-or-later", "This work is licensed under the GNU General Public License, version 3 or later."),
    *[
        (
            f"{short}-{version}-or-later",
            f"{opening} you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free"
            f" Software Foundation, either version {version.removesuffix('.0')} of the License, or (at your option) any later version.",
        )
        for short, version, opening, name in [
            ("GPL", "2.0", "This program is free software;", "General Public License"),
            ("LGPL", "2.1", "This library is free software;", "Lesser General Public License"),
            ("LGPL", "3.0", "This library is free software:", "Lesser General Public License"),
            ("AGPL", "3.0", "This program is free software:", "Affero General Public License"),
        ]
    ],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-2-Clause", f"{_BSD_OPENING} {_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", f"{_BSD_OPENING} {_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    # The opening alone, or with clauses of its own, doesn't tell which of the BSD licenses it is.
    ("LicenseRef-BSD", _BSD_OPENING),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]
#: Every template holds one of these; texts without any are not searched.
CUES = r"licen[cs]e|permission|redistribut|public domain|free software|copyright"
#: Share of a place's compressed bytes that a template must save.
MIN_SAVING = 0.35
#: Share of words that may differ from the template for a notice to be confirmed.
MAX_CHANGED = 0.2

_CUE = re.compile(CUES, re.IGNORECASE)
#: Words that tell one license from its sisters and must not be missing: versions and names.
_TELLING = re.compile(r"\d|^by\b|^(mit|apache|bsd|gnu|mozilla)$")
#: Words that one license has and its sister lacks, in its name or in a clause of its own.
_CLAUSE = re.compile(r"^(endorse|advertising|lesser|affero|later)$|sharealike|noncommercial|noderiv")
_TOKEN = re.compile(r"\w+(?:[.\-]\w+)*")
#: Characters around a cue that are searched: a notice with comment marks and indents fits in.
_REACH = 2 * max(len(text) for _, text in TEMPLATES)


def surroundings(text: str) -> Iterator[tuple[int, int]]:
    """Character ranges around the cues, whole words and apart from each other; the rest of a long text is skipped."""
    start = end = -1
    for cue in _CUE.finditer(text):
        if cue.start() - _REACH > end:
            if end >= 0:
                yield start, end
            start = max(0, cue.start() - _REACH)
            while start and not text[start - 1].isspace():
                start -= 1
        end = max(end, min(len(text), cue.end() + _REACH))
        while end < len(text) and not text[end].isspace():
            end += 1
    if end >= 0:
        yield start, end


class Scanner:
    """Compressors with each template as their dictionary, and the word pairs that lead to each template."""

    def __init__(self) -> None:
        options = zstandard.ZstdCompressionParameters.from_level(
            19, write_checksum=False, write_content_size=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS
        )
        self.plain = zstandard.ZstdCompressor(compression_params=options)
        self.primed = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=options,
            )
            for _, text in TEMPLATES
        ]
        self.words = [_TOKEN.findall(text.lower()) for _, text in TEMPLATES]
        self.pairs: dict[tuple[str, str], list[tuple[int, int]]] = {}
        for k, words in enumerate(self.words):
            for at, pair in enumerate(zip(words, words[1:])):
                self.pairs.setdefault(pair, []).append((k, at))

    def windows(self, words: list[str]) -> Iterator[tuple[int, int, int]]:
        """Template and word range of each place that shares enough word pairs with a template.

        A changed word breaks two pairs at most and moves the words after it by
        one, so no notice that can be confirmed is passed over.
        """
        starts: dict[int, list[tuple[int, int]]] = {}
        for i, pair in enumerate(zip(words, words[1:])):
            for k, at in self.pairs.get(pair, ()):
                starts.setdefault(k, []).append((i - at, at))
        for k, hits in starts.items():
            size = len(self.words[k])
            changes = int(MAX_CHANGED * size)
            needed = max(1, size - 1 - 2 * changes)
            if len(hits) < needed:
                continue
            hits.sort()
            best: tuple[int, int, int] | None = None
            low = 0
            for high, (start, _) in enumerate(hits):
                while start - hits[low][0] > changes:
                    low += 1
                if high - low + 1 < needed:
                    continue
                held = len({at for _, at in hits[low : high + 1]})
                if held < needed:
                    continue
                if best and start - best[1] >= size - changes:
                    yield k, best[1], best[2] + size
                    best = None
                if not best or held > best[0]:
                    best = held, hits[low][0], start
            if best:
                yield k, best[1], best[2] + size

    def notices(self, text: str) -> Iterator[tuple[str, int, int, float, str, str]]:
        """License, start and length, saving, words missing and added of each notice in the text."""
        for begin, finish in surroundings(text):
            tokens = list(_TOKEN.finditer(text, begin, finish))
            words = [t.group().lower() for t in tokens]
            ranked = []
            for k, start, end in self.windows(words):
                start, end = max(start, 0), min(end, len(words))
                data = text[tokens[start].start() : tokens[end - 1].end()].encode("utf-8", "replace")
                plain = len(self.plain.compress(data))
                saved = plain - len(self.primed[k].compress(data))
                if saved >= MIN_SAVING * plain:
                    ranked.append((-saved, k, start, end, saved / plain))
            taken: list[tuple[int, int]] = []
            # The template that saves the most bytes first; what it covers is no other notice.
            for _, k, start, end, saving in sorted(ranked):
                notice = self.confirmed(k, words, start, end)
                if notice and all(notice[1] <= a or notice[0] >= b for a, b in taken):
                    first, last, missing, added = notice
                    taken.append((first, last))
                    at = tokens[first].start()
                    yield TEMPLATES[k][0], at, tokens[last - 1].end() - at, saving, " ".join(missing), " ".join(added)

    def confirmed(self, k: int, words: list[str], start: int, end: int) -> tuple[int, int, list[str], list[str]] | None:
        """Word range of the notice around a window, with the words missing and added; None if the wording differs too much."""
        template = self.words[k]
        changes = int(MAX_CHANGED * len(template))
        start, end = max(0, start - changes), end + changes
        same = SequenceMatcher(None, template, words[start:end], autojunk=False).get_matching_blocks()[:-1]
        # Words around the notice can equal some of its own: the range with the fewest differences counts.
        best = (len(template) + 1, 0, 0)
        for p in range(len(same)):
            held = 0
            for q in range(p, len(same)):
                held += same[q].size
                best = min(best, (len(template) + same[q].b + same[q].size - same[p].b - 2 * held, p, q))
        differences, p, q = best
        if differences > changes:
            return None
        same = same[p : q + 1]
        edges = [(0, same[0].b), *((s.a + s.size, s.b + s.size) for s in same)]
        nexts = [*((s.a, s.b) for s in same), (len(template), same[-1].b + same[-1].size)]
        missing = [w for (a, _), (b, _) in zip(edges, nexts) for w in template[a:b]]
        added = [w for (_, a), (_, b) in zip(edges, nexts) for w in words[start + a : start + b]]
        if any(_TELLING.search(word) for word in missing) or any(_CLAUSE.search(word) for word in missing + added):
            return None
        return start + same[0].b, start + same[-1].b + same[-1].size, missing, added


def find_notices(docs: DataFrame) -> DataFrame:
    """One row for each license notice in the texts.

    Returns doc_id, license, start and length in characters, saving (the share
    of compressed bytes that the template saves), and the words missing and
    added, both empty for the exact wording. NULL and empty texts have none,
    repeated rows are reported again, and other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["license", "start", "length", "saving", "missing", "added"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.string(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                for notice in scanner.notices(text):
                    rows.append(row)
                    found.append(notice)
            if found:
                columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *columns], ["doc_id", *names])

    likely = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.col("text").rlike(f"(?i){CUES}"))
    return likely.mapInArrow(
        run, f"doc_id {kind}, license string, start long, length long, saving double, missing string, added string"
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in all documents."""
    return find_notices(read_table(spark, root, "documents"))
