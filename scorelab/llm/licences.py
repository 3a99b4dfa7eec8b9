"""Licence texts and notices inside documents, by the Dice coefficient of word pairs."""

from __future__ import annotations

import bisect
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelab.llm import textarrays
from scorelab.session import ship_package
from scorelab.sources.tables import read_table

_GRANT = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
          "granted")
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission. """
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _gnu_notices() -> list[tuple[str, str]]:
    """The short and the standard notice of every version of the GNU licences."""
    out = []
    for name, title, versions in (("GPL", "GNU General Public License", ("2", "3")),
                                  ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
                                  ("LGPL", "GNU Library General Public License", ("2",)),
                                  ("AGPL", "GNU Affero General Public License", ("3",))):
        for version in versions:
            licence = f"{name}-{version}" if "." in version else f"{name}-{version}.0"
            out.append((licence, f"This work is licensed under the {title}, version {version}."))
            out.append((licence, f"Licensed under the {title} v{version}."))
            for work in ("program", "library"):
                for terms in (f"either version {version} of the License, or (at your option) any later version",
                              f"version {version} of the License"):
                    out.append((licence, f"""This {work} is free software: you can redistribute it and/or modify it under
the terms of the {title} as published by the Free Software Foundation, {terms}. This {work} is distributed in the hope
that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the {title} for more details."""))
    return out


def _creative_commons_notices() -> list[tuple[str, str]]:
    """The notices of the Creative Commons licences, which differ by their conditions and version."""
    out = []
    for code, title in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        for version, kind in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            out.append((f"CC-{code}-{version}", f"Licensed under CC {code} {version}."))
            out.append((f"CC-{code}-{version}",
                        f"This work is licensed under a Creative Commons {title} {version} {kind} License."))
    return out


#: Licences and the notices that declare them: (name, text).
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", f"{_GRANT}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", f"{_GRANT}."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_END),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    *_gnu_notices(),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    *_creative_commons_notices(),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is licensed under the Creative Commons CC0 1.0 Universal License."),
    ("CC0-1.0", "This work is marked with CC0 1.0 Universal."),
    ("CC0-1.0", "Released under the CC0 1.0 Universal (CC0 1.0) Public Domain Dedication."),
    ("CC0-1.0", """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring
rights to this software to the public domain worldwide. This software is distributed without any warranty. You should have
received a copy of the CC0 Public Domain Dedication along with this software. If not, see
<http://creativecommons.org/publicdomain/zero/1.0/>."""),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
                "this work."),
    ("Unlicense", "Released under the Unlicense."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or
authors of this software dedicate any and all copyright interest in the software to the public domain. We make this
dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software under
copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE. For more information, please
refer to <https://unlicense.org>"""),
    ("all-rights-reserved", "All rights reserved."),
]

_U = np.uint64
_WORD = np.zeros(256, bool)  # digits, letters and everything outside ASCII
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True


class Templates:
    """Word pairs of licence templates, and which passages of texts are like them."""

    def __init__(self, templates: list[tuple[str, str]], percent: int):
        data, offsets = textarrays.utf8_column(pa.array([text for _, text in templates], pa.string()))
        words, first = textarrays.word_hashes(data, offsets, _WORD)
        grams = [textarrays.gram_hashes(words[a:b], 2) for a, b in zip(first[:-1], first[1:])]
        own = [np.unique(x, return_counts=True) for x in grams]
        pairs = np.concatenate([np.zeros(0, _U), *(x for x, _ in own)])
        order = np.argsort(pairs, kind="stable")
        self.percent, self.names = percent, [name for name, _ in templates]
        # a row for each pair of each template, in the order of the pairs
        self.pairs = pairs[order]
        self.template = np.repeat(np.arange(len(own)), [len(x) for x, _ in own])[order]
        self.counts = np.concatenate([np.zeros(0, int), *(n for _, n in own)])[order]
        self.sizes = np.array([len(x) for x in grams], int)
        # the fewest pairs that a passage shares with its template, and the most that it has
        self.fewest = -(-self.sizes * percent // (200 - percent))
        self.most = self.sizes * (200 - percent) // percent
        self.seen = np.zeros(1 << 20, bool)
        self.seen[pairs >> _U(44)] = True

    def passages(self, pairs: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, float]]:
        """Passages like a template, in order: (first word, words, template, Dice coefficient).

        ``pairs`` are the word pairs of consecutive texts and ``first`` has each
        text's first word and the end.  A passage that begins or ends with a pair
        the template lacks gets better without it, so only the template's pairs
        are tried as its ends.
        """
        at = np.flatnonzero(self.seen[pairs >> _U(44)])
        low, high = (np.searchsorted(self.pairs, pairs[at], side) for side in ("left", "right"))
        n = high - low
        row = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        at = np.repeat(at, n)
        end = first[np.searchsorted(first, at, "right")] - 1  # pairs never reach into the next text
        order = np.argsort(self.template[row], kind="stable")
        order = order[at[order] < end[order]]
        at, row, end = at[order], row[order], end[order]
        k, span = self.template[row], len(pairs) + 1
        key = k * span + at
        last = np.arange(len(at)) + self.fewest[k] - 1
        limit = k * span + np.minimum(at + self.most[k], end)
        starts = np.flatnonzero(np.append(key, np.iinfo(key.dtype).max)[np.minimum(last, len(at))] < limit)
        if not len(starts):
            return []
        # a pair counts as often as the template has it: where it stood that many times before
        same = np.argsort(row, kind="stable")
        back = np.arange(len(same)) - self.counts[row[same]]
        again = (back >= 0) & (row[same[back]] == row[same])
        before = np.full(len(same), -1)
        before[same[again]] = same[back[again]]

        queue: list[tuple] = []

        def offer(i: int, end: int) -> None:
            """Queue the best passage from hit i on whose pairs lie ahead of ``end``."""
            t = int(k[i])
            j = int(np.searchsorted(key, t * span + min(int(at[i] + self.most[t]), end)))
            if j <= i:
                return
            common, total = np.cumsum(before[i:j] < i), at[i:j] - at[i] + 1 + self.sizes[t]
            above = 200 * common - self.percent * total
            best = len(above) - 1 - int(above[::-1].argmax())
            if above[best] >= 0:
                heapq.heappush(queue, (-int(above[best]), int(at[i] - at[i + best]), int(at[i]), t, i,
                                       2 * int(common[best]) / int(total[best])))

        for i in starts.tolist():
            offer(i, int(end[i]))
        taken: list[tuple[int, int, int, float]] = []
        while queue:
            _, length, start, t, i, dice = heapq.heappop(queue)
            words = 2 - length
            x = bisect.bisect_left(taken, (start,))
            if x and taken[x - 1][0] + taken[x - 1][1] > start:
                continue
            if x < len(taken) and taken[x][0] < start + words:
                offer(i, taken[x][0] - 1)  # what is left ahead of the better passage
            else:
                taken.insert(x, (start, words, t, dice))
        return taken


def _scan(text: pa.Array, templates: Templates) -> list[list[dict]]:
    """The passages of each text, in order."""
    data, offsets = textarrays.utf8_column(text)
    out: list[list[dict]] = [[] for _ in range(len(text))]
    for i, j in textarrays.row_groups(offsets, textarrays.PIECE * 4):
        words, first = textarrays.word_hashes(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], _WORD)
        for start, n, k, dice in templates.passages(textarrays.gram_hashes(words, 2), first):
            row = int(np.searchsorted(first, start, "right")) - 1
            out[i + row].append({"licence": templates.names[k], "dice": dice, "start": start - int(first[row]), "words": n})
    return out


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None, percent: int = 80) -> DataFrame:
    """Licence texts and notices in every row of ``docs`` (doc_id, text; other columns are ignored).

    A passage may begin and end at any word.  It is found when the Dice coefficient
    of its word pairs and those of a template is ``percent`` per cent or more.  Of
    passages that overlap, the one with the most shared pairs beyond what that
    takes counts, so a notice inside a longer licence text is part of it.  Words are runs of
    digits, letters and bytes outside ASCII, A-Z count as a-z.  ``templates``
    lists names and texts (by default TEMPLATES); one of fewer than two words
    matches nothing.

    Returns doc_id, licence (the name of the longest passage's template, null
    without any), n_passages and passages (licence, dice, start and length in
    words), in the order of the text.  Null and empty texts have none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(TEMPLATES if templates is None else templates)

    def run(batches):
        known = Templates(shared.value, percent)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scan(batch.column("text"), known), kind)],
                                             ["doc_id", "passages"])

    kind = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("start", pa.int64()),
                               ("words", pa.int64())]))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, passages array<struct<licence: string, dice: double, start: long, words: long>>")
    longest = "array_max(transform(passages, p -> struct(p.words, p.dice, p.licence))).licence"
    return found.select("doc_id", F.expr(longest).alias("licence"),
                        F.size("passages").cast("long").alias("n_passages"), "passages")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in the documents table."""
    return find_licences(read_table(spark, data_dir, "documents"))
