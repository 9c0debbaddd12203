"""Licence texts and notices in documents.

Lines, paragraphs and whole texts are normalised to words and compared with
templates by the Dice coefficient of their sets of word pairs. Sets whose sizes
differ too much cannot reach the limit, so sizes select the templates to compare.
Where a text holds enough of a template's word pairs, stretches that begin at one
of them are compared too, so licences are found within longer passages.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.rows import annotate
from eventide.llm.words import NOT_ALPHANUMERIC, Spans, Words, distinct
from eventide.sources.tables import read_table

#: Texts by which licences are recognised: usual notices, and licences in full.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    *((f.name.removesuffix(".txt"), " ".join(f.read_text("utf-8").split()))
      for f in sorted((files("eventide.llm") / "license_texts").iterdir(), key=lambda f: f.name)),
)


def _pairs(words: Words, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (unit, hash of two adjacent words); `unit` numbers the words' passages."""
    begin = np.flatnonzero(unit[1:] == unit[:-1])
    value, unit = Spans(words.hashes()).hash(begin, begin + 2), unit[begin]
    return distinct(unit, value)


@cache
def _template_sets(templates: tuple) -> tuple[list[np.ndarray], np.ndarray]:
    words = Words(pa.array([t for _, t in templates]), NOT_ALPHANUMERIC, fold_case=True)
    row, value = _pairs(words, words.rows())
    sets = [value[row == k] for k in range(len(templates))]
    return sets, np.unique(value)


def _stretches(value: np.ndarray, wanted: np.ndarray, least: float) -> list[tuple[float, int, int]]:
    """(dice, begin, end) of the best stretch from each word pair on that `wanted` holds, if it reaches `least`.

    `value`: all word pairs of a text in order; begin and end are words.
    """
    hit = np.isin(value, wanted)
    order = np.argsort(value, kind="stable")
    before = np.full(len(value), -1)
    again = value[order[1:]] == value[order[:-1]]
    before[order[1:][again]] = order[:-1][again]
    enough = len(wanted) * least / (2 - least) - 1e-9
    found, hits = [], np.flatnonzero(hit)
    # Repeated pairs count once, so a stretch may hold more pairs than its set.
    reach = np.searchsorted(hits, hits + 3 * len(wanted)) - np.arange(len(hits))
    for begin in hits[reach >= enough]:
        part = slice(begin, begin + 3 * len(wanted))
        new = before[part] < begin
        dice = 2 * np.cumsum(new & hit[part]) / (np.cumsum(new) + len(wanted))
        end = int(dice.argmax())
        if dice[end] >= least:
            found.append((float(dice[end]), int(begin), int(begin) + end + 2))
    return found


def _breaks(data: np.ndarray, paragraphs: bool) -> np.ndarray:
    """Line ends, or only those that follow another one."""
    ends = data == 10
    if paragraphs:
        ends[1:] &= ends[:-1].copy()
    return ends


def match_licenses(docs: DataFrame, text_column: str = "text", least: float = 0.8, templates: tuple = TEMPLATES,
                   keep: list[str] | None = None) -> DataFrame:
    """Licences whose template a passage of the document resembles.

    Returns `row` (the document, or its columns `keep`) and matches: licence, dice
    and words (the passage's first word and the one after its last), each passage
    with its best template (ties: the first in `templates`) from `least` on.

    The field `quotes` has the same for stretches within longer passages: of
    overlapping ones the best, unless a passage there matches as well.

    Null, empty and one-word texts match nothing. Other columns may have any names.
    """
    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        sets, any_template = _template_sets(templates)
        words = Words(texts, NOT_ALPHANUMERIC, fold_case=True)
        row = words.rows()
        best: dict[tuple, tuple] = {}
        held: list[tuple[int, int]] = []
        for cut in (None, True, False):
            breaks = np.zeros(len(words.start), np.int64) if cut is None else np.cumsum(
                _breaks(words.data, cut))[words.start]
            unit = np.cumsum(np.r_[0, np.diff(breaks + row) != 0]) if len(row) else row
            own, value = _pairs(words, unit)
            size = np.bincount(own, minlength=1)
            shared = np.isin(value, any_template)
            own, value = own[shared], value[shared]
            for number, wanted in enumerate(sets):
                if cut is None:
                    common = np.bincount(own[np.isin(value, wanted)], minlength=len(size))
                    enough = np.flatnonzero(common >= len(wanted) * least / (2 - least) - 1e-9)
                    held += [(int(row[np.searchsorted(unit, u)]), number) for u in enough]
                ratio = size[own] / len(wanted)
                near = np.abs(np.log(ratio)) <= np.log((2 - least) / least) + 1e-9
                common = np.bincount(own[near][np.isin(value[near], wanted)], minlength=len(size))
                dice = 2 * common / (size + len(wanted))
                for u in np.flatnonzero(dice >= least):
                    at = tuple(np.searchsorted(unit, (u, u + 1)))
                    if dice[u] > best.get(at, (0,))[0]:
                        best[at] = (float(dice[u]), number)
        matches: list[list] = [[] for _ in range(len(texts))]
        quotes: list[list] = [[] for _ in range(len(texts))]

        def entry(number: int, dice: float, begin: int, end: int) -> dict:
            return {"license": templates[number][0], "dice": dice, "begin": begin, "end": end}

        for (begin, end), (dice, number) in sorted(best.items()):
            first = int(words.first[row[begin]])
            matches[row[begin]].append(entry(number, dice, int(begin) - first, int(end) - first))
        hashes = Spans(words.hashes()) if held else None
        for text, several in groupby(sorted(held), key=lambda h: h[0]):
            begin = np.arange(words.first[text], words.first[text + 1] - 1)
            value = hashes.hash(begin, begin + 2)
            reached = np.zeros(len(begin) + 1)
            for m in matches[text]:
                reached[m["begin"]:m["end"]] = np.maximum(reached[m["begin"]:m["end"]], m["dice"])
            near = [(-dice, begin - end, begin, end, number) for _, number in several
                    for dice, begin, end in _stretches(value, sets[number], least)]
            for dice, _, begin, end, number in sorted(near):
                if reached[begin:end].max() < -dice - 1e-9:
                    quotes[text].append(entry(number, -dice, begin, end))
                    reached[begin:end] = 1
            quotes[text].sort(key=lambda m: m["begin"])
        kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("begin", pa.int32()),
                                   ("end", pa.int32())]))
        return {"matches": pa.array(matches, kind), "quotes": pa.array(quotes, kind)}

    match = "array<struct<license string, dice double, begin int, end int>>"
    return annotate(docs, text_column, compute, f"matches {match}, quotes {match}", keep)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in each document, and the closest match (null: none)."""
    found = match_licenses(read_table(spark, root, "documents"), keep=["doc_id"])
    found = found.withColumn("matches", F.concat("matches", "quotes"))
    best = F.array_max(F.transform("matches", lambda m: F.struct(m["dice"], m["license"])))
    return found.select(F.col("row.doc_id").alias("doc_id"), best["license"].alias("license"), best["dice"].alias("dice"),
                        F.array_sort(F.array_distinct("matches.license")).alias("licenses"))
