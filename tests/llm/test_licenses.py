"""Licence matches against Dice coefficients of all passages and templates."""

from __future__ import annotations

import random
import re

from eventide.llm.licenses import TEMPLATES, match_licenses

SCHEMA = "doc_id long, text string, matches string, license string"


def pairs(text: str) -> set:
    w = re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    return set(zip(w, w[1:]))


def expected(text: str | None, least: float = 0.8) -> set:
    found = set()
    for passage in {text or "", *(text or "").split("\n"), *re.split("\n\n+", text or "")}:
        own = pairs(passage)
        scores = [2 * len(own & pairs(t)) / (len(own) + len(pairs(t))) for _, t in TEMPLATES]
        if own and max(scores) >= least:
            found.add((TEMPLATES[scores.index(max(scores))][0], round(max(scores), 9)))
    return found


def test_matches_equal_a_comparison_with_all_templates(spark):
    rng = random.Random(6)
    texts = [None, "", "\n\n", "MIT", "word " * 40000]
    for _ in range(150):
        lines = []
        for _ in range(rng.randint(1, 4)):
            w = rng.choice(TEMPLATES)[1].split(" ")
            for _ in range(rng.choice([0, 0, 1, 3])):
                w.insert(rng.randrange(len(w) + 1), rng.choice(["été", "other", "the"]))
            lines.append(" ".join(w))
        texts.append(rng.choice(["\n", "\n\n", "\n \n"]).join(lines))
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    for r in match_licenses(docs).collect():
        assert {(m.license, round(m.dice, 9)) for m in r.matches} == expected(r.row.text)
    assert match_licenses(docs.limit(0)).collect() == []


def test_licences_within_longer_passages(spark):
    full = {name: text for name, text in TEMPLATES}
    mit = full["MIT"].replace("conditions: The", "conditions:\n\nThe").replace("Software. THE", "Software.\n\nTHE")
    other = " ".join(f"word{i}" for i in range(80))
    texts = [f"{mit}\n{other}",
             "Note that this file is released under the MIT License. See the readme for details.",
             f"{other} This work is licensed under the GNU General Public License, version 2. {other}",
             *(f"{other} {full[name]} {other}"
               for name in ("BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-3.0", "AGPL-3.0")),
             f"{other} the License of the Software {other}"]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    found = {r.row.doc_id: {m.license for m in r.matches + r.quotes} for r in match_licenses(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [
        {"MIT"}, {"MIT"}, {"GPL-2.0"}, {"BSD-2-Clause"}, {"BSD-3-Clause"}, {"Apache-2.0"}, {"GPL-3.0"}, {"AGPL-3.0"},
        set()]
