"""Credentials in texts: known forms, and strings of high Shannon entropy.

Besides the known forms, long runs of key characters are scanned with a sliding
window. The entropy of each window follows from character counts that are
updated as one character enters and one leaves. A window counts if its entropy
passes the limit of its character class; one such window makes the whole run a
secret, so that no part of a key stays in the text. Strings on the allow list,
such as UUIDs and readable names, are left alone.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.rows import annotate, with_text
from eventide.sources.tables import read_table

KINDS = ("assign", "access", "hex", "entropy")
_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

WINDOW = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Character classes and the least bits per character of a window. Of random windows of a class
#: about one in a hundred lies below its limit.
CLASSES = ((re.compile(r"[0-9a-fA-F]{20,}"), 2.85), (re.compile(r"[0-9a-z+/_=-]{20,}"), 3.35),
           (re.compile(r"[0-9A-Z+/_=-]{20,}"), 3.3), (_CANDIDATE, 3.6))
# Letters as in words: lower-case ones stand alone only before a capital at the beginning.
_WORDS = r"(?:[a-z](?=[A-Z]))?+(?:[A-Z]*+[a-z]{2,}+)*+[A-Z]*+"
_NAME = rf"(?:[A-Za-z]{{1,3}}[0-9]{{0,4}}|{_WORDS}[0-9]*+(?:(?<=[0-9])(?=[A-Z]?[a-z]{{2}}){_WORDS})?+)"
#: Whole strings that are no secrets: lower-case letters, UUIDs, and names: words or numbers joined by
#: separators, each with at most one change from letters to digits and back.
ALLOWED = (r"[a-z+/_=-]+", r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
           rf"[+/_=-]*+(?:{_NAME}(?:[+/_=-]++|$))*+")

_WEIGHT = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


def dense_stretches(text: str, least_bits: float) -> list[tuple[int, int]]:
    """Merged windows of `text` whose entropy per character is at least `least_bits`."""
    counts = Counter(text[:WINDOW])
    weight = sum(_WEIGHT[n] for n in counts.values())
    found: list[tuple[int, int]] = []
    for end in range(WINDOW, len(text) + 1):
        if end > WINDOW:
            for char, step in ((text[end - WINDOW - 1], -1), (text[end - 1], 1)):
                weight -= _WEIGHT[counts[char]]
                counts[char] += step
                weight += _WEIGHT[counts[char]]
        if math.log2(WINDOW) - weight / WINDOW >= least_bits - 1e-9:
            begin = end - WINDOW
            if found and begin <= found[-1][1]:
                found[-1] = (found[-1][0], end)
            else:
                found.append((begin, end))
    return found


def is_key(text: str, allowed: re.Pattern) -> bool:
    """Whether a window of `text` is as dense as random characters of its class."""
    return not allowed.fullmatch(text) and any(
        not allowed.fullmatch(run[0]) and dense_stretches(run[0], bits)
        for rule, bits in CLASSES for run in rule.finditer(text))


def secrets_in(text: str, allowed: re.Pattern) -> list[tuple[int, int, int]]:
    """(begin, end, kind number) of all secrets, by begin, then kind."""
    found = []
    folded = text.lower()
    if any(name in folded for name in _NAMES):
        found += [(*m.span(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in _ACCESS.finditer(text)]
    found += [(*m.span(), 2) for m in _HEX.finditer(text)]
    known, near, n = sorted(found), [], 0
    for m in _CANDIDATE.finditer(text):  # both by their begin, so one walk finds what overlaps
        at = m.start()
        while n < len(known) and known[n][0] < m.end():
            near.append(known[n][:2])
            n += 1
        near = [span for span in near if at < span[1]]
        for begin, end in [*near, (m.end(), m.end())]:
            if begin - at >= WINDOW and is_key(text[at:begin], allowed):
                found.append((at, begin, 3))
            at = max(at, end)
    return sorted(found, key=lambda s: (s[0], s[2]))


def find_secrets(docs: DataFrame, text_column: str = "text", allowed: tuple[str, ...] = ALLOWED,
                 keep: list[str] | None = None) -> DataFrame:
    """Spans of secrets in each document.

    Returns `row` (the document, or its columns `keep`), spans (array of kind,
    begin and end in characters, end exclusive, by begin and kind) and redacted
    (the text with "[secret]" for each merged span; null if there is none).

    Known forms are cut out of the strings searched by entropy; what is left of
    them is judged by itself. Null and empty texts have no spans. Other columns
    may have any names.
    """
    pattern = "|".join(f"(?:{x})" for x in allowed) or r"(?!)"

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        rule = re.compile(pattern)
        spans, redacted = [], []
        for text in texts.to_pylist():
            own = secrets_in(text, rule) if text else []
            spans.append([{"kind": KINDS[k], "begin": b, "end": e} for b, e, k in own])
            redacted.append(_redact(text, own) if own else None)
        kind = pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32())])
        return {"spans": pa.array(spans, pa.list_(kind)), "redacted": pa.array(redacted, pa.string())}

    return annotate(docs, text_column, compute, "spans array<struct<kind string, begin int, end int>>, redacted string",
                    keep)


def _redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, at = [], 0
    for begin, end, _ in spans:
        if begin >= at:
            parts += [text[at:begin], "[secret]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Number and places of the secrets in each document."""
    found = find_secrets(read_table(spark, root, "documents"), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])),
                                         ",")
    return found.select(F.col("row.doc_id").alias("doc_id"), count("assign"), count("access"), count("hex"),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def with_secrets_redacted(docs: DataFrame) -> DataFrame:
    """The documents with each secret replaced by "[secret]"; other documents are unchanged."""
    return with_text(find_secrets(docs), docs, "text", F.coalesce("redacted", F.col("row.text")))
