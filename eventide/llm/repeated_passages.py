"""Removal of passages that occur more than once in a corpus.

Every word is removed that lies in a window of `window` consecutive words whose
word sequence also starts at another place, in the same or another document.

Hashing all windows would move several times the corpus through the shuffle.
Here anchors, short windows, are taken only at positions whose remainder modulo a
period lies in a difference cover: for any two places there is a shift below the
period that brings both to cover positions, so each repeated window contains an
anchor that is repeated too. Only windows around repeated anchors are then
hashed in full and counted.

Hash values are counted in parts of bounded size. Large corpora have many parts,
so values are dealt to areas first and within each area to its parts; the work
for a piece of text then hardly grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import Spans, Words, pieces, text_array
from eventide.sources.tables import read_table

#: Differences of these remainders yield every remainder modulo the period.
COVER, PERIOD = (0, 1, 4, 14, 16), 21
#: Bytes of text for each group of hash values that is counted in one task.
GROUP_BYTES = 64_000_000
#: Most parts that values are dealt to directly.
FAN = 512

_DEALT = "part int, keys binary, counts binary, places binary, values binary, seen binary"


def _deal(values: np.ndarray, rows: np.ndarray, places: np.ndarray, keys: np.ndarray, parts: int,
          short: bool = False) -> Iterator[dict]:
    """Occurrences of hash values, packed by the part that counts them.

    Values repeated right here need no counting: their occurrences go to any one
    part, and the part of the value only learns that it was seen twice. So a
    value as common as a third of all texts brings each part a single entry a piece.
    `short` values keep half of their bits, enough to choose what is compared in full.
    """
    distinct, back, count = np.unique(values, return_inverse=True, return_counts=True)
    known = (count > 1)[back]
    part = (values % np.uint64(parts)).astype(np.int64)
    part[known] = int(keys[0]) % parts
    seen = distinct[count > 1]
    return _pack(part, known, values, rows, places, keys, seen, (seen % np.uint64(parts)).astype(np.int64), short)


def _pack(part: np.ndarray, known: np.ndarray, values: np.ndarray, rows: np.ndarray, places: np.ndarray,
          keys: np.ndarray, seen: np.ndarray, seen_part: np.ndarray, short: bool) -> Iterator[dict]:
    """One row for each part's values to count, and one for its occurrences known to be repeated.

    `rows` ascend, so each part's do too.
    """
    kept = (lambda x: (x >> np.uint64(32)).astype(np.uint32)) if short else (lambda x: x)
    order = np.lexsort((known, part))
    seen = seen[np.argsort(seen_part, kind="stable")]
    used = np.union1d(part, seen_part)
    ends = np.searchsorted(part[order], np.r_[used, used[-1:] + 1])
    seen_ends = np.searchsorted(np.sort(seen_part), np.r_[used, used[-1:] + 1])
    for i, p in enumerate(used):
        own = order[ends[i]:ends[i + 1]]
        new = seen[seen_ends[i]:seen_ends[i + 1]]
        first_known = int(np.searchsorted(known[own], True))
        for some, counted in ((own[:first_known], True), (own[first_known:], False)):
            if len(some) or (counted and len(new)):
                row, n = np.unique(rows[some], return_counts=True)
                yield {"part": int(p), "keys": keys[row].tobytes(), "counts": n.astype(np.int32).tobytes(),
                       "places": places[some].astype(np.int32).tobytes(),
                       "values": kept(values[some]).tobytes() if counted else None,
                       "seen": kept(new).tobytes() if counted else None}


def _deal_again(areas: int, parts: int, short: bool):
    """Deals what lies in each area, sorted by area, to the area's parts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            area = np.asarray(batch.column("part")).astype(np.int64)
            for begin, end in pairwise(np.r_[0, np.flatnonzero(np.diff(area)) + 1, len(area)] if len(area) else []):
                columns = {c: batch.column(c).slice(begin, end - begin).to_pylist() for c in _PACKED.names[1:]}
                read = lambda c, kind: np.frombuffer(b"".join(x or b"" for x in columns[c]), kind)
                keys, counts, seen = read("keys", np.int64), read("counts", np.int32), read("seen", np.uint64)
                known = np.repeat([v is None for v in columns["values"]], [len(p) // 4 for p in columns["places"]])
                values = np.zeros(len(known), np.uint64)
                values[~known] = read("values", np.uint64)
                within = lambda x: (x // np.uint64(areas) % np.uint64(parts)).astype(np.int64) + area[begin] * parts
                part = within(values)
                part[known] = area[begin] * parts + int(keys[0] if len(keys) else 0) % parts
                yield pa.RecordBatch.from_pylist(
                    list(_pack(part, known, values, np.repeat(np.arange(len(keys)), counts), read("places", np.int32),
                               keys, seen, within(seen), short)), _PACKED)
    return run


def _repeated(table: pa.Table, kind: type) -> pa.Table:
    """Places of a part's values that occur more than once, for each document key."""
    columns = {c: table.column(c).to_pylist() for c in ("keys", "counts", "places", "values", "seen")}
    join = lambda c, of_type, of: np.frombuffer(b"".join(columns[c][i] for i in of), of_type)
    counted = [i for i, v in enumerate(columns["values"]) if v is not None]
    values = join("values", kind, counted)
    distinct, back, count = np.unique(values, return_inverse=True, return_counts=True)
    repeated = ((count > 1) | np.isin(distinct, join("seen", kind, counted)))[back]
    known = [i for i, v in enumerate(columns["values"]) if v is None]
    keys, places = [], []
    for of, keep in ((counted, repeated), (known, None)):
        key = np.repeat(join("keys", np.int64, of), join("counts", np.int32, of))
        place = join("places", np.int32, of)
        keys.append(key if keep is None else key[keep])
        places.append(place if keep is None else place[keep])
    key, place = np.concatenate(keys), np.concatenate(places)
    order = np.lexsort((place, key))
    key, place = key[order], place[order]
    begin = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.zeros(0, np.int64)
    packed = [x.tobytes() for x in np.split(place, begin[1:])] if len(key) else []
    return pa.table({"key": pa.array(key[begin], pa.int64()), "places": pa.array(packed, pa.binary())})


def _positions(packed: list[list[bytes] | None], base: np.ndarray) -> np.ndarray:
    """Places of all rows as positions in the piece's word sequence."""
    own = [np.frombuffer(b"".join(x or ()), np.int32) for x in packed]
    return np.concatenate([b + x for b, x in zip(base, own)]) if own else np.zeros(0, np.int64)


def _within(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Positions covered by stretches of `width` from each start."""
    steps = np.zeros(size + width + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps)[:size] > 0


def _anchors(window: int, parts: int, last: bool):
    short = window - PERIOD + 1
    cover = np.isin(np.arange(PERIOD), COVER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 1 << 22):
            words = Words(piece.column("text"))
            begin, end, row = words.windows(short)
            place = begin - words.first[row]
            kept = cover[place % PERIOD] & (words.counts[row] >= window)
            if kept.any():
                begin, end, row, place = (x[kept] for x in (begin, end, row, place))
                yield pa.RecordBatch.from_pylist(
                    list(_deal(Spans(words.hashes()).hash(begin, end), row, place,
                               np.asarray(piece.column("key")), parts, short=last)), _PACKED)
    return run


def _windows(window: int, parts: int):
    """Full windows that contain a repeated anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text", 1 << 22):
            words = Words(piece.column("text"))
            anchors = _positions(piece.column("places").to_pylist(), words.first)
            begin, end, row = words.windows(window)
            near = _within(np.maximum(anchors - PERIOD + 1, 0), PERIOD, len(words.start))
            kept = near[begin]
            if kept.any():
                begin, end, row = begin[kept], end[kept], row[kept]
                yield pa.RecordBatch.from_pylist(
                    list(_deal(Spans(words.hashes()).hash(begin, end), row, begin - words.first[row],
                               np.asarray(piece.column("key")), parts)), _PACKED)
    return run


_PACKED = pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in ("keys", "counts", "places", "values", "seen"))])


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            words = Words(piece.column("text"))
            starts = _positions(piece.column("places").to_pylist(), words.first)
            keep = ~_within(starts, window, len(words.start))
            kept = np.r_[0, np.cumsum(keep)][words.first]
            steps = np.zeros(len(words.data) + 1, np.int8)
            steps[words.start[keep]] += 1
            np.subtract.at(steps, words.end[keep], 1)
            inside = np.cumsum(steps[:-1], dtype=np.int8) > 0
            last = np.zeros(len(words.start), bool)
            full = np.diff(kept) > 0
            last[np.flatnonzero(keep)[kept[1:][full] - 1]] = True
            data = words.data.copy()
            gap = words.end[keep & ~last]
            data[gap] = 32
            inside[gap] = True
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(words.counts, pa.int64()), pa.array(words.counts - np.diff(kept), pa.int64()),
                 text_array(data[inside], np.r_[0, np.cumsum(inside)][words.offsets]).cast(pa.string())],
                ["id", "n_words", "n_removed", "text"])
    return run


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = 35, group_bytes: int = GROUP_BYTES, fan: int = FAN) -> DataFrame:
    """Documents without the words of repeated windows.

    Words are stretches without blanks. Returns id_column, n_words, n_removed and
    text (the words left, joined by one space), a row for each input row.

    Null and blank texts have no words and an empty text. Texts shorter than a
    window lose nothing. A repeated row is a further place of its windows. Other
    columns are ignored.
    """
    if window <= PERIOD:
        raise ValueError(f"a window needs more than {PERIOD} words")
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(16, -(-size // group_bytes))
    areas, within = (parts, 1) if parts <= fan else (math.isqrt(parts - 1) + 1,) * 2
    keyed = rows.withColumn("key", F.xxhash64("id", "text"))

    def places(packed: DataFrame, kind: type) -> DataFrame:
        if within > 1:
            share = F.pmod(F.xxhash64("keys", "places"), F.lit(within))
            packed = (packed.repartition(areas * within, "part", share).sortWithinPartitions("part")
                      .mapInArrow(_deal_again(areas, within, kind is np.uint32), _DEALT))
        return (packed.repartition(areas * within, "part").groupBy("part")
                .applyInArrow(lambda table: _repeated(table, kind), "key long, places binary")
                .groupBy("key").agg(F.collect_set("places").alias("places")))

    anchors = places(keyed.select("key", "text").mapInArrow(_anchors(window, areas, within == 1), _DEALT), np.uint32)
    starts = places(keyed.select("key", "text").join(anchors, "key").mapInArrow(_windows(window, areas), _DEALT),
                    np.uint64)
    kind = rows.schema["id"].dataType.simpleString()
    return (keyed.join(starts, "key", "left")
            .mapInArrow(_cut(window), f"id {kind}, n_words long, n_removed long, text string")
            .withColumnRenamed("id", id_column))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 35 words found elsewhere, as a digest."""
    left = remove_repeated_passages(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
