"""Benchmark passages in a corpus, found with an FM-index for each shard of documents.

The phrases are all windows of a benchmark item's words; an item with fewer words
is one phrase. Words that no item has cannot take part in an occurrence, so each
shard's index holds only the stretches between them that are long enough for the
shortest phrase. Phrases are searched backwards through the index, occurrences
located from sampled positions, and their spans merged.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.fm_index import FMIndex
from eventide.llm.rows import annotate, with_text
from eventide.llm.words import NOT_ALPHANUMERIC, Spans, Words, text_array
from eventide.sources.tables import read_table

#: Bytes of benchmark text that are sent to every task at once; a larger benchmark is searched part by part.
PART_BYTES = 16_000_000

FIELDS = "n_words long, begins array<int>, ends array<int>, items array<string>, clean string"


@dataclass
class Phrases:
    """Phrases as word numbers, grouped by length; `items` are those that have the phrase."""
    vocabulary: np.ndarray
    groups: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    names: list[str]
    shortest: int


def phrases_of(items: pa.Table, width: int) -> Phrases:
    """Distinct phrases of a table with columns item and text."""
    words = Words(items.column("text").combine_chunks(), NOT_ALPHANUMERIC, fold_case=True)
    vocabulary, number = np.unique(words.hashes(), return_inverse=True)
    begin, end, row = words.windows(width, whole_if_shorter=True)
    groups = []
    for n in np.unique(end - begin):
        own = np.flatnonzero(end - begin == n)
        text = number[begin[own][:, None] + np.arange(n)] + 1
        distinct, phrase = np.unique(text, axis=0, return_inverse=True)
        pairs = np.unique(np.c_[phrase.reshape(-1), row[own]], axis=0)
        groups.append((distinct, np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)), pairs[:, 1]))
    return Phrases(vocabulary, groups, items.column("item").to_pylist(), int((end - begin).min(initial=width)))


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range, and which range they are of."""
    n = high - low
    of = np.repeat(np.arange(len(n)), n)
    return np.repeat(low - np.cumsum(n) + n, n) + np.arange(len(of)), of


def occurrences(numbers: np.ndarray, row: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word position, length and (row, item) pairs of all phrases in a shard.

    `numbers` are the shard's words (0: in no item), `row` their documents.
    """
    none = np.zeros(0, np.int64)
    cut = np.flatnonzero((numbers[1:] == 0) | (numbers[:-1] == 0) | (row[1:] != row[:-1])) + 1
    first, last = np.r_[0, cut], np.r_[cut, len(numbers)]
    long_enough = (last - first >= phrases.shortest) & (numbers[first] > 0) if len(numbers) else np.zeros(1, bool)
    if not long_enough.any():
        return none, none, np.zeros((0, 2), np.int64)
    first, last = first[long_enough], last[long_enough] + 1
    position, stretch = _ranges(first, last)
    closing = position == last[stretch] - 1
    sequence = np.where(closing, 0, numbers[np.minimum(position, len(numbers) - 1)])
    index = FMIndex(sequence)
    starts, lengths, pairs = [none], [none], [np.zeros((0, 2), np.int64)]
    for text, first_item, items in phrases.groups:
        low, high = index.search(text)
        found, phrase = _ranges(low, high)
        at = position[index.locate(found)]
        starts.append(at)
        lengths.append(np.full(len(at), text.shape[1]))
        pair = np.unique(np.c_[row[at], phrase], axis=0)
        item, of = _ranges(first_item[pair[:, 1]], first_item[pair[:, 1] + 1])
        pairs.append(np.c_[pair[of, 0], items[item]])
    return np.concatenate(starts), np.concatenate(lengths), np.unique(np.concatenate(pairs), axis=0)


def _find(held):
    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        phrases: Phrases = held.value
        words = Words(texts, NOT_ALPHANUMERIC, fold_case=True)
        size, row = len(words.start), words.rows()
        value = words.hashes()
        place = np.minimum(np.searchsorted(phrases.vocabulary, value), max(0, len(phrases.vocabulary) - 1))
        known = phrases.vocabulary[place] == value if len(phrases.vocabulary) else np.zeros(size, bool)
        at, length, pairs = occurrences(np.where(known, place + 1, 0), row, phrases)
        steps = np.zeros(size + 2, np.int64)
        np.add.at(steps, at + 1, 1)
        np.subtract.at(steps, at + length + 1, 1)
        hit = np.cumsum(steps) > 0  # from 1, between two words that are not hit
        begin = np.flatnonzero(hit[1:] & ~hit[:-1])
        end = np.flatnonzero(hit[:-1] & ~hit[1:])
        if len(begin):  # a merged span ends with its document
            edges = words.first[1:-1]
            inner = edges[(edges > 0) & (edges < size)]
            inner = np.unique(inner[hit[inner] & hit[inner + 1]])
            begin, end = np.sort(np.r_[begin, inner]), np.sort(np.r_[end, inner])
        of = np.searchsorted(begin, words.first)
        base = np.repeat(words.first[:-1], np.diff(of))
        names = pa.array(phrases.names, pa.string()).take(pa.array(pairs[:, 1]))
        return {"n_words": pa.array(words.counts, pa.int64()),
                "begins": pa.ListArray.from_arrays(of.astype(np.int32), pa.array((begin - base).astype(np.int32))),
                "ends": pa.ListArray.from_arrays(of.astype(np.int32), pa.array((end - base).astype(np.int32))),
                "items": pa.ListArray.from_arrays(
                    np.searchsorted(pairs[:, 0], np.arange(len(texts) + 1)).astype(np.int32), names),
                "clean": _without(texts, words, begin, end, np.diff(of) > 0)}
    return compute


def _without(texts: pa.Array, words: Words, begin: np.ndarray, end: np.ndarray, touched: np.ndarray) -> pa.Array:
    """Texts without the spans, from their first word's begin to their last one's end; null where nothing is removed."""
    if not touched.any():
        return pa.nulls(len(texts), pa.string())
    raw = Words(texts, b"").data
    steps = np.zeros(len(raw) + 1, np.int32)
    np.add.at(steps, words.start[begin], 1)
    np.subtract.at(steps, words.end[end - 1], 1)
    keep = np.cumsum(steps[:-1]) == 0
    clean = text_array(raw[keep], np.r_[0, np.cumsum(keep)][words.offsets]).cast(pa.string())
    return pa.compute.if_else(pa.array(touched), clean, pa.scalar(None, pa.string()))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", width: int = 10,
                            part_bytes: int = PART_BYTES, keep: list[str] | None = None) -> DataFrame:
    """Spans of benchmark phrases in each document.

    Words are stretches of letters and digits, A-Z in lower case, and of anything
    beyond ASCII. Returns `row` (the document, or its columns `keep`), n_words, begins and ends (merged
    spans in words), items (ids with an occurrence, distinct and sorted as text)
    and clean (the text without the spans; null if it has none).

    Null and empty texts have no words. Benchmark rows without text or id are
    left out; a repeated id counts once. Other columns may have any names.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    found = None
    keep = keep if parts == 1 else None
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).toArrow()
        held = docs.sparkSession.sparkContext.broadcast(phrases_of(own, width))
        more = annotate(docs if found is None else found, text_column if found is None else "text", _find(held), FIELDS,
                        keep)
        if found is None and parts == 1:
            return more.withColumn("items", F.array_sort(F.array_distinct("items")))
        found = _merged(more, first=found is None, text_column=text_column)
    return _cleaned(found)


def _merged(more: DataFrame, first: bool, text_column: str) -> DataFrame:
    """Adds one part's spans to those of earlier parts."""
    positions = lambda: F.flatten(F.transform(F.arrays_zip("begins", "ends"),
                                              lambda s: F.sequence(s["begins"], s["ends"] - 1)))
    if first:
        return more.select("row", F.col("row")[text_column].alias("text"), "n_words", positions().alias("hit"), "items")
    return more.select(F.col("row.row").alias("row"), F.col("row.text").alias("text"), "n_words",
                       F.array_union("row.hit", positions()).alias("hit"),
                       F.array_union("row.items", "items").alias("items"))


def _cleaned(found: DataFrame) -> DataFrame:
    def cut(batches):
        for batch in batches:
            words = Words(batch.column("text"), NOT_ALPHANUMERIC, fold_case=True)
            begins, ends, flat_begin, flat_end = [], [], [], []
            for base, hit in zip(words.first, batch.column("hit").to_pylist()):
                hit = np.sort(np.array(hit, np.int64))
                new = np.r_[True, np.diff(hit) > 1][:len(hit)]
                begin, end = hit[new], hit[np.r_[new[1:], True][:len(hit)]] + 1
                begins.append(begin.astype(np.int32))
                ends.append(end.astype(np.int32))
                flat_begin.append(begin + base)
                flat_end.append(end + base)
            touched = np.array([len(b) > 0 for b in begins])
            clean = _without(batch.column("text"), words, np.concatenate(flat_begin), np.concatenate(flat_end), touched)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("n_words"), pa.array(begins, pa.list_(pa.int32())),
                 pa.array(ends, pa.list_(pa.int32())), batch.column("items"), clean],
                ["row", "n_words", "begins", "ends", "items", "clean"])
    from pyspark.sql.types import StructType
    schema = StructType([found.schema["row"], *StructType.fromDDL(FIELDS).fields])
    return found.withColumn("items", F.array_sort("items")).mapInArrow(cut, schema)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document inside 10-word passages of benchmark items, and the items."""
    found = find_benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"),
                                    keep=["doc_id"])
    n_hit = F.aggregate(F.zip_with("begins", "ends", lambda b, e: (e - b).cast("long")), F.lit(0).cast("long"),
                        lambda x, y: x + y)
    return found.select(F.col("row.doc_id").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.size("begins") > 0).alias("contaminated"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents with all benchmark passages cut out of their texts; other documents are unchanged."""
    found = find_benchmark_passages(docs, benchmark)
    return with_text(found, docs, "text", F.coalesce("clean", F.col("row.text")))
