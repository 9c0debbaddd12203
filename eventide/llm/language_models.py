"""Cross-entropy difference of two n-gram models, for choosing in-domain documents.

A target model is counted over trusted documents and a background model over all
documents. Both are smoothed bigram models over one vocabulary: all words of the
corpus, and one class for words that no other document has. A document's score is
how much better the target model predicts it, per word. Its own words are taken out
of the counts before, so that no document is known by heart.

The counts grow with the corpus and stay distributed. Documents are dealt into
blocks, by one shuffle of the texts that counting and scoring share. Each block packs
its n-grams into counting quotient filters, one for each range of keys; the ranges
are summed up, and each block gets back the counts of its own n-grams alone. N-grams
seen once are not sent back: without that one nothing is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventide.llm.quotient_filter import KEY_BITS, pack, pack_counts, unpack, unpack_counts
from eventide.llm.words import BLANKS, Words, mixed, pieces
from eventide.sources.tables import read_table

#: Bytes of text in a block, about, and in the blocks whose n-grams one range of keys has.
BLOCK, RANGE = 1 << 24, 1 << 23
#: Most ids of trusted documents that are sent to every task; more are joined by a shuffle of the texts.
SENT = 1_000_000
#: Words that the corpus' word shares count for in a model, and words that a model's own shares count for after a word.
ALONE, AFTER = 1000, 1000
#: Stand for the n-gram of no words, whose count is that of all words, and for a text's begin.
EMPTY, BEGIN = np.uint64(0), np.uint64(1)
_KEY = np.uint64(2**KEY_BITS - 1)


def bigrams(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words of texts, and hashes of each word, of the one before it and of both."""
    words = Words(texts, BLANKS, fold_case=True)
    word = words.hashes() & _KEY
    before = np.roll(word, 1)
    before[words.first[:-1][words.counts > 0]] = BEGIN
    return words, word, before, mixed(before * np.uint64(0x9E3779B97F4A7C15) + word) & _KEY


def _ngrams(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-grams of some texts, and how often they occur in all and in trusted ones."""
    words, word, _, pair = bigrams(piece.column("text"))
    trusted, full = np.asarray(piece.column("trusted")), words.counts > 0
    key, place = np.unique(np.concatenate([word, pair]), return_inverse=True)
    known = trusted[words.rows()]
    return (np.concatenate([[EMPTY, BEGIN], key]),
            np.concatenate([[len(word), full.sum()], np.bincount(place, minlength=len(key))]),
            np.concatenate([[known.sum(), trusted[full].sum()], np.bincount(place, np.tile(known, 2), len(key))]))


def _packed(key: np.ndarray, n: np.ndarray, target: np.ndarray, range_bits: int) -> pa.RecordBatch:
    """Filters of sorted n-grams and their counts, a row for each range of keys."""
    part = (key >> np.uint64(KEY_BITS - range_bits)).astype(np.int64)
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
    both = list(zip(cuts, cuts[1:]))
    return pa.RecordBatch.from_arrays(
        [pa.array(part[cuts[:-1]]), pa.array([pack(key[a:b], n[a:b], range_bits) for a, b in both], pa.binary()),
         pa.array([pack_counts(target[a:b]) for a, b in both], pa.binary())], ["part", "n", "target"])


def _unpacked(rows: pa.Table, range_bits: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    found = []
    for part, n, target in zip(*(rows.column(c).to_pylist() for c in ("part", "n", "target"))):
        key, n = unpack(n, range_bits, part)
        found.append((key, n, unpack_counts(target, len(key))))
    return found


def _count(range_bits: int) -> Callable:
    """How often each block has each n-gram, in all and in trusted documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = np.asarray(batch.column("block"))
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin < end:
                    found = zip(*map(_ngrams, pieces([batch.slice(begin, end - begin)], "text")))
                    key, n, target = map(np.concatenate, found)
                    key, place = np.unique(key, return_inverse=True)
                    n, target = (np.bincount(place, x, len(key)).astype(np.int64) for x in (n, target))
                    packed = _packed(key, n, target, range_bits)
                    yield packed.append_column("block", pa.array([block[begin]] * len(packed), pa.int64()))
    return run


def _sum(range_bits: int) -> Callable:
    """All blocks' counts of one range of n-grams, for each block that has them."""
    def run(rows: pa.Table) -> pa.Table:
        filters = _unpacked(rows, range_bits)
        _, place = np.unique(np.concatenate([key for key, _, _ in filters]), return_inverse=True)
        n, target = (np.bincount(place, np.concatenate([f[k] for f in filters])).astype(np.int64) for k in (1, 2))
        found, at = [], 0
        for (key, _, _), block in zip(filters, rows.column("block").to_pylist()):
            own = place[at:at + len(key)]
            at += len(key)
            again = n[own] > 1
            packed = _packed(key[again], n[own][again], target[own][again], range_bits)
            found.append(packed.append_column("block", pa.array([block] * len(packed), pa.int64())))
        return pa.Table.from_batches(found)
    return run


def losses(texts: pa.Array, trusted: np.ndarray, counts: Callable[[np.ndarray], np.ndarray]) -> tuple[Words, np.ndarray]:
    """-log2 probability of each word in the background (first row) and the target model (second row).

    `counts` gives both models' counts of n-grams, or 0 for those seen once; `trusted` tells whose words the target model has.
    """
    words, word, before, pair = bigrams(texts)
    row = words.rows()

    def own(key: np.ndarray) -> np.ndarray:
        _, place, n = np.unique(mixed(key + row.astype(np.uint64)), return_inverse=True, return_counts=True)
        return n[place]
    held = np.stack([np.ones(len(row), np.int64), trusted[row].astype(np.int64)])
    elsewhere = lambda key, n: np.maximum(counts(key) - held * n, 0)
    here = own(word)
    total, alone = elsewhere(np.array([EMPTY]), words.counts[row]), elsewhere(word, here)
    context = elsewhere(before, np.where(before == BEGIN, 1, np.roll(here, 1)))
    both = elsewhere(pair, own(pair))
    share = np.maximum(alone[0], 1) / (total[0] + 1)
    return words, -np.log2((both + AFTER * (alone + ALONE * share) / (total + ALONE)) / (context + AFTER))


def _score(texts: pa.Table, known: pa.Table, range_bits: int, fields: list[str]) -> pa.Table:
    """Losses of a block's documents, from the corpus' counts of the block's n-grams."""
    none = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    key, *n = map(np.concatenate, zip(none, *_unpacked(known, range_bits)))
    order = np.argsort(key, kind="stable")
    key = np.append(key[order], np.uint64(2**64 - 1))
    n = np.stack([np.append(x[order], 0) for x in n])

    def counts(wanted: np.ndarray) -> np.ndarray:
        place = np.searchsorted(key, wanted)
        return n[:, place] * (key[place] == wanted)
    found = []
    for piece in pieces(texts.to_batches(), "text"):
        words, loss = losses(piece.column("text"), np.asarray(piece.column("trusted")), counts)
        background, target = (np.bincount(words.rows(), x, len(words.counts)) / np.maximum(words.counts, 1) for x in loss)
        column = lambda x: pa.array(x, pa.float64(), mask=words.counts == 0)
        found.append(pa.RecordBatch.from_arrays(
            [piece.column("row"), pa.array(words.counts, pa.int64()), column(target), column(background),
             column(background - target)], ["row", *fields]))
    return pa.Table.from_batches(found)


def cross_entropy_difference(docs: DataFrame, trusted: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Losses per word of both models for each document.

    `trusted` has the doc_id of the target's documents. Words are stretches
    without blanks, A-Z in lower case. Returns `row` (the document, or its columns
    `keep`), n_tokens, target_loss, background_loss and score (background less
    target: higher is closer to the target). Texts without words have null losses.
    With no trusted document the target model knows only how frequent words are in
    the corpus. Other columns may have any names.
    """
    marked = trusted.select(F.col("doc_id").alias("id")).distinct().withColumn("trusted", F.lit(True))
    if marked.count() <= SENT:
        marked = F.broadcast(marked)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep or docs.columns]).alias("row"),
                         F.col("doc_id").alias("id"), "text").join(marked, "id", "left").select(
        "row", "text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, range_bits = -(-size // BLOCK) or 1, (size // RANGE).bit_length()
    dealt = packed.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))).repartition(
        blocks, "block")
    columns = "part long, n binary, target binary, block long"
    counts = dealt.sortWithinPartitions("block").mapInArrow(_count(range_bits), columns)
    known = counts.groupBy("part").applyInArrow(_sum(range_bits), columns)
    added = StructType.fromDDL("n_tokens long, target_loss double, background_loss double, score double")
    return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        lambda texts, own: _score(texts, own, range_bits, added.names), StructType([packed.schema["row"], *added.fields]))


def document_domain_scores(spark: SparkSession, root: str) -> DataFrame:
    """How much closer each document is to those labelled good than to all documents."""
    trusted = read_table(spark, root, "labels").filter("quality = 1")
    scored = cross_entropy_difference(read_table(spark, root, "documents"), trusted, keep=["doc_id"])
    return scored.select(F.col("row.doc_id").alias("doc_id"), "n_tokens", "target_loss", "background_loss", "score")
