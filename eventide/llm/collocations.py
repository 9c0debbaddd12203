"""Phrases of two and three words that occur together more often than their parts suggest.

Words get numbers, and the numbers of two or three neighbouring words make one key.
Tasks count their keys in counting quotient filters, which are merged by ranges of
their permuted keys. Only words that are frequent enough for a phrase are numbered.
If they are more than fit a key, phrases with the rarer of them are counted by the
words' hashes in a shuffle instead, so the result is the same for any vocabulary.

Words are told apart by 64-bit hashes of the language and the word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.quotient_filter import merged, pack, permute, restore, unpack
from eventide.llm.storage import publish, published, save
from eventide.llm.words import Words, mixed, pieces
from eventide.sources.tables import read_table

#: Bits of a word's number in a key, and so the most words that have one.
NUMBER_BITS = 21
LEXICON = 2**NUMBER_BITS - 1
#: Keys that a task counts at once, and that a merged range of filters counts in all.
KEYS = 1 << 22
#: End a piece of text, over which no phrase reaches.
ENDS = b".,;:!?\n\x0b\x0c\r"
_PIECE_BYTES = 1 << 22


def _words(piece: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, their hashes and the stretches of text that they are in."""
    words = Words(piece.column("text"), ENDS + b" \t", fold_case=True)
    row = words.rows()
    language = np.asarray(piece.column("language")).astype(np.int64).view(np.uint64)
    ends = np.zeros(256, bool)
    ends[list(ENDS)] = True
    stretch = np.searchsorted(np.flatnonzero(ends[words.data]), words.start) + row
    return words, mixed(words.hashes() + language[row] * np.uint64(0x9E3779B97F4A7C15)), stretch


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text", _PIECE_BYTES):
        words, key, _ = _words(piece)
        key, first, n = np.unique(key, return_index=True, return_counts=True)
        row = pa.array(words.rows()[first])
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.view(np.int64)), piece.column("language").take(row), piece.column("lang").take(row),
             words.texts(first).cast(pa.string()), pa.array(n)], ["key", "language", "lang", "word", "n"])


def _neighbours(number: np.ndarray, stretch: np.ndarray) -> Iterator[np.ndarray]:
    """Where two and where three words in a row lie in one stretch."""
    joined = stretch[1:] == stretch[:-1]
    yield np.flatnonzero(joined)
    yield np.flatnonzero(joined[1:] & joined[:-1])


def _numbers(lexicon: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The words' numbers from 1 on, or 0 for words that have none."""
    known = lexicon[0].view(np.uint64)
    place = np.minimum(np.searchsorted(known, key), max(len(known) - 1, 0))
    return np.where(known[place] == key, place + 1, 0).astype(np.uint64) if len(known) else np.zeros(len(key), np.uint64)


def _count_phrases(name: str, range_bits: int) -> Callable:
    """Filters of the phrases whose words all have numbers, one for each range of permuted keys."""
    def filters(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, n = np.unique(permute(np.concatenate(held)), return_counts=True)
        part = (key >> np.uint64(63 - range_bits)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        packed = [pack(key[a:b], n[a:b], range_bits) for a, b in zip(cuts, cuts[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]]), pa.array(packed, pa.binary())], ["part", "filter"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, held = published(name), []
        for piece in pieces(batches, "text", _PIECE_BYTES):
            _, key, stretch = _words(piece)
            number = _numbers(lexicon, key)
            known = number > 0
            two, three = _neighbours(number, stretch)
            two = two[known[two] & known[two + 1]]
            three = three[known[three] & known[three + 1] & known[three + 2]]
            upper, middle = (number << np.uint64(b * NUMBER_BITS) for b in (2, 1))
            held += [upper[two] | middle[two + 1], upper[three] | middle[three + 1] | number[three + 2]]
            if sum(map(len, held)) > KEYS:
                yield from filters(held)
                held = []
        if sum(map(len, held)):
            yield from filters(held)
    return run


def _merge(name: str, range_bits: int, least: int) -> Callable:
    """The phrases of one range that occur `least` times or more."""
    def run(found: pa.Table) -> pa.Table:
        part = found.column("part")[0].as_py()
        keys, n = merged([unpack(f, range_bits, part) for f in found.column("filter").to_pylist()])
        keys, n = restore(keys[n >= least]), n[n >= least]
        lexicon, last = published(name), np.uint64(LEXICON)
        number = [(keys >> np.uint64(b * NUMBER_BITS) & last).astype(np.int64) for b in (2, 1, 0)]
        column = lambda row, k: pa.array(lexicon[row][number[k] - 1], pa.int64(), mask=number[k] == 0)
        return pa.table([column(2, 0), *(column(0, k) for k in range(3)), *(column(1, k) for k in range(3)), pa.array(n)],
                        ["language", "w1", "w2", "w3", "n1", "n2", "n3", "a"])
    return run


def _rare_phrases(name: str) -> Callable:
    """Counts of the phrases that have a word without a number, by the words' hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = published(name)
        for piece in pieces(batches, "text"):
            _, key, stretch = _words(piece)
            unknown = _numbers(lexicon, key) == 0
            for length, at in enumerate(_neighbours(key, stretch), 2):
                at = at[np.any([unknown[at + k] for k in range(length)], 0)]
                words = [pa.array(key[at + k].view(np.int64)) for k in range(length)]
                yield pa.RecordBatch.from_arrays([*words, *[pa.nulls(len(at), pa.int64())] * (3 - length)], ["w1", "w2", "w3"])
    return run


def _lexicon(frequent: DataFrame, most: int) -> np.ndarray:
    """Hash, count and language of the most frequent words, at most `most`, by hash.

    Similarly frequent words are in or out together.
    """
    size = F.floor(F.log2("n") * 16)
    least, held = None, 0
    for row in frequent.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # at most 16 * 64 rows
        held += row["count"]
        if held > most:
            break
        least = row["size"]
    rows = frequent.filter(F.lit(False) if least is None else size >= least).select("key", "n", "language").toArrow()
    table = np.stack([np.asarray(rows.column(c)).astype(np.int64) for c in rows.column_names])
    return table[:, np.argsort(table[0].view(np.uint64))]


def count_phrases(texts: DataFrame, words: DataFrame, least: int, lexicon: int = LEXICON) -> DataFrame:
    """All phrases of two (w3 is null) and three words that occur `least` times or more.

    `texts` has text and language, `words` the corpus' words with key, language and
    n. Returns the words' keys w1 to w3, their counts n1 to n3, language and a, the
    phrase's count.
    """
    frequent = words.filter(F.col("n") >= least).select("key", "language", "n")
    known = _lexicon(frequent, lexicon)
    name = publish(texts.sparkSession, "phrase-words", known)
    total, different = words.agg(F.sum("n"), F.count_if(F.col("n") >= least)).first()
    range_bits = max(0, (2 * (total or 0) // KEYS).bit_length())
    columns = "language long, w1 long, w2 long, w3 long, n1 long, n2 long, n3 long, a long"
    found = (texts.mapInArrow(_count_phrases(name, range_bits), "part long, filter binary")
             .groupBy("part").applyInArrow(_merge(name, range_bits, least), columns))
    if different > known.shape[1]:
        rare = (texts.mapInArrow(_rare_phrases(name), "w1 long, w2 long, w3 long").groupBy("w1", "w2", "w3")
                .agg(F.count("*").alias("a")).filter(F.col("a") >= least))
        for k, kind in (1, "inner"), (2, "inner"), (3, "left"):
            fact = frequent.select(F.col("key").alias(f"w{k}"), F.col("n").alias(f"n{k}"), *["language"] * (k == 1))
            rare = rare.join(fact, f"w{k}", kind)
        found = found.unionByName(rare)
    return save(found, "phrases")


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a a / (left right)), exactly."""
    a, left, right = (x.cast("decimal(15,0)") for x in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, text_column: str = "text", lang_column: str = "lang",
                 lexicon: int = LEXICON) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase has two or three words and occurs `least` times or more (a). It is cut
    in two where its score floor(1000000 a a / (l r)) is lowest; l and r are the
    counts of both parts, n that of all words of the language. Phrases are left out
    if half of their occurrences or more lie within one longer phrase. Equal scores
    are ordered by a, then by phrase.

    Words are stretches without blanks and tabs, A-Z in lower case, and phrases do
    not reach over punctuation or line ends. A null language counts as "und"; null
    texts have no words. Repeated rows count each. Other columns are ignored.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(f"`{lang_column}`"), F.lit("und"))
    texts = docs.select(F.col(f"`{text_column}`").alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("language"))
    words = save(texts.mapInArrow(_count_words, "key long, language long, lang string, word string, n long").groupBy(
        "key", "language", "lang", "word").agg(F.sum("n").alias("n")), "words")
    phrases = count_phrases(texts.select("text", "language"), words, least, lexicon)
    pairs, triples = phrases.filter("w3 is null"), phrases.filter("w3 is not null")

    def part(a: str, b: str, name: str) -> DataFrame:
        return pairs.select(F.col("w1").alias(a), F.col("w2").alias(b), F.col("a").alias(name))
    inner = F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))
    within = (triples.select("a", F.explode(inner).alias("pair")).groupBy("pair.w1", "pair.w2").agg(F.max("a").alias("longer")))
    own = (pairs.join(within, ["w1", "w2"], "left").filter("coalesce(2 * longer < a, true)")
           .withColumns({"l": F.col("n1"), "r": F.col("n2")}).withColumn("score", _score(F.col("a"), F.col("l"), F.col("r"))))
    cuts = triples.join(part("w1", "w2", "front"), ["w1", "w2"]).join(part("w2", "w3", "back"), ["w2", "w3"])
    cut = lambda k, left, right: F.struct(_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"),
                                          F.col(left).alias("l"), F.col(right).alias("r"))
    longer = cuts.withColumn("cut", F.least(cut(1, "n1", "back"), cut(2, "front", "n3")))
    columns = ["language", "w1", "w2", "w3", "a", "l", "r", "score"]
    scored = own.select(columns).unionByName(longer.select(*columns[:5], "cut.l", "cut.r", "cut.score"))

    # The best of each share of a language first, so that no task ranks a whole language.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    scored = scored.withColumn("share", F.pmod(F.hash("w1", "w2", "w3"), F.lit(shares)))
    for keys in ["language", "share"], ["language"]:
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"))
        scored = scored.withColumn("place", F.rank().over(best)).filter(F.col("place") <= top)
    named = (scored.select(*columns, F.posexplode(F.array("w1", "w2", "w3")).alias("at", "key")).filter("key is not null")
             .join(words.select("key", "lang", "word"), "key").groupBy(*columns)
             .agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
             .withColumn("phrase", F.array_join("words.word", " ")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (named.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best collocations of each language in the documents."""
    return collocations(read_table(spark, root, "documents")).withColumn("rank", F.col("rank").cast("long"))
