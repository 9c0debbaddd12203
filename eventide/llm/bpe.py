"""Byte-pair encoding of whole texts with a given word vocabulary, and decoding.

Frequent words of the corpus are encoded once and compiled into a minimal acyclic
transducer that all tasks map into memory. Other words are merged pair by pair in
the vocabulary's order, so every text gets exactly the tokenizer's ids.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventide.llm.rows import annotate
from eventide.llm.storage import publish, published, save
from eventide.llm.transducer import Transducer, compile_words
from eventide.llm.words import pieces
from eventide.sources.tables import read_table

#: Frequent words to compile, and words whose ids a task remembers besides.
FREQUENT, REMEMBERED = 131_072, 400_000
#: Letters from which a word's merges are kept in a heap.
LONG_WORD = 100
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


@cache
def byte_letters() -> dict[int, str]:
    """A visible character for each byte: printable Latin-1 ones stand for themselves, others follow from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordBPE:
    """Merges of a lower-casing word tokenizer, from its JSON text."""

    def __init__(self, text: str):
        model = json.loads(text)
        self.vocabulary: dict[str, int] = model["model"]["vocab"]
        self.end: str = model["model"]["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        self.rank = {(a, b): k for k, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = [""] * (max([*self.vocabulary.values(), *self.special.values()]) + 1)
        for token, number in (self.vocabulary | self.special).items():
            self.tokens[number] = token

    def words(self, text: str) -> list[str]:
        """Lower-cased words of a text; special tokens in it stay whole."""
        if self.cut and "<|" in text:
            return [w for k, part in enumerate(self.cut.split(text)) for w in ([part] if k % 2 else self._plain(part))]
        return self._plain(text)

    @staticmethod
    def _plain(text: str) -> list[str]:
        # Letter by letter: str.lower alone gives a sigma at a word's end its own form.
        return _WORD.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def merge(self, word: str) -> list[int]:
        """Ids of one word: the adjacent pair of lowest rank merges first, the leftmost of equals."""
        if word in self.special:
            return [self.special[word]]
        letters = byte_letters()
        parts: list = [letters[b] for b in word.encode()]
        parts[-1] += self.end
        if len(parts) > LONG_WORD:
            return [self.vocabulary[p] for p in self._merge_long(parts)]
        none = len(self.rank)
        rank = [self.rank.get(pair, none) for pair in zip(parts, parts[1:])]
        while rank and (least := min(rank)) < none:
            i = rank.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del rank[i]
            if i:
                rank[i - 1] = self.rank.get((parts[i - 1], parts[i]), none)
            if i < len(rank):
                rank[i] = self.rank.get((parts[i], parts[i + 1]), none)
        return [self.vocabulary[p] for p in parts]

    def _merge_long(self, parts: list) -> list[str]:
        """The same merges from a heap, whose time hardly grows faster than the word."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        waiting = [(r, i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.rank.get(pair)) is not None]
        heapq.heapify(waiting)
        while waiting:
            _, i, (a, b) = heapq.heappop(waiting)
            j = after[i]
            if parts[i] != a or j >= len(parts) or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = a + b, None, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for x in (before[i], i):
                if x >= 0 and after[x] < len(parts):
                    pair = parts[x], parts[after[x]]
                    if (r := self.rank.get(pair)) is not None:
                        heapq.heappush(waiting, (r, x, pair))
        return [p for p in parts if p is not None]


def frequent_words(docs: DataFrame, text_column: str, held, most: int = FREQUENT) -> list[str]:
    """The most frequent words of all texts, at most `most`; words about as frequent are in or out together."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, seen = _tokenizer(held), Counter()

        def flush():
            rows = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                              ["word", "n"])
            seen.clear()
            return rows
        for piece in pieces(batches, "text"):
            for text in piece.column("text").to_pylist():
                if text:
                    seen.update(bpe.words(text))
            if len(seen) > REMEMBERED:
                yield flush()
        yield flush()
    words = docs.select(F.col(f"`{text_column}`").alias("text")).mapInArrow(count, "word string, n long")
    counts = save(words.groupBy("word").agg(F.sum("n").alias("n")), "words")
    size = F.floor(F.log2("n") * 16).cast("int")
    least, held_words = None, 0
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():  # at most 16 * 64 rows
        held_words += row["count"]
        if held_words > most:
            break
        least = row["size"]
    return [] if least is None else [r.word for r in counts.filter(size >= least).select("word").collect()]


_held: dict = {}


def _tokenizer(held) -> WordBPE:
    """The task's tokenizer, parsed once for each Python process."""
    text = held.value
    if _held.get("text") is not text:
        _held.update(text=text, bpe=WordBPE(text))
    return _held["bpe"]


def encode(docs: DataFrame, vocabulary_file: str, text_column: str = "text", frequent: int = FREQUENT,
           keep: list[str] | None = None) -> DataFrame:
    """Token ids of each whole text: `row` (the document, or its columns `keep`) and ids.

    `vocabulary_file` is a tokenizer's JSON file that the driver reads. Null and
    blank texts have no ids. Other columns may have any names.
    """
    spark = docs.sparkSession
    with open(vocabulary_file, encoding="utf-8") as file:
        text = file.read()
    held = spark.sparkContext.broadcast(text)
    bpe = WordBPE(text)
    lexicon = publish(spark, "lexicon", compile_words(
        {w.encode(): bpe.merge(w) for w in frequent_words(docs, text_column, held, frequent)}))
    known: dict[str, list[int]] = {}

    def compute(texts: pa.Array) -> dict[str, pa.Array]:
        own = _tokenizer(held)
        if len(known) > REMEMBERED:
            known.clear()
        words = [own.words(t) if t else [] for t in texts.to_pylist()]
        new = list(set(chain.from_iterable(words)) - known.keys())
        transducer = Transducer(published(lexicon))
        for word, number in zip(new, transducer.numbers([w.encode() for w in new]).tolist()):
            known[word] = transducer.ids_of(number).tolist() if number >= 0 else own.merge(word)
        ids = [list(chain.from_iterable(map(known.__getitem__, w))) for w in words]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        flat = np.fromiter(chain.from_iterable(ids), np.int32, int(ends[-1]))
        return {"ids": pa.ListArray.from_arrays(ends, pa.array(flat))}

    return annotate(docs, text_column, compute, "ids array<int>", keep)


def decode(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Adds `decoded`: the tokens of `ids` joined by spaces, as the vocabulary names no other way to join them."""
    with open(vocabulary_file, encoding="utf-8") as file:
        tokens = encoded.sparkSession.sparkContext.broadcast(WordBPE(file.read()).tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(tokens.value, pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = part.column("ids")
                text = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(pa.compute.list_value_length(ids))].astype(np.int32)),
                    names.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.compute.binary_join(text, " ")],
                                                 [*part.schema.names, "decoded"])
    return encoded.mapInArrow(run, StructType([*encoded.schema.fields, StructField("decoded", StringType())]))


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of the ids and the decoded text of every document."""
    path = vocabulary_path()
    both = decode(encode(read_table(spark, root, "documents"), path, keep=["doc_id"]), path)
    return both.select(F.col("row.doc_id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """The documents' ids, for training: doc_id, n_tokens and ids."""
    return encode(docs, vocabulary_file, keep=["doc_id"]).select(
        F.col("row.doc_id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), "ids")
