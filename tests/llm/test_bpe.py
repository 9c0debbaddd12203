"""Ids and decoded texts against the tokenizers library, the transducer against a dictionary."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from eventide.llm.bpe import decode, encode, vocabulary_path
from eventide.llm.transducer import Transducer, compile_words
from eventide.sources.tables import read_table

SCHEMA = "doc_id long, text string, ids string, decoded int"


def test_transducer_equals_a_dictionary():
    rng = random.Random(1)
    entries = {bytes(rng.choices(b"abc\xff", k=rng.randint(1, 7))): [rng.randrange(99)] * rng.randrange(4)
               for _ in range(900)}
    held = Transducer(compile_words(entries))
    asked = [*entries, b"", b"zzz", *(bytes(rng.choices(b"abcd\xff", k=rng.randint(1, 9))) for _ in range(900))]
    for word, number in zip(asked, held.numbers(asked)):
        assert (held.ids_of(number).tolist() if number >= 0 else None) == entries.get(word)
    assert len(held.final) < sum(len({w[:k + 1] for w in entries if len(w) > k}) for k in range(7)) / 2
    assert Transducer(compile_words({})).numbers([b"a", b""]).tolist() == [-1, -1]


@pytest.mark.parametrize("frequent", [0, 60])
def test_ids_and_text_equal_the_library(spark, root, frequent):
    rng = random.Random(2)
    letters = ["a", "the", "ing", "É", "é", "ß", "İ", "Σ", "ΑΣ ", "ﬁ", "日本", "👩‍🚀", "１2", "'s", "'LL", "''", "_", "-", " ",
               "  ", "\n", " ", " ", "\x1c", "\x85", "\x00", "<|endoftext|>", "<|EndOfText|>", "<|", "xͅ", "Ǆ", "²", "ก็"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 20))) for _ in range(1500)]
    texts += [None, "", " ", "a" * 30000, "ab" * 20000, "!" * 5000, "word " * 50000]
    texts += [r.text for r in read_table(spark, root, "documents").select("text").limit(200).collect()]
    docs = spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    path = vocabulary_path()
    library = Tokenizer.from_file(path)
    found = decode(encode(docs, path, frequent=frequent), path).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = library.encode(r.row.text or "", add_special_tokens=False).ids
        assert r["ids"] == ids, r.row.text[:200]
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    assert decode(encode(spark.createDataFrame([], SCHEMA), vocabulary_path()), vocabulary_path()).collect() == []
