"""Byte-pair encoding against the tokenizer library, decoding as an exact round trip."""

from __future__ import annotations

import random

import pytest
from helpers import ODD, documents, prose
from tokenizers import Tokenizer

from rxcycle.llm import byte_pairs
from rxcycle.llm.byte_pairs import decode_ids, default_vocabulary, encode_texts, load_codec


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_vocabulary())


def random_texts(count: int) -> list[str]:
    rng = random.Random(4)
    blocks = [(1, 0x500), (0x500, 0xD7FF), (0xE000, 0x1FFFF)]
    return [*("".join(rng.choice("aaabcdehinorst TES  \n\t.,'019é漢") for _ in range(rng.randint(1, 150)))
              for _ in range(count)),
            *("".join(chr(rng.randint(*rng.choice(blocks))) for _ in range(30)) for _ in range(count))]


TEXTS = [*ODD, "<|endoftext|> a<|endoftext|><|endoftext|>b", "it's 'S we'll''s", "a" * 3000, " \n" * 900 + " x",
         *(prose(i, 300) for i in range(5)), *random_texts(400)]


@pytest.mark.parametrize("long_word", [byte_pairs.LONG_WORD, 1])
def test_ids_equal_the_library(library, monkeypatch, long_word):
    monkeypatch.setattr(byte_pairs, "LONG_WORD", long_word)
    codec = byte_pairs.BytePairCodec(default_vocabulary())
    found = codec.encode(TEXTS)
    for text, ids in zip(TEXTS, found):
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert codec.decode(ids) == (text or "")


def test_neighbours_are_compatible_where_merging_leaves_them(library):
    codec = load_codec(default_vocabulary())
    rng = random.Random(1)
    short = [i for i, token in codec.bytes_of.items() if len(token) < 4 and token.isalpha() and token.isascii()]
    left, right = ([rng.choice(short) for _ in range(3000)] for _ in range(2))
    good = codec.compatible(*(byte_pairs.np.array(x) for x in (left, right)))
    exact = codec.merge([codec.bytes_of[a] + codec.bytes_of[b] for a, b in zip(left, right)])
    merged = [tokens == pair for tokens, pair in zip(exact, zip(left, right))]
    assert good.tolist() == merged and any(merged) and not all(merged)


def test_forgetting_changes_nothing(monkeypatch):
    monkeypatch.setattr(byte_pairs, "KNOWN_CHARACTERS", 10)
    codec = byte_pairs.BytePairCodec(default_vocabulary())
    assert [codec.encode([t])[0] for t in TEXTS[:20]] == load_codec(default_vocabulary()).encode(TEXTS[:20])


def test_tables_of_documents(spark, library):
    rows = decode_ids(encode_texts(documents(spark, TEXTS[:60]))).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [t or "" for t in TEXTS[:60]]
    assert [r.ids for r in rows] == [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS[:60]]
    assert decode_ids(encode_texts(documents(spark, []))).count() == 0
    twice = encode_texts(documents(spark, ["same", "same"], ids=[1, None])).collect()
    assert [r.doc_id for r in twice] == [1, None] and twice[0].ids == twice[1].ids


def test_odd_ids_decode(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [64, None, 10**8, 65]), (4, [255, 64])], "doc_id long, ids array<int>")
    end = load_codec(default_vocabulary()).bytes_of[255].decode("utf-8", "replace")
    assert [r.text for r in decode_ids(rows).orderBy("doc_id").collect()] == [None, "", "ab", end + "a"]
