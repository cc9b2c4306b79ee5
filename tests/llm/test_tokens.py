"""Token counts, packing and token matrices against the tokenizer library and exact round trips."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from helpers import ODD, documents, prose
from tokenizers import Tokenizer

from rxcycle.llm.capacity import CapacityTree
from rxcycle.llm.pattern_packing import make_plan, pack_documents
from rxcycle.llm.token_counts import token_counts
from rxcycle.llm.token_matrix import token_matrix

TEXTS = [*ODD, "<|endoftext|> A<|startoftext|>", "IT'S we'LL ''s 's's !!!??? aaaa 12345",
         *(prose(i, 40 + 170 * i) for i in range(20)), prose(3, 550), prose(3, 550)]


def encode(name: str, text: str | None) -> list[int]:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_counts_equal_the_library(spark):
    rows = token_counts(documents(spark, TEXTS), limit=100).orderBy("doc_id").collect()
    want = [len(encode("word_bpe_49k.json", t)) for t in TEXTS]
    assert [r.n_tokens for r in rows] == want
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in TEXTS]
    assert [r.over_limit for r in rows] == [n > 100 for n in want]


@pytest.mark.parametrize("operator", [token_counts, pack_documents, token_matrix])
def test_empty_table_gives_nothing(spark, operator):
    assert operator(documents(spark, [])).count() == 0


def test_packing_places_every_piece_once(spark):
    packed = pack_documents(documents(spark, TEXTS)).toPandas().sort_values(["doc_id", "piece"])
    for doc, pieces in packed.groupby("doc_id"):
        ids = np.array([*encode("byte_bpe_50k.json", TEXTS[doc]), 0], dtype="<u4")
        assert pieces["length"].sum() == len(ids)
        assert pieces["length"].iloc[1:].eq(2048).all() and pieces["length"].max() <= 2048
        for p in pieces.itertuples():
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
    for _, placed in packed.sort_values("offset").groupby("sequence_id"):
        ends = (placed["offset"] + placed["length"]).tolist()
        assert placed["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 2048
    bound = -(-packed["length"].sum() // 2048)
    assert packed["sequence_id"].nunique() <= bound + 1


def test_plan_uses_every_length_exactly():
    histogram = np.random.default_rng(1).integers(0, 50, 257)
    histogram[0] = 0
    histogram[200] = 4000
    plan = make_plan(histogram)
    space = np.zeros(plan.size, dtype=int)
    ranks = {n: np.zeros(c, dtype=int) for n, c in enumerate(histogram)}
    ends = {}
    for i, length in enumerate(plan.lengths):
        following = [r for n, r in zip(plan.lengths, plan.ranks) if n == length and r > plan.ranks[i]]
        ends[i] = min(following, default=histogram[length])
        for rank in range(plan.ranks[i], ends[i]):
            ranks[length][rank] += 1
            space[plan.sequences[i] + (rank - plan.ranks[i]) // plan.repeats[i]] += length
    assert all((seen == 1).all() for seen in ranks.values())
    assert space.max() <= 256 and space.min() > 0


def test_capacity_search_equals_a_scan():
    rng, tree, used = np.random.default_rng(2), CapacityTree(100), set()
    for _ in range(500):
        free, need = (int(x) for x in rng.integers(0, 101, 2))
        used.symmetric_difference_update({free})
        tree.mark(free, free in used)
        assert tree.best(need) == min((c for c in used if c >= need), default=None)


def test_token_matrix_round_trip(spark):
    rows = token_matrix(documents(spark, TEXTS), buffer_tokens=5000).collect()
    found = {}
    for row in rows:
        ids, positions = (np.frombuffer(x, dtype="<u2") for x in (row.ids, row.position_ids))
        assert len(ids) == len(positions) == 2048
        for k, (doc, start) in enumerate(zip(row.doc_ids, row.starts)):
            a, b = row.cu_seqlens[k:k + 2]
            found.setdefault(doc, {})[start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert len({r.sequence_id for r in rows}) == len(rows)
    for doc, text in enumerate(TEXTS):
        joined = [i for start in sorted(found[doc]) for i in found[doc][start]]
        assert joined == [*encode("byte_bpe_50k.json", text), 0]


def test_long_white_space_is_packed(spark):
    texts = [" " * 2_000_000 + "end", "start" + "\n" * 2_000_000]
    want = [np.array([*encode("byte_bpe_50k.json", t), 0], dtype="<u4") for t in texts]
    pieces = pack_documents(documents(spark, texts)).collect()
    assert all(p.ids_crc32 == zlib.crc32(want[p.doc_id][p.start:p.start + p.length].tobytes()) for p in pieces)
    assert sum(p.length for p in pieces) == sum(map(len, want))
    rows = token_matrix(documents(spark, texts)).select("cu_seqlens").collect()
    assert sum(r.cu_seqlens[-1] for r in rows) == sum(map(len, want))
