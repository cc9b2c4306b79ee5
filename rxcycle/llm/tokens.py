"""Token ids of documents under a byte-level byte-pair vocabulary."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import tiktoken

from rxcycle.llm.byte_pairs import SPLIT, load_codec
from rxcycle.llm.token_counts import byte_symbols

#: Ends every document.
END = 0
#: The fast encoder fails on runs of a million white-space characters.
LONG_SPACE = re.compile(r"\s{100000}")


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    """A fast encoder for a vocabulary file whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = {shown: b for b, shown in byte_symbols().items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=special)


def document_ids(text: str | None, vocabulary: str) -> list[int]:
    """The ids of a whole text and the end id; null counts as empty."""
    text = text or ""
    if len(text) >= 100_000 and LONG_SPACE.search(text):
        return [*load_codec(vocabulary).encode([text])[0], END]
    return [*load_encoding(vocabulary).encode(text, allowed_special="all"), END]


def piece_bounds(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document: all full but the first."""
    first = (length - 1) % capacity + 1
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]
