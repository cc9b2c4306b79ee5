"""Token counts of whole texts under a word-level byte-pair vocabulary.

Each batch is split into pre-tokens, and every distinct pre-token is encoded once: all of them
sit in ragged numpy arrays, and each round merges the lowest-ranked adjacent pair of every
sequence at the same time until no sequence has a pair left. What survives are the tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcycle.llm.hashing import SpanHasher, mix, small_batches
from rxcycle.llm.letters import LETTER, NUMBER, OTHER, SPACE, classes, code_points

NO_RANK = np.int64(1 << 40)


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PairMerger:
    """The merge rules of a vocabulary file as sorted arrays, small enough to ship with a task."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = np.array([vocab[symbols[b]] for b in range(256)], dtype=np.int64)
        self.final = np.array([vocab[symbols[b] + end] for b in range(256)], dtype=np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.special = [t["content"] for t in spec["added_tokens"]]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def count(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Surviving symbols of each sequence; ``data`` holds their bytes, none is empty."""
        symbols = self.inner[data]
        lasts = np.cumsum(sizes) - 1
        symbols[lasts] = self.final[data[lasts]]
        owner, left = np.repeat(np.arange(len(sizes)), sizes), sizes.copy()
        while len(symbols) > 1:
            rank = np.full(len(symbols), NO_RANK)
            rank[:-1] = np.where(owner[:-1] == owner[1:],
                                 self._rank(symbols[:-1], symbols[1:]), NO_RANK)
            firsts = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lowest = np.minimum.reduceat(rank, firsts)
            lengths = np.diff(np.append(firsts, len(symbols)))
            hit = (rank == np.repeat(lowest, lengths)) & (rank < NO_RANK)
            # In a run like "aaaa" every second pair merges, from the left.
            at = np.flatnonzero(hit)
            if not len(at):
                break
            new_run = np.concatenate(([True], np.diff(at) > 1))
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            left -= np.bincount(owner[at], minlength=len(left))
            keep = np.repeat(lowest < NO_RANK, lengths)
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return left


def pre_tokens(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of letter runs, single digits, other runs and English contractions."""
    kind = classes(points)
    first = kind != SPACE
    first[1:] &= (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
    inner = offsets[offsets < len(points)]
    first[inner] = kind[inner] != SPACE
    starts = np.flatnonzero(first)
    stop = np.append(kind == SPACE, True) | np.append(first, True)
    stops = np.flatnonzero(stop)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    # An apostrophe on its own takes a following s, t, m, d, re, ve or ll with it.
    quote = np.flatnonzero((points[starts] == ord("'")) & (ends - starts == 1)
                           & (kind[starts] == OTHER))
    quote = quote[quote + 1 < len(starts)]
    quote = quote[(starts[quote + 1] == ends[quote]) & (kind[starts[quote + 1]] == LETTER)
                  & ~np.isin(starts[quote + 1], offsets)]
    if len(quote):
        a = points[ends[quote]]
        b = np.where(ends[quote + 1] - ends[quote] > 1,
                     points[np.minimum(ends[quote] + 1, len(points) - 1)], 0)
        one = np.isin(a, [ord(c) for c in "stmd"])
        two = np.zeros(len(a), dtype=bool)
        for pair in ("re", "ve", "ll"):
            two |= (a == ord(pair[0])) & (b == ord(pair[1]))
        taken = np.where(one, 1, np.where(two, 2, 0))
        ends[quote] += taken
        starts[quote + 1] += taken
    full = ends > starts
    return starts[full], ends[full]


def count_column(column: pa.Array, merger: PairMerger) -> np.ndarray:
    """Tokens of every text of a string column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    extra = np.zeros(len(column), dtype=np.int64)
    for token in merger.special:
        extra += pc.count_substring(column, token).to_numpy(zero_copy_only=False)
        column = pc.replace_substring(column, token, " ")
    composed = [unicodedata.normalize("NFC", text) for text in column.to_pylist()]
    column = pc.utf8_lower(pc.replace_substring(pa.array(composed, pa.large_string()), "İ", "i̇"))
    points, offsets = code_points(column)
    starts, ends = pre_tokens(points, offsets)
    if not len(starts):
        return extra
    hashes = SpanHasher(mix(points.astype(np.uint64) + np.uint64(1)))(starts, ends)
    _, at, which = np.unique(hashes, return_index=True, return_inverse=True)
    text = points.tobytes().decode("utf-32-le")
    words = [text[s:e].encode() for s, e in zip(starts[at].tolist(), ends[at].tolist())]
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    counts = merger.count(np.frombuffer(b"".join(words), dtype=np.uint8), sizes)
    total = np.concatenate(([0], np.cumsum(counts[which])))
    bounds = np.searchsorted(starts, offsets)
    return extra + total[bounds[1:]] - total[bounds[:-1]]


def token_counts(documents: DataFrame, vocabulary: str | None = None,
                 limit: int = 2048) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``vocabulary`` is the path of a byte-pair vocabulary file with word ends, by default
    ``word_bpe_49k.json`` in ``TOKENIZER_DIR``. Special strings inside a text count as one
    token. Null and empty texts have no bytes and no tokens. Repeated rows are counted each;
    other columns are ignored. An empty table gives an empty result.
    """
    merger = PairMerger(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"],
                                                   "word_bpe_49k.json"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"),
                 pa.array(count_column(batch.column("text"), merger))],
                names=["doc_id", "n_bytes", "n_tokens"])

    texts = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    counted = texts.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
