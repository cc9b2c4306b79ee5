"""Encode texts as byte-pair tokens and decode the ids again.

Merging byte by byte is slow, so a word's tokens are guessed and the guess is checked. The guess
takes the longest token at every place. It is right when no merge would ever join two neighbouring
tokens, which is checked for all pairs of a batch at once. Only words with a failing pair are merged
rule by rule. Each task keeps the words it has seen.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from rxcycle.llm.hashing import SpanHasher, mix, small_batches
from rxcycle.llm.token_counts import byte_symbols

#: How byte-level vocabularies of this family split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters whose tokens a task remembers; beyond, it forgets what hasn't come again since the last time.
KNOWN_CHARACTERS = 2_500_000
#: Words of more bytes are merged with a queue.
LONG_WORD = 60
NEVER = 1 << 40


#: A space before a character that isn't white space always begins a word.
CUT = re.compile(r" (?=\S)")


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class BytePairCodec:
    """Encoder and decoder for a byte-level vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else m for m in spec["model"]["merges"]]
        symbols = byte_symbols()
        byte_of = {shown: b for b, shown in symbols.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.single = np.array([vocab[symbols[b]] for b in range(256)], dtype=np.int64)
        self.bytes_of = {i: bytes(byte_of[c] for c in t) for t, i in vocab.items() if t not in self.special}
        self.bytes_of |= {i: text.encode() for text, i in self.special.items()}

        # How each token is made: its two parts and the rank of their merge, -1 for single bytes.
        self.left, self.right = np.zeros((2, max(self.bytes_of) + 1), dtype=np.int64)
        self.made = np.full(len(self.left), -1, dtype=np.int64)
        self.ranks: dict[tuple[int, int], int] = {}
        merged = []
        for rank, (a, b) in enumerate(pairs):
            whole, parts = vocab[a + b], (vocab[a], vocab[b])
            if self.made[whole] >= 0 or max(self.made[p] for p in parts) >= rank:
                raise ValueError("every token must have one merge that comes after those of its parts")
            self.made[whole] = rank
            self.left[whole], self.right[whole] = parts
            self.ranks[parts] = rank
            merged.append(whole)
        self.merged = np.array(merged, dtype=np.int64)
        keys = np.array([a << 32 | b for a, b in self.ranks], dtype=np.int64)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]
        self._sizes = np.array([len(self.bytes_of.get(i, b"")) for i in range(len(self.left))])
        self._index_prefixes()
        self._pattern = regex.compile(SPLIT)
        self._special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))))
        self._library_split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self._forget()

    def _forget(self) -> None:
        self._before: dict[str, tuple[int, ...]] = {}
        self._known, self._held = {"": ()} | {text: (i,) for text, i in self.special.items()}, 0

    def _index_prefixes(self) -> None:
        """The hash of every beginning of a token, with the token where it is a whole one."""
        made = np.flatnonzero(self.made >= 0)
        # A token that its own bytes don't give can never come out of the merges.
        sound = {*self.single.tolist()}
        whole = self.compatible(self.left[made], self.right[made], below=True)
        for token, good in sorted(zip(made.tolist(), whole.tolist()), key=lambda t: self.made[t[0]]):
            if good and self.left[token] in sound and self.right[token] in sound:
                sound.add(token)
        tokens = np.array(sorted(sound))
        data = [self.bytes_of[t] for t in tokens.tolist()]
        sizes = np.array([len(d) for d in data])
        ends = np.cumsum(sizes)
        starts = np.repeat(ends - sizes, sizes)
        stops = np.arange(ends[-1]) + 1
        hashes = self._hasher(b"".join(data))(starts, stops)
        token = np.where(stops == np.repeat(ends, sizes), np.repeat(tokens, sizes), -1)
        order = np.lexsort((-token, hashes))
        first = np.concatenate(([True], np.diff(hashes[order]) != 0))
        self._prefixes, self._token_at = hashes[order][first], token[order][first]

    @staticmethod
    def _hasher(data: bytes) -> SpanHasher:
        return SpanHasher(mix(np.frombuffer(data, dtype=np.uint8).astype(np.uint64) + np.uint64(1)))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._order[at], NEVER)

    def compatible(self, left: np.ndarray, right: np.ndarray, below: bool = False) -> np.ndarray:
        """Whether the merges of two neighbouring tokens' bytes leave the border between them.

        The merges that made both tokens are undone, the latest first. That shows which symbols ever
        stood at the border; a rule that joins two of them before either was used up breaks it. With
        ``below``, the merge of the two whole tokens doesn't count.
        """
        good = np.ones(len(left), dtype=bool)
        at, x, y = np.arange(len(left)), left.copy(), right.copy()
        x_used, y_used = np.full((2, len(left)), NEVER)
        while len(at):
            rank = self._rank(x, y)
            # Of two equal merges, the one further left comes first.
            broken = (rank < x_used) & (rank <= y_used) & (rank < NEVER)
            if below:
                broken[:], below = False, False
            good[at[broken]] = False
            later = self.made[y] >= self.made[x]
            going = ~broken & ((self.made[x] >= 0) | (self.made[y] >= 0))
            x_used, y_used = np.where(later, x_used, self.made[x]), np.where(later, self.made[y], y_used)
            x, y = np.where(later, x, self.right[x]), np.where(later, self.left[y], y)
            at, x, y, x_used, y_used = (v[going] for v in (at, x, y, x_used, y_used))
        return good

    def longest_tokens(self, data: bytes, ends: np.ndarray) -> np.ndarray:
        """The longest token that starts at each byte and stops at ``ends`` of it or before."""
        hasher, best = self._hasher(data), np.zeros(len(data), dtype=np.int64)
        at, size = np.arange(len(data)), 1
        while len(at):
            hashes = hasher(at, at + size)
            found = np.minimum(np.searchsorted(self._prefixes, hashes), len(self._prefixes) - 1)
            hit = self._prefixes[found] == hashes
            at, token = at[hit], self._token_at[found[hit]]
            best[at[token >= 0]] = token[token >= 0]
            size += 1
            at = at[at + size <= ends[at]]
        return best

    def merge(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """The tokens of words by applying the merge rules, the lowest rank of each word at a time."""
        out: list[tuple[int, ...]] = [self._merge_long(w) if len(w) > LONG_WORD else () for w in words]
        owner = np.repeat(np.arange(len(words)), [len(w) if len(w) <= LONG_WORD else 0 for w in words])
        symbols = self.single[np.frombuffer(b"".join(w for w in words if len(w) <= LONG_WORD), dtype=np.uint8)]
        done = []
        while len(symbols):
            inside = owner[1:] == owner[:-1]
            ranks = np.full(len(symbols), NEVER)
            ranks[:-1][inside] = self._rank(symbols[:-1][inside], symbols[1:][inside])
            firsts = np.flatnonzero(np.concatenate(([True], ~inside)))
            lowest = np.repeat(np.minimum.reduceat(ranks, firsts), np.diff(np.append(firsts, len(symbols))))
            going = lowest < NEVER
            done.append((owner[~going], symbols[~going]))
            hit = np.flatnonzero((ranks == lowest) & going)
            # In a run like "aaaa" every second pair merges, from the left.
            order = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) > 1, order, 0))
            hit = hit[(order - run) % 2 == 0]
            symbols[hit] = self.merged[ranks[hit]]
            going[hit + 1] = False
            symbols, owner = symbols[going], owner[going]
        if done:
            owner, symbols = map(np.concatenate, zip(*done))
            order = np.argsort(owner, kind="stable")
            firsts = np.flatnonzero(np.diff(owner[order], prepend=-1))
            tokens, bounds = symbols[order].tolist(), [*firsts.tolist(), len(order)]
            for word, start, end in zip(owner[order][firsts].tolist(), bounds, bounds[1:]):
                out[word] = tuple(tokens[start:end])
        return out

    def _merge_long(self, word: bytes) -> tuple[int, ...]:
        """The same for one word with a queue of pairs; the time hardly grows faster than the word."""
        symbols: list[int | None] = self.single[np.frombuffer(word, dtype=np.uint8)].tolist()
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = [(self.ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in self.ranks]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if j == size or self.ranks.get((symbols[i], symbols[j])) != rank:
                continue
            symbols[i], symbols[j] = int(self.merged[rank]), None
            after[i] = after[j]
            if after[i] < size:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < size and (pair := (symbols[a], symbols[after[a]])) in self.ranks:
                    heapq.heappush(queue, (self.ranks[pair], a))
        return tuple(s for s in symbols if s is not None)

    def encode_words(self, words: list[bytes]) -> list[tuple[int, ...]]:
        """The tokens of every word; none is empty."""
        ends = np.cumsum([len(word) for word in words])
        best = self.longest_tokens(b"".join(words), np.repeat(ends, np.diff(ends, prepend=0)))
        steps, places, bounds, at = self._sizes[best].tolist(), [], [0], 0
        for end in ends.tolist():
            while at < end:
                places.append(at)
                at += steps[at]
            bounds.append(len(places))
        tokens, owner = best[places], np.repeat(np.arange(len(words)), np.diff(bounds))
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, which = np.unique(tokens[inside] << 32 | tokens[inside + 1], return_inverse=True)
        good = self.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        guess = tokens.tolist()
        out = [tuple(guess[a:b]) for a, b in zip(bounds, bounds[1:])]
        failed = np.unique(owner[inside[~good[which]]]).tolist()
        for word, exact in zip(failed, self.merge([words[i] for i in failed])):
            out[word] = exact
        return out

    def chunks(self, text: str) -> list[str]:
        """Parts of a text that can be encoded apart: special strings, and what lies between spaces."""
        parts, at = [], 0
        for found in self._special_pattern.finditer(text) if any(s in text for s in self.special) else ():
            parts += [text[at:found.start()], found[0]]
            at = found.end()
        chunks = []
        for part in (*parts, text[at:]):
            first, *others = CUT.split(part)
            chunks += [first, *[" " + other for other in others]]
        return chunks

    def _learn(self, chunks: list[str]) -> None:
        """Remember the tokens of new chunks; each of their words is encoded once."""
        split = list(map(self._pattern.findall, chunks))
        # Libraries disagree on characters that Python's Unicode tables don't know.
        if unsure := {c for c in set("".join(chunks)) if unicodedata.category(c) == "Cn"}:
            for i, chunk in enumerate(chunks):
                if not unsure.isdisjoint(chunk):
                    split[i] = [chunk[a:b] for _, (a, b) in self._library_split.pre_tokenize_str(chunk)]
        words = list(set(chain.from_iterable(split)))
        if words:
            tokens = dict(zip(words, self.encode_words([word.encode() for word in words])))
            self._known.update((chunk, tokens[words[0]] if len(words) == 1 else
                                tuple(chain.from_iterable(map(tokens.__getitem__, words))))
                               for chunk, words in zip(chunks, split))
            self._held += sum(map(len, chunks))

    def encode(self, texts: Iterable[str | None]) -> list[list[int]]:
        """The ids of every text; null counts as empty."""
        if self._held > KNOWN_CHARACTERS:
            before = self._known
            self._forget()
            self._before = before
        texts = [self.chunks(text or "") for text in texts]
        new = set(chain.from_iterable(texts)) - self._known.keys()
        again = new & self._before.keys()
        self._known.update((chunk, self._before[chunk]) for chunk in again)
        self._held += sum(map(len, again))
        self._learn(list(new - again))
        return [list(chain.from_iterable(map(self._known.__getitem__, chunks))) for chunks in texts]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a list of ids. Ids without a token give nothing, broken characters U+FFFD."""
        return b"".join([self.bytes_of.get(i, b"") for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, loaded once in every Python process."""
    return BytePairCodec(path)


def encode_texts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per document: ``doc_id`` and ``ids``, the tokens of the whole text.

    ``vocabulary`` is the path of a byte-level vocabulary file on every machine, by default
    ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``. Special strings inside a text become their own ids;
    nothing is added. Null and empty texts have no ids. Repeated rows are encoded each, and other
    columns are ignored.
    """
    path = vocabulary or default_vocabulary()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in small_batches(batches, limit=1_000_000):
            ids = codec.encode(batch.column("text").to_pylist())
            offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
            flat = np.fromiter(chain.from_iterable(ids), dtype=np.int32, count=offsets[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                names=["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id, ids`` with the ``text`` that the ids stand for; null ids have a null text.

    Null entries and ids without a token are skipped. Other columns are ignored.
    """
    path = vocabulary or default_vocabulary()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [None if ids is None else codec.decode(ids.tolist())
                         for ids in part.column("ids").to_numpy(zero_copy_only=False)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, text string")
