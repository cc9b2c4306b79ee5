"""Hash all words, shingles or n-grams of a batch of texts at once.

Texts stay in one flat array of symbols (UTF-8 bytes or code points) with offsets per text.
Karp-Rabin prefix sums give the 64-bit hash of any span in constant time, so nothing loops
over words in Python. Equal spans have equal hashes; different ones collide with a chance of
about 2^-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 2_000_000

_BYTES = np.arange(256, dtype=np.uint8)
#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WORD_BYTE = ~np.isin(_BYTES, np.array([0x20, *range(0x09, 0x0E)], dtype=np.uint8))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit integers)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64)
#: A random-looking value for each byte; A-Z count as a-z.
LOWER_BYTE = mix(_LOWERED + np.uint64(1))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    inverse = pow(BASE, -1, 1 << 64)
    up, down = np.full(n, BASE, dtype=np.uint64), np.full(n, inverse, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class SpanHasher:
    """Constant-time hashes of spans of ``values`` (one 64-bit value per symbol)."""

    def __init__(self, values: np.ndarray) -> None:
        up, self._down = _powers(max(20, int(len(values)).bit_length()))
        self._sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[:len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def spans(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``width`` items inside each text: starts, ends and offsets per text.

    A text with fewer items gives one run of all of them; one without items gives none.
    """
    sizes = np.diff(offsets)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    out = np.concatenate(([0], np.cumsum(counts)))
    starts = np.arange(out[-1]) + np.repeat(offsets[:-1] - out[:-1], counts)
    return starts, starts + np.repeat(np.minimum(sizes, width), counts), out


def texts_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def runs(member: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true symbols that stay inside one text: starts, ends, offsets per text."""
    first, last = np.empty_like(member), np.empty_like(member)
    if len(member):
        first[0] = last[-1] = True
        np.logical_not(member[:-1], out=first[1:])
        np.logical_not(member[1:], out=last[:-1])
        inner = offsets[(offsets > 0) & (offsets < len(member))]
        first[inner] = True
        last[inner - 1] = True
    starts = np.flatnonzero(member & first)
    return starts, np.flatnonzero(member & last) + 1, np.searchsorted(starts, offsets)


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a string column, A-Z lower-cased, and word offsets per text."""
    data, offsets = texts_of(column)
    starts, ends, words = runs(WORD_BYTE[data], offsets)
    return SpanHasher(LOWER_BYTE[data])(starts, ends), words


def small_batches(batches: Iterator[pa.RecordBatch], text: str = "text",
                  limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        _, offsets = texts_of(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
