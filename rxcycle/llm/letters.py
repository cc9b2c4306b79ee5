"""Code points of a batch of texts with their character classes."""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxcycle.llm.hashing import SpanHasher, mix, runs, texts_of

SPACE, LETTER, NUMBER, OTHER = range(4)
#: White space as Unicode defines it; the control characters 1C-1F are not part of it.
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
          0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _class_of(point: int) -> int:
    if point in SPACES:
        return SPACE
    return {"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(point))[0], OTHER)


@lru_cache(maxsize=1)
def _basic_plane() -> np.ndarray:
    return np.array([_class_of(point) for point in range(0x10000)], dtype=np.uint8)


def classes(points: np.ndarray) -> np.ndarray:
    """SPACE, LETTER, NUMBER or OTHER for every code point."""
    table = _basic_plane()
    out = table[np.minimum(points, 0xFFFF)]
    beyond = np.flatnonzero(points > 0xFFFF)
    if len(beyond):
        values, where = np.unique(points[beyond], return_inverse=True)
        out[beyond] = np.array([_class_of(int(v)) for v in values], dtype=np.uint8)[where]
    return out


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All code points of a string column and the offset of each text; null counts as empty."""
    data, offsets = texts_of(column)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    before = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return points, before[offsets]


class LetterWords:
    """The lower-cased runs of letters in a string column, with hashes of any part of them."""

    def __init__(self, column: pa.Array) -> None:
        lowered = pc.utf8_lower(column.cast(pa.large_string()).fill_null(""))
        points, offsets = code_points(lowered)
        self.starts, self.ends, self.offsets = runs(classes(points) == LETTER, offsets)
        self.hash = SpanHasher(mix(points.astype(np.uint64) + np.uint64(1)))
        self.texts = np.repeat(np.arange(len(column)), np.diff(self.offsets))
