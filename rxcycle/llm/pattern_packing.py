"""Pack documents into as few fixed-length sequences as possible.

The plan is made from the histogram of piece lengths alone, so its cost doesn't grow with the
corpus. Patterns of two or three lengths that fill a sequence exactly get repeat counts by
non-negative least squares against the histogram; the counts are rounded down, and best-fit
decreasing packs what the patterns leave over. Spark then ranks the pieces of each length and
looks up the place of each rank in the plan.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxcycle.llm.byte_pairs import default_vocabulary
from rxcycle.llm.capacity import CapacityTree
from rxcycle.llm.hashing import small_batches
from rxcycle.llm.tokens import document_ids, piece_bounds
from rxcycle.workspace import checkpoint_root

#: Pieces of one length are ranked in parts, each made for about this many pieces of the whole corpus.
PART_PIECES = 1_000_000


@dataclass
class Plan:
    """Runs of places: ``repeats`` pieces of one length side by side in consecutive sequences."""

    lengths: list[int] = field(default_factory=list)
    ranks: list[int] = field(default_factory=list)
    repeats: list[int] = field(default_factory=list)
    sequences: list[int] = field(default_factory=list)
    offsets: list[int] = field(default_factory=list)
    size: int = 0
    _next: dict[int, int] = field(default_factory=lambda: defaultdict(int))

    def add(self, content: tuple[tuple[int, int], ...], copies: int) -> None:
        """Append ``copies`` sequences that hold (length, repeats) side by side."""
        offset = 0
        for length, repeats in content:
            self.lengths.append(length)
            self.ranks.append(self._next[length])
            self.repeats.append(repeats)
            self.sequences.append(self.size)
            self.offsets.append(offset)
            self._next[length] += repeats * copies
            offset += length * repeats
        self.size += copies


def exact_patterns(histogram: np.ndarray, steps: int = 24) -> np.ndarray:
    """Triples of present lengths that sum to the capacity; a zero stands for no third piece.

    All pairs are listed. Of the triples, each first length gets about ``steps`` second ones,
    spread evenly, so that their number stays in proportion to the capacity.
    """
    capacity = len(histogram) - 1
    found = [np.stack([a := np.arange(capacity // 2, 0, -1), capacity - a, 0 * a], axis=1)]
    for a in range(1, capacity // 3 + 1):
        b = np.unique(np.linspace(a, (capacity - a) // 2, steps).astype(np.int64))
        found.append(np.stack([np.full(len(b), a), b, capacity - a - b], axis=1))
    patterns = np.concatenate(found)
    return patterns[((histogram[patterns] > 0) | (patterns == 0)).all(axis=1)]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative least squares: repeats per pattern that come closest to the histogram."""
    used = (patterns > 0).astype(np.float64)
    target = histogram.astype(np.float64)
    flat, n = patterns.ravel(), len(histogram)

    def lengths(x: np.ndarray) -> np.ndarray:
        return np.bincount(flat, (used * x[:, None]).ravel(), minlength=n)

    # The largest eigenvalue of the normal equations is at most the largest row sum.
    step = 1 / max((used * lengths(np.ones(len(patterns)))[patterns]).sum(axis=1).max(), 1)
    x = last = np.zeros(len(patterns))
    for i in range(rounds):
        ahead = x + i / (i + 3) * (x - last)
        slope = (used * (lengths(ahead) - target)[patterns]).sum(axis=1)
        last, x = x, np.maximum(ahead - step * slope, 0)
    return x


def pack_best_fit(histogram: np.ndarray, plan: Plan) -> None:
    """Best-fit decreasing over whole groups of equal lengths and equal open sequences."""
    capacity = len(histogram) - 1
    tree = CapacityTree(capacity)
    opened: dict[int, list[tuple[tuple[tuple[int, int], ...], int]]] = defaultdict(list)

    def put(free: int, content: tuple[tuple[int, int], ...], copies: int) -> None:
        if copies:
            opened[free].append((content, copies))
            tree.mark(free, True)

    for length in range(capacity, 0, -1):
        left = int(histogram[length])
        while left:
            free = tree.best(length)
            content: tuple[tuple[int, int], ...] = ()
            if free is None:
                free, copies = capacity, left
            else:
                content, copies = opened[free].pop()
                if not opened[free]:
                    tree.mark(free, False)
            # Every open sequence of this group takes as many pieces as fit, one group at a time.
            each = min(free // length, left)
            filled = min(copies, left // each)
            put(free - each * length, (*content, (length, each)), filled)
            left -= filled * each
            if content:
                put(free, content, copies - filled)
    for groups in opened.values():
        for content, copies in groups:
            plan.add(content, copies)


def make_plan(histogram: np.ndarray) -> Plan:
    """Places for ``histogram[n]`` pieces of each length n up to the capacity."""
    plan, left = Plan(), histogram.copy()
    patterns = exact_patterns(left)
    if len(patterns):
        repeats = np.floor(fit_repeats(patterns, left)).astype(np.int64)
        for at in np.argsort(-repeats, kind="stable"):
            if not repeats[at]:
                break
            lengths, each = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
            copies = int(min(repeats[at], (left[lengths] // each).min()))
            if copies:
                left[lengths] -= copies * each
                plan.add(tuple(zip(lengths.tolist(), each.tolist())), copies)
    pack_best_fit(left, plan)
    return plan


def token_pieces(documents: DataFrame, capacity: int, vocabulary: str | None) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``."""
    path = vocabulary or default_vocabulary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = []
            for at, text in enumerate(batch.column("text").to_pylist()):
                ids = np.array(document_ids(text, path), dtype="<u4")
                rows += [(at, k, start, size, zlib.crc32(ids[start:start + size].tobytes()))
                         for k, (start, size) in enumerate(piece_bounds(len(ids), capacity))]
            columns = np.array(rows, dtype=np.int64).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0])),
                 pa.array(columns[1].astype(np.int32)), *map(pa.array, columns[2:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, capacity: int = 2048,
                   vocabulary: str | None = None) -> DataFrame:
    """One row per piece with its place: ``sequence_id`` and ``offset`` added to the piece.

    A document's ids end with id 0. Only documents longer than ``capacity`` are cut; all their
    pieces are full but the first. Null and empty texts are one piece of one id. Repeated rows
    are packed each, other columns are ignored, and an empty table gives an empty result. The
    pieces (numbers only) are kept in the shared checkpoint folder, so texts are encoded once.
    """
    checkpoint_root(documents.sparkSession)
    pieces = token_pieces(documents, capacity, vocabulary).checkpoint()
    # Should all pieces have one length, a part still holds no more than that many.
    parts = max(64, pieces.count() // PART_PIECES)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = counts.select("length", "part", (F.sum("n").over(
        Window.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    plan = make_plan(histogram)
    lengths, ranks = np.array(plan.lengths, dtype=np.int64), np.array(plan.ranks, dtype=np.int64)
    order = np.lexsort((ranks, lengths))
    keys = (lengths << 48 | ranks)[order]
    table = np.array([plan.ranks, plan.repeats, plan.sequences, plan.offsets], dtype=np.int64)[:, order]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            first, repeats, sequence, offset = table[:, np.searchsorted(
                keys, length << 48 | rank, side="right") - 1]
            copy, slot = np.divmod(rank - first, np.maximum(repeats, 1))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(sequence + copy), pa.array(offset + slot * length)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (pieces.withColumn("local", F.row_number().over(within)).join(before, ["length", "part"])
              .withColumn("rank", F.col("before") + F.col("local") - 1))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
               "sequence_id long, offset long")
