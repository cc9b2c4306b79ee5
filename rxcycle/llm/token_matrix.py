"""Packed token-id matrices for training, made without moving any text between machines.

Every task encodes its documents and packs them by best-fit decreasing, a bounded buffer at a
time; a segment tree over the free space finds the fullest sequence that still takes a piece.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rxcycle.llm.byte_pairs import default_vocabulary
from rxcycle.llm.capacity import CapacityTree
from rxcycle.llm.hashing import small_batches
from rxcycle.llm.tokens import document_ids, load_encoding, piece_bounds


def best_fit_sequences(sizes: list[int], capacity: int) -> list[list[int]]:
    """Item numbers per sequence, packed by best-fit decreasing; ties keep their order."""
    tree, sequences = CapacityTree(capacity), []
    opened: dict[int, list[int]] = defaultdict(list)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        free = tree.best(sizes[item])
        if free is None:
            free, sequence = capacity, len(sequences)
            sequences.append([])
        else:
            sequence = opened[free].pop()
            if not opened[free]:
                tree.mark(free, False)
        sequences[sequence].append(item)
        free -= sizes[item]
        opened[free].append(sequence)
        tree.mark(free, True)
    return sequences


def token_matrix(documents: DataFrame, capacity: int = 2048, vocabulary: str | None = None,
                 buffer_tokens: int = 2_000_000) -> DataFrame:
    """One row per packed sequence of at most ``capacity`` ids.

    * ``sequence_id``: unique, not consecutive; it tells the task and the place in it.
    * ``ids``: the row of the id matrix, ``capacity`` little-endian unsigned 16-bit numbers;
      places after the last segment hold id 0.
    * ``cu_seqlens``: where each segment starts, and at last where the last one ends.
    * ``position_ids``: each id's position in its segment, stored like ``ids``; it restarts at
      0 with every segment, and counts on from 0 in the padding.
    * ``doc_ids`` and ``starts``: each segment's document and where in the document it begins.

    A document's ids end with id 0; a document longer than ``capacity`` is cut without loss.
    Null and empty texts are one segment of one id, and repeated rows are packed each. Other
    columns are ignored. Each task packs buffers of about ``buffer_tokens`` ids, so memory stays
    bounded and a lost task repeats only its own documents.
    """
    path = vocabulary or default_vocabulary()
    kind = documents.schema["doc_id"].dataType.simpleString()

    def emit(pieces: list[tuple[object, int, np.ndarray]], first: int) -> pa.RecordBatch:
        packed = best_fit_sequences([len(ids) for _, _, ids in pieces], capacity)
        matrix = np.zeros((len(packed), capacity), dtype="<u2")
        positions = np.zeros_like(matrix)
        ends, names, starts = [], [], []
        for row, items in enumerate(packed):
            bounds = np.concatenate(([0], np.cumsum([len(pieces[i][2]) for i in items])))
            matrix[row, :bounds[-1]] = np.concatenate([pieces[i][2] for i in items])
            restart = np.repeat(bounds, np.diff(np.append(bounds, capacity)))
            positions[row] = np.arange(capacity) - restart
            ends.append(bounds.astype(np.int32))
            names.append([pieces[i][0] for i in items])
            starts.append([pieces[i][1] for i in items])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(first, first + len(packed))),
             pa.array([row.tobytes() for row in matrix], pa.binary()),
             pa.array(ends, pa.list_(pa.int32())),
             pa.array([row.tobytes() for row in positions], pa.binary()),
             pa.array(names, pa.list_(id_type[0])), pa.array(starts, pa.list_(pa.int64()))],
            names=["sequence_id", "ids", "cu_seqlens", "position_ids", "doc_ids", "starts"])

    id_type: list[pa.DataType] = [pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if load_encoding(path).max_token_value > 0xFFFF:
            raise ValueError("the vocabulary has ids that need more than 16 bits")
        pieces, held, first = [], 0, TaskContext.get().partitionId() << 40
        for batch in small_batches(batches):
            id_type[0] = batch.column("doc_id").type
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array(document_ids(text, path), dtype="<u2")
                pieces += [(name, start, ids[start:start + size])
                           for start, size in piece_bounds(len(ids), capacity)]
                held += len(ids)
            if held >= buffer_tokens:
                yield (out := emit(pieces, first))
                pieces, held, first = [], 0, first + out.num_rows
        if pieces:
            yield emit(pieces, first)

    return documents.select("doc_id", "text").mapInArrow(
        pack, "sequence_id long, ids binary, cu_seqlens array<int>, position_ids binary, "
              f"doc_ids array<{kind}>, starts array<long>")
