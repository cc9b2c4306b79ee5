"""Find benchmark items inside documents by greedy string tiling.

Shared five-word seeds, found by Karp-Rabin hashes, pick the candidates. For each document and
item the longest common passage is marked again and again, without overlaps, until none of five
words is left. The share of the item's words that the marked tiles cover tells contamination, so
an item whose sentences were reordered is caught too.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcycle.llm.hashing import SpanHasher, small_batches, spans, words_of

#: Benchmark text shipped to the tasks at once; a larger benchmark is matched block by block.
BLOCK_BYTES = 16_000_000
#: Pairs of equal seeds that are listed at once. A text with more of them repeats its words a lot.
MANY_PAIRS = 500_000


def greedy_tiles(matches: list[tuple[int, int, int]], shortest: int) -> list[tuple[int, int, int]]:
    """Non-overlapping tiles (item start, document start, length), longest first.

    ``matches`` are the maximal common passages. One that overlaps earlier tiles is cut down to
    its free parts and waits for its turn again.
    """
    queue = [(-size, i, j) for i, j, size in matches]
    heapq.heapify(queue)
    item, document, tiles = set(), set(), []
    while queue:
        size, i, j = heapq.heappop(queue)
        free = [k for k in range(-size) if i + k not in item and j + k not in document]
        if len(free) == -size:
            tiles.append((i, j, -size))
            item.update(range(i, i - size))
            document.update(range(j, j - size))
            continue
        cuts = [0, *(n for n in range(1, len(free)) if free[n] != free[n - 1] + 1), len(free)]
        for a, b in zip(cuts, cuts[1:]):
            if b - a >= shortest:
                heapq.heappush(queue, (a - b, i + free[a], j + free[a]))
    return tiles


def longest_first_tiles(item: np.ndarray, document: np.ndarray, shortest: int) -> list[int]:
    """The lengths of the tiles that :func:`greedy_tiles` marks, found without listing all passages.

    Takes the hashes of all words. Each tile is the longest free span that both sides have, by binary
    search over its length; of several, the first in the item and then in the document. Time and
    memory don't depend on how often words are repeated.
    """
    hashers, tiles = (SpanHasher(item), SpanHasher(document)), []
    free = [np.ones(len(side), dtype=bool) for side in (item, document)]
    longest = min(len(item), len(document))

    def common(size: int) -> tuple[int, int] | None:
        sides = []
        for span_hash, open_words in zip(hashers, free):
            taken = np.concatenate(([0], np.cumsum(~open_words)))
            starts = np.flatnonzero(taken[size:] == taken[:-size])
            sides.append((starts, span_hash(starts, starts + size)))
        (i, item_hashes), (j, hashes) = sides
        known = np.unique(item_hashes)
        if not len(known) or not len(hashes):
            return None
        met = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
        if not met.any():
            return None
        first = np.flatnonzero(np.isin(item_hashes, hashes[met]))[0]
        return int(i[first]), int(j[np.flatnonzero(hashes == item_hashes[first])[0]])

    while longest >= shortest and common(shortest):
        low, high = shortest, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle) else (low, middle - 1)
        for open_words, at in zip(free, common(low)):
            open_words[at:at + low] = False
        tiles.append(low)
        longest = low
    return tiles


class SeedIndex:
    """All word windows of a block of benchmark items, sorted by hash."""

    def __init__(self, texts: pa.Array, seed: int) -> None:
        self.words, self.offsets = words_of(texts)
        self.seed, self.sizes = seed, np.diff(self.offsets)
        starts, ends, per_item = spans(self.offsets, seed)
        item = np.repeat(np.arange(len(texts)), np.diff(per_item))
        whole = ends - starts == seed
        hashes = SpanHasher(self.words)(starts, ends)[whole]
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.item = hashes[order], item[whole][order]
        self.at = (starts - self.offsets[item])[whole][order]

    def covered(self, texts: pa.Array, least: float) -> np.ndarray:
        """Rows of text number, item number, covered words, tiles and longest tile.

        One column for every text that covers at least the share ``least`` of an item.
        """
        words, offsets = words_of(texts)
        starts, ends, per_text = spans(offsets, self.seed)
        hashes = SpanHasher(words)(starts, ends)
        low = np.searchsorted(self.hashes, hashes)
        hit = np.flatnonzero((low < len(self.hashes)) & (ends - starts == self.seed))
        hit = hit[self.hashes[low[hit]] == hashes[hit]]
        low, high = low[hit], np.searchsorted(self.hashes, hashes[hit], side="right")
        text = np.searchsorted(per_text, hit, side="right") - 1
        place = starts[hit] - offsets[text]
        pairs = np.bincount(text, high - low, minlength=len(texts)).astype(np.int64)

        found = []
        for t in np.flatnonzero(pairs > MANY_PAIRS):
            seeds = np.unique(low[text == t])
            ranges = zip(seeds, np.searchsorted(self.hashes, self.hashes[seeds], side="right"))
            for item in np.unique(np.concatenate([self.item[a:b] for a, b in ranges])):
                sizes = longest_first_tiles(self.words[self.offsets[item]:self.offsets[item + 1]],
                                            words[offsets[t]:offsets[t + 1]], self.seed)
                found.append((int(t), int(item), sizes))
        # The other texts are taken together as long as their pairs of seeds stay few.
        pairs[pairs > MANY_PAIRS] = -1
        group = np.where(pairs < 0, -1, np.cumsum(np.maximum(pairs, 0)) // max(MANY_PAIRS, 1))[text]
        for number in np.unique(group[group >= 0]):
            these = group == number
            found += self._tiles(text[these], place[these], low[these], high[these])
        rows = [(t, item, sum(sizes), len(sizes), max(sizes)) for t, item, sizes in found
                if sum(sizes) >= least * self.sizes[item]]
        return np.array(rows, dtype=np.int64).reshape(-1, 5).T

    def _tiles(self, text: np.ndarray, place: np.ndarray, low: np.ndarray,
               high: np.ndarray) -> list[tuple[int, int, list[int]]]:
        """Text, item and tile lengths, from the places of seeds in texts and their range in the index."""
        counts = high - low
        seed = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        text, j = np.repeat(text, counts), np.repeat(place, counts)
        item, i = self.item[seed], self.at[seed]
        # Seeds that follow each other on a diagonal form one maximal common passage.
        order = np.lexsort((i, j - i, item, text))
        text, item, i, j = text[order], item[order], i[order], j[order]
        follows = ((np.diff(text) == 0) & (np.diff(item) == 0) & (np.diff(i) == 1) & (np.diff(j) == 1))
        first = np.flatnonzero(np.concatenate(([True], ~follows)))
        size = np.diff(np.append(first, len(i))) + self.seed - 1
        pair = np.stack([text[first], item[first]], axis=1)
        bounds = [0, *(np.flatnonzero((np.diff(pair, axis=0) != 0).any(axis=1)) + 1), len(first)]
        passages = list(zip(i[first].tolist(), j[first].tolist(), size.tolist()))
        return [(*pair[a].tolist(), [tile[2] for tile in greedy_tiles(passages[a:b], self.seed)])
                for a, b in zip(bounds, bounds[1:])]


def _blocks(benchmark: DataFrame, seed: int) -> Iterator[tuple[SeedIndex, pa.Array]]:
    """The benchmark as indexes of bounded size, each with its item ids."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        yield SeedIndex(table["text"].combine_chunks(), seed), table["item_id"].combine_chunks()


def find_contamination(documents: DataFrame, benchmark: DataFrame, least: float = 0.6,
                       seed: int = 5) -> DataFrame:
    """Pairs ``doc_id, item_id`` whose tiles cover at least ``least`` of the item's words.

    Also returns the item's ``n_words``, ``n_covered``, ``coverage``, ``n_tiles`` and the
    ``longest`` tile. Words are split at white space and compared without the case of A-Z. Items
    and documents of fewer than ``seed`` words, null and empty ones included, match nothing.
    Repeated rows are reported each; other columns are ignored.
    """
    doc_kind, item_kind = (t.schema[c].dataType.simpleString()
                           for t, c in ((documents, "doc_id"), (benchmark, "item_id")))
    schema = (f"doc_id {doc_kind}, item_id {item_kind}, n_words int, n_covered int, "
              "coverage double, n_tiles int, longest int")

    def matched(index: SeedIndex, names: pa.Array) -> DataFrame:
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                text, item, covered, tiles, longest = index.covered(batch.column("text"), least)
                words = index.sizes[item]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(text)), names.take(pa.array(item)),
                     *(pa.array(x.astype(np.int32)) for x in (words, covered)), pa.array(covered / words),
                     *(pa.array(x.astype(np.int32)) for x in (tiles, longest))],
                    names=["doc_id", "item_id", "n_words", "n_covered", "coverage", "n_tiles", "longest"])

        return documents.select("doc_id", "text").mapInArrow(match, schema)

    found = [matched(index, names) for index, names in _blocks(benchmark, seed)]
    return reduce(DataFrame.unionByName, found or [documents.sparkSession.createDataFrame([], schema)])


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, least: float = 0.6,
                      seed: int = 5) -> DataFrame:
    """The rows of ``documents``, all columns kept, in which no benchmark item is found.

    The same rules as in ``find_contamination`` hold; rows are dropped where they are read.
    """
    def without(rows: DataFrame, index: SeedIndex) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[index.covered(batch.column("text"), least)[0]] = False
                yield batch.filter(pa.array(clean))

        return rows.mapInArrow(keep, documents.schema)

    return reduce(without, (index for index, _ in _blocks(benchmark, seed)), documents)
