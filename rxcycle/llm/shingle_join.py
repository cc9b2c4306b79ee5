"""Similarity join of documents on the Jaccard similarity of their five-word shingles.

1. Documents with equal shingle sets are joined by a hash of the set; one stands for all.
2. Min-hash keys put similar sets into common tiles. Two sets at the threshold share no tile with
   a chance of about 5e-11, which doesn't depend on the data.
3. Each set is first compared with the smallest member of its tiles. Tiles that still hold
   several components are then searched pair by pair in order of set size: bitmap signatures
   bound the overlap from above, and only pairs of different components that pass are looked at.
4. Pairs that pass are decided exactly by intersecting the sorted shingle arrays of both texts.

Once two documents are known to be connected, no other link between their components matters,
so a group of thousands of near copies costs about one exact comparison per member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcycle.llm.components import connected_components
from rxcycle.llm.hashing import SpanHasher, mix, small_batches, spans, words_of
from rxcycle.workspace import checkpoint_root

#: Keys per set and min-hashes per key: 0.8 ** 3 = 0.512, and 0.488 ** 33 = 5e-11.
KEYS, ROWS = 33, 3
#: Larger tiles are searched in blocks of this many sets.
TILE = 2048
FACTORS = mix(np.arange(1, KEYS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; null and blank texts have none."""
    words, offsets = words_of(column)
    starts, ends, bounds = spans(offsets, width)
    hashes = SpanHasher(words)(starts, ends)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield np.unique(hashes[a:b])


def signature(shingles: np.ndarray) -> bytes:
    """Parity bitmap of a set, two to four bits per shingle.

    Two bitmaps differ in at most as many bits as the sets differ in members. Halves of a bitmap
    combined by exclusive or are the bitmap of half the length.
    """
    size = max(64, 1 << int(2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def _features(documents: DataFrame, width: int) -> DataFrame:
    """Set size, two hashes of the whole set, tile keys and signature of every document."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = list(shingle_sets(batch.column("text"), width))
            sizes = np.array([len(s) for s in sets], dtype=np.int64)
            full = np.flatnonzero(sizes)
            members = np.concatenate([*sets, np.zeros(0, np.uint64)])
            firsts = (np.cumsum(sizes) - sizes)[full]
            keys = np.zeros((len(sets), KEYS), dtype=np.uint64)
            whole = np.zeros((2, len(sets)), dtype=np.uint64)
            if len(full):
                for k in range(KEYS):
                    for r in range(ROWS):
                        least = np.minimum.reduceat(members * FACTORS[k * ROWS + r], firsts)
                        keys[full, k] = mix(keys[full, k] + least + np.uint64(k))
                whole[0, full] = np.add.reduceat(mix(members), firsts)
                whole[1, full] = np.add.reduceat(mix(members ^ FACTORS[0]), firsts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *map(pa.array, whole.view(np.int64)),
                 pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                 pa.array([signature(s) if len(s) else b"" for s in sets], pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "keys", "bits"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles long, set_a long, set_b long, keys array<long>, bits binary")


def _differing_bits(a: bytes, b: bytes) -> int:
    """Bits in which two signatures differ, after folding the longer one."""
    x, y = np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64)
    while len(x) != len(y):
        if len(x) < len(y):
            x, y = y, x
        x = x[:len(x) // 2] ^ x[len(x) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _may_link(sizes: np.ndarray, differing: np.ndarray) -> np.ndarray:
    """Whether two sets of ``sizes`` together can reach the threshold.

    The overlap is at most (sizes - differing) / 2, and 0.8 similarity needs 4/9 of ``sizes``.
    """
    return 9 * differing <= sizes


def _promising(stars: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that the bitmap bound doesn't rule out; ``a`` keeps its closest ``b``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = zip(batch.column("bits_a").to_pylist(), batch.column("bits_b").to_pylist())
            differing = np.fromiter((_differing_bits(a, b) for a, b in bits), np.int64, batch.num_rows)
            good = _may_link(batch.column("sizes").to_numpy(), differing)
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(differing)],
                names=["a", "b", "differing"]).filter(pa.array(good))

    def side(name: str) -> DataFrame:
        return nodes.select(F.col("node").alias(name), F.col("n").alias(f"n_{name}"),
                            F.col("bits").alias(f"bits_{name}"))

    kind = nodes.schema["node"].dataType.simpleString()
    pairs = (stars.join(side("a"), "a").join(side("b"), "b")
             .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("sizes"), "bits_a", "bits_b"))
    return (pairs.mapInArrow(check, f"a {kind}, b {kind}, differing long").groupBy("a")
            .agg(F.min(F.struct("differing", "b")).alias("best")).select("a", F.col("best.b").alias("b")))


def _linked(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs ``a, b`` with ``linked``: the exact test on both sorted shingle arrays."""
    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.frombuffer(x, dtype=np.uint64) for x in batch.column(c).to_pylist()]
                     for c in ("set_a", "set_b")]
            linked = []
            for a, b in zip(*sides):
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= 80 * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays(
                [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_())],
                names=["a", "b", "linked"])

    kind = members.schema["node"].dataType.simpleString()
    full = (pairs.join(members.select(F.col("node").alias("a"), F.col("members").alias("set_a")), "a")
            .join(members.select(F.col("node").alias("b"), F.col("members").alias("set_b")), "b"))
    return full.select("a", "b", "set_a", "set_b").mapInArrow(
        intersect, f"a {kind}, b {kind}, linked boolean")


def spanning_pairs(low: np.ndarray, high: np.ndarray, forests: int) -> np.ndarray:
    """Which of the edges between ``low`` and ``high``, best first, lie in spanning forests.

    Takes the best spanning forest, then the best one of the edges left, ``forests`` times. A few
    forests hold the graph together like all its edges do, with fewer edges than nodes in each.
    """
    chosen = np.zeros(len(low), dtype=bool)
    for _ in range(forests):
        parent = np.arange(max(low.max(initial=-1), high.max(initial=-1)) + 1)
        edges = np.flatnonzero(~chosen)
        while len(edges := edges[parent[low[edges]] != parent[high[edges]]]):
            # Every group of nodes takes its best edge to another group.
            ends = np.stack([parent[low[edges]], parent[high[edges]]], axis=1).ravel()
            best = edges[np.unique(np.unique(ends, return_index=True)[1] // 2)]
            chosen[best] = True
            root = parent.tolist()
            for x, y in zip(low[best].tolist(), high[best].tolist()):
                while root[x] != x:
                    x = root[x]
                while root[y] != y:
                    y = root[y]
                root[max(x, y)] = min(x, y)
            parent = np.array(root)
            while (parent != parent[parent]).any():
                parent = parent[parent]
    return chosen


def tile_candidates(cells: pd.DataFrame, forests: int) -> pd.DataFrame:
    """Pairs that may connect the components in each cell, as far as the bitmaps tell.

    ``cells`` has ``key, cell, node, n, label, keys, bits, folded`` sorted by ``cell`` and ``n``,
    with bitmaps of one length. All pairs at one distance in that order are compared at once, for
    growing distances, until the size band ends. A pair counts only in the first tile that both
    sets share, and not where both bitmaps are ``folded``, since their full ones meet elsewhere.
    Of the pairs that pass, the closest ones that span the components of a cell are returned with
    its ``key``, ``forests`` times over; ``more`` tells that the cell has others left.
    """
    keys = np.stack(cells["keys"].to_list())
    key, folded = cells["key"].to_numpy(), cells["folded"].to_numpy()
    bits = np.frombuffer(b"".join(cells["bits"]), dtype=np.uint64).reshape(len(cells), -1)
    cell, size, label = (cells[c].to_numpy() for c in ("cell", "n", "label"))
    found, at, apart = [], np.arange(len(cells)), 0
    while len(at):
        apart += 1
        at = at[at + apart < len(cells)]
        other = at + apart
        near = (cell[at] == cell[other]) & (5 * size[at] >= 4 * size[other])
        at, other = at[near], other[near]
        new = (label[at] != label[other]) & ~(folded[at] & folded[other])
        a, b = at[new], other[new]
        differing = np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64)
        good = _may_link(size[a] + size[b], differing)
        a, b, differing = a[good], b[good], differing[good]
        if len(a):
            first = keys[a, (keys[a] == keys[b]).argmax(axis=1)] == key[a]
            found.append(np.stack([a[first], b[first], differing[first]]))
    a, b, differing = np.concatenate([np.zeros((3, 0), np.int64), *found], axis=1)
    order = np.lexsort((b, a, differing / np.maximum(size[a] + size[b], 1)))
    a, b = a[order], b[order]
    group = cells.groupby(["cell", "label"]).ngroup().to_numpy()
    chosen = spanning_pairs(group[a], group[b], forests)
    more = np.isin(cell[a], cell[a[~chosen]])
    a, b, more = a[chosen], b[chosen], more[chosen]
    node = cells["node"].to_numpy()
    return pd.DataFrame({"key": key[a], "a": np.maximum(node[a], node[b]),
                         "b": np.minimum(node[a], node[b]), "more": more})


def _search_tiles(tiles: DataFrame, nodes: DataFrame, labels: DataFrame, forests: int) -> DataFrame:
    """Candidates ``key, a, b, more`` from all tiles whose members are in several components."""
    rows = (tiles.join(labels, "node", "left")
            .withColumn("label", F.coalesce("component", "node")).drop("component"))
    mixed = (rows.groupBy("key").agg(F.min("label").alias("home"), F.max("label").alias("_last"),
                                     F.count("*").alias("n_rows"))
             .where("home < _last").drop("_last"))
    rows = rows.select("key", "node", "label").join(mixed, "key").join(nodes, "node")
    # A large tile is split into columns of all its members and rows of those outside the home
    # component; every row block meets every column block in a cell of its own.
    blocks = F.ceil(F.col("n_rows") / TILE).cast("int")
    spot = F.pmod(F.xxhash64("node"), blocks.cast("long")).cast("int")
    every = F.sequence(F.lit(0), blocks - 1)
    across = F.transform(every, lambda i: F.struct(i.alias("i"), spot.alias("j")))
    down = F.when(F.col("label") != F.col("home"),
                  F.transform(every, lambda j: F.struct(spot.alias("i"), j.alias("j"))))
    place = F.when(blocks == 1, F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))).otherwise(
        F.array_union(across, F.coalesce(down, F.array().cast("array<struct<i:int,j:int>>"))))
    # Sets of neighbouring size bands meet in the lower band, with the longer bitmap folded.
    width = F.octet_length("bits")
    widths = F.when((width > 8) & (F.col("n") * 64 <= width * 8 * 20), F.array(width, width / 2)).otherwise(
        F.array(width))
    placed = (rows.withColumn("place", F.explode(place)).withColumn("width", F.explode(widths).alias("width"))
              .select(F.col("width").cast("int"), F.xxhash64("key", "place").alias("cell"),
                      "key", "node", "n", "label", "keys", "bits"))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            last = (frame["cell"] == frame["cell"].iloc[-1]) & (frame["width"] == frame["width"].iloc[-1])
            held = frame[last]
            yield from by_width(frame[~last])
        if held is not None:
            yield from by_width(held)

    def by_width(frame: pd.DataFrame) -> Iterator[pd.DataFrame]:
        for width, cells in frame.groupby("width"):
            cells = cells.copy()
            long = cells["bits"].str.len() > width
            folded = [(lambda x: (x[:width // 8] ^ x[width // 8:]).tobytes())(np.frombuffer(b, np.uint64))
                      for b in cells.loc[long, "bits"]]
            cells.loc[long, "bits"] = folded
            yield tile_candidates(cells.assign(folded=long), forests)

    kind = nodes.schema["node"].dataType.simpleString()
    return (placed.repartition("width", "cell").sortWithinPartitions("width", "cell", "n")
            .mapInPandas(search, f"key long, a {kind}, b {kind}, more boolean"))


def shingle_components(documents: DataFrame, width: int = 5) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Two documents are linked when their sets of distinct ``width``-word shingles have a Jaccard
    similarity of at least 0.8; ``component_id`` is the smallest ``doc_id`` reachable by links,
    the document itself included. Words are split at white space, and A-Z count as a-z. A text of
    fewer words has one shingle, all its words; a null, empty or blank text has none and is
    linked with nothing. ``doc_id`` must be a whole number; rows that share one count as one
    document with several texts, and rows without one are returned with a null component unless
    another row has the same shingles. Other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    features = _features(documents, width).checkpoint()
    sets = (features.where("n_shingles > 0").groupBy("set_a", "set_b")
            .agg(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n_shingles", "keys", "bits")))
                 .alias("first")))
    nodes = sets.where("first is not null").select(
        F.col("first.doc_id").alias("node"), F.col("first.n_shingles").alias("n"), "first.keys", "first.bits")
    nodes = nodes.checkpoint()
    # Below four shingles only equal sets reach the threshold; four of five are just enough.
    keyed = nodes.where("n > 3").select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("_n"), F.min("node").alias("pivot")).where("_n > 1")
    tiles = keyed.join(shared.drop("_n"), "key").checkpoint()

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [s.tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())],
                                             names=["node", "members"])

    kind = nodes.schema["node"].dataType.simpleString()
    members = (documents.select(F.col("doc_id").alias("node"), "text")
               .join(tiles.select("node").distinct(), "node", "left_semi")
               .mapInArrow(arrays, f"node {kind}, members binary").checkpoint())
    stars = tiles.where("node <> pivot").select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    tried = _linked(_promising(stars, nodes), members).checkpoint()
    labels = connected_components(tried.where("linked")).checkpoint()
    tiles, forests = tiles.drop("pivot"), 16
    while True:
        candidates = _search_tiles(tiles, nodes, labels, forests).checkpoint()
        fresh = candidates.select("a", "b").distinct().join(tried, ["a", "b"], "left_anti")
        tested = _linked(fresh, members).checkpoint()
        tried, forests = tried.unionByName(tested), forests * 16
        if not tested.where("linked").isEmpty():
            labels = connected_components(tried.where("linked")).checkpoint()
        # In all other tiles, every pair of different components that may link has been tested.
        unfinished = candidates.where("more").select("key").distinct()
        if unfinished.isEmpty():
            break
        tiles = tiles.join(unfinished, "key", "left_semi")
    merged = features.join(
        sets.select("set_a", "set_b", F.col("first.doc_id").alias("node")), ["set_a", "set_b"], "left")
    return merged.join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id"))
        .otherwise(F.coalesce("component", "node")).alias("component_id"))
