"""The tree of all common beginnings of conversations, with what each saves when it's processed once.

Conversations with the same turns are counted together, then sorted by their turns and cut into
shards, so that a beginning lies in neighbouring shards only. Each shard builds a ternary search tree.
Nodes on the way to a shard's first or last conversation may go on in the shards beside it; these few
are merged afterwards, in the same order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxcycle.operators.dimensions import sized_broadcast
from rxcycle.workspace import run_folder

#: Turns in the tree of one shard.
SHARD_TURNS = 200_000
#: A turn is known by 16 bytes of hash and 4 of word count.
TURN_BYTES = 20
WORD = r"[^\x20\x09-\x0D]+"
NOBODY = hashlib.sha256().hexdigest()
COUNTS = "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
PARTS = (f"shard long, place long, node binary, parent binary, words long, conv_id long, depth long, "
         f"parent_conv_id long, {COUNTS}")


class TernaryTree:
    """A ternary search tree over sequences of numbers; node 0 stands for the empty beginning.

    The children of a node form a binary tree of their own: ``first`` leads into it, ``low`` and
    ``high`` through it. A node always has a larger number than the one above it.
    """

    def __init__(self) -> None:
        self.key, self.up, self.depth = [-1], [0], [0]
        self.first, self.low, self.high = [0], [0], [0]

    def insert(self, sequence: list[int]) -> int:
        """The node of the whole sequence, made with all nodes before it where they are missing."""
        node = 0
        for key in sequence:
            links, spot = self.first, node
            while (at := links[spot]) and self.key[at] != key:
                links, spot = (self.low if key < self.key[at] else self.high), at
            if not at:
                at = links[spot] = len(self.key)
                self.key.append(key)
                self.up.append(node)
                self.depth.append(self.depth[node] + 1)
                for link in (self.first, self.low, self.high):
                    link.append(0)
            node = at
        return node

    def way(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        nodes = [node]
        while nodes[-1]:
            nodes.append(self.up[nodes[-1]])
        return nodes[::-1]


def medians_first(size: int) -> Iterator[int]:
    """0 to ``size`` - 1 so that the middle of every part comes before both halves."""
    parts = [(0, size)]
    while parts:
        low, high = parts.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            parts += [(middle + 1, high), (low, middle)]


@dataclass
class Ending:
    """Conversations that consist of the same turns."""

    path: bytes
    conv_id: int
    members: int = 0
    digest: hashlib._Hash = field(default_factory=hashlib.sha256)

    def add(self, members: int, names: str) -> None:
        self.digest.update(f"{',' if self.members else ''}{names}".encode())
        self.members += members


def shard_nodes(endings: list[Ending], shard: int) -> Iterator[tuple]:
    """Rows of ``PARTS`` for all nodes of one shard, whose endings are sorted.

    Border nodes have a ``node`` key, and their counts leave out what other border nodes hold.
    """
    turns = [[e.path[i:i + TURN_BYTES] for i in range(0, len(e.path), TURN_BYTES)] for e in endings]
    names = sorted({turn for path in turns for turn in path})
    number = {turn: i for i, turn in enumerate(names)}
    tree, at = TernaryTree(), [0] * len(endings)
    for i in medians_first(len(endings)):
        at[i] = tree.insert([number[turn] for turn in turns[i]])

    size = len(tree.key)
    members, children, leaves, saved = ([0] * size for _ in range(4))
    smallest, ends = [None] * size, [NOBODY] * size
    for node, ending in zip(at, endings):
        members[node], smallest[node], ends[node] = ending.members, ending.conv_id, ending.digest.hexdigest()
    words = [0, *(int.from_bytes(names[key][16:]) for key in tree.key[1:])]
    border: dict[int, tuple[int, bytes]] = {}
    for node in (at[0], at[-1]):
        digest = hashlib.md5()
        for step in tree.way(node):
            digest.update(names[tree.key[step]] if step else b"")
            border.setdefault(step, (len(border), digest.digest()))
    # Everything below a node has a larger number.
    for node in range(size - 1, -1, -1):
        up = tree.up[node]
        if node:
            members[up] += members[node]
            smallest[up] = smallest[node] if smallest[up] is None else min(smallest[up], smallest[node])
        if node not in border:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * words[node]
            children[up] += 1
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    for node, up in enumerate(tree.up):
        place, key = border.get(node, (None, None))
        above = border[up][1] if node and up in border else None
        yield (shard, place, key, above, words[node], smallest[node], tree.depth[node],
               None if up in border else smallest[up],
               members[node], children[node], leaves[node], saved[node], ends[node])


def merged_border(rows: Iterator[dict]) -> Iterator[dict]:
    """Border nodes of all shards, in order, with those of equal key made one and all counts complete."""
    way: list[dict] = []

    def close(depth: int) -> Iterator[dict]:
        while len(way) > depth:
            node = way.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
            if way:
                way[-1]["n_children"] += 1
                way[-1]["n_leaves"] += node["n_leaves"]
                way[-1]["saved_tokens"] += node["saved_tokens"]
            yield node

    for row in rows:
        depth = row["depth"]
        if depth < len(way) and way[depth]["node"] == row["node"]:
            open_node = way[depth]
            for count in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                open_node[count] += row[count]
            open_node["conv_id"] = min(open_node["conv_id"], row["conv_id"])
            if row["ends_sha256"] != NOBODY:
                open_node["ends_sha256"] = row["ends_sha256"]
        else:
            yield from close(depth)
            way.append(row)
    yield from close(0)


def _batches(rows: Iterator, names: list[str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows (dicts or tuples) as record batches of bounded size."""
    held = []
    for row in rows:
        held.append(row if isinstance(row, dict) else dict(zip(names, row)))
        if len(held) == 10_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in ddl.split(", "))])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, the keys of its turns in order, joined; equal paths mean equal turns."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.concat(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")),
                   F.lpad(F.hex(F.regexp_count(text, F.lit(WORD))), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", key.alias("key")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    ordered = F.array_sort(F.collect_list("turn"))
    return (rows.where("conv_id is not null").groupBy("conv_id")
            .agg(F.unhex(F.array_join(ordered["key"], "")).alias("path")))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning (role and text of the first turns) of all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    ordered by ``turn``, null first; turns equal in it are put in a fixed order. A null role or text
    counts as empty, a row without ``conv_id`` doesn't count, and repeated rows are turns of their own.
    ``conversations`` may name conversations (``conv_id``) that have no turns. The empty beginning,
    which all share, has depth 0; without conversations the result is empty.

    * ``conv_id``: the smallest conversation that starts so; with ``depth`` it names the node.
    * ``parent_conv_id``: the same for the beginning that is one turn shorter.
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations that start so, next turns, and nodes
      without a next turn from here on.
    * ``saved_tokens``: words that needn't be processed again from here on when every turn is
      processed once.
    * ``ends_sha256``: SHA-256 of the ids of conversations that end here, ascending, joined by commas.

    A conversation's turns take 20 bytes each in one row; its text isn't moved. The merge of border
    nodes reads two ways through the tree for every 200,000 turns.
    """
    spark = turns.sparkSession
    # The ids of a large group of copies are joined in bounded parts.
    part = F.shiftright("conv_id", 16)
    groups = (conversation_paths(turns, conversations).groupBy("path", part.alias("part"))
              .agg(F.array_sort(F.collect_list("conv_id")).alias("ids"))
              .select("path", "part", F.col("ids")[0].alias("conv_id"), F.size("ids").cast("long").alias("members"),
                      F.array_join(F.col("ids").cast("array<string>"), ",").alias("names")))
    schema = _arrow_schema(PARTS)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes() -> Iterator[tuple]:
            shard, held, endings = TaskContext.get().partitionId() << 32, 0, []
            for batch in batches:
                for row in batch.to_pylist():
                    if not endings or endings[-1].path != row["path"]:
                        if held >= SHARD_TURNS:
                            yield from shard_nodes(endings, shard)
                            shard, held, endings = shard + 1, 0, []
                        endings.append(Ending(row["path"], row["conv_id"]))
                        held += 1 + len(row["path"]) // TURN_BYTES
                    endings[-1].add(row["members"], row["names"])
            if endings:
                yield from shard_nodes(endings, shard)

        yield from _batches(nodes(), schema.names, schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        yield from _batches(merged_border(rows), schema.names, schema)

    folder = run_folder(spark, "prefix-trie")
    (groups.repartitionByRange("path").sortWithinPartitions("path", "part")
     .drop("part").mapInArrow(grow, PARTS).write.parquet(f"{folder}/shards"))
    nodes = spark.read.parquet(f"{folder}/shards")
    (nodes.where("node is not null").repartition(1).sortWithinPartitions("shard", "place")
     .mapInArrow(merge, PARTS).write.parquet(f"{folder}/border"))
    border = spark.read.parquet(f"{folder}/border")

    result = ["conv_id", "depth", "parent_conv_id", *(c.split()[0] for c in COUNTS.split(", "))]
    everything = nodes.where("node is null").unionByName(border)
    above = sized_broadcast(border.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    below_border = (everything.where("parent is not null").join(above, "parent")
                    .withColumn("parent_conv_id", F.col("above")))
    return everything.where("parent is null").select(*result).unionByName(below_border.select(*result))
