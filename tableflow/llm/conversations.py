"""The prefix trie of conversations: which turns do many conversations begin with?

A node stands for one sequence of first turns, and its members are the conversations that
begin with it. Sorted by their turns, the members of a node lie side by side, so conversations
are cut into sorted shards. The splitters between the shards are known beforehand, and only a
node on the path to a splitter can have members in two shards. Those nodes, the skeleton, are
few and are sent to every task. Each shard finishes its other nodes by itself and hands in
partial counts for the skeleton, which are then added up.

Turns are told apart by 128 bits of their SHA-256, so no text is moved or sorted.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableflow.session import new_work_dir

# A turn in a path: 32 hexadecimal digits of its hash, then 8 of its text's length in bytes.
TURN = 40
# Splitters look at this many turns at most, which bounds the size of the skeleton.
SPLITTER_TURNS = 1024
SAMPLES_PER_SHARD = 30
IDS_PER_CHUNK = 4096

NODE = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)
# What a shard hands in: finished nodes (part is null; under names their parent if that is a
# skeleton node), partial counts of skeleton nodes, and chunks of the ids that end there.
_SHARD = NODE + ", part int, under int, ids string"


def turn_lists(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text) with its list of turns.

    Turns are ordered by number, null first; turns of one number by role and hash. A null role
    or text is empty. Rows without a conv_id take no part. A turn takes 40 bytes in its list.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    size = F.lower(F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role, F.concat(F.substring(digest, 1, 32), size).alias("key")).alias("at"),
    )
    lists = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("at"))
    return lists.select("conv_id", F.col("at.key").alias("turns"))


class Skeleton:
    """The trie of the splitter paths; node 0 is the root, and parents precede children."""

    def __init__(self, paths: Iterable[str]):
        self.numbers: dict[tuple[int, str], int] = {}
        self.parents, self.depths, self.sizes = [-1], [0], [0]
        for path in paths:
            at = 0
            for low in range(0, len(path), TURN):
                key = (at, path[low : low + TURN])
                if key not in self.numbers:
                    self.numbers[key] = len(self.parents)
                    self.parents.append(at)
                    self.depths.append(self.depths[at] + 1)
                    self.sizes.append(int(key[1][32:], 16))
                at = self.numbers[key]


class _Open:
    """A node whose members are still being read."""

    __slots__ = ("chunk", "depth", "first", "hash", "leaves", "n", "number", "saved", "size",
                 "waiting", "children")

    def __init__(self, depth: int, size: int, number: int | None):
        self.depth, self.size, self.number = depth, size, number
        self.first, self.hash = None, None
        self.n = self.children = self.leaves = self.saved = 0
        self.waiting: list[list] = []
        self.chunk: list[str] = []


class _Shard:
    """Reads conversations sorted by path and id and gives rows in the order of ``_SHARD``."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton = skeleton
        self.open = [_Open(0, 0, 0)]
        self.turns: list[str] = []
        self.path = ""
        self.rows: list[list] = []

    def read(self, path: str, conv_id: int) -> None:
        if path != self.path:
            turns = [path[i : i + TURN] for i in range(0, len(path), TURN)]
            same = 0
            for ours, theirs in zip(turns, self.turns, strict=False):
                if ours != theirs:
                    break
                same += 1
            while len(self.open) > same + 1:
                self.close()
            for turn in turns[same:]:
                above = self.open[-1].number
                number = None if above is None else self.skeleton.numbers.get((above, turn))
                self.open.append(_Open(len(self.open), int(turn[32:], 16), number))
            self.path, self.turns = path, turns
        node = self.open[-1]
        node.n += 1
        node.first = conv_id if node.first is None else min(node.first, conv_id)
        if node.number is not None:
            node.chunk.append(str(conv_id))
            if len(node.chunk) == IDS_PER_CHUNK:
                self.hand_in_ids(node)
        elif node.hash is None:
            node.hash = hashlib.sha256(str(conv_id).encode())
        else:
            node.hash.update(f",{conv_id}".encode())

    def hand_in_ids(self, node: _Open) -> None:
        ids = ",".join(node.chunk)
        self.rows.append([int(node.chunk[0]), *[None] * 7, node.number, None, ids])
        node.chunk = []

    def close(self) -> None:
        """Finish the deepest open node; one of the skeleton is handed in as partial counts."""
        node = self.open.pop()
        if node.number is not None:
            if node.chunk:
                self.hand_in_ids(node)
            if node.n:
                counts = [node.n, node.children, node.leaves, node.saved]
                self.rows.append([node.first, node.depth, None, *counts, None, node.number, None, None])
            return
        for row in node.waiting:
            row[2] = node.first
        self.rows += node.waiting
        leaves = node.leaves or 1
        saved = node.saved + (node.n - 1) * node.size
        ends = (node.hash or hashlib.sha256()).hexdigest()
        counts = [node.n, node.children, leaves, saved]
        row = [node.first, node.depth, None, *counts, ends, None, None, None]
        above = self.open[-1]
        above.n += node.n
        above.first = node.first if above.first is None else min(above.first, node.first)
        above.children += 1
        above.leaves += leaves
        above.saved += saved
        if above.number is None:
            above.waiting.append(row)
        else:
            row[9] = above.number
            self.rows.append(row)


def _shard_nodes(skeleton: Skeleton, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = _Shard(skeleton)

        def ready() -> pa.RecordBatch:
            columns = zip(*shard.rows, strict=True) if shard.rows else [[]] * len(schema)
            arrays = [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)]
            shard.rows = []
            return pa.RecordBatch.from_arrays(arrays, schema=schema)

        for batch in batches:
            paths, ids = batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()
            for path, conv_id in zip(paths, ids, strict=True):
                shard.read(path, conv_id)
            if len(shard.rows) > 10_000:
                yield ready()
        while shard.open:
            shard.close()
        yield ready()

    return run


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each part, whose chunks arrive one after the other."""
    part, state = None, None

    def ready() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([state.hexdigest()])], names=["part", "ends"]
        )

    for batch in batches:
        for number, ids in zip(*(batch.column(c).to_pylist() for c in ("part", "ids")), strict=True):
            if number == part:
                state.update(b",")
            else:
                if state is not None:
                    yield ready()
                part, state = number, hashlib.sha256()
            state.update(ids.encode())
    if state is not None:
        yield ready()


def _splitters(paths: DataFrame, shards: int) -> list[tuple[str, int]]:
    """Paths and ids that cut ``paths`` into about equal shards, from a sample of its rows."""
    share = min(1.0, SAMPLES_PER_SHARD * shards / max(1, paths.count()))
    begin = F.substring("path", 1, TURN * SPLITTER_TURNS)
    sample = paths if share == 1.0 else paths.sample(share, seed=1)
    rows = sorted((r[0], r[1]) for r in sample.select(begin, "conv_id").collect())
    return [rows[len(rows) * i // shards] for i in range(1, shards)] if rows else []


def _sum_skeleton(spark: SparkSession, skeleton: Skeleton, parts: DataFrame, ends: DataFrame) -> DataFrame:
    """The finished skeleton nodes, with their numbers as ``part``."""
    sums = parts.groupBy("part").agg(
        F.min("conv_id"), *(F.sum(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))
    )
    size = len(skeleton.parents)
    found = {r[0]: list(r[1:]) for r in sums.collect()}
    nodes = [found.get(i, [None, 0, 0, 0, 0]) for i in range(size)]
    for i in range(size - 1, -1, -1):
        node = nodes[i]
        node[3] = node[3] or 1
        node[4] += (node[1] - 1) * skeleton.sizes[i]
        if i:
            above = nodes[skeleton.parents[i]]
            above[0] = node[0] if above[0] is None else min(above[0], node[0])
            above[1] += node[1]
            above[2] += 1
            above[3] += node[3]
            above[4] += node[4]
    rows = [
        (i, node[0], skeleton.depths[i], nodes[skeleton.parents[i]][0] if i else None, *node[1:])
        for i, node in enumerate(nodes)
        if node[0] is not None
    ]
    names = [c.split()[0] for c in NODE.split(", ")]
    table = spark.createDataFrame(rows, "part int, " + NODE.rsplit(", ", 1)[0])
    digest = F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return table.join(ends, "part", "left").select("part", *names[:-1], digest)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """The nodes of the trie over ``paths``: conv_id and turns, as ``turn_lists`` gives them.

    One row per node: conv_id, its smallest member; depth; parent_conv_id, the parent's
    conv_id, null for the root; n_convs, its members; n_children; n_leaves, the nodes without
    children in its subtree, itself included; saved_tokens, the bytes that its subtree's turns
    take beyond their first copy; ends_sha256, a hash of the ascending, comma-joined ids of
    the members that have no further turn. A conversation without turns ends at the root. An
    empty table has no nodes. Each conv_id must stand once.

    Runs at once and keeps its tables in the session's work folder.
    """
    spark = paths.sparkSession
    work = new_work_dir(spark, "conversations")
    joined = F.array_join("turns", "").alias("path")
    paths.select("conv_id", joined).write.parquet(f"{work}/paths")
    paths = spark.read.parquet(f"{work}/paths")

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = _splitters(paths, shards)
    skeleton = Skeleton(dict.fromkeys(path for path, _ in splitters))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("path", "conv_id")), strict=True)
            shard = pa.array([bisect_right(splitters, row) for row in rows], pa.int32())
            yield pa.RecordBatch.from_arrays([shard, *batch.columns], names=["shard", "path", "conv_id"])

    placed = paths.select("path", "conv_id").mapInArrow(place, "shard int, path string, conv_id long")
    ordered = placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("path", "conv_id")
    schema = spark.createDataFrame([], _SHARD).toArrow().schema
    ordered.mapInArrow(_shard_nodes(skeleton, schema), _SHARD).write.parquet(f"{work}/nodes")
    nodes = spark.read.parquet(f"{work}/nodes")

    chunks = nodes.where("ids is not null").select("part", "conv_id", "ids")
    chunks = chunks.repartition("part").sortWithinPartitions("part", "conv_id")
    ends = chunks.drop("conv_id").mapInArrow(_hash_ids, "part int, ends string")
    parts = nodes.where("part is not null and ids is null")
    whole = _sum_skeleton(spark, skeleton, parts, ends)

    above = F.broadcast(whole.select(F.col("part").alias("under"), F.col("conv_id").alias("above")))
    names = [c.split()[0] for c in NODE.split(", ")]
    finished = nodes.where("part is null").join(above, "under", "left")
    finished = finished.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return finished.select(*names).unionByName(whole.select(*names))
