"""The trie of conversations that begin alike.

A node stands for the turns that some conversations have in common from the
first one on; its subtree tells how much text need not be processed again if
they are handled together.

Different conversations are sorted and dealt into ranges.  Each range becomes
ternary search trees, into which conversations go median first, so that they
are balanced.  Only nodes on the edge between two neighbouring trees lie in
both; what both say about them is added up.  Long conversations are cut into
segments at fixed places, and the tries of later segments hang below the nodes
where earlier ones end.
"""

from __future__ import annotations

import hashlib
import os.path
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import left_join_small
from quarry.session import reliable_checkpoint

# Turns of one conversation that are kept in one row.
SEGMENT_TURNS = 10_000
# Turns in one tree.
TREE_TURNS = 200_000
# Nodes that are sent to every task to look up parents; more are joined by shuffling.
BROADCAST_PARENTS = 200_000
# Characters that stand for one turn in a path, and for a node in its name.
CODE = 32
ROOT = ""


class ConversationTrie(NamedTuple):
    """``nodes``: node, depth, conv_id, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens.
    ``ends``: the node at which each conv_id ends."""

    nodes: DataFrame
    ends: DataFrame


def place_turns(turns: DataFrame) -> DataFrame:
    """The turns with their ``place`` in their conversation, from 0 on.

    Ordered by turn (null first), then role and text, in which null is empty.
    Turns without a conv_id are left out.  A conversation may reach over many
    partitions: each numbers its own turns, and the number of turns in earlier
    partitions, one per partition, is added.
    """
    order = ["conv_id", "turn", "role", "text"]
    filled = turns.where("conv_id is not null").select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in order[2:]])
    ranged = filled.repartitionByRange(*order).sortWithinPartitions(*order)

    def placed(batches):
        part, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, rows = batch.column("conv_id").to_numpy(), np.arange(batch.num_rows)
            starts = np.maximum.accumulate(np.where(np.diff(ids, prepend=ids[0]) != 0, rows, 0))
            places = rows - starts + np.where((starts == 0) & (ids[0] == last), seen, 0)
            last, seen = ids[-1], int(places[-1]) + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(places), pa.array(np.full(batch.num_rows, part, np.int32))],
                names=[*batch.schema.names, "place", "part"],
            )

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranged.schema)
    tagged = reliable_checkpoint(ranged.mapInArrow(placed, f"{types}, place long, part int"))
    edges = tagged.groupBy("part").agg(
        F.min("conv_id").alias("first"), F.max(F.struct("conv_id", F.col("place") + 1)).alias("last")
    )
    earlier, last, seen = {}, None, 0
    for row in edges.orderBy("part").collect():  # one row per partition
        earlier[row.part] = seen if row.first == last else 0
        seen = row.last[1] + (earlier[row.part] if row.first == row.last[0] else 0)
        last = row.last[0]
    added = F.lit(0).cast("long")
    if any(earlier.values()):
        numbers = F.array(*[F.lit(earlier.get(p, 0)) for p in range(max(earlier) + 1)]).cast("array<long>")
        firsts = tagged.groupBy("part").agg(F.min("conv_id").alias("first_id"))
        tagged = tagged.join(F.broadcast(firsts), "part")  # one row per partition
        added = F.when(F.col("conv_id") == F.col("first_id"), F.element_at(numbers, F.col("part") + 1)).otherwise(added)
    return tagged.select(*ranged.columns, (F.col("place") + added).alias("place"))


def _segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Conversations in segments: the codes of the turns one after another, and how long their texts are."""
    text = F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text")
    coded = place_turns(turns).select(
        "conv_id", F.floor(F.col("place") / segment_turns).cast("int").alias("segment"), "place",
        F.substr(F.sha2(text, 256), F.lit(1), F.lit(CODE)).alias("code"), F.char_length("text").alias("size"),
    )
    ordered = F.sort_array(F.collect_list(F.struct("place", "code", "size")))
    return coded.groupBy("conv_id", "segment").agg(ordered.alias("turns")).select(
        "conv_id", "segment", F.array_join("turns.code", "").alias("path"), F.col("turns.size").alias("sizes")
    )


def _child(node: str, code: str) -> str:
    return hashlib.blake2b((node + code).encode(), digest_size=CODE // 2).hexdigest()


def _codes(path: str) -> list[str]:
    return [path[i : i + CODE] for i in range(0, len(path), CODE)]


def _with_ends(segments: DataFrame) -> DataFrame:
    """The segments with the name of the ``node`` at which each ends, found from its ``start``."""

    def ended(batches):
        for batch in batches:
            nodes = []
            for node, path in zip(batch.column("start").to_pylist(), batch.column("path").to_pylist()):
                for code in _codes(path):
                    node = _child(node, code)
                nodes.append(node)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nodes, pa.string())], names=[*batch.schema.names, "node"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in segments.schema)
    return segments.mapInArrow(ended, f"{types}, node string")


class TernaryTree:
    """Sequences of numbers that share their beginnings.

    Each node has a smaller and a larger neighbour for the same place in a
    sequence (``low``, ``high``) and the first node of the next place
    (``down``).  ``up`` is the node of the place before.  Node 0 is the root.
    """

    def __init__(self):
        self.key, self.low, self.high, self.down, self.up, self.depth = [-1], [0], [0], [0], [0], [0]

    def _add(self, key: int, up: int) -> int:
        for column, value in zip((self.key, self.low, self.high, self.down, self.up), (key, 0, 0, 0, up)):
            column.append(value)
        self.depth.append(self.depth[up] + 1)
        return len(self.key) - 1

    def insert(self, sequence: list[int]) -> int:
        """The node at which the sequence ends."""
        up = 0
        for key in sequence:
            node = self.down[up]
            if not node:
                node = self.down[up] = self._add(key, up)
            while self.key[node] != key:
                side = self.low if key < self.key[node] else self.high
                if not side[node]:
                    side[node] = self._add(key, up)
                node = side[node]
            up = node
        return up

    def insert_balanced(self, sequences: list[list[int]]) -> list[int]:
        """Inserts sorted sequences, the middle one of each range first; the nodes at which they end."""
        ends, ranges = [0] * len(sequences), [(0, len(sequences))]
        while ranges:
            low, high = ranges.pop()
            if low < high:
                middle = (low + high) // 2
                ends[middle] = self.insert(sequences[middle])
                ranges += [(low, middle), (middle + 1, high)]
        return ends

    def path(self, node: int) -> Iterator[int]:
        """The node and all above it."""
        yield node
        while node:
            node = self.up[node]
            yield node


class _Sequence(NamedTuple):
    """Conversations that are equal from ``start`` on, and what hangs below their end."""

    start: str
    path: str
    sizes: list[int]
    conv_id: int
    n: int
    children: int
    leaves: int
    saved: int


NODE_FIELDS = (
    "start string, node string, parent string, depth int, conv_id long, parent_conv_id long,"
    " n_convs long, n_children long, n_leaves long, saved_tokens long, shared boolean"
)


def _common_turns(a: _Sequence, b: _Sequence) -> int:
    """How many turns both begin with, or -1 if they start from different nodes."""
    return len(os.path.commonprefix([a.path, b.path])) // CODE if a.start == b.start else -1


def _tree_nodes(rows: list[_Sequence], before: int, after: int) -> Iterator[tuple]:
    """The nodes of one tree.

    ``before`` and ``after`` say how many turns its first sequence has in common
    with the one before, and its last with the one behind it.  The nodes of
    those turns are shared, and belong to the first tree that has them.
    """
    codes = [_codes(row.path) for row in rows]
    names = sorted({code for path in codes for code in path})
    number = {code: i for i, code in enumerate(names)}
    tree = TernaryTree()
    ends = tree.insert_balanced([[number[code] for code in path] for path in codes])
    size_of = {code: size for path, row in zip(codes, rows) for code, size in zip(path, row.sizes)}
    count = len(tree.key)
    members, children, leaves, saved = ([0] * count for _ in range(4))
    smallest: list[int | None] = [None] * count
    for row, end in zip(rows, ends):
        members[end], smallest[end] = row.n, row.conv_id
        children[end], leaves[end], saved[end] = row.children, row.leaves, row.saved
    inner = {end for row, end in zip(rows, ends) if row.children}
    if after == tree.depth[ends[-1]]:  # the next sequence goes on from here
        inner.add(ends[-1])
    elsewhere = {n for n in tree.path(ends[0]) if tree.depth[n] <= before}
    shared = elsewhere | {n for n in tree.path(ends[-1]) if tree.depth[n] <= after}
    # Nodes come after the node above them, so going backwards every subtree is complete before it is added.
    for node in reversed(range(count)):
        own = node not in elsewhere
        if not tree.down[node] and node not in inner:
            leaves[node] += 1
        if node:
            up = tree.up[node]
            saved[node] += (members[node] - own) * size_of[names[tree.key[node]]]
            members[up] += members[node]
            smallest[up] = min(x for x in (smallest[up], smallest[node]) if x is not None)
            children[up] += own
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    name = [rows[0].start] * count
    for node in range(count):
        up = tree.up[node]
        if node:
            name[node] = _child(name[up], names[tree.key[node]])
        known = node and up and up not in shared
        yield (
            rows[0].start, name[node], name[up] if node else None, tree.depth[node], smallest[node],
            smallest[up] if known else None, members[node], children[node], leaves[node], saved[node],
            not node or node in shared,
        )


def _trees(rows: Iterator[_Sequence], before: int, after: int, tree_turns: int) -> Iterator[tuple]:
    """The nodes of sorted sequences, one bounded tree after another."""
    held: list[_Sequence] = []
    turns, row = 0, next(rows, None)
    while row is not None:
        following = next(rows, None)
        held.append(row)
        turns += len(row.sizes)
        if following is None or turns >= tree_turns or following.start != row.start:
            common = after if following is None else _common_turns(row, following)
            yield from _tree_nodes(held, before, common)
            held, turns, before = [], 0, common
        row = following


def _edges(sorted_rows: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition, how many turns its ends have in common with the partitions beside it."""
    of_part = sorted_rows.groupBy("part").agg(
        F.min(F.struct("start", "path")).alias("first"), F.max(F.struct("start", "path")).alias("last")
    )
    # One row per partition.
    beside = of_part.select("part", "first", F.lag("last").over(Window.orderBy("part")).alias("previous"))

    def compared(batches):
        for batch in batches:
            common = [
                -1 if b is None or a["start"] != b["start"] else len(os.path.commonprefix([a["path"], b["path"]])) // CODE
                for a, b in zip(batch.column("first").to_pylist(), batch.column("previous").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(common, pa.int32())], names=["part", "common"])

    found = sorted((r.part, r.common) for r in beside.mapInArrow(compared, "part int, common int").collect())
    following = [common for _, common in found[1:]] + [-1]
    return {part: (common, after) for (part, common), after in zip(found, following)}


def _level_nodes(sequences: DataFrame, tree_turns: int) -> DataFrame:
    """All nodes below the starts of the sequences, each once; ``depth`` counts from the start."""
    ranged = sequences.repartitionByRange("start", "path").sortWithinPartitions("start", "path")
    tagged = reliable_checkpoint(ranged.withColumn("part", F.spark_partition_id()))
    edges = _edges(tagged)

    def built(batches):
        part = None

        def rows() -> Iterator[_Sequence]:
            nonlocal part
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    part = row[-1]
                    yield _Sequence(*row[:-1])

        found = rows()
        first = next(found, None)
        if first is None:
            return
        nodes = _trees(_chained(first, found), *edges[part], tree_turns)
        while some := [row for _, row in zip(range(50_000), nodes)]:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], schema=schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(NODE_FIELDS))
    nodes = reliable_checkpoint(tagged.select(*_Sequence._fields, "part").mapInArrow(built, NODE_FIELDS))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.where("shared").groupBy("start", "node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent_conv_id").alias("parent_conv_id"), *sums, F.lit(True).alias("shared")
    )
    return reliable_checkpoint(nodes.where("not shared").unionByName(merged))


def _chained(first: _Sequence, rest: Iterator[_Sequence]) -> Iterator[_Sequence]:
    yield first
    yield from rest


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    segment_turns: int = SEGMENT_TURNS,
    tree_turns: int = TREE_TURNS,
) -> ConversationTrie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by turn, null first, then by role and text; a null role
    or text is empty.  ``conversations`` may name further conv_ids, which have
    no turns and end at the root.  Null conv_ids are ignored, repeated turns
    count as turns, other columns are ignored, and without conversations there
    are no nodes.

    A node is named by ``depth``, its number of turns, and ``conv_id``, the
    smallest of its ``n_convs`` members; ``parent_conv_id`` names the node above
    it.  ``n_leaves`` counts childless nodes in its subtree, itself included.
    ``saved_tokens`` is the text, in characters, that the subtree's members
    would repeat without sharing.
    """
    segments = reliable_checkpoint(_segments(turns, segment_turns))
    first = segments.where("segment = 0").drop("segment").withColumn("start", F.lit(ROOT))
    if conversations is not None:
        silent = conversations.where("conv_id is not null").select("conv_id").distinct().join(first, "conv_id", "left_anti")
        first = first.unionByName(
            silent.select("conv_id", F.lit("").alias("path"), F.array().cast("array<int>").alias("sizes"), F.lit(ROOT).alias("start"))
        )
    levels = [reliable_checkpoint(_with_ends(first))]
    for number in range(1, (segments.agg(F.max("segment")).first()[0] or 0) + 1):
        starts = levels[-1].select("conv_id", F.col("node").alias("start"))
        later = segments.where(F.col("segment") == number).drop("segment").join(starts, "conv_id")
        levels.append(reliable_checkpoint(_with_ends(later)))
    ends = [
        level if following is None else level.join(following, "conv_id", "left_anti")
        for level, following in zip(levels, [*levels[1:], None])
    ]
    found, below = [], None
    for number in reversed(range(len(levels))):
        alike = levels[number].groupBy("start", "path", "node").agg(
            F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n")
        )
        hanging = [F.lit(0).cast("long").alias(c) for c in ("children", "leaves", "saved")]
        if below is not None:
            alike = alike.join(below, "node", "left")
            hanging = [F.coalesce(c, F.lit(0)).alias(c) for c in ("children", "leaves", "saved")]
        nodes = _level_nodes(alike.select("start", "path", "sizes", "conv_id", "n", *hanging), tree_turns)
        below = nodes.where("depth = 0").select(
            "node", F.col("n_children").alias("children"), F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved")
        )
        # The node at which a segment starts is the one at which the segment before ends.
        below_start = nodes if number == 0 else nodes.where("depth > 0")
        found.append(below_start.withColumn("depth", F.col("depth") + number * segment_turns))
    nodes = found[0]
    for more in found[1:]:
        nodes = nodes.unionByName(more)
    return ConversationTrie(_with_parents(nodes, segment_turns), _union(ends).select("conv_id", "node"))


def _union(frames: list[DataFrame]) -> DataFrame:
    together = frames[0]
    for more in frames[1:]:
        together = together.unionByName(more)
    return together


def _with_parents(nodes: DataFrame, segment_turns: int) -> DataFrame:
    """Adds the smallest member of the parents that a tree could not know whole."""
    open_nodes = F.col("parent").isNotNull() & F.col("parent_conv_id").isNull()
    parents = nodes.where(F.col("shared") | (F.col("depth") % segment_turns == 0)).select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    columns = ["node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    filled = left_join_small(nodes.where(open_nodes).drop("parent_conv_id"), parents, "parent", max_rows=BROADCAST_PARENTS, salt_by=["node"])
    return nodes.where(~open_nodes).select(columns).unionByName(filled.select(columns))


def joined_digests(ends: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the conv_ids that end there, in ascending order and joined by commas.

    The numbers are put together range by range; one digest then reads them as a stream.
    """
    ranged = ends.repartitionByRange("node", "conv_id").withColumn("part", F.spark_partition_id())
    joined = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ranged.groupBy("node", "part").agg(joined.alias("piece"))

    def digested(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for name, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
                if name == node:
                    digest.update(b"," + piece.encode())
                    continue
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(piece.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    return pieces.repartition("node").sortWithinPartitions("node", "part").mapInArrow(digested, "node string, ends_sha256 string")
