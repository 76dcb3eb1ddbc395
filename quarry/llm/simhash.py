"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within ``max_bits`` of each other agree on at least two of
``max_bits + 2`` blocks of bits.  Distinct fingerprints are therefore dealt
into shards by every pair of blocks, and each shard is searched with a BK-tree,
whose children are keyed by their Hamming distance to the parent: only edges
within the radius of the query's own distance are followed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.arrow_text import text_steps, texts
from quarry.llm.components import connected_components
from quarry.session import reliable_checkpoint

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Fingerprints in one tree; a larger shard is searched as several trees.
TREE_SIZE = 50_000

LOWER_CASE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes; zero for a text without words."""
    words = text.encode().translate(LOWER_CASE).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], HASH_SEED) for a, b in zip(starts, ends[shingle_words - 1 :] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a long) of every row."""
    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])

    def hashed(batches):
        for step in text_steps(batches, "text"):
            values = np.array([fingerprint(t, shingle_words) for t in texts(step, "text")], np.uint64)
            yield pa.RecordBatch.from_arrays([step.column("doc_id"), pa.array(values.view(np.int64))], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(hashed, schema)


class BkTree:
    """Fingerprints searched by Hamming distance."""

    def __init__(self):
        self.root: int | None = None
        self.children: dict[int, dict[int, int]] = {}

    def add(self, value: int) -> None:
        self.children[value] = {}
        if self.root is None:
            self.root = value
            return
        node = self.root
        while True:
            distance = ((node ^ value) & ALL_BITS).bit_count()
            below = self.children[node].setdefault(distance, value)
            if below == value:
                return
            node = below

    def within(self, value: int, radius: int) -> Iterator[int]:
        stack = [] if self.root is None else [self.root]
        while stack:
            node = stack.pop()
            distance = ((node ^ value) & ALL_BITS).bit_count()
            if distance <= radius:
                yield node
            stack += [n for edge, n in self.children[node].items() if distance - radius <= edge <= distance + radius]


def shard_links(rows: Iterator[tuple[int, bool]], radius: int) -> Iterator[tuple[int, int]]:
    """Links that join what lies within the radius, without those between already joined fingerprints.

    ``rows`` are (fingerprint, belongs to the tree), the tree's own first.
    """
    tree, parent = BkTree(), {}

    def top(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for value, own in rows:
        tops = {}
        for found in tree.within(value, radius):
            tops.setdefault(top(found), found)
        for group, found in tops.items():
            if found != value:
                yield value, found
            parent[group] = min(tops)
        if own:
            tree.add(value)
            parent[value] = min(tops, default=value)


def _shards(max_bits: int) -> Column:
    """For each pair of blocks, its number and the fingerprint's bits in it."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    pairs = [int(np.uint64(x | y).astype(np.int64)) for x, y in itertools.combinations(masks, 2)]
    return F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
        for i, m in enumerate(pairs)
    ])


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, tree_size: int = TREE_SIZE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` bits, directly or through others."""
    keyed = distinct.select("fingerprint", F.explode(_shards(max_bits)).alias("shard")).select("fingerprint", "shard.*")
    shared = keyed.groupBy("pair", "bits").agg(F.count("*").alias("n")).where("n > 1")
    # A fingerprint belongs to one tree of its shard and is looked up in all of them.
    trees = F.ceil(F.col("n") / tree_size).cast("int")
    dealt = (
        keyed.join(shared, ["pair", "bits"])
        .withColumn("own_tree", F.pmod(F.xxhash64("fingerprint"), trees).cast("int"))
        .withColumn("tree", F.explode(F.sequence(F.lit(0), trees - 1)))
        .select("pair", "bits", "tree", (F.col("tree") == F.col("own_tree")).alias("own"), "fingerprint")
        .repartition("pair", "bits", "tree")
        .sortWithinPartitions("pair", "bits", "tree", F.desc("own"), "fingerprint")
    )

    def linked(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, shard in itertools.groupby(rows, key=lambda r: r[:3]):
            links = shard_links(((r[4], r[3]) for r in shard), max_bits)
            while some := list(itertools.islice(links, 100_000)):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*some)], names=["a", "b"])

    return dealt.mapInArrow(linked, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups documents whose fingerprints are linked at ``max_bits`` or fewer differing bits.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id,
    fingerprint (long) and component_id, the smallest doc_id in reach, for
    every row.  Texts without words, null ones included, have fingerprint zero
    and are linked like any other.  Repeated rows stay; rows with a null doc_id
    take part but never name a group.
    """
    hashed = reliable_checkpoint(fingerprints(docs, shingle_words))
    distinct = reliable_checkpoint(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(near_links(distinct, max_bits))
    grouped = distinct.join(components, distinct.fingerprint == components.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = reliable_checkpoint(grouped.join(first, "component").select("fingerprint", "component_id"))
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without those that have a near duplicate with a smaller doc_id in their group."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(
        docs.columns
    )
