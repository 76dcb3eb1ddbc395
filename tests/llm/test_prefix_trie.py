import hashlib
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import prefix_trie


def expected_nodes(conversations: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    """(depth, smallest member) of every node with its figures, from the conversations' beginnings themselves."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    found = {}
    for node, convs in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        childless = [n for n in subtree if not any(len(m) > len(n) and m[: len(n)] == n for m in members)]
        found[len(node), min(convs)] = (
            min(members[node[:-1]]) if node else None,
            len(convs),
            sum(len(n) == len(node) + 1 for n in subtree),
            len(childless),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
    return found


def nodes_of(trie: prefix_trie.ConversationTrie) -> dict[tuple, tuple]:
    empty = hashlib.sha256(b"").hexdigest()
    rows = trie.nodes.join(prefix_trie.joined_digests(trie.ends), "node", "left").collect()
    assert len({(r.depth, r.conv_id) for r in rows}) == len(rows)
    return {
        (r.depth, r.conv_id): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256 or empty)
        for r in rows
    }


@pytest.mark.parametrize("segment_turns, tree_turns", [(10_000, 200_000), (10_000, 1), (2, 7), (1, 1)])
def test_nodes_equal_comparing_all_beginnings(spark, segment_turns, tree_turns):
    pick = random.Random(segment_turns + tree_turns)
    # Invented turns: few different ones, so that many conversations begin alike.
    conversations = {
        c: [(pick.choice(["user", ""]), pick.choice(["a", "bcd", "é👩"])) for _ in range(pick.choice([0, 1, 2, 3, 6]))]
        for c in range(-5, 60)
    }
    conversations |= {c: [("user", "same")] * 9 for c in range(100, 140)}
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    pick.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    convs = spark.createDataFrame([(c,) for c in conversations] * 2, "conv_id long")
    trie = prefix_trie.conversation_trie(turns, convs, segment_turns, tree_turns)
    assert nodes_of(trie) == expected_nodes(conversations)


def test_places_over_partitions(spark):
    rows = [(1, t) for t in range(500)] + [(c, t) for c in range(2, 9) for t in range(3)] + [(20, t) for t in range(300)]
    random.Random(3).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long").withColumns({"role": F.lit(None).cast("string"), "text": F.lit("x")})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        placed = prefix_trie.place_turns(turns)
        assert placed.rdd.getNumPartitions() > 1
        assert all(r.place == r.turn and r.role == "" for r in placed.collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_odd_rows(spark):
    # Invented turns with nulls, ties and a repeated row.
    rows = [(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("node", F.lit("extra"))
    found = nodes_of(prefix_trie.conversation_trie(turns))
    assert found == expected_nodes({1: [("", ""), ("user", "a"), ("user", "a"), ("user", "b")]})
    none = prefix_trie.conversation_trie(turns.where("false"))
    assert none.nodes.count() == none.ends.count() == 0
    silent = prefix_trie.conversation_trie(turns.where("false"), turns.select("conv_id"))
    assert nodes_of(silent) == expected_nodes({1: []})
