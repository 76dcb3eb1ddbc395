import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import components, simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, near):
    label = list(range(len(values)))
    for _ in values:
        for i, x in enumerate(values):
            label[i] = min(label[j] for j, y in enumerate(values) if near(x, y))
    return label


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    base = [[rng.choice("alpha Beta gamma délta eps zeta eta".split()) for _ in range(120)] for _ in range(5)]
    texts = [None, "", " \t\n", "One", "one", "one two three", "x\x1cy z", "É é"]
    for words in base:
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "Words"])
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i + 10, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    expected = [plain_fingerprint(t) for t in texts]
    assert [rows[i + 10].fingerprint & simhash.ALL_BITS for i in range(len(texts))] == expected
    labels = plain_components(expected, lambda x, y: (x ^ y).bit_count() <= 4)
    assert [rows[i + 10].component_id for i in range(len(texts))] == [x + 10 for x in labels]

    kept = simhash.keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {x + 10 for x in labels}


@pytest.mark.parametrize("tree_size", [3, 1000])
def test_links_connect_random_clusters(spark, tree_size):
    rng = random.Random(8)
    values = set()
    for _ in range(12):
        center = rng.getrandbits(64)
        for _ in range(20):
            center ^= sum(1 << b for b in rng.sample(range(64), rng.choice([1, 3, 4, 5])))
            values.add(center)
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.near_links(frame, 4, tree_size)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    signed.sort()
    labels = plain_components(signed, lambda x, y: ((x ^ y) & simhash.ALL_BITS).bit_count() <= 4)
    assert [found.get(v, v) for v in signed] == [signed[i] for i in labels]


def test_components_of_a_long_chain_and_loops(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(5, 5), (70, 71), (71, 70), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(61)}, 70: 70, 71: 70}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.keep_first_of_groups(docs.withColumn("n", F.lit(1))).count() == 0
