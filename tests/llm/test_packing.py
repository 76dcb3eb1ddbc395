import collections
import os
import random
import zlib

import numpy as np
import pytest

from quarry.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def plain_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]


def test_every_id_is_packed_once_and_sequences_are_gapless(spark):
    rng = random.Random(5)
    words = ["the", "Straße,", "l'été", "don't", "a\tb", "x y", "3.14", "end.", "…", "<|endoftext|>", "ét́", "ΟΔΟΣ"]
    texts = [None, "", " ", "word " * 500, *(" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(80))]
    texts += ["I'll SAY: don't!! 'em 12,5 ÜBER_so$$$ l'Été...", "a<|startoftext|>b", "x\x85y\x1cz\x00"]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)] + [(3, texts[3], "extra")], "doc_id long, text string, length string")
    rows = packing.pack_documents(docs, TOKENIZER, 64, keep_ids=True).collect()
    expected = dict(enumerate(plain_ids(texts)))

    sequences = collections.defaultdict(list)
    for r in rows:
        ids = expected[r.doc_id][r.start : r.start + r.length]
        assert np.frombuffer(r.input_ids, "<u4").tolist() == ids
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        assert r.start == 64 * r.piece and (r.length == 64 or r.start + r.length == len(expected[r.doc_id]))
        sequences[r.sequence_id].append((r.offset, r.length))
    total = sum(map(len, expected.values())) + len(expected[3])
    assert sum(r.length for r in rows) == total
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= -(-total // 64) + 2


def best_fit_decreasing(counts, capacity):
    room = collections.Counter()
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            gap = min((g for g in room if g >= length and room[g]), default=None)
            if gap is not None:
                room[gap] -= 1
            room[(gap or capacity) - length] += 1
    return sum(room.values())


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_piece_and_beats_plain_best_fit(seed):
    rng = random.Random(seed)
    counts = {rng.randrange(1, 257): rng.randrange(1, 500) for _ in range(120)}
    plan = packing.plan_sequences(counts, 256)
    used = collections.Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 256 and times > 0
        for n in lengths:
            used[n] += times
    assert used == counts
    assert sum(t for _, t in plan) <= best_fit_decreasing(counts, 256)


def test_exact_complements_of_one_two_and_three_pieces():
    assert packing.plan_sequences({6: 2, 4: 2}, 10) == [((6, 4), 2)]
    assert packing.plan_sequences({6: 1, 3: 1, 1: 1}, 10) == [((6, 3, 1), 1)]
    assert packing.plan_sequences({5: 1, 2: 1, 1: 1, 3: 0}, 9) == [((5, 2, 1), 1)]
    assert packing.plan_sequences({7: 1, 1: 3}, 10) == [((7, 1, 1, 1), 1)]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, TOKENIZER).count() == 0
