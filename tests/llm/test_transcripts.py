import itertools
import random

import numpy as np
import pytest

from quarry.llm import transcripts

MARKS = {"user": ["User: ", "**Human:** ", "Q: ", "[user] "], "assistant": ["Assistant: ", "**AI:** ", "A: ", "[assistant] "], "system": ["System: "]}


def made_up(rng):
    """An invented chat: its text, each line's speaker, and its turns."""
    style, lines, speakers, turns = rng.randrange(4), [], [], []
    for role in ["system"] * (rng.random() < 0.2) + ["user", "assistant"] * rng.randrange(1, 5):
        words = "please tell me more about rivers and stones in winter".split()
        count = 1 if role != "assistant" else rng.randrange(2, 4)
        own = [" ".join(rng.choices(words, k=30 if role == "assistant" else 6)) + ("?" if role == "user" else ".") for _ in range(count)]
        turns.append((role, "\n".join(own)))
        mark = "" if rng.random() < 0.3 else MARKS[role][style % len(MARKS[role])]
        lines += [mark + own[0], *own[1:], ""]
        speakers += [role, *[None] * count]
    return "\n".join(lines), speakers, turns


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    return transcripts.learn(spark.createDataFrame([made_up(rng)[:2] for _ in range(300)] + [(None, None), ("a\nb", ["user"])], "text string, speakers array<string>"))


def test_held_out_turns_are_recovered(spark, model):
    rng = random.Random(2)
    chats = [made_up(rng) for _ in range(100)]
    frame = spark.createDataFrame([(i, c[0], 1) for i, c in enumerate(chats)], "conv_id long, text string, turns int")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in transcripts.parse_transcripts(frame, model).collect()}
    assert np.mean([found[i] == c[2] for i, c in enumerate(chats)]) >= 0.9


def test_viterbi_equals_brute_force(model):
    rng = random.Random(3)
    for _ in range(10):
        codes = [rng.randrange(transcripts.FEATURES) for _ in range(5)]

        def cost(path):
            steps = sum(model.following[a, b] for a, b in zip(path, path[1:]))
            return model.first[path[0]] + steps + sum(model.seen[s, c] for s, c in zip(path, codes))

        best = min(map(cost, itertools.product(range(transcripts.STATES), repeat=5)))
        assert cost(model.states(codes)) == pytest.approx(best)


def test_odd_texts(spark, model):
    frame = spark.createDataFrame([(None,), ("",), (" \n",), ("User: hi",), ("User: hi",), ("x\n" * 20_000,)], "text string")
    rows = transcripts.parse_transcripts(frame, model).collect()
    assert [r.rendered for r in rows[:5]] == ["", "", "", "<|user|>\nhi\n", "<|user|>\nhi\n"]
    assert transcripts.parse_transcripts(frame.limit(0), transcripts.learn(spark.createDataFrame([], "text string, speakers array<string>"))).count() == 0
