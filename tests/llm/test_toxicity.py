import itertools
import random

import numpy as np
import pytest

from quarry.llm import toxicity

# Made up for the test: mild insults stand for toxic text.
CLEAN = "the river runs past an old stone house and the people there like to walk along it after work".split()
TELLING = ["grumblehead", "nitwitted", "scoundrel"]


def made_up(rng, toxic):
    words = [rng.choice(CLEAN) + rng.choice(["", "s", "ing"]) for _ in range(60)]
    for _ in range(4 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(TELLING))
    return " ".join(words)


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, i % 4 == 0), "x") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0)) for i in range(300)] + [(0, 1), (5, None), (None, 1), (10_000, 1)], "doc_id long, toxic int"
    )
    return docs, toxicity.train(docs, labels)


def test_held_out_accuracy(trained):
    docs, model = trained
    right = [(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in toxicity.score_toxicity(docs, model).collect() if r.doc_id >= 300]
    assert len(right) == 100 and np.mean(right) >= 0.97


def test_disguised_words_count_like_plain_ones(trained):
    _, model = trained
    plain = "they like the scoundrel and the scoundrel likes the grumblehead house"
    disguised = "they like the sc0undrel and the s.c.o.u.n.d.r.e.l likes the gruuumblehead house"
    assert abs(model.score(disguised) - model.score(plain)) < 0.05
    assert model.score(plain) > 0.5 > model.score("they like the house and the river")


def readings_of(word, cost):
    """All readings of a word, each with its least cost."""
    choices = []
    for before, sign in zip(" " + word, word):
        letters = toxicity.DISGUISES.get(sign, sign if sign.isalpha() else "")
        options = [(toxicity.DISGUISE_COST * (sign in toxicity.DISGUISES), letter) for letter in letters]
        if sign == before:
            options.append((toxicity.REPEAT_COST, ""))
        elif not letters:
            options.append((0.0, ""))
        elif sign in toxicity.DISGUISES:
            options.append((toxicity.DROP_COST, ""))
        choices.append(options)
    readings = {}
    for path in itertools.product(*choices):
        text = "".join(letter for _, letter in path)
        codes = [0, 0, *(ord(c) - 96 for c in text), 0]
        total = sum(c for c, _ in path) + sum(cost[a][b][c] for a, b, c in zip(codes, codes[1:], codes[2:]))
        readings[text] = min(total, readings.get(text, total))
    return readings


def test_disguised_words_are_read_at_least_cost(trained):
    _, model = trained
    rng = random.Random(5)
    for _ in range(300):
        word = "".join(rng.choice("aaeilost013457@$!|..") for _ in range(rng.randrange(1, 8)))
        readings = readings_of(word, model.restorer.cost)
        assert readings[model.restorer.read(word)] == pytest.approx(min(readings.values())), word


def test_stems_have_six_characters_in_any_script(trained):
    _, model = trained
    assert toxicity.stems_of("Набережная rivers riverside", model.restorer) == ["набере".encode(), b"rivers", b"rivers"]


def test_odd_rows_and_filter(spark, trained):
    _, model = trained
    texts = [None, "", "\n", "777 !!! @@@", "a" * 300_000, "1" * 5_000 + "a", "scoundrel " * 50, "scoundrel " * 50]
    docs = spark.createDataFrame([(None if i == 1 else i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(scores) == 8 and all(0 <= s <= 1 for s in scores.values())
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, None, 2, 3, 4, 5}


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(docs, toxicity.train(docs, none)).count() == 1
    assert toxicity.score_toxicity(docs.limit(0), toxicity.train(docs.limit(0), none)).count() == 0
