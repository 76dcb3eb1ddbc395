import itertools
import random

from quarry.llm import decontaminate as d


def test_seeds_hit_every_window_with_two_replaced_words():
    for replaced in itertools.combinations(range(d.WINDOW_WORDS), 2):
        assert any(
            not set(replaced) & {start + i for i in mask}
            for mask in d.SEEDS
            for start in range(d.WINDOW_WORDS - mask[-1])
        )


def test_masks_of_short_items_miss_all_replaced_words():
    for window in range(1, d.WINDOW_WORDS):
        for replaced in itertools.combinations(range(window), window // 5):
            assert any(mask and not set(replaced) & set(mask) for mask in d.masks_of(window))


def plain_leaks(texts, items, least_words=1):
    """(document, item) where some alignment has a window with enough equal words."""
    found = set()
    for (n, text), (m, item) in itertools.product(enumerate(texts), enumerate(items)):
        a, b = d.words_of(text or ""), d.words_of(item or "")
        window = min(13, len(b))
        if len(b) < least_words:
            continue
        for i, j in itertools.product(range(len(a) - window + 1), range(len(b) - window + 1)):
            equal = sum(x == y for x, y in zip(a[i : i + window], b[j : j + window]))
            if equal >= 0.8 * window:
                found.add((n, m))
                break
    return found


def test_leaks_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    words = "the of and to in is it on as by river stone cloud paper engine violet".split()
    items = [" ".join(rng.choices(words, k=k)) for k in (40, 30, *range(1, 14))] + ["", None]
    texts = [None, "", "the"]
    for _ in range(150):
        text = rng.choices(words, k=rng.randrange(60))
        passage = (rng.choice(items) or "").split()
        passage = passage[rng.randrange(3) :]
        for _ in range(rng.randrange(5)):
            if passage:
                passage[rng.randrange(len(passage))] = rng.choice(["other", "words"])
        at = rng.randrange(len(text) + 1)
        texts.append(", ".join(text[:at] + [w.upper() for w in passage] + text[at:]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    expected = plain_leaks(texts, items)
    # With small limits, nothing is broadcast.
    for limit in (0, 1_000_000):
        monkeypatch.setattr(d, "BROADCAST_SEEDS", limit)
        monkeypatch.setattr(d, "BROADCAST_TEXTS", limit)
        rows = d.find_leaks(docs, benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in rows} == expected
        for r in rows:
            assert 0 <= r.first_word <= r.first_word + r.n_words <= len(d.words_of(texts[r.doc_id]))
            assert r.n_equal >= 0.8 * min(13, r.n_words)
        kept = d.drop_leaking(docs, benchmark)
        assert kept.columns == docs.columns
        assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {n for n, _ in plain_leaks(texts, items, 5)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a text of five words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert d.find_leaks(docs, none).count() == 0
    assert d.drop_leaking(docs, none).count() == 1
    assert d.drop_leaking(docs.limit(0), none.union(spark.createDataFrame([(1, "a text of five words")]))).count() == 0
