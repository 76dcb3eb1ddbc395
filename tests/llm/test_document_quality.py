import collections
import random
import re

from quarry.llm import quality


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
        len(words) < 20 or 100 * len(covered) > 30 * len(words),
    )


def test_measures_equal_brute_force_and_prose_is_kept(spark):
    rng = random.Random(7)
    words = "the of and to in is it on river stone cloud paper engine violet, winter. Été x\x1cy a\xa0b <b> #1".split(" ")
    texts = [None, "", " \n\n", "word", "same words " * 300]
    texts += ["\n".join(" ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(rng.randrange(40))) for _ in range(150)]
    texts += [t + "\n" + t[:200] for t in texts[10:40]]
    junk = [" ".join(rng.choice(["{{%", "]==", "0x1F", "@@"]) + str(rng.random()) for _ in range(80)) for _ in range(5)]
    rows = [(i, t, "en" if i % 7 else None, "x") for i, t in enumerate(texts + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    for r in quality.judge_quality(docs, quality.language_references(docs)).collect():
        assert tuple(r)[1:7] == plain_measures(rows[r.doc_id][1] or "")
        assert r.kept == (not r.base_failed and r.doc_id < len(texts))


def test_common_words_of_any_length_are_counted_and_the_rest_together(spark):
    # Made-up text whose most frequent words are longer than a few bytes.
    text = "который " * 50 + "therefore " * 40 + " ".join(f"{w} {w}" for w in map("w{:03}".format, range(100)))
    docs = spark.createDataFrame([(1, text, "ru"), (2, "который", "ru"), (3, None, "ru")], "doc_id long, text string, lang string")
    reference, = quality.language_references(docs)
    assert list(reference.words)[:3] == ["который".encode(), b"therefore", b"w000"] and len(reference.words) == quality.COMMON_WORDS
    assert reference.counts.tolist() == [51, 40, *[2] * 38, 2 * 62]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality.judge_quality(docs, quality.language_references(docs)).count() == 0
