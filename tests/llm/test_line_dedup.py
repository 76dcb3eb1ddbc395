import random

from quarry.llm import line_dedup


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or min(len(a), len(b)) < 16:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def plain_dedup(texts):
    earlier, result = [], {}
    for doc_id, text in sorted((k, t) for k, t in texts.items() if t is not None):
        kept = []
        for line in text.split("\n"):
            if line.strip():
                if not any(line == e or one_edit(line, e) for e in earlier):
                    kept.append(line)
                earlier.append(line)
            else:
                kept.append(line)
        result[doc_id] = "\n".join(kept)
    return result


def test_dedup_equals_brute_force(spark):
    rng = random.Random(6)
    lines = ["", " ", "}", "short", "shorT", "aaaaaaaaaaaaaaaaaaaa", "aaaaaaaaaaaaaaaaaaaaa", "😀 smile for a while 😀", "😀 smile for a while 😁"]
    for _ in range(12):
        line = "".join(rng.choices("abcé ", k=rng.randrange(15, 40)))
        lines.append(line)
        for _ in range(5):
            at = rng.randrange(len(line))
            line = rng.choice([line[:at] + line[at + 1 :], line[:at] + "x" + line[at + 1 :], line[:at] + "b" + line[at:]])
            lines.append(line)
    texts = {i: "\n".join(rng.choices(lines, k=rng.randrange(1, 7))) for i in range(60)} | {60: None, 61: "", 62: "\n\n", 63: "w" * 9_000, 64: "w" * 9_001}
    rows = [(t, i, "odd", [1]) for i, t in texts.items()]
    docs = spark.createDataFrame(rows + [(lines[8], None, "no id", None), rows[3]], "text string, doc_id long, line string, lines array<int>")
    result = line_dedup.drop_repeated_lines(docs)
    assert result.schema == docs.schema
    found = result.collect()
    assert len(found) == len(rows) + 2
    expected = plain_dedup(texts)
    for r in found:
        assert r.text == (lines[8] if r.doc_id is None else expected.get(r.doc_id))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(docs).count() == 0
