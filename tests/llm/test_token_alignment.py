import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import token_alignment


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


TEXTS = [
    "The cat sat on the mat. The cat sat.",
    "naïve café  with   spaces \n and\ttabs \n\n  indented",
    "trailing space ", " leading", "   ", "\n", "日本語のテキスト、混ぜる emoji 👩‍👩‍👧 é", "<|endoftext|> </s> <0x41>",
    "it's 12345.678 they'LL 　 wide space ", "\x00\x1f \x1f a", "x" * 3000, "wordy " * 2000, None, "",
    "The cat sat on the mat. The cat sat.",
    "piece mark ▁ stays a space",
]


def one_by_one(text: str | None, files) -> tuple[list[tuple[int, bytes]], list[tuple[int, bytes]]]:
    """Ids and bytes of a whole text's tokens on both sides, from the tokenizers themselves."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    byte_level, pieces = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    byte_level.encode_special_tokens = True
    encoded = byte_level.encode(" " + text, add_special_tokens=False)
    whole = (" " + text).encode()
    # Characters of a byte-level entry stand for one byte each, so their number places the token.
    a, at = [], 0
    for number, entry in zip(encoded.ids, encoded.tokens):
        a.append((number, whole[at : at + len(entry)]))
        at += len(entry)
    b = []
    for number in pieces.encode(text):
        piece = pieces.id_to_piece(number)
        b.append((number, bytes([int(piece[3:-1], 16)]) if pieces.is_byte(number) else piece.replace("▁", " ").encode()))
    return (a, b) if b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole else ([], [])


def spans(tokens):
    at = 0
    for number, token in tokens:
        yield number, at, at + len(token)
        at += len(token)


def expected_rows(files):
    told, counts = [], Counter()
    for text in TEXTS:
        a, b = map(list, map(spans, one_by_one(text, files))) if text else ([], [])
        links = [(x, y) for x, s, e in a for y, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [
            "|".join(",".join(str(n) for n, _, e in side if low < e <= high) for side in (a, b))
            for low, high in zip([0, *cuts], cuts)
        ]
        counts.update(links)
        told.append((len(a), len(b), len(groups), links, ";".join(groups)))
    most = defaultdict(int)
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [
        (a, b, g, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), text)
        for a, b, g, links, text in told
    ]


def test_alignment_equals_comparing_all_tokens(spark, files):
    rows = [(i, t, "ignored") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3)
    expected = expected_rows(files)
    assert any(r[0] == 0 and t for r, t in zip(expected, TEXTS)) and sum(r[0] > 0 for r in expected) > 10
    for block_bytes in (1, token_alignment.BLOCK_BYTES):
        found = token_alignment.score_links(token_alignment.align_tokens(docs, *files, block_bytes=block_bytes)).collect()
        got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found}
        assert len(found) == len(TEXTS)
        for number, row in enumerate(expected):
            assert got[number] == row, TEXTS[number]


def test_empty_tables(spark, files):
    docs = spark.createDataFrame([(1, None), (1, "")], "doc_id long, text string")
    found = token_alignment.score_links(token_alignment.align_tokens(docs, *files))
    assert [tuple(r) for r in found.select("doc_id", "n_a", "n_links", "groups", "n_best", "count_sum").collect()] == [
        (1, 0, 0, "", 0, 0)
    ] * 2
    assert token_alignment.score_links(token_alignment.align_tokens(docs.where(F.lit(False)), *files)).count() == 0
