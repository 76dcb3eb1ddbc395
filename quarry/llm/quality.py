"""Quality rules for documents: repetition, length, and distance from ordinary text.

Ordinary text of a language is known by its mix of characters and of common
words, counted over all documents of that language.  A document whose own
mixes are far from those of every language, by Jensen-Shannon distance, is not
prose.
"""

from __future__ import annotations

import collections
import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.arrow_text import text_steps, texts

LEAST_WORDS = 20
WINDOW_WORDS = 8
MOST_REPEATED_PERCENT = 30
# Shorter texts say too little about their mixes to be judged by them.
LEAST_WORDS_FOR_MIX = 50
MOST_CHARACTER_DISTANCE = 0.3
MOST_WORD_DISTANCE = 0.45
# So many of a language's most frequent words, of any length, are told apart; all others are counted together.
COMMON_WORDS = 40

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\x0c\r"
# Classes of UTF-8 bytes: small letters, capitals, digits, white space, marks of prose, other ASCII, non-ASCII.
CLASSES = np.array([
    6 if c > 127 else 0 if chr(c).islower() else 1 if chr(c).isupper() else 2 if chr(c).isdigit()
    else 3 if chr(c) in WHITE else 4 if chr(c) in ".,;:!?'\"()-" else 5
    for c in range(256)
], np.uint8)
FACTORS = np.random.default_rng(1).integers(1, 2**63, WINDOW_WORDS, dtype=np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found twice or more."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for offset, factor in enumerate(FACTORS):
        windows += codes[offset : offset + n] * factor
    _, place, count = np.unique(windows, return_inverse=True, return_counts=True)
    if len(count) == n:
        return 0
    starts = np.flatnonzero(count[place] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    np.add.at(edges, starts + WINDOW_WORDS, -1)
    return int((np.cumsum(edges) > 0).sum())


def character_mix(data: bytes) -> np.ndarray:
    return np.bincount(CLASSES[np.frombuffer(data, np.uint8)], minlength=7)


def distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, from 0 (same mix) to 1 (nothing in common)."""
    p, q = a / max(a.sum(), 1), b / max(b.sum(), 1)
    middle = (p + q) / 2

    def divergence(x: np.ndarray) -> float:
        some = x > 0
        return float((x[some] * np.log2(x[some] / middle[some])).sum())

    return max(0.0, (divergence(p) + divergence(q)) / 2) ** 0.5


@dataclasses.dataclass(frozen=True)
class Reference:
    """A language's mix of characters, and its common words with their counts; the last count is of all other words."""

    characters: np.ndarray
    words: dict[bytes, int]
    counts: np.ndarray

    def word_mix(self, words: list[bytes]) -> np.ndarray:
        found = collections.Counter(i for i in map(self.words.get, words) if i is not None)
        mix = np.zeros(len(self.words) + 1)
        for i, n in found.items():
            mix[i] = n
        mix[-1] = len(words) - mix.sum()
        return mix


def language_references(docs: DataFrame) -> list[Reference]:
    """Counts the mixes of every value of ``lang`` over all documents."""

    def counted(batches):
        found = collections.Counter()
        for step in text_steps(batches, "text"):
            for lang, text in zip(step.column("lang").to_pylist(), texts(step, "text")):
                data = text.encode()
                words = data.lower().split()
                found.update((lang, b"word", w) for w in words)
                found[lang, b"all words", b""] += len(words)
                for kind, n in enumerate(character_mix(data).tolist()):
                    found[lang, b"class", bytes([kind])] += n
            if len(found) > 200_000:
                yield _counts(found)
                found.clear()
        yield _counts(found)

    counts = docs.select("lang", "text").where("lang is not null").mapInArrow(
        counted, "lang string, kind binary, item binary, n long"
    ).groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang", "kind").orderBy(F.desc("n"), "item")
    ranked = counts.withColumn("rank", F.row_number().over(order))
    by_lang = collections.defaultdict(lambda: ([], np.zeros(7), [0]))
    for r in ranked.where(f"rank <= {COMMON_WORDS}").orderBy("lang", "kind", "rank").collect():
        words, characters, rest = by_lang[r.lang]
        if r.kind == b"class":
            characters[r.item[0]] = r.n
        elif r.kind == b"all words":
            rest[0] += r.n
        else:
            words.append((bytes(r.item), r.n))
            rest[0] -= r.n
    return [
        Reference(characters, {w: i for i, (w, _) in enumerate(words)}, np.array([*(n for _, n in words), rest[0]], float))
        for words, characters, rest in by_lang.values()
    ]


def _counts(found: collections.Counter) -> pa.RecordBatch:
    lang, kind, item = zip(*found) if found else ((), (), ())
    columns = [pa.array(lang, pa.string()), pa.array(kind, pa.binary()), pa.array(item, pa.binary()), pa.array(found.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "kind", "item", "n"])


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(text: str, references: list[Reference]) -> tuple[int, int, int, int, int, bool, bool]:
    """The measures of a text, whether it fails the fixed rules, and whether it is kept."""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeated = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
    kept = not failed
    if kept and references and len(words) >= LEAST_WORDS_FOR_MIX:
        mix, lower = character_mix(data), data.lower().split()
        kept = any(
            distance(mix, r.characters) <= MOST_CHARACTER_DISTANCE and distance(r.word_mix(lower), r.counts) <= MOST_WORD_DISTANCE
            for r in references
        )
    return (
        len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
        repeated, failed, kept,
    )


def judge_quality(docs: DataFrame, references: list[Reference]) -> DataFrame:
    """Measures and verdict for every row.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Words are runs
    without ASCII white space.  Returns doc_id, n_words, word_chars (code points
    in words), n_symbols, n_dup_lines (lines with a word that equal an earlier
    line), n_repeat_words (words in repeated windows of eight), base_failed
    (under 20 words, or over 30 % repeated) and kept.  Null and empty texts
    have no words and fail.
    """
    schema = T.StructType([
        docs.schema["doc_id"], *(T.StructField(n, T.LongType()) for n in MEASURES),
        *(T.StructField(n, T.BooleanType()) for n in ("base_failed", "kept")),
    ])

    def judged(batches):
        for step in text_steps(batches, "text"):
            columns = zip(*(measure(t, references) for t in texts(step, "text")))
            yield pa.RecordBatch.from_arrays([step.column("doc_id"), *map(pa.array, columns)], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(judged, schema)
