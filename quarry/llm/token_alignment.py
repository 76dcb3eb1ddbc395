"""Alignment of the tokens that two tokenizers cut the same texts into.

Both tokenizers cover a text's bytes from end to end, so their tokens are
intervals on one line.  Sorted by start, a group of tokens ends where the next
start reaches the largest end so far; within a group, tokens that overlap are
linked.  No token of either tokenizer reaches from a character into the space
after it.  Each different word is therefore tokenized and aligned once per
block of texts.

How often two ids are linked in the whole corpus tells which links are usual.
A block of texts keeps its links until those counts are known, and then looks
up only the pairs it has.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.arrow_text import text_steps
from quarry.session import run_folder

# Text of one block; its different words and links stay in memory.
BLOCK_BYTES = 8 << 20
# Words joined for one call of a tokenizer.
WORDS_A_CALL = 500
# What follows a space, up to the next space behind a character that is none.  A single last space stays with its word.
WORD = re.compile(r" ([^ ]*(?:(?<=\s) [^ ]*)*(?: \Z)?)")


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer file whose merges come in the order of their ids, as ranks of a faster encoder.

    Special tokens inside a text are ordinary text.
    """

    # How the tokenizer splits a text before it merges bytes.
    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: merges are not in the order of their ids")
        # The vocabulary writes each byte as one character: itself if visible in Latin-1, else the next from U+0100 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = (b for b in range(256) if b not in visible)
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {*merged, *(model["vocab"][c] for c in byte_of)} ^ {*model["vocab"].values()}
        ranks = {bytes(map(byte_of.get, t)): i for t, i in model["vocab"].items() if i not in special}
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.token_bytes[number] = token
        self.encoding = tiktoken.Encoding(path, pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> Iterator[list[int]]:
        """Ids of words with a space before each; one list may hold those of several words in a row."""
        joined = [""]
        for word in words:
            joined.append(word)
            # White space at the end would run into the next word.
            if len(joined) > WORDS_A_CALL or not word or word[-1].isspace():
                yield self.encoding.encode_ordinary(" ".join(joined))
                joined = [""]
        yield self.encoding.encode_ordinary(" ".join(joined))


class PieceTokenizer:
    """A SentencePiece model, which puts a space before each text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.token_bytes = [
            bytes([int(piece[3:-1], 16)]) if self.model.is_byte(number) else piece.replace("▁", " ").encode()
            for number in range(self.model.get_piece_size())
            for piece in [self.model.id_to_piece(number)]
        ]

    def encode(self, words: list[str]) -> Iterator[list[int]]:
        for first in range(0, len(words), WORDS_A_CALL):
            yield from self.model.encode(words[first : first + WORDS_A_CALL], num_threads=1)


@functools.lru_cache(maxsize=1)
def _tokenizers(tokenizer_a: str, tokenizer_b: str) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    """Read once per Python worker."""
    return ByteLevelTokenizer(tokenizer_a), PieceTokenizer(tokenizer_b)


def coalesce(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of intervals by start, and for each in that order the number of its group of touching ones."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), bool)
    breaks[1:] = starts[order][1:] >= reached[:-1]
    return order, np.cumsum(breaks) - 1


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of overlapping tokens, as positions in A and B.  Both cover the same line without gaps."""
    a_starts, b_starts = (np.concatenate([[0], e[:-1]]) for e in (a_ends, b_ends))
    first = np.searchsorted(b_ends, a_starts, side="right")
    count = np.searchsorted(b_starts, a_ends, side="left") - first
    a = np.repeat(np.arange(len(a_ends)), count)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)


def _between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


class WordAligner:
    """Aligned words of one block, by number of the word.

    ``figures`` holds per word: valid, A tokens, B tokens, groups, links.
    """

    def __init__(self, a: ByteLevelTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        self.sizes = [np.array([len(t) for t in side.token_bytes]) for side in (a, b)]
        self.number: dict[str, int] = {}
        self.figures = np.zeros((0, 5), np.int64)
        self.groups: list[pa.Array] = []
        self.pair_keys = np.zeros(0, np.int64)

    def add(self, words: list[str]) -> None:
        """Aligns new, different words."""
        if not words:
            return
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        whole = [b" " + w.encode() for w in words]
        valid = np.ones(len(words), bool)
        tokens = [np.array([i for ids in side.encode(words) for i in ids], np.int64) for side in (self.a, self.b)]
        for side, ids in zip((self.a, self.b), tokens):
            if b"".join(map(side.token_bytes.__getitem__, ids.tolist())) != b"".join(whole):
                valid &= [b"".join(side.token_bytes[i] for ids in side.encode([w]) for i in ids) == t for w, t in zip(words, whole)]
        if not valid.all():  # the words that both tokenizers keep as they are
            tokens = [
                np.array([i for ids in side.encode([w for w, v in zip(words, valid) if v]) for i in ids], np.int64)
                for side in (self.a, self.b)
            ]
        word_ends = np.cumsum([len(t) * v for t, v in zip(whole, valid.tolist())])
        a_ends, b_ends = (np.cumsum(size[ids]) for size, ids in zip(self.sizes, tokens))
        ends = np.concatenate([a_ends, b_ends])
        starts = ends - np.concatenate([size[ids] for size, ids in zip(self.sizes, tokens)])
        order, group = coalesce(starts, ends)
        side = order >= len(a_ends)
        # Within a group, A's tokens stand before B's, each side in the order of the text.
        told = np.lexsort((order, side, group))
        order, group, side = order[told], group[told], side[told]
        last = np.ones((2, len(order)), bool)
        last[0, :-1], last[1, :-1] = group[1:] != group[:-1], side[1:] != side[:-1]
        signs = pa.array([",", "|", ";"]).take(pa.array(np.where(last[0], 2, np.where(last[1], 1, 0))))
        ids = pa.array(np.concatenate(tokens)[order]).cast(pa.string())
        of_word = np.searchsorted(word_ends, starts[order], side="right")
        bounds = np.searchsorted(of_word, np.arange(len(words) + 1))
        written = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pc.binary_join_element_wise(ids, signs, ""))
        self.groups.append(pc.binary_join(written, ""))
        a, b = overlaps(a_ends, b_ends)
        keys = tokens[0][a] << 32 | tokens[1][b]
        link_bounds = np.searchsorted(np.searchsorted(word_ends, a_ends[a] - 1, side="right"), np.arange(len(words) + 1))
        self.pair_keys = np.concatenate([self.pair_keys, keys])
        figures = [valid, _between(~side, bounds), _between(side, bounds), _between(last[0], bounds), np.diff(link_bounds)]
        self.figures = np.concatenate([self.figures, np.stack(figures, axis=1).astype(np.int64)])

    def group_texts(self, numbers: np.ndarray) -> pa.Array:
        self.groups = [pa.concat_arrays(self.groups)]
        return self.groups[0].take(pa.array(numbers))


FIGURES = "n_a long, n_b long, n_groups long, n_links long"


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The aligned tokens of every document, and the links of every block of documents.

    ``tokenizer_a`` is a byte-level tokenizer file and ``tokenizer_b`` a
    SentencePiece model.  Takes ``doc_id`` and ``text``; other columns are
    ignored.  A document's row has its numbers of tokens, groups and links, and
    ``groups``, written like ``a1,a2|b1;a3|b2,b3`` with the ids of both sides.
    Texts that are null, empty, or not kept byte for byte by both tokenizers
    have no tokens.  ``pairs`` and ``times`` are the document's linked ids, as
    places in the list of its ``block``; the row of a block, in which
    ``is_block`` is true, holds that list itself and its numbers of links.
    Repeated rows stay; an empty table gives no rows.
    """
    fields = f"block long, is_block boolean, {FIGURES}, groups string, pairs array<int>, times array<int>, keys array<long>"
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(fields).fields])

    def aligned(batches):
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, tokenizers = to_arrow_schema(schema), _tokenizers(tokenizer_a, tokenizer_b)
        block = TaskContext.get().partitionId() << 32

        def rows(**columns) -> pa.RecordBatch:
            size = len(next(iter(columns.values())))
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in arrow],
                schema=arrow,
            )

        for steps in _blocks(text_steps(batches, "text"), block_bytes):
            words, links = WordAligner(*tokenizers), _BlockLinks()
            for step in steps:
                yield rows(doc_id=step.column("doc_id"), block=np.full(step.num_rows, block), **_align_step(words, links, step))
            keys, times = links.totals()
            yield rows(block=[block], is_block=[True], keys=[keys], times=[times])
            block += 1

    return docs.select("doc_id", "text").mapInArrow(aligned, schema)


def _blocks(steps: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[Iterator[pa.RecordBatch]]:
    """The steps in runs of about ``block_bytes``."""
    ahead = next(steps, None)

    def run() -> Iterator[pa.RecordBatch]:
        nonlocal ahead
        size = 0
        while ahead is not None and size < block_bytes:
            step, size = ahead, size + ahead.nbytes
            ahead = next(steps, None)
            yield step

    while ahead is not None:
        yield run()


class _BlockLinks:
    """The different pairs of linked ids in a block, numbered, with how often each occurs."""

    def __init__(self):
        self.place: dict[int, int] = {}
        self.of_link = np.zeros(0, np.int64)
        self.times = np.zeros(0, np.int64)

    def extend(self, keys: np.ndarray) -> None:
        """Numbers the pairs of links that have been added since the last call."""
        different, inverse = np.unique(keys[len(self.of_link) :], return_inverse=True)
        places = [self.place.setdefault(key, len(self.place)) for key in different.tolist()]
        self.of_link = np.concatenate([self.of_link, np.array(places, np.int64)[inverse]])
        self.times = np.concatenate([self.times, np.zeros(len(self.place) - len(self.times), np.int64)])

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        return np.fromiter(self.place, np.int64, len(self.place)), self.times


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def _split_words(column: pa.Array) -> pa.ListArray:
    """Each text's words; null and empty texts have none."""
    column = pc.fill_null(column, "")
    split = pc.split_pattern(column, " ")
    coded = split.flatten().dictionary_encode()
    # Behind white space, a space is part of the same word.
    joined = np.array([not w or w[-1].isspace() for w in coded.dictionary.to_pylist()], bool)[coded.indices.to_numpy()]
    by_hand = np.flatnonzero(_between(joined, np.asarray(split.offsets) - split.offsets[0].as_py()))
    if not len(by_hand):
        return split
    found = [WORD.findall(" " + t) if t else [] for t in column.take(pa.array(by_hand)).to_pylist()]
    order = np.arange(len(column))
    order[by_hand] = len(column) + np.arange(len(by_hand))
    return pa.concat_arrays([split, pa.array(found, split.type)]).take(pa.array(order))


def _align_step(words: WordAligner, links: _BlockLinks, step: pa.RecordBatch) -> dict[str, object]:
    """The columns of a step's documents."""
    split = _split_words(step.column("text"))
    coded = split.flatten().dictionary_encode()
    different = coded.dictionary.to_pylist()
    words.add([w for w in different if w not in words.number])
    links.extend(words.pair_keys)
    numbers = np.array([words.number[w] for w in different], np.int64)[coded.indices.to_numpy()]
    ends = np.asarray(split.offsets) - split.offsets[0].as_py()
    # A text with a word that a tokenizer changes has no tokens.
    kept = _between(words.figures[numbers, 0] == 0, ends) == 0
    numbers = numbers[np.repeat(kept, np.diff(ends))]
    ends = np.concatenate([[0], np.cumsum(np.diff(ends) * kept)])
    figures = {name.split()[0]: _between(words.figures[numbers, i + 1], ends) for i, name in enumerate(FIGURES.split(", "))}
    written = pa.array([""] * step.num_rows)
    if len(numbers):
        by_text = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.group_texts(numbers))
        written = pc.utf8_rtrim(pc.binary_join(by_text, ""), ";")
    count = words.figures[:, 4]
    first = np.cumsum(count) - count
    times = count[numbers]
    places = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times - first[numbers], times)
    of_text = np.repeat(np.arange(step.num_rows), figures["n_links"])
    pairs, occur = np.unique(of_text << 32 | links.of_link[places], return_counts=True)
    np.add.at(links.times, pairs & 0xFFFFFFFF, occur)
    bounds = np.searchsorted(pairs, np.arange(step.num_rows + 1) << 32)
    return {
        "is_block": np.zeros(step.num_rows, bool), **figures, "groups": written,
        "pairs": _lists(pairs & 0xFFFFFFFF, bounds), "times": _lists(occur, bounds),
    }


def score_links(aligned: DataFrame) -> DataFrame:
    """Every document of :func:`align_tokens` with what its links are worth in the whole corpus.

    A pair of ids counts as often as it is linked in all documents.  ``n_best``
    is the number of links whose pair counts most among those of its B id, ties
    included, and ``count_sum`` the sum of the counts of all links.  The rows
    are written to the shared checkpoint folder first, as blocks are numbered
    by the tasks that make them.
    """
    spark = aligned.sparkSession
    folder = run_folder(spark, "alignment")
    aligned.write.parquet(folder)
    rows = spark.read.parquet(folder)
    pairs = rows.where("is_block").select("block", F.posexplode(F.arrays_zip("keys", "times")).alias("place", "pair"))
    pairs = pairs.select("block", "place", F.col("pair.keys").alias("key"), F.col("pair.times").cast("long").alias("n"))
    counts = pairs.groupBy("key").agg(F.sum("n").alias("n"))
    b_id = F.col("key").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("most"))
    judged = counts.withColumn("b_id", b_id).join(highest, "b_id").select("key", "n", (F.col("n") == F.col("most")).alias("best"))
    found = pairs.select("block", "place", "key").join(judged, "key").select(F.col("block").alias("of_block"), "place", "n", "best")
    documents = rows.where("not is_block").drop("is_block", "keys")
    kept = [f for f in documents.schema.fields if f.name not in ("block", "pairs", "times")]
    schema = T.StructType([*kept, *T.StructType.fromDDL("n_best long, count_sum long").fields])

    def scored(documents: pa.Table, found: pa.Table) -> pa.Table:
        order = np.argsort(found.column("place").to_numpy())
        counts, best = (found.column(c).to_numpy()[order] for c in ("n", "best"))
        pairs, times = (documents.column(c).combine_chunks() for c in ("pairs", "times"))
        places, times, bounds = pairs.flatten().to_numpy(), times.flatten().to_numpy(), np.asarray(pairs.offsets)
        sums = [_between(times * values[places], bounds - bounds[0]) for values in (best, counts)]
        columns = [documents.column(f.name) for f in kept] + [pa.array(s, pa.int64()) for s in sums]
        return pa.table(columns, names=schema.names)

    return documents.groupBy("block").cogroup(found.groupBy("of_block")).applyInArrow(scored, schema)
