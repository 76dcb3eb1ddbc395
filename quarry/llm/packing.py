"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut; all pieces are then combined so that
sequences come out full.  Which lengths go together depends only on how many
pieces of each length there are, a table of at most ``sequence_length`` rows.
The plan is made on that table, and each piece then looks up its place by its
rank among the pieces of its length.
"""

from __future__ import annotations

import functools
import re
import struct
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.arrow_text import text_steps
from quarry.session import reliable_checkpoint

SEQUENCE_LENGTH = 2048
# Id written after each document.
SEPARATOR_ID = 0
# Texts in each generation of ids that a Python worker remembers.
CACHED_WORDS = 60_000
# Text encoded in one step: the longer, the more words repeat in it.
STEP_BYTES = 8 << 20


# Texts of these characters alone, and how the tokenizer splits them once they are in lower case.
LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
LATIN_TEXT = re.compile(rf"[\t\n\r -~{LATIN_LETTERS}]*")
LATIN_PARTS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{LATIN_LETTERS}]+|[0-9]|[!-/:-@\[-`{{-~]+")
# The tokenizer's vocabulary writes each byte as one visible character:
# itself if it is visible in Latin-1, else the next one from U+0100 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in VISIBLE)}


class Remembered(dict):
    """Ids by text, found once.  Of two generations of ``CACHED_WORDS`` texts, the older goes when the newer is full."""

    def __init__(self, find: Callable[[str], bytes]):
        self.find = find
        self.older: dict[str, bytes] = {}

    def __missing__(self, text: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(text)
        if ids is None:
            ids = self.find(text)
        self[text] = ids
        return ids


class TextEncoder:
    """Token ids of whole texts.

    The tokenizer never joins characters across white space or between letters
    and marks, and most words repeat: each word is encoded once per step, from
    parts whose ids are remembered.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = _tokenizer(tokenizer_file)
        self.parts = Remembered(self._latin_part)

    def encode(self, texts: pa.Array) -> tuple[bytes, np.ndarray]:
        """The ids of all texts as little-endian 32-bit integers, and where each text's ids begin and end."""
        words = pc.split_pattern(pc.fill_null(texts, ""), " ")
        coded = words.flatten().dictionary_encode()
        ids = [self._word(word) for word in coded.dictionary.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
        by_word = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<u4"))
        taken = by_word.take(coded.indices)
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        return taken.flatten().to_numpy().tobytes(), np.asarray(taken.offsets)[bounds]

    def _word(self, word: str) -> bytes:
        if LATIN_TEXT.fullmatch(word) and "<|" not in word:  # "<|" may begin a special token
            return b"".join(map(self.parts.__getitem__, LATIN_PARTS.findall(word.lower())))
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _latin_part(self, part: str) -> bytes:
        visible = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return _packed([token.id for token in self.tokenizer.model.tokenize(visible)])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@functools.lru_cache(maxsize=1)
def _tokenizer(tokenizer_file: str):
    """Read once per Python worker.  What an encoder remembers goes with its partition."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def tokenized_pieces(
    docs: DataFrame, tokenizer_file: str, sequence_length: int = SEQUENCE_LENGTH, keep_ids: bool = False
) -> DataFrame:
    """Pieces of at most ``sequence_length`` ids of every document, each document followed by the separator.

    ``part`` and ``nth`` number the pieces of equal length within a Spark
    partition.  They hold only for one computation of the rows, so callers
    checkpoint the result before using them.
    """
    fields = "piece int, start long, length long, ids_crc32 long, part int, nth long" + ", input_ids binary" * keep_ids
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(fields).fields])

    def pieces(batches):
        encoder = TextEncoder(tokenizer_file)
        part, seen = TaskContext.get().partitionId(), np.zeros(sequence_length + 1, np.int64)
        end, width = _packed([SEPARATOR_ID]), 4 * sequence_length
        for step in text_steps(batches, "text", STEP_BYTES):
            rows, columns = [], [[] for _ in fields.split(", ")]
            all_ids, bounds = encoder.encode(step.column("text"))
            for row in range(step.num_rows):
                ids = all_ids[4 * bounds[row] : 4 * bounds[row + 1]] + end
                for piece, at in enumerate(range(0, len(ids), width)):
                    cut = ids[at : at + width]
                    length = len(cut) // 4
                    rows.append(row)
                    values = (piece, at // 4, length, zlib.crc32(cut), part, int(seen[length]), cut)
                    for column, value in zip(columns, values):
                        column.append(value)
                    seen[length] += 1
            out = [step.column("doc_id").take(pa.array(rows, pa.int32())), *columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t.type) for c, t in zip(out, _arrow_schema(schema))], names=schema.names
            )

    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


class Complements:
    """Finds one, two or three available lengths that add up to a gap exactly.

    Found combinations are indexed by their sum.  Counts only fall while a plan
    is made, so a sum without a combination stays without one.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.pairs: dict[int, tuple[int, ...] | None] = {}
        self.triples: dict[int, tuple[int, ...] | None] = {}

    def _free(self, lengths: tuple[int, ...]) -> bool:
        return all(self.counts[n] >= lengths.count(n) for n in lengths)

    def find(self, gap: int) -> tuple[int, ...] | None:
        if self.counts[gap]:
            return (gap,)
        return self._pair(gap) or self._triple(gap)

    def _pair(self, gap: int) -> tuple[int, ...] | None:
        known = self.pairs.get(gap, ())
        if known is None or known and self._free(known):
            return known
        low = np.arange(1, gap // 2 + 1)
        fits = (self.counts[low] > 0) & (self.counts[gap - low] > (low * 2 == gap))
        best = int(low[fits][0]) if fits.any() else 0
        self.pairs[gap] = (gap - best, best) if best else None
        return self.pairs[gap]

    def _triple(self, gap: int) -> tuple[int, ...] | None:
        known = self.triples.get(gap, ())
        if known is None or known and self._free(known):
            return known
        self.triples[gap] = None
        for first in np.flatnonzero(self.counts[: max(gap - 1, 1)])[::-1].tolist():
            self.counts[first] -= 1
            rest = self._fresh_pair(gap - first)
            self.counts[first] += 1
            if rest:
                self.triples[gap] = (first, *rest)
                break
        return self.triples[gap]

    def _fresh_pair(self, gap: int) -> tuple[int, ...] | None:
        """A pair while one piece is set aside; a failure then says nothing about later gaps."""
        known = self.pairs.get(gap, ())
        found = self._pair(gap)
        if found is None and known is not None:
            del self.pairs[gap]
        return found


def plan_sequences(counts: dict[int, int], sequence_length: int = SEQUENCE_LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence: (lengths in order, number of such sequences).

    Starting from the longest piece left, a gap is closed by an exact
    complement if there is one; otherwise the longest piece that fits goes in
    (best fit) and the rest of the gap is tried again.
    """
    free = np.zeros(sequence_length + 1, np.int64)
    for length, n in counts.items():
        free[length] = n
    complements, plan = Complements(free), []
    longest = sequence_length
    while True:
        while longest and not free[longest]:
            longest -= 1
        if not longest:
            return plan
        chosen, gap = [longest], sequence_length - longest
        free[longest] -= 1
        while gap:
            found = complements.find(gap)
            if not found:
                fitting = np.flatnonzero(free[: gap + 1])
                if not len(fitting):
                    break
                found = (int(fitting[-1]),)
            for length in found:
                free[length] -= 1
                gap -= length
            chosen += found
        for length in chosen:
            free[length] += 1
        times = min(int(free[n]) // chosen.count(n) for n in chosen)
        for length in chosen:
            free[length] -= times
        plan.append((tuple(chosen), times))


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, rank after the last, first sequence, offset) for each place in each planned combination."""
    used, sequence, slots = {}, 0, []
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            first = used.get(length, 0)
            used[length] = first + times
            slots.append((length, first, first + times, sequence, offset))
            offset += length
        sequence += times
    return slots


def pack_documents(
    docs: DataFrame, tokenizer_file: str, sequence_length: int = SEQUENCE_LENGTH, keep_ids: bool = False
) -> DataFrame:
    """Packs all documents into as few sequences of at most ``sequence_length`` ids as it can.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns a row per
    piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset, and
    with ``keep_ids`` the ids themselves as little-endian 32-bit integers.  A
    null or empty text is a piece that holds the separator alone.  Repeated
    rows are packed as often as they occur; an empty table gives no rows.
    """
    spark = docs.sparkSession
    # Ranks must stay the same for every later step, also when an executor is lost.
    pieces = reliable_checkpoint(tokenized_pieces(docs, tokenizer_file, sequence_length, keep_ids))
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = by_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rank_before"))
    counts = {r.length: r.n for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(
        _slots(plan_sequences(counts, sequence_length)),
        "length long, first_rank long, end_rank long, first_sequence long, offset long",
    )
    ranked = pieces.join(firsts, ["part", "length"]).withColumn("rank", F.col("rank_before") + F.col("nth"))
    # One row per length and combination: its size depends on the sequence length, not on the corpus.
    placed = ranked.join(
        F.broadcast(slots.withColumnRenamed("length", "slot_length")),
        (F.col("length") == F.col("slot_length")) & F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1),
    )
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
        *["input_ids"] * keep_ids,
    )
