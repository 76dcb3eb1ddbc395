"""Benchmark passages in training documents, found with spaced seeds.

A seed is a fixed mask over consecutive words that ignores some positions, so
that a passage is still found when words in it were replaced.  The hashes of
the benchmark's seeds are joined with those of the documents, and the words
around each hit are then compared one by one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.arrow_text import text_steps, texts
from quarry.session import reliable_checkpoint

# A stretch is this long at least, or as long as its item; one word in five may be replaced.
WINDOW_WORDS = 13
WORDS_PER_REPLACED = 5
# Word positions that are compared in such a stretch: one of the two masks fits somewhere in
# it, whichever two words were replaced.
SEEDS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7))
# Every stretch of 13 words around a hit begins at most 5 words before the mask.
AROUND = np.arange(-5, WINDOW_WORDS)
# Shorter items are common phrases: they are reported, but do not make a document a leak.
LEAST_WORDS = 5

# Bits of the summary of benchmark seeds that spares most document seeds the join.
SUMMARY_BITS = 1 << 25
# Benchmark seeds (200 bytes each) and leaking texts (16 bytes each) that are broadcast at most.
BROADCAST_SEEDS = 200_000
BROADCAST_TEXTS = 1_000_000

# ASCII other than letters and digits separates words.
BLANKED = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-case words without ASCII marks."""
    return text.lower().encode().translate(BLANKED).split()


def masks_of(window: int) -> tuple[tuple[int, ...], ...]:
    """Masks for stretches of so many words, one of which misses all words that may be replaced.

    The words of a short item are dealt into two groups more than may be
    replaced, and each mask leaves out as many groups as may be.
    """
    if window == WINDOW_WORDS:
        return SEEDS
    replaced = window // WORDS_PER_REPLACED
    groups = replaced + 2
    return tuple(
        tuple(i for i in range(window) if i % groups not in left_out)
        for left_out in itertools.combinations(range(min(groups, window)), replaced)
    )


def _seeds(codes: np.ndarray, window: int, mask: tuple[int, ...], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the mask fits into one text, and the hashes of the words that it compares."""
    n = max(len(codes) - mask[-1], 0)
    at = np.flatnonzero((codes[mask[0] : mask[0] + n] != gap) & (codes[mask[-1] : mask[-1] + n] != gap))
    hashes = np.full(len(at), xxhash.xxh3_64_intdigest(repr((window, mask))), np.uint64)
    for offset in mask:
        hashes = (hashes ^ codes[at + offset]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return at, hashes.view(np.int64)


def _seed_rows(table: DataFrame, key: str, windows: list[int], summary: np.ndarray | None) -> DataFrame:
    """Seeds of every text, with the words around them.

    Without a summary, the texts are benchmark items and give the seeds for
    their own length.  With one, they are documents and give all seeds that it
    may contain.
    """
    gap = 0 if summary is None else 1
    numbers = ("text_hash", "text_hash2", "n_words", "at", "window", "seed")
    schema = T.StructType([
        T.StructField(key, table.schema[key].dataType), *(T.StructField(n, T.LongType()) for n in numbers),
        T.StructField("around", T.ArrayType(T.LongType())),
    ])

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for step in text_steps(batches, "text"):
            hashed = [list(map(xxhash.xxh3_64_intdigest, words_of(text))) for text in texts(step, "text")]
            lengths = np.array([len(words) for words in hashed])
            starts = np.cumsum(lengths + WINDOW_WORDS) - lengths
            codes = np.full(int(starts[-1] + lengths[-1]) + WINDOW_WORDS, gap, np.uint64)
            for start, words in zip(starts.tolist(), hashed):
                codes[start : start + len(words)] = words
            del hashed
            for window in windows:
                for mask in masks_of(window):
                    at, found = _seeds(codes, window, mask, gap)
                    if summary is not None:
                        bits = found & (SUMMARY_BITS - 1)
                        kept = np.flatnonzero(summary[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)
                        at, found = at[kept], found[kept]
                    # A mask that leaves out its first word may begin just before the text.
                    text = np.searchsorted(starts, at + mask[0], "right") - 1
                    if summary is None:
                        kept = np.minimum(lengths[text], WINDOW_WORDS) == window
                        at, found, text = at[kept], found[kept], text[kept]
                    for part in np.split(np.arange(len(at)), range(50_000, len(at), 50_000)):
                        if len(part):
                            own, here = text[part], at[part]
                            around = codes[here[:, None] + AROUND].view(np.int64)
                            rows = step.select([key, "text_hash", "text_hash2"]).take(pa.array(own))
                            ends = np.arange(len(part) + 1, dtype=np.int32) * len(AROUND)
                            yield pa.RecordBatch.from_arrays(
                                [
                                    *rows.columns, pa.array(lengths[own]), pa.array(here - starts[own]),
                                    pa.array(np.full(len(part), window)), pa.array(found[part]),
                                    pa.ListArray.from_arrays(pa.array(ends), pa.array(around.ravel())),
                                ],
                                names=schema.names,
                            )

    return table.select(key, "text", *_text_hashes(F.col("text"))).mapInArrow(seeds, schema)


def _text_hashes(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("text_hash"), F.xxhash64(F.lit(1), text).alias("text_hash2")]


def _summary(seeds: DataFrame) -> tuple[np.ndarray, list[int], int]:
    """A bit for each seed's hash, of fixed size in all; the lengths of stretches; and the number of seeds."""
    # Spark counts the bits and the parts of a bitmap from 1.
    bit = F.col("seed").bitwiseAND(F.lit(SUMMARY_BITS - 1)) + 1
    parts = seeds.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"), F.collect_set("window").alias("windows"), F.count("*").alias("n")
    ).collect()
    summary = np.zeros(SUMMARY_BITS // 8, np.uint8)
    for part in parts:
        bits = np.frombuffer(part.bits, np.uint8)
        begin = (part.part - 1) * len(bits)
        summary[begin : begin + len(bits)] = bits
    return summary, sorted({w for part in parts for w in part.windows}), sum(part.n for part in parts)


def _stretches(equal: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Ranges covered by windows in which enough words are equal."""
    if len(equal) < window:
        return []
    sums = np.concatenate([[0], np.cumsum(equal)])
    good = np.flatnonzero(sums[window:] - sums[:-window] >= window - window // WORDS_PER_REPLACED)
    if not len(good):
        return []
    cuts = np.flatnonzero(np.diff(good) > window)
    return [(int(a), int(b) + window) for a, b in zip(good[np.append(0, cuts + 1)], good[np.append(cuts, -1)])]


def _leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Stretches that documents share with items, with the hashes of the documents' texts."""
    items = reliable_checkpoint(_seed_rows(benchmark, "item_id", list(range(1, WINDOW_WORDS + 1)), None))
    summary, windows, n_seeds = _summary(items)
    items = items.select(
        "item_id", "seed", "window", F.struct("text_hash", "text_hash2").alias("item"), F.col("n_words").alias("item_words"),
        F.col("at").alias("item_at"), F.col("around").alias("item_around"),
    )
    bits = F.aggregate(
        F.zip_with("around", "item_around", lambda a, b: (a == b).cast("int")), F.lit(0), lambda all_bits, bit: all_bits * 2 + bit
    )
    aligned = (
        _seed_rows(docs, "doc_id", windows, summary)
        .join(F.broadcast(items) if n_seeds <= BROADCAST_SEEDS else items, ["seed", "window"])
        .withColumn("equal", bits)
        .where(F.bit_count("equal") >= F.col("window") - F.floor(F.col("window") / WORDS_PER_REPLACED))
        .groupBy(
            "doc_id", "text_hash", "text_hash2", "item_id", "item", "n_words", "item_words", "window",
            (F.col("at") - F.col("item_at")).alias("begin"),
        )
        .agg(F.collect_set(F.struct("item_at", "equal")).alias("hits"))
        .drop("item")
    )
    carried = ["doc_id", "text_hash", "text_hash2", "item_id"]
    numbers = ("first_word", "n_words", "n_equal")
    schema = T.StructType([*(aligned.schema[c] for c in carried), *(T.StructField(n, T.LongType()) for n in numbers)])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shifts = np.arange(len(AROUND))[::-1]
        for batch in batches:
            rows, found = [], []
            columns = (batch.column(c).to_pylist() for c in ("n_words", "item_words", "window", "begin"))
            for row, (n_words, item_words, window, begin) in enumerate(zip(*columns)):
                hits = batch.column("hits")[row].values
                at, bits = (hits.field(i).to_numpy() for i in (0, 1))
                hit, place = np.nonzero(bits[:, None] >> shifts & 1)
                equal = np.zeros(item_words, np.int64)
                equal[at[hit] + AROUND[place]] = 1
                low = max(-begin, 0)
                equal = equal[low : max(n_words - begin, low)]
                for first, last in _stretches(equal, window):
                    rows.append(row)
                    found.append((begin + low + first, last - first, int(equal[first:last].sum())))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(carried).take(pa.array(rows)).columns, *map(pa.array, zip(*found))], names=schema.names
                )

    return aligned.mapInArrow(compared, schema)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every stretch of a document that repeats a benchmark item.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``; other columns
    are ignored.  Returns doc_id, item_id, first_word (from 0), n_words and
    n_equal.  A stretch has at least 13 words in the item's order, or all words
    of a shorter item; at most one word in five is replaced, so two of any 13
    and none of an item under 5 words.  Null and empty texts give nothing.
    Rows with equal id and text count as one, in both tables.
    """
    return _leaks(docs, benchmark).select("doc_id", "item_id", "first_word", "n_words", "n_equal")


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that share no stretch of 5 words or more with a benchmark item."""
    leaking = reliable_checkpoint(
        _leaks(docs, benchmark).where(F.col("n_words") >= LEAST_WORDS)
        .select(F.col("text_hash").alias("leak"), F.col("text_hash2").alias("leak2")).distinct()
    )
    leaking = F.broadcast(leaking) if leaking.count() <= BROADCAST_TEXTS else leaking
    text_hash, text_hash2 = _text_hashes(docs["text"])
    return docs.join(leaking, (text_hash == leaking["leak"]) & (text_hash2 == leaking["leak2"]), "left_anti")
