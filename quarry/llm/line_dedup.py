"""Lines that repeat, exactly or nearly, across a whole corpus.

A line goes when an earlier one equals it or is one edit away.  Two lines are
one edit apart when they are equal after leaving out at most one character of
each, so every line emits the hashes of all its variants with one character
left out, and equal variants are joined.  Variants are made only for lines that
share their first or second half with another line, and then all but a small
part, as any two lines one edit apart do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

# Shorter lines are compared for equality only: one edit turns many a word into another.
LEAST_EDITED_CHARS = 16

# An edit touches one of so many parts of a line; the text around that part stays the same.
PARTS = 16

KEYS = ["key", "key2"]
# Places of lines that are broadcast at most, some 16 bytes each; more are joined by a shuffle.
BROADCAST_PLACES = 1_000_000


def _broadcast_if_small(by_document: DataFrame, places: str) -> DataFrame:
    """Writes a table of places by document, and marks it for a broadcast if it holds few enough."""
    written = reliable_checkpoint(by_document)
    total = written.agg(F.sum(F.size(places))).first()[0] or 0
    return F.broadcast(written) if total <= BROADCAST_PLACES else written


def _halves(line: Column) -> Column:
    """Hashes of the line's two halves, for both ways to halve a line that may lack one character."""
    n = F.length(line)
    sizes = [F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")]
    ends = F.array_distinct(F.array(
        *[F.xxhash64(F.lit("first"), size, F.substring(line, F.lit(1), size)) for size in sizes],
        *[F.xxhash64(F.lit("last"), size, F.substring(line, n - size + 1, size)) for size in sizes],
    ))
    return F.when(n >= LEAST_EDITED_CHARS, ends).otherwise(F.array().cast("array<bigint>"))


def _around_parts(line: Column) -> Column:
    """Hashes of the text around each part of the line, for both lengths of what it may share with another."""
    n = F.length(line)

    def around(shared: Column, part: Column) -> Column:
        begin, end = (F.floor(at * shared / PARTS).cast("int") for at in (part, part + 1))
        return F.xxhash64(shared, part, F.substring(line, F.lit(1), begin), F.right(line, shared - end))

    parts = F.sequence(F.lit(0), F.lit(PARTS - 1))
    return F.flatten(F.transform(F.array(n - 1, n), lambda shared: F.transform(parts, lambda part: around(shared, part))))


def _alike(lines: DataFrame) -> DataFrame:
    """The lines that equal another one around some part."""
    around = lines.select(*KEYS, F.explode(_around_parts(F.col("line"))).alias("around"))
    shared = around.groupBy("around").agg(F.count("*").alias("n")).where("n > 1").select("around")
    return lines.join(around.join(shared, "around").select(*KEYS).distinct(), KEYS)


def _variants(lines: DataFrame) -> DataFrame:
    """Each line's hash, and its hashes without the character at each place.

    A text's hash is the exclusive or of hashes of its characters with their
    places, so that all variants follow from running totals over the line.
    """
    characters = lines.select(*KEYS, "first", F.posexplode(F.regexp_extract_all("line", F.lit("(?s)."), F.lit(0))).alias("at", "c"))
    here, moved = F.xxhash64("c", "at"), F.xxhash64("c", F.col("at") - 1)
    line = Window.partitionBy(*KEYS).orderBy("at")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*KEYS)
    left_out = characters.select(
        *KEYS, "first", "at",
        F.bit_xor(here).over(so_far).bitwiseXOR(here)
        .bitwiseXOR(F.bit_xor(moved).over(whole)).bitwiseXOR(F.bit_xor(moved).over(so_far)).alias("variant"),
    )
    complete = characters.groupBy(*KEYS, "first").agg(F.bit_xor(here).alias("variant"))
    return left_out.unionByName(complete.select(*KEYS, "first", F.lit(-1).alias("at"), "variant"))


def _near_earlier(lines: DataFrame) -> DataFrame:
    """Keys of the lines that have an earlier one at one edit.

    The lines that share a variant are at most those that one more character
    makes of it.  Two of them are one edit apart if one is the variant itself,
    or if both left out the character at the same place.
    """
    same_variant, same_place = Window.partitionBy("variant"), Window.partitionBy("variant", "at")
    complete = F.col("at") == -1
    earlier = F.when(complete, F.min(F.when(~complete, F.col("first"))).over(same_variant)).otherwise(
        F.least(F.min(F.when(complete, F.col("first"))).over(same_variant), F.min("first").over(same_place))
    )
    pairs = _variants(lines).withColumn("earlier", earlier).where("earlier < first").select(*KEYS, "earlier").distinct()
    others = lines.select(F.col("first").alias("earlier"), F.col("line").alias("earlier_line"))
    return (
        pairs.join(lines.select(*KEYS, "line"), KEYS).join(others, "earlier")
        .where(F.levenshtein("line", "earlier_line", 1).between(0, 1)).select(*KEYS).distinct()
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without the lines that an earlier line equals or nearly equals.

    Lines end at a newline and are ordered by doc_id, then by place.  A line
    with a character other than white space goes if an earlier one is equal; of
    16 characters or more, also if an earlier one is a single inserted, removed
    or replaced character away, whether or not that one stays.  All rows and
    columns remain; a document may be left with an empty text.  Null texts stay
    null.  Rows without a doc_id are left alone and do not count as earlier;
    rows with equal doc_id and text are one document and stay alike.
    """
    others = [F.col(c) for c in docs.columns if c != "text"]
    split = docs.select(F.struct(*others).alias("document"), F.col("doc_id").alias("id"), F.split("text", "\n", -1).alias("lines"))

    # Only hashes and places of lines are shuffled here, never their text.
    occurrences = (
        docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
        .where(F.col("line").rlike(r"\S"))
        .select(
            F.struct("doc_id", "place").alias("position"), F.xxhash64("line").alias("key"),
            F.xxhash64(F.lit(1), "line").alias("key2"), _halves(F.col("line")).alias("halves"),
        )
    )
    distinct = reliable_checkpoint(occurrences.groupBy(*KEYS).agg(
        F.min(F.struct("position", "halves")).alias("earliest"), F.count("*").alias("n")
    ).select(*KEYS, "n", F.col("earliest.position").alias("first"), F.col("earliest.halves").alias("halves")))

    halves = distinct.select(*KEYS, "first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    candidates = halves.join(shared, "half").select(*KEYS, "first").distinct()
    wanted = candidates.groupBy(F.col("first.doc_id").alias("id")).agg(F.collect_list(F.struct(*KEYS, "first")).alias("wanted"))
    lines = split.select("id", "lines").join(_broadcast_if_small(wanted, "wanted"), "id").select(
        F.inline(F.transform("wanted", lambda w: F.struct(
            w["key"].alias("key"), w["key2"].alias("key2"), w["first"].alias("first"),
            F.get("lines", w["first"]["place"]).alias("line"),
        )))
    )
    # Repeated rows of a document give its lines more than once.
    alike = reliable_checkpoint(_alike(reliable_checkpoint(lines.dropDuplicates(KEYS))))
    near = _near_earlier(alike).withColumn("near", F.lit(True))

    marked = distinct.join(near, KEYS, "left").where("n > 1 or near").select(*KEYS, "near", "first")
    dropped = (
        occurrences.select(*KEYS, "position").join(marked, KEYS).where("near or position <> first")
        .groupBy(F.col("position.doc_id").alias("id")).agg(F.array_sort(F.collect_set("position.place")).alias("cuts"))
    )
    ranges = F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.transform("cuts", lambda cut: cut + 1)).alias("begin"),
        F.concat("cuts", F.array(F.size("lines"))).alias("end"),
    )
    kept = F.flatten(F.transform(ranges, lambda r: F.slice("lines", r["begin"] + 1, r["end"] - r["begin"])))
    text = F.array_join(F.when(F.col("cuts").isNull(), F.col("lines")).otherwise(kept), "\n")
    joined = split.join(_broadcast_if_small(dropped, "cuts"), "id", "left").select("document", text.alias("text"))
    return joined.select("document.*", "text").select(docs.columns)
