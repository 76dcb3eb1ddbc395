"""Places of regular-expression matches as Spark columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


EMPTY = "array<struct<start:int,end:int,found:string>>"


def find_all(text: Column, pattern: str, within: str | None = None) -> Column:
    """All matches, leftmost first and without overlap: array of (start, end, found), in code points, end exclusive.

    The text between matches gives their distances, so the whole text is read
    twice however many matches there are.  Texts without ``within``, which every
    match must contain, are skipped.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )
    empty = F.array().cast(EMPTY)

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        place = F.struct(start.alias("start"), end.alias("end"), piece["found"].alias("found"))
        return F.struct(end.alias("at"), F.array_append(done["places"], place).alias("places"))

    # What follows the last match has no match of its own.
    matched = F.filter(pieces, lambda p: p["found"].isNotNull())
    places = F.aggregate(matched, F.struct(F.lit(0).alias("at"), empty.alias("places")), add)["places"]
    return F.when(F.contains(text, F.lit(within)), places).otherwise(empty) if within else places


def of_kind(places: Column, kind: int) -> Column:
    """The places as (kind, start, end)."""
    return F.transform(places, lambda p: F.struct(F.lit(kind).alias("kind"), p["start"].alias("start"), p["end"].alias("end")))


def listed(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def count_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
