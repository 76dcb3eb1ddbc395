"""Joins against dimensions and lookups, and anti-joins for referential checks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.config import BROADCAST_MAX_ROWS
from quarry.session import reliable_checkpoint


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Counts with a ``limit`` so the check stops early on a large input; call
    it on materialised (checkpointed or small) inputs.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when its row count is within ``max_rows``.

    Beyond the limit it is returned unchanged, and Spark shuffles both sides
    (with adaptive execution splitting skewed keys).
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def left_join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    broadcast: bool | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
    salt_hot_keys: bool = True,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """Left join of a large table to a table that is usually small.

    ``broadcast`` is the caller's earlier size check; when it is None the
    size of ``small`` is checked here.  When ``small`` is too large to
    broadcast and the join is on one column, keys holding a large share of
    ``big`` are salted (see :func:`salted_left_join`); pass
    ``salt_hot_keys=False`` when ``big`` has one row per key.  ``salt_by``
    names the columns a line's salt is hashed from (default: all of them);
    naming columns the query reads anyway keeps column pruning intact.
    """
    if broadcast is None:
        broadcast = fits_broadcast(small, max_rows)
    if broadcast:
        return big.join(F.broadcast(small), on, "left")
    if salt_hot_keys and isinstance(on, str):
        return salted_left_join(big, small, on, hot_keys(big, on), salt_by=salt_by)
    return big.join(small, on, "left")


def missing_parents(
    child: DataFrame,
    child_key: Column,
    parent: DataFrame,
    parent_key: Column,
    null_aware: bool = False,
) -> DataFrame:
    """Child rows whose non-NULL key matches no non-NULL parent key.

    NULL keys are dropped from both sides first, so a NULL parent does not
    hide every orphan.  Parent keys are deduplicated before the anti-join.

    With ``null_aware`` the result follows SQL ``NOT IN`` exactly: nothing
    when any parent key is NULL, every child (NULL keys too) when there are
    no parents, and otherwise the non-NULL children without a match.
    """
    keys = parent.select(parent_key.alias("__parent_key"))
    if null_aware:
        if keys.filter(F.col("__parent_key").isNull()).limit(1).count() > 0:
            return child.limit(0)
        if keys.limit(1).count() == 0:
            return child
    keyed = child.withColumn("__child_key", child_key).filter(F.col("__child_key").isNotNull())
    parents = keys.filter(F.col("__parent_key").isNotNull()).distinct()
    return keyed.join(parents, F.col("__child_key") == F.col("__parent_key"), "left_anti").drop("__child_key")


# Size of the summary of keys that are looked for: 32 MB when full.
KEY_BITS = 1 << 28
_WORD, _BLOCK = 64, 64


def _may_hold(df: DataFrame, keys: DataFrame, on: list[str], bits: int) -> DataFrame:
    """``df`` plus ``__may_hold``: false only where ``keys`` surely lacks the row's ``on`` columns.

    The keys are summed up as one bit per hash, in blocks of words small enough to broadcast.
    """
    place = F.pmod(F.xxhash64(*on), F.lit(bits))
    word, bit = F.floor(F.col("__place") / _WORD), (F.col("__place") % _WORD).cast("int")
    words = keys.select(place.alias("__place")).groupBy(word.alias("__word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("__bits")
    )
    entry = F.struct((F.col("__word") % _BLOCK).cast("int"), "__bits")
    blocks = words.groupBy(F.floor(F.col("__word") / _BLOCK).alias("__block")).agg(
        F.map_from_entries(F.collect_list(entry)).alias("__map")
    )
    filled = F.transform(F.sequence(F.lit(0), F.lit(_BLOCK - 1)), lambda i: F.coalesce(F.col("__map")[i], F.lit(0).cast("long")))
    blocks = blocks.select("__block", filled.alias("__words"))
    placed = df.withColumn("__place", place).withColumn("__block", F.floor(F.col("__place") / (_WORD * _BLOCK)))
    found = F.get("__words", (word % _BLOCK).cast("int"))
    held = F.coalesce(F.getbit(found, bit) == 1, F.lit(False))
    return placed.join(F.broadcast(blocks), "__block", "left").select(*df.columns, held.alias("__may_hold"))


def without_keys(
    df: DataFrame, keys: DataFrame, on: list[str], max_rows: int = BROADCAST_MAX_ROWS, bits: int = KEY_BITS
) -> DataFrame:
    """Rows of ``df`` whose ``on`` columns equal no row of ``keys``, NULL equal to NULL.

    ``keys`` holds each key once and is read several times, so it should be cheap to read.
    When it is too large to broadcast, only rows whose key may be among them are shuffled.
    """

    def anti(rows: DataFrame, gone: DataFrame) -> DataFrame:
        return rows.join(gone, [rows[c].eqNullSafe(gone[c]) for c in on], "left_anti")

    if fits_broadcast(keys, max_rows):
        return anti(df, F.broadcast(keys))
    marked = _may_hold(df, keys, on, bits)
    doubtful = marked.where("__may_hold").drop("__may_hold")
    return marked.where("not __may_hold").drop("__may_hold").unionByName(anti(doubtful, keys))


def _run(number: str) -> Column:
    """The run of 64 neighbouring integers that a number is in."""
    return F.shiftright(F.col(number).cast("long"), 6)


def _place(number: str) -> Column:
    """A number's place in its run, from 0."""
    return F.col(number).cast("long").bitwiseAND(63).cast("int")


def _bits(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def with_presence(df: DataFrame, keys: DataFrame, on: str, name: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` plus ``name``: whether ``keys`` has the row's integer ``on``; NULL is never there.

    One broadcast row tells of 64 neighbouring numbers, so ``df`` is shuffled
    only for keys that are both many and far apart.
    """
    known = keys.where(F.col(on).isNotNull())
    runs = known.groupBy(_run(on).alias("__run")).agg(F.bit_or(_bits(_place(on))).alias("__bits"))
    if fits_broadcast(runs, max_rows):
        found = df.withColumn("__run", _run(on)).join(F.broadcast(runs), "__run", "left")
        return found.select(*df.columns, F.coalesce(F.getbit("__bits", _place(on)) == 1, F.lit(False)).alias(name))
    flagged = known.select(on).distinct().withColumn("__known", F.lit(True))
    found = salted_left_join(df, flagged, on, hot_keys(df, on))
    return found.select(*df.columns, F.coalesce("__known", F.lit(False)).alias(name))


def numbered_runs(dimension: DataFrame, number: str, key: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame | None:
    """What :func:`with_numbered_keys` needs of a dimension whose dense ``key`` follows the order of ``number``.

    One row per 64 neighbouring numbers: the first key, and how many keys come
    before each place.  Such a row is wider than most that are broadcast, so half
    of ``max_rows`` are allowed.  None if there are more, as the numbers are far
    apart, or if the keys are in another order.
    """
    per_number = dimension.where(F.col(number).isNotNull()).groupBy(F.col(number).alias("__number")).agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("rows")
    )
    runs = per_number.groupBy(_run("__number").alias("__run")).agg(
        F.min("first").alias("__first"),
        F.sort_array(F.collect_list(F.struct(_place("__number").alias("place"), "first", "rows"))).alias("entries"),
        F.sum("rows").alias("total"),
        (F.bool_and(F.col("last") - F.col("first") + 1 == F.col("rows"))
         & (F.max("last") - F.min("first") + 1 == F.sum("rows"))).alias("dense"),
    )

    def upto(entry: Column, i: Column) -> Column:
        """The keys before an entry, for its place and the empty ones in front of it."""
        gap = entry["place"] - F.coalesce(F.get("entries", i - 1)["place"], F.lit(-1))
        return F.array_repeat((entry["first"] - F.col("__first")).try_cast("smallint"), gap)

    behind = F.array_repeat(F.col("total").try_cast("smallint"), 64 - F.array_max("entries")["place"])
    firsts = F.col("entries.first")
    runs = reliable_checkpoint(runs.select(
        "__run", "__first", F.concat(F.flatten(F.transform("entries", upto)), behind).alias("__before"),
        (F.col("dense") & (F.col("total") < 1 << 15) & (firsts == F.sort_array(firsts))).alias("__ordered"),
    ))
    found = runs.agg(F.count(F.lit(1)).alias("rows"), F.bool_and("__ordered").alias("ordered")).first()
    return runs.drop("__ordered") if found.rows <= max_rows // 2 and found.ordered is not False else None


def with_numbered_keys(df: DataFrame, runs: DataFrame, number: str, key: str) -> DataFrame:
    """``df`` left-joined to the keys of its ``number``, without a shuffle (see :func:`numbered_runs`).

    A number with several keys repeats the row once for each, as in any join.
    """
    joined = df.withColumn("__run", _run(number)).join(F.broadcast(runs), "__run", "left")
    start, end = F.get("__before", _place(number)), F.get("__before", _place(number) + 1)
    first = F.col("__first") + start
    keys = F.when(end == start + 1, F.array(first)).when(end > start, F.sequence(first, F.col("__first") + end - 1))
    return joined.select(*df.columns, F.explode_outer(keys).alias(key))


# A column with at most this many different values is broadcast as codes.
CODED_VALUES = 1000


def with_coded_attribute(df: DataFrame, dimension: DataFrame, key: str, column: str) -> DataFrame | None:
    """``df`` left-joined to one ``column`` of a dimension too large to broadcast, without a shuffle.

    ``key`` numbers the dimension's rows without gaps.  Each value is broadcast as a
    two-byte code at its key's place.  None if the column has too many different values.
    """
    found = dimension.select(column).where(F.col(column).isNotNull()).distinct().limit(CODED_VALUES + 1).collect()
    if len(found) > CODED_VALUES:
        return None
    values = F.array(*[F.lit(v) for v in sorted(r[0] for r in found)] or [F.lit(None).cast(dimension.schema[column].dataType)])
    # Keys in a block are neighbours, so a code's place is its key's distance from the first.
    block = F.shiftright(F.col(key).cast("long"), 10)
    entry = F.struct(F.col(key).alias("key"), F.array_position(values, F.col(column)).cast("smallint").alias("code"))
    blocks = dimension.groupBy(block.alias("__block")).agg(F.sort_array(F.collect_list(entry)).alias("entries")).select(
        "__block", F.element_at("entries", 1)["key"].alias("__first"), F.col("entries.code").alias("__codes")
    )
    joined = df.withColumn("__block", block).join(F.broadcast(blocks), "__block", "left")
    code = F.get("__codes", (F.col(key) - F.col("__first")).cast("int"))
    return joined.select(*df.columns, F.get(values, code.cast("int") - 1).alias(column))


# Keys holding at least this share of a sample count as hot.
HOT_KEY_SHARE = 0.01
# Each hot key's rows are spread over this many join partitions.
HOT_KEY_SALTS = 32


def hot_keys(
    df: DataFrame, key: str, min_share: float = HOT_KEY_SHARE, fraction: float = 0.01, seed: int = 17
) -> list:
    """Key values holding at least ``min_share`` of a sample of ``df``'s rows.

    Only the key column is read.  At most ``1 / min_share`` keys can qualify,
    so the list brought to the Spark driver is bounded whatever the data.
    """
    counts = df.select(key).sample(fraction=fraction, seed=seed).filter(F.col(key).isNotNull()).groupBy(key).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    if total == 0:
        return []
    limit = int(1 / min_share) + 1
    top = counts.filter(F.col("count") >= min_share * total).orderBy(F.col("count").desc()).limit(limit)
    return [r[key] for r in top.collect()]


def salted_left_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    hot: list,
    salts: int = HOT_KEY_SALTS,
    salt_by: list[str] | None = None,
) -> DataFrame:
    """``big.join(small, key, "left")`` with the rows of hot keys spread over ``salts`` tasks.

    A line of a hot key gets a salt from a hash of its own values, so a retry
    gives it the same salt; the small side's rows for hot keys are repeated
    once per salt.  Other keys keep salt 0, so the result equals the plain
    left join row for row.
    """
    if not hot:
        return big.join(small, key, "left")
    is_hot = F.col(key).isin(hot)
    line_salt = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_by or big.columns)]), F.lit(salts))
    salted_big = big.withColumn("__salt", F.when(is_hot, line_salt).otherwise(F.lit(0)).cast("long"))
    every_salt = F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))
    salted_small = small.withColumn(
        "__salt", F.explode(F.when(is_hot, every_salt).otherwise(F.array(F.lit(0).cast("long"))))
    )
    return salted_big.join(salted_small, [key, "__salt"], "left").drop("__salt")
