"""Values of the next or an earlier row within a key, without gathering a key into one task.

``LEAD(x) OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key to
one task, so a key holding a large share of the rows becomes one huge task.
``next_within_key`` gives the same values from a global range sort:

1. ``repartitionByRange`` on (key, order) splits even a single hot key over
   several partitions, each holding a contiguous run of the sorted rows.
2. Within each partition the lead is taken per (partition, key), a group no
   larger than the partition.
3. The last row of a partition takes its next row from the first row of the
   next non-empty partition, when that row has the same key.  Those first
   rows are one per partition, so the lookup table is bounded by the
   partition count and travels as literals.

``latest_within_key`` works the same way in the other direction, and
``as_of_join`` uses it to find the newest version on or before a date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

_PART, _POS, _KEY = "__part", "__pos", "__key"


def _tagged(df: DataFrame, key: Column, order: Sequence[Column], value: Column, partitions: int | None) -> DataFrame:
    """The rows sorted over all partitions by key and order, with their partition, position, key and value (checkpointed)."""
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn(_KEY, key).withColumn("__value", value)
    sort_cols = [F.col(_KEY).asc_nulls_first(), *order]
    ranged = keyed.repartitionByRange(partitions, *sort_cols).sortWithinPartitions(*sort_cols)
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    return reliable_checkpoint(ranged.select("*", part.alias(_PART), position.alias(_POS)))


def next_within_key(
    df: DataFrame,
    key: Column,
    order: Sequence[Column],
    value: Column,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus column ``name``: ``value`` of the next row of the same key in ``order``, else NULL.

    ``key`` groups like ``PARTITION BY`` (NULL keys form one group); ``order``
    holds sort expressions (ascending or descending, with their NULL order).
    """
    tagged = _tagged(df, key, order, value, partitions)

    # First row of every partition: one row per partition.
    firsts = (
        tagged.groupBy(_PART)
        .agg(F.min_by(F.struct(F.col(_KEY).alias("k"), F.col("__value").alias("v")), F.col(_POS)).alias("first"))
        .collect()
    )
    by_part = {r[_PART]: r["first"] for r in firsts}
    parts = sorted(by_part)
    following = {p: by_part[q] for p, q in zip(parts, parts[1:])}

    def lit_array(values: list, data_type: str) -> Column:
        return F.array(*[F.lit(v) for v in values]).cast(f"array<{data_type}>") if values else F.lit(None)

    size = (max(parts) + 1) if parts else 1
    key_type = dict(tagged.dtypes)[_KEY]
    value_type = dict(tagged.dtypes)["__value"]
    has_next = lit_array([p in following for p in range(size)], "boolean")
    next_keys = lit_array([following[p]["k"] if p in following else None for p in range(size)], key_type)
    next_values = lit_array([following[p]["v"] if p in following else None for p in range(size)], value_type)

    in_part = Window.partitionBy(_PART, _KEY).orderBy(_POS)
    local_next = F.lead("__value").over(in_part)
    is_last = F.lead(_POS).over(in_part).isNull()
    index = F.col(_PART) + 1
    across = F.when(
        F.coalesce(F.element_at(has_next, index), F.lit(False))
        & F.element_at(next_keys, index).eqNullSafe(F.col(_KEY)),
        F.element_at(next_values, index),
    )
    result = F.when(is_last, across).otherwise(local_next)
    return tagged.select(*df.columns, result.alias(name))


def latest_within_key(
    df: DataFrame,
    key: Column,
    order: Sequence[Column],
    value: Column,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus column ``name``: the last non-NULL ``value`` up to and including this row of the key, else NULL."""
    tagged = _tagged(df, key, order, value, partitions)
    has_value = F.col("__value").isNotNull()
    # What each partition ends with: its last key, and the last value of that key.  One row per partition.
    ends = tagged.groupBy(_PART).agg(
        F.max_by(F.struct(F.col(_KEY).alias("k")), F.col(_POS)).alias("last"),
        F.max_by(F.struct(F.col(_KEY).alias("k"), F.col("__value").alias("v")), F.when(has_value, F.col(_POS))).alias("held"),
    )
    carried, current = [], None
    for row in ends.orderBy(_PART).collect():
        if current is not None:
            carried.append((row[_PART], *current))
        held = row["held"]
        if held is not None and held["k"] == row["last"]["k"]:
            current = (held["k"], held["v"])
        elif current is not None and current[0] != row["last"]["k"]:
            current = None
    fields = dict(tagged.dtypes)
    carry = df.sparkSession.createDataFrame(
        carried, f"{_PART} int, __carried_key {fields[_KEY]}, __carried {fields['__value']}"
    )
    upto = Window.partitionBy(_PART, _KEY).orderBy(_POS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = tagged.withColumn("__latest", F.last("__value", ignorenulls=True).over(upto))
    across = F.when(F.col("__carried_key").eqNullSafe(F.col(_KEY)), F.col("__carried"))
    return within.join(F.broadcast(carry), _PART, "left").select(*df.columns, F.coalesce("__latest", across).alias(name))


def as_of_join(
    facts: DataFrame, fact_key: str, fact_date: str, versions: DataFrame, version_key: str, start: str, name: str
) -> DataFrame:
    """``facts`` plus column ``name``: the version of the same key with the latest ``start`` on or before the date.

    ``versions`` has one row per key and start; its remaining columns become
    the fields of ``name``, a struct, which is NULL where no version has
    started.  A NULL start precedes every date, and NULL keys have no version.
    Both sides are sorted together once, so a row never meets more than one
    version, and a key with many rows is spread over many tasks.
    """
    fields = [c for c in versions.columns if c not in (version_key, start)]
    keys = versions.where(F.col(version_key).isNotNull()).select(
        F.col(version_key).alias("__k"), F.col(start).alias("__d"), F.struct(*fields).alias("__version")
    )
    rows = facts.select(F.col(fact_key).alias("__k"), F.col(fact_date).alias("__d"), F.struct(*facts.columns).alias("__fact"))
    together = keys.unionByName(rows, allowMissingColumns=True)
    order = [F.col("__d").asc_nulls_first(), F.col("__fact").isNotNull().asc()]
    found = latest_within_key(together, F.col("__k"), order, F.col("__version"), name)
    return found.where(F.col("__fact").isNotNull()).select("__fact.*", name)
