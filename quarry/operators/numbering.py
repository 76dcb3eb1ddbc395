"""Dense numbering of rows in a global order, spread over many tasks.

``ROW_NUMBER() OVER (ORDER BY ...)`` without a partition moves every row into
a single task.  ``number_rows`` gives the same numbers with a range shuffle:

1. ``repartitionByRange`` samples the sort key and sends each key range to its
   own partition; ranges are ordered by partition index.
2. Rows are sorted within each partition and tagged with the partition index
   and their position in it.  The tagged rows are checkpointed to shared
   storage, so every later step (and every retry after a lost executor) sees
   the same tags.
3. Rows per partition are counted (one number per partition) and turned
   into starting offsets; a row's number is its partition's offset plus its
   position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import reliable_checkpoint

_PART = "__part"
_POS = "__pos"


def _sort_columns(df: DataFrame, order: Sequence[str | Column]) -> list[Column]:
    """The given order, then every remaining column ascending, NULLs first.

    Adding all columns makes the order total, so numbers do not depend on
    partitioning or arrival order (identical rows are interchangeable).
    """
    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    named = {c for c in order if isinstance(c, str)}
    cols += [F.col(c).asc_nulls_first() for c in df.columns if c not in named]
    return cols


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """``df`` with a column ``name`` holding 1 to N in the order ``order``.

    ``order`` holds column names (ascending, NULLs first) or sort expressions.
    Ties are broken by the remaining columns.  The tagged rows are
    checkpointed; the per-partition counts (one number per partition, so
    bounded by the partition count) are brought to the Spark driver and added back
    as literals, so later uses of the result are a plain projection.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = _sort_columns(df, order)
    ranged = df.repartitionByRange(partitions, *sort_cols).sortWithinPartitions(*sort_cols)
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    tagged = reliable_checkpoint(ranged.select("*", part.alias(_PART), position.alias(_POS)))
    sizes = dict(tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets] or [F.lit(0)]).cast("array<bigint>"), F.col(_PART) + 1)
    key = (offset + F.col(_POS) + 1).alias(name)
    return tagged.select(*df.columns, key)
