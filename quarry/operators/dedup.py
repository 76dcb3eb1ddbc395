"""Keeping the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One whole row per key: the one with the greatest ``order`` value.

    A NULL ``order`` loses to any value.  Rows tied on ``order`` are decided by
    the remaining columns in column order (greatest wins, NULL lowest), so the
    result is deterministic and always one of the given rows, kept whole.

    This is an aggregation, not a window: ``max`` of a struct is combined on
    the map side, so a key holding a large share of all rows is reduced
    before the shuffle instead of landing whole in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    ranking = F.struct(
        F.col(order).isNotNull().alias("__has_order"),
        F.col(order).alias("__order"),
        *[F.col(c) for c in payload],
    )
    best = df.groupBy(*keys).agg(F.max(ranking).alias("__best"))
    return best.select(*[F.col(c) if c in keys else F.col("__best")[c].alias(c) for c in df.columns])
