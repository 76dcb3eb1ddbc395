"""DataFrame operators that Spark has no single built-in for.

``latest_per_key`` keeps the newest row per key by aggregation;
``number_rows`` numbers rows densely in a global order and
``next_within_key`` finds the next row of a key, both without gathering data
into one task; ``as_of_join`` finds the version that was valid on a date; the join helpers broadcast a side only after checking its
size, salt hot keys of large joins, and find orphans.
"""

from quarry.operators.dedup import latest_per_key
from quarry.operators.joins import (
    fits_broadcast,
    hot_keys,
    left_join_small,
    missing_parents,
    salted_left_join,
    sized_broadcast,
)
from quarry.operators.numbering import number_rows
from quarry.operators.sequence import as_of_join, latest_within_key, next_within_key

__all__ = [
    "as_of_join",
    "fits_broadcast",
    "hot_keys",
    "latest_per_key",
    "latest_within_key",
    "left_join_small",
    "missing_parents",
    "next_within_key",
    "number_rows",
    "salted_left_join",
    "sized_broadcast",
]
