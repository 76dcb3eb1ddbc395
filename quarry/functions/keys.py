"""Keys for joining and grouping text the way the source systems compare it.

The source database compares text without regard to letter case and ignores
trailing spaces.  ``match_key`` turns a text column into a value on which
plain equality behaves that way, so it can serve as a hash-join or grouping
key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: str | Column) -> Column:
    """Upper-cased text with trailing spaces removed; NULL stays NULL."""
    return F.upper(F.rtrim(as_column(c)))
