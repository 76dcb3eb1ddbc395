"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.keys import as_column


def _int_part(c: Column, divisor: int, modulus: int | None = None) -> Column:
    part = F.floor(c / divisor).cast("int")
    return part if modulus is None else part % modulus


def calendar_date(year: Column, month: Column, day: Column) -> Column:
    """The DATE for year (1 to 9999), month and day numbers, or NULL when they name no real day.

    One small expression: the JVM does not compile long generated methods, and
    a query may repeat this one in several filters.
    """
    none = F.lit(0)
    return F.when(year.between(1, 9999), F.try_make_timestamp_ntz(year, month, day, none, none, none).cast("date"))


def parse_int_date(c: str | Column) -> Column:
    """An integer written ``yyyymmdd`` as a DATE.

    Only an integer whose decimal text has exactly eight characters and names
    a real calendar day is parsed; 0, negatives, short or long numbers and
    impossible days such as 30 February give NULL.
    """
    c = as_column(c)
    eight_digits = (c >= 10_000_000) & (c <= 99_999_999)
    return F.when(eight_digits, calendar_date(_int_part(c, 10_000), _int_part(c, 100, 100), c % 100))


def parse_iso_date(c: str | Column) -> Column:
    """Text written ``yyyy-mm-dd`` as a DATE; anything else, or no real day, gives NULL."""
    c = as_column(c)
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    year = F.substr(c, F.lit(1), F.lit(4)).cast("int")
    month = F.substr(c, F.lit(6), F.lit(2)).cast("int")
    day = F.substr(c, F.lit(9), F.lit(2)).cast("int")
    return F.when(shaped, calendar_date(year, month, day))


def month_boundaries(start: str | Column, end: str | Column) -> Column:
    """Number of month boundaries crossed from ``start`` to ``end``.

    31 January to 1 February counts as one month; the day of month plays no
    part.  This is calendar arithmetic, not ``months_between``.
    """
    start, end = as_column(start), as_column(end)
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)


def year_boundaries(start: str | Column, end: str | Column) -> Column:
    """Difference of calendar years, ignoring month and day."""
    return F.year(as_column(end)) - F.year(as_column(start))
