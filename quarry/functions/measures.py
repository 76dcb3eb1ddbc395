"""Repairing sales measures and rounding ratios.

The three repairs all read the raw values of a line, never each other's
output, so they must be applied in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.keys import as_column


def _line_value(quantity: Column, price: Column) -> Column:
    return F.abs(quantity.cast("long") * price.cast("long"))


def repair_sales(sales: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Sales, replaced by ``|quantity * price|`` when missing, not positive or inconsistent."""
    s, q, p = as_column(sales), as_column(quantity), as_column(price)
    value = _line_value(q, p)
    keep = (s > 0) & (value.isNull() | (s.cast("long") == value))
    return F.when(keep, s).otherwise(value.cast("int"))


def repair_quantity(quantity: str | Column) -> Column:
    """A negative quantity made positive; 0 and NULL are kept."""
    return F.abs(as_column(quantity))


def repair_price(sales: str | Column, quantity: str | Column, price: str | Column) -> Column:
    """Price, derived as ``|sales / quantity|`` (integer division) when not positive."""
    s, q, p = as_column(sales), as_column(quantity), as_column(price)
    return F.when(p > 0, p).otherwise(abs_int_div(s, q).cast("int"))


def abs_int_div(numerator: Column, denominator: Column) -> Column:
    """``|numerator / denominator|`` truncated to an integer, computed exactly.

    NULL when either side is NULL or the denominator is 0.
    """
    n = F.abs(numerator.cast("decimal(38,0)"))
    d = F.abs(F.nullif(denominator.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)")))
    return ((n - n % d) / d).cast("long")


def round2(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` rounded half away from zero to two decimals.

    Computed exactly in integer arithmetic on non-negative numerators, then
    returned as a double; NULL when the denominator is 0 or NULL.
    """
    n = as_column(numerator).cast("decimal(38,0)")
    d = F.nullif(as_column(denominator).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    top, bottom = n * 200 + d, d * 2
    hundredths = (top - top % bottom) / bottom
    return hundredths.cast("double") / 100.0
