"""Turning source codes into labels."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.config import UNKNOWN
from quarry.functions.keys import as_column

# CRM marital status codes and their labels.
MARITAL_STATUS = {"M": "Married", "S": "Single"}

# CRM gender codes and their labels.
CRM_GENDER = {"F": "Female", "M": "Male"}

# CRM product line codes and their labels.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP gender spellings and their labels.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# ERP country codes that are expanded to country names.
COUNTRY_NAMES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def trimmed_upper(c: Column) -> Column:
    """Spaces removed at both ends, then upper case."""
    return F.upper(F.trim(c))


def rtrimmed_upper(c: Column) -> Column:
    """Trailing spaces removed, then upper case; a leading space stays."""
    return F.upper(F.rtrim(c))


def map_codes(
    c: str | Column,
    mapping: Mapping[str, str],
    normalise: Callable[[Column], Column] = trimmed_upper,
    default: str | Column = UNKNOWN,
) -> Column:
    """Label for a code: ``mapping[normalise(c)]``, else ``default`` (NULL included)."""
    key = normalise(as_column(c))
    labels: dict[str, list[str]] = {}
    for code, label in mapping.items():
        labels.setdefault(label, []).append(code)
    expr = None
    for label, codes in labels.items():
        cond = key.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    default_col = default if isinstance(default, Column) else F.lit(default)
    return default_col if expr is None else expr.otherwise(default_col)


def country_label(c: str | Column) -> Column:
    """Country name for an ERP country value.

    Blank or NULL gives ``n/a``; known codes become names (case and padding
    ignored); anything else is returned exactly as given.
    """
    c = as_column(c)
    t = F.trim(c)
    blank = t.isNull() | (t == "")
    return F.when(blank, F.lit(UNKNOWN)).otherwise(map_codes(c, COUNTRY_NAMES, trimmed_upper, c))
