"""Column expressions: keys, dates, code labels, measure repairs and KPIs.

Each function returns a ``Column`` built only from ``pyspark.sql.functions``,
so it stays inside whole-stage code generation.
"""

from quarry.functions.codes import (
    COUNTRY_NAMES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    country_label,
    map_codes,
)
from quarry.functions.dates import month_boundaries, parse_int_date
from quarry.functions.keys import match_key
from quarry.functions.measures import repair_price, repair_quantity, repair_sales, round2

__all__ = [
    "COUNTRY_NAMES",
    "CRM_GENDER",
    "ERP_GENDER",
    "MARITAL_STATUS",
    "PRODUCT_LINE",
    "country_label",
    "map_codes",
    "match_key",
    "month_boundaries",
    "parse_int_date",
    "repair_price",
    "repair_quantity",
    "repair_sales",
    "round2",
]
