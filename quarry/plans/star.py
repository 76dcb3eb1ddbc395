"""One run's view of the warehouse: bronze in, silver and gold computed once.

``Star`` reads bronze tables on first use, derives each silver table on
first use and builds each gold dimension once (numbered and checkpointed),
so the fact and every report of the run share the same surrogate keys.
Whether a dimension is small enough to broadcast is checked once, on the
checkpointed rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quarry.config import AS_OF, BROADCAST_MAX_ROWS, LOAD_TS
from quarry.operators.joins import fits_broadcast
from quarry.plans import gold, silver
from quarry.schemas import TABLES
from quarry.sources.tables import read_large_table, read_table


class LazyTables(Mapping[str, DataFrame]):
    """A read-only mapping that builds each table the first time it is asked for."""

    def __init__(self, names: list[str], build: Callable[[str], DataFrame]) -> None:
        self._names = list(names)
        self._build = build
        self._made: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        if name not in self._made:
            self._made[name] = self._build(name)
        return self._made[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


_SILVER_BUILDERS = {
    "crm_cust_info": lambda b, s: silver.silver_crm_cust_info(b, s.load_ts),
    "crm_prd_info": lambda b, s: silver.silver_crm_prd_info(b, s.load_ts),
    "crm_sales_details": lambda b, s: silver.silver_crm_sales_details(b, s.load_ts),
    "erp_cust_az12": lambda b, s: silver.silver_erp_cust_az12(b, s.as_of, s.load_ts),
    "erp_loc_a101": lambda b, s: silver.silver_erp_loc_a101(b, s.load_ts),
    "erp_px_cat_g1v2": lambda b, s: silver.silver_erp_px_cat_g1v2(b, s.load_ts),
}


class Star:
    """Silver and gold DataFrames derived from one set of bronze tables."""

    def __init__(
        self,
        bronze: Mapping[str, DataFrame],
        as_of: dt.date = AS_OF,
        load_ts: dt.datetime = LOAD_TS,
        max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    ) -> None:
        self.bronze = bronze
        self.as_of = as_of
        self.load_ts = load_ts
        self.max_broadcast_rows = max_broadcast_rows
        self.silver: Mapping[str, DataFrame] = LazyTables(
            TABLES, lambda name: _SILVER_BUILDERS[name](self.bronze[name], self)
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, as_of: dt.date = AS_OF, load_ts: dt.datetime = LOAD_TS
    ) -> Star:
        def read(name: str) -> DataFrame:
            if name == "crm_sales_details":
                return read_large_table(spark, folder, name)
            return read_table(spark, folder, name)

        return cls(LazyTables(TABLES, read), as_of, load_ts)

    @cached_property
    def dim_customers(self) -> DataFrame:
        s = self.silver
        return gold.dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])

    @cached_property
    def dim_products(self) -> DataFrame:
        s = self.silver
        return gold.dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])

    @cached_property
    def customers_fit_broadcast(self) -> bool:
        return fits_broadcast(self.dim_customers, self.max_broadcast_rows)

    @cached_property
    def products_fit_broadcast(self) -> bool:
        return fits_broadcast(self.dim_products, self.max_broadcast_rows)

    @cached_property
    def wide_sales(self) -> DataFrame:
        """The fact with its customers' attributes, for queries that group lines by them."""
        return gold.wide_sales(
            self.silver["crm_sales_details"],
            self.dim_products,
            self.dim_customers,
            broadcast_products=self.products_fit_broadcast,
            broadcast_customers=self.customers_fit_broadcast,
        )

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(
            self.silver["crm_sales_details"],
            self.dim_products,
            self.dim_customers,
            broadcast_products=self.products_fit_broadcast,
            broadcast_customers=self.customers_fit_broadcast,
            max_broadcast_rows=self.max_broadcast_rows,
        )
