"""Comparing a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import pathlib

import duckdb

TABLES = [
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
    "landing_lines",
]


def duckdb_rows(folder: pathlib.Path, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        path = folder / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_rows, duck_rows, name: str = "") -> None:
    a, b = as_multiset(spark_rows), as_multiset(duck_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(
            f"{name}: {sum(a.values())} Spark rows vs {sum(b.values())} DuckDB rows\n"
            f"only in Spark: {only_spark}\nonly in DuckDB: {only_duck}"
        )
