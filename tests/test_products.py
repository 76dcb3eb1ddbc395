import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duckdb_rows
from quarry.operators.sequence import as_of_join
from quarry.plans import products
from quarry.plans.star import Star

STATEMENTS = {
    "product_margin_by_year": products.PRODUCT_MARGIN_BY_YEAR_SQL,
    "products_bought_together": products.PRODUCTS_BOUGHT_TOGETHER_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, data_root, folder, name):
    path = data_root / folder
    star = Star.from_folder(spark, str(path))
    found = {
        "product_margin_by_year": lambda: products.product_margin_by_year(
            star.silver["crm_sales_details"], star.silver["crm_prd_info"]
        ),
        "products_bought_together": lambda: products.products_bought_together(star.bronze["crm_sales_details"]),
    }[name]()
    assert_same_rows(found.collect(), duckdb_rows(path, STATEMENTS[name]), f"{name} on {folder}")


def test_as_of_join_equals_trying_every_version(spark):
    pick = random.Random(11)
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(n)
    # One key holds most rows, so that it reaches over several partitions.
    facts = [(i, pick.choice(["hot"] * 8 + ["a", "b", "none", None]), day(pick.randint(0, 400))) for i in range(3000)]
    starts = {(key, pick.choice([None, pick.randint(0, 400)])) for key in ("hot", "a", "b", None) for _ in range(12)}
    versions = [(key, None if start is None else day(start), n) for n, (key, start) in enumerate(starts)]
    found = as_of_join(
        spark.createDataFrame(facts, "id long, key string, date date"), "key", "date",
        spark.createDataFrame(versions, "k string, start date, version long"), "k", "start", "found",
    ).collect()
    assert len(found) == len(facts)
    for row in found:
        valid = [(s or dt.date.min, v) for k, s, v in versions if k is not None and k == row.key and (s is None or s <= row.date)]
        assert (row.found and row.found.version) == (max(valid)[1] if valid else None)


@pytest.mark.parametrize("block_products", [1, 7, 1000])
def test_pairs_of_a_huge_order(spark, block_products):
    baskets = {"Big": {f"P{i:03}" for i in range(60)}, "x": {"P001", "P002"}, "y ": {"P001", "P002"}, "z": {"P001"}}
    rows = [(order, p + " ") for order, basket in baskets.items() for p in basket for _ in range(2)]
    rows += [(None, "P001"), ("w", None), ("X", "p001")]
    sales = spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string")
    found = products.products_bought_together(sales, block_products).collect()
    pairs = {(r.product_a, r.product_b): r for r in found}
    assert len(found) == len(pairs) and set(pairs) == set(itertools.combinations(sorted(baskets["Big"]), 2))
    for (a, b), row in pairs.items():
        having = [sum(want <= basket for basket in baskets.values()) for want in ({a, b}, {a}, {b})]
        assert [row.orders_together, row.orders_a, row.orders_b] == having
        assert row.lift == pytest.approx(having[0] * 4 / (having[1] * having[2]))
    assert products.products_bought_together(sales.where(F.lit(False))).count() == 0
