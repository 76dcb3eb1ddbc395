"""Queries over sales lines join all lines no more often than they must."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators.joins import KEY_BITS, numbered_runs, with_presence, without_keys
from quarry.plans import analytics, gold
from quarry.plans.star import Star


def test_cohorts_need_no_join_of_lines(spark, capsys):
    days = [(1, "2024-01-05"), (1, "2024-01-20"), (1, "2024-03-01"), (2, "2024-03-02"), (None, "2024-01-01"), (2, None)]
    rows = [(c, d and dt.date.fromisoformat(d), 10) for c, d in days]
    found = analytics.customer_first_order_cohorts(spark.createDataFrame(rows, "customer_key long, order_date date, sales_amount int"))
    found.explain()
    assert "Join" not in capsys.readouterr().out
    assert sorted((r.months_since_first, r.active_customers, r.total_sales_amount) for r in found.collect()) == [(0, 1, 10), (0, 1, 20), (2, 1, 10)]


def test_customer_attributes_come_with_the_lines(spark, data_root):
    star = Star.from_folder(spark, str(data_root / "sf0.001"))
    assert gold.with_attributes(star.wide_sales, star.dim_customers, "customer_key", ["country"]) is star.wide_sales
    wide, joined = (gold.flat_sales(fact, star.dim_customers, star.dim_products) for fact in (star.wide_sales, star.fact_sales))
    assert wide.columns == joined.columns
    assert wide.exceptAll(joined).count() == joined.exceptAll(wide).count() == 0


def test_rows_without_keys_when_keys_are_too_many_to_broadcast(spark):
    rows = [(f"SO{i % 90}", None if i % 7 == 0 else f"P{i % 5}", i) for i in range(400)] + [(None, None, 1), (None, "P1", 2)]
    lines = spark.createDataFrame(rows, "a string, b string, n int")
    gone = {(f"SO{i}", "P1") for i in range(0, 90, 3)} | {("SO7", None), (None, None)}
    keys = spark.createDataFrame(sorted(gone, key=str), "a string, b string")
    expected = sorted((r for r in rows if r[:2] not in gone), key=str)
    for max_rows, bits in ((1000, KEY_BITS), (1, KEY_BITS), (1, 64)):
        found = without_keys(lines, keys, ["a", "b"], max_rows, bits)
        assert sorted((tuple(r) for r in found.collect()), key=str) == expected


def test_lines_stay_in_place_when_customers_are_too_many_to_broadcast(spark, capsys):
    ids = [None, -70, -1, 0, 5, 5, 5, 63, 64, 65, 65, 130, 10**12]
    customers = spark.createDataFrame([(k, i) for k, i in enumerate(ids, 1)], "customer_key long, customer_id long")
    customers = customers.withColumns({c: F.lit(None).cast("string") for c in gold.DIM_CUSTOMERS_COLUMNS[2:]})
    products = spark.createDataFrame([(1, "A"), (2, "B")], "product_key long, product_number string")
    names = ["ord_num", "prd_key", "cust_id", "order_dt", "ship_dt", "due_dt", "sales", "quantity", "price"]
    lines = [(f"SO{n}", "AbX"[n % 3], i, *[None] * 6) for n, i in enumerate([*ids, 1, 66, -64, 10**12 + 1, 5])]
    types = ["string", "string", "long", *["date"] * 3, *["int"] * 3]
    sales = spark.createDataFrame(lines, ", ".join(f"sls_{n} {t}" for n, t in zip(names, types)))
    numbered = gold.fact_sales(sales, products, customers, True, False, max_broadcast_rows=12)
    numbered.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    expected = gold.fact_sales(sales, products, customers, True, True).collect()
    assert len(expected) == 28 and sorted(numbered.collect(), key=str) == sorted(expected, key=str)
    # Too few rows allowed, or keys in another order: the customers are joined as they are.
    shuffled = customers.withColumn("customer_key", 14 - customers.customer_key)
    assert numbered_runs(customers, "customer_id", "customer_key", 5) is None
    assert numbered_runs(shuffled, "customer_id", "customer_key") is None
    assert sorted(gold.fact_sales(sales, products, customers, True, False, 5).collect(), key=str) == sorted(expected, key=str)


def test_presence_of_keys(spark):
    fact = spark.createDataFrame([(k,) for k in (None, 0, 1, 63, 64, 65, 200, 200, -1)], "k long")
    keys = spark.createDataFrame([(None,), (1,), (64,), (200,), (-1,)], "k long")
    found = with_presence(fact, keys, "k", "known")
    expected = [(None, False), (-1, True), (0, False), (1, True), (63, False), (64, True), (65, False), (200, True), (200, True)]
    for presence in (found, with_presence(fact, keys, "k", "known", 1)):
        assert sorted((tuple(r) for r in presence.collect()), key=lambda r: (r[0] is not None, r[0])) == expected
