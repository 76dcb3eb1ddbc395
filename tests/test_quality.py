"""Each check fires on rows built to break it, and stays quiet on clean ones."""

import datetime as dt

import hypothesis.strategies as st
from hypothesis import given, settings

from quarry.functions.dates import parse_int_date
from quarry.plans import quality


def test_primary_key_check_fires(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (2,)], "cst_id long")
    got = {(r.cst_id, r.row_count) for r in quality.check_primary_key(df, "cst_id").collect()}
    assert got == {(None, 1), (1, 2)}


def test_orphans_ignore_nulls_on_both_sides(spark):
    # Made-up rows for the test.
    sales = spark.createDataFrame(
        [("so1", "P-1", 1), ("so2", "p-1 ", 3), ("so3", None, None), ("so4", "P-9", 1)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id long")
    products = spark.createDataFrame([("P-1",), (None,)], "prd_sls_key string")
    customers = spark.createDataFrame([(1, "AW1"), (None, None)], "cst_id long, cst_key string")
    locations = spark.createDataFrame([("aw1",), ("AW2",), (None,)], "cid string")
    got = sorted(tuple(r) for r in quality.check_orphans(sales, products, customers, locations).collect())
    assert got == [("location_customer", "AW2"), ("sales_customer", "3"), ("sales_product", "P-9")]


def test_row_checks_fire(spark):
    sales = spark.createDataFrame(
        [(" SO1", "P", dt.date(2020, 1, 5), dt.date(2020, 1, 4), dt.date(2020, 1, 9), 20, 2, 10),
         ("SO2", "P", dt.date(2020, 1, 1), dt.date(2020, 1, 8), dt.date(2020, 1, 13), 21, 2, 10),
         ("SO3", "P", None, dt.date(2020, 1, 8), None, 20, 2, 10)],
        "sls_ord_num string, sls_prd_key string, sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
        "sls_sales int, sls_quantity int, sls_price int")
    assert [r.sls_ord_num for r in quality.check_sales_dates(sales).collect()] == [" SO1"]
    assert [tuple(r) for r in quality.check_sales_identity(sales).collect()] == [(21, 2, 10)]
    spaces = quality.check_unwanted_spaces({"crm_sales_details": sales}, {"crm_sales_details": ["sls_ord_num"]})
    assert [r.value for r in spaces.collect()] == [" SO1"]


def test_product_line_codes(spark):
    df = spark.createDataFrame([(1, "R "), (2, "m"), (3, " R"), (4, None), (5, "M"), (6, "t  ")],
                               "prd_id long, prd_line string")
    assert sorted(r.prd_id for r in quality.check_product_line_codes(df).collect()) == [2, 3, 4, 6]


def test_suite_counts_every_check(spark):
    names = quality.suite_check_names()
    counts = spark.createDataFrame([("check_sales_dates", 3), ("check_sales_dates", 2)], "check_name string, violations long")
    got = {r.check_name: r.violations for r in quality.violation_counts(counts, names).collect()}
    assert set(got) == set(names) and got["check_sales_dates"] == 5 and got["check_negative_cost"] == 0


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=-99_999_999, max_value=999_999_999), min_size=1, max_size=40))
def test_integer_dates_match_python(spark, values):
    def expected(v):
        text = str(v)
        if len(text) != 8 or v < 0:
            return None
        try:
            return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
        except ValueError:
            return None

    df = spark.createDataFrame([(v,) for v in values], "d int")
    assert [r[0] for r in df.select(parse_int_date("d")).collect()] == [expected(v) for v in values]


def test_missing_parents_default_and_not_in(spark):
    from pyspark.sql import functions as F

    from quarry.operators.joins import missing_parents

    child = spark.createDataFrame([(1,), (3,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (None,)], "k int")
    assert [r.k for r in missing_parents(child, F.col("k"), parent, F.col("k")).collect()] == [3]
    assert missing_parents(child, F.col("k"), parent, F.col("k"), null_aware=True).collect() == []
    empty = spark.createDataFrame([], "k int")
    assert len(missing_parents(child, F.col("k"), empty, F.col("k"), null_aware=True).collect()) == 3
