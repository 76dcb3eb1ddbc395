"""Cleansing rules on small hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.functions.codes import PRODUCT_LINE, country_label, map_codes, rtrimmed_upper
from quarry.functions.dates import parse_int_date, parse_iso_date
from quarry.functions.measures import repair_price, repair_quantity, repair_sales, round2
from quarry.plans.gold import prefer_source
from quarry.plans.silver import silver_crm_cust_info, silver_crm_prd_info, silver_erp_cust_az12


def test_measure_repairs_read_raw_values(spark):
    cases = [
        ((20, 2, 10), (20, 2, 10)),
        ((None, 2, 10), (20, 2, 10)),
        ((-20, 2, 10), (20, 2, 10)),
        ((21, 2, 10), (20, 2, 10)),
        ((20, -2, 10), (20, 2, 10)),
        ((20, 2, None), (20, 2, 10)),
        ((20, 2, -10), (20, 2, 10)),
        ((25, 2, None), (25, 2, 12)),
        ((30, 2, -10), (20, 2, 15)),
        ((20, 2, 0), (0, 2, 10)),
        ((20, 0, 10), (0, 0, 10)),
        ((20, 0, None), (20, 0, None)),
        ((-20, 2, None), (None, 2, 10)),
        ((None, 2, None), (None, 2, None)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "s int, q int, p int")
    got = df.select(repair_sales("s", "q", "p"), repair_quantity("q"), repair_price("s", "q", "p")).collect()
    assert [tuple(r) for r in got] == [c[1] for c in cases]


def test_integer_dates(spark):
    values = [20101229, 0, 5489, 20130230, -1234567, None, 20240229, 20230229, 123456789, 10000101]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    got = [r[0] for r in df.select(parse_int_date("d")).collect()]
    assert got == [dt.date(2010, 12, 29), None, None, None, None, None, dt.date(2024, 2, 29), None, None,
                   dt.date(1000, 1, 1)]


def test_iso_dates(spark):
    values = ["2026-01-05", "2026-1-05", "2026-02-30", "", None, "2026-01-05 ", "abcd-ef-gh"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(parse_iso_date("d")).collect()]
    assert got == [dt.date(2026, 1, 5), None, None, None, None, None, None]


def test_product_line_and_country_labels(spark):
    lines = spark.createDataFrame([("R ",), ("m",), (" R",), (None,), ("t\t",)], "c string")
    got = [r[0] for r in lines.select(map_codes("c", PRODUCT_LINE, rtrimmed_upper)).collect()]
    assert got == ["Road", "Mountain", "n/a", "n/a", "n/a"]
    countries = spark.createDataFrame([(" DE",), ("usa",), (" ",), (" France",), (None,), ("US ",)], "c string")
    got = [r[0] for r in countries.select(country_label("c")).collect()]
    assert got == ["Germany", "United States", "n/a", " France", "n/a", "United States"]


def test_newest_customer_record_wins(spark):
    # Made-up customer records for the test.
    rows = [
        (1, "AW1", " Ann ", "Lee", "m", "f", dt.date(2020, 1, 1)),
        (1, "AW1", "Ann", "Lee", "S", "F", dt.date(2020, 2, 1)),
        (1, "AW1", "Stale", "Lee", "S", "F", None),
        (None, "AW9", "No", "Id", "M", "M", dt.date(2021, 1, 1)),
        (2, "AW2 ", "\tBo", None, None, " x ", None),
    ]
    df = spark.createDataFrame(rows, "cst_id long, cst_key string, cst_firstname string, cst_lastname string, "
                                     "cst_marital_status string, cst_gndr string, cst_create_date date")
    got = {r.cst_id: r for r in silver_crm_cust_info(df).collect()}
    assert set(got) == {1, 2}
    assert got[1].cst_create_date == dt.date(2020, 2, 1) and got[1].cst_marital_status == "Single"
    assert got[2].cst_key == "AW2 " and got[2].cst_firstname == "\tBo" and got[2].cst_gndr == "n/a"


def test_validity_end_from_next_version(spark):
    rows = [
        (3, "CA-TN-P1", "x", None, "R ", dt.datetime(2013, 7, 1), None),
        (1, "CA-TN-P1", "x", 5, "R ", dt.datetime(2011, 7, 1), dt.datetime(2000, 1, 1)),
        (2, "ca-tn-p1 ", "x", -3, "m", dt.datetime(2012, 7, 1), None),
    ]
    df = spark.createDataFrame(rows, "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                                     "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    got = {r.prd_id: r for r in silver_crm_prd_info(df).collect()}
    assert got[1].prd_end_dt == dt.date(2012, 6, 30)
    assert got[2].prd_end_dt == dt.date(2013, 6, 30)
    assert got[3].prd_end_dt is None
    assert (got[1].prd_cat_id, got[1].prd_sls_key) == ("CA_TN", "P1")
    assert got[3].prd_cost == 0 and got[2].prd_cost == -3


def test_erp_id_prefix_and_future_births(spark):
    rows = [("NASAW1", dt.date(2050, 1, 1), "male"), ("nasAW1", dt.date(1880, 1, 1), " Female "), ("AW1", None, "?")]
    df = spark.createDataFrame(rows, "cid string, bdate date, gen string")
    got = silver_erp_cust_az12(df, as_of=dt.date(2026, 3, 31)).collect()
    assert [r.cid for r in got] == ["AW1", "AW1", "AW1"]
    assert [r.bdate for r in got] == [None, dt.date(1880, 1, 1), None]
    assert [r.gen for r in got] == ["Male", "Female", "n/a"]


def test_gender_fallback(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "crm string, erp string")
    got = [r[0] for r in df.select(prefer_source(F.col("crm"), F.col("erp"))).collect()]
    assert got == ["Male", "Female", "n/a"]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 1000), (1, 3), (2, 3), (5, 0), (None, 2), (0, 7), (125, 1000)], "n long, d long")
    assert [r[0] for r in df.select(round2("n", "d")).collect()] == [1.01, 0.33, 0.67, None, None, 0.0, 0.13]
