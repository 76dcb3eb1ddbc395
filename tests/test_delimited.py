"""Positional parsing of comma-separated lines."""

import datetime as dt

from pyspark.sql import functions as F
from quarry.schemas import BRONZE
from quarry.sources.delimited import parse_fields, split_fields, strip_carriage_return


def _parse(spark, lines, table):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    df = df.withColumn("fields", split_fields(strip_carriage_return(F.col("line"))))
    values, reason = parse_fields(F.col("fields"), BRONZE[table])
    return df.select(*values, reason.alias("reason")).collect()


def test_sales_lines(spark):
    # Made-up landing lines for the test, some deliberately malformed.
    rows = _parse(spark, [
        "SO1,P-1,11000,20260101,20260108,20260113,20,2,10\r",
        "SO2,P-1,,20260101,,,,,\r",
        "SO3,P-1,11000,2026010a,20260108,20260113,20,2,10\r",
        "SO4,P-1,11000,20260101,20260108\r",
        "\r",
        '"SO5,x",P-1,11000,20260101,20260108,20260113,20,2,10\r',
        "SO6,P-1,99999999999999999999,20260101,20260108,20260113,20,2,10\r",
        " SO7,P-1,-5,20260101,20260108,20260113,-20,-2,10\r",
        "SO8,P-1,11000,20260101,20260108,20260113, 20,2,10",
    ], "crm_sales_details")
    assert rows[0].reason is None and rows[0].sls_sales == 20
    assert rows[1].reason is None and rows[1].sls_cust_id is None and rows[1].sls_ship_dt is None
    assert [r.reason for r in rows[2:7]] == ["bad_value", "field_count", "field_count", "field_count", "bad_value"]
    assert rows[7].reason is None and rows[7].sls_ord_num == " SO7" and rows[7].sls_cust_id == -5
    assert rows[8].reason == "bad_value"


def test_customer_lines(spark):
    # Made-up customer records for the test, some deliberately malformed.
    rows = _parse(spark, [
        "11001,AW0000011001, Ann ,Lee,M,F,2026-01-05\r",
        "11002,AW0000011002,Bo,\"Smith, Jr\",S,M,2026-01-05\r",
        "11003,AW0000011003,Cy,Li,S,M,2026-02-30\r",
        "x,AW0000011004,Di,Li,S,M,\r",
    ], "crm_cust_info")
    assert rows[0].reason is None and rows[0].cst_firstname == " Ann " and rows[0].cst_create_date == dt.date(2026, 1, 5)
    assert [r.reason for r in rows[1:]] == ["field_count", "bad_value", "bad_value"]
