"""Silver layer: cleaned copies of the six bronze tables.

Each function takes the bronze DataFrame and returns the silver one.  Only
the customer table (newest record per id, an aggregation) and the product
table (validity end from the next version, a range sort) need a shuffle;
the others are single projections that run where the data is read.

The ``*_SQL`` constants state the same tables in DuckDB SQL over tables
registered under their bronze names; the tests compare both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.config import AS_OF, LOAD_TS
from quarry.functions.codes import (
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    country_label,
    map_codes,
    rtrimmed_upper,
)
from quarry.functions.dates import parse_int_date
from quarry.functions.keys import match_key
from quarry.functions.measures import repair_price, repair_quantity, repair_sales
from quarry.operators.dedup import latest_per_key
from quarry.operators.sequence import next_within_key


def load_stamp(load_ts: dt.datetime) -> F.Column:
    """The load timestamp as a TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(load_ts.isoformat(sep=" ")).cast("timestamp_ntz").alias("dwh_create_date")


def silver_crm_cust_info(bronze: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """One clean row per customer id: the newest record, trimmed names, labelled codes."""
    newest = latest_per_key(bronze.filter(F.col("cst_id").isNotNull()), ["cst_id"], "cst_create_date")
    return newest.select(
        F.col("cst_id").cast("long").alias("cst_id"),
        "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        map_codes("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        map_codes("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
        load_stamp(load_ts),
    )


def silver_crm_prd_info(bronze: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Every product version, key split in two, cost defaulted, line labelled.

    A version is valid until the day before the next version of the same key
    starts; the source end date is ignored.
    """
    start = F.to_date("prd_start_dt")
    versions = next_within_key(
        bronze,
        match_key("prd_key"),
        [F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first()],
        start,
        "__next_start",
    )
    return versions.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        F.replace(F.substr("prd_key", F.lit(1), F.lit(5)), F.lit("-"), F.lit("_")).alias("prd_cat_id"),
        F.substr("prd_key", F.lit(7)).alias("prd_sls_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).cast("int").alias("prd_cost"),
        map_codes("prd_line", PRODUCT_LINE, rtrimmed_upper).alias("prd_line"),
        start.alias("prd_start_dt"),
        F.date_sub(F.col("__next_start"), 1).alias("prd_end_dt"),
        load_stamp(load_ts),
    )


def silver_crm_sales_details(bronze: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """Order lines with parsed dates and repaired measures; no line is dropped."""
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return bronze.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_sales(s, q, p).alias("sls_sales"),
        repair_quantity(q).alias("sls_quantity"),
        repair_price(s, q, p).alias("sls_price"),
        load_stamp(load_ts),
    )


def silver_erp_cust_az12(
    bronze: DataFrame, as_of: dt.date = AS_OF, load_ts: dt.datetime = LOAD_TS
) -> DataFrame:
    """ERP demographics: id aligned to the CRM key, future birth dates removed, gender labelled."""
    cid = F.col("cid")
    return bronze.select(
        F.when(F.upper(F.substr(cid, F.lit(1), F.lit(3))) == "NAS", F.substr(cid, F.lit(4)))
        .otherwise(cid)
        .alias("cid"),
        F.when(F.col("bdate") <= F.lit(as_of), F.col("bdate")).alias("bdate"),
        map_codes("gen", ERP_GENDER).alias("gen"),
        load_stamp(load_ts),
    )


def silver_erp_loc_a101(bronze: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """ERP countries: dashes removed from the id, country codes expanded."""
    return bronze.select(
        F.translate("cid", "-", "").alias("cid"),
        country_label("cntry").alias("cntry"),
        load_stamp(load_ts),
    )


def silver_erp_px_cat_g1v2(bronze: DataFrame, load_ts: dt.datetime = LOAD_TS) -> DataFrame:
    """The category lookup unchanged, with the load timestamp."""
    return bronze.select("id", "cat", "subcat", "maintenance", load_stamp(load_ts))


# ---------------------------------------------------------------------------
# The same tables in DuckDB SQL, for comparison in tests.

LOAD_TS_SQL = f"TIMESTAMP '{LOAD_TS.isoformat(sep=' ')}'"
AS_OF_SQL = f"DATE '{AS_OF.isoformat()}'"


def _int_date_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} BETWEEN 10000000 AND 99999999 "
        f"THEN CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END"
    )


SILVER_CRM_CUST_INFO_SQL = f"""
SELECT CAST(cst_id AS BIGINT) AS cst_id, cst_key,
       trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
       CASE upper(trim(cst_marital_status)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE 'n/a' END
         AS cst_marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date, {LOAD_TS_SQL} AS dwh_create_date
FROM crm_cust_info
WHERE cst_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY cst_id
  ORDER BY cst_create_date IS NOT NULL DESC, cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST,
           cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST,
           cst_gndr DESC NULLS LAST) = 1
"""

SILVER_CRM_PRD_INFO_SQL = f"""
SELECT CAST(prd_id AS BIGINT) AS prd_id,
       replace(substr(prd_key, 1, 5), '-', '_') AS prd_cat_id,
       substr(prd_key, 7) AS prd_sls_key,
       prd_nm,
       CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
       CASE upper(rtrim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(CAST(prd_start_dt AS DATE)) OVER (
              PARTITION BY upper(rtrim(prd_key)) ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST)
            - INTERVAL 1 DAY AS DATE) AS prd_end_dt,
       {LOAD_TS_SQL} AS dwh_create_date
FROM crm_prd_info
"""

SILVER_CRM_SALES_DETAILS_SQL = f"""
SELECT sls_ord_num, sls_prd_key, CAST(sls_cust_id AS BIGINT) AS sls_cust_id,
       {_int_date_sql('sls_order_dt')} AS sls_order_dt,
       {_int_date_sql('sls_ship_dt')} AS sls_ship_dt,
       {_int_date_sql('sls_due_dt')} AS sls_due_dt,
       CAST(CASE WHEN sls_sales > 0 AND (abs(CAST(sls_quantity AS BIGINT) * sls_price) IS NULL
                                         OR sls_sales = abs(CAST(sls_quantity AS BIGINT) * sls_price))
                 THEN sls_sales ELSE abs(CAST(sls_quantity AS BIGINT) * sls_price) END AS INTEGER) AS sls_sales,
       abs(sls_quantity) AS sls_quantity,
       CAST(CASE WHEN sls_price > 0 THEN sls_price
                 ELSE abs(CAST(sls_sales AS BIGINT)) // abs(nullif(CAST(sls_quantity AS BIGINT), 0)) END
            AS INTEGER) AS sls_price,
       {LOAD_TS_SQL} AS dwh_create_date
FROM crm_sales_details
"""

SILVER_ERP_CUST_AZ12_SQL = f"""
SELECT CASE WHEN upper(substr(cid, 1, 3)) = 'NAS' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate <= {AS_OF_SQL} THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       {LOAD_TS_SQL} AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_ERP_LOC_A101_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN trim(cntry) IS NULL OR trim(cntry) = '' THEN 'n/a'
            WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
            ELSE cntry END AS cntry,
       {LOAD_TS_SQL} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_ERP_PX_CAT_G1V2_SQL = f"""
SELECT id, cat, subcat, maintenance, {LOAD_TS_SQL} AS dwh_create_date FROM erp_px_cat_g1v2
"""

SILVER_SQL = {
    "crm_cust_info": SILVER_CRM_CUST_INFO_SQL,
    "crm_prd_info": SILVER_CRM_PRD_INFO_SQL,
    "crm_sales_details": SILVER_CRM_SALES_DETAILS_SQL,
    "erp_cust_az12": SILVER_ERP_CUST_AZ12_SQL,
    "erp_loc_a101": SILVER_ERP_LOC_A101_SQL,
    "erp_px_cat_g1v2": SILVER_ERP_PX_CAT_G1V2_SQL,
}


def silver_ctes() -> str:
    """``WITH`` items naming each silver table ``silver_<bronze name>``."""
    return ",\n".join(f"silver_{name} AS ({sql})" for name, sql in SILVER_SQL.items())
