"""Typed schemas of the bronze and silver tables.

Nothing is inferred: sources are read with these schemas, and the layer
tables are created with them.
"""

from __future__ import annotations

from pyspark.sql import types as T

BRONZE = {
    "crm_cust_info": T.StructType(
        [
            T.StructField("cst_id", T.LongType()),
            T.StructField("cst_key", T.StringType()),
            T.StructField("cst_firstname", T.StringType()),
            T.StructField("cst_lastname", T.StringType()),
            T.StructField("cst_marital_status", T.StringType()),
            T.StructField("cst_gndr", T.StringType()),
            T.StructField("cst_create_date", T.DateType()),
        ]
    ),
    "crm_prd_info": T.StructType(
        [
            T.StructField("prd_id", T.LongType()),
            T.StructField("prd_key", T.StringType()),
            T.StructField("prd_nm", T.StringType()),
            T.StructField("prd_cost", T.IntegerType()),
            T.StructField("prd_line", T.StringType()),
            T.StructField("prd_start_dt", T.TimestampNTZType()),
            T.StructField("prd_end_dt", T.TimestampNTZType()),
        ]
    ),
    "crm_sales_details": T.StructType(
        [
            T.StructField("sls_ord_num", T.StringType()),
            T.StructField("sls_prd_key", T.StringType()),
            T.StructField("sls_cust_id", T.LongType()),
            T.StructField("sls_order_dt", T.IntegerType()),
            T.StructField("sls_ship_dt", T.IntegerType()),
            T.StructField("sls_due_dt", T.IntegerType()),
            T.StructField("sls_sales", T.IntegerType()),
            T.StructField("sls_quantity", T.IntegerType()),
            T.StructField("sls_price", T.IntegerType()),
        ]
    ),
    "erp_cust_az12": T.StructType(
        [
            T.StructField("cid", T.StringType()),
            T.StructField("bdate", T.DateType()),
            T.StructField("gen", T.StringType()),
        ]
    ),
    "erp_loc_a101": T.StructType(
        [
            T.StructField("cid", T.StringType()),
            T.StructField("cntry", T.StringType()),
        ]
    ),
    "erp_px_cat_g1v2": T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("cat", T.StringType()),
            T.StructField("subcat", T.StringType()),
            T.StructField("maintenance", T.StringType()),
        ]
    ),
}

# Source tables in load order: CRM first, then ERP.
TABLES = list(BRONZE)

LOAD_STAMP = T.StructField("dwh_create_date", T.TimestampNTZType())


def _silver(name: str) -> T.StructType:
    fields = list(BRONZE[name].fields)
    if name == "crm_prd_info":
        fields = [
            T.StructField("prd_id", T.LongType()),
            T.StructField("prd_cat_id", T.StringType()),
            T.StructField("prd_sls_key", T.StringType()),
            T.StructField("prd_nm", T.StringType()),
            T.StructField("prd_cost", T.IntegerType()),
            T.StructField("prd_line", T.StringType()),
            T.StructField("prd_start_dt", T.DateType()),
            T.StructField("prd_end_dt", T.DateType()),
        ]
    elif name == "crm_sales_details":
        fields = [
            T.StructField(f.name, T.DateType()) if f.name.endswith("_dt") else f for f in fields
        ]
    return T.StructType(fields + [LOAD_STAMP])


SILVER = {name: _silver(name) for name in TABLES}

# Landing sales lines carry the nine sales columns; customer lines the seven customer columns.
LANDING_SALES_COLUMNS = [f.name for f in BRONZE["crm_sales_details"].fields]
LANDING_CUSTOMER_COLUMNS = [f.name for f in BRONZE["crm_cust_info"].fields]
