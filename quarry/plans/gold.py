"""Gold layer: the star schema of customers, products and sales.

Both dimensions are numbered with a dense surrogate key and checkpointed, so
the fact and every report built in the same run share one set of keys.  The
fact is the silver sales table joined to two-column projections of the
dimensions: the product side is small and broadcast after a size check; the
customer side is broadcast when small, and otherwise as a summary of its
numbering.  Where lines need customer attributes, many customers are shuffled,
those that hold a large share of the lines salted over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.config import BROADCAST_MAX_ROWS, UNKNOWN
from quarry.functions.keys import match_key
from quarry.operators.joins import (
    fits_broadcast,
    left_join_small,
    numbered_runs,
    sized_broadcast,
    with_numbered_keys,
)
from quarry.operators.numbering import number_rows
from quarry.plans.silver import silver_ctes

DIM_CUSTOMERS_COLUMNS = [
    "customer_key",
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
]

DIM_PRODUCTS_COLUMNS = [
    "product_key",
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
]

FACT_SALES_COLUMNS = [
    "order_number",
    "product_key",
    "customer_key",
    "order_date",
    "shipping_date",
    "due_date",
    "sales_amount",
    "quantity",
    "price",
]


def prefer_source(primary: F.Column, fallback: F.Column, unknown: str = UNKNOWN) -> F.Column:
    """``primary`` unless it is unknown, then ``fallback``, then unknown."""
    return F.coalesce(F.nullif(primary, F.lit(unknown)), fallback, F.lit(unknown))


def enrich_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers left-joined to ERP demographics and countries (not yet numbered).

    All three sides join on the same key expression, so the customer side is
    shuffled once and both joins reuse that partitioning.  A customer with
    two demographic or location rows appears once per combination.
    """
    c = customers.withColumn("__ck", match_key("cst_key"))
    a = demographics.select(match_key("cid").alias("__ck"), "bdate", "gen").filter(F.col("__ck").isNotNull())
    loc = locations.select(match_key("cid").alias("__ck"), "cntry").filter(F.col("__ck").isNotNull())
    joined = c.join(a, "__ck", "left").join(loc, "__ck", "left")
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source(F.col("cst_gndr"), F.col("gen")).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension numbered 1 to N by customer id (checkpointed)."""
    enriched = enrich_customers(customers, demographics, locations)
    return number_rows(enriched, ["customer_id"], "customer_key").select(*DIM_CUSTOMERS_COLUMNS)


def current_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The last version of each product key with its category (not yet numbered)."""
    current = products.filter(F.col("prd_end_dt").isNull()).withColumn("__cat", match_key("prd_cat_id"))
    lookup = categories.select(match_key("id").alias("__cat"), "cat", "subcat", "maintenance").filter(
        F.col("__cat").isNotNull()
    )
    joined = current.join(sized_broadcast(lookup), "__cat", "left")
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_sls_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("prd_cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension numbered 1 to N by start date, then product number (checkpointed)."""
    current = current_products(products, categories)
    return number_rows(current, ["start_date", "product_number"], "product_key").select(*DIM_PRODUCTS_COLUMNS)


def wide_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    broadcast_products: bool | None = None,
    broadcast_customers: bool | None = None,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Silver order lines with natural keys swapped for dimension keys, and the attributes of their customer.

    Unmatched lines have NULL there; a customer with several dimension rows
    repeats each of its lines once per row.  A query that groups lines by
    customer attributes takes them from here, without a second join of all
    lines to the customers; columns it does not select are never read.
    """
    customer_keys = customers.withColumn("sls_cust_id", F.col("customer_id"))
    if broadcast_customers is False:
        customer_keys = customer_keys.hint("shuffle_hash")
    with_product = with_product_keys(sales, products, broadcast_products, max_broadcast_rows)
    with_customer = left_join_small(
        with_product, customer_keys, "sls_cust_id", broadcast_customers, max_broadcast_rows, salt_by=_SPREAD
    )
    return _as_fact(with_customer, [c for c in DIM_CUSTOMERS_COLUMNS if not c.endswith("_key")])


# An order's lines of one product: what lines of a hot key are spread by.
_SPREAD = ["sls_ord_num", "__pk"]


def with_product_keys(
    sales: DataFrame, products: DataFrame, broadcast: bool | None = None, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Silver order lines with the ``product_key`` of their product number."""
    keys = products.select(match_key("product_number").alias("__pk"), "product_key").filter(F.col("__pk").isNotNull())
    # A dimension too large to broadcast is still small in each task: hashing it there spares sorting the lines.
    if broadcast is False:
        keys = keys.hint("shuffle_hash")
    # It is broadcast when its checked size allows; otherwise the keys holding a large
    # share of the lines (a best-selling product, or a store account) are salted.
    return left_join_small(sales.withColumn("__pk", match_key("sls_prd_key")), keys, "__pk", broadcast, max_rows, salt_by=_SPREAD)


def _as_fact(lines: DataFrame, further: Sequence[str] = ()) -> DataFrame:
    """Silver order lines with both keys under the fact's column names, and ``further`` columns."""
    return lines.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *further,
    )


def fact_sales(
    sales: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    broadcast_products: bool | None = None,
    broadcast_customers: bool | None = None,
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Silver order lines with natural keys swapped for dimension keys (see :func:`wide_sales`).

    Customers are numbered in the order of their ids.  When they are too many
    to broadcast, a summary of that numbering is, so the lines stay in place.
    """
    if broadcast_customers is None:
        broadcast_customers = fits_broadcast(customers, max_broadcast_rows)
    runs = None if broadcast_customers else numbered_runs(customers, "customer_id", "customer_key", max_broadcast_rows)
    if runs is None:
        wide = wide_sales(sales, products, customers, broadcast_products, broadcast_customers, max_broadcast_rows)
        return wide.select(*FACT_SALES_COLUMNS)
    lines = with_product_keys(sales, products, broadcast_products, max_broadcast_rows)
    return _as_fact(with_numbered_keys(lines, runs, "sls_cust_id", "customer_key"))


def with_attributes(
    fact: DataFrame, dimension: DataFrame, key: str, columns: list[str], broadcast: bool | None = None
) -> DataFrame:
    """Fact rows with ``columns`` of the dimension row that has their ``key``; wide sales have them already."""
    if set(columns) <= set(fact.columns):
        return fact
    return left_join_small(fact, dimension.select(key, *columns), key, broadcast, salt_by=["order_number"])


def flat_sales(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    broadcast_customers: bool | None = None,
    broadcast_products: bool | None = None,
) -> DataFrame:
    """Every fact row with the attributes of its customer and product, in one wide table.

    Keys are unique in their dimension, so no row is lost or repeated; the
    columns of a dimension are NULL where its key is.
    """
    wide = with_attributes(fact, customers, "customer_key", DIM_CUSTOMERS_COLUMNS[1:], broadcast_customers)
    wide = with_attributes(wide, products, "product_key", DIM_PRODUCTS_COLUMNS[1:], broadcast_products)
    measures = [c for c in FACT_SALES_COLUMNS if not c.endswith("_key")]
    return wide.select(*measures, *DIM_CUSTOMERS_COLUMNS, *DIM_PRODUCTS_COLUMNS)


# ---------------------------------------------------------------------------
# The same objects in DuckDB SQL, as WITH items after the silver ones.

_DIM_CUSTOMERS_BODY = """
SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
         first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST,
         gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST) AS customer_key,
       *
FROM (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
         coalesce(nullif(c.cst_gndr, 'n/a'), a.gen, 'n/a') AS gender, a.bdate AS birthdate,
         c.cst_create_date AS create_date
  FROM silver_crm_cust_info c
  LEFT JOIN silver_erp_cust_az12 a ON upper(rtrim(c.cst_key)) = upper(rtrim(a.cid))
  LEFT JOIN silver_erp_loc_a101 l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
)
"""

_DIM_PRODUCTS_BODY = """
SELECT row_number() OVER (ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
         product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
         maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST) AS product_key,
       *
FROM (
  SELECT p.prd_id AS product_id, p.prd_sls_key AS product_number, p.prd_nm AS product_name,
         p.prd_cat_id AS category_id, k.cat AS category, k.subcat AS subcategory, k.maintenance,
         p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_crm_prd_info p
  LEFT JOIN silver_erp_px_cat_g1v2 k ON upper(rtrim(p.prd_cat_id)) = upper(rtrim(k.id))
  WHERE p.prd_end_dt IS NULL
)
"""

_FACT_SALES_BODY = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_crm_sales_details s
LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
"""


def gold_ctes() -> str:
    """``WITH`` items for silver tables, ``dim_customers``, ``dim_products`` and ``fact_sales``."""
    return (
        silver_ctes()
        + f",\ndim_customers AS ({_DIM_CUSTOMERS_BODY}),\ndim_products AS ({_DIM_PRODUCTS_BODY})"
        + f",\nfact_sales AS ({_FACT_SALES_BODY})"
    )


def with_gold(select: str) -> str:
    """A full statement: the gold ``WITH`` items, then ``select``."""
    return f"WITH {gold_ctes()}\n{select}"


DIM_CUSTOMERS_SQL = with_gold("SELECT " + ", ".join(DIM_CUSTOMERS_COLUMNS) + " FROM dim_customers")
DIM_PRODUCTS_SQL = with_gold("SELECT " + ", ".join(DIM_PRODUCTS_COLUMNS) + " FROM dim_products")
FACT_SALES_SQL = with_gold("SELECT * FROM fact_sales")
FLAT_SALES_SQL = with_gold(f"""
SELECT {", ".join("f." + c for c in FACT_SALES_COLUMNS if not c.endswith("_key"))},
       f.customer_key, c.* EXCLUDE (customer_key), f.product_key, p.* EXCLUDE (product_key)
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
""")
