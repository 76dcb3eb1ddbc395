"""Product questions that need more than the current product row: margins at past costs, and baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.keys import match_key
from quarry.operators.joins import left_join_small
from quarry.operators.sequence import as_of_join
from quarry.plans.silver import silver_ctes

# Products of one order that are paired with each other in one row; larger orders are split.
BLOCK_PRODUCTS = 100


def product_margin_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly sales, cost and margin per product, at the cost valid on each order date.

    ``sales`` and ``products`` are the silver tables.  A line counts as costed
    if a version of its product had started by then and it has sales and a
    quantity; lines before the first version stay uncosted.  Lines are added up
    by product and day before they are matched with versions.
    """
    s, q = F.col("sls_sales").cast("long"), F.col("sls_quantity").cast("long")
    daily = (
        sales.where("sls_order_dt is not null")
        .groupBy(match_key("sls_prd_key").alias("product_number"), "sls_order_dt")
        .agg(
            F.sum(s).alias("sales"),
            F.sum(F.when(q.isNotNull(), s)).alias("costed_sales"),
            F.sum(F.when(s.isNotNull(), q)).alias("costed_quantity"),
        )
    )
    # Of versions that start on the same day, the one with the greatest id, then cost, counts.
    versions = products.groupBy(match_key("prd_sls_key").alias("version_of"), "prd_start_dt").agg(
        F.max(F.struct("prd_id", "prd_cost")).alias("newest")
    )
    versions = versions.select("version_of", "prd_start_dt", F.col("newest.prd_cost").cast("long").alias("cost"))
    costed = as_of_join(daily, "product_number", "sls_order_dt", versions, "version_of", "prd_start_dt", "version")
    known = F.col("version").isNotNull()
    yearly = costed.groupBy(F.year("sls_order_dt").alias("order_year"), "product_number").agg(
        F.sum("sales").alias("total_sales_amount"),
        F.sum(F.when(known, F.col("costed_sales"))).alias("costed_sales_amount"),
        F.sum(F.col("costed_quantity") * F.col("version.cost")).alias("total_cost"),
    )
    return yearly.withColumn("gross_margin", F.col("costed_sales_amount") - F.col("total_cost"))


def _pairs_within(products: str) -> Column:
    """All pairs (a, b) of a sorted array, a before b."""
    rest = f"slice({products}, i + 2, size({products}))"
    return F.explode(F.expr(f"flatten(transform({products}, (a, i) -> transform({rest}, b -> struct(a, b))))"))


def products_bought_together(sales: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    ``sales`` are bronze order lines; lines without order or product number are
    left out.  An order is the set of its products.  Orders with the same
    products are paired once and counted with their number.  Larger orders are
    split into blocks of about ``block_products``, whose pairs are made in
    separate rows.
    """
    items = (
        sales.select(match_key("sls_ord_num").alias("order"), match_key("sls_prd_key").alias("product"))
        .where("order is not null and product is not null")
        .distinct()
    )
    sizes = items.groupBy("order").agg(F.count("*").alias("n"))
    block = F.pmod(F.xxhash64("product"), F.ceil(F.col("n") / block_products))
    blocks = items.join(sizes, "order").groupBy("order", "n", block.alias("block")).agg(
        F.sort_array(F.collect_list("product")).alias("products")
    )
    alike = blocks.groupBy("products").agg(F.count("*").alias("n"))
    within = alike.where("size(products) > 1").select(_pairs_within("products").alias("pair"), "n").select("pair.a", "pair.b", "n")
    split = blocks.where(F.col("n") > block_products)
    other = split.select("order", F.col("block").alias("other_block"), F.col("products").alias("others"))
    between = (
        split.join(other, "order").where("block < other_block")
        .select(F.explode("products").alias("x"), "others").select("x", F.explode("others").alias("y"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), F.lit(1).cast("long").alias("n"))
    )
    together = within.unionByName(between).groupBy("a", "b").agg(F.sum("n").alias("orders_together"))
    per_product = items.groupBy("product").agg(F.count("*").alias("orders"))
    total = sizes.count()
    for side in ("a", "b"):
        counts = per_product.select(F.col("product").alias(side), F.col("orders").alias(f"orders_{side}"))
        together = left_join_small(together, counts, side, salt_hot_keys=False)
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results by comparing every line with every version, and every two lines of an order.

PRODUCT_MARGIN_BY_YEAR_SQL = f"""
WITH {silver_ctes()},
lines AS (SELECT row_number() OVER () AS line, * FROM silver_crm_sales_details WHERE sls_order_dt IS NOT NULL),
costed AS (
  SELECT l.line, arg_max(p.prd_cost, (coalesce(p.prd_start_dt, DATE '0001-01-01'), coalesce(p.prd_id, -1), p.prd_cost)) AS cost
  FROM lines l JOIN silver_crm_prd_info p ON upper(rtrim(l.sls_prd_key)) = upper(rtrim(p.prd_sls_key))
   AND (p.prd_start_dt IS NULL OR p.prd_start_dt <= l.sls_order_dt)
  WHERE l.sls_sales IS NOT NULL AND l.sls_quantity IS NOT NULL
  GROUP BY l.line
)
SELECT *, costed_sales_amount - total_cost AS gross_margin FROM (
  SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, upper(rtrim(sls_prd_key)) AS product_number,
         CAST(sum(sls_sales) AS BIGINT) AS total_sales_amount,
         CAST(sum(CASE WHEN cost IS NOT NULL THEN sls_sales END) AS BIGINT) AS costed_sales_amount,
         CAST(sum(CAST(sls_quantity AS BIGINT) * cost) AS BIGINT) AS total_cost
  FROM lines LEFT JOIN costed USING (line) GROUP BY 1, 2)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
  SELECT DISTINCT upper(rtrim(sls_ord_num)) AS o, upper(rtrim(sls_prd_key)) AS p FROM crm_sales_details
  WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
), totals AS (SELECT p, count(*) AS n FROM items GROUP BY p)
SELECT x.p AS product_a, y.p AS product_b, count(*) AS orders_together, any_value(a.n) AS orders_a, any_value(b.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM items) / (any_value(a.n)::DOUBLE * any_value(b.n)) AS lift
FROM items x JOIN items y ON x.o = y.o AND x.p < y.p JOIN totals a ON a.p = x.p JOIN totals b ON b.p = y.p
GROUP BY 1, 2
"""
