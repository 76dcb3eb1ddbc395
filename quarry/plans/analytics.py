"""Analytic queries over the sales fact: trends, running totals, shares, segments.

Aggregations run with partial (map-side) aggregation, so a hot customer or
product is reduced before the shuffle.  The only unpartitioned windows run
over already aggregated rows (one per month, year or category), and each
result is sorted by its period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import month_boundaries
from quarry.functions.keys import match_key
from quarry.functions.kpis import cost_range, customer_segment
from quarry.operators.joins import left_join_small
from quarry.plans.gold import with_attributes, with_gold

# HyperLogLog sketch size for estimated distinct customers: 2**16 buckets give a
# relative standard error near 0.4%, so a 2% bound sits about five errors out.
SKETCH_LG_BUCKETS = 16


def _dated(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_date").isNotNull())


def _three_measures(distinct_customers: Column | None = None) -> list[Column]:
    customers = F.count_distinct("customer_key") if distinct_customers is None else distinct_customers
    return [
        F.sum("sales_amount").alias("total_sales_amount"),
        customers.alias("total_customers"),
        F.sum("quantity").alias("total_quantity"),
    ]


def sales_by_day(fact: DataFrame) -> DataFrame:
    """Total sales per order date."""
    return (
        _dated(fact)
        .groupBy("order_date")
        .agg(F.sum("sales_amount").alias("total_sales_amount"))
        .orderBy("order_date")
    )


def sales_by_month_of_year(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and quantity per month number, years pooled."""
    return (
        _dated(fact)
        .groupBy(F.month("order_date").alias("order_date_month"))
        .agg(*_three_measures())
        .orderBy("order_date_month")
    )


def sales_by_month(fact: DataFrame, distinct_customers: Column | None = None) -> DataFrame:
    """Sales, distinct customers and quantity per calendar month (first day of the month)."""
    return (
        _dated(fact)
        .groupBy(F.trunc("order_date", "month").alias("order_date_trunc_month"))
        .agg(*_three_measures(distinct_customers))
        .orderBy("order_date_trunc_month")
    )


def sales_by_year_month(fact: DataFrame) -> DataFrame:
    """Sales, distinct customers and quantity per year and month number."""
    return (
        _dated(fact)
        .groupBy(F.year("order_date").alias("order_date_year"), F.month("order_date").alias("order_date_month"))
        .agg(*_three_measures())
        .orderBy("order_date_year", "order_date_month")
    )


def sales_by_year(fact: DataFrame, distinct_customers: Column | None = None) -> DataFrame:
    """Sales, distinct customers and quantity per calendar year."""
    return (
        _dated(fact)
        .groupBy(F.year("order_date").alias("order_date_year"))
        .agg(*_three_measures(distinct_customers))
        .orderBy("order_date_year")
    )


def estimated_distinct(c: str, lg_buckets: int = SKETCH_LG_BUCKETS) -> Column:
    """Distinct count of ``c`` estimated with a HyperLogLog sketch.

    The sketch is bounded in size (sparse while a group is small), so the
    aggregation stays one partial-then-final pass at any scale, and sketches
    of different partitions merge exactly.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_buckets))


def approx_customers_by_month(fact: DataFrame, lg_buckets: int = SKETCH_LG_BUCKETS) -> DataFrame:
    """As :func:`sales_by_month`, with the distinct customer count estimated."""
    return sales_by_month(fact, estimated_distinct("customer_key", lg_buckets))


def approx_customers_by_year(fact: DataFrame, lg_buckets: int = SKETCH_LG_BUCKETS) -> DataFrame:
    """As :func:`sales_by_year`, with the distinct customer count estimated."""
    return sales_by_year(fact, estimated_distinct("customer_key", lg_buckets))


def _running(fact: DataFrame, period: Column, period_name: str, total_name: str) -> DataFrame:
    per_period = _dated(fact).groupBy(period.alias(period_name)).agg(F.sum("sales_amount").alias("total_sales_amount"))
    # One row per period: the global running window is small.
    upto = Window.orderBy(period_name).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_period.select(
        period_name, "total_sales_amount", F.sum("total_sales_amount").over(upto).alias(total_name)
    ).orderBy(period_name)


def running_sales_by_month(fact: DataFrame) -> DataFrame:
    """Monthly sales and their running total over all months, never reset."""
    return _running(fact, F.trunc("order_date", "month"), "order_date_month", "sales_running_total")


def running_sales_by_year(fact: DataFrame) -> DataFrame:
    """Yearly sales (year as 1 January) and their running total."""
    return _running(fact, F.trunc("order_date", "year"), "order_date_year", "running_total")


def _with_product(
    fact: DataFrame, products: DataFrame, columns: list[str], broadcast: bool | None = None
) -> DataFrame:
    return with_attributes(fact, products, "product_key", columns, broadcast)


def product_year_performance(fact: DataFrame, products: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Each product name's yearly sales against its own average and its previous year."""
    # Lines are added up by key before the dimension is joined, so at most one row per product and year is.
    by_key = _dated(fact).groupBy(F.year("order_date").alias("order_year"), "product_key").agg(
        F.sum("sales_amount").alias("sales_amount")
    )
    joined = left_join_small(by_key, products.select("product_key", "product_name"), "product_key", broadcast, salt_hot_keys=False)
    yearly = joined.groupBy("order_year", match_key("product_name").alias("__name")).agg(
        F.min("product_name").alias("product_name"), F.sum("sales_amount").alias("sales_by_year")
    )
    # One row per (name, year): partitioning by name keeps each product's years together.
    by_name = Window.partitionBy("__name")
    in_order = by_name.orderBy("order_year")
    exact_avg = F.when(
        F.count("sales_by_year").over(by_name) > 0,
        _trunc_div(F.sum("sales_by_year").over(by_name), F.count("sales_by_year").over(by_name)),
    )
    diff = F.col("sales_by_year") - F.col("total_avg_sales")
    prev_diff = F.col("sales_by_year") - F.col("previous_year_sales")
    return (
        yearly.select(
            "order_year",
            "product_name",
            "__name",
            "sales_by_year",
            exact_avg.alias("total_avg_sales"),
            F.lag("sales_by_year").over(in_order).alias("previous_year_sales"),
        )
        .select(
            "order_year",
            "product_name",
            "sales_by_year",
            "total_avg_sales",
            diff.alias("avg_sales_diff"),
            F.when(diff > 0, "Increase").when(diff < 0, "Decrease").otherwise("Average").alias("avg_change"),
            "previous_year_sales",
            F.when(F.col("previous_year_sales").isNull(), "n/a")
            .when(prev_diff > 0, "Increase")
            .when(prev_diff < 0, "Decrease")
            .otherwise("No change")
            .alias("previous_year_difference"),
            "__name",
        )
        .orderBy(F.col("__name").asc_nulls_first(), "order_year")
        .drop("__name")
    )


def _trunc_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncating toward zero, exact for long inputs."""
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    magnitude = (F.abs(n) - F.abs(n) % F.abs(d)) / F.abs(d)
    negative = (n < 0) != (d < 0)
    return F.when(negative, -magnitude).otherwise(magnitude).cast("long")


def percent_label(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to two decimals, as text with ``%``.

    Written in shortest form without trailing zeros: ``12.5%``, ``50%``, ``7.25%``.
    """
    p = part.cast("decimal(38,0)")
    w = F.nullif(whole.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    top, bottom = F.abs(p) * 20000 + F.abs(w), F.abs(w) * 2
    hundredths = ((top - top % bottom) / bottom).cast("long")
    sign = F.when(F.signum(p) * F.signum(w) < 0, "-").otherwise("")
    text = F.concat(
        sign,
        F.floor(hundredths / 100).cast("long").cast("string"),
        F.lit("."),
        F.lpad((hundredths % 100).cast("string"), 2, "0"),
    )
    return F.concat(F.regexp_replace(text, r"\.?0+$", ""), F.lit("%"))


def category_share(fact: DataFrame, products: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Each category's sales, the overall total and its share as a percentage label."""
    by_key = fact.groupBy("product_key").agg(F.sum("sales_amount").alias("sales_amount"))
    joined = left_join_small(by_key, products.select("product_key", "category"), "product_key", broadcast, salt_hot_keys=False)
    per_category = joined.groupBy(match_key("category").alias("__cat")).agg(
        F.min("category").alias("category"), F.sum("sales_amount").alias("total_sales_amount")
    )
    # One row per category: the grand-total window is small.
    overall = F.sum("total_sales_amount").over(Window.partitionBy())
    return (
        per_category.select("category", "total_sales_amount", overall.alias("overall_sales"))
        .withColumn("percentage_of_total", percent_label(F.col("total_sales_amount"), F.col("overall_sales")))
        .orderBy(F.col("percentage_of_total").desc_nulls_last(), F.col("category").asc_nulls_first())
    )


def product_cost_ranges(products: DataFrame) -> DataFrame:
    """Number of current products per cost band."""
    return (
        products.groupBy(cost_range("cost").alias("cost_range"))
        .agg(F.count("product_key").alias("total_products"))
        .orderBy("cost_range")
    )


def customer_spending(fact: DataFrame) -> DataFrame:
    """Per customer key (NULL keys as one group): spending, lifespan and segment."""
    per_customer = fact.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("spending"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    lifespan = month_boundaries("first_order", "last_order")
    return per_customer.select(
        "customer_key",
        "spending",
        lifespan.alias("lifespan"),
        customer_segment(lifespan, F.col("spending")).alias("segment"),
    )


def customer_segment_counts(fact: DataFrame) -> DataFrame:
    """Number of customers per segment; the NULL-key group can add a segment with 0."""
    return (
        customer_spending(fact)
        .groupBy(F.col("segment").alias("client_segments"))
        .agg(F.count("customer_key").alias("total_customers"))
        .select("total_customers", "client_segments")
        .orderBy("client_segments")
    )


def sales_by_category_month(fact: DataFrame, products: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Monthly sales, quantity and distinct customers split by product category."""
    joined = _with_product(_dated(fact), products, ["category"], broadcast)
    return (
        joined.groupBy(F.trunc("order_date", "month").alias("order_date_trunc_month"), match_key("category").alias("__cat"))
        .agg(
            F.min("category").alias("category"),
            F.sum("sales_amount").alias("total_sales_amount"),
            F.sum("quantity").alias("total_quantity"),
            F.count_distinct("customer_key").alias("total_customers"),
        )
        .orderBy("order_date_trunc_month", F.col("__cat").asc_nulls_first())
        .drop("__cat")
    )


def sales_by_country_year(fact: DataFrame, customers: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Yearly sales, distinct orders and distinct customers per customer country."""
    joined = with_attributes(_dated(fact), customers, "customer_key", ["country"], broadcast)
    return (
        joined.groupBy(F.year("order_date").alias("order_date_year"), "country")
        .agg(
            F.sum("sales_amount").alias("total_sales_amount"),
            F.count_distinct(match_key("order_number")).alias("total_orders"),
            F.count_distinct("customer_key").alias("total_customers"),
        )
        .orderBy("order_date_year", F.col("country").asc_nulls_first())
    )


def sales_by_product_line_year(fact: DataFrame, products: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Yearly sales, quantity and distinct customers per product line label."""
    joined = _with_product(_dated(fact), products, ["product_line"], broadcast)
    return (
        joined.groupBy(F.year("order_date").alias("order_date_year"), "product_line")
        .agg(
            F.sum("sales_amount").alias("total_sales_amount"),
            F.sum("quantity").alias("total_quantity"),
            F.count_distinct("customer_key").alias("total_customers"),
        )
        .orderBy("order_date_year", F.col("product_line").asc_nulls_first())
    )


def customer_first_order_cohorts(fact: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, with their activity in each later month.

    Lines are reduced to one row per customer and month first, so the window
    that finds a customer's first month sees few rows, however much it buys.
    """
    lines = _dated(fact).filter(F.col("customer_key").isNotNull())
    monthly = lines.groupBy("customer_key", F.trunc("order_date", "month").alias("order_month")).agg(
        F.sum("sales_amount").alias("sales_amount")
    )
    first = F.min("order_month").over(Window.partitionBy("customer_key"))
    return (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count(F.lit(1)).alias("active_customers"),
            F.sum("sales_amount").alias("total_sales_amount"),
        )
        .select(
            "cohort_month",
            "order_month",
            month_boundaries("cohort_month", "order_month").alias("months_since_first"),
            "active_customers",
            "total_sales_amount",
        )
        .orderBy("cohort_month", "order_month")
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results.

_MEASURES_SQL = """CAST(sum(sales_amount) AS BIGINT) AS total_sales_amount,
       count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity"""

SALES_BY_DAY_SQL = with_gold("""
SELECT order_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales_amount
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY order_date ORDER BY order_date
""")

SALES_BY_MONTH_OF_YEAR_SQL = with_gold(f"""
SELECT CAST(month(order_date) AS INTEGER) AS order_date_month, {_MEASURES_SQL}
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
""")

SALES_BY_MONTH_SQL = with_gold(f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date_trunc_month, {_MEASURES_SQL}
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
""")

SALES_BY_YEAR_MONTH_SQL = with_gold(f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_date_year, CAST(month(order_date) AS INTEGER) AS order_date_month,
       {_MEASURES_SQL}
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
""")

SALES_BY_YEAR_SQL = with_gold(f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_date_year, {_MEASURES_SQL}
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
""")

RUNNING_SALES_BY_MONTH_SQL = with_gold("""
SELECT order_date_month, total_sales_amount,
       CAST(sum(total_sales_amount) OVER (ORDER BY order_date_month) AS BIGINT) AS sales_running_total
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date_month,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales_amount
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
ORDER BY 1
""")

RUNNING_SALES_BY_YEAR_SQL = with_gold("""
SELECT order_date_year, total_sales_amount,
       CAST(sum(total_sales_amount) OVER (ORDER BY order_date_year) AS BIGINT) AS running_total
FROM (SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date_year,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales_amount
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
ORDER BY 1
""")

PRODUCT_YEAR_PERFORMANCE_SQL = with_gold("""
, yearly AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, upper(rtrim(p.product_name)) AS name_key,
         min(p.product_name) AS product_name, CAST(sum(f.sales_amount) AS BIGINT) AS sales_by_year
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2
), scored AS (
  SELECT *, CAST(sum(sales_by_year) OVER (PARTITION BY name_key) // count(sales_by_year) OVER (PARTITION BY name_key)
                 AS BIGINT) AS total_avg_sales,
         lag(sales_by_year) OVER (PARTITION BY name_key ORDER BY order_year) AS previous_year_sales
  FROM yearly
)
SELECT order_year, product_name, sales_by_year, total_avg_sales, sales_by_year - total_avg_sales AS avg_sales_diff,
       CASE WHEN sales_by_year - total_avg_sales > 0 THEN 'Increase'
            WHEN sales_by_year - total_avg_sales < 0 THEN 'Decrease' ELSE 'Average' END AS avg_change,
       previous_year_sales,
       CASE WHEN previous_year_sales IS NULL THEN 'n/a'
            WHEN sales_by_year - previous_year_sales > 0 THEN 'Increase'
            WHEN sales_by_year - previous_year_sales < 0 THEN 'Decrease' ELSE 'No change' END
         AS previous_year_difference
FROM scored ORDER BY name_key NULLS FIRST, order_year
""")

CATEGORY_SHARE_SQL = with_gold("""
SELECT category, total_sales_amount, overall_sales,
       CASE WHEN overall_sales IS NULL OR overall_sales = 0 OR total_sales_amount IS NULL THEN NULL
            ELSE regexp_replace(
                   CAST((abs(total_sales_amount::HUGEINT) * 20000 + abs(overall_sales)) // (2 * abs(overall_sales)) // 100
                        AS VARCHAR)
                   || '.' || lpad(CAST(((abs(total_sales_amount::HUGEINT) * 20000 + abs(overall_sales))
                                        // (2 * abs(overall_sales))) % 100 AS VARCHAR), 2, '0'),
                   '\\.?0+$', '') || '%' END AS percentage_of_total
FROM (
  SELECT min(p.category) AS category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales_amount,
         CAST(sum(sum(f.sales_amount)) OVER () AS BIGINT) AS overall_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY upper(rtrim(p.category))
)
ORDER BY percentage_of_total DESC NULLS LAST, category NULLS FIRST
""")

PRODUCT_COST_RANGES_SQL = with_gold("""
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost <= 500 THEN '100-500'
            WHEN cost <= 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
       count(product_key) AS total_products
FROM dim_products GROUP BY 1 ORDER BY 1
""")

CUSTOMER_SEGMENT_COUNTS_SQL = with_gold("""
SELECT count(customer_key) AS total_customers, client_segments
FROM (
  SELECT customer_key,
         CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP'
              WHEN lifespan >= 12 AND spending <= 5000 THEN 'Regular' ELSE 'New' END AS client_segments
  FROM (SELECT customer_key, sum(sales_amount) AS spending,
               12 * (year(max(order_date)) - year(min(order_date))) + month(max(order_date)) - month(min(order_date))
                 AS lifespan
        FROM fact_sales GROUP BY customer_key)
)
GROUP BY client_segments ORDER BY client_segments
""")

SALES_BY_CATEGORY_MONTH_SQL = with_gold("""
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_date_trunc_month, min(p.category) AS category,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales_amount, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.customer_key) AS total_customers
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, upper(rtrim(p.category))
ORDER BY 1, upper(rtrim(p.category)) NULLS FIRST
""")

SALES_BY_COUNTRY_YEAR_SQL = with_gold("""
SELECT CAST(year(f.order_date) AS INTEGER) AS order_date_year, c.country,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales_amount,
       count(DISTINCT upper(rtrim(f.order_number))) AS total_orders,
       count(DISTINCT f.customer_key) AS total_customers
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
""")

SALES_BY_PRODUCT_LINE_YEAR_SQL = with_gold("""
SELECT CAST(year(f.order_date) AS INTEGER) AS order_date_year, p.product_line,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales_amount, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.customer_key) AS total_customers
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
""")

CUSTOMER_FIRST_ORDER_COHORTS_SQL = with_gold("""
, lines AS (SELECT * FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
firsts AS (SELECT customer_key, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
           FROM lines GROUP BY customer_key)
SELECT cohort_month, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(12 * (year(order_date) - year(cohort_month)) + month(order_date) - month(cohort_month) AS INTEGER)
         AS months_since_first,
       count(DISTINCT l.customer_key) AS active_customers, CAST(sum(sales_amount) AS BIGINT) AS total_sales_amount
FROM lines l JOIN firsts f USING (customer_key)
GROUP BY 1, 2, 3 ORDER BY 1, 2
""")
