"""Orders placed but not yet shipped, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.keys import match_key
from quarry.plans.silver import silver_ctes

MEASURES = ["open_lines", "open_orders", "sales", "priced_lines", "overdue_lines"]


def _steps(spans: DataFrame, **values: F.Column) -> DataFrame:
    """What each span (``start`` to the day before ``stop``) adds on its first day and takes away after its last."""
    columns = [values.get(m, F.lit(0)).cast("long").alias(m) for m in MEASURES]
    taken = [(-F.col(m)).alias(m) for m in MEASURES]
    begun = spans.select("start", "stop", *columns)
    return begun.select(F.col("start").alias("day"), *MEASURES).unionByName(begun.select(F.col("stop").alias("day"), *taken))


def order_backlog_by_day(sales: DataFrame) -> DataFrame:
    """Open lines, orders and sales of every day on which a line is open, and how many lines are overdue.

    ``sales`` is the silver table.  A line is open from its order date to the day
    before its ship date.  Lines are not spread over their days: each adds to
    one day and takes away on another, and the changes are summed up over the
    calendar, one row per day.
    """
    lines = sales.where("sls_ship_dt > sls_order_dt").select(
        match_key("sls_ord_num").alias("order"), F.col("sls_order_dt").alias("start"), F.col("sls_ship_dt").alias("stop"),
        "sls_due_dt", F.col("sls_sales").alias("sales"),
    )
    late_from = F.greatest("start", F.date_add("sls_due_dt", 1))
    late = lines.where(F.col("sls_due_dt").isNotNull()).select(late_from.alias("start"), "stop").where("start < stop")
    # An order is open while any of its lines is: spans of one order that touch become one.
    in_order = Window.partitionBy("order").orderBy("start", "stop")
    spans = lines.where("order is not null").select("order", "start", "stop").distinct()
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = spans.withColumn("apart", (reached.isNull() | (F.col("start") > reached)).cast("long"))
    orders = apart.withColumn("span", F.sum("apart").over(in_order)).groupBy("order", "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    changes = (
        _steps(lines, open_lines=F.lit(1), sales=F.coalesce("sales", F.lit(0)), priced_lines=F.col("sales").isNotNull())
        .unionByName(_steps(late, overdue_lines=F.lit(1)))
        .unionByName(_steps(orders, open_orders=F.lit(1)))
    )
    daily = changes.groupBy("day").agg(*[F.sum(m).alias(m) for m in MEASURES])
    # One row per day with a change.
    by_day = Window.orderBy("day")
    standing = daily.select(
        "day", F.lead("day").over(by_day).alias("next"), *[F.sum(m).over(by_day).alias(m) for m in MEASURES]
    ).where("open_lines > 0")
    return standing.select(
        F.explode(F.sequence("day", F.date_sub("next", 1))).alias("backlog_date"), "open_lines", "open_orders",
        F.when(F.col("priced_lines") > 0, F.col("sales")).alias("open_sales"), "overdue_lines",
    ).orderBy("backlog_date")


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same result by comparing every line with every day.

ORDER_BACKLOG_BY_DAY_SQL = f"""
WITH {silver_ctes()},
lines AS (SELECT * FROM silver_crm_sales_details WHERE sls_ship_dt > sls_order_dt),
days AS (SELECT CAST(unnest(generate_series((SELECT min(sls_order_dt) FROM lines), (SELECT max(sls_ship_dt) FROM lines),
                                            INTERVAL 1 DAY)) AS DATE) AS d)
SELECT d AS backlog_date, count(*) AS open_lines, count(DISTINCT upper(rtrim(sls_ord_num))) AS open_orders,
       CAST(sum(sls_sales) AS BIGINT) AS open_sales, count(*) FILTER (WHERE sls_due_dt < d) AS overdue_lines
FROM days JOIN lines ON sls_order_dt <= d AND d < sls_ship_dt GROUP BY d ORDER BY d
"""
