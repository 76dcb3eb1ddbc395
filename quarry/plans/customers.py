"""Customers over time: who stays, and who is likely to order again."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import month_boundaries
from quarry.functions.keys import match_key
from quarry.functions.kpis import customer_segment
from quarry.plans.gold import with_gold
from quarry.session import reliable_checkpoint

# Calendar months after the first order in which a customer may count as retained.
RETENTION_MONTHS = (6, 12)
# The last day whose orders a score may use, and the last day of the time it looks ahead.
SCORE_CUTOFF, SCORE_END = dt.date(2025, 6, 30), dt.date(2025, 12, 31)
# Past times of the same length as the one ahead, each a year apart, from which the model is learned.
TRAINING_YEARS = (1, 2, 3)


def customer_retention_by_segment(fact: DataFrame) -> DataFrame:
    """Share of each segment's customers with an order in the 6th and the 12th month after their first.

    Lines are reduced to one row per customer and month before a customer's
    months are compared with the first one.
    """
    month = F.trunc("order_date", "month")
    monthly = fact.where("customer_key is not null").groupBy("customer_key", month.alias("month")).agg(
        F.sum("sales_amount").alias("sales")
    )
    per_customer = monthly.groupBy("customer_key").agg(
        F.min("month").alias("first"), F.max("month").alias("last"), F.sum("sales").alias("spending"),
        F.collect_list("month").alias("months"),
    ).where("first is not null")
    lifespan = month_boundaries("first", "last")
    retained = [F.array_contains("months", F.add_months("first", n)).cast("long").alias(f"r{n}") for n in RETENTION_MONTHS]
    judged = per_customer.select(customer_segment(lifespan, "spending").alias("customer_segment"), *retained)
    total = F.count("*")
    return judged.groupBy("customer_segment").agg(
        total.alias("total_customers"),
        *[F.sum(f"r{n}").alias(f"retained_{n}_months") for n in RETENTION_MONTHS],
        *[(F.sum(f"r{n}") / total).alias(f"retention_{n}_months") for n in RETENTION_MONTHS],
    ).orderBy("customer_segment")


FEATURES = ["pace", "spending", "recency", "recent_orders", "same_season"]


def _order_days(lines: DataFrame) -> DataFrame:
    """One row per customer and day with an order: the day's sales, and how many orders appear for the first time."""
    placed = lines.select("customer_key", match_key("order_number").alias("order"), "order_date", "sales_amount")
    # An order has few lines, so no task gets many of them, however much a customer buys.
    placed = placed.repartition("customer_key", "order").groupBy("customer_key", "order", "order_date").agg(
        F.sum("sales_amount").alias("sales")
    )
    first = F.min("order_date").over(Window.partitionBy("customer_key", "order"))
    is_new = F.col("order").isNotNull() & (F.col("order_date") == first)
    return placed.withColumn("is_new", is_new.cast("long")).groupBy("customer_key", "order_date").agg(
        F.sum("sales").alias("sales"), F.sum("is_new").alias("orders")
    )


def _measures(cutoff: dt.date, end: dt.date, known: dt.date) -> F.Column:
    """What a customer's days up to ``cutoff`` say, and whether one follows up to ``end``; none after ``known`` counts."""
    day, at = F.col("order_date"), F.lit(cutoff)
    past = day <= at
    recent = past & (F.datediff(at, day) < (end - cutoff).days)
    season = past & day.between(F.date_add(F.add_months(at, -12), 1), F.add_months(F.lit(end), -12))
    return F.struct(
        at.alias("cutoff"), F.max(F.when(past, day)).alias("last"),
        F.sum(F.when(past, F.col("orders")).otherwise(0)).alias("total_orders"),
        F.count(F.when(recent, 1)).alias("recent"), F.count(F.when(season, 1)).alias("season"),
        F.sum(F.when(past, F.col("sales"))).alias("sales"),
        F.max((day > at) & (day <= F.lit(min(end, known)))).alias("reordered"),
    )


def _with_features(history: DataFrame, opened: dt.date) -> DataFrame:
    """Adds the features of each customer and cutoff.

    Orders and spending are taken per year since the business ``opened``, so that
    they mean the same in an early year as in a late one.  Features are
    logarithms, so that customers with very many orders don't outweigh the rest.
    """
    years = F.greatest(F.datediff("cutoff", F.lit(opened)), F.lit(1)) / 365
    return history.select(
        "customer_key", "cutoff", "total_orders", "reordered", F.log(F.col("total_orders") / years + 0.1).alias("pace"),
        F.log1p(F.greatest(F.coalesce("sales", F.lit(0)), F.lit(0)) / years).alias("spending"),
        F.log1p(F.datediff("cutoff", "last")).alias("recency"), F.log1p("recent").alias("recent_orders"),
        F.log1p("season").alias("same_season"),
    )


def customer_repurchase_scores(fact: DataFrame, cutoff: dt.date = SCORE_CUTOFF, end: dt.date = SCORE_END) -> DataFrame:
    """Each customer's probability of ordering again after ``cutoff``, up to ``end``.

    A logistic regression learns from the same months of earlier years, whose
    outcome was known by ``cutoff``; later lines change no score.  Without such
    history, or if it has only one outcome, every score is the share that
    ordered again in it (a half if there is none).

    Lines are read once: they are reduced to days, and these to one row per
    customer with what each cutoff needs, which is checkpointed.
    """
    lines = fact.where("customer_key is not null and order_date is not null")
    spans = [(d.replace(year=d.year - y), e.replace(year=e.year - y)) for d, e in [(cutoff, end)] for y in TRAINING_YEARS]
    per_customer = reliable_checkpoint(_order_days(lines).groupBy("customer_key").agg(
        F.min("order_date").alias("first"),
        F.array(_measures(cutoff, end, end), *[_measures(*span, cutoff) for span in spans]).alias("spans"),
    ))
    opened = per_customer.agg(F.min("first")).first()[0] or cutoff
    history = _with_features(per_customer.select("customer_key", F.inline("spans")).where("last is not null"), opened)
    customers, past = history.where(F.col("cutoff") == F.lit(cutoff)), history.where(F.col("cutoff") != F.lit(cutoff))
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    training = vector.transform(past).select("features", F.col("reordered").cast("double").alias("label")).persist()
    outcomes = training.agg(F.avg("label").alias("share"), F.count_distinct("label").alias("kinds")).first()
    if outcomes.kinds == 2:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(training)
        # Written out, as the model itself holds on to its training data and cannot always be sent to tasks.
        logit = F.lit(float(model.intercept))
        for name, weight in zip(FEATURES, model.coefficients):
            logit = logit + F.col(name) * float(weight)
        score = 1 / (1 + F.exp(-logit))
    else:
        score = F.lit(0.5 if outcomes.share is None else float(outcomes.share))
    training.unpersist()
    # Sums over many tasks differ in their last digits from run to run.
    return customers.select("customer_key", "total_orders", F.round(score, 6).alias("repurchase_score"), "reordered")


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results.

CUSTOMER_RETENTION_BY_SEGMENT_SQL = with_gold("""
, per_customer AS (
  SELECT customer_key, date_trunc('month', min(order_date)) AS first, sum(sales_amount) AS spending,
         12 * (year(max(order_date)) - year(min(order_date))) + month(max(order_date)) - month(min(order_date)) AS lifespan
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1 HAVING min(order_date) IS NOT NULL
), judged AS (
  SELECT CASE WHEN lifespan >= 12 AND spending > 5000 THEN 'VIP'
              WHEN lifespan >= 12 AND spending <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
         EXISTS (SELECT 1 FROM fact_sales f WHERE f.customer_key = c.customer_key
                 AND date_trunc('month', f.order_date) = c.first + INTERVAL 6 MONTH) AS r6,
         EXISTS (SELECT 1 FROM fact_sales f WHERE f.customer_key = c.customer_key
                 AND date_trunc('month', f.order_date) = c.first + INTERVAL 12 MONTH) AS r12
  FROM per_customer c
)
SELECT customer_segment, count(*) AS total_customers, count(*) FILTER (WHERE r6) AS retained_6_months,
       count(*) FILTER (WHERE r12) AS retained_12_months, count(*) FILTER (WHERE r6) / count(*) AS retention_6_months,
       count(*) FILTER (WHERE r12) / count(*) AS retention_12_months
FROM judged GROUP BY 1 ORDER BY 1
""")
