"""Forecasting monthly sales from the monthly trend.

The model is a least-squares linear trend over the month number, scaled by
a seasonal factor per calendar month (the mean ratio of actual sales to the
trend in that month over the history).  The fit runs as Spark aggregations
over the monthly totals, one row per month, and yields fourteen numbers
(slope, intercept and twelve factors); forecasts for future months are then
generated from the last month with sales.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.analytics import sales_by_month

HORIZON_MONTHS = 12


@dataclass(frozen=True)
class MonthlyModel:
    slope: float
    intercept: float
    last_month: dt.date
    seasonal_factors: tuple[float, ...]


def _month_number(month: F.Column) -> F.Column:
    return F.year(month) * 12 + F.month(month) - 1


def fit_monthly_model(monthly: DataFrame, value: str = "total_sales_amount") -> MonthlyModel:
    """Fit trend and seasonal factors on ``(month, value)`` rows (``month`` is a DATE)."""
    history = monthly.select(
        F.col("month"), F.col(value).cast("double").alias("y"), _month_number(F.col("month")).cast("double").alias("t")
    )
    line = history.agg(
        F.regr_slope("y", "t").alias("slope"),
        F.regr_intercept("y", "t").alias("intercept"),
        F.max("month").alias("last_month"),
    ).first()
    slope, intercept = float(line["slope"] or 0.0), float(line["intercept"] or 0.0)
    trend = F.lit(intercept) + F.lit(slope) * F.col("t")
    ratios = history.select(
        F.month("month").alias("calendar_month"), F.when(trend > 0, F.col("y") / trend).alias("ratio")
    )
    factors = {r["calendar_month"]: r["factor"] for r in ratios.groupBy("calendar_month").agg(
        F.avg("ratio").alias("factor")).collect()}
    seasonal = tuple(float(factors.get(m) or 1.0) for m in range(1, 13))
    return MonthlyModel(slope, intercept, line["last_month"], seasonal)


def forecast_from_model(spark: SparkSession, model: MonthlyModel, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Monthly forecasts for ``horizon`` months after the model's last month."""
    if model.last_month is None:
        return spark.createDataFrame(
            [], "forecast_month date, months_ahead int, trend_sales double, seasonal_factor double, forecast_sales double"
        )
    steps = spark.range(1, horizon + 1).select(F.col("id").cast("int").alias("months_ahead"))
    month = F.add_months(F.lit(model.last_month), F.col("months_ahead"))
    t = _month_number(month).cast("double")
    trend = F.lit(model.intercept) + F.lit(model.slope) * t
    factor = F.element_at(F.array(*[F.lit(f) for f in model.seasonal_factors]), F.month(month))
    return steps.select(
        month.alias("forecast_month"),
        "months_ahead",
        F.round(trend, 2).alias("trend_sales"),
        F.round(factor, 6).alias("seasonal_factor"),
        F.round(F.greatest(trend * factor, F.lit(0.0)), 2).alias("forecast_sales"),
    ).orderBy("forecast_month")


def monthly_totals(fact: DataFrame) -> DataFrame:
    return sales_by_month(fact).select(F.col("order_date_trunc_month").alias("month"), "total_sales_amount")


def monthly_sales_forecast(fact: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast sales of the next ``horizon`` months from the fact's monthly totals."""
    return forecast_from_model(fact.sparkSession, fit_monthly_model(monthly_totals(fact)), horizon)


def holdout_error(monthly: DataFrame, holdout: int = 12, value: str = "total_sales_amount") -> float | None:
    """Mean absolute percentage error when the last ``holdout`` months are forecast from the rest."""
    last = monthly.agg(F.max("month")).first()[0]
    if last is None:
        return None
    cutoff = F.add_months(F.lit(last), -holdout)
    train = monthly.filter(F.col("month") <= cutoff)
    test = monthly.filter(F.col("month") > cutoff)
    predicted = forecast_from_model(monthly.sparkSession, fit_monthly_model(train, value), holdout)
    joined = test.join(predicted, test["month"] == predicted["forecast_month"])
    # A month without sales has no percentage.
    error = F.abs(F.col("forecast_sales") - F.col(value)) / F.abs(F.nullif(F.col(value), F.lit(0)))
    return joined.agg(F.avg(error)).first()[0]
