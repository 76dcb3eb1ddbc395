"""The monthly forecast recovers a known trend and season, and beats a flat guess on held-out months."""

import datetime as dt

from quarry.plans import forecast


def _series(spark, months, level, slope, season):
    rows = []
    for i in range(months):
        y, m = 2018 + i // 12, i % 12 + 1
        rows.append((dt.date(y, m, 1), (level + slope * i) * season[m - 1]))
    return spark.createDataFrame(rows, "month date, total_sales_amount double")


def test_exact_recovery_without_season(spark):
    model = forecast.fit_monthly_model(_series(spark, 48, 1000.0, 10.0, [1.0] * 12))
    assert abs(model.slope - 10.0) < 1e-6
    out = forecast.forecast_from_model(spark, model, 3).collect()
    assert [r.forecast_month for r in out] == [dt.date(2022, 1, 1), dt.date(2022, 2, 1), dt.date(2022, 3, 1)]
    assert [r.forecast_sales for r in out] == [1480.0, 1490.0, 1500.0]


def test_seasonal_holdout_error_is_small(spark):
    season = [0.8, 0.9, 1.0, 1.1, 1.2, 1.1, 1.0, 0.9, 0.8, 1.0, 1.1, 1.1]
    monthly = _series(spark, 72, 5000.0, 20.0, season)
    assert forecast.holdout_error(monthly, 12) < 0.03
