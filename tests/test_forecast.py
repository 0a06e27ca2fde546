"""Demand forecast: medians by hand, no look-ahead, and less error than last year's figures."""

from __future__ import annotations

from tillroll.plans.forecast import demand_forecast
from tillroll.plans.products import product_monthly_sales

SCHEMA = "stock_code string, year int, month int, units long"


def test_medians_and_months(spark):
    rows = [("a", 2023, m, u) for m, u in ((7, 4), (8, 6), (9, 100), (10, 1), (11, 1), (12, 1))]
    got = {(r.stock_code, r.year, r.month): (r.forecast_units, r.actual_units)
           for r in demand_forecast(spark.createDataFrame([*rows, ("b", 2023, 12, 9)], SCHEMA)).collect()}
    assert [got["a", 2023, m] for m in (10, 11, 12)] == [(6.0, 1)] * 3
    assert [got["a", 2024, m] for m in (1, 2, 3)] == [(2.5, None)] * 3
    assert got["b", 2023, 11] == (0.0, 0) and got["b", 2023, 12] == (0.0, 9)
    assert len(got) == 12
    assert demand_forecast(spark.createDataFrame([], SCHEMA)).count() == 0
    short = demand_forecast(spark.createDataFrame([("a", 2024, 1, 5)], SCHEMA)).collect()
    assert [r.forecast_units for r in short] == [0.0] * 3 + [5.0] * 3


def test_backtest_beats_last_year(spark, sf0001):
    monthly = product_monthly_sales(spark, sf0001)
    sold = {(r.stock_code, r.year, r.month): r.units for r in monthly.collect()}
    rows = [r for r in demand_forecast(monthly).collect() if r.actual_units is not None]
    error = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    naive = sum(abs(sold.get((r.stock_code, r.year - 1, r.month), 0) - r.actual_units) for r in rows)
    assert error <= 0.85 * naive
