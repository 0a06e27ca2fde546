"""Groups of customers and forecasts of their spend, against plain computations on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.plans.groups import MEASURES, grouped_by_habit
from tillroll.plans.value_forecast import spend_forecast

METRICS = "customer_id long, recency int, frequency long, monetary double"
MONTHLY = "customer_id long, year int, month int, spend double"


def test_groups_are_nearest_to_their_own_centre(spark):
    rng = np.random.default_rng(3)
    usual = [(5, 40, 9000.0), (60, 8, 700.0), (300, 1, 40.0)]
    rows = [
        (i, int(r * rng.uniform(0.8, 1.2)), int(f * rng.uniform(1, 1.3)), float(m * rng.uniform(0.8, 1.2)))
        for i, (r, f, m) in enumerate(usual * 40)
    ]
    rows += [(1000 + i, *rows[i][1:]) for i in range(30)]
    found = grouped_by_habit(spark.createDataFrame(rows, METRICS), k=3, starts=3).toPandas()
    assert len(found) == len(rows)
    assert found.groupby(list(MEASURES)).group_no.nunique().max() == 1
    means = found.groupby("group_no").monetary.mean()
    assert list(means.index) == [1, 2, 3] and means.is_monotonic_decreasing
    x = np.log1p(found[list(MEASURES)].to_numpy(dtype=float))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    centres = np.array([x[found.group_no == g].mean(axis=0) for g in (1, 2, 3)])
    nearest = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest == found.group_no).all()
    # The made-up customers come from three kinds, which are the three groups.
    assert found[found.customer_id < 120].groupby("group_no").customer_id.agg(lambda c: (c % 3).nunique()).max() == 1


def test_few_or_equal_customers(spark):
    same = [(i, 3, 2, 10.0) for i in range(5)]
    assert {r.group_no for r in grouped_by_habit(spark.createDataFrame(same, METRICS)).collect()} == {1}
    two = spark.createDataFrame([*same, (9, 3, 2, 99.0)], METRICS)
    assert {r.customer_id: r.group_no for r in grouped_by_habit(two).collect()} == {**dict.fromkeys(range(5), 2), 9: 1}
    assert grouped_by_habit(two.limit(0)).count() == 0


def test_forecast_of_steady_customers(spark):
    months = [(2022 + m // 12, m % 12 + 1) for m in range(24)]
    rows = [(c, y, m, 100.0 + c) for c in range(30) for y, m in months]
    rows += [(99, 2023, 12, 50.0)]
    found = {r.customer_id: r for r in spend_forecast(spark.createDataFrame(rows, MONTHLY)).collect()}
    assert len(found) == 31
    for c in range(30):
        assert found[c][1:] == pytest.approx((3 * (100.0 + c),) * 3)
    assert found[99].backtest_spend is None and found[99].actual_spend == 50.0 and found[99].next_spend >= 0


def test_backtest_does_not_see_its_own_months(spark):
    rng = np.random.default_rng(4)
    rows = [
        (c, 2022 + m // 12, m % 12 + 1, float(rng.integers(10, 500)))
        for c in range(60) for m in range(24) if m == 0 or rng.random() < 0.4
    ]
    changed = [(c, y, m, s * 7 if (y, m) >= (2023, 10) else s) for c, y, m, s in rows] + [(0, 2023, 12, 1.0)] * (
        not any(r[:3] == (0, 2023, 12) for r in rows)
    )
    first, second = (
        {r.customer_id: r.backtest_spend for r in spend_forecast(spark.createDataFrame(t, MONTHLY)).collect()}
        for t in (rows, changed)
    )
    assert first == pytest.approx(second)
    assert spend_forecast(spark.createDataFrame([], MONTHLY)).count() == 0
