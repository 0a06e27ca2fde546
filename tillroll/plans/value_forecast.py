"""What each customer will spend in the coming months, with a backtest on the latest ones.

Most customers buy rarely, so their next months hold either nothing or one usual order, and
the figure with the smallest absolute error is a median.  Customers are put into cells by how
long ago they last bought, in how many of the last twelve months, and how their latest
spend compares with their usual one.  At earlier points in time it is known what came next:
the median of (spend that followed / usual spend) in a cell is the cell's factor, and a
customer's forecast is their usual spend times the factor of their cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.behaviour import customer_monthly_spend
from tillroll.sources.storage import materialize, run_dir

HORIZON = 3
HISTORY = 12
#: Earlier points in time to learn from, each one month before the next.
LESSONS = 6
#: Customers a cell needs before its own median is trusted.
MIN_CELL = 20


def _histories(months: DataFrame, ends: Column, horizon: int, history: int) -> DataFrame:
    """Each customer as known at the end of each month in ``ends``, and what they spent next.

    ``months`` has one row per customer with ``spent``, a map from month number to amount, and
    ``first`` and ``last``, the calendar the table covers.  Customers are left out where they
    had not bought yet.
    """

    def spend(start: Column, count: int) -> Column:
        at = F.sequence(start, start + (count - 1))
        amounts = F.transform(at, lambda m: F.coalesce(F.try_element_at("spent", m), F.lit(0.0)))
        return F.greatest(F.aggregate(amounts, F.lit(0.0), lambda total, x: total + x), F.lit(0.0))

    end = F.col("end")
    bought = F.filter(F.map_keys("spent"), lambda m: m <= end)
    known = F.least(F.lit(history), end - F.greatest(F.array_min(bought), F.col("first")) + 1)
    usual = spend(end - (history - 1), history) / known * horizon
    return (
        months.withColumn("end", F.explode(ends))
        .where(F.size(bought) > 0)
        .select(
            "customer_id",
            "end",
            usual.alias("usual"),
            F.least(end - F.array_max(bought), F.lit(history)).alias("since"),
            F.size(F.filter(bought, lambda m: m > end - history)).alias("active"),
            F.when(usual > 0, F.least(F.round(spend(end - (horizon - 1), horizon) / usual), F.lit(3.0)))
            .otherwise(0.0)
            .alias("trend"),
            spend(end + 1, horizon).alias("next"),
        )
    )


def spend_forecast(monthly: DataFrame, horizon: int = HORIZON, history: int = HISTORY) -> DataFrame:
    """Forecast spend per customer for the last and the next ``horizon`` months.

    ``monthly`` holds ``(customer_id, year, month, spend)``.  ``backtest_spend`` learns from,
    and looks at, the months before the last ``horizon`` only; it is NULL for customers
    without any.  Where the calendar is too short to learn from, or no similar customer is
    known, the usual spend itself is the forecast.  Factors are medians per cell, whose
    number the calendar bounds; small cells use the median of all customers last seen as
    long ago.
    """
    number = (F.col("year") * 12 + F.col("month") - 1).cast("int")
    rows = monthly.select("customer_id", number.alias("at"), F.col("spend").cast("double").alias("spend"))
    span = rows.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    months = materialize(
        rows.groupBy("customer_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("at", "spend"))).alias("spent"))
        .crossJoin(F.broadcast(span)),
        f"{run_dir(monthly.sparkSession, 'spend_forecast')}/months",
    )
    parts = {}
    for name, now in (("backtest_spend", F.col("last") - horizon), ("next_spend", F.col("last"))):
        # The newest lesson ends where its following months are just complete.
        lessons = F.filter(
            F.sequence(now - (horizon + LESSONS - 1), now - horizon), lambda end: end >= F.col("first")
        )
        past = _histories(months, lessons, horizon, history).where(F.col("usual") > 0)
        ratio = F.median(F.col("next") / F.col("usual"))
        cells = past.groupBy("since", "active", "trend").agg(ratio.alias("factor"), F.count("*").alias("seen"))
        wide = past.groupBy("since").agg(ratio.alias("wide"))
        parts[name] = (
            _histories(months, F.array(now), horizon, history)
            .join(cells.where(F.col("seen") >= MIN_CELL), ["since", "active", "trend"], "left")
            .join(wide, "since", "left")
            .select("customer_id", (F.col("usual") * F.coalesce("factor", "wide", F.lit(1.0))).alias(name))
        )
    recent = F.map_filter("spent", lambda at, _: at > F.col("last") - horizon)
    actual = F.aggregate(F.map_values(recent), F.lit(0.0), lambda total, x: total + x)
    return (
        months.select("customer_id", actual.alias("actual_spend"))
        .join(parts["backtest_spend"], "customer_id", "left")
        .join(parts["next_spend"], "customer_id")
        .select("customer_id", "backtest_spend", "actual_spend", "next_spend")
    )


def customer_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast spend per customer for three months ahead, and for the latest three as a backtest."""
    return spend_forecast(customer_monthly_spend(spark, root))
