"""Units per product for the coming months, with a backtest on the latest ones.

Monthly units of single products jump, with rare very large orders.  The forecast is
therefore the median of a product's last twelve months, months without sales counting
as 0: the median has the smallest absolute error and ignores single large orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.products import product_monthly_sales

HORIZON = 3
HISTORY = 12


def _median(values: Column) -> Column:
    ordered, size = F.sort_array(values), F.size(values)
    low = F.try_element_at(ordered, F.ceil(size / 2).cast("int"))
    high = F.try_element_at(ordered, (F.floor(size / 2) + 1).cast("int"))
    return F.when(size > 0, (low + high) / 2).otherwise(0.0)


def demand_forecast(monthly: DataFrame, horizon: int = HORIZON, history: int = HISTORY) -> DataFrame:
    """Forecast and actual units per product for the last and the next ``horizon`` months.

    ``monthly`` holds ``(stock_code, year, month, units)``.  Forecasts for the last months
    learn only from the months before them, those for the next months from all.  A
    product's months are kept in one map, whose size the calendar bounds.  Without any
    earlier month the forecast is 0.
    """
    number = (F.col("year") * 12 + F.col("month") - 1).cast("int")
    months = monthly.select("stock_code", number.alias("at"), "units")
    span = months.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    products = months.groupBy("stock_code").agg(
        F.map_from_entries(F.collect_list(F.struct("at", "units"))).alias("sold")
    )

    def units(at: Column) -> Column:
        return F.coalesce(F.try_element_at("sold", at), F.lit(0).cast("long"))

    future = F.col("at") > F.col("last")
    end = F.when(future, F.col("last")).otherwise(F.col("last") - horizon)
    known = F.filter(F.sequence(end - (history - 1), end), lambda at: at >= F.col("first"))
    ahead = F.sequence(F.col("last") - (horizon - 1), F.col("last") + horizon)
    return (
        products.crossJoin(F.broadcast(span))
        .withColumn("at", F.explode(ahead))
        .select(
            "stock_code",
            F.floor(F.col("at") / 12).cast("int").alias("year"),
            (F.col("at") % 12 + 1).alias("month"),
            _median(F.transform(known, units)).alias("forecast_units"),
            F.when(~future, units(F.col("at"))).alias("actual_units"),
        )
    )


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast units per product for three months ahead, and for the latest three as a backtest."""
    return demand_forecast(product_monthly_sales(spark, root))
