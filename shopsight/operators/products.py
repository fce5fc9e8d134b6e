"""Per-product planning reports on raw purchase lines: stock cover, cross-selling, demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.exprs import days_between, exact_sum, ts_ntz

#: Days that a demand forecast covers.
HORIZON = 30
#: Recent days that set a product's rate of sale.
RATE_DAYS = 180
#: A year in whole weeks, so that weekdays match.
YEAR_DAYS = 364


def _within(as_of: dt.date, first: int, last: int = 0) -> Column:
    """Whether ``Date`` lies from ``first`` days before ``as_of`` to the end of the day ``last``
    days before it, the first day left out: (30, 0) is the 30 days ending with ``as_of``."""
    day = dt.timedelta(days=1)
    return (F.col("Date") >= ts_ntz(as_of - (first - 1) * day)) & (F.col("Date") < ts_ntz(as_of - (last - 1) * day))


def stock_cover_days(lines: DataFrame, products: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Days of stock left per product at its mean daily sales of the last ``days`` days.

    An id on several master rows counts with its lowest stock and highest reorder level.
    ``cover_days`` is null without stock figures or when nothing was sold on balance.
    """
    stock = products.groupBy("ProductID").agg(F.min("StockQuantity").alias("stock"),
                                              F.max("ReorderLevel").alias("reorder_level"))
    sold = lines.where(_within(as_of, days)).groupBy("ProductID").agg(exact_sum("Quantity").alias("units"))
    daily = F.coalesce(F.col("units").cast("double"), F.lit(0.0)) / days
    return (stock.join(sold, "ProductID", "left").withColumn("daily_sales", daily)
            .select("ProductID", "stock", "reorder_level", "daily_sales",
                    F.when(F.col("daily_sales") > 0, F.col("stock") / F.col("daily_sales")).alias("cover_days")))


def bought_together(lines: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products that share most orders with each product, ties by smaller id.

    Each pair of an order's products is counted once and mirrored after counting. Orders are
    till receipts of a few lines, so pairs grow with the number of lines.
    """
    items = lines.where("TransactionID is not null and ProductID is not null").select("TransactionID", "ProductID").distinct()
    orders = items.groupBy("ProductID").agg(F.count("*").alias("orders"))
    pairs = (items.join(items.withColumnRenamed("ProductID", "companion_id"), "TransactionID")
             .where("ProductID < companion_id")
             .groupBy("ProductID", "companion_id").agg(F.count("*").alias("orders_together")))
    both = pairs.union(pairs.select("companion_id", "ProductID", "orders_together"))
    order = Window.partitionBy("ProductID").orderBy(F.desc("orders_together"), "companion_id")
    return (both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .join(orders, "ProductID")
            .select("ProductID", "rank", "companion_id", "orders_together",
                    (F.col("orders_together") / F.col("orders")).alias("confidence")))


def demand_forecast(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Units of each product expected in the 30 days after ``as_of``, with a backtest.

    A product's mean daily units of the last 180 days (fewer for a newer product) are scaled by
    the season: how daily units of all products changed over the same days a year before.
    ``backtest_units`` is the forecast made 30 days earlier, to compare with ``actual_units``.
    """
    past = as_of - dt.timedelta(days=HORIZON)
    runs = {"forecast": as_of, "backtest": past}
    units = lambda when: F.coalesce(exact_sum(F.when(when, F.col("Quantity"))), F.lit(0)).cast("double")
    sums = {"actual": units(_within(as_of, HORIZON))}
    for name, day in runs.items():
        sums[f"{name}_recent"] = units(_within(day, RATE_DAYS))
        sums[f"{name}_base"] = units(_within(day, YEAR_DAYS + RATE_DAYS, YEAR_DAYS))
        sums[f"{name}_next"] = units(_within(day, YEAR_DAYS, YEAR_DAYS - HORIZON))
    used = lines.where(F.col("Quantity").isNotNull() & (F.col("Date") < ts_ntz(as_of + dt.timedelta(days=1))))
    season = used.agg(*[v.alias(k) for k, v in sums.items() if k.endswith(("_base", "_next"))]).select(F.struct("*")).scalar()
    per = (used.groupBy("ProductID")
           .agg(F.min("Date").alias("first"), *[v.alias(k) for k, v in sums.items() if k.endswith(("actual", "_recent"))])
           .withColumn("season", season))

    def expected(name: str) -> Column:
        base, later = F.col(f"season.{name}_base"), F.col(f"season.{name}_next")
        factor = F.when((base > 0) & (later > 0), later / HORIZON / (base / RATE_DAYS)).otherwise(1.0)
        age = days_between("first", ts_ntz(runs[name] + dt.timedelta(days=1))) + 1
        days = F.greatest(F.lit(HORIZON), F.least(F.lit(RATE_DAYS), age))
        return F.greatest(F.lit(0.0), F.col(f"{name}_recent") / days * HORIZON * factor)

    return per.select("ProductID", F.col("actual").alias("actual_units"), expected("backtest").alias("backtest_units"),
                      expected("forecast").alias("forecast_units"))
