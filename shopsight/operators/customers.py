"""Per-customer feature tables: recency-frequency-monetary values and lifetime-value inputs.

All are ``groupBy("CustomerID")`` aggregations; Spark combines them map-side,
and distinct order counts are planned as a ``(customer, order)`` aggregation
first. A join with the customer master before them would gather the lines of the
hot walk-in customer in one task, so the master can be given separately: it then
meets one row per customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.exprs import MONEY, days_between, exact_sum, require_columns


def unit_price_column(df: DataFrame, price_col: str | None = None) -> str:
    """The unit-price column: ``price_col``, else ``UnitPrice``, else ``SellingPrice``."""
    for c in ([price_col] if price_col else ["UnitPrice", "SellingPrice"]):
        if c in df.columns:
            return c
    raise ValueError("customer value needs a unit price column (UnitPrice or SellingPrice); "
                     f"available: {', '.join(df.columns)}")


def _repeat_by_master(per: DataFrame, master: DataFrame | None, summed: Sequence[str]) -> DataFrame:
    """Customers that ``master`` holds, one row each. A customer with several master rows has
    each of its lines as often, so its ``summed`` columns are added up as often."""
    if master is None:
        return per
    rest = [c for c in per.columns if c != "CustomerID"]
    return (per.join(master.select("CustomerID"), "CustomerID").groupBy("CustomerID")
            .agg(*[(F.sum(c).cast(per.schema[c].dataType) if c in summed else F.max(c)).alias(c) for c in rest]))


def rfm(lines: DataFrame, master: DataFrame | None = None) -> DataFrame:
    """Recency, frequency and monetary value per non-null customer.

    snapshot = latest non-null ``Date`` over all lines + 1 day (one global
    aggregate, as a scalar subquery). Recency = whole days from the customer's latest date to the
    snapshot (null without dates); Frequency = distinct orders; Monetary = exact
    sum of ``FinalAmount`` (0 if none). Without a ``FinalAmount`` column, spend is
    ``Quantity * unit price``. With ``master``, the result is that of lines joined to it.
    """
    require_columns(lines, ["CustomerID", "TransactionID", "Date"], "rfm")
    if "FinalAmount" not in lines.columns:
        price = unit_price_column(lines)
        lines = lines.withColumn("FinalAmount", F.col("Quantity") * F.col(price))
    buyers = lines.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID")
    dates = lines if master is None else _repeat_by_master(buyers.agg(F.max("Date").alias("Date")), master, [])
    snapshot = dates.agg((F.max("Date") + F.expr("INTERVAL 1 DAY")).alias("s")).scalar()
    per = _repeat_by_master(buyers.agg(F.max("Date").alias("__last"), F.count_distinct("TransactionID").alias("Frequency"),
                                       exact_sum("FinalAmount").alias("Monetary")), master, ["Monetary"])
    return per.select("CustomerID", days_between("__last", snapshot).alias("Recency"), F.col("Frequency").cast("bigint"),
                      F.coalesce("Monetary", F.lit(0)).cast("double").alias("Monetary"))


def clv_lines(joined: DataFrame, price_col: str | None = None) -> DataFrame:
    """Complete lines for lifetime value, with the amount recomputed.

    Drops lines with a null ``Date``, ``Quantity``, unit price or
    ``DiscountPercent``, then sets ``FinalAmount = Quantity * price * (1 - DiscountPercent/100)``.
    """
    price = unit_price_column(joined, price_col)
    kept = joined.dropna(subset=["Date", "Quantity", price, "DiscountPercent"])
    amount = F.col("Quantity") * F.col(price) * (1 - F.col("DiscountPercent") / 100)
    return kept.withColumn("FinalAmount", amount)


def gross_amount_fallback(joined: DataFrame, price_col: str | None = None) -> DataFrame:
    """Per line ``GrossAmount = Quantity * unit price`` (no discount), for data without amounts."""
    price = unit_price_column(joined, price_col)
    return joined.select("TransactionID", "CustomerID", "Date",
                         (F.col("Quantity") * F.col(price)).alias("GrossAmount"))


def clv_features(lines: DataFrame, master: DataFrame | None = None) -> DataFrame:
    """Per customer: distinct orders, exact spend, mean discount and quantity, age in whole
    days between first and last line, and line count. Null means and ages become 0. With
    ``master``, the result is that of lines joined to it."""
    per = (lines.where(F.col("CustomerID").isNotNull()).groupBy("CustomerID")
           .agg(F.count_distinct("TransactionID").cast("bigint").alias("Frequency"), exact_sum("FinalAmount").alias("Monetary"),
                F.avg(F.col("DiscountPercent").cast(MONEY)).alias("AvgDiscount"), F.avg(F.col("Quantity").cast(MONEY)).alias("AvgQuantity"),
                days_between(F.min("Date"), F.max("Date")).alias("CustomerAge"), F.count(F.lit(1)).alias("TotalTransactions")))
    per = _repeat_by_master(per, master, ["Monetary", "TotalTransactions"])
    return per.select("CustomerID", "Frequency", *[F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c) for c, kind in (
        ("Monetary", "double"), ("AvgDiscount", "double"), ("AvgQuantity", "double"), ("CustomerAge", "bigint"), ("TotalTransactions", "bigint"))])


def customer_retention(lines: DataFrame) -> DataFrame:
    """Of each month's new customers, how many buy in each later month.

    Lines are reduced to distinct customer months before the window, so a busy customer
    brings at most one row per month.
    """
    months = (lines.where(F.col("CustomerID").isNotNull() & F.col("Date").isNotNull())
              .select("CustomerID", F.trunc("Date", "month").alias("month")).distinct())
    cohorts = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("CustomerID")))
    since = F.months_between("month", "cohort_month").cast("int")
    counts = cohorts.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("customers"))
    size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (counts.withColumn("cohort_size", size)
            .withColumn("retention", F.col("customers") / F.col("cohort_size")))
