"""Approximate aggregations for very large histories.

Sketches are mergeable aggregation buffers of fixed size, so partial results
combine map-side and the final merge holds one small sketch per group instead
of every distinct value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_customers_by_month(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct customers per calendar month, from HyperLogLog sketches.

    ``lg_k = 14`` gives about 0.8% relative standard error; the sketch keeps
    exact coupon lists for small months, so small counts come out exact.
    """
    return (lines.where(F.col("Date").isNotNull() & F.col("CustomerID").isNotNull())
            .groupBy(F.trunc("Date", "month").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("CustomerID", lg_k))
                 .cast("bigint").alias("customers_est"))
            .orderBy("month"))


def approx_median_amount_by_category(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per category: exact line count and an approximate median ``FinalAmount``.

    ``percentile_approx`` returns a value of the data whose rank is within
    ``lines / accuracy`` of the middle rank.
    """
    return (clean.where(F.col("Category").isNotNull()).groupBy("Category")
            .agg(F.count(F.lit(1)).cast("bigint").alias("lines"),
                 F.percentile_approx("FinalAmount", 0.5, accuracy).cast("double")
                 .alias("median_est"))
            .orderBy("Category"))


def approx_top_products(clean: DataFrame, n: int = 20) -> DataFrame:
    """Best-selling product names by line count over the whole history, ranked 1 to ``n``.

    Names are bounded by the product catalogue, so the per-name count is a
    map-side-combined aggregation whose shuffle carries one partial count per
    name and task; the counts it reports are therefore exact, which meets any
    error bound, and the top ``n`` are taken by a distributed top-k.
    """
    counts = (clean.where(F.col("ProductName").isNotNull()).groupBy("ProductName")
              .agg(F.count(F.lit(1)).cast("bigint").alias("count_est")))
    top = counts.orderBy(F.desc("count_est"), F.asc("ProductName")).limit(n)
    w = Window.orderBy(F.desc("count_est"), F.asc("ProductName"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ProductName", "count_est")
