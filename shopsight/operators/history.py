"""Fill values for a sales history that grows month by month.

Each month leaves behind small statistics: sums and counts of its measures, and how often each
text value occurs. The fill values of a later month come from adding these up, so the
lines of earlier months are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopsight.functions.exprs import exact_sum
from shopsight.operators.cleaning import MEAN_FILLED, MODE_FILLED

MONTH = "load_month"


def with_load_month(lines: DataFrame) -> DataFrame:
    """Add the calendar month in which each line reached the feed, as its first day."""
    return lines.withColumn(MONTH, F.trunc("IngestedAt", "month"))


def measure_totals(lines: DataFrame) -> DataFrame:
    """Per load month: exact sum and count of each measure's values."""
    return lines.groupBy(MONTH).agg(*[exact_sum(c).alias(f"sum__{c}") for c in MEAN_FILLED],
                                    *[F.count(c).alias(f"n__{c}") for c in MEAN_FILLED])


def fills_by_month(totals: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per month of ``totals`` with each filled column's value: over this month and all before it, the
    mean of a measure and the most frequent text, the smallest on ties. ``counts`` has the months' text values
    (see ``cleaning.star_text_counts``)."""
    so_far = Window.orderBy(MONTH)  # one row per month
    means = [(F.sum(f"sum__{c}").over(so_far).cast("double") / F.nullif(F.sum(f"n__{c}").over(so_far), F.lit(0))).alias(c)
             for c in MEAN_FILLED]
    # A value's count only grows, so the best of a month is the best of all counts reached until then.
    reached = counts.withColumn("n", F.sum("n").over(Window.partitionBy("column", "value").orderBy(MONTH)))
    monthly = reached.groupBy(F.col(MONTH).alias("month")).agg(*[
        F.min(F.when(F.col("column") == c, F.struct((-F.col("n")).alias("n"), "value"))).alias(c) for c in MODE_FILLED])
    joined = totals.join(monthly, F.col(MONTH).eqNullSafe(F.col("month")), "left")
    return joined.select(MONTH, *means, *[F.min(c).over(so_far)["value"].alias(c) for c in MODE_FILLED])


def fill_months(lines: DataFrame, fills: DataFrame) -> DataFrame:
    """Lines with the nulls of measures and texts filled by their load month's row of ``fills``, which has
    one row per month and so is small enough to send to every task."""
    filled = MEAN_FILLED + MODE_FILLED
    own = fills.select(F.col(MONTH).alias("month"), F.struct(*filled).alias("fills"))
    return lines.join(F.broadcast(own), F.col(MONTH).eqNullSafe(F.col("month"))).select(*[
        F.coalesce(F.col(c), F.col("fills")[c]).alias(c) if c in filled else F.col(c) for c in lines.columns])
