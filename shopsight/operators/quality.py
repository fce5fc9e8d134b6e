"""Feed-quality reports on raw purchase lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOUR_SECONDS = 3600.0


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines occurring two or more times (all columns equal, nulls equal), with
    ``copies``. A whole-row aggregation, combined map-side."""
    return (lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
            .where(F.col("copies") >= 2))


def late_lines(lines: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Lines that reached the feed more than ``lateness`` (an interval) after their sale time.

    ``delay_hours`` is ``IngestedAt - Date`` in hours.
    """
    threshold = F.expr(f"INTERVAL {lateness}")
    micros = F.timestamp_diff("MICROSECOND", F.col("Date"), F.col("IngestedAt"))
    return (lines.where(F.col("Date").isNotNull() & F.col("IngestedAt").isNotNull()
                        & (F.col("IngestedAt") > F.col("Date") + threshold))
            .select("TransactionID", "ProductID", "Date", "IngestedAt",
                    (micros / F.lit(HOUR_SECONDS * 1e6)).alias("delay_hours")))


def late_lines_by_day(lines: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Lines per sale day and how many reached the feed more than ``lateness`` after their sale."""
    late = F.col("IngestedAt") > F.col("Date") + F.expr(f"INTERVAL {lateness}")
    return (lines.where(F.col("Date").isNotNull()).groupBy(F.to_date("Date").alias("day"))
            .agg(F.count("*").alias("lines"), F.count_if(late).alias("late_lines"))
            .withColumn("late_share", F.col("late_lines") / F.col("lines")))
