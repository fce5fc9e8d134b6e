"""Continuously maintained sales tables over the purchase-line feed.

The feed is a folder of Parquet files that grows as lines arrive (in
``IngestedAt`` order; lines may come days after their sale and some come
twice). Each job is a Structured Streaming query with its state in a
checkpoint folder, run with an ``availableNow`` trigger: it processes all
files present, stops, and on the next run resumes from the checkpoint.

No watermark is set, so a late line always updates its own day or customer;
the state is bounded by the number of days (fixed time span) or customers.
Distinct customers use ``dropDuplicates`` state and an exactly-once file sink. Order ids grow
without end, so they are no state: each batch stores its own, and reading counts them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.exprs import MONEY, bround2, ratio2
from shopsight.sources.tables import PURCHASE_LINES
from shopsight.streaming.sinks import batch_upsert, compact, latest_by_key, read_sink

# Stored columns of the upserted stream tables.
_DAILY = f"day date, lines bigint, sales {MONEY}"
_TOTALS = f"sales {MONEY}, lines bigint, k int"
_STATE = (f"CustomerID string, first_date timestamp_ntz, last_date timestamp_ntz, "
          f"lines bigint, spend {MONEY}")


def read_purchase_stream(spark: SparkSession, source_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The purchase-line feed as a streaming DataFrame with the declared schema."""
    reader = spark.readStream.schema(PURCHASE_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _start(df: DataFrame, mode: str, checkpoint: str, *, foreach=None, path: str | None = None):
    """Start a query that processes every file present and then stops."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if foreach is not None:
        w = w.foreachBatch(foreach)
    else:
        w = w.format("parquet").option("path", path)
    return w.trigger(availableNow=True).start()


def _run(*queries) -> None:
    """Wait for queries started together (independent queries share the cluster)."""
    for q in queries:
        q.awaitTermination()


def update_daily_sales(spark: SparkSession, source_dir: str, state_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the daily sales table under ``state_dir`` up to date and return it.

    One row per sale day: ``lines`` (repeats counted) and ``sales`` (exact sum of
    non-null amounts, 2 dp). Late lines update their own day.
    """
    lines = read_purchase_stream(spark, source_dir, max_files_per_trigger)
    daily = (lines.where(F.col("Date").isNotNull())
             .groupBy(F.to_date("Date").alias("day"))
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum(F.col("FinalAmount").cast(MONEY)).alias("sales")))
    _run(_start(daily, "update", f"{state_dir}/checkpoint",
                foreach=batch_upsert(f"{state_dir}/table")))
    compact(spark, f"{state_dir}/table", ["day"], _DAILY)
    return daily_sales_table(spark, state_dir)


def daily_sales_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored daily sales table."""
    t = latest_by_key(spark, f"{state_dir}/table", ["day"], _DAILY)
    return t.select("day", F.col("lines").cast("bigint"),
                    bround2(F.coalesce("sales", F.lit(0))).alias("sales")).orderBy("day")


def update_running_kpis(spark: SparkSession, source_dir: str, state_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring running totals up to date: total sales, distinct customers and orders, and
    average order value, over every line so far (repeats counted, no join, no filling)."""
    lines = read_purchase_stream(spark, source_dir, max_files_per_trigger)
    totals = lines.agg(F.sum(F.col("FinalAmount").cast(MONEY)).alias("sales"),
                       F.count(F.lit(1)).alias("lines")).withColumn("k", F.lit(0))
    customers = lines.where(F.col("CustomerID").isNotNull()).select("CustomerID") \
        .dropDuplicates(["CustomerID"])
    orders = lines.where(F.col("TransactionID").isNotNull()).select("TransactionID")
    _run(_start(totals, "update", f"{state_dir}/checkpoint/totals",
                foreach=batch_upsert(f"{state_dir}/totals")),
         _start(customers, "append", f"{state_dir}/checkpoint/customers",
                path=f"{state_dir}/customers"),
         _start(orders, "append", f"{state_dir}/checkpoint/order_ids",
                foreach=batch_upsert(f"{state_dir}/order_ids", distinct=True)))
    compact(spark, f"{state_dir}/totals", ["k"], _TOTALS)
    return running_kpis_table(spark, state_dir)


def running_kpis_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored running totals as one row."""
    totals = latest_by_key(spark, f"{state_dir}/totals", ["k"], _TOTALS)
    totals = totals.agg(F.max("sales").alias("sales"))  # at most one row; one row when empty
    customers = read_sink(spark, f"{state_dir}/customers", "CustomerID string").agg(
        F.count(F.lit(1)).alias("n")).scalar()
    orders = read_sink(spark, f"{state_dir}/order_ids", "TransactionID string").agg(
        F.count_distinct("TransactionID").alias("n")).scalar()
    sales = F.coalesce(F.col("sales"), F.lit(0).cast(MONEY))
    return (totals.withColumns({"customers": customers, "orders": orders})
            .select(bround2(sales).alias("total_sales"),
                    F.col("customers").cast("bigint"), F.col("orders").cast("bigint"),
                    ratio2(sales, F.col("orders")).alias("average_order_value")))


def update_customer_state(spark: SparkSession, source_dir: str, state_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring per-customer purchase state up to date: first and last sale, distinct orders,
    lines and spend. The walk-in customer's lines are combined map-side before the
    state store, so its state is one small row like any other."""
    lines = read_purchase_stream(spark, source_dir, max_files_per_trigger) \
        .where(F.col("CustomerID").isNotNull())
    state = lines.groupBy("CustomerID").agg(
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("FinalAmount").cast(MONEY)).alias("spend"))
    pairs = lines.where(F.col("TransactionID").isNotNull()).select("CustomerID", "TransactionID")
    _run(_start(state, "update", f"{state_dir}/checkpoint/state",
                foreach=batch_upsert(f"{state_dir}/state")),
         _start(pairs, "append", f"{state_dir}/checkpoint/order_ids",
                foreach=batch_upsert(f"{state_dir}/order_ids", distinct=True)))
    compact(spark, f"{state_dir}/state", ["CustomerID"], _STATE)
    return customer_state_table(spark, state_dir)


def customer_state_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored per-customer state."""
    state = latest_by_key(spark, f"{state_dir}/state", ["CustomerID"], _STATE)
    orders = (read_sink(spark, f"{state_dir}/order_ids", "CustomerID string, TransactionID string")
              .groupBy("CustomerID").agg(F.count_distinct("TransactionID").alias("orders")))
    return (state.join(orders, "CustomerID", "left")
            .select("CustomerID", "first_date", "last_date",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.col("lines").cast("bigint"),
                    F.coalesce("spend", F.lit(0).cast(MONEY)).cast("double").alias("spend")))
