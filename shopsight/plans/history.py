"""The monthly load: newly arrived purchase lines are added to the stored clean sales table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.operators import cleaning, history, joins
from shopsight.session import job_dir
from shopsight.sources.tables import SalesTables, read_star
from shopsight.streaming.sinks import read_sink

_LOG = "load_month date, batch string"


def _stored(spark: SparkSession, path: str, log: DataFrame) -> DataFrame | None:
    """Rows of the loads that were finished; None before the first."""
    batches = [r.batch for r in log.select("batch").distinct().collect()]
    return spark.read.parquet(path).where(F.col("batch").isin(batches)).drop("batch") if batches else None


def load_new_months(spark: SparkSession, tables: SalesTables, table_dir: str) -> None:
    """Add every calendar month of arrivals that ``table_dir`` doesn't hold yet.

    Nulls are filled from the month itself and all months before it. Earlier months are neither read
    nor changed; of them only ``_totals`` and ``_counts`` are used. A load counts once
    it is in ``_log``: after a stop its months are loaded again, and loaded months are skipped.
    """
    log = read_sink(spark, f"{table_dir}/_log", _LOG)
    done = {r.load_month for r in log.collect()}
    arrivals = history.with_load_month(tables.purchase_lines)
    months = {r[0] for r in arrivals.select(history.MONTH).distinct().collect()} - done
    if not months:
        return
    known = [m for m in months if m is not None]
    new = F.col(history.MONTH).isin(known) if known else F.lit(False)
    if None in months:
        new = F.coalesce(new, F.lit(True))
    elif known:  # the bare column lets Spark skip files and row groups of other months
        new = new & (F.col("IngestedAt") >= F.lit(min(known)).cast("timestamp_ntz"))
    batch = f"load-{uuid.uuid4().hex}"
    arrived = arrivals.where(new)
    lines = history.with_load_month(joins.star_join(arrived.drop(history.MONTH), *tables[1:]))

    def added(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{table_dir}/{name}/batch={batch}")
        stored = spark.read.schema(rows.schema).parquet(f"{table_dir}/{name}/batch={batch}")
        earlier = _stored(spark, f"{table_dir}/{name}", log)
        return stored if earlier is None else stored.unionByName(earlier)

    totals = added("_totals", history.measure_totals(lines))
    counts = added("_counts", cleaning.star_text_counts(arrived, *tables[1:], by=[history.MONTH]))
    # Rebalancing gives each month's files a fair size, and a large month several.
    (history.fill_months(lines, history.fills_by_month(totals, counts)).hint("rebalance", history.MONTH)
     .write.mode("errorifexists").partitionBy(history.MONTH).parquet(f"{table_dir}/lines/batch={batch}"))
    spark.createDataFrame([(m, batch) for m in months], _LOG).write.mode("append").parquet(f"{table_dir}/_log")


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored clean sales lines with their load month."""
    lines = _stored(spark, f"{table_dir}/lines", read_sink(spark, f"{table_dir}/_log", _LOG))
    if lines is None:
        raise ValueError(f"no month has been loaded into {table_dir}")
    return lines.select(*joins.SALES_COLUMNS, F.col(history.MONTH).cast("date").alias(history.MONTH))


def monthly_history_load(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load all months that the stored table lacks and return the table."""
    table = table_dir or job_dir(spark, "monthly_history_load")
    load_new_months(spark, read_star(spark, data_dir), table)
    return read_history(spark, table)
