"""Jobs over the sales star schema: loading, cleaning, KPIs, period reports and checks.

Every job reads ``purchase_lines``, ``product_master`` and ``customer_master``
from ``data_dir`` with their declared schemas. Jobs whose purpose is to store
tables write them under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.functions.exprs import exact_sum
from shopsight.operators import approx, cleaning, customers, filters, joins, kpis, products, quality, reports
from shopsight.session import job_dir
from shopsight.sources.tables import read_star, read_table

# Reporting day used when a job is run without one: the last day of the sales history.
DEFAULT_AS_OF = dt.date(2025, 12, 31)
DEFAULT_PERIOD = "year"
# Tables whose columns are profiled.
PROFILED = ["purchase_lines", "product_master", "customer_master", "upload_rows"]
START, END = filters.DEFAULT_START, filters.DEFAULT_END


def joined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales lines: purchase lines joined to both masters, nulls kept."""
    return joins.star_join(*read_star(spark, data_dir))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales lines: joined lines with measure and text nulls filled."""
    tables = read_star(spark, data_dir)
    return cleaning.clean_sales(joins.star_join(*tables), cleaning.star_text_counts(*tables))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide typed sales lines from the three tables, nulls kept."""
    return joined_lines(spark, data_dir)


def write_by_month(df: DataFrame, path: str, gather: bool = True) -> None:
    """Write sales lines partitioned by sale month and sorted by sale time.

    Rebalancing gathers each month in few tasks and splits a large one by its measured size,
    without the sampling pass of a range partitioning, which would run the joins before it
    twice. Row groups come out ordered by ``Date`` for tight min/max statistics. Lines
    without a sale time go to the null partition.

    Without ``gather``, lines stay in the tasks that read them. That suits lines read from a table
    written by this function: its files hold one month each, so no shuffle is needed.
    """
    month = F.trunc("Date", "month").alias(filters.PARTITION_COLUMN)
    df = df.withColumn(filters.PARTITION_COLUMN, month)
    ((df.hint("rebalance", filters.PARTITION_COLUMN) if gather else df)
     .sortWithinPartitions(filters.PARTITION_COLUMN, "Date")
     .write.mode("errorifexists").partitionBy(filters.PARTITION_COLUMN).parquet(path))


def star_clean_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load and join the three tables, write the typed table, then fill nulls and write
    the clean table, both partitioned by sale month (see ``write_by_month``). Fill
    statistics are computed from the written typed table, so the join runs once.
    Returns the written clean table (its columns, without the partition column)."""
    out = out_dir or job_dir(spark, "star_clean_load")
    write_by_month(joined_lines(spark, data_dir), f"{out}/typed")
    typed = spark.read.parquet(f"{out}/typed").drop(filters.PARTITION_COLUMN)
    write_by_month(cleaning.clean_sales(typed), f"{out}/clean", gather=False)
    return spark.read.parquet(f"{out}/clean").select(*joins.SALES_COLUMNS)


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill value of every cleaned column: mean for measures, mode for text."""
    tables = read_star(spark, data_dir)
    return cleaning.fill_values(joins.star_join(*tables), cleaning.MEAN_FILLED, cleaning.MODE_FILLED,
                                cleaning.star_text_counts(*tables))


def low_cardinality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric measures with fewer than ten distinct values (treated as categories)."""
    return cleaning.low_cardinality_columns(joined_lines(spark, data_dir), cleaning.MEAN_FILLED)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, type and non-null count of every column of the four tables."""
    return cleaning.profile_columns({n: read_table(spark, data_dir, n) for n in PROFILED})


def orphan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines lost by the star join, with the failing side."""
    return joins.orphan_lines(*read_star(spark, data_dir))


def duplicate_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master ids present on several rows."""
    t = read_star(spark, data_dir)
    return joins.duplicate_master_keys(t.product_master, t.customer_master)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines repeated identically in every column."""
    return quality.duplicate_lines(read_table(spark, data_dir, "purchase_lines"))


def late_lines(spark: SparkSession, data_dir: str, lateness: str = "1 day") -> DataFrame:
    """Purchase lines that reached the feed more than ``lateness`` after the sale."""
    return quality.late_lines(read_table(spark, data_dir, "purchase_lines"), lateness)


# ---- filters -----------------------------------------------------------------------------

def filter_date_range(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Clean lines with ``start 00:00 <= Date <= end 00:00``."""
    return filters.filter_date_range(clean_lines(spark, data_dir), start, end)


def drop_invalid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with a sale time."""
    return filters.drop_invalid_dates(clean_lines(spark, data_dir))


def _period(spark, data_dir, period, as_of):
    return filters.filter_period(clean_lines(spark, data_dir), period, as_of)


def filter_period_today(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clean lines sold on the day ``as_of``."""
    return _period(spark, data_dir, "today", as_of)


def filter_period_week(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clean lines from Monday 00:00 of ``as_of``'s ISO week to Sunday 00:00."""
    return _period(spark, data_dir, "week", as_of)


def filter_period_month(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clean lines of ``as_of``'s calendar month."""
    return _period(spark, data_dir, "month", as_of)


def filter_period_quarter(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clean lines of ``as_of``'s calendar quarter."""
    return _period(spark, data_dir, "quarter", as_of)


def filter_period_year(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clean lines of ``as_of``'s calendar year."""
    return _period(spark, data_dir, "year", as_of)


def line_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with cost and profit."""
    return reports.line_profit(clean_lines(spark, data_dir))


def gross_amount_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line gross amount from quantity and unit price."""
    return customers.gross_amount_fallback(joined_lines(spark, data_dir))


# ---- KPIs --------------------------------------------------------------------------------

def kpi_summary(spark: SparkSession, data_dir: str, start=START, end=END,
                per_order: bool = False, null_key: str | None = None) -> DataFrame:
    """The six headline KPIs over a date range (gaps between orders with ``per_order``;
    null ids counted as ``null_key`` when given)."""
    return kpis.kpi_summary(clean_lines(spark, data_dir), start, end,
                            per_order=per_order, null_key=null_key)


def total_sales(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Total sales over a date range."""
    return kpis.total_sales(clean_lines(spark, data_dir), start, end)


def total_sales_from_discount(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Total sales recomputed from quantity, price and discount."""
    return kpis.total_sales_from_discount(clean_lines(spark, data_dir), start, end)


def gross_profit_margin(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Gross profit and margin percent over a date range."""
    return kpis.gross_profit_margin(clean_lines(spark, data_dir), start, end)


def total_customers(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Distinct customers over a date range."""
    return kpis.total_customers(clean_lines(spark, data_dir), start, end)


def customer_frequency(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Orders per customer over a date range."""
    return kpis.customer_frequency(clean_lines(spark, data_dir), start, end)


def average_order_value(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """Sales per order over a date range."""
    return kpis.average_order_value(clean_lines(spark, data_dir), start, end)


def avg_days_between_purchases(spark: SparkSession, data_dir: str, start=START,
                               end=END) -> DataFrame:
    """Mean whole days between a customer's consecutive lines over a date range."""
    return kpis.avg_days_between_purchases(clean_lines(spark, data_dir), start, end)


def purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clean line: the customer's previous purchase time and whole days since it."""
    return kpis.purchase_gaps(clean_lines(spark, data_dir))


def customer_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: lines, gaps, mean and largest gap in whole days."""
    return kpis.customer_purchase_gaps(clean_lines(spark, data_dir))


def kpi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline KPIs for every calendar month."""
    return kpis.kpi_by_month(clean_lines(spark, data_dir))


def kpi_report_rows(spark: SparkSession, data_dir: str, start=START, end=END) -> DataFrame:
    """The KPI block of the report as seven labelled text rows: the date range, then the KPIs."""
    return kpis.kpi_report_rows(clean_lines(spark, data_dir), start, end)


# ---- period reports ----------------------------------------------------------------------

def monthly_sales_trend(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD,
                        as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sales per calendar month within a reporting period."""
    return reports.monthly_sales_trend(_period(spark, data_dir, period, as_of))


def top_products(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD,
                 as_of=DEFAULT_AS_OF, n: int = 20) -> DataFrame:
    """The 20 product names with most lines in a reporting period."""
    return reports.top_products(_period(spark, data_dir, period, as_of), n)


def top_products_by_period(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                           n: int = 20) -> DataFrame:
    """Best sellers of all five reporting periods at once."""
    return reports.top_products_by_period(clean_lines(spark, data_dir), as_of, n)


def profit_margin_by_category(spark: SparkSession, data_dir: str, period=DEFAULT_PERIOD,
                              as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue, profit and margin per category in a reporting period."""
    return reports.profit_margin_by_category(_period(spark, data_dir, period, as_of))


def category_monthly_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit and margin per category and month over the whole history."""
    return reports.category_monthly_margin(clean_lines(spark, data_dir))


def inventory_aging(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days since each product name last sold, oldest first."""
    return reports.inventory_aging(clean_lines(spark, data_dir), as_of)


def inventory_aging_by_id(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days since each product id last sold, with its names."""
    return reports.inventory_aging_by_id(clean_lines(spark, data_dir), as_of)


def product_sales_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and sales of each product id with the name or names it carries, for finding ids
    that share a name or changed theirs."""
    lines = read_table(spark, data_dir, "purchase_lines")
    per_id = lines.groupBy("ProductID").agg(F.count("*").alias("lines"), exact_sum("FinalAmount").cast("double").alias("sales"))
    named = joins.attach_product_names(per_id, read_table(spark, data_dir, "product_master"))
    return named.select("ProductID", "ProductName", "lines", "sales")


# ---- customers and approximate reports ---------------------------------------------------

def rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    lines, products, master = read_star(spark, data_dir)
    return customers.rfm(joins.product_lines(lines, products), master)


def clv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete lines with the amount recomputed, for lifetime value."""
    return customers.clv_lines(joined_lines(spark, data_dir))


def clv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer lifetime-value features."""
    lines, products, master = read_star(spark, data_dir)
    return customers.clv_features(customers.clv_lines(joins.product_lines(lines, products)), master)


def approx_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return approx.approx_customers_by_month(read_table(spark, data_dir, "purchase_lines"))


def approx_median_amount_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median line amount per category."""
    return approx.approx_median_amount_by_category(clean_lines(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-selling product names by line count over the whole history."""
    return approx.approx_top_products(clean_lines(spark, data_dir))


# ---- planning and monitoring on the raw feed ---------------------------------------------

def late_lines_by_day(spark: SparkSession, data_dir: str, lateness: str = "1 day") -> DataFrame:
    """Share of each sale day's lines that reached the feed late."""
    return quality.late_lines_by_day(read_table(spark, data_dir, "purchase_lines"), lateness)


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and sales per payment method."""
    return reports.payment_method_mix(read_table(spark, data_dir, "purchase_lines"))


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again in later months."""
    return customers.customer_retention(read_table(spark, data_dir, "purchase_lines"))


def stock_cover_days(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Days of stock left per product at its recent rate of sale."""
    return products.stock_cover_days(read_table(spark, data_dir, "purchase_lines"),
                                     read_table(spark, data_dir, "product_master"), as_of, days)


def bought_together(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Products most often bought in the same order as each product."""
    return products.bought_together(read_table(spark, data_dir, "purchase_lines"), n)


def demand_forecast(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Units of each product expected in the next 30 days, with a backtest."""
    return products.demand_forecast(read_table(spark, data_dir, "purchase_lines"), as_of)
