"""Declared schemas and readers for the sales tables.

Each table is read with its declared schema (no inference), so a changed
source type fails at the scan instead of silently changing results, and
column pruning plus filter pushdown reach the Parquet files.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _TS = T.StringType(), T.DoubleType(), T.LongType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


PURCHASE_LINES = _schema(
    ("TransactionID", _S), ("CustomerID", _S), ("ProductID", _L), ("Date", _TS),
    ("Quantity", _D), ("DiscountPercent", _D), ("FinalAmount", _D), ("PaymentMethod", _S),
    ("IngestedAt", _TS))

PRODUCT_MASTER = _schema(
    ("ProductID", _L), ("ProductName", _S), ("Category", _S), ("CostPrice", _D),
    ("SellingPrice", _D), ("StockQuantity", _D), ("ReorderLevel", _D), ("ExpiryDate", _TS))

CUSTOMER_MASTER = _schema(
    ("CustomerID", _S), ("CustomerName", _S), ("CustomerType", _S), ("AgeGroup", _S),
    ("Gender", _S), ("Location", _S), ("DateOfFirstPurchase", _TS), ("LastPurchaseDate", _TS))

UPLOAD_ROWS = _schema(
    ("source_file", _S), ("uploaded_at", _TS), ("row_no", _L), ("TXN_ID", _S), ("cust_id", _S),
    ("Customer_Name", _S), ("transaction_date", _S), ("sku", _S), ("item_name", _S),
    ("product_type", _S), ("qty", _S), ("sell_price", _S), ("unit_cost", _S),
    ("discount_rate", _S), ("total_amount", _S), ("payment_mode", _S), ("store_note", _S))

MIXED_EXPORTS = _schema(("source_file", _S), ("uploaded_at", _TS), ("row_no", _L),
                        ("headers", T.ArrayType(_S)), ("cells", T.ArrayType(_S)))

SCHEMAS = {
    "purchase_lines": PURCHASE_LINES,
    "product_master": PRODUCT_MASTER,
    "customer_master": CUSTOMER_MASTER,
    "upload_rows": UPLOAD_ROWS,
    "mixed_exports": MIXED_EXPORTS,
}


class SalesTables(NamedTuple):
    """The three tables of the sales star schema."""

    purchase_lines: DataFrame
    product_master: DataFrame
    customer_master: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` (``<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_star(spark: SparkSession, data_dir: str) -> SalesTables:
    """Read purchase lines and the product and customer masters."""
    return SalesTables(read_table(spark, data_dir, "purchase_lines"),
                       read_table(spark, data_dir, "product_master"),
                       read_table(spark, data_dir, "customer_master"))


def read_upload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of uploaded CSV exports, one row per data line of an upload, under the
    headers that the file has."""
    return spark.read.parquet(table_path(data_dir, "upload_rows"))
