"""The sales star join and the data-quality checks around it.

Join strategy is left to Spark: a master table whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast (Catalyst checks the
size from file statistics, and adaptive execution re-checks it from the
actual shuffle output); a larger one is joined by a sort-merge join, where
adaptive skew-join splitting spreads the hot walk-in customer key over
several tasks. No ``broadcast()`` hint is forced on tables that grow with
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.exprs import require_columns

LINE_COLUMNS = ["TransactionID", "CustomerID", "ProductID", "Date", "Quantity",
                "DiscountPercent", "FinalAmount", "PaymentMethod", "IngestedAt"]
PRODUCT_COLUMNS = ["ProductName", "Category", "CostPrice", "SellingPrice", "StockQuantity",
                   "ReorderLevel", "ExpiryDate"]
CUSTOMER_COLUMNS = ["CustomerName", "CustomerType", "AgeGroup", "Gender", "Location",
                    "DateOfFirstPurchase", "LastPurchaseDate"]
SALES_COLUMNS = LINE_COLUMNS + PRODUCT_COLUMNS + CUSTOMER_COLUMNS


def product_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Purchase lines inner-joined to products only: the star join's lines before the customer
    master, for results that meet it later with one row per customer."""
    p_cols = ["ProductID"] + [c for c in products.columns if c != "ProductID"]
    return lines.join(products.select(*p_cols), "ProductID", "inner").select(*lines.columns, *p_cols[1:])


def star_join(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchase lines inner-joined to products on ``ProductID`` and customers on ``CustomerID``.

    Exact equality; null keys never match; a master id present k times yields k
    copies of each matching line; repeated lines all stay. Output columns are the
    line columns, then product and customer attributes, each once.

    Customers come first: their table is the larger one, and when it is too large to broadcast,
    the lines that are shuffled to it don't carry product attributes yet.
    """
    require_columns(lines, ["ProductID", "CustomerID"], "star_join")
    c_cols = ["CustomerID"] + [c for c in customers.columns if c != "CustomerID"]
    bought = lines.join(customers.select(*c_cols), "CustomerID", "inner").select(*lines.columns, *c_cols[1:])
    p_cols = [c for c in products.columns if c != "ProductID"]
    return product_lines(bought, products).select(*lines.columns, *p_cols, *c_cols[1:])


def orphan_lines(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Purchase lines the star join loses, one row per line and failing side.

    ``unknown_product``: no master row has the ``ProductID``. ``unknown_customer``:
    ``CustomerID`` is null or in no master row (exact match). Anti joins keep
    null keys, so both cases come from one anti join per side.
    """
    keep = ["TransactionID", "CustomerID", "ProductID"]
    no_product = (lines.select(*keep)
                  .join(products.select("ProductID").distinct(), "ProductID", "left_anti")
                  .withColumn("reason", F.lit("unknown_product")))
    no_customer = (lines.select(*keep)
                   .join(customers.select("CustomerID").distinct(), "CustomerID", "left_anti")
                   .withColumn("reason", F.lit("unknown_customer")))
    return no_product.select(*keep, "reason").unionByName(no_customer.select(*keep, "reason"))


def duplicate_keys(table: DataFrame, key: str, table_name: str) -> DataFrame:
    """Ids present on two or more rows: their row count and number of distinct whole rows.

    Two aggregation stages (whole rows, then ids), each combined map-side, so a
    hot id never gathers its rows in one task.
    """
    per_row = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy(key)
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") >= 2)
            .select(F.lit(table_name).alias("table_name"),
                    F.col(key).cast("string").alias("id"),
                    F.col("rows").cast("bigint").alias("rows"),
                    F.col("distinct_rows").cast("bigint").alias("distinct_rows")))


def duplicate_master_keys(products: DataFrame, customers: DataFrame) -> DataFrame:
    """Master ids that multiply joined lines because they occur on several rows."""
    return (duplicate_keys(products, "ProductID", "product_master")
            .unionByName(duplicate_keys(customers, "CustomerID", "customer_master")))


def attach_product_names(df: DataFrame, sales: DataFrame) -> DataFrame:
    """Left-join the distinct ``(ProductID, ProductName)`` pairs of ``sales`` to ``df``;
    an id carrying two names yields two rows."""
    names = sales.select("ProductID", "ProductName").distinct()
    return df.join(names, "ProductID", "left")
