"""Header standardisation of uploaded exports and derivation of missing measures.

Header matching only looks at column names, so it runs on the driver over
``df.columns`` and becomes a single ``select`` with aliases; no data moves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Standard sales columns and their header aliases, lower-case, in priority order
# (the restricted alias dictionary). A header matches ignoring case; after the
# aliases, the standard name itself is tried.
STANDARD_ALIASES: dict[str, list[str]] = {
    "CustomerID": ["customerid", "customer_id", "custid", "cust_id"],
    "CustomerType": ["customertype", "customer_type", "custtype", "cust_type", "clienttype",
                     "client_type"],
    "AgeGroup": ["agegroup", "age_group", "customeragegroup", "customer_age_group"],
    "Gender": ["gender", "sex", "customergender", "customer_gender"],
    "Location": ["location", "customerlocation", "customer_location", "address", "area",
                 "region", "city", "state", "country"],
    "DateOfFirstPurchase": ["dateoffirstpurchase", "date_of_first_purchase",
                            "firstpurchasedate", "first_purchase_date"],
    "LastPurchaseDate": ["dateoflastpurchase", "lastpurchasedate", "last_purchase_date",
                         "recentpurchasedate", "recent_purchase_date"],
    "TransactionID": ["transactionid", "transaction_id", "txnid", "txn_id"],
    "Date": ["date", "transactiondate", "transaction_date"],
    "ProductID": ["productid", "product_id", "itemid", "item_id", "sku", "productcode",
                  "product_code"],
    "Quantity": ["quantity", "qty", "units", "unitcount", "unit_count"],
    "DiscountPercent": ["discountpercent", "discount_percent", "discountrate", "discount_rate",
                        "discount%", "percentagediscount", "percentage_discount",
                        "discountprice"],
    "PaymentMethod": ["paymentmethod", "payment_method", "modeofpayment", "mode_of_payment",
                      "paymenttype", "payment_type", "paymentmode", "payment_mode"],
    "ProductName": ["productname", "product_name", "itemname", "item_name", "producttitle",
                    "product_title", "description"],
    "Category": ["category", "categoryname", "category_name", "itemcategory", "item_category",
                 "productcategory", "product_category", "producttype", "product_type", "type",
                 "group", "class"],
    "CostPrice": ["costprice", "cost_price", "unitcost", "unit_cost", "productcost",
                  "product_cost", "itemcost", "item_cost", "cost", "unitprice", "unit_price",
                  "priceperunit", "price_per_unit", "itemprice", "item_price"],
    "StockQuantity": ["stockquantity", "stock_quantity", "qtyinstock", "qty_in_stock",
                      "availableqty", "available_qty", "inventory", "inventoryqty",
                      "inventory_qty"],
    "ReorderLevel": ["reorderlevel", "reorder_level", "reorderpoint", "reorder_point",
                     "minimumstock", "minimum_stock", "minstocklevel"],
    "ExpiryDate": ["expirydate", "expiry_date", "expirationdate", "expiration_date",
                   "bestbeforedate", "best_before_date", "usebydate", "use_by_date"],
    "FinalAmount": ["finalamount", "final_amount", "finalprice", "final_price", "totalamount",
                    "total_amount", "grossamount", "gross_amount", "netamount", "net_amount",
                    "grandtotal", "grand_total"],
    "SellingPrice": ["sellingprice", "selling_price", "sellprice", "sell_price",
                     "unitsellingprice", "unit_selling_price", "itemsellingprice",
                     "item_selling_price"],
}

STANDARD_COLUMNS = list(STANDARD_ALIASES)

# Aliases added by the wider ("full") alias dictionary, lower-case, in priority order after
# the standard ones; for FinalAmount, "total" and "amount" rank just before "netamount".
_FULL_EXTRA: dict[str, list[str]] = {
    "CustomerID": ["clientid", "client_id", "userid", "user_id", "customernumber",
                   "customer_number", "customer_no", "customerno"],
    "TransactionID": ["orderid", "order_id", "transactionnumber", "transaction_number"],
    "Date": ["saledate", "sale_date", "orderdate", "order_date", "purchasedate", "purchase_date",
             "dateoftransaction", "date_of_transaction"],
    "Quantity": ["amount"],
    "SellingPrice": ["price"],
}


def _full_profile() -> dict[str, list[str]]:
    full = {k: list(v) for k, v in STANDARD_ALIASES.items()}
    for std, extra in _FULL_EXTRA.items():
        full[std] += extra
    amounts = full["FinalAmount"]
    at = amounts.index("netamount")
    full["FinalAmount"] = amounts[:at] + ["total", "amount"] + amounts[at:]
    return full


FULL_ALIASES: dict[str, list[str]] = _full_profile()


def match_headers(headers: Sequence[str],
                  aliases: Mapping[str, Sequence[str]] = STANDARD_ALIASES) -> dict[str, str | None]:
    """Standard name -> matched header (or None), in dictionary order.

    For each standard name the first of its aliases, then the name itself, equal
    to a header ignoring case wins; a header is claimed by one standard name only.
    """
    by_lower: dict[str, str] = {}
    for h in headers:
        by_lower.setdefault(h.lower(), h)
    claimed: set[str] = set()
    out: dict[str, str | None] = {}
    for std, names in aliases.items():
        found = None
        for alias in list(names) + [std]:
            h = by_lower.get(alias.lower())
            if h is not None and h not in claimed:
                found = h
                break
        if found is not None:
            claimed.add(found)
        out[std] = found
    return out


def standardize_columns(df: DataFrame,
                        aliases: Mapping[str, Sequence[str]] = STANDARD_ALIASES) -> DataFrame:
    """Rename matched headers to their standard names; other columns keep theirs.

    An unmatched header that collides with a standard name already produced gets a
    ``_raw`` suffix, so names stay unique.
    """
    mapping = {h: std for std, h in match_headers(df.columns, aliases).items() if h is not None}
    taken = set(mapping.values())
    cols = []
    for h in df.columns:
        if h in mapping:
            cols.append(F.col(f"`{h}`").alias(mapping[h]))
        elif h in taken:
            cols.append(F.col(f"`{h}`").alias(f"{h}_raw"))
        else:
            cols.append(F.col(f"`{h}`"))
    return df.select(*cols)


def column_match_report(spark: SparkSession, headers: Sequence[str],
                        aliases: Mapping[str, Sequence[str]] = STANDARD_ALIASES) -> DataFrame:
    """``(pos, standard_column, matched_column)`` for every standard name, in dictionary order."""
    rows = [(i, std, h) for i, (std, h) in enumerate(match_headers(headers, aliases).items(), 1)]
    return spark.createDataFrame(rows, "pos int, standard_column string, matched_column string")


def amount_from_price() -> Column:
    """A line's amount from ``SellingPrice``, ``Quantity`` and ``DiscountPercent``."""
    return F.col("SellingPrice") * F.col("Quantity") * (1 - F.col("DiscountPercent") / 100)


def discount_from_amount(base: str = "CostPrice") -> Column:
    """A line's discount percent relative to its ``base`` price; null if that amounts to 0."""
    gross = F.col(base) * F.col("Quantity")
    return F.try_divide(gross - F.col("FinalAmount"), F.nullif(gross, F.lit(0.0))) * 100


def derive_final_amount(df: DataFrame) -> DataFrame:
    """Add ``FinalAmount = SellingPrice * Quantity * (1 - DiscountPercent / 100)`` when the
    export has no amount column; null where an input is null."""
    if "FinalAmount" in df.columns or not {"SellingPrice", "Quantity", "DiscountPercent"} <= set(df.columns):
        return df
    return df.withColumn("FinalAmount", amount_from_price())


def derive_discount_percent(df: DataFrame, base: str = "CostPrice") -> DataFrame:
    """Add ``DiscountPercent`` relative to ``base`` price when the export has none:
    ``(base * Quantity - FinalAmount) / (base * Quantity) * 100``, null where an input is
    null or the base amount is 0 (profitable lines come out negative)."""
    if "DiscountPercent" in df.columns or not {base, "Quantity", "FinalAmount"} <= set(df.columns):
        return df
    return df.withColumn("DiscountPercent", discount_from_amount(base))
