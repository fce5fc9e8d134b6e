"""Typing, cleaning, quarantine and upsert of uploaded export rows.

Uploads arrive as text under standardised headers (see ``schema``). Typing is
a projection of strict parsers; the upsert keeps, per transaction, the rows of
the latest upload that carried it, decided by a map-side-combined ``max`` per
transaction and a semi join, so it is independent of arrival order and
batching, and re-applying an upload changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.functions.exprs import SALE_TIME_FORMATS, parse_sale_time, plain_number, require_columns
from shopsight.operators.cleaning import impute, is_id_column

ID_COLUMNS = ["TransactionID", "CustomerID", "ProductID"]
SALE_TIME = ["Date"]
MEASURES = ["Quantity", "SellingPrice", "CostPrice", "DiscountPercent", "FinalAmount",
            "StockQuantity", "ReorderLevel"]
TEXTS = ["ProductName", "Category", "PaymentMethod", "CustomerType", "AgeGroup", "Gender",
         "Location"]
OTHER_TIMES = ["DateOfFirstPurchase", "LastPurchaseDate", "ExpiryDate"]
UPLOAD_METADATA = ["source_file", "uploaded_at", "row_no"]
REQUIRED = ["TransactionID", "CustomerID"]


def standard_roles(df: DataFrame) -> dict[str, str]:
    """Roles of the standard columns that ``df`` has (see ``cleaning.column_roles``)."""
    roles = {"id": ID_COLUMNS, "datetime": SALE_TIME + OTHER_TIMES, "numeric": MEASURES, "categorical": TEXTS}
    return {c: role for role, columns in roles.items() for c in columns if c in df.columns}


def require_keys(std: DataFrame) -> None:
    """Fail, naming the columns, when an export has no ``TransactionID`` or ``CustomerID``."""
    require_columns(std, REQUIRED, "loading an upload")


def type_upload(std: DataFrame, formats: Sequence[str] = SALE_TIME_FORMATS) -> DataFrame:
    """Type standardised upload rows, keeping nulls.

    Ids stay text; sale times in one of ``formats`` parse strictly (see ``parse_sale_time``); measures
    are plain decimal numbers, anything else null. Other columns keep names and
    values. Order: ids, Date, measures, texts, other dates, other columns, then
    upload metadata.
    """
    kinds = dict(std.dtypes)

    def typed(c: str):
        col = F.col(f"`{c}`")
        if c in ID_COLUMNS:
            return col.cast("string").alias(c)
        if c in SALE_TIME or c in OTHER_TIMES:
            return (parse_sale_time(col, formats) if kinds[c] == "string" else col.cast("timestamp_ntz")).alias(c)
        if c in MEASURES:
            return (plain_number(col) if kinds[c] == "string" else col.cast("double")).alias(c)
        return col.alias(c)

    known = ID_COLUMNS + SALE_TIME + MEASURES + TEXTS + OTHER_TIMES
    first = [c for c in known if c in kinds]
    last = [c for c in UPLOAD_METADATA if c in kinds]
    middle = [c for c in std.columns if c not in first and c not in last]
    return std.select(*[typed(c) for c in first + middle + last])


def clean_upload(typed: DataFrame) -> DataFrame:
    """Fill nulls of typed upload rows: measures with their mean over all rows, non-id text
    with its most frequent value. Ids and dates keep nulls."""
    numeric = [c for c, k in typed.dtypes if k == "double"]
    text = [c for c, k in typed.dtypes if k == "string" and not is_id_column(c)]
    return impute(typed, numeric, text)


def quarantine(std: DataFrame) -> DataFrame:
    """One row per standardised (untyped) upload row and failed check, with the failing text.

    Checks: ``missing_transaction_id`` / ``missing_customer_id`` (null or blank),
    ``missing_date`` (null), ``bad_date`` (text that does not parse),
    ``bad_quantity`` (text that is not a plain number). Missing values give a null
    ``raw_value``.
    """
    def blank(c):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    null_text = F.lit(None).cast("string")
    checks = [
        (blank("TransactionID"), "missing_transaction_id", null_text),
        (blank("CustomerID"), "missing_customer_id", null_text),
        (F.col("Date").isNotNull() & parse_sale_time(F.col("Date")).isNull(), "bad_date",
         F.col("Date")),
        (F.col("Date").isNull(), "missing_date", null_text),
        (F.col("Quantity").isNotNull() & plain_number(F.col("Quantity")).isNull(),
         "bad_quantity", F.col("Quantity")),
    ]
    failed = F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(reason).alias("reason"), raw.cast("string").alias("raw_value")))
        for cond, reason, raw in checks]))
    return (std.select("source_file", "row_no", F.explode(failed).alias("f"))
            .select("source_file", "row_no", "f.reason", "f.raw_value"))


def latest_upload_rows(rows: DataFrame) -> DataFrame:
    """Per non-null ``TransactionID``, the rows of the upload (``source_file, uploaded_at``)
    with the latest ``uploaded_at`` among those holding it, ties to the greater file name.
    Exact repeats inside that upload stay."""
    keyed = rows.where(F.col("TransactionID").isNotNull())
    winners = (keyed.groupBy("TransactionID")
               .agg(F.max(F.struct("uploaded_at", "source_file")).alias("w"))
               .select("TransactionID", F.col("w.uploaded_at").alias("uploaded_at"),
                       F.col("w.source_file").alias("source_file")))
    return (keyed.join(winners, ["TransactionID", "uploaded_at", "source_file"], "left_semi")
            .select(*rows.columns))


def merge_uploads(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The stored table after applying ``batch`` (typed upload rows).

    Rows of uploads present in the batch replace their earlier copies, so
    re-applying an upload is a no-op; then each transaction keeps its winning upload.
    """
    if stored is None:
        return latest_upload_rows(batch)
    uploads = batch.select("source_file", "uploaded_at").distinct()
    kept = (stored.join(uploads, ["source_file", "uploaded_at"], "left_anti")
            .select(*batch.columns))
    return latest_upload_rows(kept.unionByName(batch))
