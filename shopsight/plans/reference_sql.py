"""Reference SQL for the sales jobs, in DuckDB's dialect, over views named like the tables.

Each constant states what one job returns with its default parameters, written
independently of the Spark code (window functions for purchase gaps, SQL date
truncation for periods, SQL regular expressions for typing). The test suite
runs them over the same Parquet files and compares the results with the Spark
jobs. Jobs whose result is approximate, randomised or a model fit have no
reference SQL.
"""

from __future__ import annotations

from shopsight.plans.sales import PROFILED
from shopsight.sources.tables import SCHEMAS

START, END, AS_OF = "1980-01-01", "2030-01-01", "2025-12-31"

_JOIN_COLS = ("l.TransactionID, l.CustomerID, l.ProductID, l.Date, l.Quantity, l.DiscountPercent, "
              "l.FinalAmount, l.PaymentMethod, l.IngestedAt, p.ProductName, p.Category, "
              "p.CostPrice, p.SellingPrice, p.StockQuantity, p.ReorderLevel, p.ExpiryDate, "
              "c.CustomerName, c.CustomerType, c.AgeGroup, c.Gender, c.Location, "
              "c.DateOfFirstPurchase, c.LastPurchaseDate")

JOINED_LINES_SQL = f"""
SELECT {_JOIN_COLS}
FROM purchase_lines l
JOIN product_master p ON l.ProductID = p.ProductID
JOIN customer_master c ON l.CustomerID = c.CustomerID
"""

_MEANS = ["Quantity", "DiscountPercent", "FinalAmount", "CostPrice", "SellingPrice",
          "StockQuantity", "ReorderLevel"]
_MODES = ["ProductName", "Category", "PaymentMethod", "CustomerName", "CustomerType", "AgeGroup",
          "Gender", "Location"]
_ALL = [c.strip().split(".")[1] for c in _JOIN_COLS.split(",")]


def _mode_sql(col: str, src: str) -> str:
    return (f"(SELECT {col} FROM {src} WHERE {col} IS NOT NULL GROUP BY {col} "
            f"ORDER BY count(*) DESC, {col} LIMIT 1)")


def _clean_select(src: str, cols, means, modes) -> str:
    out = []
    for c in cols:
        if c in means:
            out.append(f"coalesce({c}, (SELECT avg({c}) FROM {src})) AS {c}")
        elif c in modes:
            out.append(f"coalesce({c}, {_mode_sql(c, src)}) AS {c}")
        else:
            out.append(c)
    return f"SELECT {', '.join(out)} FROM {src}"


# The clean sales lines: joined lines with measure nulls set to the column mean and
# text nulls to the most frequent value (smallest on ties).
CLEAN_LINES_CTE = (f"WITH joined AS ({JOINED_LINES_SQL}),\n"
                   f"clean AS ({_clean_select('joined', _ALL, _MEANS, _MODES)})\n")
CLEAN_LINES_SQL = CLEAN_LINES_CTE + "SELECT * FROM clean"

_IN_RANGE = f"Date >= TIMESTAMP '{START}' AND Date <= TIMESTAMP '{END}'"
_DAYS = "floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0)::BIGINT"
_PERIOD = {
    "today": f"Date >= DATE '{AS_OF}' AND Date < DATE '{AS_OF}' + INTERVAL 1 DAY",
    "week": (f"Date >= date_trunc('week', DATE '{AS_OF}') "
             f"AND Date <= date_trunc('week', DATE '{AS_OF}') + INTERVAL 6 DAY"),
    "month": (f"Date >= date_trunc('month', DATE '{AS_OF}') "
              f"AND Date < date_trunc('month', DATE '{AS_OF}') + INTERVAL 1 MONTH"),
    "quarter": (f"Date >= date_trunc('quarter', DATE '{AS_OF}') "
                f"AND Date < date_trunc('quarter', DATE '{AS_OF}') + INTERVAL 3 MONTH"),
    "year": (f"Date >= date_trunc('year', DATE '{AS_OF}') "
             f"AND Date < date_trunc('year', DATE '{AS_OF}') + INTERVAL 1 YEAR"),
}

STAR_JOIN_SQL = JOINED_LINES_SQL
FILTER_DATE_RANGE_SQL = CLEAN_LINES_CTE + f"SELECT * FROM clean WHERE {_IN_RANGE}"
DROP_INVALID_DATES_SQL = CLEAN_LINES_CTE + "SELECT * FROM clean WHERE Date IS NOT NULL"
FILTER_PERIOD_SQL = {p: CLEAN_LINES_CTE + f"SELECT * FROM clean WHERE {cond}"
                     for p, cond in _PERIOD.items()}
LINE_PROFIT_SQL = CLEAN_LINES_CTE + (
    "SELECT *, CostPrice * Quantity AS Cost, FinalAmount - CostPrice * Quantity AS Profit "
    "FROM clean")
GROSS_AMOUNT_FALLBACK_SQL = (f"WITH joined AS ({JOINED_LINES_SQL}) SELECT TransactionID, "
                             "CustomerID, Date, Quantity * SellingPrice AS GrossAmount FROM joined")

IMPUTATION_VALUES_SQL = f"WITH joined AS ({JOINED_LINES_SQL})\n" + "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS \"column\", 'mean' AS method, avg({c}) AS mean_value, "
     f"NULL::VARCHAR AS mode_value, (count(*) - count({c}))::BIGINT AS null_count FROM joined"
     for c in _MEANS] +
    [f"SELECT '{c}', 'mode', NULL::DOUBLE, {_mode_sql(c, 'joined')}, "
     f"(count(*) - count({c}))::BIGINT FROM joined" for c in _MODES])

LOW_CARDINALITY_COLUMNS_SQL = f"WITH joined AS ({JOINED_LINES_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT {c})::BIGINT AS distinct_values, "
    f"count(DISTINCT {c}) < 10 AS demoted FROM joined" for c in _MEANS)

_SPARK_TYPE = {"StringType()": "string", "LongType()": "bigint", "DoubleType()": "double",
               "TimestampNTZType()": "timestamp_ntz"}
PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS \"column\", "
    f"'{_SPARK_TYPE[repr(f.dataType)]}' AS data_type, count(*)::BIGINT AS rows, "
    f"count({f.name})::BIGINT AS non_null FROM {t}"
    for t, s in SCHEMAS.items() if t in PROFILED for f in s.fields)

ORPHAN_LINES_SQL = """
SELECT TransactionID, CustomerID, ProductID, 'unknown_product' AS reason FROM purchase_lines l
WHERE NOT EXISTS (SELECT 1 FROM product_master p WHERE p.ProductID = l.ProductID)
UNION ALL
SELECT TransactionID, CustomerID, ProductID, 'unknown_customer' FROM purchase_lines l
WHERE l.CustomerID IS NULL
   OR NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.CustomerID = l.CustomerID)
"""

DUPLICATE_MASTER_KEYS_SQL = """
SELECT 'product_master' AS table_name, CAST(ProductID AS VARCHAR) AS id,
       sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS n FROM product_master GROUP BY ALL) GROUP BY ProductID
HAVING sum(n) >= 2
UNION ALL
SELECT 'customer_master', CustomerID, sum(n)::BIGINT, count(*)::BIGINT
FROM (SELECT *, count(*) AS n FROM customer_master GROUP BY ALL) GROUP BY CustomerID
HAVING sum(n) >= 2
"""

DUPLICATE_LINES_SQL = """
SELECT *, count(*)::BIGINT AS copies FROM purchase_lines GROUP BY ALL HAVING count(*) >= 2
"""

LATE_LINES_SQL = """
SELECT TransactionID, ProductID, Date, IngestedAt,
       (epoch_us(IngestedAt) - epoch_us(Date)) / 3600000000.0 AS delay_hours
FROM purchase_lines
WHERE Date IS NOT NULL AND IngestedAt > Date + INTERVAL 1 DAY
"""

# ---- KPIs ------------------------------------------------------------------------------

_GAPS = ("lag(Date) OVER (PARTITION BY {part} ORDER BY Date)")
_KPI_BODY = """
SELECT {keys}
  CASE WHEN n = 0 OR cu = 0 OR o = 0 THEN NULL ELSE round_even(coalesce(s, 0), 2)::DOUBLE END AS total_sales,
  CASE WHEN n = 0 OR cu = 0 OR o = 0 THEN NULL ELSE round_even(coalesce(s, 0) - coalesce(c, 0), 2)::DOUBLE END AS gross_profit,
  CASE WHEN n = 0 OR cu = 0 OR o = 0 THEN NULL WHEN coalesce(s, 0) = 0 THEN 0.0
       ELSE round_even(((coalesce(s, 0) - coalesce(c, 0)) * 100 / s)::DECIMAL(38,9), 2)::DOUBLE END AS margin_pct,
  CASE WHEN n = 0 OR cu = 0 OR o = 0 THEN NULL ELSE cu END::BIGINT AS total_customers,
  CASE WHEN n = 0 OR cu = 0 OR o = 0 THEN NULL ELSE round_even((o / cu)::DECIMAL(38,9), 2)::DOUBLE END AS customer_frequency,
  CASE WHEN n = 0 OR cu = 0 OR o = 0 THEN NULL ELSE round_even((coalesce(s, 0) / o)::DECIMAL(38,9), 2)::DOUBLE END AS average_order_value,
  CASE WHEN n = 0 OR cu = 0 OR o = 0 THEN NULL ELSE round_even(g::DECIMAL(38,9), 2)::DOUBLE END AS avg_days_between
"""


def _kpi_sql(where: str, group: str | None) -> str:
    part = f"{group}, CustomerID" if group else "CustomerID"
    gkey = f"{group}, " if group else ""
    gby = f"GROUP BY {group}" if group else ""
    month = "date_trunc('month', Date)::DATE AS month, " if group else ""
    return CLEAN_LINES_CTE + f""",
f AS (SELECT {month}* FROM clean WHERE {where}),
gaps AS (SELECT {gkey}{_DAYS.format(a='p', b='Date')} AS gap FROM (
          SELECT {gkey}Date, {_GAPS.format(part=part)} AS p FROM f WHERE CustomerID IS NOT NULL)),
gs AS (SELECT {gkey}avg(gap) AS g FROM gaps {gby}),
a AS (SELECT {gkey}sum(FinalAmount::DECIMAL(38,9)) AS s,
             sum((Quantity * CostPrice)::DECIMAL(38,9)) AS c, count(*) AS n,
             count(DISTINCT CustomerID) AS cu, count(DISTINCT TransactionID) AS o FROM f {gby})
{_KPI_BODY.format(keys=gkey)}
FROM a {'LEFT JOIN gs USING (' + group + ')' if group else ', gs'}
"""


KPI_SUMMARY_SQL = _kpi_sql(_IN_RANGE, None)
KPI_BY_MONTH_SQL = _kpi_sql("Date IS NOT NULL", "month")
TOTAL_SALES_SQL = f"SELECT total_sales FROM ({KPI_SUMMARY_SQL})"
GROSS_PROFIT_MARGIN_SQL = f"SELECT gross_profit, margin_pct FROM ({KPI_SUMMARY_SQL})"
TOTAL_CUSTOMERS_SQL = f"SELECT total_customers FROM ({KPI_SUMMARY_SQL})"
CUSTOMER_FREQUENCY_SQL = f"SELECT customer_frequency FROM ({KPI_SUMMARY_SQL})"
AVERAGE_ORDER_VALUE_SQL = f"SELECT average_order_value FROM ({KPI_SUMMARY_SQL})"
AVG_DAYS_BETWEEN_PURCHASES_SQL = f"SELECT avg_days_between FROM ({KPI_SUMMARY_SQL})"
TOTAL_SALES_FROM_DISCOUNT_SQL = CLEAN_LINES_CTE + f"""
SELECT CASE WHEN count(*) = 0 OR count(CustomerID) = 0 OR count(TransactionID) = 0 THEN NULL
  ELSE round_even(coalesce(sum((Quantity * SellingPrice * (1 - DiscountPercent / 100))::DECIMAL(38,9)), 0), 2)::DOUBLE
  END AS total_sales
FROM clean WHERE {_IN_RANGE}
"""

PURCHASE_GAPS_SQL = CLEAN_LINES_CTE + f"""
SELECT CustomerID, Date, p AS PrevDate, {_DAYS.format(a='p', b='Date')} AS DaysBetween FROM (
  SELECT CustomerID, Date, {_GAPS.format(part='CustomerID')} AS p FROM clean
  WHERE CustomerID IS NOT NULL AND Date IS NOT NULL)
"""

CUSTOMER_PURCHASE_GAPS_SQL = f"""
SELECT CustomerID, count(*)::BIGINT AS lines, count(DaysBetween)::BIGINT AS gaps,
       round_even(avg(DaysBetween)::DECIMAL(38,9), 2)::DOUBLE AS avg_days_between, max(DaysBetween)::BIGINT AS max_days_between
FROM ({PURCHASE_GAPS_SQL}) GROUP BY CustomerID
"""

_NUM_TEXT = ("CASE WHEN {c} IS NULL THEN 'N/A' WHEN {count} THEN CAST({c} AS VARCHAR) "
             "ELSE CAST(CAST({c} AS DECIMAL(38,2)) AS VARCHAR) END")
KPI_REPORT_ROWS_SQL = f"""
WITH k AS ({KPI_SUMMARY_SQL})
SELECT 1 AS pos, 'DATE RANGE' AS label,
       'Starting Date: ' || strftime(DATE '{START}', '%d-%m-%Y') || ' and Ending Date: '
       || strftime(DATE '{END}', '%d-%m-%Y') AS value
UNION ALL SELECT 2, 'Total Sales', regexp_replace({_NUM_TEXT.format(c='total_sales', count='false')}, '(\\.[0-9])0$', '\\1') FROM k
UNION ALL SELECT 3, 'Gross Profit Margin', regexp_replace({_NUM_TEXT.format(c='margin_pct', count='false')}, '(\\.[0-9])0$', '\\1') FROM k
UNION ALL SELECT 4, 'Total Customers', {_NUM_TEXT.format(c='total_customers', count='true')} FROM k
UNION ALL SELECT 5, 'Customer Frequency', regexp_replace({_NUM_TEXT.format(c='customer_frequency', count='false')}, '(\\.[0-9])0$', '\\1') FROM k
UNION ALL SELECT 6, 'Average Order Value', regexp_replace({_NUM_TEXT.format(c='average_order_value', count='false')}, '(\\.[0-9])0$', '\\1') FROM k
UNION ALL SELECT 7, 'Avg Days Between Purchases', regexp_replace({_NUM_TEXT.format(c='avg_days_between', count='false')}, '(\\.[0-9])0$', '\\1') FROM k
"""

# ---- period reports ------------------------------------------------------------------------

MONTHLY_SALES_TREND_SQL = CLEAN_LINES_CTE + f"""
SELECT date_trunc('month', Date)::DATE AS month,
       coalesce(sum(FinalAmount::DECIMAL(38,9)), 0)::DOUBLE AS sales
FROM clean WHERE {_PERIOD['year']} GROUP BY 1
"""


def _top_sql(where: str, n: int = 20) -> str:
    return (f"SELECT row_number() OVER (ORDER BY count(*) DESC, ProductName)::INTEGER AS rank, "
            f"ProductName, count(*)::BIGINT AS SalesCount FROM clean "
            f"WHERE ({where}) AND ProductName IS NOT NULL GROUP BY ProductName "
            f"ORDER BY SalesCount DESC, ProductName LIMIT {n}")


TOP_PRODUCTS_SQL = CLEAN_LINES_CTE + _top_sql(_PERIOD["year"])
TOP_PRODUCTS_BY_PERIOD_SQL = CLEAN_LINES_CTE + "\nUNION ALL\n".join(
    f"SELECT '{p}' AS period, * FROM ({_top_sql(cond)})" for p, cond in _PERIOD.items())

_MARGIN = """coalesce(sum(FinalAmount::DECIMAL(38,9)), 0)::DOUBLE AS Total_Revenue,
  coalesce(sum((FinalAmount - CostPrice * Quantity)::DECIMAL(38,9)), 0)::DOUBLE AS Total_Profit,
  CASE WHEN coalesce(sum(FinalAmount::DECIMAL(38,9)), 0) = 0 THEN 0.0
       ELSE round_even((sum((FinalAmount - CostPrice * Quantity)::DECIMAL(38,9)) * 100
                       / sum(FinalAmount::DECIMAL(38,9)))::DECIMAL(38,9), 2)::DOUBLE END AS Profit_Margin"""
PROFIT_MARGIN_BY_CATEGORY_SQL = CLEAN_LINES_CTE + f"""
SELECT Category, {_MARGIN} FROM clean WHERE ({_PERIOD['year']}) AND Category IS NOT NULL
GROUP BY Category
"""
CATEGORY_MONTHLY_MARGIN_SQL = CLEAN_LINES_CTE + f"""
SELECT date_trunc('month', Date)::DATE AS month, Category, {_MARGIN} FROM clean
WHERE Date IS NOT NULL AND Category IS NOT NULL GROUP BY 1, 2
"""

INVENTORY_AGING_SQL = CLEAN_LINES_CTE + f"""
SELECT ProductName, max(Date) AS LastTransactionDate,
       {_DAYS.format(a='max(Date)', b=f"TIMESTAMP '{AS_OF}'")} AS age_days
FROM clean WHERE Date IS NOT NULL AND ProductName IS NOT NULL GROUP BY ProductName
"""
INVENTORY_AGING_BY_ID_SQL = CLEAN_LINES_CTE + f"""
, ids AS (SELECT ProductID, max(Date) AS LastTransactionDate FROM clean WHERE Date IS NOT NULL
          GROUP BY ProductID),
names AS (SELECT DISTINCT ProductID, ProductName FROM clean WHERE Date IS NOT NULL)
SELECT ProductID, ProductName, LastTransactionDate,
       {_DAYS.format(a='LastTransactionDate', b=f"TIMESTAMP '{AS_OF}'")} AS age_days
FROM ids JOIN names USING (ProductID)
"""

# ---- customers -----------------------------------------------------------------------------

RFM_SQL = f"""
WITH joined AS ({JOINED_LINES_SQL}),
snap AS (SELECT max(Date) + INTERVAL 1 DAY AS s FROM joined)
SELECT CustomerID, {_DAYS.format(a='max(Date)', b='(SELECT s FROM snap)')} AS Recency,
       count(DISTINCT TransactionID)::BIGINT AS Frequency,
       coalesce(sum(FinalAmount::DECIMAL(38,9)), 0)::DOUBLE AS Monetary
FROM joined WHERE CustomerID IS NOT NULL GROUP BY CustomerID
"""

_CLV_LINES_SELECT = ", ".join(
    "Quantity * SellingPrice * (1 - DiscountPercent / 100) AS FinalAmount" if c == "FinalAmount"
    else c for c in _ALL)
CLV_LINES_SQL = f"""
WITH joined AS ({JOINED_LINES_SQL})
SELECT {_CLV_LINES_SELECT} FROM joined
WHERE Date IS NOT NULL AND Quantity IS NOT NULL AND SellingPrice IS NOT NULL
  AND DiscountPercent IS NOT NULL
"""
CLV_FEATURES_SQL = f"""
SELECT CustomerID, count(DISTINCT TransactionID)::BIGINT AS Frequency,
       coalesce(sum(FinalAmount::DECIMAL(38,9)), 0)::DOUBLE AS Monetary,
       coalesce(avg(DiscountPercent), 0) AS AvgDiscount, coalesce(avg(Quantity), 0) AS AvgQuantity,
       coalesce({_DAYS.format(a='min(Date)', b='max(Date)')}, 0)::BIGINT AS CustomerAge,
       count(*)::BIGINT AS TotalTransactions
FROM ({CLV_LINES_SQL}) WHERE CustomerID IS NOT NULL GROUP BY CustomerID
"""

SELECT_NUMERIC_FEATURES_SQL = """
SELECT * FROM (VALUES (1, 'Quantity'), (2, 'DiscountPercent'), (3, 'CostPrice'),
  (4, 'SellingPrice'), (5, 'StockQuantity'), (6, 'ReorderLevel')) t(pos, feature)
"""

# ---- uploads -------------------------------------------------------------------------------

_MATCHED = [("CustomerID", "cust_id"), ("CustomerType", None), ("AgeGroup", None),
            ("Gender", None), ("Location", None), ("DateOfFirstPurchase", None),
            ("LastPurchaseDate", None), ("TransactionID", "TXN_ID"),
            ("Date", "transaction_date"), ("ProductID", "sku"), ("Quantity", "qty"),
            ("DiscountPercent", "discount_rate"), ("PaymentMethod", "payment_mode"),
            ("ProductName", "item_name"), ("Category", "product_type"),
            ("CostPrice", "unit_cost"), ("StockQuantity", None), ("ReorderLevel", None),
            ("ExpiryDate", None), ("FinalAmount", "total_amount"), ("SellingPrice", "sell_price")]
COLUMN_MATCH_REPORT_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{s}', {repr(m) if m else 'NULL'})" for i, (s, m) in enumerate(_MATCHED, 1)
) + ") t(pos, standard_column, matched_column)"

_NUMBER = ("CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
           "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
           "THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")
_SALE_TIME = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
              "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') "
              "WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({c}, '%Y-%m-%d') "
              "WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({c}, '%m/%d/%Y') END")

def typed_uploads_sql(source: str = "upload_rows", metadata: str = "source_file, uploaded_at, row_no") -> str:
    """SQL typing export rows of ``source`` under standard names (nulls kept)."""
    return f"""
SELECT TXN_ID AS TransactionID, cust_id AS CustomerID, sku AS ProductID,
       {_SALE_TIME.format(c='transaction_date')} AS Date,
       {_NUMBER.format(c='qty')} AS Quantity, {_NUMBER.format(c='sell_price')} AS SellingPrice,
       {_NUMBER.format(c='unit_cost')} AS CostPrice, {_NUMBER.format(c='discount_rate')} AS DiscountPercent,
       {_NUMBER.format(c='total_amount')} AS FinalAmount, item_name AS ProductName,
       product_type AS Category, payment_mode AS PaymentMethod, Customer_Name, store_note,
       {metadata}
FROM {source}
"""


TYPED_UPLOADS_SQL = typed_uploads_sql()

_UPLOAD_COLS = ["TransactionID", "CustomerID", "ProductID", "Date", "Quantity", "SellingPrice",
                "CostPrice", "DiscountPercent", "FinalAmount", "ProductName", "Category",
                "PaymentMethod", "Customer_Name", "store_note", "source_file", "uploaded_at",
                "row_no"]
def clean_uploads_sql(typed_sql: str, cols=tuple(_UPLOAD_COLS)) -> str:
    """SQL filling nulls of typed upload rows: means for measures, modes for non-id text."""
    return f"WITH typed AS ({typed_sql})\n" + _clean_select(
        "typed", list(cols),
        ["Quantity", "SellingPrice", "CostPrice", "DiscountPercent", "FinalAmount"],
        ["ProductName", "Category", "PaymentMethod", "Customer_Name", "store_note", "source_file"])


UPLOAD_CLEAN_LOAD_SQL = clean_uploads_sql(TYPED_UPLOADS_SQL)

DERIVE_FINAL_AMOUNT_SQL = f"""
SELECT source_file, row_no, TransactionID,
       SellingPrice * Quantity * (1 - DiscountPercent / 100) AS FinalAmount
FROM ({TYPED_UPLOADS_SQL})
"""
DERIVE_DISCOUNT_PERCENT_SQL = f"""
SELECT source_file, row_no, TransactionID,
       CASE WHEN CostPrice * Quantity = 0 THEN NULL
            ELSE (CostPrice * Quantity - FinalAmount) / (CostPrice * Quantity) * 100 END
         AS DiscountPercent
FROM ({TYPED_UPLOADS_SQL})
"""

UPLOAD_QUARANTINE_SQL = f"""
SELECT source_file, row_no, 'missing_transaction_id' AS reason, NULL::VARCHAR AS raw_value
FROM upload_rows WHERE TXN_ID IS NULL OR trim(TXN_ID) = ''
UNION ALL SELECT source_file, row_no, 'missing_customer_id', NULL FROM upload_rows
WHERE cust_id IS NULL OR trim(cust_id) = ''
UNION ALL SELECT source_file, row_no, 'bad_date', transaction_date FROM upload_rows
WHERE transaction_date IS NOT NULL AND ({_SALE_TIME.format(c='transaction_date')}) IS NULL
UNION ALL SELECT source_file, row_no, 'missing_date', NULL FROM upload_rows
WHERE transaction_date IS NULL
UNION ALL SELECT source_file, row_no, 'bad_quantity', qty FROM upload_rows
WHERE qty IS NOT NULL AND ({_NUMBER.format(c='qty')}) IS NULL
"""

UPLOAD_MERGE_SQL = f"""
SELECT * EXCLUDE (r) FROM (
  SELECT *, rank() OVER (PARTITION BY TransactionID ORDER BY uploaded_at DESC, source_file DESC) AS r
  FROM ({TYPED_UPLOADS_SQL}) WHERE TransactionID IS NOT NULL) WHERE r = 1
"""

LATE_LINES_BY_DAY_SQL = """
SELECT CAST(Date AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE IngestedAt - Date > INTERVAL 1 DAY) AS late_lines,
       count(*) FILTER (WHERE IngestedAt - Date > INTERVAL 1 DAY) / count(*) AS late_share
FROM purchase_lines WHERE Date IS NOT NULL GROUP BY 1
"""

PAYMENT_METHOD_MIX_SQL = r"""
SELECT nullif(trim(regexp_replace(lower(PaymentMethod), '[\s\p{Z}]+', ' ', 'g')), '') AS payment_method,
       count(*) AS lines, coalesce(sum(CAST(FinalAmount AS DECIMAL(38,9))), 0)::DOUBLE AS sales
FROM purchase_lines GROUP BY 1
"""

CUSTOMER_RETENTION_SQL = """
WITH firsts AS (SELECT CustomerID, date_trunc('month', min(Date))::DATE AS cohort_month
                FROM purchase_lines WHERE CustomerID IS NOT NULL AND Date IS NOT NULL GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1)
SELECT f.cohort_month, date_diff('month', f.cohort_month, l.Date)::INT AS months_since,
       count(DISTINCT l.CustomerID) AS customers, s.cohort_size,
       count(DISTINCT l.CustomerID) / s.cohort_size AS retention
FROM purchase_lines l JOIN firsts f USING (CustomerID) JOIN sizes s USING (cohort_month)
WHERE l.Date IS NOT NULL GROUP BY 1, 2, 4
"""

STOCK_COVER_DAYS_SQL = """
WITH stock AS (SELECT ProductID, min(StockQuantity) AS stock, max(ReorderLevel) AS reorder_level
               FROM product_master GROUP BY 1),
daily AS (SELECT s.ProductID, stock, reorder_level,
                 coalesce((SELECT sum(CAST(Quantity AS DECIMAL(38,9))) FROM purchase_lines l
                           WHERE l.ProductID = s.ProductID AND CAST(l.Date AS DATE)
                                 BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'), 0)::DOUBLE / 30 AS daily_sales
          FROM stock s)
SELECT *, CASE WHEN daily_sales > 0 THEN stock / daily_sales END AS cover_days FROM daily
"""

BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT TransactionID, ProductID FROM purchase_lines
              WHERE TransactionID IS NOT NULL AND ProductID IS NOT NULL),
pairs AS (SELECT a.ProductID, b.ProductID AS companion_id, count(*) AS orders_together
          FROM held a JOIN held b ON a.TransactionID = b.TransactionID AND a.ProductID <> b.ProductID GROUP BY 1, 2)
SELECT ProductID, CAST(row_number() OVER w AS INT) AS rank, companion_id, orders_together,
       orders_together / (SELECT count(*) FROM held h WHERE h.ProductID = pairs.ProductID) AS confidence
FROM pairs
WINDOW w AS (PARTITION BY ProductID ORDER BY orders_together DESC, companion_id)
QUALIFY row_number() OVER w <= 5
"""

REFERENCE_SQL: dict[str, str] = {
    "star_join": STAR_JOIN_SQL,
    "star_clean_load": CLEAN_LINES_SQL,
    "imputation_values": IMPUTATION_VALUES_SQL,
    "low_cardinality_columns": LOW_CARDINALITY_COLUMNS_SQL,
    "profile_columns": PROFILE_COLUMNS_SQL,
    "orphan_lines": ORPHAN_LINES_SQL,
    "duplicate_master_keys": DUPLICATE_MASTER_KEYS_SQL,
    "duplicate_lines": DUPLICATE_LINES_SQL,
    "late_lines": LATE_LINES_SQL,
    "filter_date_range": FILTER_DATE_RANGE_SQL,
    "drop_invalid_dates": DROP_INVALID_DATES_SQL,
    "filter_period_today": FILTER_PERIOD_SQL["today"],
    "filter_period_week": FILTER_PERIOD_SQL["week"],
    "filter_period_month": FILTER_PERIOD_SQL["month"],
    "filter_period_quarter": FILTER_PERIOD_SQL["quarter"],
    "filter_period_year": FILTER_PERIOD_SQL["year"],
    "line_profit": LINE_PROFIT_SQL,
    "gross_amount_fallback": GROSS_AMOUNT_FALLBACK_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "total_sales": TOTAL_SALES_SQL,
    "total_sales_from_discount": TOTAL_SALES_FROM_DISCOUNT_SQL,
    "gross_profit_margin": GROSS_PROFIT_MARGIN_SQL,
    "total_customers": TOTAL_CUSTOMERS_SQL,
    "customer_frequency": CUSTOMER_FREQUENCY_SQL,
    "average_order_value": AVERAGE_ORDER_VALUE_SQL,
    "avg_days_between_purchases": AVG_DAYS_BETWEEN_PURCHASES_SQL,
    "purchase_gaps": PURCHASE_GAPS_SQL,
    "customer_purchase_gaps": CUSTOMER_PURCHASE_GAPS_SQL,
    "kpi_by_month": KPI_BY_MONTH_SQL,
    "kpi_report_rows": KPI_REPORT_ROWS_SQL,
    "monthly_sales_trend": MONTHLY_SALES_TREND_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "top_products_by_period": TOP_PRODUCTS_BY_PERIOD_SQL,
    "profit_margin_by_category": PROFIT_MARGIN_BY_CATEGORY_SQL,
    "category_monthly_margin": CATEGORY_MONTHLY_MARGIN_SQL,
    "inventory_aging": INVENTORY_AGING_SQL,
    "inventory_aging_by_id": INVENTORY_AGING_BY_ID_SQL,
    "rfm": RFM_SQL,
    "clv_lines": CLV_LINES_SQL,
    "clv_features": CLV_FEATURES_SQL,
    "select_numeric_features": SELECT_NUMERIC_FEATURES_SQL,
    "late_lines_by_day": LATE_LINES_BY_DAY_SQL,
    "payment_method_mix": PAYMENT_METHOD_MIX_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "stock_cover_days": STOCK_COVER_DAYS_SQL,
    "bought_together": BOUGHT_TOGETHER_SQL,
}
