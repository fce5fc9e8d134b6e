"""Typing, column-role inference, imputation and profiling.

Whole-table statistics (means, modes, shares) are computed by aggregations that
combine map-side before any shuffle; only those few values reach the driver,
where they become literals of the cleaning projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopsight.functions.exprs import SALE_TIME_FORMATS, numeric_text, parse_sale_time, plain_number
from shopsight.operators import joins

# Columns of the joined sales lines filled with their whole-table mean / most frequent value.
MEAN_FILLED = ["Quantity", "DiscountPercent", "FinalAmount", "CostPrice", "SellingPrice",
               "StockQuantity", "ReorderLevel"]
MODE_FILLED = ["ProductName", "Category", "PaymentMethod", "CustomerName", "CustomerType",
               "AgeGroup", "Gender", "Location"]

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def is_id_column(name: str) -> bool:
    """An id by name: it contains upper-case ``ID`` (``PAID`` counts, ``store_id`` does not)."""
    return "ID" in name


def _stack(pairs: Sequence[tuple[str, Column]], name: str, value: str) -> Column:
    args = []
    for label, col in pairs:
        args += [F.lit(label), col]
    return F.inline(F.array(*[F.struct(args[i].alias(name), args[i + 1].alias(value))
                              for i in range(0, len(args), 2)]))


def text_counts(df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), rows: Column | None = None) -> DataFrame:
    """How often each non-null value of the text columns occurs: ``column, value, n``, per value of
    the columns ``by``. Each row counts ``rows`` times, once by default.

    Rows are unpivoted to ``(column, value)`` and counted map-side, so the shuffle carries
    distinct values, never all rows, and no single task buffers them all.
    """
    if not columns:
        return df.select(*by, F.lit("").alias("column"), F.lit("").alias("value"), F.lit(0).cast("bigint").alias("n")).limit(0)
    values = _stack([(c, F.col(c).cast("string")) for c in columns], "column", "value")
    long = df.select(*by, (F.lit(1) if rows is None else rows).cast("bigint").alias("n"), values)
    return long.where(F.col("value").isNotNull()).groupBy(*by, "column", "value").agg(F.sum("n").alias("n"))


def star_text_counts(lines: DataFrame, products: DataFrame, customers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``text_counts`` of the filled text columns over the star join of the three tables (see ``joins.star_join``).

    The customers' own texts are counted from one row per customer, and the others need only the
    customers' ids, so joined lines are never shuffled with their texts.
    """
    own = [c for c in MODE_FILLED if c in customers.columns]
    other = [c for c in MODE_FILLED if c in lines.columns + products.columns]
    known = joins.product_lines(lines, products)
    per_customer = known.groupBy(*by, "CustomerID").agg(F.count(F.lit(1)).alias("lines")).join(customers, "CustomerID")
    return (text_counts(known.join(customers.select("CustomerID"), "CustomerID"), other, by)
            .unionByName(text_counts(per_customer, own, by, F.col("lines"))))


def _modes(counts: DataFrame) -> DataFrame:
    """Per column of ``text_counts``: the most frequent value, the smallest string on ties, and the number of values."""
    best = counts.groupBy("column").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))).alias("m"), F.sum("n").alias("values"))
    return best.select("column", F.col("m.value").alias("mode_value"), "values")


def modes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-null value of each text column; the smallest string wins a tie."""
    return _modes(text_counts(df, columns)).select("column", "mode_value")


def fill_values(df: DataFrame, numeric: Sequence[str], text: Sequence[str], counts: DataFrame | None = None) -> DataFrame:
    """One row per filled column: ``column, method, mean_value, mode_value, null_count``.

    Means are of non-null values, summed exactly; modes as in ``modes``. ``counts`` are the
    ``text_counts`` of ``df`` where they are known already.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in numeric:
        aggs += [F.count(F.col(c)).alias(f"n__{c}"), F.avg(F.col(c).cast("double")).alias(f"mean__{c}")]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.lit("mean").alias("method"),
                     F.col(f"mean__{c}").alias("mean_value"),
                     (F.col("__rows") - F.col(f"n__{c}")).alias("nulls"))
            for c in numeric]
    rows += [F.struct(F.lit(c).alias("column"), F.lit("mode").alias("method"),
                      F.lit(None).cast("double").alias("mean_value"), F.col("__rows").alias("nulls"))
             for c in text]
    base = one.select(F.inline(F.array(*rows)))
    found = _modes(text_counts(df, text) if counts is None else counts)
    return (base.join(found, "column", "left")
            .select("column", "method", "mean_value", "mode_value",
                    (F.col("nulls") - F.coalesce("values", F.lit(0))).cast("bigint").alias("null_count")))


def _wide_modes(counts: DataFrame, text: Sequence[str]) -> DataFrame:
    """One row with the mode of each text column of ``text_counts``."""
    return _modes(counts).agg(*[F.max(F.when(F.col("column") == c, F.col("mode_value"))).alias(c) for c in text])


def impute(df: DataFrame, numeric: Sequence[str], text: Sequence[str],
           values: DataFrame | None = None, counts: DataFrame | None = None) -> DataFrame:
    """Fill nulls: numeric columns with their mean, text columns with their mode.

    Without ``values``, the fill values come from two scalar subqueries over ``df``
    (a struct of means, a struct of modes), each computed once per query; one that a
    downstream query never reads is pruned, so a job using only measures never
    computes the text modes. With ``values`` (rows as produced by
    ``fill_values``), those values are collected and used as literals. ``counts`` are the
    ``text_counts`` of ``df`` where they are known already. Columns without
    any non-null value stay null; order and all other values are unchanged; no row is
    dropped.
    """
    kinds = dict(df.dtypes)
    numeric = [c for c in numeric if c in kinds]
    text = [c for c in text if c in kinds]
    if values is not None:
        fills = {}
        for r in values.collect():
            value = r["mean_value"] if r["method"] == "mean" else r["mode_value"]
            if value is not None:
                fills[r["column"]] = F.lit(value)
    else:
        fills = {}
        if numeric:
            means = df.agg(F.struct(*[F.avg(F.col(c).cast("double")).alias(c)
                                      for c in numeric]).alias("m")).scalar()
            fills.update({c: means.getField(c) for c in numeric})
        if text:
            wide = _wide_modes(text_counts(df, text) if counts is None else counts, text)
            found = wide.select(F.struct(*text).alias("m")).scalar()
            fills.update({c: found.getField(c) for c in text})
    out = []
    for c in df.columns:
        if c in fills:
            out.append(F.coalesce(F.col(c), fills[c].cast(kinds[c])).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def clean_sales(joined: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """The clean sales lines: joined lines with measure and text nulls filled.

    Ids and timestamps keep their nulls; nothing else changes. ``counts`` as in ``impute``.
    """
    numeric = [c for c in MEAN_FILLED if c in joined.columns]
    text = [c for c in MODE_FILLED if c in joined.columns]
    return impute(joined, numeric, text, counts=counts)


def column_shares(df: DataFrame, formats: Sequence[str] = SALE_TIME_FORMATS) -> DataFrame:
    """Per column: ``date_share`` (share of non-null values that parse as sale times in one of
    ``formats``, null without any) and ``numeric_share`` (share of all rows holding a plain number).

    Temporal columns count as fully dates and numeric columns as fully numbers.
    One aggregation computes the shares of every column.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c, kind in kinds.items():
        col = F.col(c)
        aggs.append(F.count(col).alias(f"n__{c}"))
        if isinstance(kind, TIME_TYPES):
            is_date, is_num = col.isNotNull(), F.lit(False)
        elif isinstance(kind, NUMERIC_TYPES):
            is_date, is_num = F.lit(False), col.isNotNull()
        else:
            text = col.cast("string")
            is_date, is_num = parse_sale_time(text, formats).isNotNull(), numeric_text(text)
        aggs.append(F.count(F.when(is_date, 1)).alias(f"d__{c}"))
        aggs.append(F.count(F.when(is_num, 1)).alias(f"x__{c}"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"),
                     F.try_divide(F.col(f"d__{c}").cast("double"),
                                  F.nullif(F.col(f"n__{c}"), F.lit(0))).alias("date_share"),
                     F.try_divide(F.col(f"x__{c}").cast("double"),
                                  F.nullif(F.col("__rows"), F.lit(0))).alias("numeric_share"))
            for c in kinds]
    return one.select(F.inline(F.array(*rows)))


def column_roles(df: DataFrame, date_threshold: float = 0.8, numeric_threshold: float = 0.5,
                 formats: Sequence[str] = SALE_TIME_FORMATS) -> DataFrame:
    """Role of every column, tested in order: id, datetime, numeric, categorical.

    id: the name contains upper-case ``ID``. datetime: a temporal column, or at
    least ``date_threshold`` of its non-null values parse as sale times.
    numeric: a numeric column, or more than ``numeric_threshold`` of all rows,
    nulls included, hold a plain number. Otherwise categorical.
    """
    kinds = {f.name: f.dataType for f in df.schema.fields}
    shares = column_shares(df, formats)
    temporal = [c for c, k in kinds.items() if isinstance(k, TIME_TYPES)]
    numeric = [c for c, k in kinds.items() if isinstance(k, NUMERIC_TYPES)]
    ids = [c for c in kinds if is_id_column(c)]
    col = F.col("column")
    role = (F.when(col.isin(ids) if ids else F.lit(False), "id")
            .when((col.isin(temporal) if temporal else F.lit(False))
                  | (F.col("date_share") >= date_threshold), "datetime")
            .when((col.isin(numeric) if numeric else F.lit(False))
                  | (F.col("numeric_share") > numeric_threshold), "numeric")
            .otherwise("categorical"))
    return shares.select("column", role.alias("role"), "date_share", "numeric_share")


def low_cardinality_columns(df: DataFrame, columns: Sequence[str], limit: int = 10) -> DataFrame:
    """Distinct non-null values of each numeric column; ``demoted`` when fewer than ``limit``.

    Counted by unpivoting to ``(column, value)`` and two map-side-combined
    aggregations instead of one distinct-count buffer per column.
    """
    long = df.select(_stack([(c, F.col(c).cast("double")) for c in columns], "column", "value"))
    distinct = (long.where(F.col("value").isNotNull()).select("column", "value").distinct()
                .groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values")))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                            "column string, pos int")
    return (names.join(distinct, "column", "left")
            .select("column", F.coalesce("distinct_values", F.lit(0)).cast("bigint")
                    .alias("distinct_values"), "pos")
            .withColumn("demoted", F.col("distinct_values") < limit)
            .orderBy("pos").drop("pos"))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """For every table and column: Spark type name, table row count and non-null count.

    One aggregation per table counts all its columns in a single scan.
    """
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                        *[F.count(F.col(c)).alias(f"n__{i}") for i, c in enumerate(df.columns)])
        rows = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column"),
                         F.lit(kind).alias("data_type"), F.col("__rows").alias("rows"),
                         F.col(f"n__{i}").alias("non_null"))
                for i, (c, kind) in enumerate(df.dtypes)]
        parts.append(counts.select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column", "data_type", F.col("rows").cast("bigint"),
                      F.col("non_null").cast("bigint"))


def type_by_roles(df: DataFrame, roles: dict[str, str],
                  formats: Sequence[str] = SALE_TIME_FORMATS) -> DataFrame:
    """Convert columns by role: ids to text, datetimes to zone-less timestamps (text parsed
    strictly), numerics to doubles (text as plain numbers), categoricals unchanged.
    Columns are ordered ids, numerics, categoricals, datetimes."""
    kinds = dict(df.dtypes)

    def convert(c: str) -> Column:
        col, role = F.col(f"`{c}`"), roles.get(c, "categorical")
        if role == "id":
            return col.cast("string").alias(c)
        if role == "datetime":
            return (parse_sale_time(col, formats) if kinds[c] == "string"
                    else col.cast("timestamp_ntz")).alias(c)
        if role == "numeric":
            return (plain_number(col) if kinds[c] == "string" else col.cast("double")).alias(c)
        return col.alias(c)

    order = {"id": 0, "numeric": 1, "categorical": 2, "datetime": 3}
    cols = sorted(df.columns, key=lambda c: order.get(roles.get(c, "categorical"), 2))
    return df.select(*[convert(c) for c in cols])


def clean_by_roles(df: DataFrame, overrides: dict[str, str] | None = None,
                   date_threshold: float = 0.8, numeric_threshold: float = 0.5,
                   demote_below: int | None = None,
                   formats: Sequence[str] = SALE_TIME_FORMATS) -> tuple[DataFrame, DataFrame]:
    """Infer column roles from names and content, type the columns, then fill nulls:
    numerics with their mean, categoricals with their mode; ids and datetimes keep nulls.

    Returns ``(typed, clean)``. ``overrides`` maps column names to roles and wins over
    inference. With ``demote_below``, numeric columns with fewer distinct values become
    categorical. One aggregation infers every role.
    """
    roles = {r["column"]: r["role"]
             for r in column_roles(df, date_threshold, numeric_threshold, formats).collect()}
    if demote_below is not None:
        typed0 = type_by_roles(df, roles, formats)
        roles = demote_low_cardinality(typed0, roles, demote_below)
    roles.update(overrides or {})
    typed = type_by_roles(df, roles, formats)
    numeric = [c for c in typed.columns if roles.get(c) == "numeric"]
    text = [c for c in typed.columns if roles.get(c, "categorical") == "categorical"]
    return typed, impute(typed, numeric, text)


def detect_datetime_columns(df: DataFrame, threshold: float = 0.8,
                            formats: Sequence[str] = SALE_TIME_FORMATS) -> list[str]:
    """Columns that hold sale times: temporal columns, and text columns of which at least
    ``threshold`` of the non-null values parse (see ``parse_sale_time``)."""
    return [r["column"] for r in column_shares(df, formats).collect()
            if r["date_share"] is not None and r["date_share"] >= threshold
            and not is_id_column(r["column"])]


def coerce_datetimes(df: DataFrame, columns: Sequence[str],
                     formats: Sequence[str] = SALE_TIME_FORMATS) -> DataFrame:
    """Parse the given text columns into zone-less timestamps; failures become null."""
    kinds = dict(df.dtypes)
    return df.withColumns({c: parse_sale_time(F.col(c), formats) if kinds[c] == "string"
                           else F.col(c).cast("timestamp_ntz") for c in columns})


def coerce_numerics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the given columns to doubles; text that is not a plain number becomes null."""
    kinds = dict(df.dtypes)
    return df.withColumns({c: plain_number(F.col(c)) if kinds[c] == "string"
                           else F.col(c).cast("double") for c in columns})


def normalize_keys(df: DataFrame, keys: Sequence[str] = ("TransactionID", "CustomerID")) -> DataFrame:
    """Cast order and customer keys to text; nulls stay null (they are not one customer)."""
    return df.withColumns({k: F.col(k).cast("string") for k in keys if k in df.columns})


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls of numeric columns with the whole-table mean."""
    return impute(df, columns, [])


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls of text columns with the most frequent value, smallest on ties."""
    return impute(df, [], columns)


def demote_low_cardinality(df: DataFrame, roles: dict[str, str], limit: int = 10) -> dict[str, str]:
    """Roles with every numeric column of fewer than ``limit`` distinct values turned
    categorical, so it is filled by its mode and is not used as a model feature."""
    numeric = [c for c, r in roles.items() if r == "numeric"]
    if not numeric:
        return dict(roles)
    report = low_cardinality_columns(df, numeric, limit).collect()
    out = dict(roles)
    for r in report:
        if r["demoted"]:
            out[r["column"]] = "categorical"
    return out
