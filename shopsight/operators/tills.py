"""Exports of different till systems in one table: every line brings its file's own header row.

Headers are matched to the standard columns where the lines are read, once for each header row
in a batch of lines. Nearly every file has a header row of its own, so a table of known layouts
would be as long as the list of files, and joining it would move every line. Expressions alone
would search every alias again on every line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsight.functions.exprs import TILL_FORMATS, numeric_text, parse_sale_time, plain_number
from shopsight.operators.schema import STANDARD_ALIASES, amount_from_price, discount_from_amount, match_headers
from shopsight.operators.uploads import REQUIRED, type_upload
from shopsight.sources.csv import MISSING_TOKENS

FILE = ["source_file", "uploaded_at"]
SALES_COLUMNS = ["TransactionID", "CustomerID", "Date", "ProductID", "ProductName", "Category", "Quantity",
                 "SellingPrice", "CostPrice", "DiscountPercent", "FinalAmount", "PaymentMethod"]


def _at(std: str) -> str:
    return f"at__{std}"


def _positions(headers: Sequence[str | None], aliases: Mapping[str, Sequence[str]]) -> list[int | None]:
    """Position of each standard column's header, from 0; of equal headers the last counts."""
    last = {h.lower(): i for i, h in enumerate(headers) if h is not None}
    return [None if h is None else last[h] for h in match_headers(list(last), aliases).values()]


def locate_columns(lines: DataFrame, aliases: Mapping[str, Sequence[str]] = STANDARD_ALIASES) -> DataFrame:
    """Add, for every standard column, its position in the line's ``headers`` (from 0; null if
    absent) as ``at__<column>``, by the rule of ``schema.match_headers``.

    Each distinct header row of a batch of lines is matched once.
    """
    @F.arrow_udf("array<int>")
    def located(headers: pa.Array) -> pa.Array:
        values = pc.fill_null(headers.flatten(), "\x1e")
        offsets = pc.subtract(headers.offsets, headers.offsets[0])
        rows = pc.binary_join(pa.ListArray.from_arrays(offsets, values), "\x1f").dictionary_encode()
        _, first = np.unique(rows.indices.to_numpy(), return_index=True)
        found = [_positions(headers[i].as_py(), aliases) for i in first.tolist()]
        return pa.array(found, pa.list_(pa.int32())).take(rows.indices)

    spots = lines.withColumn("spots", located("headers"))
    return spots.withColumns({_at(std): F.get("spots", F.lit(i)) for i, std in enumerate(aliases)}).drop("spots")


def missing_keys(located: DataFrame) -> Column:
    """Names of the required columns that the line's file lacks, comma-separated; empty if none."""
    return F.concat_ws(", ", *[F.when(F.col(_at(c)).isNull(), F.lit(c)) for c in REQUIRED])


def header_matches(located: DataFrame, aliases: Mapping[str, Sequence[str]] = STANDARD_ALIASES) -> DataFrame:
    """Which header of each file serves each standard column: source_file, uploaded_at, pos,
    standard_column and matched_column (null if the file has none)."""
    rows = [F.struct(F.lit(i).alias("pos"), F.lit(std).alias("standard_column"),
                     F.get("headers", F.col(_at(std))).alias("matched_column"))
            for i, std in enumerate(aliases, 1)]
    files = located.select(*FILE, "headers", *[_at(std) for std in aliases]).distinct()
    return files.select(*FILE, F.inline(F.array(*rows)))


def _cell(position: Column) -> Column:
    """The line's cell at a position; missing-value tokens and cells cut off are null."""
    value = F.get("cells", position)
    return F.when(~value.isin(MISSING_TOKENS), value)


def sales_lines(located: DataFrame, formats: Sequence[str] = TILL_FORMATS) -> DataFrame:
    """Typed standard sales lines of the files that have the required columns, repeats kept.

    A file without an amount column gets it from price, quantity and discount, then one without a
    discount column gets it from cost and amount.
    """
    cells = located.where(missing_keys(located) == "").select(
        *FILE, "row_no", *[_cell(F.col(_at(c))).alias(c) for c in SALES_COLUMNS],
        F.col(_at("FinalAmount")).isNull().alias("no_amount"), F.col(_at("DiscountPercent")).isNull().alias("no_discount"))
    typed = type_upload(cells, formats)
    amount = F.when(F.col("no_amount"), amount_from_price()).otherwise(F.col("FinalAmount"))
    discount = F.when(F.col("no_discount"), discount_from_amount()).otherwise(F.col("DiscountPercent"))
    return (typed.withColumn("FinalAmount", amount).withColumn("DiscountPercent", discount)
            .select(*FILE, "row_no", *SALES_COLUMNS))


# ---- columns whose meaning is not known beforehand -----------------------------------------

LAYOUT = [*FILE, "layout"]


def file_lines(located: DataFrame) -> DataFrame:
    """Lines of files with the required columns. ``layout`` tells files apart that share name and
    upload time."""
    return located.where(missing_keys(located) == "").withColumn("layout", F.md5(F.array_join("headers", "\x1f", "\x1e")))


def named_cells(lines: DataFrame, aliases: Mapping[str, Sequence[str]] = STANDARD_ALIASES) -> DataFrame:
    """One row per line and column: source_file, uploaded_at, layout, at, column and cell.

    Matched headers take their standard name, others keep theirs; of headers equal ignoring
    case only the last is kept.
    """
    cells = lines.select(*LAYOUT, "cells", F.array(*[_at(std) for std in aliases]).alias("spots"),
                         F.transform("headers", F.lower).alias("lowered"), F.posexplode("headers").alias("at", "header"))
    later = F.slice("lowered", F.col("at") + 2, F.size("lowered"))
    standard = F.get(F.array(*[F.lit(std) for std in aliases]), F.array_position("spots", F.col("at")) - 1)
    return (cells.where(F.col("header").isNull() | (F.array_position(later, F.lower("header")) == 0))
            .select(*LAYOUT, "at", F.coalesce(standard, "header").alias("column"), _cell(F.col("at")).alias("cell")))


def file_roles(lines: DataFrame, formats: Sequence[str] = TILL_FORMATS, date_threshold: float = 0.8,
               numeric_threshold: float = 0.5) -> DataFrame:
    """Role of every column of every file (see ``cleaning.column_roles``), judged by the file's own
    lines: source_file, uploaded_at, layout, at, column, role and, for numbers, their mean."""
    stats = named_cells(lines).groupBy(*LAYOUT, "at", "column").agg(
        F.count("*").alias("rows"), F.count("cell").alias("filled"),
        F.count(parse_sale_time("cell", formats)).alias("dates"), F.count(F.when(numeric_text("cell"), 1)).alias("numbers"),
        F.avg(plain_number("cell")).alias("mean"))
    role = (F.when(F.contains("column", F.lit("ID")), "id")
            .when((F.col("filled") > 0) & (F.col("dates") >= date_threshold * F.col("filled")), "datetime")
            .when(F.col("numbers") > numeric_threshold * F.col("rows"), "numeric").otherwise("categorical"))
    return stats.select(*LAYOUT, "at", "column", role.alias("role"), F.when(role == "numeric", F.col("mean")).alias("mean"))


def _with_roles(lines: DataFrame, roles: DataFrame) -> DataFrame:
    """One row per line and column with the column's role. Lines meet one row per file, so at
    most the lines themselves are moved, not their cells."""
    extra = [c for c in roles.columns if c not in LAYOUT]
    files = roles.groupBy(*LAYOUT).agg(F.collect_list(F.struct(*extra)).alias("columns"))
    return (lines.select(*LAYOUT, "row_no", "cells").join(files, LAYOUT).select(*LAYOUT, "row_no", "cells", F.inline("columns"))
            .withColumn("cell", _cell(F.col("at"))))


def file_modes(lines: DataFrame, roles: DataFrame) -> DataFrame:
    """``roles`` with the most frequent value of each categorical column, the smallest on ties."""
    counts = (_with_roles(lines, roles.where("role = 'categorical'")).where("cell is not null")
              .groupBy(*LAYOUT, "at", "cell").agg(F.count("*").alias("n")))
    best = counts.groupBy(*LAYOUT, "at").agg(F.min(F.struct(-F.col("n"), "cell")).alias("best"))
    return roles.join(best, [*LAYOUT, "at"], "left").withColumn("mode", F.col("best.cell")).drop("best")


def typed_by_role(lines: DataFrame, roles: DataFrame, formats: Sequence[str] = TILL_FORMATS) -> DataFrame:
    """Every cell under its column's name, typed by the column's role and filled from the same
    column of the same file: numbers with the mean, categories with the most frequent value."""
    role, cell = F.col("role"), F.col("cell")
    return _with_roles(lines, roles).select(
        *FILE, "row_no", "column", "role",
        F.when(role == "id", cell).when(role == "categorical", F.coalesce(cell, "mode")).alias("text_value"),
        F.when(role == "numeric", F.coalesce(plain_number(cell), "mean")).alias("number_value"),
        F.when(role == "datetime", parse_sale_time(cell, formats)).alias("time_value"))
