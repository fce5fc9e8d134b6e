"""Exports with different headers: every case against a plain Python version."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from shopsight.functions.exprs import TILL_FORMATS, parse_sale_time
from shopsight.operators import tills
from shopsight.operators.schema import FULL_ALIASES, STANDARD_ALIASES
from shopsight.plans import tills as jobs
from shopsight.sources.csv import MISSING_TOKENS

LAYOUTS = ["%Y-%m-%d", "%m/%d/%Y", "%d %b %Y"]
TIMES = ["", " %H:%M", " %H:%M:%S", "T%H:%M", "T%H:%M:%S"]
NUMBER = re.compile(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*")


def _time(text):
    if text is None or not re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2} [A-Z][a-z]{2} [0-9]{4})([ T][0-9]{2}:[0-9]{2}(:[0-9]{2})?)?", text):
        return None
    for layout in (d + t for d in LAYOUTS for t in TIMES):
        try:
            return dt.datetime.strptime(text, layout)
        except ValueError:
            pass
    return None


def _number(text):
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def _match(headers, aliases=STANDARD_ALIASES):
    """Standard column -> position, the last of equal headers."""
    at = {h.lower(): i for i, h in enumerate(headers) if h is not None}
    claimed, found = set(), {}
    for std, names in aliases.items():
        spots = [at[n.lower()] for n in [*names, std] if n.lower() in at and at[n.lower()] not in claimed]
        if spots:
            found[std] = spots[0]
            claimed.add(spots[0])
    return found


def _cells(row):
    cells = [None if c in MISSING_TOKENS else c for c in row.cells]
    return cells + [None] * (len(row.headers) - len(cells))


def _expected_line(row):
    at, cells = _match(row.headers), _cells(row)
    if "TransactionID" not in at or "CustomerID" not in at:
        return None
    text = {c: cells[at[c]] if c in at else None for c in tills.SALES_COLUMNS}
    q, price, cost, discount, amount = (_number(text[c]) for c in ("Quantity", "SellingPrice", "CostPrice", "DiscountPercent", "FinalAmount"))
    if "FinalAmount" not in at and None not in (q, price, discount):
        amount = price * q * (1 - discount / 100)
    if "DiscountPercent" not in at and None not in (q, cost, amount) and cost * q:
        discount = (cost * q - amount) / (cost * q) * 100
    return (row.source_file, row.uploaded_at, row.row_no, text["TransactionID"], text["CustomerID"], _time(text["Date"]),
            text["ProductID"], text["ProductName"], text["Category"], q, price, cost, discount, amount, text["PaymentMethod"])


def _rounded(rows):
    return Counter(tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in r) for r in rows)


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_mixed_exports_load_as_standard_lines(spark, data_root, tmp_path, dataset):
    raw = spark.read.parquet(f"{data_root}/{dataset}/mixed_exports.parquet").collect()
    expected = [_expected_line(r) for r in raw]
    loaded = jobs.mixed_export_load(spark, f"{data_root}/{dataset}", f"{tmp_path}/{dataset}")
    assert loaded.columns == [*tills.FILE, "row_no", *tills.SALES_COLUMNS]
    assert _rounded(map(tuple, loaded.collect())) == _rounded(e for e in expected if e)
    aside = spark.read.parquet(f"{tmp_path}/{dataset}/set_aside").collect()
    assert len(aside) == expected.count(None)
    assert all(c not in _match(r.headers) for r in aside for c in r.missing_column.split(", "))


def _shuffled(rows, rng):
    """The same lines with their columns in another order and their headers in another case."""
    for source, when, no, headers, cells in rows:
        order = rng.sample(range(len(headers)), len(headers))
        cells = cells + [None] * (len(headers) - len(cells))
        yield source, when, no, [rng.choice([str.upper, str.lower])(headers[i]) for i in order], [cells[i] for i in order]


SCHEMA = "source_file string, uploaded_at timestamp_ntz, row_no bigint, headers array<string>, cells array<string>"


def test_header_order_and_case_do_not_matter(spark):
    when, rng = dt.datetime(2024, 5, 1), random.Random(3)
    headers = ["TXN_ID", "cust_id", "DATE", "sku", "qty", "sell_price", "COST", "note"]
    rows = [("a.csv", when, i, headers, [f"T{i}", "C1", "05 Jan 2024", "7", str(i), "2.5", "2", "x"][:8 - i % 3]) for i in range(9)]
    load = lambda r: sorted(map(tuple, tills.sales_lines(tills.locate_columns(spark.createDataFrame(list(r), SCHEMA))).collect()), key=repr)
    want = load(rows)
    assert [r[5] for r in want] == [dt.datetime(2024, 1, 5)] * 9
    assert all(load(_shuffled(rows, rng)) == want for _ in range(3))


def test_a_header_shared_by_two_columns_goes_to_the_first(spark):
    headers = ["txn_id", "cust_id", "Amount", "amount", None, "Total"]
    located = tills.locate_columns(spark.createDataFrame([("a", None, 1, headers, ["t", "c", "1", "2", "3", "4"])], SCHEMA), FULL_ALIASES)
    matches = {r.standard_column: r.matched_column for r in tills.header_matches(located, FULL_ALIASES).collect()}
    assert {k: v for k, v in matches.items() if v} == {"TransactionID": "txn_id", "CustomerID": "cust_id", "Quantity": "amount", "FinalAmount": "Total"}
    assert _match(headers, FULL_ALIASES) == {"CustomerID": 1, "TransactionID": 0, "Quantity": 3, "FinalAmount": 5}


def test_date_layouts_and_impossible_dates(spark):
    texts = ["2024-01-05", "2024-01-05T10:07", "2024-02-29 23:59:59", "01/31/2024 10:00", "05 Dec 2024", "29 Feb 2023",
             "13/01/2024", "2024-01-05 24:00", "2024-01-05 10:00:60", "2024-01-05 ", "5 Jan 2024", "05 Foo 2024", "2024-01-05\n", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_sale_time("t", TILL_FORMATS).alias("at"))
    assert {r.t: r.at for r in df.collect()} == {t: _time(t) for t in texts}
    only = spark.createDataFrame([("2024-01-05",), ("05 Jan 2024",)], "t string").select(parse_sale_time("t", ["dd MMM yyyy"]))
    assert [r[0] for r in only.collect()] == [None, dt.datetime(2024, 1, 5)]


def _expected_roles(raw):
    files = defaultdict(list)
    for r in raw:
        if {"TransactionID", "CustomerID"} <= set(_match(r.headers)):
            files[r.source_file, r.uploaded_at, tuple(r.headers)].append(r)
    for (source, when, headers), rows in files.items():
        names = {i: std for std, i in _match(headers).items()}
        for i, header in enumerate(headers):
            if header is not None and header.lower() in [h.lower() for h in headers[i + 1:] if h is not None]:
                continue
            name, values = names.get(i, header), [_cells(r)[i] for r in rows]
            filled = [v for v in values if v is not None]
            numbers = [n for n in map(_number, filled) if n is not None]
            if "ID" in name:
                role, typed = "id", [(v, None, None) for v in values]
            elif filled and sum(_time(v) is not None for v in filled) >= 0.8 * len(filled):
                role, typed = "datetime", [(None, None, _time(v)) for v in values]
            elif len(numbers) > 0.5 * len(rows):
                mean = math.fsum(numbers) / len(numbers)
                role, typed = "numeric", [(None, mean if _number(v) is None else _number(v), None) for v in values]
            else:
                counts = Counter(filled)
                mode = min(counts, key=lambda v: (-counts[v], v.encode())) if counts else None
                role, typed = "categorical", [(v if v is not None else mode, None, None) for v in values]
            yield from ((source, when, r.row_no, name, role, *t) for r, t in zip(rows, typed))


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_cells_are_typed_by_the_role_of_their_column(spark, data_root, tmp_path, dataset):
    raw = spark.read.parquet(f"{data_root}/{dataset}/mixed_exports.parquet").collect()
    loaded = jobs.role_driven_load(spark, f"{data_root}/{dataset}", f"{tmp_path}/{dataset}")
    assert _rounded(map(tuple, loaded.collect())) == _rounded(_expected_roles(raw))
