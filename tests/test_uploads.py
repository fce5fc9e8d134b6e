"""Header matching, typing, quarantine and the upload upsert."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopsight.operators import schema, uploads

UPLOAD_SCHEMA = ("source_file string, uploaded_at timestamp_ntz, row_no bigint, TXN_ID string, "
                 "cust_id string, transaction_date string, qty string, total_amount string")


def test_alias_priority_and_single_claim():
    m = schema.match_headers(["Cost", "UnitPrice", "QTY", "Amount"])
    assert m["CostPrice"] == "Cost"
    assert m["Quantity"] == "QTY"
    assert m["FinalAmount"] is None
    assert list(m) == schema.STANDARD_COLUMNS


def test_unit_price_survives_next_to_cost(spark):
    df = spark.createDataFrame([(1.0, 2.0)], "Cost double, UnitPrice double")
    assert schema.standardize_columns(df).columns == ["CostPrice", "UnitPrice"]


def test_missing_transaction_id_is_named(spark):
    df = spark.createDataFrame([("C1",)], "cust_id string")
    with pytest.raises(ValueError, match="TransactionID"):
        uploads.require_keys(schema.standardize_columns(df))


def _rows(spark, rows):
    return spark.createDataFrame(rows, UPLOAD_SCHEMA)


def test_quarantine_reasons(spark):
    t = dt.datetime(2024, 1, 1)
    df = _rows(spark, [("a.csv", t, 1, None, "C1", "2024-01-01", "2", "1"),
                       ("a.csv", t, 2, "T2", " ", "31/31/2023", " 2 ", "1"),
                       ("a.csv", t, 3, "T3", "C3", None, "two", "1")])
    got = sorted((r.row_no, r.reason, r.raw_value)
                 for r in uploads.quarantine(schema.standardize_columns(df)).collect())
    assert got == [(1, "missing_transaction_id", None), (2, "bad_date", "31/31/2023"),
                   (2, "missing_customer_id", None), (3, "bad_quantity", "two"),
                   (3, "missing_date", None)]


def _typed(spark, rows):
    return uploads.type_upload(schema.standardize_columns(_rows(spark, rows)))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_keeps_latest_upload_and_is_idempotent(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    first = _typed(spark, [("a.csv", t1, 1, "T1", "C1", "2024-01-01", "1", "5"),
                           ("a.csv", t1, 2, "T1", "C1", "2024-01-01", "1", "5"),
                           ("a.csv", t1, 3, "T2", "C1", "2024-01-01", "1", "7")])
    second = _typed(spark, [("a.csv", t2, 1, "T1", "C1", "2024-01-01", "3", "15")])
    once = uploads.merge_uploads(uploads.merge_uploads(None, first), second)
    twice = uploads.merge_uploads(once, second)
    together = uploads.merge_uploads(None, first.unionByName(second))
    assert _sorted(once) == _sorted(twice) == _sorted(together)
    got = sorted((r.TransactionID, r.Quantity) for r in once.collect())
    assert got == [("T1", 3.0), ("T2", 1.0)]


def test_merge_tie_goes_to_greater_file_name(spark):
    t = dt.datetime(2024, 1, 1)
    rows = _typed(spark, [("a.csv", t, 1, "T1", "C1", "2024-01-01", "1", "5"),
                          ("b.csv", t, 1, "T1", "C1", "2024-01-01", "2", "9")])
    got = uploads.merge_uploads(None, rows).select("source_file").collect()
    assert [r[0] for r in got] == ["b.csv"]


def test_clean_upload_fills_measures_and_text_but_not_ids_or_dates(spark):
    t = dt.datetime(2024, 1, 1)
    typed = _typed(spark, [("a.csv", t, 1, "T1", None, "bad", "2", None),
                           ("a.csv", t, 2, "T2", "C2", "2024-01-01", "4", "10")])
    clean = {r.row_no: r for r in uploads.clean_upload(typed).collect()}
    assert clean[1].CustomerID is None and clean[1].Date is None
    assert clean[1].FinalAmount == 10.0 and clean[1].Quantity == 2.0


def test_roles_type_and_clean_an_unknown_export(spark):
    from shopsight.operators.cleaning import clean_by_roles
    # Made-up export: order ids, a mostly numeric text column, a date column, a category.
    rows = [(f"O{i}", str(i % 7) if i % 5 else "junk", f"2024-01-{i % 28 + 1:02d}" if i % 6 else None,
             "x" if i % 3 else None) for i in range(40)]
    df = spark.createDataFrame(rows, "OrderID string, units string, sold_on string, kind string")
    typed, clean = clean_by_roles(df)
    assert typed.columns == ["OrderID", "units", "kind", "sold_on"]
    assert dict(typed.dtypes) == {"OrderID": "string", "units": "double", "kind": "string",
                                  "sold_on": "timestamp_ntz"}
    got = clean.agg(F.count("units"), F.count("kind"), F.count("sold_on")).first()
    assert (got[0], got[1], got[2]) == (40, 40, 33)


def test_detect_and_coerce_helpers(spark):
    from shopsight.operators import cleaning
    # 16 of 20 parse as dates (datetime), 15 of 20 do not reach the 80% threshold.
    a = [f"2024-01-{i + 1:02d}" for i in range(16)] + ["x"] * 4
    b = [f"2024-01-{i + 1:02d}" for i in range(15)] + ["x"] * 5
    df = spark.createDataFrame(list(zip(a, b)), "a string, b string")
    assert cleaning.detect_datetime_columns(df) == ["a"]
    typed = cleaning.coerce_numerics(cleaning.coerce_datetimes(df, ["a"]), ["b"])
    assert dict(typed.dtypes) == {"a": "timestamp_ntz", "b": "double"}


def test_numeric_share_rule_and_demotion(spark):
    from shopsight.operators import cleaning
    # 11 of 20 rows numeric (numeric), 10 of 20 (categorical); nulls count in the denominator.
    x = [str(i) for i in range(11)] + [None] * 9
    y = [str(i) for i in range(10)] + [None] * 10
    df = spark.createDataFrame(list(zip(x, y)), "x string, y string")
    roles = {r.column: r.role for r in cleaning.column_roles(df).collect()}
    assert roles == {"x": "numeric", "y": "categorical"}
    nine = spark.createDataFrame([(float(i % 9), float(i % 10)) for i in range(30)], "p double, q double")
    assert cleaning.demote_low_cardinality(nine, {"p": "numeric", "q": "numeric"}) == \
        {"p": "categorical", "q": "numeric"}
    filled = cleaning.impute_mode(spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string"), ["c"])
    assert sorted(r.c for r in filled.collect()) == ["a", "a", "a", "b", "b"]


def test_full_alias_profile_maps_amount_to_quantity_only():
    m = schema.match_headers(["Amount", "order_id", "Price"], schema.FULL_ALIASES)
    assert m["Quantity"] == "Amount" and m["FinalAmount"] is None
    assert m["TransactionID"] == "order_id" and m["SellingPrice"] == "Price"
    assert schema.match_headers(["Amount"])["Quantity"] is None
    assert schema.FULL_ALIASES["FinalAmount"].index("total") == \
        schema.FULL_ALIASES["FinalAmount"].index("netamount") - 2
