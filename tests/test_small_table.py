"""Hand-checked values on a six-line sales table (as_of 2025-03-09, a Sunday)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopsight.operators import customers, filters

AS_OF = dt.date(2025, 3, 9)
ROWS = [
    ("T1", "C1", 1, "Aspirin", "Drug", "2025-01-01 00:00:00", 2.0, 10.0, 6.0, 0.0, 20.0),
    ("T1", "C1", 2, "Soap", "Care", "2025-01-01 00:00:00", 1.0, 5.0, 2.0, 0.0, 5.0),
    ("T2", "C1", 1, "Aspirin", "Drug", "2025-01-11 23:00:00", 1.0, 10.0, 6.0, 10.0, 9.0),
    ("T3", "C1", 3, "Gauze", "Care", "2025-01-12 01:00:00", 4.0, 2.5, 1.0, 0.0, 10.0),
    ("T4", "C2", 1, "Aspirin", "Drug", "2025-03-05 00:00:00", 5.0, 10.0, 6.0, 20.0, 40.0),
    ("T5", "C3", 4, "Sample", "Promo", "2025-03-09 15:00:00", 1.0, 3.0, 1.0, 100.0, 0.0),
]
SCHEMA = ("TransactionID string, CustomerID string, ProductID bigint, ProductName string, "
          "Category string, DateText string, Quantity double, SellingPrice double, "
          "CostPrice double, DiscountPercent double, FinalAmount double")


@pytest.fixture(scope="module")
def lines(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    return df.withColumn("Date", F.to_timestamp_ntz("DateText")).drop("DateText")


def test_today_and_week(lines):
    today = filters.filter_period(lines, "today", AS_OF).select("TransactionID").collect()
    week = filters.filter_period(lines, "week", AS_OF).select("TransactionID").collect()
    assert [r[0] for r in today] == ["T5"]
    assert [r[0] for r in week] == ["T4"]


def test_rfm(lines):
    got = {r.CustomerID: (r.Recency, r.Frequency, r.Monetary)
           for r in customers.rfm(lines).collect()}
    assert got == {"C1": (57, 3, 44.0), "C2": (5, 1, 40.0), "C3": (1, 1, 0.0)}


def test_clv_features(lines):
    feats = customers.clv_features(customers.clv_lines(lines))
    r = feats.where("CustomerID = 'C1'").first()
    assert (r.Frequency, r.Monetary, r.AvgDiscount, r.AvgQuantity, r.CustomerAge,
            r.TotalTransactions) == (3, 44.0, 2.5, 2.0, 11, 4)
