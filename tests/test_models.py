"""Forecast, segmentation and lifetime-value models against brute-force references."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from shopsight.operators import cleaning
from shopsight.plans import models


def _planted(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, (r, f, m) in enumerate([(5, 50, 5000), (200, 5, 300), (60, 20, 1500)]):
        for i in range(40):
            rows.append((f"C{g}-{i:03d}", int(r + rng.integers(0, 3)), int(f + rng.integers(0, 3)),
                         float(m + rng.normal(0, 10))))
    return spark.createDataFrame(rows, "CustomerID string, Recency bigint, Frequency bigint, Monetary double")


def test_features_are_numeric_columns_with_values(spark, data_root):
    rows = models.select_numeric_features(spark, f"{data_root}/odd").collect()
    assert [tuple(r) for r in rows] == list(enumerate(["Quantity", "DiscountPercent", "CostPrice", "SellingPrice", "StockQuantity", "ReorderLevel"], 1))


def test_split_takes_a_fifth_and_repeats_itself(spark, data_root):
    split = lambda parts: models.train_test_split(spark.newSession(), f"{data_root}/sf0.001").repartition(parts).collect()
    first, second = (sorted(map(tuple, split(n)), key=repr) for n in (3, 7))
    assert first == second
    assert abs(sum(r[-1] for r in first) - 0.2 * len(first)) <= 0.005 * len(first) + 50


def test_next_day_value_is_the_model_at_average_features(spark):
    """Amounts follow a line exactly, so the forecast at the averages is that line's value there."""
    rows = [(f"T{i}", i % 7 + 1.0, 10.0 + i * 7 % 11, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)) for i in range(300)]
    df = spark.createDataFrame(rows, "TransactionID string, Quantity double, SellingPrice double, Date timestamp_ntz")
    df = df.withColumn("FinalAmount", 2 * F.col("Quantity") + 3 * F.col("SellingPrice") + 1)
    summary = models.forecast_summary_of(df).first()
    expected = 2 * np.mean([r[1] for r in rows]) + 3 * np.mean([r[2] for r in rows]) + 1
    assert (summary.train_r2, summary.test_r2, summary.reliability) == (1.0, 1.0, 100.0)
    assert summary.next_day == dt.date(2024, 1, 14)
    assert summary.next_day_value == pytest.approx(expected, abs=1e-6)


def test_keys_become_text_and_stay_null(spark):
    df = cleaning.normalize_keys(spark.createDataFrame([(12, None, 1), (None, "c", 2)], "TransactionID long, CustomerID string, n int"))
    assert [tuple(r) for r in df.collect()] == [("12", None, 1), (None, "c", 2)]
