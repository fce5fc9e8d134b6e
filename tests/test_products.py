"""Demand forecasts on small made-up sales histories."""

import datetime as dt

from shopsight.operators import products
from shopsight.plans import sales

AS_OF = dt.date(2025, 12, 31)


def _daily(spark, spans):
    """One line of ``units`` a day from ``first`` to ``last`` for each product."""
    rows = [(p, dt.datetime(2025, 12, 31, 12) - dt.timedelta(days=d), float(units))
            for p, first, last, units in spans for d in range(last, first)]
    return spark.createDataFrame(rows, "ProductID bigint, Date timestamp_ntz, Quantity double")


def test_steady_sales_continue(spark):
    lines = _daily(spark, [(1, 800, 0, 2), (2, 800, 0, 1)])
    got = {r.ProductID: (r.actual_units, round(r.backtest_units, 6), round(r.forecast_units, 6))
           for r in products.demand_forecast(lines, AS_OF).collect()}
    assert got == {1: (60.0, 60.0, 60.0), 2: (30.0, 30.0, 30.0)}


def test_backtest_is_the_earlier_forecast_and_returns_never_go_below_zero(spark):
    lines = _daily(spark, [(1, 500, 0, 3), (2, 100, 50, 4), (3, 20, 0, 5), (4, 90, 0, -1)])
    now = {r.ProductID: r for r in products.demand_forecast(lines, AS_OF).collect()}
    before = {r.ProductID: r.forecast_units for r in products.demand_forecast(lines, AS_OF - dt.timedelta(days=30)).collect()}
    assert {p: r.backtest_units for p, r in now.items()} == {p: before.get(p, 0.0) for p in now}
    assert now[3].backtest_units == 0 and now[4].forecast_units == 0


def test_product_sales_carry_every_name_of_an_id(spark, tmp_path):
    """Made-up lines: one id with two names, one that the master lacks."""
    lines = [(1, 2.5), (1, None), (2, 4.0), (3, 1.0)]
    spark.createDataFrame(lines, "ProductID bigint, FinalAmount double").write.parquet(f"{tmp_path}/purchase_lines.parquet")
    names = [(1, "Tea"), (1, "Tea"), (1, "Green tea"), (2, None)]
    spark.createDataFrame(names, "ProductID bigint, ProductName string").write.parquet(f"{tmp_path}/product_master.parquet")
    got = {tuple(r) for r in sales.product_sales_by_id(spark, str(tmp_path)).collect()}
    assert got == {(1, "Tea", 2, 2.5), (1, "Green tea", 2, 2.5), (2, None, 1, 4.0), (3, None, 1, 1.0)}
