"""Expression helpers: whole days, strict parsing, rounding and period bounds."""

import datetime as dt

from pyspark.sql import functions as F

from shopsight.functions.exprs import bround2, days_between, parse_sale_time, plain_number
from shopsight.operators.filters import period_bounds


def test_days_between_is_floor_of_elapsed_time(spark):
    df = spark.createDataFrame(
        [("2025-01-01 23:00:00", "2025-01-02 01:00:00", 0),
         ("2025-01-02 01:00:00", "2025-01-01 23:00:00", -1),
         ("2025-01-01 00:00:00", "2025-01-03 00:00:00", 2),
         ("2025-01-01 00:00:01", "2025-01-03 00:00:00", 1)], "a string, b string, want int")
    got = df.select(days_between(F.to_timestamp_ntz("a"), F.to_timestamp_ntz("b")).alias("d"),
                    "want").collect()
    assert all(r.d == r.want for r in got)


def test_parse_sale_time(spark):
    cases = [("2021-01-29 10:48:11", dt.datetime(2021, 1, 29, 10, 48, 11)),
             ("2021-01-29", dt.datetime(2021, 1, 29)), ("01/29/2021", dt.datetime(2021, 1, 29)),
             ("31/31/2023", None), ("2021-02-30", None), ("unknown", None), ("", None),
             (" 2021-01-29", None), ("2021-1-29", None), (None, None)]
    df = spark.createDataFrame(cases, "s string, want timestamp_ntz")
    got = df.select(parse_sale_time("s").alias("t"), "want").collect()
    assert all(r.t == r.want for r in got), got


def test_plain_number(spark):
    cases = [(" 2 ", 2.0), ("-12", -12.0), ("3.5", 3.5), (".5", 0.5), ("1,299.00", None),
             ("NaN", None), ("inf", None), ("1d", None), ("two", None), ("", None), (None, None)]
    df = spark.createDataFrame(cases, "s string, want double")
    got = df.select(plain_number("s").alias("x"), "want").collect()
    assert all(r.x == r.want for r in got), got


def test_bround2_is_half_even_on_exact_values(spark):
    got = spark.range(1).select(bround2(F.lit(40.825)).alias("a"),
                                bround2(F.lit(0.125)).alias("b")).first()
    assert (got.a, got.b) == (40.82, 0.12)


def test_period_bounds():
    assert period_bounds("week", "2025-12-31") == (dt.date(2025, 12, 29), dt.date(2026, 1, 4), True)
    assert period_bounds("quarter", "2025-11-05") == (dt.date(2025, 10, 1), dt.date(2026, 1, 1), False)
    assert period_bounds("month", "2024-02-29") == (dt.date(2024, 2, 1), dt.date(2024, 3, 1), False)
    assert period_bounds("today", "2025-03-09") == (dt.date(2025, 3, 9), dt.date(2025, 3, 10), False)
    assert period_bounds("year", "2025-03-09") == (dt.date(2025, 1, 1), dt.date(2026, 1, 1), False)


def test_ratios_round_once_half_to_even(spark):
    from shopsight.functions.exprs import ratio2
    cases = [("1", "3", 0.33), ("-2", "3", -0.67), ("0.125", "1", 0.12), ("0.135", "1", 0.14),
             ("-0.125", "1", -0.12), ("5", "-8", -0.62), ("1", "0", None), (None, "1", None), ("12349999996", "10000000000", 1.23)]
    df = spark.createDataFrame([(a, b, i) for i, (a, b, _) in enumerate(cases)], "a string, b string, i int")
    got = df.select(ratio2(F.col("a").cast("decimal(38,9)"), F.col("b").cast("decimal(38,9)")).alias("r"), "i").orderBy("i").collect()
    assert [r.r for r in got] == [w for *_, w in cases]


def test_sale_times_reject_leap_seconds_and_line_breaks(spark):
    df = spark.createDataFrame([("2024-01-05 10:59:60",), ("2024-01-05\n",), ("01/05/2024\n",), ("2024-01-05 10:59:59",)], "t string")
    assert [r.p is None for r in df.select(parse_sale_time("t").alias("p")).collect()] == [True, True, True, False]
