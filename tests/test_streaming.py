"""Streaming jobs over a small made-up feed delivered in two parts with a restart between
them: late lines update their own day, repeats count, and nothing is lost or doubled."""

import datetime as dt
from decimal import Decimal

import pytest

from shopsight.sources.tables import PURCHASE_LINES, UPLOAD_ROWS
from shopsight.streaming import purchases
from shopsight.streaming import uploads as upload_stream

D = dt.datetime
# Made-up purchase lines: (TransactionID, CustomerID, ProductID, Date, Quantity,
# DiscountPercent, FinalAmount, PaymentMethod, IngestedAt).
FIRST = [
    ("T1", "C1", 1, D(2024, 1, 1, 9), 1.0, 0.0, 10.005, "Cash", D(2024, 1, 1, 10)),
    ("T1", "C1", 2, D(2024, 1, 1, 9), 2.0, 0.0, 5.0, "Cash", D(2024, 1, 1, 10)),
    ("T2", "WALK-IN", 1, D(2024, 1, 2, 12), 1.0, 0.0, None, "Card", D(2024, 1, 2, 12)),
    ("T3", None, 3, D(2024, 1, 2, 13), 1.0, 0.0, 7.25, "Card", D(2024, 1, 2, 13)),
]
SECOND = [
    ("T4", "C1", 1, D(2024, 1, 1, 18), 1.0, 0.0, 3.0, "Cash", D(2024, 1, 9, 8)),  # 8 days late
    ("T1", "C1", 2, D(2024, 1, 1, 9), 2.0, 0.0, 5.0, "Cash", D(2024, 1, 1, 10)),   # exact repeat
    ("T5", "WALK-IN", 4, None, 1.0, 0.0, 2.0, "Cash", D(2024, 1, 9, 9)),          # no sale time
    ("T6", "C2", 4, D(2024, 1, 3, 0), 1.0, 0.0, 4.5, "UPI", D(2024, 1, 9, 9)),
]


def _deliver(spark, rows, folder):
    spark.createDataFrame(rows, PURCHASE_LINES).coalesce(1).write.mode("append").parquet(folder)


def _totals(rows):
    daily, spend, orders, lines, first, last = {}, {}, {}, {}, {}, {}
    for t, c, _, d, _, _, amount, _, _ in rows:
        if d is not None:
            n, s = daily.get(d.date(), (0, Decimal(0)))
            daily[d.date()] = (n + 1, s + (Decimal(str(amount)) if amount is not None else 0))
        if c is not None:
            spend[c] = spend.get(c, 0) + (amount or 0)
            orders.setdefault(c, set()).add(t)
            lines[c] = lines.get(c, 0) + 1
            if d is not None:
                first[c] = min(first.get(c, d), d)
                last[c] = max(last.get(c, d), d)
    return daily, spend, orders, lines, first, last


@pytest.fixture()
def feed(spark, tmp_path):
    return str(tmp_path / "feed"), str(tmp_path / "state")


def test_daily_sales_updates_earlier_days_across_restart(spark, feed):
    src, state = feed
    _deliver(spark, FIRST, src)
    purchases.update_daily_sales(spark, src, state)
    _deliver(spark, SECOND, src)
    got = {r.day: (r.lines, r.sales) for r in purchases.update_daily_sales(spark, src, state).collect()}
    daily = _totals(FIRST + SECOND)[0]
    want = {day: (n, float(s.quantize(Decimal("0.01"), "ROUND_HALF_EVEN"))) for day, (n, s) in daily.items()}
    assert got == want
    again = {r.day: (r.lines, r.sales) for r in purchases.update_daily_sales(spark, src, state).collect()}
    assert again == got


def test_running_kpis_and_customer_state(spark, feed, tmp_path):
    src, state = feed
    _deliver(spark, FIRST, src)
    purchases.update_running_kpis(spark, src, state + "/kpis")
    purchases.update_customer_state(spark, src, state + "/customers")
    _deliver(spark, SECOND, src)
    k = purchases.update_running_kpis(spark, src, state + "/kpis").first()
    rows = FIRST + SECOND
    assert not (tmp_path / "state/kpis/checkpoint/order_ids/state").exists()  # order ids are no streaming state
    total = sum(Decimal(str(r[6])) for r in rows if r[6] is not None)
    orders = len({r[0] for r in rows})
    assert (k.total_sales, k.customers, k.orders) == (float(total.quantize(Decimal("0.01"), "ROUND_HALF_EVEN")), 3, orders)
    assert k.average_order_value == float((total / orders).quantize(Decimal("0.01"), "ROUND_HALF_EVEN"))
    got = {r.CustomerID: r for r in purchases.update_customer_state(spark, src, state + "/customers").collect()}
    _, spend, cust_orders, lines, first, last = _totals(rows)
    assert set(got) == set(spend)
    for c, r in got.items():
        assert (r.orders, r.lines, r.first_date, r.last_date) == \
            (len(cust_orders[c]), lines[c], first.get(c), last.get(c))
        assert r.spend == pytest.approx(spend[c])


def test_upload_stream_writes_each_row_once(spark, tmp_path):
    src, state = str(tmp_path / "uploads"), str(tmp_path / "state")
    t = D(2024, 2, 1)
    # Made-up export rows, one repeated exactly within its upload.
    row = ("a.csv", t, 1, "U1", "C1", "n", "2024-01-05", "7", "Soap", "Care", " 2 ", "1.5",
           "1", "0", "3", "cash", None)
    spark.createDataFrame([row, row], UPLOAD_ROWS).write.mode("append").parquet(src)
    upload_stream.update_upload_table(spark, src, state)
    later = ("b.csv", D(2024, 3, 1), 1, "U2", None, None, "bad", "8", None, None, "x", None,
             None, None, None, None, "note, with comma")
    spark.createDataFrame([later], UPLOAD_ROWS).write.mode("append").parquet(src)
    got = upload_stream.update_upload_table(spark, src, state).collect()
    assert sorted(r.TransactionID for r in got) == ["U1", "U1", "U2"]
    u2 = next(r for r in got if r.TransactionID == "U2")
    assert u2.Date is None and u2.Quantity is None and u2.CustomerID is None
    assert next(r for r in got if r.TransactionID == "U1").Quantity == 2.0


def test_streams_over_an_empty_feed_give_empty_tables(spark, tmp_path):
    src = str(tmp_path / "empty")
    (tmp_path / "empty").mkdir()
    assert purchases.update_daily_sales(spark, src, str(tmp_path / "a")).count() == 0
    k = purchases.update_running_kpis(spark, src, str(tmp_path / "b")).first()
    assert (k.total_sales, k.customers, k.orders, k.average_order_value) == (0.0, 0, 0, None)
    assert purchases.update_customer_state(spark, src, str(tmp_path / "c")).count() == 0
    assert upload_stream.update_upload_table(spark, src, str(tmp_path / "d")).count() == 0


def test_reads_start_from_the_latest_snapshot(spark, feed):
    import os
    src, state = feed
    _deliver(spark, FIRST, src)
    purchases.update_daily_sales(spark, src, state, max_files_per_trigger=1)
    _deliver(spark, SECOND, src)
    got = sorted(tuple(r) for r in purchases.update_daily_sales(spark, src, state).collect())
    snaps = sorted(os.listdir(f"{state}/table__compacted"))
    assert len([s for s in snaps if s.startswith("upto_batch=")]) == 2
    assert got == sorted(tuple(r) for r in purchases.daily_sales_table(spark, state).collect())
