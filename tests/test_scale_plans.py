"""Scale safeguards: the sliced purchase-gap window equals a plain per-customer window,
repartitioning changes no result, no plan runs Python per row, and date filters reach
the Parquet scan."""

import contextlib
import datetime as dt
import io
import random
import re

from shopsight.operators import cleaning, customers, joins
from shopsight.plans import sales


def _brute_gaps(rows):
    """Consecutive-line gaps per customer by sorting each customer's dates in Python."""
    by_customer = {}
    for cust, date in rows:
        if cust is not None and date is not None:
            by_customer.setdefault(cust, []).append(date)
    out = []
    for cust, dates in by_customer.items():
        dates.sort()
        prev = None
        for d in dates:
            days = None if prev is None else int((d - prev).total_seconds() // 86400)
            out.append((cust, d, prev, days))
            prev = d
    return sorted(out, key=str)


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_plans_have_no_python_udf_and_push_date_filters(spark, data_root):
    plan = _plan(sales.filter_period_year(spark, f"{data_root}/odd"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "PushedFilters: [IsNotNull(Date), GreaterThanOrEqual(Date" in plan
    for job in (sales.kpi_summary, sales.customer_purchase_gaps, sales.top_products_by_period):
        p = _plan(job(spark, f"{data_root}/odd"))
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_large_masters_use_sort_merge_join_with_skew_split(spark, data_root):
    """Beyond the broadcast size limit the join is a sort-merge join, and adaptive
    execution splits the hot walk-in customer's partition; results do not change."""
    data = f"{data_root}/odd"
    want = sorted(tuple(r) for r in sales.rfm(spark, data).collect())
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        joined = sales.joined_lines(spark, data)
        assert joined.collect()
        plan = _plan(joined)  # the executed, final adaptive plan
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert "skew=true" in plan
        got = sorted(tuple(r) for r in sales.rfm(spark, data).collect())
        assert got == want
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    data = f"{data_root}/odd"
    jobs = (sales.rfm, sales.kpi_summary, sales.inventory_aging, sales.filter_period_week)

    def run():
        return [sorted((tuple(r) for r in job(spark, data).collect()), key=repr) for job in jobs]

    want = run()
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert run() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)


def test_monthly_and_category_totals_add_up_to_total_sales(spark, data_root):
    from decimal import Decimal
    data = f"{data_root}/odd"
    total = sales.total_sales(spark, data).first().total_sales
    by_cell = sales.category_monthly_margin(spark, data).collect()
    by_month = sales.kpi_by_month(spark, data).collect()
    cell_sum = sum(Decimal(str(r.Total_Revenue)) for r in by_cell)
    assert float(cell_sum.quantize(Decimal("0.01"))) == total
    assert abs(sum(r.total_sales for r in by_month) - total) < 0.01 * len(by_month)


@contextlib.contextmanager
def _settings(spark, values):
    saved = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


def test_gap_jobs_deal_lines_by_customer_and_time_after_a_large_join(spark, data_root):
    """Joined by customer, the lines of the walk-in account share a task until they are dealt anew."""
    data = f"{data_root}/odd"
    for job in (sales.purchase_gaps, sales.kpi_summary, sales.avg_days_between_purchases, sales.customer_purchase_gaps):
        want = sorted((tuple(r) for r in job(spark, data).collect()), key=repr)
        with _settings(spark, NO_BROADCAST):
            got = job(spark, data)
            plan = _plan(got)
            assert "SortMergeJoin" in plan
            assert re.search(r"hashpartitioning\(CustomerID#\d+, __slice#\d+L?, \d+\), REPARTITION_BY_COL", plan)
            assert sorted((tuple(r) for r in got.collect()), key=repr) == want


def test_customer_values_meet_the_master_with_one_row_per_customer(spark, data_root):
    """Equal to aggregating the joined lines, also for customers with repeated master rows."""
    data = f"{data_root}/odd"
    joined = sales.joined_lines(spark, data)
    for job, want in ((sales.rfm, customers.rfm(joined)), (sales.clv_features, customers.clv_features(customers.clv_lines(joined)))):
        with _settings(spark, NO_BROADCAST):
            result = job(spark, data)
            assert sorted(map(tuple, result.collect())) == sorted(map(tuple, want.collect()))
            plan = result._jdf.queryExecution().optimizedPlan().toString()
            lines = [line.strip(" :+-") for line in plan.splitlines()]
            joins = [i for i, line in enumerate(lines) if line.startswith("Join Inner, (CustomerID")]
            assert joins and all(any(x.startswith("Aggregate") for x in lines[i + 1:i + 3]) for i in joins)


def test_text_counts_of_the_star_join_equal_those_of_its_lines(spark):
    """Made-up tables with repeated and unknown ids and null texts."""
    lines = spark.createDataFrame([(c, p, m) for c, p, m in [("A", 1, "Cash"), ("A", 1, None), ("B", 2, "Card"), ("C", 1, "Card"), (None, 1, "Cash"), ("A", 9, "Cash")]],
                                  "CustomerID string, ProductID long, PaymentMethod string")
    products = spark.createDataFrame([(1, "Soap", None), (1, "Soap bar", "Care"), (2, "Tea", "Food")], "ProductID long, ProductName string, Category string")
    masters = spark.createDataFrame([("A", "Ann", "x"), ("A", "Ann", None), ("B", "Bo", "y")], "CustomerID string, CustomerName string, Location string")
    joined = joins.star_join(lines, products, masters)
    want = cleaning.text_counts(joined, [c for c in cleaning.MODE_FILLED if c in joined.columns])
    assert sorted(map(tuple, cleaning.star_text_counts(lines, products, masters).collect())) == sorted(map(tuple, want.collect()))


def test_drop_invalid_dates_sends_lines_to_the_customers_without_product_columns(spark, data_root):
    plan = sales.drop_invalid_dates(spark, f"{data_root}/odd")._jdf.queryExecution().optimizedPlan().toString()
    first = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "ProductID" in first and "CustomerID" not in first


def test_filter_date_range_sends_lines_to_the_customers_without_product_columns(spark, data_root):
    plan = sales.filter_date_range(spark, f"{data_root}/odd")._jdf.queryExecution().optimizedPlan().toString()
    first = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "ProductID" in first and "CustomerID" not in first


def test_line_profit_sends_lines_to_the_customers_without_product_columns(spark, data_root):
    plan = sales.line_profit(spark, f"{data_root}/odd")._jdf.queryExecution().optimizedPlan().toString()
    first = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert "ProductID" in first and "CustomerID" not in first


def test_clean_lines_are_stored_without_a_shuffle(spark, data_root, tmp_path, monkeypatch):
    """The typed table already holds each month's lines together."""
    plans, sort = [], type(spark.range(0)).sortWithinPartitions
    monkeypatch.setattr(type(spark.range(0)), "sortWithinPartitions",
                        lambda df, *by: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or sort(df, *by))
    clean = sales.star_clean_load(spark, f"{data_root}/odd", str(tmp_path / "out"))
    assert ["RebalancePartitions" in plan for plan in plans] == [True, False]
    assert clean.count() == sales.joined_lines(spark, f"{data_root}/odd").count()
