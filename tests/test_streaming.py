"""Streaming jobs resume after a stop without loss or double counting."""

# Every row built in this module is made up for the tests.

import datetime as dt
import tempfile
from decimal import Decimal as D

from storelens.schemas import SCHEMAS
from storelens.streaming import jobs


def _orders(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["shop_orders"])


def test_ingest_resumes_and_counts_repeats_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime(2025, 3, 1, 9, 0)
    first = [(1, "O1", 10, t, "Paid"), (2, "O2", 11, t, "paid"), (3, "O3", 12, t, "Shipped")]
    # The second delivery repeats order 1, reuses order code O3 and adds a late order.
    second = [(1, "O1", 10, t, "Paid"), (4, "O3", 13, t, "Pending"), (5, "O5", 14, t - dt.timedelta(days=90), "Paid")]
    _orders(spark, first).coalesce(1).write.parquet(f"{root}/shop_orders.parquet")
    after_first = {r.order_id for r in jobs.stream_ingest_orders(spark, root).collect()}
    assert after_first == {1, 3}

    _orders(spark, second).coalesce(1).write.mode("append").parquet(f"{root}/shop_orders.parquet")
    final = jobs.stream_ingest_orders(spark, root).collect()
    assert sorted(r.order_id for r in final) == [1, 5]
    # Rerunning with nothing new leaves the table as it is.
    assert sorted(r.order_id for r in jobs.stream_ingest_orders(spark, root).collect()) == [1, 5]


def test_ingest_writes_in_line_with_rows_received(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime(2025, 3, 1, 9, 0)
    for k in range(4):
        # Each delivery brings five new orders and spoils the first of the delivery before.
        rows = [(10 * k + i, f"O{10 * k + i}", 1, t, "Paid") for i in range(5)]
        rows += [(10 * k - 10, "changed", 1, t, "Paid")] if k else []
        _orders(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/shop_orders.parquet")
        # Progress kept in a new folder reads everything again, and loses and doubles nothing.
        if k == 2:
            folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
            monkeypatch.setattr(jobs, "checkpoint_dir", lambda session: folder)
        got = sorted(r.order_id for r in jobs.stream_ingest_orders(spark, root).collect())
        assert got == [10 * j + i for j in range(k + 1) for i in range(5) if i or j == k]
        if k == 1:
            assert jobs._checked_rows(spark, root, "shop_orders").count() == 5 + 5 + 2
    spoilt = {r.order_id for r in jobs.quarantined_rows(spark, root, "shop_orders").collect()}
    assert spoilt == {0, 10, 20}


def test_daily_revenue_joins_lines_arriving_before_and_after_orders(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = dt.datetime(2025, 3, 1, 9, 0)

    def items(rows):
        return spark.createDataFrame(rows, SCHEMAS["order_items"])

    _orders(spark, [(1, "O1", 10, day, "Paid")]).coalesce(1).write.parquet(f"{root}/shop_orders.parquet")
    # Line of order 2 arrives before its order; order 1's line arrives twice.
    items([(1, 1, 7, 2, D("10.00"), D("0.00"), D("1.00")),
           (2, 1, 7, 1, D("5.00"), D("0.00"), D("0.00"))]).coalesce(1).write.parquet(
        f"{root}/order_items.parquet")
    first = {r.day: (r.num_orders, r.revenue) for r in jobs.stream_daily_revenue(spark, root).collect()}
    assert first == {dt.date(2025, 3, 1): (1, D("21.00"))}

    _orders(spark, [(2, "O2", 11, day, "Paid")]).coalesce(1).write.mode("append").parquet(
        f"{root}/shop_orders.parquet")
    items([(1, 1, 7, 2, D("10.00"), D("0.00"), D("1.00"))]).coalesce(1).write.mode("append").parquet(
        f"{root}/order_items.parquet")
    final = {r.day: (r.num_orders, r.revenue) for r in jobs.stream_daily_revenue(spark, root).collect()}
    assert final == {dt.date(2025, 3, 1): (2, D("26.00"))}


def test_captured_payments_running_totals(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = dt.datetime(2025, 3, 1, 9, 0)

    def pays(rows):
        return spark.createDataFrame(rows, SCHEMAS["payments"])

    pays([(1, 1, "UPI", D("10.00"), t, "Captured"), (2, 2, "UPI", D("5.00"), t, "Failed")]) \
        .coalesce(1).write.parquet(f"{root}/payments.parquet")
    jobs.stream_captured_payments_by_day(spark, root)
    pays([(1, 1, "UPI", D("10.00"), t, "Captured"), (3, 3, "UPI", D("2.50"), t, "Captured"),
          (4, 4, "COD", D("1.00"), None, "Captured")]).coalesce(1).write.mode("append").parquet(
        f"{root}/payments.parquet")
    out = [(r.day, r.method, r.num_payments, r.amount)
           for r in jobs.stream_captured_payments_by_day(spark, root).collect()]
    assert out == [(dt.date(2025, 3, 1), "UPI", 2, D("12.50"))]
