"""The list of unpaid orders over several deliveries, stops and late payments.

Every row built in this module is made up for the tests.
"""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from storelens.schemas import SCHEMAS
from storelens.streaming import unpaid

START = dt.datetime(2025, 3, 1, 9, 0)


def at(hours):
    return START + dt.timedelta(hours=hours)


class Shop:
    """A folder of extracts that grows by deliveries."""

    def __init__(self, spark):
        self.spark, self.root = spark, tempfile.mkdtemp(prefix="run-", dir="/tmp")
        self.deliver([], [])

    def deliver(self, orders, payments):
        rows = [(k, f"O{k}", 7, at(h), "Pending") for k, h in orders]
        paid = [(k, order, "UPI", D("5.00"), None if h is None else at(h), status) for k, order, h, status in payments]
        for name, part in (("shop_orders", rows), ("payments", paid)):
            self.spark.createDataFrame(part, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}.parquet")

    def unpaid(self):
        return sorted(r.order_id for r in unpaid.stream_unpaid_orders(self.spark, self.root).collect())

    def reports(self):
        folder = f"{unpaid.dataset_dir(self.spark, self.root)}/stream/unpaid_orders"
        return sorted((r.sequence, r.order_id, r.unpaid) for r in unpaid.UnpaidOrderLog(self.spark, folder).reports().collect())


def test_reports_follow_the_clock_and_late_payments(spark):
    shop = Shop(spark)
    # Order 1 is paid in time, 2 too late, 3 by a payment without a time; a failed payment does not count for 4.
    shop.deliver([(1, 0), (2, 1), (3, 2), (4, 3), (5, 40)],
                 [(10, 1, 48, "Captured"), (11, 2, 50, "Captured"), (12, 3, None, "Captured"), (13, 4, 4, "Failed"), (14, 9, 60, "Captured")])
    assert shop.unpaid() == []  # no order is 48 hours older than the latest
    shop.deliver([(6, 49)], [])
    assert shop.unpaid() == [2]  # due at exactly the time of the latest order
    shop.deliver([(7, 90), (2, 1)], [])
    assert shop.unpaid() == [2, 4, 5]
    before = shop.reports()
    assert [(k, u) for _, k, u in before] == [(2, True), (4, True), (5, True)]
    # Timely payments that arrive late take reports back; order 9 arrives long after its payment.
    shop.deliver([(9, 20), (8, 21)], [(15, 4, 50, "Captured"), (16, 5, None, "Captured"), (13, 4, 4, "Failed")])
    assert shop.unpaid() == [2, 8]
    news = [r for r in shop.reports() if r not in before]
    assert sorted((k, u) for _, k, u in news) == [(4, False), (5, False), (8, True)]
    reported = shop.reports()
    assert shop.unpaid() == [2, 8] and shop.reports() == reported


@pytest.mark.parametrize("table", ["standings", "reports", "clock"])
def test_a_stop_inside_a_batch_loses_and_doubles_nothing(spark, monkeypatch, table):
    shop = Shop(spark)
    shop.deliver([(1, 0), (2, 60)], [])
    append = unpaid.UnpaidOrderLog._append

    def stop(self, rows, name, batch):
        if name == table:
            raise RuntimeError("stopped")
        append(self, rows, name, batch)

    monkeypatch.setattr(unpaid.UnpaidOrderLog, "_append", stop)
    with pytest.raises(Exception, match="stopped"):
        shop.unpaid()
    monkeypatch.undo()
    shop.deliver([(3, 120)], [])
    assert shop.unpaid() == [1, 2]
    assert sorted(k for _, k, _ in shop.reports()) == [1, 2]
