"""Refund shares, parcels under way and buyer summaries against plain Python.

Every row built in this module is made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal as D

import duckdb

from storelens.operators import allocation, buyer_sketches, transit
from storelens.plans import reports
from storelens.schemas import SCHEMAS

import support

START = dt.datetime(2025, 3, 1, 9, 0)


def test_each_refunded_cent_comes_from_one_payment(spark):
    rng = random.Random(8)

    def amount():
        return D(rng.choice([-100, 0, 1, 250, 250, rng.randint(1, 900)])) / 100

    def moment():
        return rng.choice([None, START + dt.timedelta(hours=rng.randint(0, 5))])

    payments = [(k, k % 9, "UPI", amount(), moment(), rng.choice(["Captured", "Refunded", "Failed"])) for k in range(60)]
    refunds = [(k, rng.randint(0, 12), rng.choice([None, rng.randint(0, 59)]), amount(), moment(), "UPI",
                rng.choice(["Completed", "Pending", "Failed"])) for k in range(60)]

    def cents(rows, key, amount_at, time_at, order):
        """One entry per cent of an order, oldest first."""
        own = [r for r in rows if r[1] == order and r[-1] != "Failed" and r[amount_at] > 0]
        own.sort(key=lambda r: (r[time_at] is None, r[time_at] or START, r[key]))
        return [r for r in own for _ in range(int(r[amount_at] * 100))]

    want = {}
    for order in range(13):
        paid = cents(payments, 0, 3, 4, order)
        for k, refund in enumerate(cents(refunds, 0, 3, 4, order)):
            payment = paid[k][0] if k < len(paid) else None
            booked = None if payment is None or refund[2] is None else refund[2] == payment
            key = refund[0], payment, order, booked
            want[key] = want.get(key, 0) + D("0.01")
    got = allocation.refund_allocation(spark.createDataFrame(refunds, SCHEMAS["refunds"]),
                                       spark.createDataFrame(payments, SCHEMAS["payments"])).collect()
    assert len(got) == len(want)
    assert {(r.refund_id, r.payment_id, r.order_id, r.as_booked): r.allocated for r in got} == want


def test_parcels_under_way(spark):
    def hour(h):
        return None if h is None else START + dt.timedelta(hours=h)

    trips = [("A", 0, 30), ("A", 0, None), ("A", 30, 31), ("A", 5, 5), ("A", None, 9), (None, 1, 60), ("B", 2, 1)]
    rows = [(k, k, carrier, None, hour(a), hour(b), "Shipped") for k, (carrier, a, b) in enumerate(trips)]
    got = transit.shipments_in_transit(spark.createDataFrame(rows, SCHEMAS["shipments"])).collect()
    assert {(r.carrier, r.changed_at): (r.num_shipped, r.num_delivered, r.in_transit) for r in got} == {
        ("A", hour(0)): (2, 0, 2), ("A", hour(30)): (1, 1, 2), ("A", hour(31)): (0, 1, 1),
        (None, hour(1)): (1, 0, 1), (None, hour(60)): (0, 1, 0)}


def test_buyers_of_any_period_from_the_summaries(spark):
    root = support.data_dir("sf0.01")
    exact = duckdb.connect()
    exact.execute(f"CREATE VIEW shop_orders AS FROM '{root}/shop_orders.parquet'")
    want = {r[0]: r[1:] for r in exact.execute(buyer_sketches.ROLLING_ACTIVE_BUYERS_EXACT_SQL).fetchall()}
    got = {r.day: r for r in reports.rolling_active_buyers(spark, root).collect()}
    assert got.keys() == want.keys()
    for day, (orders, buyers) in want.items():
        assert got[day].num_orders == orders and abs(got[day].active_buyers - buyers) <= 0.05 * buyers
    stored = reports.read_snapshot(spark, f"{reports.dataset_dir(spark, root)}/daily_buyers")
    for first, last in ((dt.date(2023, 1, 1), dt.date(2025, 12, 31)), (dt.date(2024, 2, 10), dt.date(2024, 3, 1))):
        buyers = exact.execute("SELECT COUNT(DISTINCT customer_id) FROM shop_orders WHERE CAST(order_datetime AS DATE) BETWEEN ? AND ?",
                               [first, last]).fetchone()[0]
        assert abs(buyer_sketches.buyers_between(stored, first, last).first()[0] - buyers) <= 0.05 * buyers
