"""Merged customer records and expected spend, partly against plain Python over the given tables.

Every row built in this module is made up for the tests.
"""

import collections
import datetime as dt
import re
from decimal import Decimal as D

import duckdb
import pytest

from storelens.operators.forecast import forecast_customer_spend
from storelens.operators.identities import merge_customer_records
from storelens.plans import features, reports
from storelens.schemas import SCHEMAS

import support

CUSTOMER = "customer_id long, first_name string, last_name string, email string, phone string, city string, signup_at timestamp_ntz"


def test_each_column_takes_its_newest_value(spark):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    rows = [(5, " Asha ", None, "A@x.in ", "98765 43210", "new  delhi", old), (9, " ", "Rao", "a@X.in", "123", None, new),
            (9, " ", "Rao", "a@X.in", "123", None, new), (7, "Bo", "Li", None, None, " PUNE", None), (7, "Bo", "Li", None, None, "goa-velha", None)]
    orders = spark.createDataFrame([(1, 5), (1, 5), (2, 9), (3, 8)], "order_id long, customer_id long")
    got = merge_customer_records(spark.createDataFrame(rows, CUSTOMER), orders).collect()
    assert {tuple(r) for r in got} == {(5, 2, "Rao", "a@x.in", "9876543210", "New  Delhi", old, 2), (7, 1, "Bo Li", None, None, "Pune", None, 0)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_all_people_of_the_extract(spark, name):
    root = support.data_dir(name)
    con = duckdb.connect()
    rows = con.execute("SELECT customer_id, first_name, last_name, email, phone, city, signup_at "
                       f"FROM '{root}/customers.parquet' WHERE customer_id IS NOT NULL").fetchall()
    person = {r.customer_id: r.person_id for r in features.resolve_customer_identities(spark, root).collect()}
    orders = collections.Counter(person.get(c) for c, _ in con.execute(
        f"SELECT DISTINCT customer_id, order_id FROM '{root}/shop_orders.parquet'").fetchall())
    people = collections.defaultdict(list)
    for customer, first, last, email, phone, city, signup in rows:
        digits = re.sub("[^0-9]", "", phone or "")
        people[person[customer]].append((customer, signup, (
            " ".join(part.strip(" ") for part in (first, last) if part and part.strip(" ")),
            (email or "").strip(" ").lower(), digits[-10:] if len(digits) > 9 else "",
            " ".join(w[:1].upper() + w[1:] for w in (city or "").strip(" ").lower().split(" ")))))

    def newest(records, k):
        known = [(signup is not None, signup or dt.datetime.min, values[k].encode()) for _, signup, values in records if values[k]]
        return max(known)[2].decode() if known else None

    want = {(p, len({c for c, *_ in records}), *(newest(records, k) for k in range(4)),
             min((s for _, s, _ in records if s), default=None), orders[p]) for p, records in people.items()}
    assert {tuple(r) for r in features.merge_customer_records(spark, root).collect() if r.person_id is not None} == want


def test_expected_spend(spark):
    root = support.data_dir("sf0.01")
    got = reports.forecast_customer_spend(spark, root).collect()
    off = sum(abs(r.expected_spend - float(r.actual_spend)) for r in got)
    assert off <= 0.9 * sum(abs(float(r.past_spend - r.actual_spend)) for r in got)


def test_expected_spend_rests_on_earlier_orders(spark):
    def order(k, customer, when, price):
        return (k, f"O{k}", customer, when, "Paid"), (k, 1, 5, 1, D(price), D("0.00"), D("0.00"))

    # Customers 1 and 2 bought once in 2023; 3 bought once in 2024, so it is expected to follow them.
    rows = [order(1, 1, dt.datetime(2023, 5, 1), "10.00"), order(2, 2, dt.datetime(2023, 5, 1), "20.00"), order(3, 1, dt.datetime(2024, 12, 31, 23), "30.00"),
            order(4, 2, dt.datetime(2024, 1, 1), "30.00"), order(5, 3, dt.datetime(2024, 6, 1), "99.00"), order(6, 3, dt.datetime(2025, 12, 31), "7.00"),
            order(7, 4, dt.datetime(2025, 1, 1), "8.00"), order(8, 1, dt.datetime(2026, 1, 1), "8.00")]
    orders = spark.createDataFrame([o for o, _ in rows], SCHEMAS["shop_orders"])
    lines = spark.createDataFrame([line for _, line in rows], SCHEMAS["order_items"])
    got = {r.customer_id: (r.expected_spend, r.past_spend, r.actual_spend) for r in forecast_customer_spend(orders, lines).collect()}
    assert got == {1: (30.0, D(30), D(0)), 2: (30.0, D(30), D(0)), 3: (30.0, D(99), D(7))}
    early = forecast_customer_spend(orders.where("order_datetime < '2025-01-01'"), lines).collect()
    assert {r.customer_id: r.expected_spend for r in early} == {k: v[0] for k, v in got.items()}
