"""Hand-built cases with answers worked out by hand."""

# Every row built in this module is made up for the tests.

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from storelens.operators import (catalog, fulfilment, matching, products,
                                 )
from storelens.schemas import SCHEMAS


def frame(spark, table, rows, **overrides):
    """A DataFrame of ``table``'s schema from partial rows (missing columns NULL)."""
    from storelens.schemas import ddl_fields

    fields = ddl_fields(SCHEMAS[table])
    names = [n for n, _ in fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, SCHEMAS[table])


T0 = dt.datetime(2025, 1, 1, 10, 0, 0)


def line(order_id, n, product_id, qty, price, disc="0.00", tax="0.00"):
    return dict(order_id=order_id, line_number=n, product_id=product_id, quantity=qty,
                unit_price=D(price), discount_amt=None if disc is None else D(disc),
                tax_amt=None if tax is None else D(tax))


def order(order_id, customer_id=1, when=T0, status="Delivered"):
    return dict(order_id=order_id, order_code=f"O{order_id}", customer_id=customer_id,
                order_datetime=when, status=status)


def test_mean_price_is_exact_before_rounding(spark):
    rows = [dict(product_id=i, category="C", unit_price=D("0.01")) for i in range(10000)]
    rows += [dict(product_id=20000 + i, category="C", unit_price=D("0.00")) for i in range(10001)]
    out = catalog.avg_price_by_category(frame(spark, "products", rows)).collect()
    assert out[0].avg_price == D("0.00")


def test_line_with_two_returns_counts_its_quantity_twice(spark):
    prods = frame(spark, "products", [dict(product_id=1, product_name="Phone")])
    items = frame(spark, "order_items", [line(1, 1, 1, 4, "1")])
    rets = frame(spark, "product_returns", [
        dict(return_id=1, order_id=1, line_number=1, product_id=1, quantity_returned=1),
        dict(return_id=2, order_id=1, line_number=1, product_id=1, quantity_returned=1)])
    assert products.product_return_rate(items, prods, rets).collect()[0].return_rate == 0.25


def test_delivery_days_mean_of_fractional_days(spark):
    ship = frame(spark, "shipments", [
        dict(shipment_id=1, order_id=1, carrier="A", shipped_at=T0, delivered_at=T0 + dt.timedelta(hours=36)),
        dict(shipment_id=2, order_id=2, carrier="A", shipped_at=T0, delivered_at=T0 + dt.timedelta(hours=48)),
        dict(shipment_id=3, order_id=3, carrier="A", shipped_at=T0, delivered_at=None)])
    assert fulfilment.carrier_delivery_days(ship).collect()[0].avg_delivery_days == D("1.75")


def test_supplier_rules_and_new_suppliers(spark):
    sups = frame(spark, "suppliers", [dict(supplier_id=8, supplier_name="Acme India"),
                                      dict(supplier_id=3, supplier_name="Acme Tech")])
    cats = frame(spark, "categories", [])
    prods = frame(spark, "products", [dict(product_id=1, brand="Acme", category="X"),
                                      dict(product_id=2, brand="Blue Fox", category="X"),
                                      dict(product_id=3, brand="zeta ", category="X")])
    mapped, created = matching.match_products(prods, cats, sups)
    got = {r.product_id: r.supplier_id for r in mapped.collect()}
    assert got == {1: 3, 2: None, 3: 10}
    new = sorted((r.supplier_id, r.supplier_name, r.contact_email) for r in created.collect())
    assert new == [(9, "Blue Fox India", "blue_fox@example.com"), (10, "zeta India", "zeta@example.com")]
    # Running again on the extended list adds nobody.
    _, again = matching.match_products(prods, cats, sups.unionByName(created))
    assert again.count() == 0


def test_prefix_match_ignores_word_boundaries_and_honours_wildcards(spark):
    sups = frame(spark, "suppliers", [dict(supplier_id=5, supplier_name="Acme Ltd")])
    cats = frame(spark, "categories", [])
    prods = frame(spark, "products", [dict(product_id=1, brand="Ac"), dict(product_id=2, brand="A_me"),
                                      dict(product_id=3, brand="Ax")])
    got = {r.product_id: r.supplier_id for r in matching.remap_products_by_prefix(prods, cats, sups).collect()}
    assert got == {1: 5, 2: 5, 3: None}


def test_return_reconciliation_issues(spark):
    items = frame(spark, "order_items", [line(1, 1, 1, 2, "10.00")])
    refs = frame(spark, "refunds", [dict(refund_id=1, order_id=1, refund_amount=D("10.00")),
                                    dict(refund_id=2, order_id=1, refund_amount=D("9.00"))])

    def ret(rid, ln, qty, status, refund):
        return dict(return_id=rid, order_id=1, line_number=ln, product_id=1, quantity_returned=qty,
                    status=status, refund_id=refund)

    rets = frame(spark, "product_returns", [
        ret(1, 9, 1, "Refunded", 1), ret(2, 1, 3, "Refunded", 1), ret(3, 1, 1, "Refunded", None),
        ret(4, 1, 1, "Approved", 1), ret(5, 1, 1, "Refunded", 2), ret(6, 1, 1, "Refunded", 1)])
    got = {r.return_id: r.issue for r in fulfilment.return_refund_reconciliation(rets, refs, items).collect()}
    assert got == {1: "line_missing", 2: "over_return", 3: "refund_missing", 4: "unexpected_refund",
                   5: "amount_mismatch", 6: "ok"}


def test_exact_rounding_helpers(spark):
    from storelens.functions.money import round_ratio

    df = spark.createDataFrame([(D("0.05"), D("2")), (D("-0.05"), D("2")), (D("0.15"), D("2")),
                                (D("1"), D("3")), (D("1"), D("0"))],
                               "n decimal(12,2), d decimal(12,2)")
    up = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"))).collect()]
    even = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), half_even=True)).collect()]
    assert up == [D("0.03"), D("-0.03"), D("0.08"), D("0.33"), None]
    assert even == [D("0.02"), D("-0.02"), D("0.08"), D("0.33"), None]


def test_defaults_fill_only_absent_columns(spark):
    from storelens.operators.quality import apply_defaults
    from storelens.plans.ingest import typed

    narrow = spark.createDataFrame([(1, 1, 7, 1, D("1.00"), None)],
                                   "order_id bigint, line_number int, product_id bigint, quantity int, "
                                   "unit_price decimal(12,2), tax_amt decimal(12,2)")
    row = typed(narrow, "order_items").collect()[0]
    assert (row.discount_amt, row.tax_amt) == (D("0.00"), None)
    kept = apply_defaults(narrow, {"tax_amt": 0}, {"tax_amt": "decimal(12,2)"})
    assert kept.collect()[0].tax_amt is None


def test_null_references_pass_their_rules(spark):
    from storelens.operators import quality

    refunds = frame(spark, "refunds", [dict(refund_id=1, order_id=1, payment_id=None,
                                            refund_amount=D("1.00"), status="Pending")])
    orders = frame(spark, "shop_orders", [order(1)])
    pays = frame(spark, "payments", [])
    assert quality.violations("refunds", refunds, {"shop_orders": orders, "payments": pays}).count() == 0
