"""Brute-force comparisons, approximate answers, validators, CSV loads and plans."""

# Every row built in this module is made up for the tests.

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

import support
from storelens.operators import approx, cumulative, quality
from storelens.plans import reports
from storelens.schemas import SCHEMAS
from storelens.sources.extracts import read_csv_typed
from storelens.sources.tables import RetailData


def test_running_totals_equal_brute_force(spark):
    rng = random.Random(7)
    # Ties, zeros and negative values; a third of the rows share one value.
    values = [D(rng.randint(-500, 5000)) / 100 for _ in range(400)] + [D("12.34")] * 200 + [D(0)] * 20
    df = spark.createDataFrame([(v,) for v in values], "v decimal(12,2)")
    got = {r.v: (r.w_running, r.w_before, r.n_running) for r in
           cumulative.running_totals_desc(df, "v", {"w": F.col("v"), "n": F.lit(1)}).collect()}
    for v in set(values):
        running = sum(x for x in values if x >= v)
        before = sum(x for x in values if x > v)
        count = sum(1 for x in values if x >= v)
        assert got[v] == (running, before, count)


def test_approximate_distinct_buyers_within_five_percent(spark):
    root = support.data_dir("sf0.01")
    con = support.duck(root)
    exact = dict(con.execute(approx.APPROX_DISTINCT_BUYERS_BY_MONTH_EXACT_SQL).fetchall())
    got = {r.month: r.buyers for r in reports.approx_distinct_buyers_by_month(spark, root).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_approximate_quantiles_within_rank_bound(spark):
    root = support.data_dir("sf0.01")
    d = RetailData(spark, root)
    values = sorted(r.order_revenue for r in
                    reports.sales.order_revenue(d.orders, d.order_items).collect()
                    if r.order_revenue is not None)
    n = len(values)
    for r in reports.approx_order_value_quantiles(spark, root).collect():
        lo = sum(1 for v in values if v < r.value)
        hi = sum(1 for v in values if v <= r.value)
        assert r.value in values
        assert lo <= (r.quantile + 0.01) * n and hi >= (r.quantile - 0.01) * n


def test_delivery_percentiles_within_rank_bound(spark):
    root = support.data_dir("sf0.01")
    rows = RetailData(spark, root).shipments.where("shipped_at IS NOT NULL AND delivered_at IS NOT NULL") \
        .select("carrier", ((F.unix_micros(F.col("delivered_at").cast("timestamp"))
                             - F.unix_micros(F.col("shipped_at").cast("timestamp"))) / 3.6e9).alias("h")) \
        .collect()
    by_carrier = {}
    for r in rows:
        by_carrier.setdefault(r.carrier, []).append(r.h)
    for r in reports.approx_carrier_delivery_percentiles(spark, root).collect():
        hours = sorted(by_carrier[r.carrier])
        n = len(hours)
        for q, v in ((0.5, r.p50_hours), (0.9, r.p90_hours)):
            lo = sum(1 for h in hours if h < v - 1e-9)
            hi = sum(1 for h in hours if h <= v + 1e-9)
            assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n


def test_heavy_hitters_cover_every_one_percent_product(spark):
    root = support.data_dir("sf0.01")
    con = support.duck(root)
    exact = dict(con.execute(
        "SELECT product_id, SUM(quantity) FROM (SELECT DISTINCT * FROM order_items) "
        "WHERE quantity > 0 GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = {r.product_id: r.est_units for r in reports.approx_top_products_by_units(spark, root).collect()}
    for pid, units in exact.items():
        if units >= 0.01 * total:
            assert pid in got
    for pid, est in got.items():
        assert exact[pid] >= 0.009 * total
        assert abs(est - exact[pid]) <= 0.001 * total


def test_validators_find_each_injected_fault(spark):
    from storelens.schemas import ddl_fields

    names = [n for n, _ in ddl_fields(SCHEMAS["customers"])]

    def cust(**kw):
        base = dict(customer_id=kw.get("customer_id", 1), customer_code=f"C{kw.get('customer_id', 1)}",
                    first_name="A", last_name="B", email=f"a{kw.get('customer_id', 1)}@x.test")
        base.update(kw)
        return tuple(base.get(n) for n in names)

    rows = [
        cust(customer_id=1, phone=None, gender=None),
        cust(customer_id=2, phone=None),                     # two NULL phones never conflict
        cust(customer_id=3, email=None),                     # not_null
        cust(customer_id=4, city="A"), cust(customer_id=4, city="B"),   # primary_key
        cust(customer_id=5, phone="555"), cust(customer_id=6, phone="555"),  # unique
        cust(customer_id=7, gender="male"),                  # domain
        cust(customer_id=8), cust(customer_id=8),            # exact repeat: no violation
    ]
    df = spark.createDataFrame(rows, SCHEMAS["customers"])
    got = sorted((r.rule, r.column_name, r.key_value, r.violation_rows)
                 for r in quality.violations("customers", df).collect())
    assert got == [("domain", "gender", "7", 1), ("not_null", "email", "3", 1),
                   ("primary_key", "customer_id", "4", 2), ("unique", "phone", "555", 2)]


def test_range_and_foreign_key_faults(spark):
    items = spark.createDataFrame(
        [(1, 1, 1, 0, D("1.00"), None, None), (1, 2, 1, 1, D("1.00"), None, None),
         (9, 1, 1, 1, D("1.00"), None, None)], SCHEMAS["order_items"])
    rets = spark.createDataFrame(
        [(1, 1, 1, 1, 1, None, dt.datetime(2025, 1, 1), None, "Approved", None),
         (2, 9, 5, 1, 1, None, dt.datetime(2025, 1, 1), None, "Approved", None)],
        SCHEMAS["product_returns"])
    orders = spark.createDataFrame([(1, "O1", 1, dt.datetime(2025, 1, 1), "Paid")], SCHEMAS["shop_orders"])
    prods = spark.createDataFrame([(1,) + (None,) * 18], SCHEMAS["products"])
    refunds = spark.createDataFrame([], SCHEMAS["refunds"])
    got = sorted((r.rule, r.column_name, r.key_value) for r in quality.violations("order_items", items).collect())
    assert got == [("range", "quantity", "1|1")]
    fk = sorted((r.rule, r.column_name, r.key_value) for r in quality.violations(
        "product_returns", rets,
        {"shop_orders": orders, "order_items": items, "products": prods, "refunds": refunds}).collect())
    assert fk == [("foreign_key", "order_id", "2"), ("foreign_key", "order_id,line_number", "2")]


def test_typed_csv_load_keeps_quoted_empty_text(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "categories.csv")
    with open(path, "w") as f:
        f.write('category_id,category_name\n1,""\n2,\n3,Audio\nx,Bad\n')
    rows, rejects = read_csv_typed(spark, path, SCHEMAS["categories"])
    assert sorted((r.category_id, r.category_name) for r in rows.collect()) == \
        [(1, ""), (2, None), (3, "Audio")]
    assert [(r.category_id, r.failed_columns) for r in rejects.collect()] == [("x", "category_id")]
    flags = os.path.join(folder, "flags.csv")
    with open(flags, "w") as f:
        f.write("id,flag\n1,t\n2,false\n")
    typed, _ = read_csv_typed(spark, flags, "id bigint, flag boolean")
    assert sorted((r.id, r.flag) for r in typed.collect()) == [(1, True), (2, False)]


@pytest.mark.parametrize("job", ["product_pareto", "customer_concentration", "customer_rfm",
                                 "top_products_per_category", "monthly_sales_trend"])
def test_plans_stay_in_the_jvm_and_prune_columns(spark, job):
    df = getattr(reports, job)(spark, support.data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ReadSchema" in df._jdf.queryExecution().executedPlan().treeString() or "Scan" in plan


def test_partition_count_changes_nothing(spark):
    root = support.data_dir("sf0.01")
    before = support.rows_of_spark(reports.product_pareto(spark, root))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = support.rows_of_spark(reports.product_pareto(spark, root))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_snapshot_create_replace_truncate(spark):
    from storelens.sources.snapshots import (create_table, current_snapshot, read_snapshot,
                                             truncate_table, write_snapshot)

    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "categories")
    first = create_table(spark, table, SCHEMAS["categories"])
    assert create_table(spark, table, SCHEMAS["categories"]) == first
    rows = spark.createDataFrame([(1, "Audio"), (2, "Wearables")], SCHEMAS["categories"])
    write_snapshot(rows, table)
    assert sorted(r.category_id for r in read_snapshot(spark, table).collect()) == [1, 2]
    truncate_table(spark, table)
    emptied = read_snapshot(spark, table)
    assert emptied.count() == 0 and emptied.columns == ["category_id", "category_name"]
    assert current_snapshot(spark, table) != first


@pytest.mark.parametrize("job", ["product_pareto", "customer_concentration"])
def test_only_bucket_totals_meet_in_one_partition(spark, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = getattr(reports, job)(spark, support.data_dir("sf0.001"))
        lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert single, "the bucket-total window is expected in the plan"
    for i in single:
        # One partition only ever receives per-bucket totals or the partial
        # results of a global (keyless) aggregate, one row per task.
        below = lines[i + 1] + lines[i + 2]
        assert "_bucket" in below or "keys=[]" in lines[i + 1]


def test_text_ranks_equal_binary_sort(spark):
    from storelens.operators.cumulative import rank_text

    words = ["zeta", "Zeta", "alpha", "al", "a", "Blue Fox", "blue", "éclair", "", "b c", "alpha"]
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "brand string")
    got = {r.brand: r["rank"] for r in rank_text(df, "brand").collect()}
    expected = sorted(set(words), key=lambda w: w.encode("utf-8"))
    assert got == {w: i + 1 for i, w in enumerate(expected)}


@pytest.mark.parametrize("columns", [("first_name", "last_name"), ("city",), ("signup_at",), ()])
def test_pruned_customer_pick_equals_the_full_pick(spark, columns):
    d = RetailData(spark, support.data_dir("odd"))
    full = d.customers.select("customer_id", *columns)
    pruned = d.customer_rows(*columns)
    assert support.rows_of_spark(pruned) == support.rows_of_spark(full)
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "opted_in_marketing" not in plan


def test_running_totals_over_extreme_magnitudes(spark):
    values = [D("0.01"), D("-0.01"), D("99999999999999999999.99"), D("-99999999999999999999.99"),
              D("1.00"), D("1.01"), D("0.99"), D("-1.00"), D("0"), D("123456789.12")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(22,2)")
    got = {r.v: r.n_running for r in
           cumulative.running_totals_desc(df, "v", {"n": F.lit(1)}).collect()}
    assert got == {v: sum(1 for x in values if x >= v) for v in values}


def test_pairs_and_counts_of_products_share_one_shuffle_of_the_lines(spark):
    from storelens.operators.baskets import products_bought_together

    # Made-up lines with repeats, lines without an order and lines without a product.
    lines = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (None, 1), (None, 1), (None, 3), (3, None), (4, None), (4, 2)]
    pairs = products_bought_together(spark.createDataFrame(lines, "order_id bigint, product_id bigint"))
    assert sorted(tuple(r) for r in pairs.collect()) == [
        (1, 2, 2, 3, 3, 2 * 4 / 9), (1, 3, 1, 3, 2, 4 / 6), (2, 3, 1, 3, 2, 4 / 6)]
    final = pairs._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("ReusedExchange [order_id#") == 2  # the other side of the pairs, and the counts
