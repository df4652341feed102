"""Single-rule checks, table maintenance steps and type standardisation."""

# Every row built in this module is made up for the tests.

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from storelens.operators import cleaning, quality
from storelens.schemas import Range
from storelens.sources.snapshots import add_columns, columns_present, drop_columns, write_snapshot


def test_single_rule_checks(spark):
    # Made-up customer rows for the test.
    rows = spark.createDataFrame(
        [(1, "a@x.test", "555", "Male"), (2, None, "555", "male"), (2, "b@x.test", None, None),
         (None, "c@x.test", None, "Other")],
        "customer_id bigint, email string, phone string, gender string")
    assert [(r.customer_id, r.column_name) for r in
            quality.check_not_null(rows, ["email"], ["customer_id"]).collect()] == [(2, "email")]
    pk = sorted((r.customer_id, r.row_count) for r in quality.check_primary_key(rows, ["customer_id"]).collect()
                if r.customer_id is not None)
    assert pk == [(2, 2)]
    assert [(r.value, r.row_count) for r in quality.check_unique(rows, "phone", ["customer_id"]).collect()] == \
        [("555", 2)]
    assert [r.gender for r in quality.check_domain(rows, "gender", ("Male", "Female", "Other")).collect()] == \
        ["male"]
    items = spark.createDataFrame([(1, 0), (2, 3), (3, None)], "order_id bigint, quantity int")
    assert [r.order_id for r in quality.check_range(items, Range("quantity", low=0, low_exclusive=True))
            .collect()] == [1]
    parents = spark.createDataFrame([(2,)], "order_id bigint")
    assert sorted(r.order_id for r in quality.check_foreign_key(items, parents, ["order_id"]).collect()) == [1, 3]


def test_add_drop_and_list_columns(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "products")
    base = spark.createDataFrame([(1, "Cable")], "product_id bigint, product_name string")
    linked = add_columns(base, {"category_id": "bigint", "supplier_id": "bigint"})
    assert linked.columns == ["product_id", "product_name", "category_id", "supplier_id"]
    write_snapshot(linked, table)
    assert [r.column_name for r in columns_present(spark, table, ["supplier_id", "brand"]).collect()] == \
        ["supplier_id"]
    migrated = drop_columns(linked, ["category_id", "supplier_id", "not_there"])
    write_snapshot(migrated, table)
    assert columns_present(spark, table, ["category_id", "supplier_id"]).count() == 0


def test_standardize_types(spark):
    df = spark.createDataFrame([("2025-01-02 10:00:00", "INR 1,234.50"), ("not a date", "abc"), (None, None)],
                               "at string, price string")
    got = [(r.at, r.price) for r in cleaning.standardize_types(df, timestamps=("at",), money=("price",)).collect()]
    assert got == [(dt.datetime(2025, 1, 2, 10, 0), D("1234.50")), (None, None), (None, None)]


def test_clean_nulls_and_deduplicate(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(1, "a", None), (1, "b", 5), (2, None, 1)], "k bigint, v string, n int")
    cleaned = cleaning.clean_nulls(df, required=["v"], fills={"n": 0})
    assert sorted((r.k, r.v, r.n) for r in cleaned.collect()) == [(1, "a", 0), (1, "b", 5)]
    one = cleaning.deduplicate(df, ["k"], order=[F.col("n")])
    assert sorted((r.k, r.v) for r in one.collect()) == [(1, "b"), (2, None)]


def test_views_and_command_line_lookup(spark):
    import pytest

    import support
    from storelens.__main__ import find_job
    from storelens.plans import reports
    from storelens.sources.tables import register_views

    register_views(spark, support.data_dir("sf0.001"))
    n = spark.sql("SELECT COUNT(DISTINCT order_id) AS n FROM shop_orders").collect()[0].n
    assert n > 0
    assert find_job("customer_rfm") is reports.customer_rfm
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_reload_returns_accepts_the_nine_column_form(spark):
    import support
    from storelens.plans import ingest
    from storelens.schemas import RETURNS_NARROW, SCHEMAS

    src = support.data_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for parent in ("shop_orders", "order_items", "products", "refunds"):
        spark.read.parquet(f"{src}/{parent}.parquet").write.parquet(f"{root}/{parent}.parquet")
    narrow = [n for n in spark.read.parquet(f"{src}/product_returns.parquet").columns if n != "refund_id"]
    spark.read.parquet(f"{src}/product_returns.parquet").select(*narrow).write.parquet(
        f"{root}/product_returns.parquet")
    assert len(RETURNS_NARROW.split(", ")) == 9
    out = ingest.reload_returns(spark, root)
    assert out.columns == [c.split(" ")[0] for c in SCHEMAS["product_returns"].split(", ")]
    assert out.count() > 0 and out.where("refund_id IS NOT NULL").count() == 0


def test_link_helpers(spark):
    from storelens.operators import matching

    df = spark.createDataFrame([(1, " Acme ", "x\t"), (2, None, "y")], "product_id bigint, brand string, tag string")
    trimmed = matching.trim_names(df, ["brand", "tag"]).collect()
    assert [(r.brand, r.tag) for r in trimmed] == [("Acme", "x\t"), (None, "y")]
    cleared = matching.reset_links(df)
    assert cleared.where("category_id IS NULL AND supplier_id IS NULL").count() == 2
    mapped = spark.createDataFrame([(1, 5), (2, None), (3, None)], "product_id bigint, supplier_id bigint")
    assert matching.count_unmapped(mapped).collect()[0].remaining_nulls == 2


def test_strict_load_fails_and_keeps_the_previous_table(spark):
    import datetime as dt

    import pytest

    from storelens.operators.quality import ConstraintViolation
    from storelens.plans import ingest
    from storelens.schemas import SCHEMAS
    from storelens.sources.snapshots import dataset_dir, read_snapshot

    t = dt.datetime(2025, 1, 1)
    good = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, "O1", 1, t, "Paid")], SCHEMAS["shop_orders"]).write.parquet(
        f"{good}/shop_orders.parquet")
    assert [r.order_id for r in ingest.ingest(spark, good, "shop_orders", strict=True).collect()] == [1]

    bad = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([(1, "O1", 1, t, "Paid"), (2, "O2", 1, t, "paid")],
                          SCHEMAS["shop_orders"]).write.parquet(f"{bad}/shop_orders.parquet")
    with pytest.raises(ConstraintViolation):
        ingest.ingest(spark, bad, "shop_orders", strict=True)
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, f"{dataset_dir(spark, bad)}/shop_orders")
    quarantined = read_snapshot(spark, f"{dataset_dir(spark, bad)}/shop_orders_quarantine").collect()
    assert [(r.order_id, r.rule, r.column_name) for r in quarantined] == [(2, "domain", "status")]


def test_command_line_saves_a_result(spark):
    import support
    from storelens.__main__ import main

    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "top")
    main(["top_products_by_sales", support.data_dir("sf0.001"), "--save", out])
    saved = spark.read.parquet(out)
    assert saved.columns == ["product_name", "total_sales"] and saved.count() == 5
