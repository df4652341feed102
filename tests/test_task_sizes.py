"""A large table is dealt over more tasks instead of giving each task more to hold."""

# Every row built in this module is made up for the tests.

import datetime as dt
import re
import tempfile
from decimal import Decimal as D

import pytest

from storelens.functions import rows
from storelens.operators.recommend import recommend_products
from storelens.plans import reports
from storelens.schemas import SCHEMAS
from storelens.streaming import jobs

LINES = 400


@pytest.fixture(scope="module")
def shop(spark):
    """200 orders of two lines each, and no payments, refunds or returns."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    day = dt.datetime(2025, 3, 1, 9, 0)
    tables = {
        "shop_orders": [(k, f"O{k}", k % 7, day, "Paid") for k in range(LINES // 2)],
        "order_items": [(k // 2, k % 2, k % 9, 1, D("2.00"), D("0.00"), D("0.00")) for k in range(LINES)],
        "products": [], "payments": [], "refunds": [], "product_returns": [],
    }
    for name, made in tables.items():
        spark.createDataFrame(made, SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    reports.sales_rollup,
    reports.product_performance,
    reports.category_consistency,
    reports.monthly_category_sales,
    reports.products_bought_together,
    reports.monthly_business_summary,
])
def test_tasks_grow_in_number_with_the_order_lines(spark, shop, monkeypatch, capsys, job):
    monkeypatch.setattr(rows, "TASK_ROWS", 10)
    job(spark, shop).explain()
    dealt = re.findall(r"hashpartitioning\(order_id#\d+L?, (\d+)\), REPARTITION", capsys.readouterr().out)
    assert dealt and {int(n) for n in dealt} == {LINES // 10}


def test_tasks_that_rank_suggestions_grow_in_number_with_the_purchases(spark, shop, monkeypatch, capsys):
    monkeypatch.setattr(rows, "TASK_ROWS", 10)
    orders, lines = (spark.read.parquet(f"{shop}/{t}.parquet") for t in ("shop_orders", "order_items"))
    recommend_products(orders, lines, cutoff="2026-01-01").explain()
    dealt = re.findall(r"hashpartitioning\(customer_id#\d+L?, part#\d+L?, (\d+)\), REPARTITION", capsys.readouterr().out)
    assert dealt and {int(n) for n in dealt} == {LINES // 10}


def test_a_large_batch_lands_in_several_files(spark, shop, monkeypatch):
    monkeypatch.setattr(rows, "TASK_ROWS", 10)
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    jobs.land_batch(spark.read.parquet(f"{shop}/order_items.parquet"), landing, "first")
    landed = spark.read.parquet(landing)
    assert landed.count() == LINES
    assert len(landed.inputFiles()) > LINES // 20
