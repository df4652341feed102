"""Cases that once went wrong: huge sums, odd brands, currency marks, a new checkpoint folder.

All rows are made up for the tests.
"""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.operators.cleaning import standardize_types
from storelens.operators.fulfilment import carrier_delivery_days
from storelens.operators.matching import supplier_by_prefix
from storelens.streaming import jobs


def test_delivery_days_beyond_64_bits_of_microseconds(spark):
    start, stop = dt.datetime(1900, 1, 1), dt.datetime(9000, 1, 1)
    rows = spark.range(100).select(
        F.lit("slow").alias("carrier"), F.lit(start).cast("timestamp_ntz").alias("shipped_at"),
        F.lit(stop).cast("timestamp_ntz").alias("delivered_at"))
    assert carrier_delivery_days(rows).first().avg_delivery_days == Decimal((stop - start).days)


def test_backslash_before_an_ordinary_character_of_a_brand(spark):
    products = spark.createDataFrame([("A\\B",), ("A\\%",)], "brand string")
    suppliers = spark.createDataFrame([(1, "ab traders"), (2, "A% goods")], "supplier_id long, supplier_name string")
    assert dict(map(tuple, supplier_by_prefix(products, suppliers).collect())) == {"A\\B": 1, "A\\%": 2}


def test_amounts_with_currency_marks(spark):
    texts = ["Rs. 500", "Rs.500", "Rs. 1,234.50", "-₹12.5", "1,00,000", "none", None]
    rows = spark.createDataFrame([(t,) for t in texts], "amount string")
    got = [r.amount for r in standardize_types(rows, money=("amount",)).collect()]
    assert got == [500, 500, Decimal("1234.50"), Decimal("-12.50"), 100000, None, None]


def test_new_checkpoint_folder_loses_no_rows(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def add(order_id: int, day: int) -> None:
        when = dt.datetime(2024, 1, day)
        spark.createDataFrame([(order_id, f"C{order_id}", 1, when, "Paid")],
                              "order_id long, order_code string, customer_id long, order_datetime timestamp_ntz, "
                              "status string").write.mode("append").parquet(f"{root}/shop_orders.parquet")
        spark.createDataFrame([(order_id, 1, 1, 1, Decimal(5), Decimal(0), Decimal(0))],
                              "order_id long, line_number int, product_id long, quantity int, unit_price decimal(12,2), "
                              "discount_amt decimal(12,2), tax_amt decimal(12,2)").write.mode("append").parquet(
            f"{root}/order_items.parquet")

    for day in (1, 2, 3):
        add(day, day)
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        monkeypatch.setattr(jobs, "checkpoint_dir", lambda _, folder=folder: folder)
        assert [r.day.day for r in jobs.stream_daily_revenue(spark, root).collect()] == list(range(1, day + 1))
