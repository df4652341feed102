"""Distinct buyers of any period from one small summary per day.

A summary is a HyperLogLog sketch of the day's customers.  Sketches merge
without loss, so a customer who buys on several days counts once in their union,
and no period ever needs the orders again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rows import conform

#: Logarithm of a sketch's registers: about 0.8% standard error in at most some 16 KB.
REGISTERS = 14


def daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Per calendar day with an order: day, num_orders and buyers, the sketch of its customers.

    ``orders`` comes without repeated rows.
    """
    return orders.groupBy(F.to_date("order_datetime").alias("day")).agg(
        F.count("*").alias("num_orders"), F.hll_sketch_agg("customer_id", REGISTERS).alias("buyers"))


def buyers_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated number of different customers who bought from ``first`` to ``last``, both included: active_buyers."""
    return sketches.where(F.col("day").between(first, last)).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).alias("active_buyers"))


def rolling_active_buyers(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Per day of the sketches: its orders, and the different customers of the ``days`` days that end with it."""
    later = F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day")
    united = sketches.select(later, "buyers").groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_buyers"))
    return conform(sketches.select("day", "num_orders").join(united, "day").orderBy("day"),
                   "day date, num_orders bigint, active_buyers bigint")


# Exact statement of the same counts; estimates must lie within 5% of them.
ROLLING_ACTIVE_BUYERS_EXACT_SQL = """
WITH days AS (SELECT CAST(order_datetime AS DATE) AS day, COUNT(DISTINCT order_id) AS num_orders FROM shop_orders GROUP BY 1)
SELECT d.day, d.num_orders, COUNT(DISTINCT o.customer_id) AS active_buyers
FROM days d JOIN (SELECT DISTINCT CAST(order_datetime AS DATE) AS day, customer_id FROM shop_orders) o
  ON o.day BETWEEN d.day - 29 AND d.day
GROUP BY 1, 2 ORDER BY 1
"""
