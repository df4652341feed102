"""How long buyers stay active: a Kaplan-Meier estimate.

Buyers who still order have not left yet, so how long they stay is unknown; they
count as at risk up to their latest order and are then left out.  Buyers are
counted per span first, which leaves one row per month of age, however many
buyers there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, midnight
from ..functions.rows import conform


def _months(moment: str) -> Column:
    """Number of the calendar month, counted through the years."""
    return F.year(moment) * 12 + F.month(moment)


def customer_survival(orders: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Share of buyers still active a number of months after their first order.

    A buyer has left if they placed no order in the ``days`` days before
    ``as_of`` or later.  Their span runs from the month of the first order to that
    of the last.  Repeated rows of ``orders`` change nothing.
    """
    gone = F.col("last") < midnight(as_date(as_of) - dt.timedelta(days=days))
    buyers = orders.groupBy("customer_id").agg(F.min("order_datetime").alias("first"), F.max("order_datetime").alias("last"))
    spans = buyers.groupBy((_months("last") - _months("first")).alias("months")).agg(
        F.count_if(gone).alias("num_left"), F.count_if(~gone).alias("num_active"))
    every = spans.agg(F.max("months").alias("longest")).where("longest is not null").select(
        F.explode(F.sequence(F.lit(0), "longest")).alias("months"))
    table = every.join(spans, "months", "left").na.fill(0)
    # One row per month of age, so these windows stay short.
    onward = Window.orderBy("months").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.orderBy("months").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = table.withColumn("at_risk", F.sum(F.col("num_left") + F.col("num_active")).over(onward))
    staying = 1 - F.col("num_left") / F.col("at_risk")
    return conform(at_risk.withColumn("survival", F.product(staying).over(so_far)).orderBy("months"),
                   "months int, at_risk bigint, num_left bigint, num_active bigint, survival double")


CUSTOMER_SURVIVAL_SQL = """
WITH buyers AS (
  SELECT customer_id, date_diff('month', MIN(order_datetime), MAX(order_datetime)) AS months,
         MAX(order_datetime) < DATE '2026-01-01' - INTERVAL 30 DAY AS gone
  FROM shop_orders GROUP BY customer_id),
ages AS (SELECT unnest(range(0, (SELECT MAX(months) FROM buyers) + 1)) AS months),
counts AS (
  SELECT a.months, (SELECT COUNT(*) FROM buyers b WHERE b.months >= a.months) AS at_risk,
         (SELECT COUNT(*) FROM buyers b WHERE b.months = a.months AND gone) AS num_left,
         (SELECT COUNT(*) FROM buyers b WHERE b.months = a.months AND NOT gone) AS num_active
  FROM ages a)
SELECT c.*, (SELECT product(1 - num_left / at_risk) FROM counts e WHERE e.months <= c.months) AS survival FROM counts c
"""
