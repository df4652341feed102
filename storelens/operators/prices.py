"""What a product cost when: price periods from its sales, and the price that held at a sale.

Promotions undercut the price for single orders, so the price of a month is the
highest one paid in it.  Neighbouring months with one price form a period.
Everything after the first aggregation works on one row per product and month, so
a best-selling product is no heavier than others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.money import pct
from ..functions.rows import conform
from .sqltext import round_ratio, with_tables


def priced_lines(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines per product, month and price paid: product_id, month, unit_price, num_lines, units."""
    months = orders.select("order_id", month_start("order_datetime").alias("month"))
    return order_items.join(months, "order_id").groupBy("product_id", "month", "unit_price").agg(
        F.count("*").alias("num_lines"), F.sum("quantity").alias("units"))


def price_history(priced: DataFrame) -> DataFrame:
    """Periods of one price per product: valid_from, and valid_to, the first day of the next (NULL: still valid)."""
    months = priced.groupBy("product_id", "month").agg(F.max("unit_price").alias("price"), F.sum("num_lines").alias("num_lines"))
    by_month = Window.partitionBy("product_id").orderBy("month")
    changed = (~F.col("price").eqNullSafe(F.lag("price").over(by_month))).cast("int")
    periods = (months.withColumn("changed", changed).withColumn("period", F.sum("changed").over(by_month))
               .groupBy("product_id", "period").agg(F.first("price").alias("unit_price"), F.min("month").alias("valid_from"),
                                                    F.sum("num_lines").alias("num_lines")))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return conform(periods.withColumn("valid_to", following),
                   "product_id bigint, unit_price decimal(12,2), valid_from date, valid_to date, num_lines bigint")


PRODUCT_PRICE_HISTORY_SQL = with_tables("oi", "o", extra="""
m AS (SELECT product_id, CAST(date_trunc('month', order_datetime) AS DATE) AS month, MAX(unit_price) AS price, COUNT(*) AS n
      FROM oi JOIN o USING (order_id) GROUP BY 1, 2),
starts AS (SELECT product_id, month, price FROM m
           WHERE price IS DISTINCT FROM (SELECT arg_max(e.price, e.month) FROM m e WHERE e.product_id = m.product_id AND e.month < m.month)),
ends AS (SELECT *, (SELECT MIN(month) FROM starts l WHERE l.product_id = s.product_id AND l.month > s.month) AS valid_to FROM starts s)""") + """
SELECT product_id, price AS unit_price, month AS valid_from, valid_to,
       (SELECT SUM(n) FROM m WHERE m.product_id = ends.product_id AND m.month >= ends.month
                               AND (ends.valid_to IS NULL OR m.month < ends.valid_to)) AS num_lines
FROM ends
"""


def with_valid_price(priced: DataFrame, history: DataFrame) -> DataFrame:
    """Add valid_price, the price that held in each row's month.

    Periods are spelled out by month up to the last sale, so the match is an
    equality on product and month instead of a search through ranges.
    """
    last = F.coalesce(F.add_months("valid_to", -1), F.greatest("valid_from", F.col("last_month")))
    sold = priced.groupBy("product_id").agg(F.max("month").alias("last_month"))
    monthly = history.join(sold, "product_id").select(
        "product_id", F.col("unit_price").alias("valid_price"),
        F.explode(F.sequence("valid_from", last, F.expr("interval 1 month"))).alias("month"))
    return priced.join(monthly, ["product_id", "month"])


def promotion_depth(priced: DataFrame) -> DataFrame:
    """Per month: lines sold, lines below the price that held, and what these promotions gave away.

    ``given_away_pct`` is the share of the goods' value at valid prices.
    """
    below = F.col("unit_price") < F.col("valid_price")
    value = F.col("units") * F.col("valid_price")
    out = with_valid_price(priced, price_history(priced)).groupBy("month").agg(
        F.sum("num_lines").alias("num_lines"), F.coalesce(F.sum(F.when(below, F.col("num_lines"))), F.lit(0)).alias("promoted_lines"),
        F.sum(value - F.col("units") * F.col("unit_price")).alias("given_away"), F.sum(value).alias("value"))
    return conform(out.withColumn("given_away_pct", pct(F.col("given_away"), F.col("value"))).orderBy("month"),
                   "month date, num_lines bigint, promoted_lines bigint, given_away decimal(38,2), given_away_pct decimal(10,2)")


PROMOTION_DEPTH_SQL = with_tables("oi", "o", extra="""
s AS (SELECT product_id, CAST(date_trunc('month', order_datetime) AS DATE) AS month, unit_price, quantity,
             MAX(unit_price) OVER (PARTITION BY product_id, date_trunc('month', order_datetime)) AS price
      FROM oi JOIN o USING (order_id))""") + f"""
SELECT month, COUNT(*) AS num_lines, COUNT(*) FILTER (WHERE unit_price < price) AS promoted_lines,
       SUM(quantity * (price - unit_price)) AS given_away,
       {round_ratio('SUM(quantity * (price - unit_price))', 'SUM(quantity * price)', width=10)} AS given_away_pct
FROM s GROUP BY month
"""
