"""Sales with subtotals by year, month, category and brand.

Units and revenue add up from level to level, but an order with two brands
counts once in its category.  Each order's rows therefore carry marks: one for
the first of the order, one for the first of each category in it.  Marks add up
like money, so the lines are aggregated once and all subtotals come from the
short table of brands per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import line_total
from ..functions.rows import conform
from .sqltext import LINE_TOTAL, with_tables

LEVELS = ["year", "month", "category", "brand"]


def sales_rollup(order_items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Units, distinct orders and revenue at five levels, from everything (0) to brands per month and category (4).

    Columns that a level does not group by are NULL, and so are category and
    brand of products missing from the catalogue; ``level`` tells the two apart.
    The inputs come without repeated rows.
    """
    labels = products.select("product_id", "category", "brand")
    per_order = (order_items.join(labels, "product_id", "left").groupBy("order_id", "category", "brand")
                 .agg(F.sum("quantity").alias("units"), F.sum(line_total()).alias("revenue"))
                 .join(orders.select("order_id", F.year("order_datetime").alias("year"), F.month("order_datetime").alias("month")), "order_id"))
    first_of_order = F.row_number().over(Window.partitionBy("order_id").orderBy("category", "brand")) == 1
    first_of_category = F.row_number().over(Window.partitionBy("order_id", "category").orderBy("brand")) == 1
    monthly = per_order.withColumns({"starts": first_of_order, "starts_category": first_of_category}).groupBy(*LEVELS).agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.count("*").alias("with_brand"),
        F.count_if("starts_category").alias("with_category"), F.count_if("starts").alias("all_orders"))
    level = len(LEVELS) - F.bit_count(F.grouping_id())
    return conform(
        monthly.rollup(*LEVELS).agg(
            level.alias("level"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue"),
            F.sum("with_brand").alias("with_brand"), F.sum("with_category").alias("with_category"),
            F.sum("all_orders").alias("all_orders"))
        .where(F.col("all_orders").isNotNull())  # without any line there is no total either
        .withColumn("num_orders", F.when(F.col("level") == 4, F.col("with_brand")).when(F.col("level") == 3, F.col("with_category"))
                    .otherwise(F.col("all_orders"))),
        "level int, year int, month int, category string, brand string, units bigint, num_orders bigint, revenue decimal(38,2)")


SALES_ROLLUP_SQL = with_tables("oi", "o", "p") + f"""
SELECT 4 - bit_count(GROUPING(year, month, category, brand)) AS level, year, month, category, brand,
       SUM(quantity) AS units, COUNT(DISTINCT order_id) AS num_orders, SUM(total) AS revenue
FROM (SELECT year(order_datetime) AS year, month(order_datetime) AS month, category, brand, quantity, order_id, {LINE_TOTAL} AS total
      FROM oi JOIN o USING (order_id) LEFT JOIN p USING (product_id))
GROUP BY ROLLUP (year, month, category, brand)
"""
