"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rows import conform, spread_by


def products_bought_together(order_items: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with counts and lift.

    ``lift`` is how much more often the two meet than two independent products
    would: orders_together x all orders / (orders_a x orders_b).  Repeated rows
    and several lines of one product count once.  Both sides of the pairing
    use one shuffle by order, and pairs are counted before they are shuffled,
    so a best-selling product does not gather in one task.
    """
    baskets = spread_by(order_items.select("order_id", "product_id"), "order_id").distinct()
    # Pairs and counts per product read the same rows, so that one shuffle serves both.
    named = baskets.where("order_id is not null and product_id is not null")
    pairs = (
        named.select("order_id", F.col("product_id").alias("product_a"))
        .join(named.select("order_id", F.col("product_id").alias("product_b")), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    )
    # Lines without an order count as one order of their products.
    counted = named.unionByName(baskets.where("order_id is null and product_id is not null"))
    per_product = counted.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = baskets.agg(F.countDistinct("order_id").alias("_all"))  # one row
    out = (
        pairs
        .join(per_product.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(per_product.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .crossJoin(F.broadcast(total))
        .withColumn("lift", F.col("orders_together").cast("double") * F.col("_all")
                    / (F.col("orders_a").cast("double") * F.col("orders_b")))
    )
    return conform(out, "product_a bigint, product_b bigint, orders_together bigint, orders_a bigint, "
                        "orders_b bigint, lift double")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items),
     n AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY product_id),
     p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together
           FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, na.orders AS orders_a, nb.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM b)
         / (CAST(na.orders AS DOUBLE) * nb.orders) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
