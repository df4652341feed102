"""Product analyses: returns against sales, and the per-product performance table.

Returns are reduced to one row per order line or per product before they
meet the (much larger) order lines, and lines are reduced to one row per
product before they meet the catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import gross, line_total, pct, ratio_double, zero_if_null
from ..functions.rows import conform, top_n
from .sqltext import LINE_TOTAL, round_ratio, with_tables


def product_return_rate(order_items: DataFrame, products: DataFrame, returns: DataFrame,
                        n: int = 10, fanout: bool = True) -> DataFrame:
    """Per product name: units returned / units sold, the ``n`` highest first.

    Each line is paired with every return of the same (order_id, line_number),
    so a line returned twice counts its quantity twice in the denominator.
    The pairing is computed as a multiplicity per line instead of materialised.
    With ``fanout=False`` every line counts its quantity once.
    """
    per_line = returns.groupBy("order_id", "line_number").agg(
        F.count("*").alias("_k"), F.sum("quantity_returned").alias("_qr"))
    if not fanout:
        per_line = per_line.withColumn("_k", F.lit(1).cast("long"))
    per_product = (
        order_items.select("order_id", "line_number", "product_id", "quantity")
        .join(per_line, ["order_id", "line_number"], "left")
        .groupBy("product_id")
        .agg(F.sum(F.col("quantity") * F.coalesce(F.col("_k"), F.lit(1))).alias("_sold"),
             F.sum("_qr").alias("_returned"))
    )
    by_name = (
        per_product.join(products.select("product_id", "product_name"), "product_id")
        .groupBy("product_name")
        .agg(F.sum("_sold").alias("_sold"), F.sum("_returned").alias("_returned"))
    )
    out = by_name.select(
        "product_name",
        F.when(F.col("_returned").isNotNull(), ratio_double(F.col("_returned"), F.col("_sold")))
        .alias("return_rate"),
    )
    out = top_n(out, n, F.desc_nulls_last("return_rate"), F.asc("product_name"))
    return conform(out, "product_name string, return_rate double")


PRODUCT_RETURN_RATE_SQL = with_tables("oi", "p", "rt") + """
SELECT p.product_name,
       CASE WHEN SUM(oi.quantity) <> 0
            THEN CAST(SUM(rt.quantity_returned) AS DOUBLE) / CAST(SUM(oi.quantity) AS DOUBLE) END
         AS return_rate
FROM oi JOIN p USING (product_id)
LEFT JOIN rt ON rt.order_id = oi.order_id AND rt.line_number = oi.line_number
GROUP BY p.product_name
ORDER BY return_rate DESC NULLS LAST, product_name LIMIT 10
"""


def return_revenue_loss(products: DataFrame, order_items: DataFrame, returns: DataFrame,
                        n: int = 20) -> DataFrame:
    """Sold products with the highest percent of units returned and revenue lost.

    Returns count by product_id (not by line).  Lost revenue uses the
    catalogue price.  Products sharing a name stay apart.
    """
    sold = order_items.groupBy("product_id").agg(F.sum("quantity").alias("qty_sold"))
    returned = returns.groupBy("product_id").agg(F.sum("quantity_returned").alias("_qr"))
    out = (
        sold.join(products.select("product_id", "product_name", "unit_price"), "product_id")
        .join(returned, "product_id", "left")
        .select(
            "product_id", "product_name", "qty_sold",
            F.coalesce(F.col("_qr"), F.lit(0)).alias("qty_returned"),
            "unit_price",
        )
        .select(
            "product_id", "product_name", "qty_sold", "qty_returned",
            pct(F.col("qty_returned"), F.col("qty_sold"), num_scale=0, den_scale=0).alias("return_pct"),
            (F.col("qty_returned") * F.col("unit_price")).alias("approx_revenue_lost"),
        )
    )
    out = top_n(out, n, F.desc_nulls_last("return_pct"), F.asc("product_id"))
    return conform(out, "product_id bigint, product_name string, qty_sold bigint, qty_returned bigint, "
                        "return_pct decimal(10,2), approx_revenue_lost decimal(38,2)")


RETURN_REVENUE_LOSS_SQL = with_tables("oi", "p", "rt", extra="""
s AS (SELECT product_id, SUM(quantity) AS qty_sold FROM oi GROUP BY product_id),
r AS (SELECT product_id, SUM(quantity_returned) AS qr FROM rt GROUP BY product_id),
j AS (SELECT s.product_id, p.product_name, s.qty_sold, COALESCE(r.qr, 0) AS qty_returned, p.unit_price
      FROM s JOIN p USING (product_id) LEFT JOIN r USING (product_id))""") + f"""
SELECT product_id, product_name, CAST(qty_sold AS BIGINT) AS qty_sold,
       CAST(qty_returned AS BIGINT) AS qty_returned,
       {round_ratio('qty_returned', 'qty_sold', num_scale=0, den_scale=0, width=10)} AS return_pct,
       CAST(qty_returned * unit_price AS DECIMAL(38,2)) AS approx_revenue_lost
FROM j ORDER BY return_pct DESC NULLS LAST, product_id LIMIT 20
"""


def product_performance(products: DataFrame, order_items: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per catalogue product: units, gross, revenue, orders and returns.

    Sums are 0 for products never sold or returned; lines of unknown orders
    count.
    """
    # Two levels: (product, order) first, then product.  The distinct order
    # count becomes a plain count and a best-selling product is spread over
    # many (product, order) groups before its final partial aggregate.
    per_order = order_items.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("_units"),
        F.sum(gross()).alias("_gross"),
        F.sum(line_total()).alias("_revenue"),
    )
    sold = per_order.groupBy("product_id").agg(
        F.sum("_units").alias("units_sold"),
        F.sum("_gross").alias("gross_sales"),
        F.sum("_revenue").alias("revenue"),
        F.count("*").alias("num_orders"),
    )
    returned = returns.groupBy("product_id").agg(F.sum("quantity_returned").alias("units_returned"))
    units_sold = F.coalesce(F.col("units_sold"), F.lit(0))
    units_returned = F.coalesce(F.col("units_returned"), F.lit(0))
    out = (
        products.select("product_id", "product_name", "category")
        .join(sold, "product_id", "left")
        .join(returned, "product_id", "left")
        .select(
            "product_id", "product_name", "category",
            units_sold.alias("units_sold"),
            zero_if_null(F.col("gross_sales")).alias("gross_sales"),
            zero_if_null(F.col("revenue")).alias("revenue"),
            F.coalesce(F.col("num_orders"), F.lit(0)).alias("num_orders"),
            units_returned.alias("units_returned"),
            pct(units_returned, units_sold, num_scale=0, den_scale=0).alias("return_pct"),
        )
    )
    return conform(out, "product_id bigint, product_name string, category string, units_sold bigint, "
                        "gross_sales decimal(38,2), revenue decimal(38,2), num_orders bigint, "
                        "units_returned bigint, return_pct decimal(10,2)")


PRODUCT_PERFORMANCE_SQL = with_tables("oi", "p", "rt", extra=f"""
s AS (SELECT product_id, SUM(quantity) AS units_sold, SUM(oi.quantity * oi.unit_price) AS gross_sales,
             SUM({LINE_TOTAL}) AS revenue, COUNT(DISTINCT order_id) AS num_orders
      FROM oi GROUP BY product_id),
r AS (SELECT product_id, SUM(quantity_returned) AS units_returned FROM rt GROUP BY product_id),
j AS (SELECT p.product_id, p.product_name, p.category, COALESCE(s.units_sold, 0) AS units_sold,
             COALESCE(s.gross_sales, 0) AS gross_sales, COALESCE(s.revenue, 0) AS revenue,
             COALESCE(s.num_orders, 0) AS num_orders, COALESCE(r.units_returned, 0) AS units_returned
      FROM p LEFT JOIN s USING (product_id) LEFT JOIN r USING (product_id))""") + f"""
SELECT product_id, product_name, category, CAST(units_sold AS BIGINT) AS units_sold,
       CAST(gross_sales AS DECIMAL(38,2)) AS gross_sales, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CAST(num_orders AS BIGINT) AS num_orders, CAST(units_returned AS BIGINT) AS units_returned,
       {round_ratio('units_returned', 'units_sold', num_scale=0, den_scale=0, width=10)} AS return_pct
FROM j ORDER BY product_id
"""
