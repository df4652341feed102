"""Lookups over single tables: previews, filters, distinct values, top-n.

Filters compare text exactly (case and spaces matter), as stored.  They are
plain ``where`` clauses, so Catalyst pushes them into the Parquet scan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import round_ratio
from ..functions.rows import conform, top_n
from .sqltext import round_ratio as sql_ratio
from .sqltext import with_tables


def preview_table(table: DataFrame, key: tuple[str, ...], n: int | None = 10) -> DataFrame:
    """The first ``n`` rows by key, all columns (every row when ``n`` is None)."""
    return top_n(table, n, *[F.asc(k) for k in key])


PREVIEW_TABLE_SQL = with_tables("o") + """
SELECT * FROM o ORDER BY order_id LIMIT 10
"""


def customers_in_city(customers: DataFrame, city: str = "Pune") -> DataFrame:
    """Customers whose city equals ``city`` exactly."""
    out = customers.where(F.col("city") == F.lit(city))
    return conform(out, "customer_id bigint, first_name string, last_name string, city string")


CUSTOMERS_IN_CITY_SQL = with_tables("c") + """
SELECT customer_id, first_name, last_name, city FROM c WHERE city = 'Pune' ORDER BY customer_id
"""


def products_above_price(products: DataFrame, category: str = "Computers",
                         price: int | str = 50000) -> DataFrame:
    """Products of ``category`` priced strictly above ``price``."""
    out = products.where(
        (F.col("category") == F.lit(category)) & (F.col("unit_price") > F.lit(Decimal(str(price))))
    )
    return conform(out, "product_id bigint, product_name string, brand string, unit_price decimal(12,2)")


PRODUCTS_ABOVE_PRICE_SQL = with_tables("p") + """
SELECT product_id, product_name, brand, unit_price FROM p
WHERE category = 'Computers' AND unit_price > 50000 ORDER BY product_id
"""


def recent_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest orders, ties by smaller order_id."""
    out = top_n(orders, n, F.desc("order_datetime"), F.asc("order_id"))
    return conform(out, "order_id bigint, order_code string, order_datetime timestamp_ntz, status string")


RECENT_ORDERS_SQL = with_tables("o") + """
SELECT order_id, order_code, order_datetime, status FROM o
ORDER BY order_datetime DESC, order_id LIMIT 10
"""


def orders_with_status(orders: DataFrame, status: str = "Cancelled") -> DataFrame:
    """Orders whose status equals ``status`` exactly."""
    out = orders.where(F.col("status") == F.lit(status))
    return conform(out, "order_id bigint, order_code string, customer_id bigint, "
                        "order_datetime timestamp_ntz")


ORDERS_WITH_STATUS_SQL = with_tables("o") + """
SELECT order_id, order_code, customer_id, order_datetime FROM o WHERE status = 'Cancelled'
ORDER BY order_id
"""


def distinct_cities(customers: DataFrame) -> DataFrame:
    """Distinct city text over all customer rows, ascending, NULL last."""
    out = customers.select("city").distinct().orderBy(F.asc_nulls_last("city"))
    return conform(out, "city string")


DISTINCT_CITIES_SQL = """
SELECT DISTINCT city FROM customers ORDER BY city NULLS LAST
"""


def priciest_products(products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most expensive products, NULL prices last, ties by product_id."""
    out = top_n(products, n, F.desc_nulls_last("unit_price"), F.asc("product_id"))
    return conform(out, "product_id bigint, product_name string, category string, brand string, "
                        "unit_price decimal(12,2)")


PRICIEST_PRODUCTS_SQL = with_tables("p") + """
SELECT product_id, product_name, category, brand, unit_price FROM p
ORDER BY unit_price DESC NULLS LAST, product_id LIMIT 10
"""


def never_ordered_products(products: DataFrame, order_items: DataFrame) -> DataFrame:
    """Products whose id appears on no order line at all (an anti-join)."""
    # Distinct ids first: the anti-join then meets one row per ordered product.
    ordered = order_items.select("product_id").distinct()
    out = products.join(ordered, "product_id", "left_anti")
    return conform(out, "product_id bigint, product_name string, category string, brand string")


NEVER_ORDERED_PRODUCTS_SQL = with_tables("p") + """
SELECT product_id, product_name, category, brand FROM p
WHERE product_id NOT IN (SELECT product_id FROM order_items WHERE product_id IS NOT NULL)
ORDER BY product_id
"""


def avg_price_by_category(products: DataFrame) -> DataFrame:
    """Exact mean catalogue price per category label, rounded half up to cents."""
    out = products.groupBy("category").agg(
        round_ratio(F.sum("unit_price"), F.count("unit_price"), den_scale=0,
                    dtype="decimal(16,2)").alias("avg_price")
    ).orderBy(F.desc_nulls_last("avg_price"), "category")
    return conform(out, "category string, avg_price decimal(16,2)")


AVG_PRICE_BY_CATEGORY_SQL = with_tables("p") + f"""
SELECT category,
       {sql_ratio('SUM(unit_price)', 'COUNT(unit_price)', factor=1, den_scale=0, width=16)} AS avg_price
FROM p GROUP BY category ORDER BY avg_price DESC NULLS LAST
"""
