"""Approximate answers for very large inputs.

* distinct buyers per month: HyperLogLog++ (``approx_count_distinct``) with
  a 1% relative standard deviation: each task keeps a fixed-size sketch per
  month, so a month with billions of orders shuffles only sketches, and
  repeated rows cannot change a distinct count, so no deduplication pass
  is needed;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) with
  accuracy 10 000, i.e. a rank error of at most 0.01% of the count;
* heavy hitters: units per product are summed with a partial aggregate
  (one row per product per task); a product is reported when its units
  reach the share threshold of the total.  The sums are exact, which is
  within any allowed error.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.money import line_total
from ..functions.rows import conform

QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per order month."""
    out = orders.groupBy(month_start("order_datetime").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("buyers")
    ).orderBy("month")
    return conform(out, "month date, buyers bigint")


# Exact statement of the same counts; estimates must lie within 5% of them.
APPROX_DISTINCT_BUYERS_BY_MONTH_EXACT_SQL = """
SELECT CAST(date_trunc('month', order_datetime) AS DATE) AS month, COUNT(DISTINCT customer_id) AS buyers
FROM shop_orders GROUP BY 1 ORDER BY 1
"""


def approx_order_value_quantiles(orders: DataFrame, order_items: DataFrame,
                                 quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of order revenue over orders with a non-NULL revenue."""
    per_order = order_items.groupBy("order_id").agg(F.sum(line_total()).alias("rev"))
    revenue = per_order.join(orders.select("order_id"), "order_id").where(F.col("rev").isNotNull())
    qs = F.array(*[F.lit(q) for q in quantiles])
    summary = revenue.agg(
        F.percentile_approx(F.col("rev").cast("decimal(38,2)"), list(quantiles),
                            QUANTILE_ACCURACY).alias("_v"))
    out = summary.select(F.arrays_zip(qs.alias("quantile"), F.col("_v").alias("value")).alias("_z")) \
        .select(F.explode("_z").alias("_p")).select(
            F.col("_p.quantile").alias("quantile"), F.col("_p.value").alias("value")) \
        .where(F.col("value").isNotNull()).orderBy("quantile")
    return conform(out, "quantile double, value decimal(38,2)")


def approx_carrier_delivery_percentiles(shipments: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of delivery hours per carrier."""
    done = shipments.where(F.col("shipped_at").isNotNull() & F.col("delivered_at").isNotNull())
    hours = F.timestamp_diff("MICROSECOND", F.col("shipped_at"), F.col("delivered_at")) / F.lit(3.6e9)
    out = done.groupBy("carrier").agg(
        F.percentile_approx(hours, [0.5, 0.9], QUANTILE_ACCURACY).alias("_p")
    ).select("carrier", F.col("_p")[0].alias("p50_hours"), F.col("_p")[1].alias("p90_hours")) \
        .orderBy(F.asc_nulls_last("carrier"))
    return conform(out, "carrier string, p50_hours double, p90_hours double")


def approx_top_products_by_units(order_items: DataFrame, share: float | str = "0.01") -> DataFrame:
    """Products whose units (over lines with quantity above 0) reach ``share`` of all units."""
    sold = order_items.where(F.col("quantity") > 0)
    per_product = sold.groupBy("product_id").agg(F.sum("quantity").alias("est_units"))
    total = sold.agg(F.sum("quantity").alias("_u"))
    out = per_product.crossJoin(F.broadcast(total)).where(
        F.col("est_units") >= F.col("_u") * F.lit(Decimal(str(share)))
    ).orderBy(F.desc("est_units"), "product_id")
    return conform(out, "product_id bigint, est_units bigint")
