"""Fulfilment analyses: shipments, deliveries, returns against refunds, funnels.

Child tables (payments, shipments, returns, refunds) are reduced to one row
per order_id before they are attached to orders.  All such frames are hash
partitioned on order_id, so chains of left joins reuse one partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import month_start
from ..functions.money import line_total, round_ratio, zero_if_null
from ..functions.rows import conform
from .sqltext import LINE_TOTAL, with_tables
from .sqltext import round_ratio as sql_ratio

_MICROS_PER_DAY = 86_400_000_000


def orders_with_shipments(shipments: DataFrame) -> DataFrame:
    """Number of distinct orders with at least one shipment row."""
    out = shipments.agg(F.countDistinct("order_id").alias("orders_with_shipments"))
    return conform(out, "orders_with_shipments bigint")


ORDERS_WITH_SHIPMENTS_SQL = """
SELECT COUNT(DISTINCT order_id) AS orders_with_shipments FROM shipments
"""


def carrier_delivery_days(shipments: DataFrame) -> DataFrame:
    """Mean days from shipping to delivery per carrier, rounded half up to 2 places.

    The mean is the exact ratio of summed microseconds to count x one day.
    """
    done = shipments.where(F.col("shipped_at").isNotNull() & F.col("delivered_at").isNotNull())
    micros = F.timestamp_diff("MICROSECOND", F.col("shipped_at"), F.col("delivered_at"))
    out = done.groupBy("carrier").agg(F.sum(micros.cast("decimal(20,0)")).alias("_us"),
                                      F.count("*").cast("decimal(18,0)").alias("_n")).select(
        "carrier",
        round_ratio(F.col("_us"), F.col("_n") * F.lit(_MICROS_PER_DAY), num_scale=0, den_scale=0)
        .alias("avg_delivery_days"),
    ).orderBy(F.asc_nulls_last("carrier"))
    return conform(out, "carrier string, avg_delivery_days decimal(10,2)")


CARRIER_DELIVERY_DAYS_SQL = with_tables("sh") + f"""
SELECT carrier,
       {sql_ratio("SUM(epoch_us(delivered_at) - epoch_us(shipped_at))",
                  f"COUNT(*) * {_MICROS_PER_DAY}", factor=1, num_scale=0, den_scale=0, width=10)}
         AS avg_delivery_days
FROM sh WHERE shipped_at IS NOT NULL AND delivered_at IS NOT NULL
GROUP BY carrier ORDER BY carrier
"""


def return_refund_reconciliation(returns: DataFrame, refunds: DataFrame,
                                 order_items: DataFrame) -> DataFrame:
    """Check each return against its order line and refund.

    issue is the first that applies: line_missing, over_return,
    refund_missing, unexpected_refund, amount_mismatch, else ok.
    """
    lines = order_items.select("order_id", "line_number", F.col("quantity").alias("_line_qty"),
                               F.col("unit_price").alias("_line_price"), F.lit(True).alias("_has_line"))
    refs = refunds.select("refund_id", "refund_amount", F.lit(True).alias("_has_refund"), F.lit(0).alias("_spread"))
    # Returns without a refund match nothing; their own ids spread them, or all would meet in one task.
    spread = F.when(F.col("refund_id").isNull(), F.hash("return_id")).otherwise(0)
    joined = (
        returns.select("return_id", "order_id", "line_number", "quantity_returned", "status", "refund_id", spread.alias("_spread"))
        .join(lines, ["order_id", "line_number"], "left")
        .join(refs, ["refund_id", "_spread"], "left")
    )
    has_line = F.coalesce(F.col("_has_line"), F.lit(False))
    has_refund = F.coalesce(F.col("_has_refund"), F.lit(False))
    expected = F.col("quantity_returned") * F.col("_line_price")
    issue = (
        F.when(~has_line, "line_missing")
        .when(F.col("quantity_returned") > F.col("_line_qty"), "over_return")
        .when((F.col("status") == "Refunded") & ~has_refund, "refund_missing")
        .when(has_refund & ~F.coalesce(F.col("status") == "Refunded", F.lit(False)), "unexpected_refund")
        .when(has_refund & ~F.col("refund_amount").eqNullSafe(expected), "amount_mismatch")
        .otherwise("ok")
    )
    out = joined.select(
        "return_id", "status", "refund_id", "refund_amount",
        expected.alias("expected_amount"), issue.alias("issue"),
    )
    return conform(out, "return_id bigint, status string, refund_id bigint, refund_amount decimal(12,2), "
                        "expected_amount decimal(38,2), issue string")


RETURN_REFUND_RECONCILIATION_SQL = with_tables("rt", "rf", "oi") + """
SELECT rt.return_id, rt.status, rt.refund_id, rf.refund_amount,
       CAST(rt.quantity_returned * oi.unit_price AS DECIMAL(38,2)) AS expected_amount,
       CASE WHEN oi.order_id IS NULL THEN 'line_missing'
            WHEN rt.quantity_returned > oi.quantity THEN 'over_return'
            WHEN rt.status = 'Refunded' AND rf.refund_id IS NULL THEN 'refund_missing'
            WHEN rf.refund_id IS NOT NULL AND rt.status IS DISTINCT FROM 'Refunded' THEN 'unexpected_refund'
            WHEN rf.refund_id IS NOT NULL
                 AND rf.refund_amount IS DISTINCT FROM rt.quantity_returned * oi.unit_price
              THEN 'amount_mismatch'
            ELSE 'ok' END AS issue
FROM rt
LEFT JOIN oi ON oi.order_id = rt.order_id AND oi.line_number = rt.line_number
LEFT JOIN rf ON rf.refund_id = rt.refund_id
ORDER BY rt.return_id
"""


def order_lifecycle_funnel(orders: DataFrame, payments: DataFrame, shipments: DataFrame,
                           returns: DataFrame, refunds: DataFrame) -> DataFrame:
    """Per order month: orders, and how many were paid, shipped, delivered, returned, refunded."""
    def flag(df: DataFrame, name: str, cond=None) -> DataFrame:
        rows = df if cond is None else df.where(cond)
        return rows.groupBy("order_id").agg(F.lit(1).alias(name))

    sent = shipments.groupBy("order_id").agg(
        F.lit(1).alias("shipped"), F.max(F.when(F.col("delivered_at").isNotNull(), 1)).alias("delivered"))
    joined = (
        orders.select("order_id", month_start("order_datetime").alias("month"))
        .join(flag(payments, "paid", F.col("status") == "Captured"), "order_id", "left")
        .join(sent, "order_id", "left")
        .join(flag(returns, "returned"), "order_id", "left")
        .join(flag(refunds, "refunded", F.col("status") == "Completed"), "order_id", "left")
    )
    stages = ["paid", "shipped", "delivered", "returned", "refunded"]
    out = joined.groupBy("month").agg(
        F.count("*").alias("orders"), *[F.count(s).alias(s) for s in stages]
    ).orderBy("month")
    return conform(out, "month date, orders bigint, paid bigint, shipped bigint, delivered bigint, "
                        "returned bigint, refunded bigint")


ORDER_LIFECYCLE_FUNNEL_SQL = with_tables("o", "pay", "sh", "rt", "rf") + """
SELECT CAST(date_trunc('month', o.order_datetime) AS DATE) AS month,
       COUNT(*) AS orders,
       COUNT(*) FILTER (WHERE o.order_id IN (SELECT order_id FROM pay WHERE status = 'Captured')) AS paid,
       COUNT(*) FILTER (WHERE o.order_id IN (SELECT order_id FROM sh)) AS shipped,
       COUNT(*) FILTER (WHERE o.order_id IN (SELECT order_id FROM sh WHERE delivered_at IS NOT NULL))
         AS delivered,
       COUNT(*) FILTER (WHERE o.order_id IN (SELECT order_id FROM rt)) AS returned,
       COUNT(*) FILTER (WHERE o.order_id IN (SELECT order_id FROM rf WHERE status = 'Completed'))
         AS refunded
FROM o GROUP BY 1 ORDER BY 1
"""


def monthly_business_summary(orders: DataFrame, order_items: DataFrame, payments: DataFrame,
                             refunds: DataFrame, returns: DataFrame) -> DataFrame:
    """Per order month: orders, cancellations, revenue, tax, captured, refunded, returned units."""
    lines = order_items.groupBy("order_id").agg(F.sum(line_total()).alias("_rev"),
                                                F.sum("tax_amt").alias("_tax"))
    captured = payments.where(F.col("status") == "Captured").groupBy("order_id").agg(
        F.sum("amount").alias("_cap"))
    refunded = refunds.where(F.col("status") == "Completed").groupBy("order_id").agg(
        F.sum("refund_amount").alias("_ref"))
    returned = returns.groupBy("order_id").agg(F.sum("quantity_returned").alias("_units"))
    joined = (
        orders.select("order_id", "status", month_start("order_datetime").alias("month"))
        .join(lines, "order_id", "left")
        .join(captured, "order_id", "left")
        .join(refunded, "order_id", "left")
        .join(returned, "order_id", "left")
    )
    out = joined.groupBy("month").agg(
        F.count("*").alias("num_orders"),
        F.count(F.when(F.col("status") == "Cancelled", 1)).alias("num_cancelled"),
        zero_if_null(F.sum("_rev")).alias("revenue"),
        zero_if_null(F.sum("_tax")).alias("tax"),
        zero_if_null(F.sum("_cap")).alias("captured"),
        zero_if_null(F.sum("_ref")).alias("refunded"),
        F.coalesce(F.sum("_units"), F.lit(0)).alias("units_returned"),
    ).orderBy("month")
    return conform(out, "month date, num_orders bigint, num_cancelled bigint, revenue decimal(38,2), "
                        "tax decimal(38,2), captured decimal(38,2), refunded decimal(38,2), "
                        "units_returned bigint")


MONTHLY_BUSINESS_SUMMARY_SQL = with_tables("o", "oi", "pay", "rf", "rt", extra=f"""
l AS (SELECT order_id, SUM({LINE_TOTAL}) AS rev, SUM(tax_amt) AS tax FROM oi GROUP BY order_id),
cp AS (SELECT order_id, SUM(amount) AS cap FROM pay WHERE status = 'Captured' GROUP BY order_id),
rd AS (SELECT order_id, SUM(refund_amount) AS ref FROM rf WHERE status = 'Completed' GROUP BY order_id),
ru AS (SELECT order_id, SUM(quantity_returned) AS units FROM rt GROUP BY order_id)""") + """
SELECT CAST(date_trunc('month', o.order_datetime) AS DATE) AS month,
       COUNT(*) AS num_orders, COUNT(*) FILTER (WHERE o.status = 'Cancelled') AS num_cancelled,
       CAST(COALESCE(SUM(l.rev), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(COALESCE(SUM(l.tax), 0) AS DECIMAL(38,2)) AS tax,
       CAST(COALESCE(SUM(cp.cap), 0) AS DECIMAL(38,2)) AS captured,
       CAST(COALESCE(SUM(rd.ref), 0) AS DECIMAL(38,2)) AS refunded,
       CAST(COALESCE(SUM(ru.units), 0) AS BIGINT) AS units_returned
FROM o LEFT JOIN l USING (order_id) LEFT JOIN cp USING (order_id) LEFT JOIN rd USING (order_id)
LEFT JOIN ru USING (order_id)
GROUP BY 1 ORDER BY 1
"""
