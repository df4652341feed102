"""Which payments a refund pays back.

The refunds of an order and its payments are laid end to end on one scale, each
from the running total before it to the running total with it.  A refund takes
from a payment what the two stretches share.  All ends of stretches, of both
kinds, cut the scale into pieces that belong to one refund and one payment each,
so sorting the ends finds every share in one pass, without comparing each refund
with each payment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rows import conform
from .sqltext import with_tables


def _ends(rows: DataFrame, amount: str, at: str, key: str, owner: Column, name: str) -> DataFrame:
    """Where each amount ends on its order's scale: (order_id, end, owner)."""
    so_far = (Window.partitionBy("order_id").orderBy(F.asc_nulls_last(at), key)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.where((F.col("status") != "Failed") & (F.col(amount) > 0)).select(
        "order_id", F.sum(amount).over(so_far).alias("end"), owner.alias(name))


def refund_allocation(refunds: DataFrame, payments: DataFrame) -> DataFrame:
    """Set each refund against its order's payments, oldest first.

    One row per refund and payment it takes from; what no payment covers has a
    NULL payment_id.  ``as_booked`` tells whether the refund itself names that
    payment.  Both inputs come without repeated rows.
    """
    returned = _ends(refunds, "refund_amount", "refunded_at", "refund_id",
                     F.struct("refund_id", F.col("payment_id").alias("booked")), "refund")
    paid = _ends(payments, "amount", "paid_at", "payment_id", F.col("payment_id"), "payment_id")
    ends = returned.unionByName(paid, allowMissingColumns=True)
    # From the far end backwards, the last owner seen is the one whose stretch holds the piece before this end.
    backwards = Window.partitionBy("order_id").orderBy(F.desc("end"))
    seen = backwards.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = ends.select(
        "order_id", F.last("refund", ignorenulls=True).over(seen).alias("refund"),
        F.last("payment_id", ignorenulls=True).over(seen).alias("payment_id"),
        (F.col("end") - F.coalesce(F.lead("end").over(backwards), F.lit(0))).alias("allocated"))
    return conform(
        pieces.where(F.col("refund").isNotNull() & (F.col("allocated") > 0)).select(
            "refund.refund_id", "payment_id", "order_id", "allocated",
            (F.col("refund.booked") == F.col("payment_id")).alias("as_booked")),
        "refund_id bigint, payment_id bigint, order_id bigint, allocated decimal(12,2), as_booked boolean")


REFUND_ALLOCATION_SQL = with_tables("rf", "pay") + """,
r AS (SELECT *, SUM(refund_amount) OVER (PARTITION BY order_id ORDER BY refunded_at NULLS LAST, refund_id
                                         ROWS UNBOUNDED PRECEDING) AS upto
      FROM rf WHERE status <> 'Failed' AND refund_amount > 0),
p AS (SELECT *, SUM(amount) OVER (PARTITION BY order_id ORDER BY paid_at NULLS LAST, payment_id
                                  ROWS UNBOUNDED PRECEDING) AS upto
      FROM pay WHERE status <> 'Failed' AND amount > 0),
covered AS (SELECT r.refund_id, p.payment_id, r.order_id,
                   LEAST(r.upto, p.upto) - GREATEST(r.upto - r.refund_amount, p.upto - p.amount) AS allocated,
                   r.payment_id = p.payment_id AS as_booked
            FROM r JOIN p ON r.order_id = p.order_id AND r.upto > p.upto - p.amount AND p.upto > r.upto - r.refund_amount)
SELECT refund_id, payment_id, order_id, CAST(allocated AS DECIMAL(12,2)) AS allocated, as_booked FROM covered
UNION ALL
SELECT refund_id, NULL, order_id, CAST(rest AS DECIMAL(12,2)), NULL
FROM (SELECT r.refund_id, r.order_id, r.refund_amount - COALESCE((SELECT SUM(allocated) FROM covered c
                                                                 WHERE c.refund_id = r.refund_id), 0) AS rest FROM r)
WHERE rest > 0
"""
