"""How many parcels each carrier has under way.

Every parcel adds one when it leaves and takes one off when it arrives; the
running sum is what is under way.  There are few carriers, so the sum runs
within each carrier's days and starts from the balance of all days before, of
which there is one row per carrier and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.rows import conform
from .sqltext import with_tables


def shipments_in_transit(shipments: DataFrame) -> DataFrame:
    """Per carrier and moment of a change: parcels that leave, arrive, and are under way from then on.

    Parcels without ``shipped_at``, or that arrive no later than they leave, are
    left out.  A NULL carrier is one of its own.  ``shipments`` comes without
    repeated rows.
    """
    travelling = shipments.where(F.col("shipped_at").isNotNull() & (
        F.col("delivered_at").isNull() | (F.col("delivered_at") > F.col("shipped_at"))))
    leaves = F.struct(F.col("shipped_at").alias("changed_at"), F.lit(1).alias("leaves"), F.lit(0).alias("arrives"))
    arrives = F.struct(F.col("delivered_at").alias("changed_at"), F.lit(0).alias("leaves"), F.lit(1).alias("arrives"))
    changes = (travelling.select("carrier", F.inline(F.array(leaves, arrives))).where(F.col("changed_at").isNotNull())
               .groupBy("carrier", F.to_date("changed_at").alias("day"), "changed_at")
               .agg(F.sum("leaves").alias("num_shipped"), F.sum("arrives").alias("num_delivered"))
               .withColumn("balance", F.col("num_shipped") - F.col("num_delivered")))
    earlier_days = Window.partitionBy("carrier").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = changes.groupBy("carrier", "day").agg(F.sum("balance").alias("balance")).select(
        F.col("carrier").alias("of"), F.col("day").alias("on"), F.coalesce(F.sum("balance").over(earlier_days), F.lit(0)).alias("opening"))
    same_day = Window.partitionBy("carrier", "day").orderBy("changed_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return conform(
        changes.join(opening, F.col("carrier").eqNullSafe(F.col("of")) & (F.col("day") == F.col("on")))
        .withColumn("in_transit", F.col("opening") + F.sum("balance").over(same_day)),
        "carrier string, changed_at timestamp_ntz, num_shipped bigint, num_delivered bigint, in_transit bigint")


SHIPMENTS_IN_TRANSIT_SQL = with_tables("sh", extra="""
moves AS (SELECT * FROM sh WHERE shipped_at IS NOT NULL AND (delivered_at IS NULL OR delivered_at > shipped_at)),
changes AS (SELECT carrier, shipped_at AS changed_at, 1 AS leaves, 0 AS arrives FROM moves
            UNION ALL SELECT carrier, delivered_at, 0, 1 FROM moves WHERE delivered_at IS NOT NULL)""") + """
SELECT carrier, changed_at, SUM(leaves) AS num_shipped, SUM(arrives) AS num_delivered,
       SUM(SUM(leaves - arrives)) OVER (PARTITION BY carrier ORDER BY changed_at) AS in_transit
FROM changes GROUP BY carrier, changed_at
"""
