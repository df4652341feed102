"""Running totals over a global descending order, without a single-partition window.

A window ``ORDER BY v DESC`` with no partition moves every row into one task.
Here the rows are first collapsed to one row per distinct value (a partial
aggregate, so a value shared by millions of rows costs nothing), then each
value is put in a magnitude bucket: ``floor(128 * ln|v|)`` with the sign kept.
The key is monotone in ``v``, so buckets are contiguous value ranges and ties
share a bucket.  The running sum is a window inside each bucket plus the total
of all higher buckets.  There are at most a few tens of thousands of buckets
whatever the data size, so the per-bucket totals are safe to broadcast.  The
bucket choice only affects balance; the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RESOLUTION = 128  # buckets per unit of natural log, about 0.8% relative width
_OFFSET = 20000    # larger than resolution x ln(10**38) keeps signs apart


def magnitude_bucket(value: Column) -> Column:
    """Integer key, non-decreasing in ``value``; equal values share a key."""
    mag = F.floor(F.log(F.abs(value).cast("double")) * _RESOLUTION).cast("long")
    return (
        F.when(value > 0, F.lit(_OFFSET) + mag)
        .when(value < 0, F.lit(-_OFFSET) - mag)
        .otherwise(F.lit(0).cast("long"))
    )


def running_totals_desc(df: DataFrame, value: str, weights: dict[str, Column]) -> DataFrame:
    """Per distinct ``value``: its weight sums and running sums over values >= it.

    Returns ``value``, then for each weight ``w``: ``w`` (sum at this value),
    ``w_running`` (sum over every row whose value is at least this one) and
    ``w_before`` (sum over rows with a strictly greater value).
    """
    names = list(weights)
    per_value = (
        df.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(*[F.sum(c).alias(n) for n, c in weights.items()])
        .withColumn("_bucket", magnitude_bucket(F.col(value)))
    )
    bucket_totals = per_value.groupBy("_bucket").agg(*[F.sum(n).alias(n) for n in names])
    higher = Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    bucket_base = bucket_totals.select(
        "_bucket",
        *[F.coalesce(F.sum(n).over(higher), F.lit(0)).alias(f"_base_{n}") for n in names],
    )
    within = (
        Window.partitionBy("_bucket")
        .orderBy(F.desc(value))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = per_value.join(F.broadcast(bucket_base), "_bucket")
    cols = [F.col(value)]
    for n in names:
        running = F.col(f"_base_{n}") + F.sum(n).over(within)
        cols += [F.col(n), running.alias(f"{n}_running"), (running - F.col(n)).alias(f"{n}_before")]
    return out.select(*cols)


def rank_text(df: DataFrame, column: str, prefix: int = 2, already_distinct: bool = False) -> DataFrame:
    """Rank the distinct non-NULL values of ``column`` in binary text order, 1, 2, ...

    The same bucket idea for text: the first ``prefix`` characters are a key
    that never decreases along the order, so each bucket is a contiguous run
    of values.  Values are numbered inside their bucket and shifted by the
    count of all earlier buckets (few: one per distinct prefix).  Pass
    ``already_distinct`` when each value occurs once, to skip a shuffle.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    if not already_distinct:
        values = values.distinct()
    values = values.withColumn("_p", F.substring(F.col(column), 1, prefix))
    counts = values.groupBy("_p").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("_p", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("_p").orderBy(column)
    return values.join(F.broadcast(base), "_p").select(
        column, (F.col("_base") + F.row_number().over(inside)).alias("rank"))
