"""Forecasts of revenue per month and of spend per customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, month_start
from ..functions.money import line_total, money_sum
from ..functions.rows import conform
from ..session import checkpointed


def forecast_monthly_revenue(orders: DataFrame, order_items: DataFrame,
                             cutoff: str | dt.date = "2025-01-01", damping: float = 0.5) -> DataFrame:
    """Forecast and actual revenue of the twelve months from ``cutoff`` on.

    The coming year is expected to bring last year's revenue plus a share
    ``damping`` of last year's growth, since growth slows as a shop gets
    larger.  Each month gets the part of it that the month had in the two
    years before the cutoff together.  With less than two years of revenue no
    growth is expected.  Orders from the cutoff on never enter a forecast.
    """
    first = F.lit(as_date(cutoff))
    per_order = order_items.groupBy("order_id").agg(F.sum(line_total()).alias("rev"))
    monthly = (
        per_order.join(orders.select("order_id", month_start("order_datetime").alias("month")), "order_id")
        .groupBy("month").agg(money_sum(F.col("rev")).alias("revenue"))
    )
    # One row per calendar month; everything below works on these few rows.
    ahead = F.months_between("month", first).cast("int")
    placed = monthly.select(ahead.alias("at"), "revenue").where("at between -24 and 11")
    year = F.floor(F.col("at") / 12)
    by_place = placed.groupBy(F.pmod("at", F.lit(12)).alias("place")).agg(*[
        F.coalesce(F.sum(F.when(year == k, F.col("revenue"))), F.lit(0)).alias(name)
        for k, name in ((-2, "_older"), (-1, "_last"), (0, "_actual"))])
    last, older = F.col("_sum_last"), F.col("_sum_older")
    totals = by_place.agg(F.sum("_last").cast("double").alias("_sum_last"),
                          F.sum("_older").cast("double").alias("_sum_older"))
    expected = last * F.when((last > 0) & (older > 0), 1 + damping * (last / older - 1)).otherwise(1.0)
    season = F.try_divide((F.col("_last") + F.col("_older")).cast("double"), last + older)
    months = orders.sparkSession.range(12).select(F.col("id").cast("int").alias("place"))
    out = months.join(by_place, "place", "left").crossJoin(F.broadcast(totals)).select(
        F.add_months(first, F.col("place")).alias("month"),
        F.coalesce(expected * season, F.lit(0.0)).alias("forecast"),
        F.coalesce("_actual", F.lit(0)).alias("actual"),
    ).orderBy("month")
    return conform(out, "month date, forecast double, actual decimal(38,2)")


def forecast_customer_spend(orders: DataFrame, order_items: DataFrame, cutoff: str | dt.date = "2025-01-01") -> DataFrame:
    """Expected, past and actual spend in the twelve months around ``cutoff`` of everyone who ordered before it.

    A customer is expected to spend what was usual among those who ordered about
    as often one year earlier: the median of their spend in the year that
    followed.  About as often means the same power of two, so even rare heavy
    buyers find their like; a customer who has none is expected to repeat last
    year's spend.  Orders from the cutoff on never enter a forecast.  The inputs
    come without repeated rows.
    """
    first = as_date(cutoff)
    per_order = order_items.groupBy("order_id").agg(F.sum(line_total()).alias("rev"))
    years = F.floor(F.months_between(F.trunc("order_datetime", "month"), F.trunc(F.lit(first), "month")) / 12)
    dated = orders.select("order_id", "customer_id", years.alias("year")).join(per_order, "order_id", "left")

    def spend(year: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("year") == year, F.col("rev"))), F.lit(0))

    def frequency(year: int) -> Column:
        return F.floor(F.log2(F.count_if(F.col("year") == year) + 1))

    buyers = checkpointed(dated.groupBy("customer_id").agg(
        F.min("year").alias("since"), spend(-1).alias("past_spend"), spend(0).alias("actual_spend"),
        frequency(-2).alias("earlier"), frequency(-1).alias("frequency")))
    usual = buyers.where("since < -1").groupBy(F.col("earlier").alias("frequency")).agg(
        F.percentile_approx(F.col("past_spend").cast("double"), 0.5, 10_000).alias("usual"))
    out = buyers.where("since < 0").join(usual, "frequency", "left").withColumn(
        "expected_spend", F.coalesce("usual", F.col("past_spend").cast("double")))
    return conform(out, "customer_id bigint, expected_spend double, past_spend decimal(38,2), actual_spend decimal(38,2)")
