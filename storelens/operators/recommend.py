"""Products to suggest to each customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date
from ..functions.rows import conform, spread_by
from ..session import checkpointed
from .baskets import products_bought_together
from .cumulative import running_totals_desc

HEAD = 1000  # most popular products that go to every task
PART_PURCHASES = 10_000  # purchases of one customer whose offers are ranked in one go


def companions(order_lines: DataFrame, per_product: int = 10, prior_orders: int = 10) -> DataFrame:
    """The products most often added to an order because of another one in it.

    ``pull`` is the share of a product's orders that hold the companion, beyond
    what chance gives.  ``prior_orders`` without any companion are added to each
    product's own, so that a few chance meetings of rare products count little.
    """
    pairs = products_bought_together(order_lines)
    extra = F.col("orders_together") * (1 - 1 / F.col("lift"))
    both_ways = [pairs.select(F.col(f"product_{x}").alias("product_id"), F.col(f"product_{y}").alias("companion"),
                              (extra / (F.col(f"orders_{x}") + prior_orders)).alias("pull")) for x, y in ("ab", "ba")]
    strongest = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("pull"), "companion"))
    return (both_ways[0].union(both_ways[1]).where("pull > 0")
            .withColumn("_place", strongest).where(F.col("_place") <= per_product).drop("_place"))


def by_popularity(bought: DataFrame) -> DataFrame:
    """Every product with its number of buyers and its place, 1 having the most; ties by product_id."""
    buyers = checkpointed(bought.groupBy("product_id").agg(F.count("*").alias("buyers")))
    ahead = running_totals_desc(buyers, "buyers", {"products": F.lit(1)}).select("buyers", "products_before")
    among_equals = F.row_number().over(Window.partitionBy("buyers").orderBy("product_id"))
    return buyers.join(ahead, "buyers").select(
        "product_id", "buyers", (F.col("products_before") + among_equals).alias("place"))


def recommend_products(orders: DataFrame, order_items: DataFrame, cutoff: str | dt.date = "2025-01-01",
                       n: int = 10) -> DataFrame:
    """The ``n`` products each customer is most likely to buy next, among those not bought yet.

    A product scores the share of customers who bought it, plus the mean pull of
    what this customer bought.  Whoever bought k products is offered the n + k
    most popular ones and the companions of the k, which always leaves n new
    ones if there are as many.  So the work grows with the purchases, not with
    customers times products.  Orders from the cutoff on never enter.  Repeated
    rows are allowed.

    A purchase brings about ten offers, so tasks are sized by their purchases.
    """
    earlier = orders.where(F.col("order_datetime") < F.lit(as_date(cutoff))).select("order_id", "customer_id").distinct()
    lines = checkpointed(spread_by(order_items.select("order_id", "product_id"), "order_id").join(earlier, "order_id"))
    size = lines.count()
    bought = checkpointed(spread_by(lines.select("customer_id", "product_id").distinct().withColumn(
        "bought", F.count("*").over(Window.partitionBy("customer_id"))), "customer_id", "product_id", rows=size))
    customers = spread_by(bought.select("customer_id", "bought").distinct(), "customer_id", rows=size)
    products = checkpointed(by_popularity(bought).withColumn("share", F.col("buyers") / max(customers.count(), 1)))

    # All customers want the first places, few want the later ones.
    places = customers.select("customer_id", "bought", F.explode(F.sequence(F.lit(1), F.col("bought") + n)).alias("place"))
    head, tail = F.col("place") <= HEAD, F.col("place") > HEAD
    popular = (places.where(head).join(F.broadcast(products.where(head)), "place")
               .union(places.where(tail).join(products.where(tail), "place")))
    # Likewise a few products make up most purchases; their companions go to every task.
    drawn = checkpointed(companions(lines).join(
        products.select(F.col("product_id").alias("companion"), "share"), "companion"))
    best_sellers = F.broadcast(products.where(head).select("product_id"))
    others = spread_by(bought.join(best_sellers, "product_id", "left_anti"), "product_id", rows=size)
    accompanying = (bought.join(F.broadcast(drawn.join(best_sellers, "product_id", "left_semi")), "product_id")
                    .unionByName(others.join(drawn, "product_id")))
    offers = (
        popular.select("customer_id", "bought", "product_id", "share", F.lit(0.0).alias("pull"), F.lit(False).alias("owned"))
        .union(accompanying.select(
            "customer_id", "bought", "companion", "share", F.col("pull") / F.col("bought"), F.lit(False)))
        .union(bought.select("customer_id", "bought", "product_id", F.lit(0.0), F.lit(0.0), F.lit(True)))
        # The offers to a very large customer are ranked in parts first.
        .withColumn("part", F.pmod(F.hash("product_id"), F.ceil(F.col("bought") / PART_PURCHASES)))
    )
    scored = spread_by(offers, "customer_id", "part", rows=size).groupBy("customer_id", "part", "product_id").agg(
        F.round(F.max("share") + F.sum("pull"), 12).alias("score"), F.max("owned").alias("owned"))
    best = scored.where("not owned")
    for group in (["customer_id", "part"], ["customer_id"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "product_id"))
        best = best.withColumn("rank", rank).where(F.col("rank") <= n)
    return conform(best, "customer_id bigint, rank int, product_id bigint")
