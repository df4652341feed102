"""Groups of buyers with similar recency, frequency and spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import zero_if_null
from ..functions.rows import conform

MEASURES = ("recency_days", "frequency", "monetary")
COLUMNS = "customer_id bigint, recency_days int, frequency bigint, monetary decimal(38,2), cluster int"


def customer_clusters(rfm: DataFrame, clusters: int = 5, seed: int = 1) -> DataFrame:
    """Each customer of ``rfm`` with its cluster, 1 being the one that spends most.

    The measures are compared on a log scale, each with mean 0 and deviation 1.
    Customers with equal measures are one weighted point, so they share a
    cluster and the first centres, drawn from the points, all differ.
    """
    rfm = rfm.select("customer_id", "recency_days", "frequency", zero_if_null(F.col("monetary")).alias("monetary"))
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in MEASURES]
    scale = rfm.agg(*[f(x).alias(f"{name}_{c}") for c, x in zip(MEASURES, logs)
                      for name, f in (("mean", F.mean), ("dev", F.stddev_pop))]).first()  # one row
    scaled = rfm.withColumns({
        f"_{c}": (x - scale[f"mean_{c}"]) / scale[f"dev_{c}"] if scale[f"dev_{c}"] else F.lit(0.0)
        for c, x in zip(MEASURES, logs)})
    axes = [f"_{c}" for c in MEASURES]
    to_vector = VectorAssembler(inputCols=axes, outputCol="_point")
    points = to_vector.transform(scaled.groupBy(*axes).agg(F.count("*").cast("double").alias("_weight")))
    clusters = min(clusters, points.limit(clusters).count())  # no more than there are points
    if clusters < 2:
        return conform(rfm.withColumn("cluster", F.lit(1)), COLUMNS)
    model = KMeans(k=clusters, initMode="random", seed=seed, maxIter=300, tol=1e-5, featuresCol="_point",
                   weightCol="_weight", predictionCol="_group").fit(points)
    grouped = model.transform(to_vector.transform(scaled))
    rank = F.row_number().over(Window.orderBy(F.desc("_spend"), "_group"))  # a row per cluster
    numbers = grouped.groupBy("_group").agg(F.avg(F.col("monetary").cast("double")).alias("_spend")).select(
        "_group", rank.alias("cluster"))
    return conform(grouped.join(F.broadcast(numbers), "_group"), COLUMNS)
