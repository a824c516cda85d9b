"""Behavioural customer segments by k-means over standardised features (Spark ML)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("f_age", "f_balance", "f_count", "f_spend")


def segment_features(c360: DataFrame) -> DataFrame:
    """Customers with transactions and four features standardised by mean and population deviation."""
    active = c360.where(F.col("transaction_count") > 0)
    raw = active.select(
        "CustomerID",
        F.col("Age").cast("double").alias("f_age"),
        F.log10(1 + F.greatest(F.col("CustAccountBalance"), F.lit(0.0))).alias("f_balance"),
        F.col("transaction_count").cast("double").alias("f_count"),
        F.log10(1 + F.greatest(F.col("total_amount"), F.lit(0.0))).alias("f_spend"),
    )
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES])
    scaled = raw.crossJoin(F.broadcast(stats)).select(
        "CustomerID",
        *[
            F.when(F.col(f"s_{c}") > 0, (F.col(c) - F.col(f"m_{c}")) / F.col(f"s_{c}")).otherwise(F.lit(0.0)).alias(c)
            for c in FEATURES
        ],
    )
    return scaled


def _sq_dist(centre) -> F.Column:
    return sum((F.col(c) - F.lit(float(centre[i]))) ** 2 for i, c in enumerate(FEATURES))


def kmeans_segments(c360: DataFrame, k: int = 4, restarts: int = 4, seed: int = 7, max_iter: int = 50) -> DataFrame:
    """One row per active customer: segment (0..k-1) and distance to its segment's centroid.

    Spark ML's k-means (k-means|| initialisation) is fitted from ``restarts`` seeds and the lowest
    within-segment cost is kept. Lloyd steps then run until assignments are stable, so every
    centroid is the mean of its customers and every customer sits with its nearest centroid. Only
    the k centroids (k x 4 numbers) reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from ledgerline.session import materialize

    feats = materialize(segment_features(c360))
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(feats)
    best = None
    for r in range(restarts):
        model = KMeans(k=k, seed=seed + r, maxIter=max_iter, tol=1e-9, featuresCol="features").fit(vec)
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, [list(map(float, c)) for c in model.clusterCenters()])
    centres = best[1]
    while True:
        dists = [_sq_dist(c) for c in centres]
        nearest = F.lit(0)
        best_d = dists[0]
        for i in range(1, len(dists)):
            nearest = F.when(dists[i] < best_d, F.lit(i)).otherwise(nearest)
            best_d = F.least(best_d, dists[i])
        assign = feats.withColumn("segment", nearest.cast("int"))
        means = assign.groupBy("segment").agg(*[F.avg(c).alias(c) for c in FEATURES]).collect()
        new = [list(c) for c in centres]
        for row in means:
            # Rounded, so that the order of addition cannot keep a centre moving.
            new[row["segment"]] = [round(float(row[c]), 10) for c in FEATURES]
        if new == centres:
            break
        centres = new
    dist = F.lit(0.0)
    for i, centre in enumerate(centres):
        dist = F.when(F.col("segment") == i, F.sqrt(_sq_dist(centre))).otherwise(dist)
    return assign.select("CustomerID", "segment", dist.alias("distance"))
