"""Customer segments: k-means over standardised recency, log frequency and log spend.

MLlib's k-means picks the starting centroids; Lloyd rounds expressed as DataFrame
aggregates then run to a fixed point, so every customer's own centroid (the mean of its
segment) is the nearest of the k. Only the k centroids travel to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.lake import Lake
from strata.plans import gold
from strata.plans.silver import Silver

FEATURES = ("f_recency", "f_frequency", "f_monetary")


def standardised(rfm: DataFrame) -> DataFrame:
    """Each user's features with mean 0 and deviation 1; spend below nothing counts as nothing."""
    raw = rfm.select(
        "user_id",
        F.col("recency_days").cast("double").alias("f_recency"),
        F.log1p(F.col("frequency").cast("double")).alias("f_frequency"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("f_monetary"),
    )
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in FEATURES]).first()
    cols = []
    for c in FEATURES:
        sd = stats[f"s_{c}"] or 0.0
        cols.append(((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(sd if sd > 0 else 1.0)).alias(c))
    return raw.select("user_id", *cols)


def _distance(center: list[float]) -> Column:
    return F.sqrt(sum(((F.col(c) - F.lit(v)) ** 2 for c, v in zip(FEATURES, center)), F.lit(0.0)))


def _nearest(centers: list[list[float]]) -> Column:
    d = F.array(*[F.struct(_distance(c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centers)])
    return F.array_min(d)["i"].cast("int")


def kmeans_segments(points: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """(user_id, segment, distance) at a Lloyd fixed point, every segment non-empty.

    Each round is one aggregate over the points: the mean of every segment under the
    current centroids, and how many points changed segment since the previous centroids.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    from strata.session import checkpoint_root

    checkpoint_root(points.sparkSession)
    points = points.checkpoint()
    vec = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=10, initSteps=2).fit(vec)
    previous = [list(map(float, c)) for c in model.clusterCenters()]
    centers = previous
    while True:
        rows = (
            points.select(*FEATURES, _nearest(centers).alias("_seg"), _nearest(previous).alias("_prev"))
            .groupBy("_seg")
            .agg(*[F.avg(c).alias(c) for c in FEATURES], F.count_if(F.col("_seg") != F.col("_prev")).alias("_moved"))
            .collect()
        )
        moved = sum(r["_moved"] for r in rows)
        means = {r["_seg"]: [r[c] for c in FEATURES] for r in rows}
        if moved == 0 and len(means) == k and centers is not previous:
            break
        for i in range(k):  # an emptied segment restarts at the point farthest from its centroid
            if i not in means:
                far = points.withColumn("_d", _distance(centers[i])).orderBy(F.col("_d").desc()).first()
                means[i] = [far[c] for c in FEATURES]
        previous, centers = centers, [means[i] for i in range(k)]
    # ``centers`` are the means of the segments they induce: a fixed point.
    seg = _nearest(centers)
    dist = F.lit(None).cast("double")
    for i, c in enumerate(centers):
        dist = F.when(F.col("segment") == i, _distance(c)).otherwise(dist)
    return points.select("user_id", *FEATURES, seg.alias("segment")).select("user_id", "segment", dist.alias("distance"))


def customer_segments(spark: SparkSession, tables_root: str) -> DataFrame:
    s = Silver(spark, tables_root)
    rfm = gold.rfm_scores(gold.purchase_behavior(s.users(), s.orders()))
    seg = kmeans_segments(standardised(rfm))
    return Lake.scratch(spark, "segments").publish(seg, "gold", "customer_segments")
