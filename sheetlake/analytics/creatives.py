"""Video retention and creative fatigue analysis."""

from functools import partial
from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    datediff,
    floor,
    forall,
    lit,
    sqrt,
    when,
)

from sheetlake.functions.dates import day_of
from sheetlake.functions.numbers import ratio, total
from sheetlake.functions.text import is_valid_id
from sheetlake.schemas import VIEW_RATE_COLUMN_MAP
from sheetlake.session import run_concurrently
from sheetlake.sources.scratch import materialize

RETENTION_COLUMNS = tuple(VIEW_RATE_COLUMN_MAP.values())
_POINTS_PER_TASK = 500_000


def video_retention(silver: DataFrame) -> DataFrame:
    """Return each video's view rate at each playback milestone, weighting ad days by impressions."""
    weight = col("impressions").cast("double")

    def weighted_mean(name: str) -> Column:
        return F.sum(col(name) * weight) / F.sum(when(col(name).isNotNull(), weight))

    return (
        silver.filter(is_valid_id("id_video") & (col("impressions") > 0))
        .groupBy("id_video")
        .agg(
            F.sum("impressions").alias("impressions"),
            count_distinct("tanggal").alias("n_days"),
            *(weighted_mean(name).alias(name) for name in RETENTION_COLUMNS),
        )
    )


def creative_fatigue(latest_snapshots: DataFrame) -> DataFrame:
    """Return the click-through rate by shop and video age, in whole weeks since posting."""
    age_days = datediff("tanggal", day_of("waktu_posting"))
    weekly_totals = (
        latest_snapshots.filter(age_days >= 0)
        .groupBy("toko", floor(age_days / 7).cast("int").alias("age_week"))
        .agg(
            count("*").alias("n_ad_days"),
            total("impresi_iklan_produk").alias("impressions"),
            total("jumlah_klik_iklan_produk").alias("clicks"),
            total("pesanan_sku").alias("orders_sku"),
        )
    )
    return weekly_totals.withColumn("ctr", ratio("clicks", "impressions"))


def retention_clusters(
    curves: DataFrame, n_clusters: int = 4, n_restarts: int = 4
) -> DataFrame:
    """Cluster complete retention curves with k-means and return each video's cluster and centroid distance.

    Cluster 0 has the lowest retention. Uses the best of several seeded fits, since one may hit a local minimum.
    """
    complete_curves = curves.select(
        "id_video", array(*RETENTION_COLUMNS).alias("point")
    ).filter(forall("point", lambda rate: F.abs(rate) < float("inf")))
    points = materialize(complete_curves, "curves")
    n_points, n_distinct = points.agg(count("*"), count_distinct("point")).first()
    if n_distinct < 2:
        return points.select(
            "id_video", lit(0).alias("cluster_id"), lit(0.0).alias("distance")
        )

    points = points.withColumn("features", array_to_vector("point"))
    model = _fit_best_kmeans(points, n_points, min(n_clusters, n_distinct), n_restarts)
    retention = [centroid.sum() for centroid in model.clusterCenters()]
    cluster_order = sorted(range(len(retention)), key=retention.__getitem__)
    cluster_id_by_label = lit(
        [cluster_order.index(label) for label in range(len(cluster_order))]
    )
    clustered = model.transform(points).withColumn(
        "cluster_id", cluster_id_by_label[col("prediction")]
    )

    means = array(*(avg(col("point")[dim]) for dim in range(len(RETENTION_COLUMNS))))
    centroids = clustered.groupBy("cluster_id").agg(means.alias("center"))
    squared_distance = sum(
        (col("point")[dim] - col("center")[dim]) ** 2
        for dim in range(len(RETENTION_COLUMNS))
    )
    # There is one centroid per cluster, so the broadcast size is bounded.
    return clustered.join(broadcast(centroids), "cluster_id").select(
        "id_video", "cluster_id", sqrt(squared_distance).alias("distance")
    )


def _fit_best_kmeans(
    points: DataFrame, n_points: int, n_clusters: int, n_restarts: int
) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the lowest training cost.

    Spark seeds k-means per partition, so the points are partitioned and sorted deterministically.
    The fit fails if initialization finds too few centroids. With extreme outliers each initialization
    step adds only one, so `initSteps` is set to the number of clusters.
    """
    n_partitions = max(8, ceil(n_points / _POINTS_PER_TASK))
    features = (
        points.repartition(n_partitions, "id_video")
        .sortWithinPartitions("id_video")
        .select("features")
        .persist()
    )
    try:
        fits = (
            partial(KMeans(k=n_clusters, initSteps=n_clusters, seed=seed).fit, features)
            for seed in range(n_restarts)
        )
        models = run_concurrently(points.sparkSession, *fits)
    finally:
        features.unpersist()
    return min(models, key=lambda model: model.summary.trainingCost)
