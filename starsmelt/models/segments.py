"""Cluster buyers by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_distinct,
    datediff,
    lit,
    log1p,
    stddev_pop,
    xxhash64,
)

from starsmelt.operators.rows import drop_null_keys
from starsmelt.scratch import materialize

# k-means converges once no centroid moves more than this many standard deviations.
TOLERANCE = 0.01
MAX_ITERATIONS = 50
# k-means is restarted with a new seed if it produces an empty cluster.
MAX_STARTS = 5


def _standardize_features(buyers: DataFrame) -> DataFrame:
    """Add ``point``, an array of the three RFM features, each scaled to zero mean and unit variance."""
    features = [col("recency_days"), log1p("order_count"), log1p("total_sales")]
    means, stddevs = buyers.select(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(features, means, stddevs, strict=True)
    ]
    return buyers.withColumn("point", array(*scaled))


def _sort_clusters_by_spend(clustered: DataFrame) -> list[int]:
    mean_spend = (
        clustered.groupBy("cluster").agg(avg("total_sales").alias("mean")).collect()
    )
    return [
        row.cluster
        for row in sorted(mean_spend, key=lambda row: (row.mean, row.cluster))
    ]


def _assign_clusters(
    points: DataFrame, num_segments: int
) -> tuple[DataFrame, list[int]]:
    """Return the points with a ``cluster`` column, and the cluster IDs sorted by mean spend."""
    if len(points.select("point").distinct().take(num_segments + 1)) <= num_segments:
        clustered = points.withColumn("cluster", xxhash64("point"))
        return clustered, _sort_clusters_by_spend(clustered)

    vectors = points.withColumn("features", array_to_vector(col("point")))
    for seed in range(MAX_STARTS):
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
            predictionCol="cluster",
        )
        clustered = kmeans.setInitSteps(2 + 2 * seed).fit(vectors).transform(vectors)
        sorted_clusters = _sort_clusters_by_spend(clustered)
        if len(sorted_clusters) == num_segments:
            break
    return clustered, sorted_clusters


def segment_customers(
    sales: DataFrame, as_of: date, num_segments: int = 5
) -> DataFrame:
    """Return each buyer's RFM metrics and k-means ``segment``, numbered from 1 by ascending mean spend."""
    rfm = (
        drop_null_keys(sales, ["sls_cust_id", "sls_order_dt"])
        .filter(col("sls_sales") > 0)
        .groupBy(col("sls_cust_id").alias("customer_id"))
        .agg(
            datediff(lit(as_of), F.max("sls_order_dt")).alias("recency_days"),
            count_distinct("sls_ord_num").alias("order_count"),
            F.sum("sls_sales").alias("total_sales"),
        )
    )
    buyers = materialize(rfm, "buyers")
    clustered, sorted_clusters = _assign_clusters(
        _standardize_features(buyers), num_segments
    )
    segment = array_position(lit(sorted_clusters).cast("array<bigint>"), col("cluster"))
    return clustered.select(*buyers.columns, segment.cast("int").alias("segment"))
