"""Clusters of subjects whose gap profiles have a similar shape."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, sqrt

from lapsewatch.functions.arrays import with_pushdown_barrier
from lapsewatch.functions.buckets import (
    build_histogram,
    sum_over_buckets,
    histogram_total,
)
from lapsewatch.sources.scratch import checkpoint

SEED = 20170528
MIN_PARTITIONS = 4
ROWS_PER_PARTITION = 250_000


def cluster_gap_profiles(
    profiles: DataFrame, key: str = "shipper_id", n_clusters: int = 5, min_gaps: int = 5
) -> DataFrame:
    """The k-means ``cluster_id`` of each profile, and its ``distance`` from the cluster's mean."""
    shapes = checkpoint(
        profiles.withColumn("n_gaps", with_pushdown_barrier(histogram_total("counts")))
        .where(col("n_gaps") >= min_gaps)
        .select(
            key,
            "n_gaps",
            build_histogram(lambda b: f"counts[{b}] / n_gaps").alias("shape"),
        )
    )
    members = _assign_clusters(shapes, key, n_clusters)
    mean = build_histogram(lambda b: f"avg(shape[{b}])").alias("mean")
    # One row per cluster.
    centres = broadcast(members.groupBy("cluster_id").agg(mean))
    distance = sqrt(sum_over_buckets(lambda b: f"pow(shape[{b}] - mean[{b}], 2)"))
    # Rounding hides the last bits, which depend on the order in which partitions are summed.
    return members.join(centres, "cluster_id").select(
        key, "n_gaps", "cluster_id", F.round(distance, 8).alias("distance")
    )


def _assign_clusters(shapes: DataFrame, key: str, n_clusters: int) -> DataFrame:
    n_rows, differ = shapes.agg(count("*"), F.min("shape") != F.max("shape")).first()
    if not differ:
        return shapes.withColumn("cluster_id", lit(0))
    vectors = shapes.withColumn("features", array_to_vector("shape"))
    # The starting centres are sampled per partition. Laying the rows out by their content makes
    # the clusters independent of file order and cluster size.
    n_partitions = MIN_PARTITIONS + n_rows // ROWS_PER_PARTITION
    laid_out = vectors.repartition(n_partitions, key).sortWithinPartitions(key)
    model = KMeans(k=n_clusters, seed=SEED, tol=1e-3, predictionCol="cluster_id").fit(
        laid_out
    )
    return model.transform(vectors).drop("features")
