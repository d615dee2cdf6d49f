"""User segmentation based on page view, add-to-cart and purchase activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.functions.measures import funnel_step_counts
from assayline.sources.scratch import materialize

ACTIVITY_COLUMNS = ("page_views", "add_to_carts", "purchases", "session_count")


def segment_users(silver: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each user's activity counts and k-means ``segment``, numbered by ascending activity.

    Counts are scaled with log1p so that an outlier, such as a shared account, does not get its
    own segment. Most users have the same few counts, so k-means runs on the distinct feature
    vectors weighted by user count. This optimizes the same objective on far fewer rows.
    """
    user_activity = materialize(
        silver.groupBy("user_id").agg(
            *funnel_step_counts(), F.count_distinct("session_id").alias("session_count")
        )
    )
    features = [F.log1p(name) for name in ACTIVITY_COLUMNS]
    weighted_points = user_activity.groupBy(F.array(*features).alias("point")).count()
    centroids = sorted(_fit_centroids(weighted_points, num_segments, seed), key=sum)
    distances = F.array(
        *(
            sum((x - mean) ** 2 for x, mean in zip(features, centroid))
            for centroid in centroids
        )
    )
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return user_activity.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(
    points: DataFrame, num_segments: int, seed: int
) -> list[list[float]]:
    """Fit k-means centroids, or use the points themselves if there are at most ``num_segments``."""
    first_points = [row.point for row in points.take(num_segments + 1)]
    if len(first_points) <= num_segments:
        return first_points or [[0.0] * len(ACTIVITY_COLUMNS)]
    kmeans = KMeans(k=num_segments, weightCol="count", maxIter=100, seed=seed)
    model = kmeans.fit(points.withColumn("features", array_to_vector(F.col("point"))))
    return [centroid.tolist() for centroid in model.clusterCenters()]
