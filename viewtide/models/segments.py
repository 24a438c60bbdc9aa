"""Channel segmentation with k-means on log-transformed subscriber, view and video counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, avg, col, forall, lit, log1p

from viewtide.channels.standings import get_latest_counters
from viewtide.session import run_concurrently, materialize
from viewtide.sources.tables import read_table

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("subscriber_count", "view_count", "video_count")

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100
TOLERANCE = 1e-2


def size_segments(channels: DataFrame, segments: int = NUM_SEGMENTS) -> DataFrame:
    """Cluster channels by their latest counters, numbering segments from 1 in ascending order of views.

    Channels with a null or negative counter are excluded.
    """
    latest = get_latest_counters(channels).select("channel_id", *FEATURE_COLUMNS)
    features_df = materialize(
        latest.filter(
            forall(array(*FEATURE_COLUMNS), lambda count: count >= 0)
        ).withColumn("features", array_to_vector(array(*map(log1p, FEATURE_COLUMNS))))
    )
    if features_df.isEmpty():
        return features_df.select(
            *latest.columns, lit(None).cast("int").alias("segment_no")
        )

    def fit(seed: int):
        return KMeans(k=segments, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE).fit(
            features_df
        )

    clustered = min(
        run_concurrently(fit, SEEDS), key=lambda model: model.summary.trainingCost
    ).transform(features_df)
    mean_log_views = dict(
        clustered.groupBy("prediction").agg(avg(log1p("view_count"))).collect()
    )
    segment_no = array_position(
        lit(sorted(mean_log_views, key=mean_log_views.get)), col("prediction")
    )
    return clustered.select(*latest.columns, segment_no.cast("int").alias("segment_no"))


def channel_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster channels into five segments by size."""
    return size_segments(read_table(spark, data_dir, "channel_history"))
