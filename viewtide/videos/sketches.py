"""Approximate per-category metrics using mergeable sketches, whose size does not grow with the category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_date,
    xxhash64,
)

from viewtide.sources.tables import read_table
from viewtide.videos.identity import max_over_readings, aggregate_per_video

TRAILING_DAYS = 7
PERCENTILES = (25, 50, 75, 90, 99)

# 2 ** 15 HyperLogLog registers give a standard error of about 0.6%.
HLL_REGISTER_BITS = 15
# The KLL sketch is exact for up to this many values. Beyond that, its rank error is under 0.05%.
KLL_SIZE = 8_192


def trailing_distinct(videos: DataFrame, days: int = TRAILING_DAYS) -> DataFrame:
    """Count readings and estimate distinct videos and channels over the trailing ``days``, per category and date.

    Each reading is added to one daily sketch, and only the sketches are merged across days.
    """
    id_columns = {"videos": "video_id", "channels": "channel_id"}
    # Hash the IDs first because the sketch ignores empty strings.
    daily_sketches = videos.groupBy("category_id", "date_read").agg(
        count("*").alias("readings"),
        *(
            hll_sketch_agg(xxhash64(column), HLL_REGISTER_BITS).alias(name)
            for name, column in id_columns.items()
        ),
    )
    trailing_window = (
        Window.partitionBy("category_id")
        .orderBy(unix_date("date_read"))
        .rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "category_id",
        "date_read",
        F.sum("readings").over(trailing_window).alias("readings"),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(trailing_window)).alias(name)
            for name in id_columns
        ),
    )


def view_quantiles(
    videos: DataFrame, percentiles: tuple[int, ...] = PERCENTILES
) -> DataFrame:
    """Compute approximate view count percentiles per category. Each is an observed value, never interpolated."""
    sketches = (
        aggregate_per_video(
            videos, max_over_readings("view_count"), max_over_readings("category_id")
        )
        .filter(col("view_count").isNotNull())
        .groupBy("category_id")
        .agg(
            count("*").alias("videos"),
            kll_sketch_agg_bigint("view_count", KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    percentile_structs = arrays_zip(
        lit(list(percentiles)).alias("percentile_no"), quantiles.alias("view_count")
    )
    return sketches.select("category_id", "videos", inline(percentile_structs)).select(
        "category_id", "percentile_no", "videos", "view_count"
    )


def approx_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct video and channel counts per category over a trailing 7-day window."""
    return trailing_distinct(read_table(spark, data_dir, "video_history"))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and upper percentiles of video views per category."""
    return view_quantiles(read_table(spark, data_dir, "video_history"))
