"""Tag analytics: frequent tags, tag co-occurrence and channel similarity by tags."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    try_divide,
    when,
)

from viewtide.functions.utc import utc_date
from viewtide.operators.joins import splittable_join
from viewtide.operators.latest import last_date_read
from viewtide.operators.set_similarity import similar_sets
from viewtide.session import materialize
from viewtide.sources.tables import read_table
from viewtide.videos.identity import (
    VIDEO_KEY,
    videos_with_publish_time,
    aggregate_per_video,
)

FREQUENT_TAG_MIN_SUPPORT = Fraction(1, 100)
MIN_PAIR_VIDEOS = 5
MIN_CHANNEL_TAGS = 5
MIN_JACCARD = Fraction(1, 2)
TREND_DAYS = 28

# Tags per block when generating pairs. Blocks spread a long tag list across tasks.
PAIR_BLOCK_SIZE = 32


def _tag_lists(videos: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key and version of its ``tags`` array, with the tags trimmed and lower-cased."""
    # Most snapshots repeat the same array, so deduplicate before normalizing.
    distinct_lists = videos.filter("size(tags) > 0").select(*keys, "tags").distinct()
    return distinct_lists.withColumn(
        "tags",
        expr("filter(transform(tags, tag -> lower(trim(tag))), tag -> tag != '')"),
    )


def explode_distinct_tags(videos: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key and distinct ``tag`` across all snapshots, trimmed, lower-cased and non-empty."""
    return (
        _tag_lists(videos, *keys).select(*keys, explode("tags").alias("tag")).distinct()
    )


def _video_tags_with_sentinel(videos: DataFrame) -> DataFrame:
    """Return each video's distinct tags, plus a null sentinel tag per tagged video for counting those videos."""
    tags_with_sentinel = when(
        size("tags") > 0, array_append("tags", lit(None).cast("string"))
    )
    return (
        _tag_lists(videos, *VIDEO_KEY)
        .select(*VIDEO_KEY, explode(tags_with_sentinel).alias("tag"))
        .distinct()
    )


def _tag_counts(tags_with_sentinel: DataFrame) -> DataFrame:
    """Count ``videos`` per tag and add the ``tagged_videos`` total to every row."""
    counts = materialize(
        tags_with_sentinel.groupBy("tag").agg(count("*").alias("videos"))
    )
    total_tagged = counts.filter("tag IS NULL").select("videos").scalar()
    return counts.filter("tag IS NOT NULL").withColumn("tagged_videos", total_tagged)


def frequent_tags(
    videos: DataFrame, share: Fraction = FREQUENT_TAG_MIN_SUPPORT
) -> DataFrame:
    """Return the tags that appear on at least ``share`` of the tagged videos.

    Deduplicating snapshots dominates the cost. After that, exact counts cost no more than an approximate sketch.
    """
    counts = _tag_counts(_video_tags_with_sentinel(videos))
    return counts.filter(
        col("videos") * share.denominator >= col("tagged_videos") * share.numerator
    )


def tag_trends(videos: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Compare each tag's share of tagged videos published in the last ``days`` days with the preceding period.

    The periods are equally long, and the recent one ends on the latest snapshot date. A tag seen in only
    one period gets 0 for the other. A period without tagged videos has null shares.
    """
    age_days = datediff(last_date_read(videos), utc_date("published_at"))
    videos_in_periods = (
        videos_with_publish_time(videos)
        .withColumn("period", floor(age_days / days))
        .filter("period IN (0, 1)")
    )
    periods = ("recent", "earlier")
    counts = materialize(
        _video_tags_with_sentinel(videos)
        .join(videos_in_periods, list(VIDEO_KEY))
        .groupBy("tag")
        .agg(
            *(
                count_if(col("period") == index).alias(f"{name}_videos")
                for index, name in enumerate(periods)
            )
        )
    )
    totals = {
        name: counts.filter("tag IS NULL").select(f"{name}_videos").scalar()
        for name in periods
    }
    shares = counts.withColumns(
        {
            f"{name}_share": try_divide(f"{name}_videos", totals[name])
            for name in periods
        }
    )
    return shares.filter("tag IS NOT NULL").withColumn(
        "share_change", col("recent_share") - col("earlier_share")
    )


def _count_tag_pairs(tag_lists: DataFrame) -> DataFrame:
    """Return partial counts (``channel_id, tag_a, tag_b, videos``) of the pairs in each video's sorted ``tags``.

    Each list is expanded into suffixes that start ``PAIR_BLOCK_SIZE`` tags apart, and only the tags in
    a suffix's first block are paired with the tags after them. Pre-aggregating identical suffixes expands
    a channel's repeated list only once, and shuffles the suffixes of a very long list to different tasks.
    """
    suffix_counts = (
        tag_lists.filter(size("tags") > 1)
        .withColumn(
            "start", explode(sequence(lit(1), size("tags") - 1, lit(PAIR_BLOCK_SIZE)))
        )
        .groupBy("channel_id", F.slice("tags", "start", size("tags")).alias("tail"))
        .agg(count("*").alias("videos"))
    )
    first_block_tags = suffix_counts.select(
        "*", posexplode(F.slice("tail", 1, PAIR_BLOCK_SIZE)).alias("place", "tag_a")
    )
    following_tags = F.slice("tail", col("place") + 2, size("tail"))
    return first_block_tags.select(
        "channel_id", "tag_a", explode(following_tags).alias("tag_b"), "videos"
    )


def cooccurring_tags(videos: DataFrame, min_videos: int = MIN_PAIR_VIDEOS) -> DataFrame:
    """Return the tag pairs that co-occur on at least ``min_videos`` videos, with their lift.

    Pairs are generated within each video, avoiding a self-join on tag. Tags on fewer than
    ``min_videos`` videos cannot be in a qualifying pair and are pruned first.
    """
    video_tags = materialize(_video_tags_with_sentinel(videos))
    counts = _tag_counts(video_tags).filter(col("videos") >= min_videos)
    candidate_tags = splittable_join(
        video_tags, counts.select("tag"), ["tag"], "left_semi"
    )
    pairs = (
        _count_tag_pairs(
            aggregate_per_video(
                candidate_tags, sort_array(collect_list("tag")).alias("tags")
            )
        )
        .groupBy("tag_a", "tag_b")
        .agg(
            F.sum("videos").alias("videos"),
            count_distinct("channel_id").alias("channels"),
        )
        .filter(col("videos") >= min_videos)
    )
    counts_a = counts.select(
        col("tag").alias("tag_a"), col("videos").alias("with_a"), "tagged_videos"
    )
    counts_b = counts.select(col("tag").alias("tag_b"), col("videos").alias("with_b"))
    lift = (
        col("videos").cast("double")
        * col("tagged_videos")
        / (col("with_a").cast("double") * col("with_b"))
    )
    return splittable_join(
        splittable_join(pairs, counts_a, ["tag_a"]), counts_b, ["tag_b"]
    ).select("tag_a", "tag_b", "videos", "channels", lift.alias("lift"))


def channels_with_similar_tags(
    videos: DataFrame,
    min_jaccard: Fraction = MIN_JACCARD,
    min_tags: int = MIN_CHANNEL_TAGS,
) -> DataFrame:
    """Return all channel pairs with at least ``min_tags`` tags each and Jaccard similarity >= ``min_jaccard``."""
    channel_tags = explode_distinct_tags(videos, "channel_id").toDF("owner", "item")
    return similar_sets(channel_tags, min_jaccard, min_tags).toDF(
        "channel_a", "channel_b", "shared_tags", "jaccard"
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tags that appear on at least 1% of tagged videos."""
    return frequent_tags(read_table(spark, data_dir, "video_history"))


def tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring tag pairs with their lift (observed over expected co-occurrence)."""
    return cooccurring_tags(read_table(spark, data_dir, "video_history"))


def similar_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of competing channels, identified by similar tag sets."""
    return channels_with_similar_tags(read_table(spark, data_dir, "video_history"))


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tag usage in videos published in the last four weeks with the preceding four weeks."""
    return tag_trends(read_table(spark, data_dir, "video_history"))
