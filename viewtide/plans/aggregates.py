"""Transformations that build the four gold aggregates from the silver tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, month, weekofyear, year

from viewtide.functions.measures import views_per_video
from viewtide.functions.utc import utc_date
from viewtide.operators.growth import daily_views, latest_growth
from viewtide.operators.joins import hybrid_blocked_join, splittable_join
from viewtide.operators.latest import rows_on_latest_date
from viewtide.session import materialize

# Columns that the aggregates use from the silver search, channels and videos tables, respectively.
PROFILE_COLUMNS = (
    "channel_title",
    "description",
    "publish_time",
    "published_at",
    "thumbnail_url",
)
READING_COLUMNS = (
    "subscriber_count",
    "video_count",
    "view_count",
    "topic_categories",
    "topic_ids",
)
UPLOAD_COLUMNS = ("channel_id", "channel_title", "title", "published_at")

# If a channel has more profiles than this, its readings are joined to them in blocks of this size.
READINGS_PER_BLOCK = 32


def _distinct_profiles(search: DataFrame) -> DataFrame:
    """Return each channel's distinct profiles across all search results."""
    return (
        search.filter("channel_id IS NOT NULL")
        .select("channel_id", *PROFILE_COLUMNS)
        .distinct()
    )


def enriched_readings(channels: DataFrame, search: DataFrame) -> DataFrame:
    """Join every distinct reading to every distinct profile of its channel.

    Both sides are deduplicated before the many-to-many join, so the result needs no deduplication.
    """
    readings = channels.select("channel_id", "date_read", *READING_COLUMNS).distinct()
    return hybrid_blocked_join(
        readings,
        materialize(_distinct_profiles(search)),
        ["channel_id"],
        READINGS_PER_BLOCK,
    )


def build_popularity(channels: DataFrame, search: DataFrame) -> DataFrame:
    """Return the distinct readings from each channel's latest date, with views per video, once per profile."""
    return _popularity_with_profiles(channels, materialize(_distinct_profiles(search)))


def channel_growth(channels: DataFrame) -> DataFrame:
    """Return one row per channel with its latest two dates, their view counts, and the views gained per day."""
    return latest_growth(daily_views(channels, ["channel_id"]), ["channel_id"])


def build_growth(channels: DataFrame, search: DataFrame) -> DataFrame:
    """Return each channel's latest growth, once per profile. Profiles are joined last so fan-out cannot distort it."""
    return _growth_with_profiles(channels, _distinct_profiles(search))


def build_popularity_and_growth(
    channels: DataFrame, search: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the popularity and growth tables with a single scan of ``search``."""
    profiles = materialize(_distinct_profiles(search))
    return _popularity_with_profiles(channels, profiles), _growth_with_profiles(
        channels, profiles
    )


def _popularity_with_profiles(channels: DataFrame, profiles: DataFrame) -> DataFrame:
    latest = (
        rows_on_latest_date(channels, ["channel_id"])
        .select("channel_id", *READING_COLUMNS)
        .distinct()
    )
    return hybrid_blocked_join(
        latest, profiles, ["channel_id"], READINGS_PER_BLOCK
    ).select(
        "channel_title",
        "channel_id",
        "video_count",
        "view_count",
        views_per_video(),
        "subscriber_count",
        "description",
        "thumbnail_url",
    )


def _growth_with_profiles(channels: DataFrame, profiles: DataFrame) -> DataFrame:
    return splittable_join(profiles, channel_growth(channels), ["channel_id"]).select(
        "channel_title",
        "channel_id",
        "daily_views_grow",
        "description",
        "thumbnail_url",
    )


def _count_readings_by_period(
    videos: DataFrame, **periods: Callable[[Column], Column]
) -> DataFrame:
    publish_date = utc_date("published_at")
    period_cols = (
        extract(publish_date).alias(name)
        for name, extract in {"year_published": year, **periods}.items()
    )
    return videos.groupBy("channel_id", "channel_title", *period_cols).agg(
        count("title").alias("videos")
    )


def build_monthly_uploads(videos: DataFrame) -> DataFrame:
    """Count readings with a non-null title per channel and publication month. A video read n times counts n times."""
    return _count_readings_by_period(videos, month_published=month)


def build_weekly_uploads(videos: DataFrame) -> DataFrame:
    """Count readings with a non-null title per channel, calendar year and ISO week number of publication."""
    return _count_readings_by_period(videos, week_published=weekofyear)


def build_monthly_and_weekly_uploads(videos: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roll up the monthly and weekly upload tables from a single scan of ``videos``."""
    counts = materialize(
        _count_readings_by_period(
            videos, month_published=month, week_published=weekofyear
        )
    )
    return sum_uploads(counts.drop("week_published")), sum_uploads(
        counts.drop("month_published")
    )


def sum_uploads(counts: DataFrame) -> DataFrame:
    """Sum partial monthly or weekly counts computed from disjoint sets of readings."""
    return counts.groupBy(*counts.drop("videos").columns).agg(
        F.sum("videos").alias("videos")
    )
