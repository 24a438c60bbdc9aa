"""Consistency checks across the silver tables and the crawled playlists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from viewtide.operators.joins import splittable_join
from viewtide.operators.unions import union_with_source
from viewtide.sources.dated_table import distinct_dates, read_on
from viewtide.sources.tables import read_history, read_table


def daily_agreement(
    search: DataFrame, channels: DataFrame, videos: DataFrame
) -> DataFrame:
    """Count the channels that joins would drop or duplicate on each date, including dates with no data."""
    tables = {"search": search, "channels": channels, "videos": videos}
    rows = union_with_source(
        {
            kind: table.select("date_read", "channel_id")
            for kind, table in tables.items()
        },
        "kind",
    )
    per_channel = (
        rows.filter(col("channel_id").isNotNull())
        .groupBy("date_read", "channel_id")
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in tables))
    )
    in_search, in_channels, in_videos = (col(kind) > 0 for kind in tables)
    checks = {
        "searched": in_search,
        "measured": in_channels,
        "with_videos": in_videos,
        "search_only": in_search & ~in_channels,
        "stats_only": in_channels & ~in_search,
        "video_orphans": in_videos & ~in_channels,
        "repeated_profiles": col("search") > 1,
        "repeated_readings": col("channels") > 1,
    }
    per_date = per_channel.groupBy("date_read").agg(
        *(count_if(check).alias(name) for name, check in checks.items())
    )
    date_range = rows.agg(
        sequence(F.min("date_read"), F.max("date_read")).alias("dates")
    )
    return (
        date_range.select(explode("dates").alias("date_read"))
        .join(per_date, "date_read", "left")
        .fillna(0)
    )


def lookup_chain(
    search: DataFrame, channels: DataFrame, videos: DataFrame, playlist_items: DataFrame
) -> DataFrame:
    """Join search hits to channels, uploads playlists, playlist items and videos within each date.

    ``listings`` counts a video's playlist entries and ``fetched`` indicates whether it was read that
    day. Each input is deduplicated before joining, so duplicate rows cannot cause fan-out.

    Merge hints prevent broadcast joins. IDs that repeat daily compress well in Parquet, so Spark would mistake
    millions of rows for a small table and collect them on the driver.
    """
    # Playlist items cover far fewer dates, so prune the other tables to those dates.
    on_playlist_dates = read_on(
        distinct_dates(playlist_items.dropna(subset=["date_read"]))
    )
    search, channels, videos = (
        table.filter(on_playlist_dates) for table in (search, channels, videos)
    )
    hits = search.select("date_read", "channel_id").dropna().distinct().hint("merge")
    uploads = channels.select(
        "date_read", "channel_id", col("related_playlists.uploads").alias("playlist_id")
    )
    playlists = splittable_join(
        uploads.dropna().distinct(), hits, ["date_read", "channel_id"], "left_semi"
    )
    entries = (
        playlist_items.select("date_read", "playlist_id", "content_details.video_id")
        .dropna()
        .groupBy("date_read", "playlist_id", "video_id")
        .agg(count("*").alias("listings"))
    )
    fetched_videos = (
        videos.select("date_read", "video_id")
        .distinct()
        .withColumn("fetched", lit(True))
    )
    listed_videos = splittable_join(
        entries, playlists.hint("merge"), ["date_read", "playlist_id"]
    )
    return (
        splittable_join(
            listed_videos,
            fetched_videos.hint("merge"),
            ["date_read", "video_id"],
            "left",
        )
        .fillna(False, ["fetched"])
        .select(
            "date_read", "channel_id", "playlist_id", "video_id", "listings", "fetched"
        )
    )


def linked_videos(
    search: DataFrame, channels: DataFrame, videos: DataFrame
) -> DataFrame:
    """Return the videos whose channel appears in both ``search`` and ``channels``, regardless of date."""
    linked = (
        channels.select("channel_id")
        .distinct()
        .join(search.select("channel_id").distinct(), "channel_id", "semi")
    )
    tracked_videos = videos.groupBy("channel_id", "video_id").agg(
        F.min("date_read").alias("first_seen"), F.max("date_read").alias("last_seen")
    )
    return splittable_join(tracked_videos, linked, ["channel_id"], "left_semi")


def cross_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily channel consistency across the three silver tables."""
    return daily_agreement(**read_history(spark, data_dir))


def capture_lookup_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's playlist videos for the searched channels, and whether they were fetched."""
    return lookup_chain(
        **read_history(spark, data_dir),
        playlist_items=read_table(spark, data_dir, "playlist_items")
    )


def linked_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the videos whose channel is in all three silver tables, with their first and last seen dates."""
    return linked_videos(**read_history(spark, data_dir))
