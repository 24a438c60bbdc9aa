"""Video region restrictions, read from raw captures because silver does not store them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    inline,
    zeroifnull,
)

from viewtide.functions.parsing import parse_count
from viewtide.operators.joins import splittable_join
from viewtide.operators.latest import max_row_per_key
from viewtide.session import materialize
from viewtide.sources.captures import filter_captures, filter_valid_files
from viewtide.sources.tables import read_table
from viewtide.videos.identity import VIDEO_KEY

_ITEM_FIELDS = """
    id string, snippet struct<channelId string>, statistics struct<viewCount string>,
    contentDetails struct<regionRestriction struct<blocked array<string>>>
"""


def blocked_by_region(landing: DataFrame) -> DataFrame:
    """Count blocked videos, their channels and their views per region, as of each video's latest capture date.

    Lifted restrictions are excluded, as are items with a null video ID or channel ID.
    """
    readings = materialize(
        filter_valid_files(filter_captures(landing, "videos"), _ITEM_FIELDS)
        .select("date_read", inline("items"))
        .select(
            col("id").alias("video_id"),
            col("snippet.channelId").alias("channel_id"),
            "date_read",
            parse_count("statistics.viewCount").alias("view_count"),
            "contentDetails.regionRestriction.blocked",
        )
        .dropna(subset=VIDEO_KEY)
    )
    blocked_regions = (
        readings.select(*VIDEO_KEY, "date_read", explode("blocked").alias("region"))
        .dropna()
        .distinct()
    )
    latest_readings = max_row_per_key(readings, VIDEO_KEY, ["date_read", "view_count"])
    return (
        splittable_join(blocked_regions, latest_readings, [*VIDEO_KEY, "date_read"])
        .groupBy("region")
        .agg(
            count("*").alias("videos"),
            count_distinct("channel_id").alias("channels"),
            zeroifnull(F.sum("view_count")).alias("views"),
        )
    )


def region_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of blocked videos per region, with their channel count and total views."""
    return blocked_by_region(read_table(spark, data_dir, "landing_files"))
