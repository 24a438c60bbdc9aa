"""Channel profile history from search results: title, description and thumbnail."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, row_number, struct

from viewtide.functions.measures import latest_non_null
from viewtide.plans.aggregates import enriched_readings
from viewtide.sources.tables import read_table

VERSIONED_COLUMNS = ("channel_title", "description", "thumbnail_url")


def get_current_titles(search: DataFrame) -> DataFrame:
    """Return the latest non-null title for each channel in the search results."""
    return search.groupBy("channel_id").agg(latest_non_null("channel_title"))


def profile_versions(search: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension with one row per date range with an unchanged profile.

    Multiple profiles on one date are deduplicated by taking the maximum. ``valid_to`` is exclusive and
    null for the current version, so a channel's versions have no overlaps or gaps.
    """
    by_date = Window.partitionBy("channel_id").orderBy("date_read")
    all_dates = by_date.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    profiles = search.groupBy("channel_id", "date_read").agg(
        F.max(struct(*VERSIONED_COLUMNS)).alias("profile")
    )
    version_starts = profiles.withColumns(
        {
            "unchanged": col("profile").eqNullSafe(lag("profile").over(by_date)),
            "days_left": count("*").over(all_dates) - row_number().over(by_date) + 1,
        }
    ).filter(~col("unchanged"))
    next_start = lead("date_read").over(by_date)
    return version_starts.select(
        "channel_id",
        row_number().over(by_date).alias("version_no"),
        "profile.*",
        col("date_read").alias("valid_from"),
        next_start.alias("valid_to"),
        next_start.isNull().alias("is_current"),
        (col("days_left") - lead("days_left", default=0).over(by_date)).alias(
            "days_seen"
        ),
    )


def enrich_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each channel snapshot to every search profile of its channel."""
    channels = read_table(spark, data_dir, "channel_history")
    return enriched_readings(channels, read_table(spark, data_dir, "search_history"))


def channel_profile_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions of each channel's profile with their validity date ranges."""
    return profile_versions(read_table(spark, data_dir, "search_history"))
