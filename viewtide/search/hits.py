"""Extract the channels from search captures in rank order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewtide.sources.captures import filter_captures, filter_valid_files


def search_results(landing: DataFrame) -> DataFrame:
    """Return one row per valid search capture, with ``channel_ids`` and ``channel_titles`` in rank order."""
    return filter_valid_files(
        filter_captures(landing, "search"),
        "snippet struct<channelId string, channelTitle string>",
    ).select(
        "phrase",
        "date_read",
        "captured_at",
        "bronze_name",
        col("items.snippet.channelId").alias("channel_ids"),
        col("items.snippet.channelTitle").alias("channel_titles"),
    )
