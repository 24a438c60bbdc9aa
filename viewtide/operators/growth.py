"""Growth metrics for a cumulative view counter sampled on irregular dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lag, lead


def daily_views(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the maximum ``view_count`` per key and date, or null if all counts are null.

    The result has at most one row per day for each key, so windows partitioned by key are safe from skew.
    """
    return readings.groupBy(*keys, "date_read").agg(
        F.max("view_count").alias("view_count")
    )


def observed_views(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``daily_views``, excluding dates with no view count."""
    return daily_views(readings.filter(col("view_count").isNotNull()), keys)


def with_growth(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add growth since each key's previous date. ``daily_df`` must have one row per key and date.

    Adds ``previous_date``, ``previous_view_count`` and ``daily_views_grow`` (views gained per day
    between the two dates). All three are null on a key's first date.
    """
    window = Window.partitionBy(*keys).orderBy("date_read")
    view_delta = col("view_count") - col("previous_view_count")
    return daily_df.withColumns(
        {
            "previous_date": lag("date_read").over(window),
            "previous_view_count": lag("view_count").over(window),
        }
    ).withColumn(
        "daily_views_grow", view_delta / datediff("date_read", "previous_date")
    )


def latest_growth(daily_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``with_growth`` row for each key's latest date."""
    is_last = (
        lead("date_read").over(Window.partitionBy(*keys).orderBy("date_read")).isNull()
    )
    return (
        with_growth(daily_df.withColumn("_is_last", is_last), keys)
        .filter("_is_last")
        .drop("_is_last")
    )
