"""Forecasts of each channel's lifetime views, with a backtest on the last week of data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    max_by,
    median,
    sequence,
    when,
    zeroifnull,
)

from viewtide.operators.growth import observed_views, with_growth
from viewtide.operators.latest import last_date_read
from viewtide.sources.tables import read_table

HORIZON_DAYS = 7
# The backtest only evaluates channels with at least this many observed dates.
MIN_DATES = 14
TREND_STEPS = 14


def forecast_views(
    channels: DataFrame,
    cutoff: Column,
    horizon_days: int = HORIZON_DAYS,
    min_dates: int = 1,
) -> DataFrame:
    """Forecast views for each of the ``horizon_days`` after ``cutoff``, using only readings up to the cutoff.

    Extrapolates a channel's latest count by the median daily growth of its last ``TREND_STEPS`` readings, which is
    robust to one-off spikes and corrections. A single date gives a flat trend. Channels need view counts on at
    least ``min_dates`` dates.
    """
    history = observed_views(
        channels.filter(col("date_read") <= cutoff), ["channel_id"]
    )
    is_recent = (
        lead("date_read", TREND_STEPS)
        .over(Window.partitionBy("channel_id").orderBy("date_read"))
        .isNull()
    )
    trends = (
        with_growth(history.withColumn("is_recent", is_recent), ["channel_id"])
        .groupBy("channel_id")
        .agg(
            count("*").alias("dates"),
            F.max("date_read").alias("last_date"),
            max_by("view_count", "date_read").alias("last_views"),
            median(when(col("is_recent"), col("daily_views_grow"))).alias("trend"),
        )
        .filter(col("dates") >= min_dates)
    )
    predicted = col("last_views") + zeroifnull("trend") * datediff(
        "forecast_date", "last_date"
    )
    return (
        trends.withColumn("days_ahead", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("forecast_date", date_add(cutoff, "days_ahead"))
        .select(
            "channel_id",
            "forecast_date",
            "last_views",
            predicted.alias("predicted_views"),
        )
    )


def outlook(channels: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Forecast the ``horizon_days`` after the table's latest view count, for every channel with a view count."""
    observed = channels.filter(col("view_count").isNotNull())
    return forecast_views(observed, last_date_read(observed), horizon_days)


def backtest(channels: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Hold out the last ``horizon_days``, forecast them, and join the actual views for comparison."""
    observed = channels.filter(col("view_count").isNotNull())
    cutoff = date_sub(last_date_read(observed), horizon_days)
    actual = observed_views(observed.filter(col("date_read") > cutoff), ["channel_id"])
    return (
        forecast_views(observed, cutoff, horizon_days, MIN_DATES)
        .join(
            actual.toDF("channel_id", "forecast_date", "actual_views"),
            ["channel_id", "forecast_date"],
            "left",
        )
        .select(
            "channel_id",
            "forecast_date",
            "last_views",
            "actual_views",
            "predicted_views",
        )
    )


def forecast_channel_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's forecast and actual views for the last week of data."""
    return backtest(read_table(spark, data_dir, "channel_history"))


def channel_view_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each channel's views for the week after the latest data."""
    return outlook(read_table(spark, data_dir, "channel_history"))
