"""Time series of each channel's lifetime views. All windows run over one row per channel and date."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)

from viewtide.operators.growth import observed_views, with_growth
from viewtide.plans.aggregates import channel_growth
from viewtide.sources.tables import read_table

TRAILING_DAYS = 7
SPIKE_FACTOR = 8
MILESTONES = tuple(10**power for power in range(2, 19))


def compute_view_growth(channels: DataFrame) -> DataFrame:
    """Compute each channel's view growth between successive dates with a known view count."""
    return with_growth(observed_views(channels, ["channel_id"]), ["channel_id"])


def growth_series(channels: DataFrame) -> DataFrame:
    """Compute the views gained per day at each snapshot, and the rolling mean over seven calendar days."""
    week_window = (
        Window.partitionBy("channel_id")
        .orderBy(unix_date("date_read"))
        .rangeBetween(1 - TRAILING_DAYS, 0)
    )
    elapsed_days = datediff("date_read", "previous_date")
    views_gained = col("view_count") - col("previous_view_count")
    return compute_view_growth(channels).select(
        "channel_id",
        "date_read",
        "view_count",
        elapsed_days.alias("days_since_previous"),
        "daily_views_grow",
        (
            F.sum(views_gained).over(week_window)
            / F.sum(elapsed_days).over(week_window)
        ).alias("mean_grow_7d"),
    )


def filled_series(channels: DataFrame) -> DataFrame:
    """Forward-fill and interpolate views for every day from a channel's first to its last known view count."""
    by_date = Window.partitionBy("channel_id").orderBy("date_read")
    intervals = observed_views(channels, ["channel_id"]).withColumns(
        {
            "days": coalesce(
                datediff(lead("date_read").over(by_date), "date_read"), lit(1)
            ),
            "gained": coalesce(
                lead("view_count").over(by_date) - col("view_count"), lit(0)
            ),
        }
    )
    elapsed = col("days_since_reading")
    return intervals.withColumn(
        "days_since_reading", explode(sequence(lit(0), col("days") - 1))
    ).select(
        "channel_id",
        date_add("date_read", elapsed).alias("calendar_date"),
        (elapsed == 0).alias("observed"),
        elapsed,
        col("view_count").alias("views_carried"),
        (
            col("view_count") + col("gained").cast("double") * elapsed / col("days")
        ).alias("views_interpolated"),
    )


def view_anomalies(
    channels: DataFrame, spike_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Return the snapshots where views dropped, or growth exceeded ``spike_factor`` times the channel's median."""
    growth = col("daily_views_grow")
    median = col("median_grow")
    anomaly = when(growth < 0, "drop").when(
        (median > 0) & (growth > spike_factor * median), "spike"
    )
    return (
        compute_view_growth(channels)
        .withColumn(
            "median_grow", F.median(growth).over(Window.partitionBy("channel_id"))
        )
        .select("channel_id", "date_read", anomaly.alias("anomaly"), growth, median)
        .filter(col("anomaly").isNotNull())
    )


def milestones(channels: DataFrame) -> DataFrame:
    """Find when each channel's subscriber count first reached each power of ten, starting at 100.

    A milestone was reached after ``previous_date``, the previous date with a count, and on or before ``date_read``.
    Each date uses its maximum count. Milestones already met in the first snapshot or regained after a drop are excluded.
    """
    by_date = Window.partitionBy("channel_id").orderBy("date_read")
    count = col("subscriber_count")
    previous_max = col("record")
    reached = F.filter(
        lit(list(MILESTONES)),
        lambda milestone: (previous_max < milestone) & (milestone <= count),
    )
    return (
        channels.filter(count.isNotNull())
        .groupBy("channel_id", "date_read")
        .agg(F.max(count).alias("subscriber_count"))
        .withColumn("previous_date", lag("date_read").over(by_date))
        .withColumn(
            "record",
            F.max(count).over(by_date.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select(
            "channel_id",
            explode(reached).alias("milestone"),
            "previous_date",
            "date_read",
            count,
        )
    )


def channel_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's view growth at every snapshot, with a seven-day rolling mean."""
    return growth_series(read_table(spark, data_dir, "channel_history"))


def channel_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily view series per channel, for charts."""
    return filled_series(read_table(spark, data_dir, "channel_history"))


def channel_view_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the drops and spikes in lifetime views that would distort the growth table."""
    return view_anomalies(read_table(spark, data_dir, "channel_history"))


def growing_channels_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per channel, in search results or not, with the two snapshots used to compute its growth."""
    return channel_growth(read_table(spark, data_dir, "channel_history"))


def subscriber_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which channels first reached 100, 1,000 and higher powers of ten in subscribers."""
    return milestones(read_table(spark, data_dir, "channel_history"))
