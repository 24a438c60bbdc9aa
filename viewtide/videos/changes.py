"""A change feed derived from each channel's daily video snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    bitwise_not,
    call_function,
    col,
    collect_list,
    desc_nulls_last,
    get,
    getbit,
    greatest,
    inline,
    lag,
    lead,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from viewtide.operators.growth import with_growth
from viewtide.operators.joins import splittable_join
from viewtide.sources.tables import read_table
from viewtide.videos.identity import VIDEO_KEY, max_over_readings, aggregate_per_video


def change_feed(videos: DataFrame) -> DataFrame:
    """Detect videos that appeared, vanished or were retitled between a channel's consecutive snapshots.

    To avoid building full snapshots or shuffling individual readings, each video is aggregated to one row of titles
    and day bitmaps, then checked against its channel's snapshot dates. Both arrays are bounded by the number of days.
    """
    snapshots = videos.select("channel_id", "date_read").distinct()
    channel_dates = snapshots.groupBy("channel_id").agg(
        sort_array(collect_list("date_read")).alias("dates")
    )
    # Changes can only occur between the snapshot before first_seen and the snapshot after last_seen.
    start_pos = greatest(array_position("dates", col("first_seen")) - 1, lit(1))
    end_pos = array_position("dates", col("last_seen")) + 1
    candidate_dates = F.slice(
        "dates", start_pos.cast("int"), (end_pos - start_pos + 1).cast("int")
    )

    def get_state(day: Column) -> Column:
        block, bit = _day_bitmap_position(day)
        matches = F.filter(
            "titles",
            lambda entry: (entry["block"] == block) & (getbit(entry["days"], bit) == 1),
        )
        return struct(day.alias("day"), get(matches, 0).alias("seen"))

    def detect_change(current: Column, index: Column) -> Column:
        previous = get("states", index - 1)
        change_type = (
            when(
                previous["seen"].isNull(),
                when(current["seen"].isNotNull() & (index > 0), "appeared"),
            )
            .when(current["seen"].isNull(), "vanished")
            .when(previous["seen"]["title"] != current["seen"]["title"], "retitled")
        )
        return _change_struct(
            change_type,
            previous["day"],
            current["day"],
            previous["seen"]["title"],
            current["seen"]["title"],
        )

    return (
        splittable_join(
            _title_day_bitmaps(videos), channel_dates.hint("merge"), ["channel_id"]
        )
        .select(*VIDEO_KEY, transform(candidate_dates, get_state).alias("states"))
        .select(*VIDEO_KEY, inline(transform("states", detect_change)))
        .filter(col("change_type").isNotNull())
        .select(
            "channel_id",
            "date_read",
            "video_id",
            "change_type",
            "previous_date",
            "old_title",
            "new_title",
        )
    )


def growth_around_retitles(videos: DataFrame) -> DataFrame:
    """Return each title change with the video's daily view growth immediately before and after it.

    Readings without a title are ignored, and each date uses its maximum title and view count. The change occurred between
    ``previous_date`` and ``date_read``, so the two adjacent intervals are compared. A missing interval yields null.
    """
    daily_readings = (
        videos.filter("title IS NOT NULL")
        .groupBy(*VIDEO_KEY, "date_read")
        .agg(max_over_readings("title"), max_over_readings("view_count"))
    )
    date_window = Window.partitionBy(*VIDEO_KEY).orderBy("date_read")
    intervals = with_growth(daily_readings, VIDEO_KEY).select(
        "channel_id",
        "video_id",
        "previous_date",
        "date_read",
        lag("title").over(date_window).alias("old_title"),
        col("title").alias("new_title"),
        lag("daily_views_grow").over(date_window).alias("daily_views_before"),
        lead("daily_views_grow").over(date_window).alias("daily_views_after"),
    )
    return intervals.filter("old_title != new_title")


def _day_bitmap_position(day: Column) -> tuple[Column, Column]:
    """Return the index of the 64-day block containing ``day`` and its bit offset within that block."""
    return shiftright(unix_date(day), 6), pmod(unix_date(day), 64)


def _title_day_bitmaps(videos: DataFrame) -> DataFrame:
    """Return each video's ``first_seen``, ``last_seen`` and per-block bitmaps of the days each title was the maximum."""
    block, bit = _day_bitmap_position(col("date_read"))
    title_bitmaps = videos.groupBy(*VIDEO_KEY, block.alias("block"), "title").agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit)).alias("days"),
        F.min("date_read").alias("first_seen"),
        F.max("date_read").alias("last_seen"),
    )
    title_window = Window.partitionBy(*VIDEO_KEY, "block").orderBy(
        desc_nulls_last("title")
    )
    assigned_days_mask = zeroifnull(
        bit_or("days").over(title_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return aggregate_per_video(
        title_bitmaps.repartition(*VIDEO_KEY).withColumn(
            "days", col("days").bitwiseAND(bitwise_not(assigned_days_mask))
        ),
        collect_list(when(col("days") != 0, struct("block", "days", "title"))).alias(
            "titles"
        ),
        F.min("first_seen").alias("first_seen"),
        max_over_readings("last_seen"),
    )


def _change_struct(
    change_type: Column,
    previous_date: Column,
    date_read: Column,
    old_title: Column,
    new_title: Column,
) -> Column:
    return struct(
        change_type.alias("change_type"),
        previous_date.alias("previous_date"),
        date_read.alias("date_read"),
        old_title.alias("old_title"),
        new_title.alias("new_title"),
    )


def video_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos that appeared, vanished or were retitled between a channel's snapshots."""
    return change_feed(read_table(spark, data_dir, "video_history"))


def retitle_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each retitled video's daily view growth before and after the title change."""
    return growth_around_retitles(read_table(spark, data_dir, "video_history"))
