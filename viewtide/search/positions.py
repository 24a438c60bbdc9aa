"""Channel positions in search results and how they change between captures."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    arrays_zip,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lag,
    min_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    when,
    zeroifnull,
)

from viewtide.functions.utc import week_start
from viewtide.operators.joins import splittable_join
from viewtide.operators.latest import max_row_per_key
from viewtide.operators.ranking import first_per_group, top_per_group
from viewtide.operators.sequences import run_key
from viewtide.search.hits import search_results
from viewtide.session import materialize
from viewtide.sources.captures import latest_capture_per_day
from viewtide.sources.tables import read_table

TOP_CHANNELS = 5


def most_popular_hits(
    landing: DataFrame, channels: DataFrame, limit: int = TOP_CHANNELS
) -> DataFrame:
    """Return the top ``limit`` channels by subscribers in each phrase's latest search, skipping any without stats."""
    latest_search_df = first_per_group(
        search_results(landing), ["phrase"], [desc("captured_at")]
    )
    hits_df = (
        latest_search_df.select(
            "phrase",
            posexplode(arrays_zip("channel_ids", "channel_titles")).alias(
                "place", "hit"
            ),
        )
        .groupBy("phrase", col("hit.channel_ids").alias("channel_id"))
        .agg(
            min_by("hit.channel_titles", "place").alias("channel_title"),
            (F.min("place") + 1).alias("search_position"),
        )
        .filter(col("channel_id").isNotNull())
    )
    latest_stats_df = max_row_per_key(
        channels, ["channel_id"], ["date_read", "view_count", "subscriber_count"]
    )
    order_by = [
        desc_nulls_last("subscriber_count"),
        desc_nulls_last("view_count"),
        "search_position",
    ]
    top_df = top_per_group(
        splittable_join(hits_df, latest_stats_df, ["channel_id"]),
        ["phrase"],
        order_by,
        limit,
        "popularity_rank",
    )
    return top_df.select(
        "phrase",
        "popularity_rank",
        "channel_id",
        "channel_title",
        "search_position",
        "subscriber_count",
        "view_count",
    )


def position_moves(landing: DataFrame) -> DataFrame:
    """Classify channel position changes between a phrase's consecutive daily captures: entered, left, up, down or same."""
    phrase_window = Window.partitionBy("phrase").orderBy("date_read")
    capture_pairs_df = (
        latest_capture_per_day(search_results(landing))
        .select(
            "phrase",
            "date_read",
            lag("date_read").over(phrase_window).alias("previous_date"),
            array(lag("channel_ids").over(phrase_window), "channel_ids").alias("lists"),
        )
        .filter(col("previous_date").isNotNull())
    )
    previous_position = col("position_before")
    current_position = col("position_now")
    movement = (
        when(previous_position.isNull(), "entered")
        .when(current_position.isNull(), "left")
        .when(current_position < previous_position, "up")
        .when(current_position > previous_position, "down")
        .otherwise("same")
    )
    return (
        capture_pairs_df.select("*", posexplode("lists").alias("side", "list"))
        .select("*", posexplode("list").alias("place", "channel_id"))
        .filter(col("channel_id").isNotNull())
        .groupBy("phrase", "date_read", "channel_id", "previous_date")
        .agg(
            *(
                F.min(when(col("side") == side, col("place") + 1)).alias(name)
                for side, name in enumerate(("position_before", "position_now"))
            )
        )
        .withColumn("movement", movement)
    )


def presence_spells(search: DataFrame) -> DataFrame:
    """Find each channel's streaks of consecutive capture days. Dates with no captures do not break a streak."""
    calendar_df = (
        search.select("date_read")
        .distinct()
        .agg(sort_array(collect_list("date_read")).alias("dates"))
    )
    capture_days_df = calendar_df.select(
        posexplode("dates").alias("day_no", "date_read"),
        array_max("dates").alias("last_capture"),
    )
    return (
        splittable_join(
            search.select("channel_id", "date_read").distinct(),
            capture_days_df,
            ["date_read"],
        )
        .withColumn("spell", run_key(["channel_id"], col("day_no")))
        .groupBy("channel_id", "spell")
        .agg(
            F.min("date_read").alias("first_date"),
            F.max("date_read").alias("last_date"),
            count("*").alias("days_present"),
            bool_or(col("date_read") == col("last_capture")).alias("ongoing"),
        )
        .withColumn(
            "spell",
            row_number().over(Window.partitionBy("channel_id").orderBy("spell")),
        )
        .withColumnRenamed("spell", "spell_no")
    )


def cohort_retention(search: DataFrame) -> DataFrame:
    """Compute weekly retention through the latest week, with channel cohorts defined by the ISO week first seen.

    The ``opening_cohort`` contains every channel seen in the first week, so it may include channels that were
    not new. A week with ``captured`` false has a share of 0, which reflects missing data rather than churn.
    """
    channel_weeks_df = search.select(
        "channel_id", week_start("date_read").alias("week")
    ).distinct()
    cohort_counts_df = materialize(
        channel_weeks_df.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("channel_id"))
        )
        .groupBy("cohort_week", "week")
        .agg(count("*").alias("channels"))
    )
    captured_weeks = col("calendar")
    cohort_grid_df = (
        cohort_counts_df.filter("week = cohort_week")
        .selectExpr("cohort_week", "channels AS cohort_size")
        .withColumn("calendar", cohort_counts_df.agg(collect_set("week")).scalar())
        .withColumn(
            "week",
            explode(
                sequence(
                    "cohort_week", array_max(captured_weeks), expr("INTERVAL 7 DAYS")
                )
            ),
        )
    )
    return cohort_grid_df.join(
        cohort_counts_df, ["cohort_week", "week"], "left"
    ).select(
        "cohort_week",
        (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        zeroifnull("channels").alias("channels"),
        (zeroifnull("channels") / col("cohort_size")).alias("retained_share"),
        (col("cohort_week") == array_min(captured_weeks)).alias("opening_cohort"),
        array_contains(captured_weeks, col("week")).alias("captured"),
    )


def top_channels_per_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most popular channels for each tracked search phrase."""
    landing = read_table(spark, data_dir, "landing_files")
    return most_popular_hits(landing, read_table(spark, data_dir, "channel_history"))


def search_position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how channels enter, leave and change position in each phrase's search results."""
    return position_moves(read_table(spark, data_dir, "landing_files"))


def search_presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's streaks of continuous presence in the search results."""
    return presence_spells(read_table(spark, data_dir, "search_history"))


def search_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report channel retention in the search results by first-seen week."""
    return cohort_retention(read_table(spark, data_dir, "search_history"))
