"""Summary tables maintained by streaming upserts.

These tables accept arbitrarily late data, so a watermark cannot bound a state store. The target table
holds the state instead. Incoming rows are projected to the table's schema, and a merge function (``fold_*``)
reduces existing and incoming rows to one per key, so results do not depend on arrival order or batch size.
The table records its last committed batch ID, so a batch replayed after a restart is skipped. Each job expects
a ``KeyedTable`` created with the matching merge function.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    forall,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from viewtide.channels.profiles import get_current_titles
from viewtide.functions.measures import views_per_video
from viewtide.functions.utc import utc_date, week_start
from viewtide.operators.growth import latest_growth, observed_views
from viewtide.operators.joins import splittable_join
from viewtide.plans.flatten import flatten_landing_folder
from viewtide.plans.incremental import COUNTER_COLUMNS, newest_counters
from viewtide.schemas import KINDS
from viewtide.session import materialize, new_scratch_path
from viewtide.sources.captures import filter_captures, with_parsed_response
from viewtide.sources.dated_table import distinct_dates, read_on
from viewtide.sources.keyed_table import MergeFn, KeyedTable
from viewtide.sources.tables import read_table
from viewtide.streaming.runner import start, stream_table
from viewtide.videos.identity import VIDEO_KEY

CHANNEL_KEY = ("channel_id",)
WEEK_KEY = ("channel_id", "week_start")
RUN_KEY = ("phrase", "date_read")

# These columns also break ties between same-day readings of a video: the greatest counts as the latest.
_CATALOG_VALUE_COLUMNS = ("view_count", "like_count", "comment_count", "title")
_ARRIVAL_COLUMNS = [f"{kind}_at" for kind in KINDS]


def _start_upserts(
    updates: DataFrame, table: KeyedTable, every: str | None
) -> StreamingQuery:
    # Store the checkpoint under the table path so that their batch IDs stay in sync.
    table.create(updates.schema)
    return start(updates, f"{table.path}/_checkpoint", table.upsert, every)


def fold_popularity(rows: DataFrame) -> DataFrame:
    """Return each channel's latest reading with its views per video."""
    return newest_counters(rows).select("*", views_per_video())


def start_popularity(
    readings: DataFrame, table: KeyedTable, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each channel's latest reading, including channels not yet seen in search results."""
    return _start_upserts(readings.select("channel_id", *COUNTER_COLUMNS), table, every)


def popularity_with_titles(table: KeyedTable, search: DataFrame) -> DataFrame:
    """Inner join the popularity table with the current channel titles from ``search``."""
    return get_current_titles(search).join(table.read(), "channel_id")


def fold_growth(rows: DataFrame) -> DataFrame:
    """Compute each channel's growth between its latest two dates. Late data can replace the previous reading."""
    previous_reading = struct(
        col("previous_date").alias("date_read"),
        col("previous_view_count").alias("view_count"),
    )
    readings = rows.select(
        "channel_id", inline(array(struct("date_read", "view_count"), previous_reading))
    )
    return latest_growth(observed_views(readings, CHANNEL_KEY), CHANNEL_KEY)


def start_growth(
    landing: DataFrame, table: KeyedTable, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts each channel's latest growth as channel captures arrive."""
    readings = flatten_landing_folder(landing, "channels").select(
        "channel_id", "date_read", "view_count"
    )
    updates = readings.dropna().withColumns(
        {
            "previous_date": lit(None).cast("date"),
            "previous_view_count": lit(None).cast("bigint"),
        }
    )
    return _start_upserts(updates, table, every)


def fold_catalog(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per video with its first and last seen dates, reading count and latest values."""
    merged = rows.groupBy(*VIDEO_KEY).agg(
        F.min("first_seen").alias("first_seen"),
        F.sum("readings").alias("readings"),
        F.max(struct("last_seen", *_CATALOG_VALUE_COLUMNS)).alias("newest"),
    )
    latest_values = (f"newest.{column}" for column in _CATALOG_VALUE_COLUMNS)
    return merged.select(
        "channel_id",
        "video_id",
        "first_seen",
        "newest.last_seen",
        "readings",
        *latest_values,
    )


def catalog_changes(readings: DataFrame) -> DataFrame:
    """Project video readings to the catalog schema."""
    date_read = col("date_read")
    return readings.select(
        *VIDEO_KEY,
        date_read.alias("first_seen"),
        date_read.alias("last_seen"),
        lit(1).alias("readings"),
        *_CATALOG_VALUE_COLUMNS,
    )


def start_catalog(
    readings: DataFrame, table: KeyedTable, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the catalog of all videos seen so far."""
    return _start_upserts(catalog_changes(readings), table, every)


def fold_run_status(rows: DataFrame) -> DataFrame:
    """Compute each kind's first valid arrival, the damaged file count and the completion time per phrase and date."""
    return (
        rows.groupBy(*RUN_KEY)
        .agg(
            *(F.min(column).alias(column) for column in _ARRIVAL_COLUMNS),
            F.sum("damaged_files").alias("damaged_files"),
        )
        .withColumn("complete", forall(array(*_ARRIVAL_COLUMNS), isnotnull))
        .withColumn("ready_at", when(col("complete"), greatest(*_ARRIVAL_COLUMNS)))
    )


def start_run_status(
    landing: DataFrame, table: KeyedTable, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the status of each daily capture as its files arrive."""
    is_valid = col("items").isNotNull()
    updates = with_parsed_response(filter_captures(landing)).select(
        *RUN_KEY,
        *(
            when(is_valid & (col("folder") == kind), col("landed_at")).alias(
                f"{kind}_at"
            )
            for kind in KINDS
        ),
        (~is_valid).cast("int").alias("damaged_files"),
    )
    return _start_upserts(updates, table, every)


def fold_weekly_uploads(rows: DataFrame) -> DataFrame:
    """Sum the new video counts and take the first and last upload times per channel and week."""
    upload_range_aggs = F.min("first_upload").alias("first_upload"), F.max(
        "last_upload"
    ).alias("last_upload")
    return rows.groupBy(*WEEK_KEY).agg(
        F.sum("videos").alias("videos"), *upload_range_aggs
    )


def counted_videos(weekly_table: KeyedTable) -> KeyedTable:
    """Return the nested table of videos already counted in ``weekly_table``, sorted by week for data skipping."""
    return KeyedTable(
        weekly_table.spark,
        f"{weekly_table.path}/_videos",
        lambda rows: rows.orderBy("week_start", "video_id"),
    )


def start_weekly_uploads(
    readings: DataFrame, table: KeyedTable, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains exact distinct video counts per channel and publish week.

    Each batch is deduplicated against ``counted_videos`` for the weeks it covers, so only new videos are counted.
    """
    counted_table = counted_videos(table)
    dedup_key = [*WEEK_KEY, "video_id"]
    with_publish_time = readings.filter("published_at IS NOT NULL")
    updates = with_publish_time.withColumn(
        "week_start", week_start(utc_date("published_at"))
    ).select(*dedup_key, "published_at")

    def aggregate_upload_times(rows: DataFrame) -> DataFrame:
        published_at = col("published_at")
        return rows.groupBy(*dedup_key).agg(
            F.min(published_at).alias("first_upload"),
            F.max(published_at).alias("last_upload"),
        )

    def upsert_batch(rows: DataFrame, batch_id: int) -> None:
        videos = materialize(aggregate_upload_times(rows))
        existing_videos = counted_table.read().filter(
            read_on(distinct_dates(videos, "week_start"), "week_start")
        )
        increments = splittable_join(
            videos, existing_videos.withColumn("videos", lit(0)), dedup_key, "left"
        )
        increments = materialize(increments.fillna(1, ["videos"]))
        # Order matters: a batch replayed after a failure between these upserts must still see its videos as new.
        table.upsert(increments, batch_id)
        counted_table.upsert(
            increments.filter("videos = 1").select(*dedup_key), batch_id
        )

    table.create(aggregate_upload_times(updates).withColumn("videos", lit(1)).schema)
    counted_table.create(updates.select(*dedup_key).schema)
    return start(updates, f"{table.path}/_checkpoint", upsert_batch, every)


def _run_until_caught_up(
    start_job: Callable[..., StreamingQuery], merge_fn: MergeFn, stream: DataFrame
) -> KeyedTable:
    """Process all available data from ``stream`` into a new scratch table and return the table."""
    table = KeyedTable(
        stream.sparkSession,
        new_scratch_path(stream.sparkSession, "live_table"),
        merge_fn,
    )
    start_job(stream, table).awaitTermination()
    return table


def stream_pop_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all channel readings and return the popularity table, with one row per channel."""
    table = _run_until_caught_up(
        start_popularity,
        fold_popularity,
        stream_table(spark, data_dir, "channel_history"),
    )
    return popularity_with_titles(table, read_table(spark, data_dir, "search_history"))


def stream_growing_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landing files and return the channel growth table."""
    return _run_until_caught_up(
        start_growth, fold_growth, stream_table(spark, data_dir, "landing_files")
    ).read()


def stream_video_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all video readings and return the video catalog."""
    return _run_until_caught_up(
        start_catalog, fold_catalog, stream_table(spark, data_dir, "video_history")
    ).read()


def stream_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landing files and return the completion status and time of each phrase's daily capture."""
    return _run_until_caught_up(
        start_run_status,
        fold_run_status,
        stream_table(spark, data_dir, "landing_files"),
    ).read()


def stream_uploads_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all video readings and return the weekly upload counts."""
    return _run_until_caught_up(
        start_weekly_uploads,
        fold_weekly_uploads,
        stream_table(spark, data_dir, "video_history"),
    ).read()
