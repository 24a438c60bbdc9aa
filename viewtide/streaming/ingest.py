"""Streaming ingestion from landing directly to silver, so that late or repeated captures are not lost."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, when
from pyspark.sql.streaming import StreamingQuery

from viewtide.operators.unions import union_with_source
from viewtide.plans.lakehouse import Lakehouse
from viewtide.plans.silver import merge_files
from viewtide.schemas import KINDS
from viewtide.session import run_concurrently, staged
from viewtide.sources.captures import filter_captures
from viewtide.streaming.runner import start, stream_table


def ingest_batch(lake: Lakehouse, landing: DataFrame) -> None:
    """Merge the valid captures in a batch of landing files into silver. File names determine the affected dates."""
    captures = filter_captures(landing).select("folder", "date_read", "body")
    observation = Observation()
    date_aggs = (
        collect_set(when(col("folder") == kind, col("date_read"))).alias(kind)
        for kind in KINDS
    )
    # Stage the micro-batch to avoid rereading the source for each kind. Caching would store it uncompressed.
    with staged(captures.observe(observation, *date_aggs), "batch") as files:
        dates_by_kind = {
            kind: dates for kind, dates in observation.get.items() if dates
        }
        run_concurrently(
            lambda kind: merge_files(
                lake, kind, files.filter(col("folder") == kind), dates_by_kind[kind]
            ),
            dates_by_kind,
        )


def start_ingest(
    lake: Lakehouse, landing: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a single streaming query that merges all valid captures from ``landing`` into silver.

    The checkpoint tracks files, not dates. The merge only inserts rows missing from silver, so
    replaying a batch is idempotent and no deduplication state accumulates.
    """
    lake.create()
    return start(
        landing,
        f"{lake.root}/control/ingest",
        lambda batch_df, _: ingest_batch(lake, batch_df),
        every,
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing files into empty silver tables and return row counts and max views by kind, date and channel."""
    lake = Lakehouse.scratch(spark, "stream_ingest")
    start_ingest(
        lake, stream_table(spark, data_dir, "landing_files")
    ).awaitTermination()
    return (
        union_with_source(lake.read_silver(), "kind")
        .groupBy("kind", "date_read", "channel_id")
        .agg(count("*").alias("row_count"), F.max("view_count").alias("max_view_count"))
    )
