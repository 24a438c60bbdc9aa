"""Lakehouse maintenance: compact small files, vacuum superseded versions, and purge stale channels.

These jobs physically delete only files written by the current process. Data from earlier runs is removed
from the tables but stays on storage, and ``vacuum`` lists it for the storage owner to delete.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
    unix_date,
    when,
    zeroifnull,
)

from viewtide.functions.utc import utc_date
from viewtide.operators.unions import union_with_source, union_all
from viewtide.plans.gold import publish_all, refresh_gold
from viewtide.plans.lakehouse import Lakehouse
from viewtide.schemas import GOLD_SCHEMAS, KINDS
from viewtide.session import run_concurrently, materialize
from viewtide.sources import storage
from viewtide.sources.dated_table import SMALL_FILE_BYTES, distinct_dates
from viewtide.sources.keyed_table import KeyedTable
from viewtide.sources.tables import empty_table, read_history, read_table
from viewtide.streaming.ingest import ingest_batch
from viewtide.streaming.live_tables import catalog_changes, fold_catalog

STALE_DAYS = 30
RELEASE_INTERVAL = timedelta(days=7)

_STORAGE_STATS_SCHEMA = "cutoff_date date, table_name string, table_rows long, channels long, csv_rows long, stored_rows long"


def compact_silver(lake: Lakehouse, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
    """Compact date partitions with multiple small files. Rows and versions are unchanged, so gold stays current."""
    run_concurrently(lambda kind: lake.silver(kind).compact(small_file_bytes), KINDS)


def superseded_folders(
    lake: Lakehouse, live_tables: Sequence[KeyedTable] = ()
) -> list[str]:
    """List the folders left by superseded versions and failed writes."""
    tables = [*map(lake.silver, KINDS), *map(lake.gold, GOLD_SCHEMAS), *live_tables]
    return [folder for table in tables for folder in table.superseded_folders()]


def vacuum(lake: Lakehouse, live_tables: Sequence[KeyedTable] = ()) -> list[str]:
    """Compact live tables to one row per key and delete the ``superseded_folders``.

    Return the folders that were skipped because earlier runs wrote them. Run this between writes,
    once no query is reading an older version. Current rows are unaffected.
    """
    for table in live_tables:
        table.compact()
    return [
        folder
        for folder in superseded_folders(lake, live_tables)
        if not storage.discard(lake.spark, folder)
    ]


def channel_recency(
    silver_dfs: Mapping[str, DataFrame], stale_days: int = STALE_DAYS
) -> DataFrame:
    """Return each channel's ``last_read``, ``silver_rows`` and a ``stale`` flag relative to the latest read overall."""
    readings_df = union_all(
        df.select("channel_id", "date_read") for df in silver_dfs.values()
    )
    channels_df = materialize(
        readings_df.groupBy("channel_id").agg(
            F.max("date_read").alias("last_read"), count("*").alias("silver_rows")
        )
    )
    # Collect the value once; a subquery would be re-evaluated in every job that uses the result.
    (latest_day,) = channels_df.agg(F.max(unix_date("last_read"))).first()
    return channels_df.withColumn(
        "stale", lit(latest_day) - unix_date("last_read") > stale_days
    )


def purge_stale(lake: Lakehouse, stale_days: int = STALE_DAYS) -> DataFrame:
    """Delete stale channels from silver, republish gold, and return the pre-purge ``channel_recency``.

    Only date partitions that contain stale channels are rewritten. A partially deleted channel is still stale,
    so an interrupted purge can be completed by rerunning it.
    """
    recency_df = channel_recency(lake.read_silver(), stale_days)
    stale_df = materialize(
        recency_df.filter("stale AND channel_id IS NOT NULL").select(
            "channel_id", "last_read"
        )
    )
    (last_read,) = stale_df.agg(F.max("last_read")).first()
    run_concurrently(
        lambda kind: lake.silver(kind).delete(
            stale_df.select("channel_id"), until=last_read or date.min
        ),
        KINDS,
    )
    refresh_gold(lake)
    return recency_df


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily batches on top of the history, compact silver, and compare file counts before and after."""
    lake = Lakehouse.scratch(spark, "silver_compaction")
    lake.take_over(data_dir, as_is=True)
    landing_df = read_table(spark, data_dir, "landing_files")
    for day in distinct_dates(landing_df, utc_date("landed_at")):
        ingest_batch(lake, landing_df.filter(utc_date("landed_at") == day))

    def count_files(**count_exprs) -> DataFrame:
        files_df = union_with_source(
            {kind: lake.silver(kind).files() for kind in KINDS}, "kind"
        )
        return files_df.groupBy("kind", "date_read").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )

    before_df = materialize(count_files(files_before=count("*")))
    compact_silver(lake)
    after_df = count_files(
        files_after=count("*"),
        small_files_after=count_if(col("length") < SMALL_FILE_BYTES),
    )
    partition_stats_df = (
        union_with_source(lake.read_silver(), "kind")
        .groupBy("kind", "date_read")
        .agg(
            count("*").alias("row_count"),
            count_distinct("channel_id").alias("channels"),
            F.sum(zeroifnull("view_count").cast("decimal(28,0)")).alias("view_sum"),
            F.sum(zeroifnull(octet_length("description"))).alias("description_bytes"),
        )
    )
    return partition_stats_df.join(before_df, ["kind", "date_read"]).join(
        after_df, ["kind", "date_read"]
    )


def storage_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold and the video catalog at two cutoffs a week apart, and report storage stats after each vacuum."""
    lake = Lakehouse.scratch(spark, "storage_retention")
    history_dfs = read_history(spark, data_dir)
    catalog = KeyedTable(spark, f"{lake.root}/live/video_catalog", fold_catalog)
    (max_date,) = (
        union_all(df.select("date_read") for df in history_dfs.values())
        .agg(F.max("date_read"))
        .first()
    )
    stats_dfs = [empty_table(spark, _STORAGE_STATS_SCHEMA)]
    is_new = lit(True)
    for cutoff in (max_date - RELEASE_INTERVAL, max_date) if max_date else ():
        snapshot_dfs = {
            kind: df.filter(col("date_read") <= cutoff)
            for kind, df in history_dfs.items()
        }
        publish_all(lake, snapshot_dfs)
        catalog.upsert(
            catalog_changes(snapshot_dfs["videos"].filter(is_new)),
            batch=cutoff.toordinal(),
        )
        vacuum(lake, [catalog])
        stats_dfs.append(materialize(_storage_stats(lake, catalog, cutoff)))
        is_new = col("date_read") > cutoff
    return union_all(stats_dfs)


def purge_stale_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge channels not read for over 30 days from a copy of the history, and reconcile row counts per channel."""
    lake = Lakehouse.scratch(spark, "purge_stale_channels")
    lake.take_over(data_dir, as_is=True)
    before_df = purge_stale(lake).withColumnsRenamed(
        {"stale": "purged", "silver_rows": "rows_before"}
    )
    vacuum(lake)
    layers = {
        "silver_rows": lake.read_silver().values(),
        "gold_rows": [lake.gold(name).read() for name in GOLD_SCHEMAS],
    }
    after_df = (
        union_with_source(
            {
                layer: union_all(df.select("channel_id") for df in dfs)
                for layer, dfs in layers.items()
            },
            "layer",
        )
        .groupBy("channel_id")
        .agg(*(count_if(col("layer") == layer).alias(layer) for layer in layers))
    )
    return (
        before_df.join(after_df, "channel_id", "left")
        .fillna(0, list(layers))
        .selectExpr(
            "channel_id",
            "last_read",
            "purged",
            "rows_before - silver_rows AS rows_removed",
            *layers,
        )
    )


def _storage_stats(lake: Lakehouse, catalog: KeyedTable, cutoff: date) -> DataFrame:
    """Count each table's current rows, distinct channels, CSV records, and rows across all retained files."""

    def count_rows(**source_dfs: DataFrame) -> DataFrame:
        combined_df = union_with_source(
            {source: df.select("channel_id") for source, df in source_dfs.items()},
            "form",
        )
        channel_count = count_distinct(
            when(col("form") == "table", col("channel_id"))
        ).alias("channels")
        row_counts = (
            count_if(col("form") == source).alias(f"{source}_rows")
            for source in ("table", "csv", "stored")
        )
        return combined_df.agg(channel_count, *row_counts)

    stored_df = lake.spark.read.schema(catalog.read().schema).parquet(
        catalog.data_folder, recursiveFileLookup=True
    )
    stats_by_table = {
        "video_catalog": count_rows(table=catalog.read(), stored=stored_df)
    }
    for table in map(lake.gold, GOLD_SCHEMAS):
        stats_by_table[table.name] = count_rows(
            table=table.read(), csv=table.read_copy(), stored=table.read_all_files()
        )
    return union_with_source(stats_by_table, "table_name").withColumn(
        "cutoff_date", lit(cutoff)
    )
