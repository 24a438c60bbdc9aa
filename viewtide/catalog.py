"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from viewtide.audits import completeness, consistency, landing, payloads
from viewtide.channels import profiles, series, standings
from viewtide.models import categories, expected_views, forecast, segments
from viewtide.plans import (
    aggregates,
    bronze,
    dashboard,
    envelopes,
    flatten,
    gold,
    incremental,
    maintenance,
    nightly,
    silver,
)
from viewtide.search import network, positions
from viewtide.streaming import ingest, live_tables
from viewtide.videos import changes, performance, regions, sketches, tags, uploads

# Queries that run or preview a lakehouse job.
_JOBS = (
    bronze.landing_to_bronze,
    bronze.advance_watermarks,
    bronze.incremental_batch,
    bronze.bronze_collapse,
    envelopes.read_envelopes,
    envelopes.join_capture_pages,
    flatten.flatten_search,
    flatten.flatten_channels,
    flatten.flatten_videos,
    silver.bronze_to_silver,
    silver.bronze_to_silver_search,
    silver.bronze_to_silver_channels,
    silver.bronze_to_silver_videos,
    silver.silver_schema_evolution,
    silver.silver_backfill_days,
    silver.silver_merge,
    gold.pop_channels,
    gold.growing_channels,
    gold.uploads_month,
    gold.uploads_week,
    gold.silver_to_gold,
    gold.publish_gold,
    nightly.daily_run,
    nightly.daily_run_restart,
    nightly.first_run_bootstrap,
    nightly.carry_new_fields,
    maintenance.silver_compaction,
    maintenance.storage_retention,
    maintenance.purge_stale_channels,
    incremental.channel_current_upsert,
    incremental.gold_incremental_refresh,
    dashboard.dashboard_panels,
    landing.quarantine_landing_files,
    ingest.stream_ingest,
    live_tables.stream_pop_channels,
    live_tables.stream_growing_channels,
    live_tables.stream_video_catalog,
    live_tables.stream_run_completeness,
    live_tables.stream_uploads_week,
)

# Read-only queries, each mapped to the DataFrame transformation it calls.
_REPORTS = {
    landing.file_lineage: landing.lineage,
    landing.missed_late_files: landing.never_copied,
    landing.landing_latency: landing.arrival_delays,
    payloads.schema_drift_report: payloads.field_inventory,
    payloads.count_parse_audit: payloads.count_outcomes,
    consistency.cross_table_audit: consistency.daily_agreement,
    consistency.capture_lookup_chain: consistency.lookup_chain,
    consistency.linked_keys: consistency.linked_videos,
    completeness.silver_null_rates: completeness.null_rates,
    completeness.upload_coverage: completeness.uploads_against_counter,
    profiles.enrich_snapshots: aggregates.enriched_readings,
    profiles.channel_profile_versions: profiles.profile_versions,
    series.channel_daily_growth: series.growth_series,
    series.channel_series_filled: series.filled_series,
    series.channel_view_anomalies: series.view_anomalies,
    series.subscriber_milestones: series.milestones,
    series.growing_channels_snapshot: aggregates.channel_growth,
    standings.latest_snapshot: standings.latest_readings,
    standings.channel_leaderboard: standings.leaderboard,
    standings.topic_popularity: standings.topic_totals,
    standings.channel_scorecard: standings.scorecard,
    uploads.last_n_uploads: uploads.recent_uploads,
    uploads.uploads_month_distinct: uploads.videos_per_month,
    uploads.uploads_isoweek: uploads.videos_per_iso_week,
    uploads.upload_cadence: uploads.cadence,
    uploads.upload_view_lift: uploads.view_lift,
    performance.top_videos_per_channel: performance.most_viewed,
    performance.growing_videos: performance.fastest_growing,
    performance.view_decay: performance.gain_by_age,
    performance.engagement_by_length: performance.engagement,
    performance.publish_time_performance: performance.publish_slots,
    changes.video_change_log: changes.change_feed,
    changes.retitle_effect: changes.growth_around_retitles,
    regions.region_restrictions: regions.blocked_by_region,
    tags.approx_frequent_tags: tags.frequent_tags,
    tags.tag_pairs: tags.cooccurring_tags,
    tags.trending_tags: tags.tag_trends,
    tags.similar_channels: tags.channels_with_similar_tags,
    sketches.approx_distinct_videos: sketches.trailing_distinct,
    sketches.approx_view_quantiles: sketches.view_quantiles,
    positions.top_channels_per_phrase: positions.most_popular_hits,
    positions.search_position_changes: positions.position_moves,
    positions.search_presence_spells: positions.presence_spells,
    positions.search_retention: positions.cohort_retention,
    network.channel_niches: network.niches,
    network.channel_centrality: network.centrality,
    network.phrase_yield: network.cost_and_reach,
    forecast.forecast_channel_views: forecast.backtest,
    forecast.channel_view_outlook: forecast.outlook,
    expected_views.predict_video_views: expected_views.expected_views,
    categories.classify_video_category: categories.predicted_categories,
    segments.channel_segments: segments.size_segments,
}

# Each query takes a SparkSession and a folder of input tables.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    query.__name__: query for query in (*_JOBS, *_REPORTS)
}

# Each report takes the DataFrames named by ``get_report_inputs``, from any source, such as a lakehouse.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    query.__name__: report for query, report in _REPORTS.items()
}


def get_report_inputs(name: str) -> list[str]:
    """Return the names of a report's input DataFrames: ``landing``, ``playlist_items`` or a silver table."""
    parameters = inspect.signature(REPORTS[name]).parameters.values()
    return [
        parameter.name for parameter in parameters if parameter.annotation is DataFrame
    ]
