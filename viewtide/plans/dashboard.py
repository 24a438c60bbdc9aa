"""The channel dashboard: Spark SQL over the four gold tables in the catalog.

Gold repeats a channel once per profile, so every panel first aggregates to one row per channel. The upload
tables count video readings by publication time, and the panels built on them are named accordingly.
"""

from pyspark.sql import DataFrame, SparkSession

from viewtide.channels.profiles import get_current_titles
from viewtide.operators.unions import union_all
from viewtide.plans.gold import refresh_gold
from viewtide.plans.lakehouse import Lakehouse

# Panel name -> (source gold table, metric used to rank channels).
LEADER_PANELS = {
    "most_viewed": ("pop_channels", "max(view_count)"),
    "most_subscribed": ("pop_channels", "max(subscriber_count)"),
    "most_views_per_video": ("pop_channels", "max(view_count_per_video)"),
    "fastest_growing": ("growing_channels", "max(daily_views_grow)"),
    "most_video_readings": ("uploads_month", "sum(videos)"),
}

# Panel name -> (source gold table, period column, period label format).
TREND_PANELS = {
    "video_readings_by_month": ("uploads_month", "month_published", "%04d-%02d"),
    "video_readings_by_week": ("uploads_week", "week_published", "%04d-W%02d"),
}

PANELS = (*LEADER_PANELS, *TREND_PANELS)
LEADERBOARD_SIZE = 10

_LEADERS_SQL = """
    WITH leaders AS (
        SELECT channel_id, {figure} AS figure
        FROM IDENTIFIER(:table)
        WHERE channel_id IS NOT NULL
        GROUP BY channel_id
        HAVING figure IS NOT NULL
        ORDER BY figure DESC, channel_id
        LIMIT :leaders
    )
"""

_RANKING_SQL = """
    SELECT :panel AS panel, row_number() OVER (ORDER BY figure DESC, channel_id) AS position,
           channel_id, channel_title AS label, CAST(figure AS DOUBLE) AS value
    FROM leaders LEFT JOIN {titles} USING (channel_id)
"""

_TREND_SQL = """
    SELECT :panel AS panel, row_number() OVER (PARTITION BY series ORDER BY year_published, {period}) AS position,
           series AS channel_id, format_string(:label, year_published, {period}) AS label,
           CAST(sum(videos) AS DOUBLE) AS value
    FROM (
        SELECT CAST(NULL AS STRING) AS series, * FROM IDENTIFIER(:table)
        UNION ALL SELECT channel_id, * FROM IDENTIFIER(:table) WHERE channel_id IN (SELECT channel_id FROM leaders)
    )
    WHERE year_published IS NOT NULL
    GROUP BY series, year_published, {period}
"""


def query_panel(
    lake: Lakehouse, panel: str, top_n: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Query one of ``PANELS`` against the current release and return ``panel, position, channel_id, label, value``.

    Leader panels list the ``top_n`` channels with their current titles. Trend panels have one row per month or
    week for the total across all channels (null ``channel_id``) and for each of the ``top_n`` most active channels.
    """
    table, *panel_config = (LEADER_PANELS | TREND_PANELS)[panel]
    params = {"panel": panel, "leaders": top_n, "table": f"{lake.database}.{table}"}
    with lake.gold(table).in_catalog():
        if panel in LEADER_PANELS:
            titles = get_current_titles(lake.silver("search").read())
            return lake.spark.sql(
                _LEADERS_SQL.format(figure=panel_config[0]) + _RANKING_SQL,
                params,
                titles=titles,
            )
        period, params["label"] = panel_config
        return lake.spark.sql(
            _LEADERS_SQL.format(figure="sum(videos)")
            + _TREND_SQL.format(period=period),
            params,
        )


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the gold tables and return the union of all dashboard panels."""
    lake = Lakehouse.scratch(spark, "dashboard_panels")
    lake.take_over(data_dir, as_is=True, in_place=True)
    refresh_gold(lake)
    return union_all(query_panel(lake, panel) for panel in PANELS)
