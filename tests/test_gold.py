"""Tests for the gold aggregates, using small inputs with hand-computed results."""

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import channel_row, day, make_df, utc, video_row
from viewtide.plans import aggregates

pytestmark = pytest.mark.usefixtures("spark")


def make_search_history(*channel_ids: str):
    return make_df(
        "search_history", [channel_row(channel_id, 1) for channel_id in channel_ids]
    )


def test_popularity_uses_latest_snapshot_per_channel():
    channel_rows = [
        channel_row("half", 1, view_count=100, video_count=1),
        channel_row("half", 9, view_count=5, video_count=2),
        channel_row("vanished", 1, view_count=2**33, video_count=2),
        channel_row("no videos", 9, view_count=7, video_count=0),
        channel_row("never searched", 9, view_count=7, video_count=1),
    ]
    popularity_df = aggregates.build_popularity(
        make_df("channel_history", channel_rows),
        make_search_history("half", "vanished", "no videos", "new"),
    )
    assert_rows_equal(
        popularity_df.select("channel_id", "view_count", "view_count_per_video"),
        [("half", 5, 3.0), ("vanished", 2**33, 2.0**32), ("no videos", 7, None)],
    )


def test_enrichment_joins_distinct_snapshots_to_distinct_profiles_per_channel():
    channel_rows = [
        channel_row("a", 1, topic_ids=["x", "y"], hidden_subscriber_count=True),
        channel_row("a", 1, topic_ids=["x", "y"], hidden_subscriber_count=False),
        channel_row("a", 1, topic_ids=["y", "x"]),
        channel_row("never searched", 1),
    ]
    search_rows = [
        *(channel_row("a", day_num, channel_title="Same") for day_num in (5, 6)),
        channel_row("a", 7),
        channel_row("b", 1),
    ]
    enriched_df = aggregates.enriched_readings(
        make_df("channel_history", channel_rows), make_df("search_history", search_rows)
    )
    assert_rows_equal(
        enriched_df.select("channel_id", "date_read", "topic_ids", "channel_title"),
        [
            ("a", day(1), topics, title)
            for topics in (["x", "y"], ["y", "x"])
            for title in ("Same", None)
        ],
    )


def test_growth_is_daily_rate_between_last_two_dates():
    views_by_channel = {
        "gap": [(1, 0), (2, 10), (6, 20), (6, 15)],
        "falls": [(1, 9), (2, 5)],
        "once": [(1, 9)],
        "hidden": [(1, 1), (2, 2), (3, None)],
    }
    channel_rows = [
        channel_row(name, day_num, view_count=count)
        for name, series in views_by_channel.items()
        for day_num, count in series
    ]
    growth_df = aggregates.build_growth(
        make_df("channel_history", channel_rows), make_search_history(*views_by_channel)
    )
    growth_by_channel = dict(
        collect_sorted_rows(growth_df, "channel_id", "daily_views_grow")
    )
    assert growth_by_channel == {
        "gap": 2.5,
        "falls": -4.0,
        "once": None,
        "hidden": None,
    }


def test_growth_is_repeated_unchanged_for_each_distinct_profile():
    channel_df = make_df(
        "channel_history",
        [channel_row("a", 1, view_count=0), channel_row("a", 2, view_count=100)],
    )
    titles = {1: "Old", 2: "New", 3: "New"}
    search_df = make_df(
        "search_history",
        [
            channel_row("a", day_num, channel_title=title)
            for day_num, title in titles.items()
        ],
    )
    growth_df = aggregates.build_growth(channel_df, search_df)
    assert collect_sorted_rows(growth_df, "channel_title", "daily_views_grow") == [
        ("New", 100.0),
        ("Old", 100.0),
    ]


def test_uploads_count_non_null_titles_by_calendar_year():
    videos_df = make_df(
        "video_history",
        [
            video_row("eve", "a", 1, title="", published_at=utc(2024, 12, 31, 23, 59)),
            video_row(
                "eve", "a", 2, title="Again", published_at=utc(2024, 12, 31, 23, 59)
            ),
            video_row("early", "a", 1, title="Early", published_at=utc(2024, 1, 2)),
            video_row("untitled and undated", "a", 1),
        ],
    )
    assert_rows_equal(
        aggregates.build_monthly_uploads(videos_df).select(
            "year_published", "month_published", "videos"
        ),
        [(2024, 12, 2), (2024, 1, 1), (None, None, 0)],
    )
    assert_rows_equal(
        aggregates.build_weekly_uploads(videos_df).select(
            "year_published", "week_published", "videos"
        ),
        [(2024, 1, 3), (None, None, 0)],
    )
