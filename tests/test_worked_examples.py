"""End-to-end query tests on small inputs with hand-computed expected results."""

import json
from datetime import timedelta

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import (
    make_api_response,
    capture_row,
    channel_item,
    channel_row,
    day,
    make_df,
    search_item,
    utc,
    video_row,
    write_tables,
)
from viewtide.catalog import QUERIES
from viewtide.plans.envelopes import write_joined_pages
from viewtide.sources.named_files import NamedFileStore


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_tables(tmp_path, **tables))


class TestLanding:
    def test_read_envelopes_returns_all_items_and_skips_invalid_files(self, query):
        body = make_api_response(
            [search_item("a"), search_item("a")],
            regionCode="XX",
            pageInfo={"totalResults": 2**33},
        )
        valid_file = capture_row("search", 1, body=body)
        skipped_files = [
            {**valid_file, "file_name": "x" * 300},
            capture_row("search", 2, body=body[:-9]),
            capture_row("videos", 1),
        ]
        header = ("api#list", 2**33, None, None, "XX")
        assert_rows_equal(
            query("read_envelopes", landing_files=[valid_file, *skipped_files]),
            [
                ("search", valid_file["file_name"], position, "a", "hit", *header)
                for position in (1, 2)
            ],
        )

    def test_joined_pages_preserve_numeric_literals(self, spark, tmp_path):
        item = '{"id":"1e5 \\" 7","sizes":[1e400,-0.10,0.12345678901234567890123],"live":false}'
        body = f'{{"took": 2.50, "items": [{item}]}}'
        pages = [
            capture_row("videos", 1, time=time, body=body)
            for time in ("060000", "070000")
        ]
        store = NamedFileStore(spark, str(tmp_path))
        write_joined_pages(make_df("landing_files", pages), store)
        ((document,),) = collect_sorted_rows(store.read(), "body")
        assert document == f'{{"took":2.50,"items":[{item},{item}]}}' and json.loads(
            document
        )

    def test_assigns_each_capture_to_one_latency_bucket(self, query):
        arrival_times = [
            utc(2025, 1, *parts)
            for parts in [(1, 5), (1, 6), (1, 7), (1, 7, 0, 1), (2, 6), (2, 6, 0, 1)]
        ]
        files = [
            capture_row("search", 1, phrase=str(n), landed_at=ts, body=None)
            for n, ts in enumerate(arrival_times)
        ]
        latency_df = query(
            "landing_latency",
            landing_files=[*files, capture_row("search", 1, file_name="stray")],
        )
        assert collect_sorted_rows(latency_df) == [
            ("search", day(1), 6, 1, 2, 2, 1, 86_401)
        ]


class TestUpserts:
    def test_upsert_updates_only_from_strictly_newer_snapshot(self, query):
        existing_rows = [
            channel_row(channel_id, 5, view_count=10)
            for channel_id in ("older", "equal", "higher", "hidden")
        ]
        items_by_day = {
            4: [("older", "99")],
            5: [("equal", "10"), ("higher", "11")],
            6: [("hidden", "n/a"), ("new", "1")],
        }
        files = [
            capture_row("channels", day_number, [channel_item(*item) for item in items])
            for day_number, items in items_by_day.items()
        ]
        current_df = query(
            "channel_current_upsert", channel_history=existing_rows, landing_files=files
        )
        assert_rows_equal(
            current_df.select("channel_id", "date_read", "view_count", "outcome"),
            [
                ("older", day(5), 10, "unchanged"),
                ("equal", day(5), 10, "unchanged"),
                ("higher", day(5), 11, "updated"),
                ("hidden", day(6), None, "updated"),
                ("new", day(6), 1, "inserted"),
            ],
        )

    def test_incremental_refresh_merges_each_of_last_three_days_once(self, query):
        videos = [
            video_row("v", "a", day_number, title="Video", published_at=utc(2024, 5, 1))
            for day_number in (1, 2, 4, 7, 8)
        ]
        videos += [
            video_row("w", "a", 8, title="New", published_at=utc(2025, 1, 8)),
            video_row("untitled", "a", 7),
        ]
        counts_df = query("gold_incremental_refresh", video_history=videos).drop(
            "channel_id", "channel_title"
        )
        assert_rows_equal(
            counts_df, [(2024, 5, 2, 5), (2025, 1, 0, 1), (None, None, 0, 0)]
        )


class TestAudits:
    def test_lookup_chain_joins_within_date_without_fan_out(self, query):
        def make_playlist_item(video_id: str | None, day_number: int = 1) -> tuple:
            return "item", "list", {"video_id": video_id}, day(day_number)

        playlists = {"uploads": "list"}
        snapshots = [
            channel_row("a", day_number, view_count=n, related_playlists=playlists)
            for n, day_number in enumerate([1, 1, 2])
        ]
        chain_df = query(
            "capture_lookup_chain",
            search_history=[
                channel_row("a", 1),
                channel_row("a", 1, description="Other"),
            ],
            channel_history=snapshots,
            playlist_items=[
                make_playlist_item("twice"),
                make_playlist_item("twice"),
                make_playlist_item("late"),
                make_playlist_item(None),
                make_playlist_item("unsearched", day_number=2),
            ],
            video_history=[video_row("twice", "a", 1), video_row("late", "a", 2)],
        )
        assert_rows_equal(
            chain_df,
            [
                (day(1), "a", "list", "twice", 2, True),
                (day(1), "a", "list", "late", 1, False),
            ],
        )

    def test_cross_table_audit_covers_every_calendar_day(self, query):
        audit_df = query(
            "cross_table_audit",
            search_history=[
                channel_row("a", 1),
                channel_row("a", 1, description="Other"),
                channel_row("b", 1),
            ],
            channel_history=[
                channel_row("a", 1),
                channel_row("A", 1),
                channel_row("A", 1, view_count=1),
            ],
            video_history=[
                video_row("v", "a", 1),
                video_row("v", "a", 3),
                video_row("w", "a", 3),
            ],
        )
        assert_rows_equal(
            audit_df,
            [
                (day(1), 2, 2, 1, 1, 1, 0, 1, 1),
                (day(2), *[0] * 8),
                (day(3), 0, 0, 1, 0, 0, 1, 0, 0),
            ],
        )

    def test_linked_keys_require_channel_in_search_and_channel_history(self, query):
        linked_df = query(
            "linked_keys",
            search_history=[
                channel_row("both", 8),
                channel_row("both", 9),
                channel_row("searched", 1),
            ],
            channel_history=[channel_row("both", 7), channel_row("measured", 1)],
            video_history=[
                video_row("v", channel_id, day_number)
                for channel_id in ("both", "searched", "measured")
                for day_number in (1, 4)
            ],
        )
        assert collect_sorted_rows(linked_df) == [("both", "v", day(1), day(4))]

    def test_null_rate_baseline_covers_all_prior_dates(self, query):
        views = [(1, 5), (1, None), (2, 5), (2, 6), (3, None)]
        rates_df = query(
            "silver_null_rates",
            channel_history=[
                channel_row("a", day_number, view_count=n) for day_number, n in views
            ],
        )
        assert_rows_equal(
            rates_df.filter("column_name = 'view_count'").drop("kind", "column_name"),
            [
                (day(1), 2, 1, 0.5, None),
                (day(2), 2, 0, 0.0, 0.5),
                (day(3), 1, 1, 1.0, 0.25),
            ],
        )


class TestChannels:
    def test_latest_snapshot_keeps_ties_and_stale_channels(self, query):
        snapshots = [
            channel_row("tied", 8, view_count=99),
            channel_row("tied", 9, view_count=1, topic_ids=["x"]),
            channel_row("tied", 9, view_count=1, topic_ids=["y"]),
            channel_row("tied", 9),
            channel_row("vanished", 2, related_playlists={"uploads": "list"}),
        ]
        latest_df = query("latest_snapshot", channel_history=snapshots)
        assert_rows_equal(
            latest_df.select(
                "channel_id", "view_count", "uploads_playlist", "days_stale"
            ),
            [
                ("tied", 1, None, 0),
                ("tied", 1, None, 0),
                ("tied", None, None, 0),
                ("vanished", None, "list", 7),
            ],
        )

    def test_scorecard_counts_uploads_in_30_day_window(self, query):
        publish_times = {
            "too old": utc(2024, 12, 31, 23),
            "first": utc(2025, 1, 1),
            "after": utc(2025, 1, 31),
            "undated": None,
        }
        snapshots = [(26, 10, 9), (30, 20, None), (30, 12, 3)]
        scorecard_df = query(
            "channel_scorecard",
            search_history=[
                channel_row("a", day_number, channel_title=title)
                for day_number, title in enumerate(["Z", "New", None])
            ],
            channel_history=[
                channel_row(
                    "a", day_number, view_count=views, subscriber_count=subscribers
                )
                for day_number, views, subscribers in snapshots
            ]
            + [channel_row("bare", 1)],
            video_history=[
                video_row(video_id, "a", 1, published_at=ts)
                for video_id, ts in publish_times.items()
            ],
        )
        no_metrics_row = ("bare", None, day(1), None, None, None, None, 0, None, 0)
        assert_rows_equal(
            scorecard_df,
            [
                ("a", "New", day(30), 20, 3, None, 2.5, 4, utc(2025, 1, 31), 1),
                no_metrics_row,
            ],
        )

    def test_topic_popularity_counts_channel_fully_in_each_latest_topic(self, query):
        snapshots = [
            channel_row("a", 1, view_count=999, topic_categories=["dropped"]),
            channel_row("a", 2, view_count=30, topic_categories=["x", "x", None]),
            channel_row("a", 2, subscriber_count=4, topic_categories=["y"]),
            channel_row(
                "B", 1, view_count=30, subscriber_count=1, topic_categories=["x"]
            ),
            channel_row("plain", 1, topic_categories=[]),
        ]
        assert_rows_equal(
            query("topic_popularity", channel_history=snapshots),
            [
                ("x", 2, 5, 60, "B", 0.5),
                ("y", 1, 4, 30, "a", 1.0),
                (None, 1, 0, 0, "plain", None),
            ],
        )

    def test_milestone_is_recorded_at_first_observed_crossing(self, query):
        subscriber_counts = [
            (1, 999),
            (2, None),
            (3, 1_000),
            (3, 5),
            (4, 900),
            (5, 1_100),
            (6, 100_000),
        ]
        snapshots = [
            channel_row("a", day_number, subscriber_count=count)
            for day_number, count in subscriber_counts
        ]
        assert_rows_equal(
            query("subscriber_milestones", channel_history=snapshots),
            [
                ("a", 1_000, day(1), day(3), 1_000),
                *(("a", n, day(5), day(6), 100_000) for n in (10_000, 100_000)),
            ],
        )

    def test_retention_includes_every_week_and_flags_unreliable_rates(self, query):
        days_by_channel = {"stays": (6, 7, 27), "leaves": (6,), "new": (13,)}
        search_rows = [
            channel_row(channel_id, day_number)
            for channel_id in days_by_channel
            for day_number in days_by_channel[channel_id]
        ]
        assert_rows_equal(
            query("search_retention", search_history=search_rows),
            [
                (day(6), 0, 2, 1.0, True, True),
                (day(6), 1, 0, 0.0, True, True),
                (day(6), 2, 0, 0.0, True, False),
                (day(6), 3, 1, 0.5, True, True),
                (day(13), 0, 1, 1.0, False, True),
                (day(13), 1, 0, 0.0, False, False),
                (day(13), 2, 0, 0.0, False, True),
            ],
        )

    def test_transitively_connected_channels_form_one_niche(self, query):
        files = [
            capture_row(
                "search",
                1,
                map(search_item, (f"{n:03}", f"{n + 1:03}")),
                phrase=f"p{n}",
            )
            for n in range(120)
        ]
        niches_df = query("channel_niches", landing_files=files)
        assert collect_sorted_rows(niches_df) == [
            (f"{n:03}", "000", 121, 120) for n in range(121)
        ]


class TestVideos:
    def test_last_n_uploads_keeps_200_most_recent(self, query):
        publish_times = {f"{n:03}": utc(2024, 1, 1 + n // 100) for n in range(201)}
        videos = [
            video_row(video_id, "a", 1, title="Old", published_at=ts)
            for video_id, ts in publish_times.items()
        ]
        videos += [
            video_row("200", "a", 2, title="New"),
            video_row("200", "a", 3),
            video_row("v", "unsearched", 1),
        ]
        search_rows = [channel_row("a", 1), channel_row("a", 2)]
        recent_df = query(
            "last_n_uploads", search_history=search_rows, video_history=videos
        )
        expected_order = [200, *range(100, 200), *range(99)]
        assert_rows_equal(
            recent_df.select("recency_rank", "video_id", "title"),
            [
                (rank, f"{n:03}", "New" if n == 200 else "Old")
                for rank, n in enumerate(expected_order, 1)
            ],
        )

    def test_counts_video_once_in_earliest_publish_month(self, query):
        publish_times = [
            ("moved", utc(2024, 12, 31, 23)),
            ("moved", utc(2025, 1, 1)),
            ("v", utc(2025, 3, 1)),
            ("none", None),
        ]
        videos = [
            video_row(video_id, "a", day_number, published_at=ts)
            for video_id, ts in publish_times
            for day_number in (1, 2)
        ]
        monthly_df = query("uploads_month_distinct", video_history=videos)
        assert collect_sorted_rows(monthly_df) == [
            ("a", 2024, 12, 1, 1),
            ("a", 2025, 3, 1, 2),
        ]

    def test_top_video_view_share_is_relative_to_all_channel_videos(self, query):
        videos = [video_row(f"{n:02}", "a", 1, view_count=5) for n in range(10)]
        videos += [
            video_row("top", "a", day_number, view_count=views)
            for day_number, views in enumerate([900, 50, None])
        ]
        top_df = query(
            "top_videos_per_channel",
            video_history=[*videos, video_row("v", "unseen", 1, view_count=0)],
        )
        tied_rows = [("a", n + 2, f"{n:02}", 5, 0.05) for n in range(9)]
        assert_rows_equal(
            top_df.drop("title"),
            [("a", 1, "top", 50, 0.5), *tied_rows, ("unseen", 1, "v", 0, None)],
        )

    def test_growth_uses_last_two_dates_with_non_null_views(self, query):
        views = {
            "fast": [(1, 0), (2, 10), (6, 20), (6, 15), (7, None)],
            "falls": [(1, 9), (2, 5)],
            "once": [(1, 9)],
        }
        videos = [
            video_row(video_id, "a", day_number, view_count=n)
            for video_id in views
            for day_number, n in views[video_id]
        ]
        assert_rows_equal(
            query("growing_videos", video_history=videos),
            [
                (None, 1, "a", "fast", day(6), 20, 2.5),
                (None, 2, "a", "falls", day(2), 5, -4.0),
            ],
        )

    def test_engagement_rates_exclude_videos_with_null_counts(self, query):
        video_stats = [
            ("PT1M", 100, 10),
            ("PT59S", 900, None),
            ("PT1M1S", 100, 30),
            ("PT20M1S", 0, 1),
            ("P0D", None, 1),
        ]
        videos = [
            video_row(
                duration,
                "a",
                1,
                category_id=7,
                duration=duration,
                view_count=views,
                like_count=likes,
            )
            for duration, views, likes in video_stats
        ]
        buckets = [
            ("short", 2, 1_000, 0.1),
            ("medium", 1, 100, 0.3),
            ("long", 1, 0, None),
            ("unknown", 1, 0, None),
        ]
        assert_rows_equal(
            query("engagement_by_length", video_history=videos),
            [(7, *bucket, None) for bucket in (*buckets, ("all", 5, 1_100, 0.205))],
        )

    def test_publish_time_performance_is_normalized_by_channel_median(self, query):
        monday = utc(2025, 1, 6, 0, 30)
        sunday = utc(2025, 1, 5, 23)
        video_stats = [
            ("a", monday, 30),
            ("a", sunday, 10),
            ("b", monday, 7_000),
            ("unseen", sunday, 0),
            ("a", None, 999),
        ]
        videos = [
            video_row(str(views), channel_id, 1, published_at=ts, view_count=views)
            for channel_id, ts, views in video_stats
        ]
        assert_rows_equal(
            query("publish_time_performance", video_history=videos),
            [(1, 0, 2, 2, 1.25), (7, 23, 2, 2, 0.5)],
        )

    def test_retitle_effect_compares_growth_before_and_after_title_change(self, query):
        snapshots = [
            (1, "Old", 0),
            (3, "Old", 10),
            (4, None, 11),
            (5, "New", 20),
            (6, "New", 50),
            (7, "Old", 51),
        ]
        videos = [
            video_row("v", "a", day_number, title=title, view_count=views)
            for day_number, title, views in snapshots
        ]
        assert_rows_equal(
            query("retitle_effect", video_history=videos).drop(
                "channel_id", "video_id"
            ),
            [
                (day(3), day(5), "Old", "New", 5.0, 30.0),
                (day(6), day(7), "New", "Old", 30.0, None),
            ],
        )

    def test_trending_tags_compare_consecutive_28_day_windows(self, query):
        tags_by_age = [
            (0, ["new"]),
            (27, ["Both ", "new"]),
            (27, []),
            (28, ["both"]),
            (55, ["gone"]),
            (56, ["ancient"]),
        ]
        uploads = [
            (utc(2025, 1, 1) - timedelta(days=age), tags) for age, tags in tags_by_age
        ]
        videos = [
            video_row(str(n), "a", 1, published_at=ts, tags=tags)
            for n, (ts, tags) in enumerate(uploads)
        ]
        assert_rows_equal(
            query("trending_tags", video_history=videos),
            [
                ("new", 2, 0, 1.0, 0.0, 1.0),
                ("both", 1, 1, 0.5, 0.5, 0.0),
                ("gone", 0, 1, 0.0, 0.5, -0.5),
            ],
        )

    def test_frequent_tags_ignore_case_whitespace_and_duplicates(self, query):
        tag_lists = [["common"]] * 197 + [
            [" É ", "é"],
            ["é", "common"],
            ["rare"],
            [" ", None],
            None,
        ]
        videos = [
            video_row(str(n), "a", day_number, tags=tags)
            for n, tags in enumerate(tag_lists)
            for day_number in (1, 2)
        ]
        assert_rows_equal(
            query("approx_frequent_tags", video_history=videos),
            [("common", 198, 200), ("é", 2, 200)],
        )
