"""Edge case tests for the reports, using small inputs with hand-computed results."""

import json
from datetime import date
from itertools import combinations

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
    video_item,
    video_row,
)
from viewtide.audits import completeness, landing, payloads
from viewtide.channels import profiles, series, standings
from viewtide.plans.envelopes import document_item_ids, write_joined_pages
from viewtide.search import network, positions
from viewtide.sources.named_files import NamedFileStore
from viewtide.videos import changes, performance, regions, tags, uploads

pytestmark = pytest.mark.usefixtures("spark")


def make_view_history(views_by_day: dict[int, int | None]):
    """Build a channel history for channel ``a`` from its view count on each day."""
    return make_df(
        "channel_history",
        [
            channel_row("a", day_num, view_count=count)
            for day_num, count in views_by_day.items()
        ],
    )


def make_video_history(*publish_times):
    """Build a video history for channel ``a`` with one video per publish time and two snapshots per video."""
    rows = [
        video_row(str(i), "a", day_num, published_at=ts)
        for i, ts in enumerate(publish_times)
        for day_num in (1, 2)
    ]
    return make_df("video_history", rows)


def search(day_num: int, channel_ids, **kwargs) -> dict:
    return capture_row("search", day_num, map(search_item, channel_ids), **kwargs)


class TestLandingFiles:
    def test_late_file_is_missed_after_another_phrase_advances_watermark(self):
        files = [
            capture_row(
                "search", 10, phrase="punctual", landed_at=utc(2025, 1, 10, 22, 59)
            ),
            capture_row("search", 10, phrase="late", landed_at=utc(2025, 1, 10, 23)),
            capture_row("videos", 10, phrase="late", landed_at=utc(2025, 1, 10, 23)),
        ]
        missed_df = landing.never_copied(make_df("landing_files", files))
        assert collect_sorted_rows(missed_df) == [
            ("search", files[1]["file_name"], day(10), utc(2025, 1, 11, 23), day(10))
        ]

    def test_quarantine_routes_each_checked_file_to_exactly_one_table(
        self, spark, tmp_path
    ):
        valid_file = capture_row("search", 1)
        files = [
            valid_file,
            capture_row("search", 2, body=" \n"),
            capture_row("search", 3, body=valid_file["body"][:-1]),
            capture_row("search", 4, body='{"error": {}}'),
            capture_row("search", 5, folder="videos", body=None),
            capture_row("search", 6, file_name="watermark.json"),
        ]
        rejected_df = landing.quarantine(make_df("landing_files", files), str(tmp_path))
        reasons = ["empty_body", "bad_json", "no_items", "bad_name"]
        assert_rows_equal(
            rejected_df.select("reason", "body"),
            zip(reasons, (file["body"] for file in files[1:])),
        )
        assert collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "accepted")), "body"
        ) == [(valid_file["body"],)]

    def test_joined_pages_preserve_first_header_and_all_fields(self, spark, tmp_path):
        item = {"id": "a", "undeclared": {"deep": [1, None, "two\nlines"]}}
        bodies = [
            make_api_response([], undeclared={"items": "7"}),
            make_api_response([item]),
            "{",
            make_api_response([]),
            make_api_response([item, None], etag=""),
        ]
        pages = [
            capture_row("videos", 1, time=f"0{hour}0000", body=body)
            for hour, body in enumerate(bodies)
        ]
        store = NamedFileStore(spark, str(tmp_path))
        write_joined_pages(make_df("landing_files", reversed(pages)), store)
        assert collect_sorted_rows(
            document_item_ids(store), "pages", "etag", "item_ids"
        ) == [(4, "header", ("a", "a", None))]
        ((document,),) = collect_sorted_rows(store.read(), "body")
        assert json.loads(document) == {
            **json.loads(bodies[0]),
            "items": [item, item, None],
        }

    def test_duplicate_json_keys_do_not_drop_headers_or_break_reports(
        self, spark, tmp_path
    ):
        bodies = {
            "in-item": '{"etag": "h", "items": [{"id": "a", "x": 1, "x": 2}]}',
            "in-header": '{"etag": "h", "extra": {"x": 1, "x": 2}, "items": [{"id": "a"}]}',
            "items": '{"etag": "h", "items": [{"id": "a"}], "items": 5}',
        }
        times = ("010000", "020000")
        files = [
            capture_row("videos", 1, phrase=name, time=time, body=bodies[name])
            for name in bodies
            for time in times
        ]
        store = NamedFileStore(spark, str(tmp_path))
        write_joined_pages(make_df("landing_files", files), store)
        assert (
            collect_sorted_rows(document_item_ids(store), "etag", "item_ids")
            == [("h", ("a", "a"))] * 3
        )
        assert collect_sorted_rows(
            payloads.field_inventory(make_df("landing_files", files)), "field_path"
        ) == [("id",), ("x",)]

    def test_schema_drift_counts_each_field_type_separately(self):
        files = [
            capture_row("videos", 1, [{"a": {"b": "1"}, "empty": {}}, 7]),
            capture_row("videos", 2, [{"a": {"b": 1}}] * 3),
        ]
        assert_rows_equal(
            payloads.field_inventory(make_df("landing_files", files)).drop(
                "folder", "last_date"
            ),
            [
                ("a.b", "string", 1, 1, day(1), 0.25),
                ("a.b", "number", 3, 1, day(2), 0.75),
            ],
        )

    def test_max_int32_count_does_not_overflow(self):
        items = [
            channel_item("a", count) for count in (str(2**31 - 1), 2**31, "", None)
        ]
        outcomes_df = payloads.count_outcomes(
            make_df("landing_files", [capture_row("channels", 1, items)])
        )
        view_counts_df = outcomes_df.filter("field_name = 'viewCount'")
        assert collect_sorted_rows(
            view_counts_df, "missing", "parsed", "malformed", "over_32_bits"
        ) == [(1, 2, 1, 1)]


class TestChannels:
    def test_rolling_mean_spans_calendar_days_not_rows(self):
        growth_df = series.growth_series(
            make_view_history({1: 0, 2: 100, 5: None, 8: 160, 9: 170})
        )
        assert_rows_equal(
            growth_df.select("date_read", "daily_views_grow", "mean_grow_7d"),
            [
                (day(1), None, None),
                (day(2), 100.0, 100.0),
                (day(8), 10.0, 160 / 7),
                (day(9), 10.0, 10.0),
            ],
        )

    def test_missing_days_are_forward_filled_and_interpolated(self):
        filled_df = series.filled_series(
            make_view_history({1: 10, 2: None, 3: 5, 4: None})
        ).drop("channel_id")
        assert_rows_equal(
            filled_df,
            [
                (day(1), True, 0, 10, 10.0),
                (day(2), False, 1, 10, 7.5),
                (day(3), True, 0, 5, 5.0),
            ],
        )

    def test_spike_requires_more_than_eight_times_median_growth(self):
        anomalies_df = series.view_anomalies(
            make_view_history({1: 0, 2: 1, 3: 2, 4: 3, 5: 11, 6: 20, 7: 19})
        )
        assert collect_sorted_rows(anomalies_df, "date_read", "anomaly") == [
            (day(6), "spike"),
            (day(7), "drop"),
        ]

    def test_reverting_to_earlier_profile_creates_new_version(self):
        titles = {1: None, 4: None, 5: "Named", 9: None}
        search_df = make_df(
            "search_history",
            [
                channel_row("a", day_num, channel_title=title)
                for day_num, title in titles.items()
            ],
        )
        assert_rows_equal(
            profiles.profile_versions(search_df).select(
                "version_no", "valid_from", "valid_to", "days_seen"
            ),
            [(1, day(1), day(5), 2), (2, day(5), day(9), 1), (3, day(9), None, 1)],
        )

    def test_tied_channels_share_rank_and_null_counts_are_unranked(self):
        counts = {
            ("a", 1): 1,
            ("a", 8): 9,
            ("b", 1): 5,
            ("new", 8): 9,
            ("hidden", 1): 7,
            ("hidden", 8): None,
        }
        channel_df = make_df(
            "channel_history",
            [channel_row(*key, view_count=count) for key, count in counts.items()],
        )
        assert_rows_equal(
            standings.leaderboard(channel_df).select(
                "channel_id", "view_rank", "places_gained"
            ),
            [("a", 1, 2), ("new", 1, None), ("b", 3, -1), ("hidden", None, None)],
        )

    def test_counted_but_uncaptured_uploads_are_reported_as_missed(self):
        channel_df = make_df(
            "channel_history",
            [channel_row("a", 1, video_count=10), channel_row("a", 5, video_count=13)],
        )
        videos_df = make_video_history(
            utc(2025, 1, 1), utc(2025, 1, 5), utc(2025, 1, 6)
        )
        assert collect_sorted_rows(
            completeness.uploads_against_counter(channel_df, videos_df)
        ) == [("a", day(1), day(5), 3, 1, 2)]


class TestVideos:
    def test_weekly_streak_continues_across_year_boundary(self):
        weekly_df = uploads.videos_per_iso_week(
            make_video_history(
                utc(2024, 12, 29), utc(2024, 12, 31), utc(2025, 1, 13), None
            )
        )
        assert_rows_equal(
            weekly_df.drop("channel_id"),
            [
                (2024, 52, date(2024, 12, 23), 1, 1),
                (2025, 1, date(2024, 12, 30), 1, 2),
                (2025, 3, day(13), 1, 1),
            ],
        )

    def test_identical_publish_times_produce_zero_day_gaps(self):
        cadence_df = uploads.cadence(
            make_video_history(*(utc(2025, 1, day_num) for day_num in (1, 1, 1, 2, 9)))
        )
        assert collect_sorted_rows(
            cadence_df, "videos", "mean_gap_days", "median_gap_days", "longest_gap_days"
        ) == [(5, 2.0, 0.5, 7.0)]

    def test_lift_requires_snapshots_before_and_after_regardless_of_distance(self):
        lift_df = uploads.view_lift(
            make_video_history(utc(2025, 1, 10), utc(2025, 1, 11)),
            make_view_history({-30: 0, 8: 10, 16: 100}),
        )
        assert collect_sorted_rows(
            lift_df, "publish_date", "gain_before", "gain_after", "lift"
        ) == [(day(10), 10, 90, 80)]

    def test_change_feed_detects_video_vanishing_and_reappearing(self):
        always_present_rows = [
            video_row("steady", "a", day_num, title=title)
            for day_num, title in {1: "A", 4: "a", 9: None}.items()
        ]
        changes_df = changes.change_feed(
            make_df(
                "video_history",
                always_present_rows
                + [video_row("shy", "a", day_num) for day_num in (1, 9)],
            )
        )
        assert_rows_equal(
            changes_df.select("video_id", "date_read", "change_type"),
            [
                ("steady", day(4), "retitled"),
                ("shy", day(4), "vanished"),
                ("shy", day(9), "appeared"),
            ],
        )

    def test_view_gains_use_power_of_two_age_buckets(self):
        counts = {1: 0, 2: 100, 5: 160, 8: 190, 9: 191}
        rows = [
            video_row("v", "a", day_num, view_count=count, published_at=utc(2025, 1, 1))
            for day_num, count in counts.items()
        ]
        decay_df = performance.gain_by_age(make_df("video_history", rows))
        assert collect_sorted_rows(decay_df, "age_days_from", "daily_views_grow") == [
            (1, 100.0),
            (4, 15.0),
            (8, 1.0),
        ]

    def test_cooccurrence_normalizes_tags_and_does_not_truncate_long_lists(self):
        all_tags = [f"tag {i:03d}" for i in range(3 * tags.PAIR_BLOCK_SIZE + 2)]
        tags_by_day = {
            1: all_tags[:50],
            2: [f" {tag.upper()} " for tag in all_tags[40:]],
        }
        rows = [
            video_row(str(video), "a", day_num, tags=tag_list)
            for video in range(5)
            for day_num, tag_list in tags_by_day.items()
        ]
        rows += [
            video_row("other", "a", 1, tags=["alone"]),
            video_row("untagged", "a", 1, tags=[" ", None]),
        ]
        pairs_df = tags.cooccurring_tags(make_df("video_history", rows))
        assert_rows_equal(
            pairs_df, [(a, b, 5, 1, 1.2) for a, b in combinations(all_tags, 2)]
        )

    def test_channels_with_fewer_than_five_tags_are_not_compared(self):
        tag_counts = {"four": 4, "five": 5, "ten": 10}
        rows = [
            video_row("v", name, 1, tags=[str(tag) for tag in range(count)])
            for name, count in tag_counts.items()
        ]
        assert collect_sorted_rows(
            tags.channels_with_similar_tags(make_df("video_history", rows))
        ) == [("five", "ten", 5, 0.5)]

    def test_removed_region_restriction_is_not_counted(self):
        def make_blocked_video(*region_codes: str) -> dict:
            return {
                **video_item("v", "a", "40"),
                "contentDetails": {"regionRestriction": {"blocked": region_codes}},
            }

        files = [
            capture_row("videos", 1, [make_blocked_video("AA", "BB")]),
            capture_row("videos", 2, [make_blocked_video("BB")] * 2),
        ]
        assert collect_sorted_rows(
            regions.blocked_by_region(make_df("landing_files", files))
        ) == [("BB", 1, 1, 40)]


class TestSearches:
    OVERLAPPING = [search(1, ids, phrase=ids) for ids in ("ab", "bc", "cd", "z")]

    def test_position_moves_account_for_null_channel_ids_and_empty_captures(self):
        files = [search(1, "ab"), search(3, ["b", None, "a", "b"]), search(4, "")]
        assert_rows_equal(
            positions.position_moves(make_df("landing_files", files)).select(
                "channel_id", "position_now", "movement"
            ),
            [
                ("a", 3, "down"),
                ("b", 1, "up"),
                ("a", None, "left"),
                ("b", None, "left"),
            ],
        )

    def test_duplicate_channel_uses_position_and_title_of_first_hit(self):
        hits = [
            search_item("unmeasured"),
            search_item("a", "First"),
            search_item("a", "Second"),
        ]
        top_hits_df = positions.most_popular_hits(
            make_df("landing_files", [capture_row("search", 1, hits)]),
            make_view_history({1: 10}),
        )
        assert collect_sorted_rows(
            top_hits_df, "popularity_rank", "search_position", "channel_title"
        ) == [(1, 2, "First")]

    def test_presence_interval_ends_only_when_absent_on_day_with_results(self):
        search_df = make_df(
            "search_history",
            [channel_row("a", day_num) for day_num in (1, 5, 7)]
            + [channel_row("b", 6)],
        )
        intervals_df = (
            positions.presence_spells(search_df)
            .filter("channel_id = 'a'")
            .drop("channel_id")
        )
        assert collect_sorted_rows(intervals_df) == [
            (1, day(1), day(5), 2, False),
            (2, day(7), day(7), 1, True),
        ]

    def test_transitively_overlapping_phrases_form_one_niche(self):
        niches_df = network.niches(make_df("landing_files", self.OVERLAPPING))
        assert_rows_equal(
            niches_df, [(channel, "a", 4, 3) for channel in "abcd"] + [("z", "z", 1, 1)]
        )

    def test_fully_overlapped_phrase_has_no_exclusive_channels(self):
        reach_df = network.cost_and_reach(make_df("landing_files", self.OVERLAPPING))
        assert dict(collect_sorted_rows(reach_df, "phrase", "exclusive_channels")) == {
            "ab": 1,
            "bc": 0,
            "cd": 1,
            "z": 1,
        }
