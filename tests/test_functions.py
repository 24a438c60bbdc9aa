"""Test column expressions for file names, counts, timestamps and strict API response parsing.

All file names and documents here are synthetic, and some are intentionally malformed.
"""

import json
from datetime import date
from random import Random

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import struct

from tests.awkward import MALFORMED_BODIES, INVALID_FILE_NAMES
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import (
    make_api_response,
    capture_row,
    channel_item,
    configured,
    day,
    make_df,
    utc,
    video_item,
)
from viewtide.functions import names
from viewtide.functions.parsing import (
    parse_duration_seconds,
    parse_count,
    parse_timestamp,
)
from viewtide.functions.utc import (
    iso_year,
    next_midnight,
    utc_date,
    utc_hour,
    week_start,
)
from viewtide.plans.flatten import flatten_landing_folder
from viewtide.schemas import ITEM_SCHEMAS
from viewtide.sources.captures import (
    MINIMAL_ITEM_FIELDS,
    filter_captures,
    latest_capture_per_day,
    filter_valid_files,
)

pytestmark = pytest.mark.usefixtures("spark")


def assert_maps(expression: Column, cases: dict, data_type: str = "string") -> None:
    """Assert that ``expression`` on column ``x`` maps each key of ``cases`` to its value."""
    assert_rows_equal(
        make_df(f"x {data_type}", [(x,) for x in cases]).select(
            "x", expression.alias("y")
        ),
        cases.items(),
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_count_accepts_only_digits_within_int64_range(spark, ansi):
    valid_cases = {
        "0": 0,
        "007": 7,
        "2147483648": 2**31,
        str(2**63 - 1): 2**63 - 1,
        "0" * 30 + "1": 1,
    }
    invalid_inputs = [
        None,
        "",
        "n/a",
        "1,204",
        "-1",
        "+1",
        " 1",
        "1\n",
        "1.0",
        "1e3",
        "٣",
        str(2**63),
    ]
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(parse_count("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_timestamp_requires_timezone_and_preserves_microseconds():
    valid_cases = {
        "2025-01-10T08:00:00Z": utc(2025, 1, 10, 8),
        "2025-01-10T08:00Z": utc(2025, 1, 10, 8),
        "2025-01-10T08:00:00.123456789Z": utc(2025, 1, 10, 8, 0, 0, 123456),
        "2025-01-01T00:30:00+02:00": utc(2024, 12, 31, 22, 30),
        "2025-01-10T08:00:00-0530": utc(2025, 1, 10, 13, 30),
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "2025-01-10",
        "2025-01-10T08:00:00",
        "2025-01-10 08:00:00Z",
        "2025-02-30T08:00:00Z",
    ]
    assert_maps(parse_timestamp("x"), valid_cases | dict.fromkeys(invalid_inputs))


def test_parse_duration_requires_integers_and_uppercase_units():
    valid_cases = {
        "PT4M13S": 253.0,
        "P1DT2H": 93_600.0,
        "P0D": 0.0,
        "PT90S": 90.0,
        f"P{10**20}D": 8.64e24,
    }
    assert_maps(
        parse_duration_seconds("x"),
        valid_cases | dict.fromkeys([None, "", "pt1s", "PT1.5S", "P1W", "PT1S1M"]),
    )


def test_utc_date_and_hour_ignore_session_timezone():
    cases = {
        utc(2024, 12, 31, 23, 59): (day(0), 23),
        utc(1969, 12, 31, 23, 59, 59, 5): (date(1969, 12, 31), 23),
    }
    assert_maps(struct(utc_date("x"), utc_hour("x")), cases, "timestamp")


def test_iso_weeks_are_not_split_at_year_boundary():
    cases = {
        date(2024, 12, 31): (2025, date(2024, 12, 30)),
        date(2023, 1, 1): (2022, date(2022, 12, 26)),
    }
    assert_maps(struct(iso_year("x"), week_start("x")), cases, "date")


def test_next_midnight_is_strictly_later_and_handles_dst():
    cases = {
        utc(2025, 1, 10, 22, 59, 59, 999_999): utc(2025, 1, 10, 23),
        utc(2025, 1, 10, 23): utc(2025, 1, 11, 23),
        utc(2025, 3, 29, 23): utc(2025, 3, 30, 22),
        utc(2025, 10, 25, 22): utc(2025, 10, 26, 23),
    }
    assert_maps(next_midnight("x", "CET"), cases, "timestamp")


def test_parses_capture_timestamp_from_file_name_suffix():
    phrase = "top-10-2024-01-01-000000"
    landing_df = make_df(
        "landing_files", [capture_row("videos", 11, phrase=phrase, time="235959")]
    )
    assert collect_sorted_rows(
        filter_captures(landing_df), "phrase", "captured_at", "date_read", "bronze_name"
    ) == [
        (
            phrase,
            utc(2025, 1, 11, 23, 59, 59),
            day(11),
            f"videos-{phrase}-2025-01-11.json",
        )
    ]


def test_filter_captures_drops_invalid_file_names():
    assert filter_captures(
        make_df("folder string, file_name string", INVALID_FILE_NAMES)
    ).isEmpty()


def test_escaped_file_names_are_safe_and_round_trip():
    names_df = make_df(
        "x string", [("..",), ("_x",), ("a/b:c",), ("%2F%25",), ("plain.json",)]
    )
    round_trip_df = names_df.withColumn(
        "stored", names.escape_file_name("x")
    ).withColumn("back", names.unescape_file_name("stored"))
    for original, escaped, unescaped in collect_sorted_rows(round_trip_df):
        assert unescaped == original
        assert escaped[0] not in "._" and not {"/", ":"} & set(escaped)


def test_rejects_malformed_bodies_but_accepts_empty_items_array():
    bodies_df = make_df(
        "body string", [(body,) for body in [*MALFORMED_BODIES, ' {"items": []}\n']]
    )
    assert collect_sorted_rows(filter_valid_files(bodies_df), "items") == [((),)]


def _is_valid_response(body: str) -> bool:
    try:
        document = json.loads(body)
    except ValueError:
        return False
    return isinstance(document, dict) and isinstance(document.get("items"), list)


@pytest.mark.parametrize(
    "item_fields",
    [MINIMAL_ITEM_FIELDS, ITEM_SCHEMAS["videos"]],
    ids=["skimmed", "typed"],
)
def test_validation_matches_strict_json_parser_on_corrupted_documents(item_fields):
    valid_body = json.dumps(
        json.loads(
            make_api_response(
                [video_item("v", "c", 5, tags=["a"]), None],
                pageInfo={"totalResults": 2},
            )
        )
    )
    rng = Random(1)
    bodies = {valid_body[:end] for end in range(len(valid_body) + 1)}
    for i in range(len(valid_body)):
        bodies.add(valid_body[:i] + valid_body[i + 1 :])
        bodies.update(
            valid_body[:i] + char + valid_body[i + rng.randrange(2) :]
            for char in '{}[]",:\\\n0x'
        )
    accepted = {
        body
        for (body,) in collect_sorted_rows(
            filter_valid_files(make_df("body string", zip(bodies)), item_fields), "body"
        )
    }
    assert accepted == set(filter(_is_valid_response, bodies))


def test_later_malformed_capture_does_not_replace_valid_capture():
    files = [capture_row("search", 11, time=time) for time in ("010000", "020000")]
    landing_df = make_df(
        "landing_files", [*files, capture_row("search", 11, time="030000", body="{")]
    )
    assert collect_sorted_rows(
        latest_capture_per_day(filter_valid_files(filter_captures(landing_df))),
        "file_name",
    ) == [(files[1]["file_name"],)]


def test_type_mismatch_nulls_only_the_affected_field():
    items = [
        channel_item("flag", "1", hiddenSubscriberCount="yes"),
        {
            **channel_item("topics", 2),
            "topicDetails": {"topicIds": {"no": "list"}, "topicCategories": ["kept"]},
        },
        {"id": "statistics", "statistics": [3]},
        "no object",
    ]
    channels_df = flatten_landing_folder(
        make_df("landing_files", [capture_row("channels", 11, items)]), "channels"
    )
    assert_rows_equal(
        channels_df.select(
            "channel_id",
            "view_count",
            "hidden_subscriber_count",
            "topic_ids",
            "topic_categories",
        ),
        [
            ("flag", 1, None, None, None),
            ("topics", 2, None, None, ["kept"]),
            ("statistics", None, None, None, None),
            (None, None, None, None, None),
        ],
    )


def test_flattened_video_uses_localized_description_and_medium_thumbnail():
    thumbnails = {"default": {"url": "small"}, "medium": {"url": "medium"}}
    item = video_item(
        "v",
        "c",
        description="plain",
        localized={"description": "x" * 100_000},
        thumbnails=thumbnails,
    )
    videos_df = flatten_landing_folder(
        make_df("landing_files", [capture_row("videos", 11, [item])]), "videos"
    )
    assert collect_sorted_rows(videos_df, "description", "thumbnail_url") == [
        ("x" * 100_000, "medium")
    ]
