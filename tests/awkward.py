"""Generate small input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed files. Values are sampled from short lists
so that nulls, ties and duplicate rows are common, and one hot channel holds a third of the rows.
"""

import json
from datetime import timedelta
from random import Random

from tests.samples import (
    make_api_response,
    capture_row,
    channel_row,
    day,
    utc,
    video_row,
)
from viewtide.schemas import KINDS

# The emoji sorts last by code point; the full-width letter would sort last by UTF-16 code unit.
CHANNEL_IDS = ["hot"] * 6 + [
    "a",
    "A",
    "b",
    "c",
    "d",
    "e",
    "",
    " a",
    "é",
    "Ｚ",
    "😀",
    "null",
]
TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain",
    ' "quoted", \\ ',
    "two\nlines",
    "crlf\r\n\tend\r",
    "#\\N",
    '""',
    "Ｚ",
    "😀",
]
COUNTS = [None, 0, 0, 1, 2, 5, 7, 1_000, 2**31, 2**40 + 1]
TIMESTAMPS = [
    None,
    utc(1969, 12, 31, 23, 59, 59, 500_000),
    utc(2020, 12, 31, 12),
    utc(2023, 1, 1),
    utc(2024, 1, 2),
    utc(2024, 12, 22, 23, 59, 59, 999_999),
    utc(2024, 12, 23),
    utc(2024, 12, 31, 23, 30),
    utc(2025, 1, 1, 0, 30),
    utc(2025, 1, 4),
    utc(2025, 2, 1),
]
TAGS = [
    None,
    "",
    " ",
    "spark",
    "Spark",
    " spark ",
    "sql",
    "SQL",
    "été",
    "ÉTÉ",
    "ete",
    "a b",
    "\tx",
    "😀",
    "Ｚ",
]
TOPICS = [
    None,
    [],
    [None],
    ["music"],
    ["music", "games"],
    ["games", "music"],
    ["games", "games", None, ""],
]
DURATIONS = [
    None,
    "",
    "P",
    "P0D",
    "PT1S",
    "PT1M",
    "PT61S",
    "PT20M",
    "PT20M1S",
    "P1DT2H",
    "pt5m",
    "PT1.5S",
    "PT5M\n",
]
HISTORY_DAYS = [
    -20,
    -19,
    -18,
    -15,
    -14,
    -9,
    -8,
    -2,
    -1,
    0,
    1,
    2,
    3,
    4,
    5,
    9,
    10,
    11,
    12,
]

PHRASES = [
    "one",
    "One",
    "three-word-phrase",
    "top-10-2024-01-01-000000",
    "c++ 100%: a_b [x]*",
    "ünï😀",
    "-",
]
RAW_COUNTS = [
    None,
    "0",
    "007",
    "12",
    12,
    12.5,
    "",
    "n/a",
    "1,204",
    "-3",
    "+3",
    " 3",
    "3\n",
    "٣",
    2**31,
    "9" * 21,
]
RAW_TIMESTAMPS = [
    None,
    "",
    "yesterday",
    "2024-12-31",
    "2024-12-31T23:30:00",
    "2024-02-30T00:00:00Z",
    "2024-12-31T23:30:00Z",
    "2025-01-01T01:30:00+02:00",
    "2024-12-31T23:30:00.1234567Z",
]
MALFORMED_BODIES = [
    None,
    "",
    " \r\n\t",
    "null",
    "[]",
    '[{"items": []}]',
    "{}",
    '{"items": null}',
    '{"items": {"id": "a"}}',
    '{"items": "[]"}',
    '{"Items": []}',
    '{"error": {"code": 403, "items": []}}',
    '{"items": [{"id": "a"}',
    '{"items": []} trailing',
    '{"items": []}\n{"items": []}',
    "{'items': []}",
]
INVALID_FILE_NAMES = [
    ("search", "watermark.json"),
    ("search", ""),
    ("search", ".hidden"),
    ("search", "search--2025-01-11-060000.json"),
    ("search", "search-x-2025-02-30-060000.json"),
    ("search", "search-x-2025-01-11-240000.json"),
    ("search", "search-x-2025-01-11-060000.json.tmp"),
    ("search", "search-x-2025-01-11-060000 (1).json"),
    ("search", "search-x-2025-01-11-060000.JSON"),
    ("search", "search-x-2025-01-11-060000.json\n"),
    ("videos", "search-x-2025-01-30-060000.json"),
    ("other", "other-x-2025-01-30-060000.json"),
    ("..", "search-x-2025-01-30-060000.json"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Return rows for every input table, keyed by table name."""
    rng = Random(seed)
    return {
        "landing_files": _random_landing_files(rng),
        "watermarks": [
            ("search", "2025-01-12"),
            ("channels", "2025-1-11"),
            ("other", "2025-01-13"),
        ],
        "search_history": _with_duplicates(
            [_random_search_row(rng) for _ in range(150)]
        ),
        "channel_history": _with_duplicates(
            [_random_channel_row(rng) for _ in range(350)]
        ),
        "video_history": _with_duplicates([_random_video_row(rng) for _ in range(600)]),
        "playlist_items": _with_duplicates(
            [_random_playlist_row(rng) for _ in range(300)]
        ),
    }


def _with_duplicates(rows: list) -> list:
    return rows + rows[:3]


def _random_video_id(rng: Random) -> str:
    return rng.choice(["", "v", "V", "😀", "Ｚ", *"0123456789"])


def _random_tags(rng: Random) -> list | None:
    return rng.choice([None, rng.choices(TAGS, k=rng.randrange(4))])


def _random_search_row(rng: Random) -> dict:
    return channel_row(
        rng.choice(CHANNEL_IDS[:-2] + ["only searched"]),
        rng.choice(HISTORY_DAYS),
        channel_title=rng.choice(TEXTS),
        description=rng.choice(TEXTS),
        live_broadcast_content=rng.choice([None, "none", "live"]),
        publish_time=rng.choice(TIMESTAMPS[:2]),
        thumbnail_url=rng.choice(TEXTS[:2]),
    )


def _random_channel_row(rng: Random) -> dict:
    channel_id = rng.choice(CHANNEL_IDS + [f"rare {rng.randrange(9)}"])
    return channel_row(
        channel_id,
        rng.choice(HISTORY_DAYS),
        hidden_subscriber_count=rng.choice([None, True, False]),
        **{
            column: rng.choice(COUNTS)
            for column in ("subscriber_count", "video_count", "view_count")
        },
        topic_categories=rng.choice(TOPICS),
        related_playlists=rng.choice(
            [None, {}, {"uploads": "shared"}, {"likes": "", "uploads": channel_id}]
        ),
    )


def _random_video_row(rng: Random) -> dict:
    return video_row(
        _random_video_id(rng),
        rng.choice(CHANNEL_IDS[:-1] + [f"rare {rng.randrange(30)}"]),
        rng.choice(HISTORY_DAYS[2::2]),
        channel_title=rng.choice(TEXTS[:7:2]),
        title=rng.choice(TEXTS),
        tags=_random_tags(rng),
        category_id=rng.choice([None, None, None, 1, 22, 2**40]),
        published_at=rng.choice([None, rng.choice(TIMESTAMPS)]),
        duration=rng.choice(DURATIONS),
        **{
            column: rng.choice(COUNTS)
            for column in ("view_count", "like_count", "comment_count")
        },
    )


def _random_playlist_row(rng: Random) -> tuple:
    details = rng.choice([None, {}] + [{"video_id": _random_video_id(rng)}] * 6)
    return (
        "entry",
        rng.choice(CHANNEL_IDS + ["shared"]),
        details,
        day(rng.choice(HISTORY_DAYS[-6:])),
    )


def _sample_fields(rng: Random, **fields) -> dict:
    return {name: value for name, value in fields.items() if rng.random() < 0.85}


def _random_item(rng: Random, kind: str, channel_ids: list):
    """Generate an ``items`` element with missing, unknown or unparsable fields, or occasionally a non-object."""
    if rng.random() < 0.04:
        return rng.choice([None, 7, "text", [], {}])
    channel_id = rng.choice(channel_ids + [None])
    count_fields = (
        "viewCount",
        "subscriberCount",
        "videoCount",
        "likeCount",
        "commentCount",
    )
    statistics = _sample_fields(
        rng,
        **{
            field: rng.choice([str(rng.randrange(50)), rng.choice(RAW_COUNTS)])
            for field in count_fields
        },
    )
    if kind == "channels":
        return _sample_fields(
            rng,
            id=channel_id,
            statistics={
                **statistics,
                "hiddenSubscriberCount": rng.choice([None, True, False, "true"]),
            },
            topicDetails=rng.choice(
                [None, "none", {"topicCategories": rng.choice(TOPICS)}]
            ),
            contentDetails={
                "relatedPlaylists": rng.choice(
                    [None, {}, {"likes": "", "uploads": "u"}]
                )
            },
        )
    snippet = _sample_fields(
        rng,
        channelId=channel_id,
        channelTitle=rng.choice(TEXTS),
        title=rng.choice(TEXTS),
        description="not localized",
        localized={"description": rng.choice(TEXTS)},
        publishedAt=rng.choice(RAW_TIMESTAMPS),
        thumbnails=_sample_fields(
            rng,
            default={"url": "small"},
            medium={"url": "medium", "size": {"of": {"it": 1.5}}},
        ),
        tags=_random_tags(rng),
        categoryId=rng.choice(RAW_COUNTS),
        defaultAudioLanguage=rng.choice([None, "", "en", "EN"]),
    )
    blocked_regions = rng.choice([None, [], ["AA"], ["AA", "BB", "AA", None]])
    return _sample_fields(
        rng,
        etag=rng.choice(TEXTS),
        id={"channelId": "ignored"} if kind == "search" else _random_video_id(rng),
        snippet=snippet,
        statistics=statistics,
        contentDetails={
            "duration": rng.choice(DURATIONS),
            "regionRestriction": {"blocked": blocked_regions},
        },
    )


def _body(rng: Random, kind: str, channel_ids: list) -> str:
    items = [_random_item(rng, kind, channel_ids) for _ in range(rng.randrange(6))]
    metadata = _sample_fields(
        rng,
        pageInfo={"totalResults": 2**33, "resultsPerPage": 5},
        regionCode="XX",
        etag=None,
    )
    body = make_api_response(items + items[:1], **metadata)
    return rng.choice([body, json.dumps(json.loads(body), ensure_ascii=False) + "\r\n"])


def _random_landing_files(rng: Random) -> list[dict]:
    files = []
    for index, phrase in enumerate(PHRASES):
        channel_ids = (
            CHANNEL_IDS[4 + 2 * index : 7 + 2 * index]
            if index < 5
            else [f"apart {index}"]
        )
        for kind in KINDS:
            for day_num in range(11, 15):
                for time in rng.sample(
                    ["000000", "060000", "235959"], rng.choice([0, 1, 1, 2, 3])
                ):
                    landed_at = utc(2025, 1, day_num, 23) + timedelta(
                        hours=rng.choice([-20, -1e-6, 0, 0.5, 50])
                    )
                    body = _body(rng, kind, channel_ids)
                    files.append(
                        capture_row(
                            kind,
                            day_num,
                            phrase=phrase,
                            time=time,
                            landed_at=landed_at,
                            body=body,
                        )
                    )
    for file, body in zip(rng.sample(files, len(MALFORMED_BODIES)), MALFORMED_BODIES):
        file["body"] = body
    files.append(capture_row("videos", 20, body="{", landed_at=utc(2025, 6, 30, 22)))
    files.append(capture_row("videos", 19, landed_at=utc(2025, 10, 25, 22)))
    return files + [
        capture_row("search", 11, folder=folder, file_name=name)
        for folder, name in INVALID_FILE_NAMES
    ]
