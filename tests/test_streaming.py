"""Tests that streaming results match batch results across micro-batches and restarts."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.compare import (
    assert_rows_equal,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import (
    INJECTED_FAILURE_MESSAGE,
    capture_row,
    channel_item,
    channel_row,
    day,
    make_df,
    write_landing_files,
    utc,
    video_row,
    write_part,
)
from viewtide.plans.lakehouse import Lakehouse
from viewtide.sources import storage
from viewtide.sources.dated_table import DatePartitionedTable
from viewtide.sources.keyed_table import KeyedTable
from viewtide.sources.tables import read_table
from viewtide.statements import load_statement
from viewtide.streaming import ingest, live_tables
from viewtide.streaming.ingest import start_ingest
from viewtide.streaming.runner import stream_landing, stream_table

# Query name -> (function that starts the job, merge function for its table, source table).
LIVE_TABLES = {
    "stream_pop_channels": (
        live_tables.start_popularity,
        live_tables.fold_popularity,
        "channel_history",
    ),
    "stream_growing_channels": (
        live_tables.start_growth,
        live_tables.fold_growth,
        "landing_files",
    ),
    "stream_video_catalog": (
        live_tables.start_catalog,
        live_tables.fold_catalog,
        "video_history",
    ),
    "stream_run_completeness": (
        live_tables.start_run_status,
        live_tables.fold_run_status,
        "landing_files",
    ),
    "stream_uploads_week": (
        live_tables.start_weekly_uploads,
        live_tables.fold_weekly_uploads,
        "video_history",
    ),
}


def run_micro_batches(
    spark, data_dir: Path, query_name: str, *batches: list
) -> KeyedTable:
    """Append ``batches`` to the job's source table in ``data_dir`` and process each as a micro-batch."""
    start_query, merge_fn, source_table = LIVE_TABLES[query_name]
    for batch in batches:
        write_part(data_dir, source_table, batch)
    table = KeyedTable(spark, str(data_dir / "table"), merge_fn)
    start_query(
        stream_table(spark, str(data_dir), source_table, files_per_batch=1), table
    ).awaitTermination()
    return table


def delete_last_commit(checkpoint_dir: Path) -> int:
    """Delete the last checkpoint commit to simulate a crash between write and commit. Return its batch ID."""
    last_batch_id = max(
        int(commit.name) for commit in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / file_name).unlink(missing_ok=True)
    return last_batch_id


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_result_is_independent_of_arrival_order_batching_and_replay(
    spark, tmp_path, awkward_dir, name
):
    rows = generate_edge_case_tables()[LIVE_TABLES[name][2]]
    Random(1).shuffle(rows)
    run_micro_batches(spark, tmp_path, name, rows[1::2])
    delete_last_commit(tmp_path / "table" / "_checkpoint")
    table = run_micro_batches(spark, tmp_path, name, rows[2::2], rows[:1])
    assert delete_last_commit(tmp_path / "table" / "_checkpoint") == 2

    search_df = read_table(spark, awkward_dir, "search_history")
    expected = run_sql(load_statement(name), awkward_dir)
    for _ in ("layered", "compacted"):
        result_df = (
            live_tables.popularity_with_titles(table, search_df)
            if name == "stream_pop_channels"
            else table.read()
        )
        assert_rows_equal(result_df, expected.to_pylist())
        table.compact()


def test_channel_with_late_search_match_keeps_latest_snapshot(spark, tmp_path):
    batches = [channel_row("a", 9, view_count=90)], [channel_row("a", 1, view_count=10)]
    table = run_micro_batches(spark, tmp_path, "stream_pop_channels", *batches)
    assert live_tables.popularity_with_titles(
        table, make_df("search_history", [])
    ).isEmpty()
    search_df = make_df("search_history", [channel_row("a", 10, channel_title="Found")])
    assert collect_sorted_rows(
        live_tables.popularity_with_titles(table, search_df),
        "channel_title",
        "view_count",
    ) == [("Found", 90)]


@pytest.mark.parametrize("name", ["stream_video_catalog", "stream_uploads_week"])
def test_batch_with_many_keys_in_one_week_does_not_rewrite_files(spark, tmp_path, name):
    def make_uploads(month: int) -> list[dict]:
        return [
            video_row(str(month), str(channel), 1, published_at=utc(2024, month, 3))
            for channel in range(50)
        ]

    table = run_micro_batches(
        spark,
        tmp_path,
        name,
        [row for month in range(1, 12) for row in make_uploads(month)],
    )
    mtimes_before = get_file_mtimes(table.path, "part-*")
    run_micro_batches(spark, tmp_path, name, make_uploads(12))
    assert mtimes_before.items() < get_file_mtimes(table.path, "part-*").items()
    assert (
        spark.read.parquet(table.data_folder, recursiveFileLookup=True).count()
        == table.read().count()
        == 600
    )


def test_ingests_late_and_repeated_captures_exactly_once_across_restart(
    spark, tmp_path
):
    lake = Lakehouse(spark, str(tmp_path / "lake"))

    def run_ingest(*files: dict) -> None:
        query = start_ingest(
            lake,
            stream_landing(spark, write_landing_files(tmp_path / "landing", files)),
        )
        query.awaitTermination()
        assert len(query.lastProgress.sources) == 1

    run_ingest(
        capture_row("channels", 9, [channel_item("a", "90")]),
        capture_row("channels", 9, time="070000", body=""),
        capture_row("channels", 9, time="080000", body='{"items": ['),
        capture_row(
            "channels",
            9,
            [channel_item("stray", "1")],
            file_name="channels-x-2025-01-09-090000.json.tmp",
        ),
    )
    delete_last_commit(tmp_path / "lake" / "control" / "ingest")
    run_ingest(
        capture_row(
            "channels",
            9,
            [channel_item("a", "90"), channel_item("a", "91")],
            time="180000",
        ),
        capture_row("channels", 1, [channel_item("a", "10")], phrase="c++ 100%"),
    )
    silver_rows = collect_sorted_rows(
        lake.silver("channels").read(), "date_read", "view_count"
    )
    assert silver_rows == [(day(1), 10), (day(9), 90), (day(9), 91)]


def test_merge_failure_for_one_kind_stops_ingest(spark, tmp_path, monkeypatch):
    def fail_videos_merge(table: DatePartitionedTable, *_) -> None:
        if table.path.endswith("videos"):
            raise OSError(INJECTED_FAILURE_MESSAGE)

    monkeypatch.setattr(DatePartitionedTable, "merge", fail_videos_merge)
    landing_df = stream_landing(
        spark, write_landing_files(tmp_path / "landing", [capture_row("videos", 1)])
    )
    query = start_ingest(
        Lakehouse(spark, str(tmp_path / "lake")), landing_df, every="1 second"
    )
    with pytest.raises(StreamingQueryException, match=INJECTED_FAILURE_MESSAGE):
        query.awaitTermination()
    assert not query.isActive


def test_batch_is_staged_as_compressed_parquet_and_cleaned_up(
    spark, tmp_path, monkeypatch
):
    staged_paths = []
    monkeypatch.setattr(
        ingest,
        "merge_files",
        lambda lake, kind, files, dates: staged_paths.extend(files.inputFiles()),
    )
    landing_df = make_df(
        "landing_files", [capture_row("channels", 1, [channel_item("a", "1")])]
    )
    ingest.ingest_batch(Lakehouse(spark, str(tmp_path)), landing_df)
    assert staged_paths and all(
        path.endswith(".zstd.parquet") and not storage.exists(spark, path)
        for path in staged_paths
    )
