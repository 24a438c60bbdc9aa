"""End-to-end tests for the compaction, vacuum and purge jobs."""

import pytest

from tests.compare import (
    assert_rows_equal,
    get_file_mtimes,
    jobs_run,
    collect_sorted_rows,
    run_sql,
)
from tests.samples import (
    capture_row,
    channel_row,
    day,
    failing_call,
    make_df,
    video_item,
    video_row,
    write_tables,
)
from viewtide.plans import maintenance
from viewtide.plans.lakehouse import Lakehouse
from viewtide.sources.dated_table import DatePartitionedTable
from viewtide.sources.tables import empty_table
from viewtide.statements import load_statement
from viewtide.streaming import ingest
from viewtide.streaming.ingest import ingest_batch
from viewtide.streaming.live_tables import fold_catalog


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"), "maintained")


def ingest_videos(lake: Lakehouse, *video_ids: str) -> None:
    lake.create()
    for video_id in video_ids:
        ingest_batch(
            lake,
            make_df(
                "landing_files", [capture_row("videos", 1, [video_item(video_id, "a")])]
            ),
        )


@pytest.mark.parametrize("data_set", ["awkward", "empty"])
def test_silver_compaction_preserves_rows_and_writes_one_file_per_partition(
    request, spark, data_set
):
    data_dir = request.getfixturevalue(f"{data_set}_dir")
    result = maintenance.silver_compaction(spark, data_dir).toArrow()
    assert_rows_equal(
        result.select(range(6)),
        run_sql(load_statement("ingested_silver"), data_dir).to_pylist(),
    )
    assert set(collect_sorted_rows(result, "files_after", "small_files_after")) <= {
        (1, 1)
    }
    assert max(result["files_before"].to_pylist(), default=2) > 1


def test_ingest_copies_batch_and_collects_dates_in_one_job(spark, lake, monkeypatch):
    files = [
        capture_row("videos", 1),
        capture_row("videos", 1),
        capture_row("videos", 3),
        capture_row("search", 2),
    ]
    landing_df = make_df(
        "landing_files", [*files, capture_row("channels", 1, file_name="notes.txt")]
    )
    merged_dates = {}
    monkeypatch.setattr(
        ingest,
        "merge_files",
        lambda _, kind, df, dates: merged_dates.update({kind: sorted(dates)}),
    )
    with jobs_run(spark) as jobs:
        ingest_batch(lake, landing_df)
    assert merged_dates == {"videos": [day(1), day(3)], "search": [day(2)]}
    assert len(jobs) == 1


def test_ingest_is_noop_for_batch_without_captures(spark, lake):
    lake.create()
    mtimes_before = get_file_mtimes(lake.root)
    no_file_name_df = make_df("landing_files", [{"folder": "videos"}, {"body": "{}"}])
    for landing_df in (
        no_file_name_df,
        make_df("landing_files", []),
        empty_table(spark, no_file_name_df.schema),
    ):
        ingest_batch(lake, landing_df)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_interrupted_purge_completes_on_retry_and_retains_active_channel_history(
    spark, tmp_path, lake, monkeypatch
):
    channel_rows = [
        channel_row("read", -99),
        channel_row("borderline", 1),
        channel_row("stale", 0),
    ]
    video_rows = [
        video_row("v", "read", 31),
        video_row("v", "stale", -5),
        video_row("v", "stale", -5),
    ]
    data_dir = write_tables(
        tmp_path,
        search_history=channel_rows,
        channel_history=channel_rows,
        video_history=video_rows,
    )
    lake.take_over(data_dir, as_is=True)
    with failing_call(monkeypatch, DatePartitionedTable, "delete", after=2):
        maintenance.purge_stale(lake)
    maintenance.purge_stale(lake)
    maintenance.vacuum(lake)

    stored_df = spark.read.schema("channel_id string").parquet(
        *map(str, get_file_mtimes(lake.root, "part-*.parquet"))
    )
    assert collect_sorted_rows(stored_df.distinct()) == [("borderline",), ("read",)]
    assert collect_sorted_rows(lake.silver("search").read(), "date_read") == [
        (day(-99),),
        (day(1),),
    ]
    mtimes_after_purge = get_file_mtimes(lake.root)
    assert (
        maintenance.purge_stale(lake).filter("stale").isEmpty()
        and get_file_mtimes(lake.root) == mtimes_after_purge
    )


def test_purge_scans_up_to_last_stale_date_and_retains_null_channel_ids(
    tmp_path, lake, monkeypatch
):
    retained_rows = [
        video_row("v", "read", 1),
        video_row("v", "read", 40),
        video_row("v", None, 2),
    ] * 2
    stale_rows = [
        video_row("v", "stale", 1),
        video_row("v", "", 2),
        video_row(None, "stale", 3),
    ] * 2
    lake.take_over(
        write_tables(tmp_path, video_history=retained_rows + stale_rows), as_is=True
    )
    cutoff_dates = []
    original_delete = DatePartitionedTable.delete

    def delete_spy(table, keys_df, **kwargs):
        cutoff_dates.append(kwargs.get("until"))
        original_delete(table, keys_df, **kwargs)

    monkeypatch.setattr(DatePartitionedTable, "delete", delete_spy)
    maintenance.purge_stale(lake)
    remaining_df = lake.silver("videos").read().select("channel_id", "date_read")
    assert_rows_equal(
        remaining_df, [(row["channel_id"], row["date_read"]) for row in retained_rows]
    )
    assert cutoff_dates == [day(3)] * 3
