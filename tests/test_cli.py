"""End-to-end CLI tests, from on-disk landing folders to a dashboard panel."""

import json

import pytest

from tests.compare import get_file_mtimes, collect_sorted_rows
from tests.samples import (
    capture_row,
    channel_item,
    channel_row,
    write_landing_files,
    search_item,
    write_tables,
)
from viewtide.catalog import QUERIES, REPORTS, get_report_inputs
from viewtide.cli import main
from viewtide.schemas import KINDS

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_builds_panel_from_landing_folders_with_existing_watermarks(
    spark, tmp_path, run
):
    files = [
        capture_row(
            "channels",
            1,
            file_name="watermark.json",
            body='{"watermark": "2025-01-01"}',
        ),
        capture_row("channels", 1, [channel_item("a", "10")]),
        capture_row("channels", 3, [channel_item("a", "50")]),
        capture_row("search", 3, [search_item("a", "Made up")]),
    ]
    lake_args = ("--lake", tmp_path / "lake")
    landing_args = ("--landing", write_landing_files(tmp_path / "landing", files))
    run("init", *lake_args, *landing_args)
    run("nightly", *lake_args, *landing_args, "--write-watermarks")
    assert (
        tmp_path / "landing" / "channels" / "watermark.json"
    ).read_text() == '{"watermark":"2025-01-03"}'
    bronze_files = {
        file.name for file in (tmp_path / "lake" / "bronze").glob("*/*.json")
    }
    assert bronze_files == {
        "channels-made-up-2025-01-03.json",
        "search-made-up-2025-01-03.json",
    }
    assert (
        json.loads(run("status", *lake_args))["watermarks"]["channels"] == "2025-01-03"
    )

    run("backfill", *lake_args, *landing_args)
    run("publish", *lake_args)
    run("panel", "fastest_growing", *lake_args, "--output", tmp_path / "panel")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "panel")), "label", "value"
    ) == [("Made up", 20.0)]


def test_publishes_gold_from_existing_tables_and_streamed_landing_table(
    spark, tmp_path, run
):
    tables_dir = write_tables(
        tmp_path / "tables",
        search_history=[channel_row("a", 1)],
        channel_history=[channel_row("a", 1, view_count=10)],
        landing_files=[capture_row("channels", 2, [channel_item("a", "17")])],
    )
    lake_args = ("--lake", tmp_path / "lake", "--database", "taken_over")
    run("init", *lake_args, "--tables", tables_dir)
    run("ingest", *lake_args, "--landing", f"{tables_dir}/landing_files.parquet")
    run("publish", *lake_args)
    assert collect_sorted_rows(
        spark.table("taken_over.growing_channels"), "daily_views_grow"
    ) == [(7.0,)]


def test_maintenance_lists_superseded_data_without_deleting_it(
    spark, tmp_path, run, restart
):
    rows = [channel_row("stale", 1), channel_row("read", 9)]
    tables_dir = write_tables(
        tmp_path / "tables", search_history=rows, channel_history=rows
    )
    lake_args = ("--lake", tmp_path / "lake", "--database", "kept_up")
    run("init", *lake_args, "--tables", tables_dir)
    run("publish", *lake_args)
    restart()
    files_before = {file.name for file in get_file_mtimes(tmp_path / "lake", "part-*")}
    run("compact", *lake_args)
    run("purge", *lake_args, "--stale-days", 7)
    assert collect_sorted_rows(spark.table("kept_up.pop_channels"), "channel_id") == [
        ("read",)
    ]
    assert files_before < {
        file.name for file in get_file_mtimes(tmp_path / "lake", "part-*")
    }
    assert len(run("superseded", *lake_args).splitlines()) == 6


def test_report_reads_silver_and_landing(spark, tmp_path, run):
    tables_dir = write_tables(
        tmp_path / "tables", channel_history=[channel_row("a", 1, view_count=10)]
    )
    landing_dir = write_landing_files(
        tmp_path / "landing", [capture_row("search", 2, [search_item("a")])]
    )
    run("init", "--lake", tmp_path / "lake", "--tables", tables_dir)
    report_args = (
        "report",
        "top_channels_per_phrase",
        "--lake",
        tmp_path / "lake",
        "--output",
        tmp_path / "top",
    )
    with pytest.raises(SystemExit, match="needs --landing"):
        run(*report_args)
    run(*report_args, "--landing", landing_dir)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "top")), "phrase", "view_count"
    ) == [("made-up", 10)]


def test_each_report_is_called_by_its_query_and_has_known_inputs():
    for name, report in REPORTS.items():
        assert report.__name__ in QUERIES[name].__code__.co_names
        assert get_report_inputs(name) and set(get_report_inputs(name)) <= {
            *KINDS,
            "landing",
            "playlist_items",
        }


def test_lists_queries_and_prints_query_results(sample_dir, run):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(QUERIES)
    assert "days_stale" in run("query", "latest_snapshot", "--tables", sample_dir)
