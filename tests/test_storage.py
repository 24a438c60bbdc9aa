"""Tests for the storage layer: read/write round trips and state after failed writes."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow
import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.awkward import TEXTS
from tests.compare import assert_rows_equal, get_file_mtimes, collect_sorted_rows
from tests.samples import (
    INJECTED_FAILURE_MESSAGE,
    capture_row,
    configured,
    day,
    inject_task_failure,
    failing_call,
    make_df,
    write_landing_files,
)
from viewtide.sources import storage
from viewtide.sources.csv_copy import read_csv, write_csv
from viewtide.sources.dated_table import DatePartitionedTable
from viewtide.sources.journal import Journal
from viewtide.sources.keyed_table import COMPACTION_FAN_IN, KeyedTable
from viewtide.sources.landing import read_landing
from viewtide.sources.named_files import NamedFileStore
from viewtide.sources.published_table import PublishedTable
from viewtide.sources.watermarks import (
    EPOCH,
    WatermarkStore,
    read_landed_watermarks,
    parse_watermark,
)
from viewtide.streaming.runner import stream_landing

DATED_SCHEMA = "name string, tags array<string>, date_read date"
COUNTS_SCHEMA = "name string, total bigint"
FILES_SCHEMA = "folder string, file_name string, body string"


def raises_injected_failure():
    return pytest.raises(PySparkException, match=INJECTED_FAILURE_MESSAGE)


class TestJournal:
    def test_latest_returns_last_entry_for_any_entry_count(self, spark, tmp_path):
        journal = Journal(spark, str(tmp_path))
        assert journal.latest() is None
        for number in range(1, 10):
            journal.append({"number": number})
            assert (journal.count(), journal.latest()) == (number, {"number": number})

    def test_ignores_partially_written_entry(self, spark, tmp_path):
        journal = Journal(spark, str(tmp_path))
        journal.append({"number": 1})
        (tmp_path / "000000000002.json.draft-0").write_text('{"num')
        assert journal.latest() == {"number": 1}


class TestWatermarks:
    @pytest.mark.parametrize(
        "text", [None, "", "soon", "2025-1-5", "20250105", "2025-02-30", "2025-01-05 "]
    )
    def test_invalid_watermark_defaults_to_epoch(self, text):
        assert parse_watermark(text) == EPOCH

    def test_watermarks_are_monotonic(self, spark, tmp_path):
        store = WatermarkStore(spark, str(tmp_path))
        store.create({"search": day(12)})
        store.advance({"search": day(5), "videos": day(7)})
        store.create()
        assert store.read() == {"search": day(12), "channels": EPOCH, "videos": day(7)}

    def test_reads_watermarks_from_landing_folders(self, spark, tmp_path):
        bodies = {"search": '{"watermark": "2025-01-12"}', "videos": "{"}
        root = write_landing_files(
            tmp_path,
            [
                capture_row(kind, 1, file_name="watermark.json", body=bodies[kind])
                for kind in bodies
            ],
        )
        assert read_landed_watermarks(read_landing(spark, root)) == {
            "search": day(12),
            "channels": EPOCH,
            "videos": EPOCH,
        }


class TestDatedTable:
    STORED = [("a", ["x", "y"], day(1)), (None, None, day(1)), ("b", [], day(2))]

    @pytest.fixture
    def table(self, spark, tmp_path) -> DatePartitionedTable:
        table = DatePartitionedTable(spark, str(tmp_path / "table"))
        table.create(StructType.fromDDL(DATED_SCHEMA))
        table.merge(make_df(DATED_SCHEMA, self.STORED * 2))
        return table

    def test_merge_inserts_distinct_new_rows_without_rewriting_files(self, table):
        mtimes_before = get_file_mtimes(table.path, "*.parquet")
        new_rows = [("a", ["y", "x"], day(1)), ("a", ["x", "y"], day(3))]
        table.merge(make_df(DATED_SCHEMA, (self.STORED + new_rows) * 2))
        assert_rows_equal(table.read(), self.STORED + new_rows)
        assert mtimes_before.items() <= get_file_mtimes(table.path).items()

    def test_failed_merge_leaves_table_unchanged(self, table):
        version = table.version()
        with raises_injected_failure():
            table.merge(
                inject_task_failure(make_df(DATED_SCHEMA, [("c", [], day(2))]), "name"),
                [day(2)],
                through=day(2),
            )
        assert_rows_equal(table.read(), self.STORED)
        assert (table.version(), table.merged_through()) == (version, date.min)

    def test_staged_files_from_killed_job_are_not_committed(self, table):
        data_file = next(Path(table.path).rglob("part-*"))
        staging_dir = Path(
            table.path,
            "_temporary/0/task_202501010000_0001_m_000000",
            data_file.parent.relative_to(table.path),
        )
        staging_dir.mkdir(parents=True)
        (staging_dir / "part-left.parquet").write_bytes(data_file.read_bytes())
        table.merge(make_df(DATED_SCHEMA, self.STORED))
        assert_rows_equal(table.read(), self.STORED)

    def test_merge_evolves_schema_and_accepts_missing_columns(self, table):
        table.merge(
            make_df(
                f"{DATED_SCHEMA}, language string",
                [("b", [], day(2), None), ("b", [], day(2), "en")],
            )
        )
        table.merge(make_df(DATED_SCHEMA, self.STORED))
        assert_rows_equal(
            table.read(),
            [(*row, None) for row in self.STORED] + [("b", [], day(2), "en")],
        )

    def test_read_by_date_prunes_partitions(self, table):
        files = table.read([day(2), day(9)]).inputFiles()
        assert files and all(f"date_read={day(2)}" in file for file in files)

    def test_read_filters_rows_by_version(self, table):
        version = table.version()
        new_rows = [("c", [], day(1))]
        table.merge(make_df(DATED_SCHEMA, self.STORED + new_rows))
        assert_rows_equal(table.read(until=version), self.STORED)
        assert_rows_equal(table.read(since=version), new_rows)

    def test_in_place_import_copies_only_dates_with_duplicates(self, spark, tmp_path):
        source_dir = tmp_path / "earlier"
        make_df(DATED_SCHEMA, self.STORED + self.STORED[2:]).write.parquet(
            str(source_dir)
        )
        mtimes_before = get_file_mtimes(source_dir)
        table = DatePartitionedTable(spark, str(tmp_path / "table"))
        table.create(StructType.fromDDL(DATED_SCHEMA), str(source_dir), in_place=True)
        table.merge(make_df(DATED_SCHEMA, self.STORED))
        assert_rows_equal(table.read(), self.STORED)
        assert [
            partition_dir.name for partition_dir in Path(table.path).glob("date_read=*")
        ] == [f"date_read={day(2)}"]
        assert get_file_mtimes(source_dir) == mtimes_before

    @pytest.mark.parametrize("as_is", [False, True])
    def test_imported_history_is_plain_parquet_independent_of_source(
        self, spark, tmp_path, as_is
    ):
        history = self.STORED + self.STORED[2:]
        new_rows = [("c", [], day(2))]
        make_df(DATED_SCHEMA, history).write.parquet(str(tmp_path / "earlier"))
        table = DatePartitionedTable(spark, str(tmp_path / "table"))
        table.create(StructType.fromDDL(DATED_SCHEMA), str(tmp_path / "earlier"), as_is)
        (tmp_path / "earlier").rename(tmp_path / "elsewhere")
        table.merge(make_df(DATED_SCHEMA, self.STORED + new_rows))
        for df in (table.read(), spark.read.parquet(table.path).drop("added_in")):
            assert_rows_equal(df, (history if as_is else self.STORED) + new_rows)

    def test_retrying_uncommitted_import_does_not_duplicate_rows(
        self, spark, tmp_path, monkeypatch, restart
    ):
        make_df(DATED_SCHEMA, self.STORED).write.parquet(str(tmp_path / "earlier"))
        table = DatePartitionedTable(spark, str(tmp_path / "table"))
        with failing_call(monkeypatch, Journal, "append"):
            table.create(StructType.fromDDL(DATED_SCHEMA), str(tmp_path / "earlier"))
        restart()
        table.create(StructType.fromDDL(DATED_SCHEMA), str(tmp_path / "earlier"))
        assert_rows_equal(table.read(), self.STORED)

    def test_import_rejects_source_with_missing_columns(self, spark, tmp_path):
        make_df(DATED_SCHEMA, self.STORED).withColumnRenamed(
            "name", "label"
        ).write.parquet(str(tmp_path / "earlier"))
        table = DatePartitionedTable(spark, str(tmp_path / "table"))
        with pytest.raises(ValueError, match="lacks the columns name"):
            table.create(StructType.fromDDL(DATED_SCHEMA), str(tmp_path / "earlier"))
        assert table.version() == 0


class TestRewritingDates:
    ROWS = [
        ("a", None, day(1)),
        ("a", None, day(2)),
        (None, [], day(2)),
        ("b", ["x"], day(2)),
    ]

    @pytest.fixture
    def table(self, spark, tmp_path) -> DatePartitionedTable:
        """Create a table with one data file per row."""
        table = DatePartitionedTable(spark, str(tmp_path / "a table"))
        table.create(StructType.fromDDL(DATED_SCHEMA))
        for row in self.ROWS:
            table.merge(make_df(DATED_SCHEMA, [row]), [row[2]])
        return table

    @staticmethod
    def files_of(table: DatePartitionedTable, day_number: int) -> dict:
        return get_file_mtimes(f"{table.path}/date_read={day(day_number)}", "part-*")

    @staticmethod
    def assert_holds(table: DatePartitionedTable, expected: list) -> None:
        assert_rows_equal(table.read(), expected)
        assert_rows_equal(
            table.spark.read.parquet(table.path).drop("added_in"), expected
        )

    def test_compaction_preserves_rows_version_and_other_partitions(self, table):
        version = table.version()
        day1_mtimes = self.files_of(table, 1)
        table.compact()
        self.assert_holds(table, self.ROWS)
        assert (table.version(), self.files_of(table, 1)) == (version, day1_mtimes)
        compacted_mtimes = get_file_mtimes(table.path)
        assert len(get_file_mtimes(table.path, "part-*")) == 2
        table.compact()
        assert get_file_mtimes(table.path) == compacted_mtimes

        table.merge(make_df(DATED_SCHEMA, self.ROWS + [("c", [], day(2))]))
        assert_rows_equal(table.read(since=version), [("c", [], day(2))])
        with pytest.raises(ValueError, match="no longer tells apart"):
            table.read(since=version - 1)

    def test_compaction_lists_files_once_for_planning_and_once_for_cleanup(
        self, table, monkeypatch
    ):
        list_calls = []
        list_files = DatePartitionedTable.files
        monkeypatch.setattr(
            DatePartitionedTable,
            "files",
            lambda instance: list_calls.append(instance) or list_files(instance),
        )
        table.compact()
        self.assert_holds(table, self.ROWS)
        assert len(list_calls) == 2

    def test_recompacts_partition_when_multiple_tasks_write_small_files(self, table):
        (data_file,) = Path(table.path, f"date_read={day(1)}").rglob("part-*")
        for number in range(9):
            data_file.with_name(f"part-copy{number}.parquet").write_bytes(
                data_file.read_bytes()
            )
        table.compact(small_bytes=data_file.stat().st_size * 5 // 4)
        self.assert_holds(table, self.ROWS + self.ROWS[:1] * 9)
        assert len(self.files_of(table, 1)) == 1

    def test_compaction_skips_large_files(self, table):
        small_files = self.files_of(table, 2)
        large_batch = [(str(number**5), [], day(2)) for number in range(3_000)]
        with configured(table.spark, {"spark.sql.shuffle.partitions": "1"}):
            table.merge(make_df(DATED_SCHEMA, large_batch))
        large_files = self.files_of(table, 2).items() - small_files.items()
        table.compact(small_bytes=10_000)
        self.assert_holds(table, self.ROWS + large_batch)
        assert (
            large_files < self.files_of(table, 2).items()
            and len(self.files_of(table, 2)) == 2
        )

    @pytest.mark.parametrize(
        "stop",
        [(Journal, "append", 1), (storage, "discard", 1)],
        ids=["written", "half removed"],
    )
    def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
        self, table, monkeypatch, stop
    ):
        with failing_call(monkeypatch, *stop):
            table.compact()
        assert_rows_equal(table.read(), self.ROWS)
        table.merge(make_df(DATED_SCHEMA, self.ROWS))
        self.assert_holds(table, self.ROWS)

    def test_compacting_rows_from_uncommitted_merge_advances_version(
        self, table, monkeypatch
    ):
        version = table.version()
        new_rows = [("c", [], day(2))]
        with failing_call(monkeypatch, Journal, "append"):
            table.merge(make_df(DATED_SCHEMA, new_rows))
        table.compact()
        self.assert_holds(table, self.ROWS + new_rows)
        assert table.oldest_version() == table.version() > version

    def test_delete_until_date_also_removes_later_rows_from_uncommitted_merge(
        self, table, monkeypatch
    ):
        with failing_call(monkeypatch, Journal, "append"):
            table.merge(make_df(DATED_SCHEMA, [("a", [], day(3))]))
        table.delete(make_df("name string", [("a",)]), until=day(2))
        self.assert_holds(table, self.ROWS[2:])

    def test_compaction_retains_superseded_files_from_previous_run(
        self, table, restart
    ):
        restart()
        table.compact()
        self.assert_holds(table, self.ROWS)
        (superseded_dir,) = table.superseded_folders()
        assert len(
            get_file_mtimes(superseded_dir, "part-*")
        ) == 3 and not storage.discard(table.spark, superseded_dir)

    def test_delete_rewrites_only_affected_partitions_and_can_empty_them(self, table):
        version = table.version()
        day1_mtimes = self.files_of(table, 1)
        table.delete(make_df("name string", [("b",), (None,)]))
        self.assert_holds(table, self.ROWS[:2])
        assert (
            self.files_of(table, 1) == day1_mtimes and table.oldest_version() > version
        )
        table.delete(make_df("name string", [("a",)]))
        assert table.read().isEmpty() and not get_file_mtimes(table.path, "part-*")
        table.compact()


def add_up(rows: DataFrame) -> DataFrame:
    return rows.groupBy("name").agg(F.sum("total").alias("total"))


class TestKeyedTable:
    STORED = {None: 1, **dict.fromkeys("abcdefgh", 1)}

    @pytest.fixture
    def table(self, spark, tmp_path) -> KeyedTable:
        table = KeyedTable(spark, str(tmp_path), add_up)
        table.upsert(make_df(COUNTS_SCHEMA, self.STORED.items()), batch=0)
        return table

    def test_upsert_writes_only_its_batch_without_affecting_open_readers(
        self, spark, table
    ):
        snapshot_df = table.read()
        mtimes_before = get_file_mtimes(table.path)
        table.upsert(make_df(COUNTS_SCHEMA, [(None, 1), (None, 1)]))
        assert_rows_equal(table.read(), {**self.STORED, None: 3}.items())
        assert_rows_equal(
            spark.read.parquet(
                *set(table.read().inputFiles()) - set(snapshot_df.inputFiles())
            ),
            [(None, 2)],
        )
        assert mtimes_before.items() < get_file_mtimes(table.path).items()
        assert_rows_equal(snapshot_df, self.STORED.items())

    def test_compaction_merges_small_layers_and_skips_large_layer(
        self, spark, tmp_path
    ):
        table = KeyedTable(spark, str(tmp_path), add_up)
        table.upsert(
            spark.range(20_000).selectExpr("string(id) AS name", "id AS total")
        )
        large_layer_files = set(table.read().inputFiles())
        for _ in range(COMPACTION_FAN_IN):
            table.upsert(make_df(COUNTS_SCHEMA, [("0", 1)]))
        assert (
            large_layer_files < set(table.read().inputFiles())
            and len(table.read().inputFiles()) == len(large_layer_files) + 1
        )
        assert_rows_equal(table.read().filter("name = '0'"), [("0", COMPACTION_FAN_IN)])

    def test_skips_replayed_batch(self, table):
        assert not table.upsert(make_df(COUNTS_SCHEMA, self.STORED.items()), batch=0)
        assert_rows_equal(table.read(), self.STORED.items())

    def test_failed_batch_leaves_table_unchanged_and_can_be_retried(self, table):
        updates_df = make_df(COUNTS_SCHEMA, [("a", 2)])
        with raises_injected_failure():
            table.upsert(inject_task_failure(updates_df, "name"), batch=1)
        assert_rows_equal(table.read(), self.STORED.items())
        assert table.upsert(updates_df, batch=1)
        assert_rows_equal(table.read(), {**self.STORED, "a": 3}.items())

    def test_compaction_supersedes_merged_layers(self, table):
        table.upsert(make_df(COUNTS_SCHEMA, [("a", 1)]))
        assert table.superseded_folders() == []
        table.compact()
        assert len(table.superseded_folders()) == 2
        assert_rows_equal(table.read(), {**self.STORED, "a": 2}.items())


class TestPublishedTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> PublishedTable:
        table = PublishedTable(
            spark,
            f"file:{tmp_path}/it's gold",
            "releases",
            "totals",
            COUNTS_SCHEMA,
            "total",
        )
        table.publish(make_df(COUNTS_SCHEMA, [("old", 1)]))
        return table

    @staticmethod
    def assert_all_forms(table: PublishedTable, expected: list) -> None:
        csv_df = table.spark.read.csv(
            f"{table.folder}/csv/totals",
            COUNTS_SCHEMA,
            header=True,
            recursiveFileLookup=True,
        )
        for df in (
            table.read(),
            table.read_copy(),
            csv_df,
            table.spark.table("releases.totals"),
        ):
            assert_rows_equal(df, expected)

    def test_publish_replaces_table_and_csv_without_affecting_open_readers(
        self, spark, table
    ):
        self.assert_all_forms(table, [("old", 1)])
        old_release = table.release()
        snapshot_df = spark.table("releases.totals")
        table.publish(make_df(COUNTS_SCHEMA, [("new", 2)]))
        self.assert_all_forms(table, [("new", 2)])
        assert_rows_equal(snapshot_df, [("old", 1)])
        old_parquet_dir, old_csv_dir = table.superseded_folders()
        assert (
            old_parquet_dir == old_release["parquet"]
            and table.release()["csv"] == old_release["csv"]
        )
        assert_rows_equal(read_csv(spark, old_csv_dir, COUNTS_SCHEMA), [("old", 1)])

    def test_failed_swap_restores_previous_csv(self, table, monkeypatch):
        with failing_call(monkeypatch, storage, "move", after=1):
            table.publish(make_df(COUNTS_SCHEMA, [("new", 2)]))
        assert_rows_equal(table.read_copy(), [("old", 1)])
        table.register()
        self.assert_all_forms(table, [("new", 2)])

    def test_restart_completes_interrupted_swap(self, table, monkeypatch, restart):
        with failing_call(monkeypatch, storage, "move", after=1, error=SystemExit):
            table.publish(make_df(COUNTS_SCHEMA, [("new", 2)]))
        assert not storage.exists(table.spark, table.csv_path)
        restart()
        table.register()
        self.assert_all_forms(table, [("new", 2)])

    def test_failed_publish_keeps_previous_release(self, table):
        with raises_injected_failure():
            table.publish(
                inject_task_failure(make_df(COUNTS_SCHEMA, [("new", 2)]), "name")
            )
        self.assert_all_forms(table, [("old", 1)])

    def test_publish_rejects_schema_mismatch_with_catalog_table(self, table):
        conflicting_table = replace(
            table, folder=f"{table.folder}/other", schema="label string, total bigint"
        )
        with pytest.raises(ValueError, match="other columns"):
            conflicting_table.publish(make_df(conflicting_table.schema, [("new", 2)]))
        self.assert_all_forms(table, [("old", 1)])

    def test_export_is_standard_csv_in_table_sort_order(self, table):
        table.publish(
            make_df(
                COUNTS_SCHEMA,
                [("low", -1), ("unknown", None), ('high, "very"\nmuch', 9)],
            )
        )
        rows = []
        for part in sorted(Path(urlparse(table.release()["csv"]).path).glob("part-*")):
            with part.open(newline="", encoding="utf-8") as file:
                rows += [(row["name"], row["total"]) for row in csv.DictReader(file)]
        assert rows == [('high, "very"\nmuch', "9"), ("low", "-1"), ("unknown", "")]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    edge_cases = [
        *TEXTS,
        "first",
        "\r",
        "\n",
        "a\rb",
        '"',
        "\\",
        '\\"',
        "a,",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
        "\0",
    ]
    pairs = [(first, second) for first in edge_cases for second in edge_cases] + [
        ("long " * 100_000, "null")
    ]
    write_csv(make_df("first string, second string", pairs), str(tmp_path / "copy"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "copy"), "first string, second string"), pairs
    )


class TestNamedFiles:
    ROWS = [
        ("one", "a b+%.json", "é\r\n"),
        ("one", "../up:", ""),
        ("..", "_x", "😀" * 300_000),
        ("..", "é" * 300, "a name too long for a disk"),
    ]

    @pytest.fixture(params=["files", "packed"])
    def store(self, request, spark, tmp_path) -> NamedFileStore:
        if request.param == "packed":
            return NamedFileStore(
                spark, f"viewfs://disk/data/{tmp_path.name}", packed=True
            )
        return NamedFileStore(spark, str(tmp_path))

    def test_unpacked_write_to_unsupported_filesystem_raises(self, spark, tmp_path):
        store = NamedFileStore(spark, f"viewfs://disk/data/{tmp_path.name}")
        with pytest.raises((OSError, pyarrow.ArrowException)):
            store.write(make_df(FILES_SCHEMA, self.ROWS))
        assert store.folders() == []

    def test_round_trip_preserves_names_and_bodies(self, store):
        assert store.read().isEmpty()
        store.write(make_df(FILES_SCHEMA, self.ROWS))
        assert store.folders() == ["..", "one"]
        assert_rows_equal(store.read().drop("source"), self.ROWS)
        assert_rows_equal(store.read(["one", "missing"]).drop("source"), self.ROWS[:2])

    def test_rewriting_file_replaces_previous_version(self, store):
        for text in ("old", "new"):
            store.write(
                make_df(
                    f"{FILES_SCHEMA}, source string", [("one", "a.json", text, text)]
                )
            )
        assert_rows_equal(store.read(), [("one", "a.json", "new", "new")])

    def test_concatenates_chunks_in_order(self, spark, tmp_path):
        store = NamedFileStore(spark, str(tmp_path))
        chunks = [
            ("one", name, f"{position},", position)
            for position in reversed(range(12_000))
            for name in "ab"
        ]
        store.write(make_df(f"{FILES_SCHEMA}, place int", chunks), order="place")
        expected_body = "".join(f"{position}," for position in range(12_000))
        assert collect_sorted_rows(store.read(), "file_name", "body") == [
            ("a", expected_body),
            ("b", expected_body),
        ]
        with pytest.raises(ValueError, match="cannot stream"):
            NamedFileStore(spark, str(tmp_path), packed=True).write(
                make_df(f"{FILES_SCHEMA}, place int", chunks), order="place"
            )

    def test_write_is_idempotent_on_task_retry(self, spark, store):
        def fail_on_first_attempt(batches):
            for batch in batches:
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError(INJECTED_FAILURE_MESSAGE)

        files_df = spark.range(0, 40, 1, 2).selectExpr(
            "'one' AS folder", "string(id) AS file_name", "hex(id) AS body"
        )
        with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
            store.write(files_df.mapInArrow(fail_on_first_attempt, FILES_SCHEMA))
        assert_rows_equal(store.read().drop("source"), collect_sorted_rows(files_df))

    def test_writes_plain_files_and_reads_them_lazily(self, spark, tmp_path):
        store = NamedFileStore(spark, str(tmp_path))
        store.write(
            make_df(
                FILES_SCHEMA, [("one", "kept.json", "é\r\n"), ("one", "lost.json", "x")]
            )
        )
        assert (tmp_path / "one" / "kept.json").read_bytes() == "é\r\n".encode()
        (tmp_path / "one" / "lost.json").unlink()
        assert collect_sorted_rows(store.read(), "file_name") == [
            ("kept.json",),
            ("lost.json",),
        ]
        assert collect_sorted_rows(
            store.read().filter("file_name LIKE 'k%'"), "body"
        ) == [("é\r\n",)]

    def test_unreadable_files_raise_instead_of_reading_as_empty(self, spark, tmp_path):
        store = NamedFileStore(spark, str(tmp_path))
        packed_store = NamedFileStore(spark, str(tmp_path), packed=True)
        store.write(make_df(FILES_SCHEMA, [("one", "file", "real")]))
        packed_store.write(make_df(FILES_SCHEMA, [("one", "row", "packed")]))
        with pytest.raises(PySparkException, match="does not open"):
            packed_store.read().collect()
        assert collect_sorted_rows(store.read(), "body") == [("packed",), ("real",)]


def test_missing_landing_root_raises_but_missing_subfolders_read_as_empty(
    spark, tmp_path
):
    assert read_landing(spark, str(tmp_path)).isEmpty()
    for read in (read_landing, stream_landing):
        for name in ("misspelt", "misspelt.parquet"):
            with pytest.raises(FileNotFoundError):
                read(spark, str(tmp_path / name))
