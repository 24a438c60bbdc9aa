"""Tests that silver table writes avoid unnecessary sorts, shuffles and rewrites."""

import re
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from tests.compare import assert_rows_equal
from tests.samples import day, make_df
from viewtide.operators import joins
from viewtide.sources import dated_table
from viewtide.sources.dated_table import DatePartitionedTable

DATED_SCHEMA = "name string, label string, date_read date"
MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def written(monkeypatch) -> list:
    """Record every DataFrame subsequently written as Parquet under a ``silver`` directory."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **kwargs):
        if "silver" in Path(path).parts:
            written_dfs.append(writer._df)
        original_parquet(writer, path, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


def make_imported_table(spark, base_dir: Path, rows: list) -> DatePartitionedTable:
    make_df(DATED_SCHEMA, rows).coalesce(1).write.parquet(str(base_dir / "history"))
    table = DatePartitionedTable(spark, str(base_dir / "silver"))
    table.create(
        StructType.fromDDL(DATED_SCHEMA), str(base_dir / "history"), as_is=True
    )
    return table


def spy_on_calls(monkeypatch, func_name: str) -> list[tuple]:
    """Patch ``func_name`` in ``dated_table`` to record the rows of its two DataFrame arguments on each call."""
    calls = []
    original_func = getattr(dated_table, func_name)

    def spy(*args):
        calls.append(tuple(df.collect() for df in args[:2]))
        return original_func(*args)

    monkeypatch.setattr(dated_table, func_name, spy)
    return calls


def get_compression_codecs(directory: Path | str) -> set[str]:
    files = Path(directory).rglob("part-*")
    return {
        pyarrow.parquet.read_metadata(file).row_group(0).column(0).compression
        for file in files
    }


def test_import_uses_concurrent_writers_instead_of_sorting(spark, tmp_path, written):
    rows = [("a", None, day(day_num)) for day_num in range(70)]
    table = make_imported_table(spark, tmp_path, rows)
    assert_rows_equal(table.read(), rows)
    assert written and all(
        df.count() < int(df.sparkSession.conf.get(MAX_WRITERS_KEY)) for df in written
    )
    assert spark.conf.get(MAX_WRITERS_KEY) == "0" and get_compression_codecs(
        table.path
    ) == {"ZSTD"}


def test_delete_prefilters_by_hash_before_exact_join(spark, tmp_path, monkeypatch):
    # Nulls do not affect the hash, so these two rows collide.
    row_to_delete = ("a", None, day(1))
    colliding_row = (None, "a", day(1))
    other_rows = [(str(i), None, day(1)) for i in range(50)] * 2
    table = make_imported_table(
        spark, tmp_path, [row_to_delete, colliding_row, *other_rows]
    )
    join_calls = spy_on_calls(monkeypatch, "splittable_join")
    table.delete(make_df(DATED_SCHEMA, [row_to_delete]))
    assert_rows_equal(table.read(), [colliding_row, *other_rows])
    assert join_calls and all(
        set(rows) == {row_to_delete, colliding_row} for rows, _ in join_calls
    )


def test_delete_reads_rewritten_partitions_in_one_scan(
    spark, tmp_path, monkeypatch, written, capsys
):
    # With a bitmap this small, the two delete keys would collide with some of the retained keys.
    monkeypatch.setattr(joins, "BITMAP_WORDS", 32)
    retained_rows = [(str(i), None, day(1 + i % 2)) for i in range(9_000)] + [
        ("", "", day(1))
    ] * 2
    table = make_imported_table(
        spark, tmp_path, [("a", None, day(1)), (None, "b", day(2))] * 2 + retained_rows
    )
    table.delete(make_df("name string", [("a",), ("a",), (None,)]))
    assert_rows_equal(table.read(), retained_rows)
    written[-1].explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_bulk_delete_retains_bitmap_false_positives(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    rows_to_delete = [(f"old {i}", None, day(1 + i % 2)) for i in range(40)]
    retained_rows = [(str(i), None, day(2 + i % 2)) for i in range(100)] * 2 + [
        (None, None, day(2))
    ]
    table = make_imported_table(spark, tmp_path, rows_to_delete + retained_rows)
    unaffected_files = table.read([day(3)]).inputFiles()
    table.delete(make_df(DATED_SCHEMA, rows_to_delete).select("name"))
    assert_rows_equal(table.read(), retained_rows)
    assert table.read([day(3)]).inputFiles() == unaffected_files


def test_delete_prunes_partitions_after_cutoff_date(spark, tmp_path):
    table = make_imported_table(
        spark, tmp_path, [("a", None, day(1)), ("b", None, day(1)), ("b", None, day(2))]
    )
    # Deliberately corrupt the file so that any job that opens it fails.
    next(Path(table.path, f"date_read={day(2)}").rglob("part-*")).write_text(
        "no Parquet"
    )
    table.delete(make_df("name string", [("a",)]), until=day(1))
    assert_rows_equal(table.read([day(1)]), [("b", None, day(1))])


def test_merge_compares_late_rows_only_with_hash_matched_existing_rows(
    spark, tmp_path, monkeypatch
):
    rows = [(str(i), None, day(1)) for i in range(50)]
    table = make_imported_table(spark, tmp_path, rows)
    missing_rows_calls = spy_on_calls(monkeypatch, "missing_rows")
    monkeypatch.setattr(dated_table, "SHUFFLED_WHOLE_BYTES", 0, raising=False)
    # The first new row has a hash collision with an existing row.
    new_rows = [(None, "1", day(1), None), ("2", None, day(1), "en")]
    table.merge(
        make_df(f"{DATED_SCHEMA}, language string", [rows[0], *new_rows, *new_rows]),
        [day(1)],
    )
    assert set(missing_rows_calls[0][1]) == {(*row, None) for row in rows[:2]}
    table.merge(make_df(DATED_SCHEMA, rows), [day(1)])
    assert_rows_equal(table.read(), [(*row, None) for row in rows] + new_rows)


def test_large_merge_does_not_shuffle_or_sort_full_rows(
    spark, tmp_path, monkeypatch, written, capsys
):
    rows = [(str(i), "text", day(1 + i % 2)) for i in range(300)]
    table = make_imported_table(spark, tmp_path, rows[::3])
    monkeypatch.setattr(dated_table, "SHUFFLED_WHOLE_BYTES", 0)
    table.merge(make_df(DATED_SCHEMA, rows * 2), [day(1), day(2)])
    assert_rows_equal(table.read(), rows)
    written[-1].explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    assert shuffle_inputs and not any("label#" in columns for columns in shuffle_inputs)
    assert int(written[-1].sparkSession.conf.get(MAX_WRITERS_KEY)) > 2


def test_digests_distinguish_nearly_identical_rows(spark):
    # These rows are synthetic, and two of them contain invalid UTF-8 bytes.
    incoming_df = spark.sql("""
        SELECT place, name, label, tags, timestamp_micros(micros) AS seen FROM VALUES
            (0L, 'a', NULL, NULL, NULL), (1L, NULL, 'a', NULL, NULL), (2L, 'a', '', NULL, NULL),
            (3L, string(X'FE'), NULL, NULL, NULL), (4L, string(X'FF'), NULL, NULL, NULL),
            (5L, 'a', NULL, array(), NULL), (6L, 'a', NULL, array(string(NULL)), NULL),
            (7L, 'a', NULL, array('b, c'), NULL), (8L, 'a', NULL, array('b', 'c'), NULL),
            (9L, 'a', NULL, NULL, 1), (10L, 'a', NULL, NULL, 2) AS given(place, name, label, tags, micros)
        """)
    existing_df, expected_df = (
        incoming_df.filter(f"place % 2 = {remainder}").drop("place")
        for remainder in (1, 0)
    )
    missing_df = dated_table.missing_rows(incoming_df, existing_df, place="place")
    comparison_exprs = ("hex(name)", "label", "tags", "unix_micros(seen)")
    assert_rows_equal(
        missing_df.selectExpr(*comparison_exprs),
        [tuple(row) for row in expected_df.selectExpr(*comparison_exprs).collect()],
    )


def test_missing_rows_with_row_ids_treats_signed_zeros_as_equal(spark):
    incoming_df = make_df("share double, place long", [(-0.0, 0), (0.5, 1)])
    existing_df = make_df("share double", [(0.0,)])
    assert_rows_equal(
        dated_table.missing_rows(incoming_df, existing_df, place="place"), [(0.5,)]
    )


@pytest.mark.parametrize(
    "words, join", [(4, "BroadcastHashJoin"), (3, "ShuffledHashJoin")]
)
def test_filter_by_row_ids_broadcasts_only_small_bitmaps(
    spark, monkeypatch, capsys, words, join
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    filtered_df = joins.filter_by_row_ids(
        spark.range(200), spark.range(0, 300, 7), "id"
    )
    assert_rows_equal(filtered_df, [(row_id,) for row_id in range(0, 200, 7)])
    filtered_df.explain()
    assert join in capsys.readouterr().out


def test_compaction_uses_one_task_per_date_without_shuffle(
    spark, tmp_path, written, capsys
):
    rows = [(name, None, day(day_num)) for name in "ab" for day_num in (1, 2)]
    table = make_imported_table(spark, tmp_path, rows[:2])
    table.merge(make_df(DATED_SCHEMA, rows[2:]))
    table.compact()
    assert_rows_equal(table.read(), rows)
    written[-1].explain()
    assert "Exchange" not in capsys.readouterr().out
    assert sorted(file.name[:10] for file in Path(table.path).rglob("part-*")) == [
        "part-00000",
        "part-00001",
    ]
