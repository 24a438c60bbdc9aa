"""A deduplicated Parquet table partitioned by ``date_read``."""

import re
import secrets
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from viewtide.operators.joins import flag_candidates, filter_by_row_ids, splittable_join
from viewtide.operators.unions import union_all
from viewtide.session import materialize, clone_session, staged
from viewtide.sources import storage
from viewtide.sources.journal import Journal
from viewtide.sources.landing import BINARY_FILE_SCHEMA
from viewtide.sources.tables import empty_table

SMALL_FILE_BYTES = 32 << 20
DATES_PER_WRITE = 64
# Up to this size, shuffling all rows in the partitions a merge touches is cheaper than prefiltering them.
SHUFFLED_WHOLE_BYTES = 4 << 20
_PARTITION_PREFIX = "date_read="
# Types where equal values can serialize differently (e.g. 0.0 and -0.0), so they cannot be compared by digest.
_NON_CANONICAL_TYPES = re.compile(r"\b(float|double|collate)\b")

# Without a concurrent writer per date, Spark sorts each task's rows by date before writing, which spills them all.
# Each open writer buffers a row group, so keep the buffers small.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(DATES_PER_WRITE + 1)
}
_SMALL_BUFFER_OPTIONS = {
    "parquet.block.size": 3 << 20,
    "parquet.page.size": 1 << 19,
    "parquet.dictionary.page.size": 1 << 16,
}
# Prevent a union of single-partition inputs from running as a single task.
_UNION_PARTITIONING_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}


def distinct_dates(rows: DataFrame, column: Column | str = "date_read") -> list[date]:
    """Collect the sorted distinct values of a date column, at most one per calendar day."""
    return sorted(day for (day,) in rows.select(column).distinct().collect())


def read_on(dates: Collection[date], column: str = "date_read") -> Column:
    """Build a ``column IN dates`` predicate that can be pushed down to the Parquet scan."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return F.expr(f"{column} IN ({date_literals})" if dates else "false")


def count_rows_by_date(rows: DataFrame) -> DataFrame:
    """Count rows (``_rows``) and distinct row hashes (``_hashes``) per ``date_read``. Only hashes are shuffled, once."""
    hash_counts = rows.groupBy("date_read", xxhash64(*rows.columns)).count()
    date_counts = hash_counts.groupBy("date_read").agg(
        F.sum("count").alias("_rows"), count("*").alias("_hashes")
    )
    # With one row per date, the result is small enough to keep as a local relation.
    return rows.sparkSession.createDataFrame(date_counts.toArrow(), date_counts.schema)


def dates_with_duplicates(date_counts: DataFrame) -> list[date]:
    """Return the dates from ``count_rows_by_date`` that may have duplicates. Hash collisions only add false positives."""
    return sorted(
        row.date_read for row in date_counts.filter("_hashes < _rows").collect()
    )


def with_row_id(rows: DataFrame) -> DataFrame:
    """Add the ``_place`` row ID used by merges. Materialize the result before use so that the IDs are stable."""
    return rows.withColumn("_place", monotonically_increasing_id())


def missing_rows(
    incoming: DataFrame,
    stored: DataFrame,
    tasks_per_date: int | None = None,
    place: str | None = None,
) -> DataFrame:
    """Return the distinct ``incoming`` rows not in ``stored``, using null-safe comparison by column name.

    A single aggregation replaces a distinct and an anti-join. With ``tasks_per_date``, the same shuffle also
    repartitions each date into that many tasks to limit the number of output files.

    If ``incoming`` is backed by files with non-negative row IDs in the column ``place``, only a SHA-256 digest of
    each row is shuffled. The missing rows are then filtered by row ID and are not repartitioned.
    """
    combined = union_all(
        [
            stored.withColumn("_is_new", lit(False)),
            incoming.withColumn("_is_new", lit(True)),
        ]
    )
    columns = [
        column for column in combined.columns if column not in ("_is_new", place)
    ]
    if place and not any(
        _NON_CANONICAL_TYPES.search(dtype) for _, dtype in combined.dtypes
    ):
        min_row_ids = combined.groupBy(_row_digest(columns)).agg(
            F.min(coalesce(place, lit(-1))).alias(place)
        )
        return filter_by_row_ids(
            combined.filter("_is_new"), min_row_ids.filter(col(place) >= 0), place
        ).select(*columns)
    if tasks_per_date:
        combined = combined.withColumn(
            "_salt", pmod(xxhash64(*columns), tasks_per_date)
        ).repartition("date_read", "_salt")
        columns.append("_salt")
    return (
        combined.groupBy(*columns)
        .agg(every("_is_new").alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new", "_salt")
    )


class DatePartitionedTable:
    """A table partitioned as ``date_read=<date>/added_in=<version>``, readable by any Parquet reader.

    Merges are append-only, and ``read`` only sees committed versions. A failed write therefore leaves
    the table unchanged, and a retry adds exactly the rows that are still missing.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, f"{path}/_journal")

    def create(
        self,
        schema: StructType,
        history_path: str | None = None,
        as_is: bool = False,
        in_place: bool = False,
        date_counts: DataFrame | None = None,
    ) -> None:
        """Create the table if it does not exist, loading the Parquet data at ``history_path`` as version 1.

        Rows are deduplicated unless ``as_is`` is set; only dates with duplicates are shuffled or sorted. With
        ``in_place``, the other dates are referenced rather than copied, so the source data must not change afterwards.
        Pass a precomputed ``count_rows_by_date`` result as ``date_counts`` to avoid an extra scan of the history.
        """
        if self._journal.count():
            return
        state = {
            "schema": schema.toNullable().jsonValue(),
            "inherited": None,
            "through": None,
        }
        if history_path:
            if missing_columns := set(schema.names) - set(
                self.spark.read.parquet(history_path).columns
            ):
                raise ValueError(
                    f"{history_path} lacks the columns {', '.join(sorted(missing_columns))}"
                )
            rows = self.spark.read.schema(schema).parquet(history_path)
            if date_counts is None and not as_is:
                date_counts = count_rows_by_date(rows)
            dates_to_dedupe = [] if as_is else dates_with_duplicates(date_counts)
            self._clear(col("added_in") == 1)
            if dates_to_dedupe:
                self._add_missing(
                    rows.filter(read_on(dates_to_dedupe)), dates_to_dedupe, state
                )
            if in_place:
                state["inherited"] = {
                    "path": storage.qualify_path(self.spark, history_path),
                    "except": [*map(str, dates_to_dedupe)],
                }
            else:
                rows = (
                    clone_session(self.spark, _CONCURRENT_WRITER_SETTINGS)
                    .read.schema(schema)
                    .parquet(history_path)
                )
                date_source = rows if date_counts is None else date_counts.coalesce(1)
                for date_chunk in _chunk_dates(
                    distinct_dates(date_source.filter(~read_on(dates_to_dedupe)))
                ):
                    self._write(
                        rows.filter(read_on(date_chunk)),
                        1,
                        buffers=_SMALL_BUFFER_OPTIONS,
                    )
        self._commit(state)

    def version(self) -> int:
        """Return the version, which increases with each commit that may change rows, or 0 if the table does not exist."""
        return (self._journal.latest() or {}).get("version") or self._journal.count()

    def oldest_version(self) -> int:
        """Return the oldest version still distinguishable from later ones. Compaction and deletes collapse versions."""
        return self._journal.required().get("oldest_version", 0)

    def schema(self) -> StructType:
        """Return the current schema, including columns added by merges."""
        return StructType.fromJson(self._journal.required()["schema"])

    def merged_through(self) -> date:
        """Return the last ``through`` watermark recorded by a merge, or ``date.min`` if there is none."""
        return date.fromisoformat(self._journal.required()["through"] or str(date.min))

    def read(
        self,
        dates: Collection[date] | None = None,
        since: int = 0,
        until: int | None = None,
    ) -> DataFrame:
        """Read the rows added after version ``since``, up to and including ``until``. Defaults to all rows.

        If ``dates`` is given, all other partitions are pruned before file listing.
        """
        until = self._journal.count() if until is None else until
        state = self._journal.required()
        if (since or until) < state.get("oldest_version", 0):
            raise ValueError(
                f"{self.path} no longer tells apart versions before {state['oldest_version']}"
            )
        # Rewritten rows belong to the oldest version, regardless of their added_in partition.
        rewritten_in = state.get("rewritten_in", 0)
        version_filter = col("added_in").between(
            since and max(since, rewritten_in) + 1, max(until, rewritten_in)
        )
        return self._stored(state, dates).filter(version_filter).drop("added_in")

    def merge(
        self,
        rows: DataFrame,
        dates: Collection[date] | None = None,
        through: date | None = None,
    ) -> None:
        """Insert the distinct ``rows`` not already in the table, reading only the affected partitions.

        New columns are added to the schema and are null for existing rows. ``dates``, if given, must
        cover every date in ``rows`` and avoids an extra scan. The ``through`` watermark is recorded on success.
        Rows materialized after ``with_row_id`` are read in place; a large merge stages any other input first.
        """
        if dates is None:
            rows = materialize(rows)
            dates = distinct_dates(rows)
        state = self._widen(self._settled(), rows.drop("_place").schema)
        if dates:
            self._add_missing(rows, dates, state)
            self._commit({**state, "through": str(through)} if through else state)

    def files(self) -> DataFrame:
        """List the current data files as ``path, length, date_read, added_in`` without opening them."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files = (
            reader.load(self.path)
            if self._partitions()
            else empty_table(self.spark, BINARY_FILE_SCHEMA)
        )
        day, version = (
            regexp_extract("path", r"=([^/]+)/added_in=([^/]+)/[^/]+$", group)
            for group in (1, 2)
        )
        return files.select(
            "path",
            "length",
            day.cast("date").alias("date_read"),
            version.cast("int").alias("added_in"),
        )

    def compact(self, small_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact files under ``small_bytes`` until each date has at most one. Rows and larger files are unchanged.

        No shuffle or sort is needed: each task coalesces files from a single date into one output file.
        """
        file_stats = self._file_totals(small_bytes)
        self._adopt_unrecorded(file_stats)
        table = DatePartitionedTable(
            clone_session(
                self.spark, _CONCURRENT_WRITER_SETTINGS | _UNION_PARTITIONING_SETTINGS
            ),
            self.path,
        )
        while fragmented := [stats for stats in file_stats if stats.small_files > 1]:
            tasks_by_date = {
                stats.date_read: max(stats.small_length // (4 * small_bytes), 1)
                for stats in fragmented
            }
            rows = table._scan(
                self._journal.required(), tasks_by_date, below=small_bytes
            ).drop("added_in")
            self._replace(
                partial(_repartition_by_date, rows, tasks_by_date),
                sorted(tasks_by_date),
                below=small_bytes,
            )
            # Only a date written by multiple tasks can still have more than one small file.
            file_stats = (
                self._file_totals(small_bytes)
                if max(tasks_by_date.values()) > 1
                else []
            )

    def delete(self, delete_keys: DataFrame, until: date = date.max) -> None:
        """Delete the rows that match ``delete_keys`` on all of its columns by rewriting the affected partitions.

        Only candidate matches are shuffled; all other rows are copied directly to the new files.
        If ``read`` has no matching rows after a known date, pass it as ``until`` to skip scanning later partitions.
        """
        until = max([until, *self._adopt_unrecorded(self._file_totals())])
        table = DatePartitionedTable(
            clone_session(self.spark, _CONCURRENT_WRITER_SETTINGS), self.path
        )
        key_columns = delete_keys.columns
        key_count = delete_keys.count()

        def split_candidates(rows: DataFrame) -> list[DataFrame]:
            flagged = flag_candidates(
                rows, delete_keys, key_columns, "_suspect", key_count
            )
            return [
                flagged.filter(predicate).drop("_suspect")
                for predicate in ("_suspect", "NOT _suspect")
            ]

        candidates, _ = split_candidates(
            self.read().filter(f"date_read <= DATE '{until}'")
        )
        flagged_keys = (
            delete_keys.distinct().withColumn("_unwanted", lit(True)).hint("merge")
        )
        date_matches = (
            splittable_join(candidates, flagged_keys, key_columns, "left")
            .select("date_read", "_unwanted")
            .distinct()
            .collect()
        )
        # Only dates with false-positive candidates need a second scan to retain those rows.
        false_positive_dates = [day for day, is_match in date_matches if not is_match]

        def read_retained_rows(date_chunk: Sequence[date]) -> DataFrame:
            candidates, non_candidates = split_candidates(table.read(date_chunk))
            false_positives = splittable_join(
                candidates.filter(read_on(false_positive_dates)),
                delete_keys.hint("merge"),
                key_columns,
                "left_anti",
            )
            return non_candidates.unionByName(
                false_positives.hint("rebalance", "date_read")
            )

        if dates := sorted(day for day, is_match in date_matches if is_match):
            self._replace(read_retained_rows, dates, buffers=_SMALL_BUFFER_OPTIONS)

    def superseded_folders(self) -> list[str]:
        """List the folders of replaced files that were archived rather than deleted because an earlier run wrote them."""
        archive_root = f"{self.path}/_superseded"
        return [
            f"{archive_root}/{name}"
            for name in storage.list_folder(self.spark, archive_root)
        ]

    def _partitions(self) -> dict[date, str]:
        return {
            date.fromisoformat(
                name.removeprefix(_PARTITION_PREFIX)
            ): f"{self.path}/{name}"
            for name in storage.list_folder(self.spark, self.path)
            if name.startswith(_PARTITION_PREFIX)
        }

    def _scan(
        self, state: dict, dates: Collection[date] | None, below: int | None = None
    ) -> DataFrame:
        """Scan the table's own files, optionally only those ``below`` a size, including any left by a failed merge."""
        schema = StructType.fromJson(state["schema"]).add("added_in", "integer")
        folders = [
            folder
            for day, folder in self._partitions().items()
            if dates is None or day in dates
        ]
        if not folders:
            return empty_table(self.spark, schema)
        rows = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        if below:
            rows = rows.filter(col("_metadata.file_size") < below)
        if state.get("swap"):
            rows = rows.filter(
                ~_is_hidden_by_swap(state["swap"], "_metadata.file_size")
            )
        return rows.select(*schema.names)

    def _stored(self, state: dict, dates: Collection[date] | None) -> DataFrame:
        managed_rows = self._scan(state, dates)
        if not (inherited := state["inherited"]):
            return managed_rows
        in_place = ~read_on(inherited["except"])
        rows = (
            self.spark.read.schema(managed_rows.schema)
            .parquet(inherited["path"])
            .withColumn("added_in", lit(1))
        )
        return rows.filter(
            in_place if dates is None else in_place & read_on(dates)
        ).unionByName(managed_rows)

    def _commit(self, state: dict) -> None:
        self._journal.append({**state, "version": self._journal.count() + 1})

    def _widen(self, state: dict, schema: StructType) -> dict:
        """Evolve the table schema, committing any new fields in ``schema`` before data files contain them."""
        current_schema = StructType.fromJson(state["schema"])
        if new_fields := [
            field
            for field in schema.toNullable()
            if field.name not in current_schema.names
        ]:
            state = {
                **state,
                "schema": StructType(current_schema.fields + new_fields).jsonValue(),
            }
            self._commit(state)
        return state

    def _add_missing(
        self, rows: DataFrame, dates: Collection[date], state: dict
    ) -> None:
        # Give each date at least an eighth of the tasks, since the data may be skewed toward one date.
        tasks_per_date = -(
            -int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            // min(len(dates), 8)
        )
        stored = self._stored(state, dates).drop("added_in")
        next_version = self._journal.count() + 1
        affected_folders = [
            folder for day, folder in self._partitions().items() if day in dates
        ]
        rows_without_id = rows.drop("_place")
        if (
            sum(storage.size(self.spark, folder) for folder in affected_folders)
            <= SHUFFLED_WHOLE_BYTES
        ):
            self._write(
                missing_rows(rows_without_id, stored, tasks_per_date),
                next_version,
                dates,
            )
            return
        # Late-arriving rows hit the same dates in many batches, so prefilter the stored rows to candidate matches.
        with (
            nullcontext(rows)
            if "_place" in rows.columns
            else staged(with_row_id(rows), "incoming")
        ) as incoming:
            candidates = (
                flag_candidates(stored, incoming, rows_without_id.columns, "_rival")
                .filter("_rival")
                .drop("_rival")
            )
            new_rows = missing_rows(incoming, candidates, tasks_per_date, "_place")
            # A union runs in the session of its first input.
            output_rows = empty_table(
                clone_session(self.spark, _CONCURRENT_WRITER_SETTINGS), new_rows.schema
            ).unionByName(new_rows)
            self._write(output_rows, next_version, dates, _SMALL_BUFFER_OPTIONS)

    def _write(
        self,
        rows: DataFrame,
        number: int,
        dates: Collection[date] = (),
        buffers: Mapping[str, int] | None = None,
    ) -> None:
        """Append ``rows`` under ``added_in=<number>``. ``dates`` must cover any of their dates already in the table."""
        root = storage.qualify_path(self.spark, self.path)
        existing_partitions = self._partitions()

        def get_partition_path(day: date) -> str:
            return f"{root}/{_PARTITION_PREFIX}{day}/added_in={number}"

        unwritten_dates = [
            day
            for day in dates
            if day in existing_partitions
            and not storage.exists(self.spark, get_partition_path(day))
        ]
        # Jobs with the same attempt ID share a staging folder, so without a unique ID this job
        # would also commit any files left there by a killed job.
        options = {
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
            "maxRecordsPerFile": 0,
        }
        writer = (
            rows.withColumn("added_in", lit(number))
            .write.mode("append")
            .options(**options)
        )
        writer.options(**(buffers or {})).partitionBy("date_read", "added_in").parquet(
            self.path, compression="zstd"
        )
        storage.register_owned_folders(
            *map(
                get_partition_path,
                [
                    *unwritten_dates,
                    *self._partitions().keys() - existing_partitions.keys(),
                ],
            )
        )

    def _replace(
        self,
        read_rows: Callable[[Sequence[date]], DataFrame],
        dates: Sequence[date],
        below: int | None = None,
        buffers: Mapping[str, int] | None = None,
    ) -> None:
        """Replace the files for ``dates``, optionally only those ``below`` a size, with the output of ``read_rows``.

        The journal hides the new files before the commit and the old ones after, so ``read`` always sees each row once.
        """
        state = self._journal.required()
        number = self._journal.count() + 1
        swap = {
            "added_in": number,
            "dates": list(map(str, dates)),
            "below": below,
            "written": False,
        }
        state["version"] = self.version()
        self._journal.append({**state, "swap": swap})
        for date_chunk in _chunk_dates(dates):
            self._write(read_rows(date_chunk), number, date_chunk, buffers)
        if not below:
            state["version"] = number + 1
            if state["inherited"]:
                state["inherited"]["except"] += swap["dates"]
        state_updates = {
            "swap": {**swap, "written": True},
            "oldest_version": state["version"],
            "rewritten_in": number,
        }
        self._journal.append({**state, **state_updates})
        self._settled()

    def _settled(self) -> dict:
        """Clean up the files hidden by any pending swap and return the current state."""
        state = self._journal.required()
        if swap := state.pop("swap", None):
            self._clear(_is_hidden_by_swap(swap, "length"))
            self._journal.append(state)
        return state

    def _file_totals(self, small_bytes: int = SMALL_FILE_BYTES) -> list[Row]:
        """Resolve any pending swap, then return ``date_read, last_added_in, small_files, small_length`` per date."""
        self._settled()
        small_file_size = when(col("length") < small_bytes, col("length"))
        aggregates = {
            "last_added_in": F.max("added_in"),
            "small_files": count(small_file_size),
            "small_length": F.sum(small_file_size),
        }
        return (
            self.files()
            .groupBy("date_read")
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
            .collect()
        )

    def _adopt_unrecorded(self, file_stats: Sequence[Row]) -> list[date]:
        """Commit the rows left by an interrupted merge so that a rewrite cannot reuse their version number.

        Return the affected dates.
        """
        last_committed = self._journal.count()
        if dates := [
            stats.date_read
            for stats in file_stats
            if (stats.last_added_in or 0) > last_committed
        ]:
            self._commit(self._journal.required())
        return dates

    def _clear(self, predicate: Column) -> None:
        """Remove the files matching ``predicate``, deleting those written by this run and archiving the rest."""
        if not self._partitions():
            return
        root = storage.qualify_path(self.spark, self.path)
        archive_folder = f"{root}/_superseded/{secrets.token_hex(8)}"
        paths = [file.path for file in self.files().filter(predicate).collect()]
        for path in paths:
            if not storage.discard(self.spark, path):
                storage.move(self.spark, path, archive_folder + path.removeprefix(root))
        for folder in {path.rpartition("/")[0] for path in paths}:
            if not storage.list_folder(self.spark, folder):
                storage.discard(self.spark, folder)


def _row_digest(columns: Sequence[str]) -> Column:
    """Compute a row's SHA-256 digest. JSON ties values to their columns; xxhash64 covers bytes that are invalid UTF-8."""
    row = struct(struct(*columns), xxhash64(*columns))
    return unhex(
        sha2(
            to_json(
                row,
                {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"},
            ),
            256,
        )
    )


def _chunk_dates(dates: Sequence[date]) -> list[Sequence[date]]:
    """Split ``dates`` into chunks that fit within a task's concurrent writer limit."""
    return [
        dates[offset : offset + DATES_PER_WRITE]
        for offset in range(0, len(dates), DATES_PER_WRITE)
    ]


def _repartition_by_date(
    rows: DataFrame, tasks: Mapping[date, int], dates: Sequence[date]
) -> DataFrame:
    """Filter a scan to ``dates`` and coalesce each date to at most the partition count given in ``tasks``."""
    return union_all(rows.filter(read_on([day])).coalesce(tasks[day]) for day in dates)


def _is_hidden_by_swap(swap: dict, size: str) -> Column:
    """Build a predicate for the files a swap hides: new files before it commits, replaced files afterwards."""
    if not swap["written"]:
        return col("added_in") == swap["added_in"]
    is_replaced = read_on(swap["dates"]) & (col("added_in") < swap["added_in"])
    return is_replaced & (col(size) < swap["below"]) if swap["below"] else is_replaced
