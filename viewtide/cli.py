"""Run the jobs and reports from a shell or a scheduler."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from viewtide.catalog import QUERIES, REPORTS, get_report_inputs
from viewtide.plans import dashboard, maintenance, silver
from viewtide.plans.gold import refresh_gold
from viewtide.plans.lakehouse import GOLD_DATABASE, Lakehouse
from viewtide.plans.nightly import STOP_POINTS, run_nightly
from viewtide.schemas import GOLD_SCHEMAS, KINDS, INPUT_SCHEMAS
from viewtide.session import build_session
from viewtide.sources.dated_table import SMALL_FILE_BYTES
from viewtide.sources.landing import is_parquet_table, read_landing
from viewtide.sources.watermarks import read_landed_watermarks, write_landed_watermarks
from viewtide.streaming.ingest import start_ingest
from viewtide.streaming.runner import UNLIMITED_FILE_AGE, stream_landing


def init(options: argparse.Namespace) -> None:
    """Create a lakehouse, empty or on top of what an earlier system left."""
    lake = _open_lakehouse(options)
    if options.tables:
        lake.take_over(options.tables, in_place=options.in_place)
    elif options.landing:
        lake.create(read_landed_watermarks(read_landing(lake.spark, options.landing)))
    else:
        lake.create()


def nightly(options: argparse.Namespace) -> None:
    """Copy new captures to bronze, merge them into silver and publish gold."""
    if options.write_watermarks and is_parquet_table(options.landing):
        raise SystemExit("--write-watermarks needs landing folders, not a table")
    lake = _open_lakehouse(options)
    run_nightly(
        lake,
        read_landing(lake.spark, options.landing),
        options.folders,
        options.stop_after,
    )
    if options.write_watermarks:
        write_landed_watermarks(lake.spark, options.landing, lake.watermarks.read())


def backfill(options: argparse.Namespace) -> None:
    """Merge the late and second captures that the nightly copy skipped."""
    lake = _open_lakehouse(options)
    silver.backfill(lake, read_landing(lake.spark, options.landing))


def ingest(options: argparse.Namespace) -> None:
    """Stream landing files straight into silver."""
    lake = _open_lakehouse(options)
    landing = stream_landing(
        lake.spark, options.landing, max_file_age=options.max_file_age
    )
    start_ingest(lake, landing, options.every).awaitTermination()


def publish(options: argparse.Namespace) -> None:
    """Refresh the gold tables whose silver tables have changed."""
    refresh_gold(_open_lakehouse(options), from_scratch=options.from_scratch)


def compact(options: argparse.Namespace) -> None:
    """Merge the small files in silver's date partitions."""
    maintenance.compact_silver(_open_lakehouse(options), options.small_bytes)


def purge(options: argparse.Namespace) -> None:
    """Take the channels that are no longer read out of silver and gold."""
    maintenance.purge_stale(_open_lakehouse(options), options.stale_days)


def superseded(options: argparse.Namespace) -> None:
    """List the folders that no table uses any more, and that can be deleted."""
    for folder in maintenance.superseded_folders(_open_lakehouse(options)):
        print(folder)


def status(options: argparse.Namespace) -> None:
    """Print the watermarks, silver versions and current gold folders as JSON."""
    lake = _open_lakehouse(options)
    state = {
        "watermarks": lake.watermarks.read(),
        "silver": {kind: lake.silver(kind).version() for kind in KINDS},
        "gold": {name: lake.gold(name).release() for name in GOLD_SCHEMAS},
    }
    print(json.dumps(state, indent=2, default=str))


def panel(options: argparse.Namespace) -> None:
    """Answer one dashboard panel from the published gold tables."""
    _write_or_show(
        dashboard.query_panel(_open_lakehouse(options), options.name), options.output
    )


def report(options: argparse.Namespace) -> None:
    """Run an audit, report or model on a lakehouse."""
    inputs = get_report_inputs(options.name)
    for name in inputs:
        if name not in KINDS and not getattr(options, name):
            raise SystemExit(f"{options.name} needs --{name.replace('_', '-')}")
    lake = _open_lakehouse(options)

    def read(name: str) -> DataFrame:
        if name == "landing":
            return read_landing(lake.spark, options.landing)
        if name == "playlist_items":
            return lake.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
                options.playlist_items
            )
        return lake.silver(name).read()

    _write_or_show(REPORTS[options.name](*map(read, inputs)), options.output)


def query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    _write_or_show(
        QUERIES[options.name](_get_session(options), options.tables), options.output
    )


def queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, function in QUERIES.items():
        print(
            f"{name:28}{'report' if name in REPORTS else 'job':8}{_get_doc_summary(function)}"
        )


def _get_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _open_lakehouse(options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(
        _get_session(options),
        options.lake,
        options.database,
        options.keep_new_fields,
        options.packed_bronze,
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("viewtide", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, else this machine",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Callable[[argparse.Namespace], None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__,
            help=_get_doc_summary(run),
            description=_get_doc_summary(run),
            parents=shared,
        )
        command.set_defaults(run=run)
        return command

    lake, landing, output = (argparse.ArgumentParser(add_help=False) for _ in range(3))
    lake.add_argument("--lake", required=True, help="root folder of the lakehouse")
    lake.add_argument(
        "--database", default=GOLD_DATABASE, help="catalog database of the gold tables"
    )
    lake.add_argument(
        "--keep-new-fields",
        action="store_true",
        help="add a silver column for each field captures gain",
    )
    lake.add_argument(
        "--packed-bronze",
        action="store_true",
        help="keep bronze in Parquet instead of named files",
    )
    landing.add_argument(
        "--landing",
        required=True,
        help="parent of the landing folders, or a .parquet table of them",
    )
    output.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the first rows are shown",
    )

    command = add(init, lake)
    command.add_argument(
        "--in-place",
        action="store_true",
        help="read the history where it lies instead of copying it",
    )
    earlier = command.add_mutually_exclusive_group()
    earlier.add_argument(
        "--tables",
        help="folder of input tables whose history and watermarks to take over",
    )
    earlier.add_argument(
        "--landing", help="landing folders whose watermark.json files to take over"
    )

    command = add(nightly, lake, landing)
    command.add_argument(
        "--folders",
        nargs="+",
        choices=KINDS,
        default=KINDS,
        help="landing folders to copy",
    )
    command.add_argument(
        "--stop-after",
        choices=STOP_POINTS,
        default=STOP_POINTS[-1],
        help="last thing to write",
    )
    command.add_argument(
        "--write-watermarks",
        action="store_true",
        help="update each landing folder's watermark.json",
    )

    command = add(ingest, lake, landing)
    command.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )
    command.add_argument(
        "--max-file-age",
        default=UNLIMITED_FILE_AGE,
        help="forget and ignore files older than this, such as 30d",
    )

    add(backfill, lake, landing)
    add(publish, lake).add_argument(
        "--from-scratch", action="store_true", help="rebuild all, from all of silver"
    )
    add(compact, lake).add_argument(
        "--small-bytes", type=int, default=SMALL_FILE_BYTES, help="size of a small file"
    )
    add(purge, lake).add_argument(
        "--stale-days",
        type=int,
        default=maintenance.STALE_DAYS,
        help="days to keep unread",
    )
    add(superseded, lake)
    add(status, lake)
    add(panel, lake, output).add_argument("name", choices=dashboard.PANELS)

    command = add(report, lake, output)
    command.add_argument(
        "name",
        choices=REPORTS,
        metavar="name",
        help="one of those that 'queries' lists as reports",
    )
    command.add_argument("--landing", help="the landing area, for reports on captures")
    command.add_argument(
        "--playlist-items",
        help="Parquet table of walked playlist entries, for reports that need it",
    )

    command = add(query, output)
    command.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of those that 'queries' lists",
    )
    command.add_argument("--tables", required=True, help="folder of input tables")
    add(queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command in ``arguments``, by default those of the process."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(options)
