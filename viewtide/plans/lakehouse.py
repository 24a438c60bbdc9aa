"""Storage layout of the lakehouse layers under a single root directory.

::

    bronze/<date>/<kind>-<phrase>-<date>.json    one raw capture per kind, phrase and day
    bronze/_index/                               index of bronze files and their source landing files
    silver/<kind>/date_read=<date>/              typed, deduplicated rows, one directory per merge
    gold/csv/<table>/                            CSV export of each published aggregate
    gold/database/, staging/, releases/          aggregate releases and the current release pointer
    control/                                     watermarks and stream checkpoints
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewtide.schemas import GOLD_SCHEMAS, KINDS, SILVER_SCHEMAS
from viewtide.session import run_concurrently, new_scratch_path
from viewtide.sources.dated_table import DatePartitionedTable
from viewtide.sources.named_files import NamedFileStore
from viewtide.sources.published_table import PublishedTable
from viewtide.sources.storage import qualify_path
from viewtide.sources.tables import history_path
from viewtide.sources.watermarks import WatermarkStore, read_watermarks

GOLD_DATABASE = "aggregates"

# Gold tables that are stored sorted, mapped to their descending sort column.
_DESCENDING_SORT_COLUMNS = {"growing_channels": "daily_views_grow"}


@dataclass(frozen=True)
class Lakehouse:
    """Stateless handle to a lakehouse. All state is read from ``root``.

    ``keeps_new_fields`` enables schema evolution: merges add a silver column for each new capture field.
    ``packed_bronze`` stores captures inside Parquet files, for storage where tasks cannot write named files.
    """

    spark: SparkSession
    root: str
    database: str = GOLD_DATABASE
    keeps_new_fields: bool = False
    packed_bronze: bool = False

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, keeps_new_fields: bool = False
    ) -> "Lakehouse":
        """Return a lakehouse rooted at a new path in the cluster's shared scratch space."""
        return cls(
            spark, new_scratch_path(spark, label), keeps_new_fields=keeps_new_fields
        )

    def create(self, watermarks: Mapping[str, date] | None = None) -> None:
        """Create the watermarks and silver tables if they do not exist. Watermarks default to 1970-01-01."""
        self.watermarks.create(watermarks)
        run_concurrently(self.create_silver, KINDS)

    def take_over(
        self, data_dir: str, as_is: bool = False, in_place: bool = False
    ) -> None:
        """Bootstrap the lakehouse from a legacy system's watermarks and history tables in ``data_dir``."""
        self.watermarks.create(read_watermarks(self.spark, data_dir))
        run_concurrently(
            lambda kind: self.create_silver(
                kind, history_path(data_dir, kind), as_is, in_place
            ),
            KINDS,
        )

    @property
    def watermarks(self) -> WatermarkStore:
        """The watermarks that track bronze ingestion progress for each landing folder."""
        return WatermarkStore(self.spark, f"{self.root}/control/watermarks")

    @property
    def bronze(self) -> NamedFileStore:
        """The raw capture store, partitioned by date so that a nightly run reads only its own partition."""
        return NamedFileStore(self.spark, f"{self.root}/bronze", self.packed_bronze)

    def silver(self, kind: str) -> DatePartitionedTable:
        """Return the silver table for ``kind``."""
        return DatePartitionedTable(self.spark, f"{self.root}/silver/{kind}")

    def create_silver(
        self,
        kind: str,
        history: str | None = None,
        as_is: bool = False,
        in_place: bool = False,
        counts_df: DataFrame | None = None,
    ) -> DatePartitionedTable:
        """Get or create the silver table for ``kind``, seeded from ``history`` (see ``DatePartitionedTable.create``)."""
        table = self.silver(kind)
        table.create(
            StructType.fromDDL(SILVER_SCHEMAS[kind]),
            history,
            as_is,
            in_place,
            counts_df,
        )
        return table

    def read_silver(self) -> dict[str, DataFrame]:
        """Read all silver tables, keyed by kind."""
        return dict(
            zip(KINDS, run_concurrently(lambda kind: self.silver(kind).read(), KINDS))
        )

    def gold(self, name: str) -> PublishedTable:
        """Return the gold table with the given name."""
        # The catalog would resolve a relative location against its warehouse directory.
        gold_dir = qualify_path(self.spark, f"{self.root}/gold")
        return PublishedTable(
            self.spark,
            gold_dir,
            self.database,
            name,
            GOLD_SCHEMAS[name],
            _DESCENDING_SORT_COLUMNS.get(name),
        )
