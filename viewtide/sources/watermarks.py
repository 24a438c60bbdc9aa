"""Watermarks that track the last date copied to bronze for each landing folder."""

import json
import re
from collections.abc import Mapping
from contextlib import suppress
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get_json_object

from viewtide.schemas import KINDS
from viewtide.sources import storage
from viewtide.sources.journal import Journal
from viewtide.sources.tables import read_table

EPOCH = date(1970, 1, 1)

# Optional watermark file in each landing folder, with the format {"watermark": "yyyy-MM-dd"}.
WATERMARK_FILE = "watermark.json"


def parse_watermark(text: str | None) -> date:
    """Parse a ``yyyy-MM-dd`` date. Return ``EPOCH`` (nothing copied yet) if it is missing or invalid."""
    if text and re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        with suppress(ValueError):
            return date.fromisoformat(text)
    return EPOCH


def _collect_watermarks(df: DataFrame) -> dict[str, date]:
    """Collect each kind's watermark from a ``(folder, watermark)`` DataFrame with at most one row per folder."""
    raw_watermarks = dict(
        df.filter(col("folder").isin(*KINDS)).select("folder", "watermark").collect()
    )
    return {kind: parse_watermark(raw_watermarks.get(kind)) for kind in KINDS}


def read_watermarks(spark: SparkSession, data_dir: str) -> dict[str, date]:
    """Read each kind's watermark from the ``watermarks`` input table."""
    return _collect_watermarks(read_table(spark, data_dir, "watermarks"))


def read_landed_watermarks(landing: DataFrame) -> dict[str, date]:
    """The watermarks that the landing folders keep in their own ``watermark.json``."""
    watermark_files = landing.filter(col("file_name") == WATERMARK_FILE)
    return _collect_watermarks(
        watermark_files.withColumn("watermark", get_json_object("body", "$.watermark"))
    )


def write_landed_watermarks(
    spark: SparkSession, landing_root: str, watermarks: Mapping[str, date]
) -> None:
    """Bring the ``watermark.json`` of each landing folder up to date, for other systems that read it."""
    for kind, watermark in watermarks.items():
        path = f"{landing_root}/{kind}/{WATERMARK_FILE}"
        payload = json.dumps({"watermark": str(watermark)}, separators=",:")
        if not storage.exists(spark, path) or storage.read_text(spark, path) != payload:
            storage.write_file(spark, path, payload.encode())


def folder_watermark(
    watermarks: Mapping[str, date], folder_column: str = "folder"
) -> Column:
    """Map ``folder_column`` to its watermark, or to null if it is not one of the three landing folders."""
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN DATE '{watermarks[kind]}'" for kind in KINDS
    )
    return expr(f"CASE {folder_column} {when_clauses} END")


class WatermarkStore:
    """Persistent watermark store. Updates are atomic across folders, and watermarks never decrease."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(spark, path)

    def create(self, watermarks: Mapping[str, date] | None = None) -> None:
        """Initialize the store, defaulting each watermark to 1970-01-01. No-op if the store already exists."""
        if not self._journal.count():
            self._write({**dict.fromkeys(KINDS, EPOCH), **(watermarks or {})})

    def read(self) -> dict[str, date]:
        """Return the current watermark for each landing folder."""
        raw_watermarks = self._journal.latest() or {}
        return {kind: parse_watermark(raw_watermarks.get(kind)) for kind in KINDS}

    def advance(self, watermarks: Mapping[str, date]) -> None:
        """Advance each folder in ``watermarks`` to the given date if it is later than the stored one."""
        current = self.read()
        updated = {
            kind: max(watermark, watermarks.get(kind, watermark))
            for kind, watermark in current.items()
        }
        if updated != current:
            self._write(updated)

    def _write(self, watermarks: Mapping[str, date]) -> None:
        self._journal.append(
            {kind: watermark.isoformat() for kind, watermark in watermarks.items()}
        )
